"""A random forest of fully grown trees, for tables of any size.

Such trees have about as many nodes as there are rows. Spark ML would collect them on the driver and cap their depth
at 30, so the forest is stored as a table of tree parts (see `bagging`). A row is scored by routing it to the packs of
parts that it reaches and summing their contributions (see `visits`).
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    inline,
    struct,
    transform,
)

from nightrate.functions.arrays import iter_single_row_batches, to_lists
from nightrate.functions.expressions import string_array_literal
from nightrate.models.bagging import TaskSizes, grow_bagged_trees
from nightrate.models.bins import BinLimits, Bins, encode_split_keys
from nightrate.models.folds import Fold
from nightrate.models.preparation import Preprocessor
from nightrate.models.trees import (
    LEAF,
    Tree,
    sum_permuted_predictions,
    trees_from_arrow,
)
from nightrate.models.visits import ContributionFn, sum_pack_contributions
from nightrate.operators.sizing import is_small
from nightrate.session import map_concurrently
from nightrate.sources.storage import scratch_scope

# Rows traverse a part in batches of this size, since all their decision paths are held in memory.
TRAVERSAL_BATCH_ROWS = 10_000
MAX_NUMBERED_DEPTH = 62
SETTINGS_SCHEMA = "n_trees int, max_depth int, min_split int"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. `max_depth` is None for no limit; a node needs `min_split` sampled rows to be split."""

    n_trees: int = 100
    max_depth: int | None = None
    min_split: int = 2

    def stops(self, part: Tree) -> np.ndarray:
        """Return a mask of the nodes in a fully grown part that meet a stopping criterion."""
        max_depth = math.inf if self.max_depth is None else self.max_depth
        return (part.depths >= max_depth) | (part.cover < self.min_split)

    def prune(self, part: Tree) -> Tree:
        """Return the part as if grown with these limits; a greedy split doesn't depend on its descendants."""
        return replace(
            part, value=part.stopped_at(self.stops(part)).value * (part.cover > 0)
        )


def build_settings_grid(
    n_trees: Sequence[int], max_depth: Sequence[int | None], min_split: Sequence[int]
) -> tuple[ForestSettings, ...]:
    """Return every combination of the given hyperparameter values."""
    return tuple(
        ForestSettings(*values) for values in product(n_trees, max_depth, min_split)
    )


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest backed by the two tables from `grow_bagged_trees`, pruned to `settings` at prediction time.

    `bins` must include every split threshold. If omitted, the thresholds are collected from the parts.
    """

    preparation: Preprocessor
    tops: DataFrame
    parts: DataFrame
    settings: ForestSettings
    bins: Bins | None = None

    @classmethod
    def fit(
        cls,
        preprocessor: Preprocessor,
        examples_df: DataFrame,
        settings: ForestSettings,
        bin_limits: BinLimits = BinLimits(),
        task_sizes: TaskSizes = TaskSizes(),
    ) -> "Forest":
        """Fit the forest on the materialized output of `preprocessor.examples` for the training rows."""
        bins = Bins.fit(examples_df, preprocessor.tree_inputs, bin_limits)
        return cls(
            preprocessor,
            *grow_bagged_trees(examples_df, bins, settings.n_trees, task_sizes),
            settings,
            bins,
        )

    def predict(
        self, prepared_df: DataFrame, output_col: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """See `Model.predict`."""
        df = prepared_df.select(
            struct(*keep_cols).alias("kept"),
            self.preparation.tree_vector(prepared_df).alias("inputs"),
        )
        return self.predict_under(df, [self.settings]).select(
            "kept.*", col("result")[0].alias(output_col)
        )

    def predict_under(self, df: DataFrame, grid: Sequence[ForestSettings]) -> DataFrame:
        """Map (kept, inputs) rows to (kept, result), with one prediction for each setting in `grid`."""

        def compute_contributions(
            parts: Iterable[tuple[int, Tree]], x: np.ndarray
        ) -> np.ndarray:
            sums = np.zeros((len(grid), len(x)))
            for tree_id, part in parts:
                row_indices, leaves = _route_to_subtree_leaves(part, x)
                for setting_sums, settings in zip(sums, grid, strict=True):
                    if tree_id < settings.n_trees:
                        setting_sums[row_indices] += settings.prune(part).value[leaves]
            return sums.T / [settings.n_trees for settings in grid]

        return self._sum_over_packs(df, ["inputs"], compute_contributions, len(grid))

    def swap_errors(self, pairs_df: DataFrame) -> DataFrame:
        """Map (repeat, label, inputs, donor) to (repeat, errors), the squared errors of `sum_permuted_predictions`."""
        settings = self.settings

        def compute_contributions(
            parts: Iterable[tuple[int, Tree]], x: np.ndarray, donors: np.ndarray
        ) -> np.ndarray:
            pruned = [settings.prune(part) for _, part in parts]
            chunks = (
                slice(start, start + TRAVERSAL_BATCH_ROWS)
                for start in range(0, len(x), TRAVERSAL_BATCH_ROWS)
            )
            return np.vstack(
                [
                    sum_permuted_predictions(pruned, x[chunk], donors[chunk])
                    / settings.n_trees
                    for chunk in chunks
                ]
            )

        df = pairs_df.select(struct("repeat", "label").alias("kept"), "inputs", "donor")
        predictions_df = self._sum_over_packs(
            df,
            ["inputs", "donor"],
            compute_contributions,
            1 + len(self.preparation.tree_inputs),
        )
        squared_errors = transform(
            "result", lambda prediction: (col("kept.label") - prediction) ** 2
        )
        return predictions_df.select("kept.repeat", squared_errors.alias("errors"))

    def nodes(self) -> DataFrame:
        """Return one row per node within the settings' limits, in the `saved_trees` schema without `model`.

        Nodes deeper than MAX_NUMBERED_DEPTH get a null ID, since it would overflow 64 bits.
        """
        feature_names = ["", *self.preparation.tree_inputs]
        settings = self.settings

        def build_node_columns(
            part: Tree, owned_nodes: np.ndarray
        ) -> dict[str, np.ndarray | pa.Array]:
            is_leaf = (settings.stops(part) | (part.feature == LEAF))[owned_nodes]
            return {
                "node": pa.array(
                    part.numbers()[owned_nodes],
                    mask=part.depths[owned_nodes] > MAX_NUMBERED_DEPTH,
                ),
                "is_leaf": is_leaf,
                "feature": pa.array(feature_names).take(
                    np.where(is_leaf, 0, part.feature[owned_nodes] + 1)
                ),
                "threshold": np.where(is_leaf, 0.0, part.threshold[owned_nodes]),
                "node_value": part.value[owned_nodes],
                "cover": part.cover[owned_nodes],
                "impurity": part.impurity[owned_nodes],
            }

        schema = "node bigint, is_leaf boolean, feature string, threshold double, node_value double, cover bigint"
        return self._map_nodes(build_node_columns, f"{schema}, impurity double")

    def impurity_decreases(self) -> DataFrame:
        """Return (tree, feature, decrease): the squared error reduction from each feature's splits, per tree part."""
        feature_names = self.preparation.tree_inputs

        def sum_decreases_by_feature(
            part: Tree, owned_nodes: np.ndarray
        ) -> dict[str, np.ndarray | pa.Array]:
            children = owned_nodes[owned_nodes > 0]
            parents = part.parent[children]
            decreases = (
                part.cover[children] * (part.value[children] - part.value[parents]) ** 2
            )
            return {
                "decrease": to_lists(
                    np.bincount(part.feature[parents], decreases, len(feature_names))[
                        None
                    ].astype(float)
                )
            }

        decreases_df = self._map_nodes(
            sum_decreases_by_feature, "decrease array<double>"
        )
        return decreases_df.select(
            "tree",
            inline(
                arrays_zip(
                    string_array_literal(feature_names).alias("feature"), "decrease"
                )
            ),
        )

    def _map_nodes(
        self, func: Callable[[Tree, np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Apply `func` to each part and the nodes it owns within the settings' limits, and prepend a `tree` column.

        A node in a tree's top is duplicated in every part below it. To deduplicate, it is owned by the leftmost part,
        whose path only branches left from that node on. Left children have odd indices.
        """
        settings = self.settings

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_single_row_batches(batches):
                (part,) = trees_from_arrow(row)
                indices = np.arange(len(part.cover))
                last_right_branch = indices[(part.cover == 0) & (indices % 2 == 1)].max(
                    initial=-1
                )
                is_reachable = (part.cover > 0) & (
                    ~settings.stops(part)[part.parent] | (indices == 0)
                )
                output_batch = pa.record_batch(
                    func(part, indices[is_reachable & (indices > last_right_branch)])
                )
                yield output_batch.add_column(
                    0,
                    "tree",
                    pa.repeat(row["tree"][0].cast(pa.int32()), len(output_batch)),
                )

        return self.parts.mapInArrow(map_partition, f"tree int, {schema}")

    def _sum_over_packs(
        self,
        df: DataFrame,
        vector_cols: Sequence[str],
        contribution_fn: ContributionFn,
        n_outputs: int,
    ) -> DataFrame:
        return sum_pack_contributions(
            df,
            vector_cols,
            self.tops,
            self.parts,
            self.bins or self._used_bins(),
            contribution_fn,
            n_outputs,
        )

    def _used_bins(self) -> Bins:
        """Collect the distinct split thresholds. They were chosen from bin edges, so each feature has only a few."""

        def deduplicate_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                feature, threshold = (
                    column.flatten().to_numpy() for column in batch.columns
                )
                keys = np.unique(encode_split_keys(feature, threshold)[feature != LEAF])
                yield pa.record_batch(
                    {
                        "feature": keys.real.astype(np.int64),
                        "threshold": keys.imag.copy(),
                    }
                )

        splits_df = self.parts.select("feature", "threshold").mapInArrow(
            deduplicate_splits, "feature bigint, threshold double"
        )
        edges = dict(
            splits_df.groupBy("feature").agg(collect_set("threshold")).collect()
        )
        return Bins(
            [
                np.unique(edges.get(i, []))
                for i in range(len(self.preparation.tree_inputs))
            ]
        )


def _route_to_subtree_leaves(
    part: Tree, x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows that reach a part's subtree, and their leaves. Most rows exit within a few levels."""
    current_nodes = np.zeros(len(x), np.intp)
    active_rows = np.arange(len(x))
    while len(active_rows):
        node = current_nodes.take(active_rows)
        value = x.take(active_rows * x.shape[1] + part.feature.take(node))
        current_nodes[active_rows] = node = part.left.take(node) + (
            value > part.threshold.take(node)
        )
        active_rows = active_rows[part.feature.take(node) != LEAF]
    row_indices = np.flatnonzero(part.cover.take(current_nodes))
    return row_indices, current_nodes[row_indices]


def cross_validate(
    folds: Sequence[Fold], grid: Sequence[ForestSettings]
) -> list[float]:
    """Return each setting's mean RMSE across folds. One forest per fold is reused for the whole grid.

    A large fold saturates the cores by itself, so its forest is cleaned up before the next one is fitted.
    """
    largest_settings = ForestSettings(max(settings.n_trees for settings in grid))

    @scratch_scope()
    def evaluate_fold(fold: Fold) -> list[float]:
        forest = Forest.fit(fold.preparation, fold.train, largest_settings)
        predictions_df = forest.predict_under(
            fold.held_out.selectExpr("label as kept", "inputs"), grid
        )
        rmse_exprs = (
            f"sqrt(avg(pow(result[{i}] - kept, 2)))" for i in range(len(grid))
        )
        return list(predictions_df.selectExpr(*rmse_exprs).first())

    if all(is_small(fold.train) for fold in folds):
        fold_rmse = map_concurrently(folds[0].train.sparkSession, evaluate_fold, folds)
    else:
        fold_rmse = list(map(evaluate_fold, folds))
    return np.mean(fold_rmse, axis=0).tolist()
