"""Distributed training of bagged trees of any size, partitioned by (tree, node) (Panda et al., "PLANET", 2009).

Each tree weights the rows by its own bootstrap sample. The root and every node too large for one task are split using
a histogram aggregated over the node's rows; these nodes form the top tree. The rows of each smaller node are shuffled
to one task, which grows its subtree. Both phases use the same split rule, so the cutoff does not affect the result.

Each subtree is stored as a partial tree that includes its path from the root. Rows that branch off this path reach
placeholder leaves with value 0 and cover 0, so a tree is the sum of its partial trees. Consecutive partial trees are
grouped into packs of bounded size.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, floor, lit, when

from nightrate.functions.arrays import binary_to_matrix, mix64
from nightrate.models import full_trees
from nightrate.models.bins import TARGET_RESOLUTION, Bins, HistogramLayout, mean_label
from nightrate.models.trees import (
    LEAF,
    TREE_SCHEMA,
    Tree,
    trees_from_arrow,
    trees_to_arrow,
)
from nightrate.operators.reshape import union_by_name
from nightrate.operators.sampling import SEED
from nightrate.operators.sizing import group_round_robin, materialize
from nightrate.session import short_lived_shuffles
from nightrate.sources.storage import ScratchTable

FULL_TREE_SCHEMA = f"{TREE_SCHEMA}, impurity array<double>"
SUBTREE_SCHEMA = f"{FULL_TREE_SCHEMA}, pack bigint"
PLACEHOLDER_LEAF = (LEAF, np.inf, 0.0, 0, 0.0)
ROWS_PER_TASK = 250_000
# CDF of Poisson(1), which approximates how often a row appears in a bootstrap sample of a large table.
POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(16)])

NodeKey = tuple[int, int]


@dataclass(frozen=True)
class TaskSizes:
    """Size limits for partitioning the work on a forest. None of them affects the fitted model.

    A task grows nodes of up to `node_rows` rows. A pack holds the partial trees for `pack_rows` rows, at about 50 bytes
    per row. Trees are grown in batches (waves) whose top trees are sent to every task and total at most about
    `top_nodes` nodes. A wave's bootstrap samples are shuffled together and have at most `wave_rows` rows per core,
    unless a single sample exceeds that limit.
    """

    node_rows: int = 50_000
    pack_rows: int = 1_000_000
    top_nodes: int = 1_000_000
    wave_rows: int = 750_000


def bootstrap_counts(draws: np.ndarray, tree_id: int) -> np.ndarray:
    """Return each row's bootstrap count for a tree. Counts derive from the row's draw, regardless of partitioning."""
    return POISSON_CDF.searchsorted(
        mix64(draws.view(np.uint64) + mix64(np.array([SEED << 32 | tree_id]))) / 2.0**64
    )


def grow_bagged_trees(
    examples: DataFrame, bins: Bins, n_trees: int, sizes: TaskSizes
) -> tuple[DataFrame, DataFrame]:
    """Grow a forest and return its top trees (with their `wave`, and pack ids as leaf values) and partial trees."""
    spark, (mean, n_rows) = examples.sparkSession, mean_label(examples)
    # Rounding towards the mean keeps every prediction within the range of the labels.
    scaled_label = col("label") / TARGET_RESOLUTION
    label = (
        when(col("label") > mean, floor(scaled_label)).otherwise(ceil(scaled_label))
        * TARGET_RESOLUTION
    )
    binned = ScratchTable(
        examples.select(
            "draw", label.alias("label"), bins.encode(col("inputs")).alias("bins")
        )
    )

    wave_rows = min(
        sizes.top_nodes * sizes.node_rows // 8,
        sizes.wave_rows * spark.sparkContext.defaultParallelism,
    )
    binned_df = binned.rows
    trees_per_wave = max(1, wave_rows // n_rows)
    initial_tree = Tree(
        *(np.array([field]) for field in (LEAF, np.inf, mean, n_rows, 0.0))
    )
    routing_dfs, subtree_dfs, row_offset = [], [], 0
    for wave, first_tree in enumerate(range(0, n_trees, trees_per_wave)):
        top_trees = dict.fromkeys(
            range(first_tree, min(first_tree + trees_per_wave, n_trees)), initial_tree
        )
        with short_lived_shuffles(spark):
            top_trees, pack_ids = (
                _grow_top_trees(binned_df, bins, top_trees, sizes.node_rows),
                {},
            )
        for tree_id, tree in top_trees.items():
            cumulative_rows = row_offset + np.cumsum(
                tree.cover * (tree.feature == LEAF)
            )
            pack_ids[tree_id], row_offset = (
                cumulative_rows - 1
            ) // sizes.pack_rows + wave, int(cumulative_rows[-1])
        routing = [
            bins.decode(replace(tree, value=pack_ids[tree_id] * 1.0))
            for tree_id, tree in top_trees.items()
        ]
        routing = spark.createDataFrame(
            trees_to_arrow(routing, list(top_trees)), FULL_TREE_SCHEMA
        )
        routing_dfs.append(
            materialize(routing.coalesce(1).withColumn("wave", lit(wave)))
        )
        with short_lived_shuffles(spark):
            subtree_dfs.append(
                materialize(
                    _grow_subtrees(
                        binned_df, bins, top_trees, pack_ids, sizes.node_rows
                    )
                )
            )
    binned.drop()
    return union_by_name(routing_dfs), union_by_name(subtree_dfs)


def _build_tree_layout(bins: Bins, tree_id: int) -> HistogramLayout:
    """Build a histogram layout with a per-tree feature order, since ties between splits go to the first feature."""
    return bins.layout(
        np.random.default_rng([SEED, tree_id]).permutation(len(bins.edges))
    )


def _record_dtype(bins: Bins) -> np.dtype:
    return np.dtype(
        [("bins", "u1", (len(bins.edges),)), ("label", "f8"), ("copies", "u1")]
    )


def _compute_histogram(records: np.ndarray, layout: HistogramLayout) -> np.ndarray:
    return full_trees.build_histogram(
        records["bins"], records["label"], records["copies"], layout
    )


def _group_by_node(
    df: DataFrame,
    bins: Bins,
    top_trees: Mapping[int, Tree],
    nodes: Sequence[NodeKey],
    summed: bool,
) -> GroupedData:
    """Group each batch's serialized `records` by `task`, the index of their (tree, leaf) pair in `nodes`.

    If `summed` is true, a batch emits a pre-aggregated histogram (`sums`) instead whenever that is smaller.
    """
    record_dtype = _record_dtype(bins)
    leaf_to_task = {
        tree_id: np.full(len(tree.feature), -1, np.int32)
        for tree_id, tree in top_trees.items()
    }
    for task, (tree_id, leaf) in enumerate(nodes):
        leaf_to_task[tree_id][leaf] = task

    def route_to_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"task": pa.int32(), "records": pa.binary(), "sums": pa.binary()}
        )
        for batch in batches:
            x, records = binary_to_matrix(batch["bins"]), np.empty(
                len(batch), record_dtype
            )
            records["bins"], records["label"] = x, batch["label"].to_numpy()
            for tree_id, tree in top_trees.items():
                records["copies"], layout = bootstrap_counts(
                    batch["draw"].to_numpy(), tree_id
                ), _build_tree_layout(bins, tree_id)
                row_tasks = np.where(
                    records["copies"] > 0, leaf_to_task[tree_id][tree.leaves(x)], -1
                )
                order = np.argsort(row_tasks)[np.count_nonzero(row_tasks < 0) :]
                tasks, starts = np.unique(row_tasks[order], return_index=True)
                payloads = [
                    (
                        {
                            "task": task,
                            "sums": _compute_histogram(node_records, layout).tobytes(),
                        }
                        if summed and node_records.nbytes > 3 * 8 * layout.size
                        else {"task": task, "records": node_records.tobytes()}
                    )
                    for task, node_records in zip(
                        tasks, np.split(records[order], starts)[1:], strict=True
                    )
                ]
                yield pa.RecordBatch.from_pylist(payloads, schema)

    n_rows = sum(int(top_trees[tree_id].cover[leaf]) for tree_id, leaf in nodes)
    n_tasks = min(
        len(nodes),
        max(df.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK),
    )
    return group_round_robin(
        df.mapInArrow(route_to_nodes, "task int, records binary, sums binary"),
        "task",
        n_tasks,
    )


def _grow_top_trees(
    df: DataFrame, bins: Bins, trees: Mapping[int, Tree], node_rows: int
) -> dict[int, Tree]:
    """Split the roots, then every node with more than `node_rows` rows. Each pass grows all trees by one level."""
    trees, nodes = dict(trees), [(tree_id, 0) for tree_id in trees]
    while nodes:
        stumps_by_tree = {tree_id: {} for tree_id, _ in nodes}
        for (tree_id, leaf), stump in _split_nodes(df, bins, trees, nodes).items():
            stumps_by_tree[tree_id][leaf] = stump
        nodes = []
        for tree_id, stumps in stumps_by_tree.items():
            offset, trees[tree_id] = len(trees[tree_id].feature), _attach_stumps(
                trees[tree_id], stumps
            )
            nodes += [
                (tree_id, offset + child)
                for child in np.flatnonzero(trees[tree_id].cover[offset:] > node_rows)
            ]
    return trees


def _split_nodes(
    df: DataFrame, bins: Bins, top_trees: Mapping[int, Tree], nodes: Sequence[NodeKey]
) -> dict[NodeKey, Tree]:
    """Return a stump for each non-empty node in `nodes`, or a single leaf if the node cannot be split."""

    def fit_stump(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        task = key[0].as_py()
        layout = _build_tree_layout(bins, nodes[task][0])
        histogram = np.zeros((3, layout.size))
        for batch in batches:
            records, sums = (
                b"".join(batch[name].drop_null().to_pylist())
                for name in ("records", "sums")
            )
            histogram += _compute_histogram(
                np.frombuffer(records, _record_dtype(bins)), layout
            )
            histogram += np.frombuffer(sums).reshape(-1, *histogram.shape).sum(axis=0)
        yield from trees_to_arrow(
            [full_trees.split_node(histogram, layout)], [task]
        ).to_batches()

    stumps = (
        _group_by_node(df, bins, top_trees, nodes, summed=True)
        .applyInArrow(fit_stump, FULL_TREE_SCHEMA)
        .toArrow()
    )
    return dict(
        zip(
            (nodes[task] for task in sorted(stumps["tree"].to_pylist())),
            trees_from_arrow(stumps),
            strict=True,
        )
    )


def _attach_stumps(top_tree: Tree, stumps: Mapping[int, Tree]) -> Tree:
    """Replace leaves on the last level of `top_tree` with `stumps`, which must be keyed in ascending leaf order."""
    arrays = []
    for top_array, *stump_arrays in zip(
        top_tree.arrays(), *(stump.arrays() for stump in stumps.values()), strict=True
    ):
        arrays.append(
            np.concatenate([top_array, *(array[1:] for array in stump_arrays)])
        )
        arrays[-1][list(stumps)] = [array[0] for array in stump_arrays]
    return Tree(*arrays)


def _grow_subtrees(
    df: DataFrame,
    bins: Bins,
    top_trees: Mapping[int, Tree],
    pack_ids: Mapping[int, np.ndarray],
    node_rows: int,
) -> DataFrame:
    """Build one partial tree per top-tree leaf. Leaves whose histogram yielded no split need no task."""

    def build_partial_tree(tree_id: int, leaf: int, subtree: Tree) -> pa.Table:
        table = trees_to_arrow(
            [bins.decode(_prepend_root_path(top_trees[tree_id], leaf, subtree))],
            [tree_id],
        )
        return table.append_column("pack", [pack_ids[tree_id][[leaf]]])

    def grow_subtree(payloads: pa.Table) -> pa.Table:
        tree_id, leaf = pending[payloads["task"][0].as_py()]
        records = np.frombuffer(
            b"".join(payloads["records"].to_pylist()), _record_dtype(bins)
        )
        labels = records["label"].copy()
        features = _build_tree_layout(bins, tree_id).columns
        return build_partial_tree(
            tree_id,
            leaf,
            full_trees.grow_tree(records["bins"], labels, records["copies"], features),
        )

    pending, completed = [], []
    for tree_id, tree in top_trees.items():
        for leaf in np.flatnonzero(tree.feature == LEAF):
            if leaf and tree.cover[leaf] <= node_rows:
                pending.append((tree_id, leaf))
            else:
                completed.append(
                    build_partial_tree(
                        tree_id, leaf, Tree(*(array[[leaf]] for array in tree.arrays()))
                    )
                )
    dfs = (
        [df.sparkSession.createDataFrame(pa.concat_tables(completed), SUBTREE_SCHEMA)]
        if completed
        else []
    )
    if pending:
        dfs.append(
            _group_by_node(df, bins, top_trees, pending, summed=False).applyInArrow(
                grow_subtree, SUBTREE_SCHEMA
            )
        )
    return union_by_name(dfs)


def _prepend_root_path(top_tree: Tree, leaf: int, subtree: Tree) -> Tree:
    """Attach `subtree` at `leaf`, pruning `top_tree` to the path from the root to that leaf."""
    path = [leaf]
    while path[0]:
        path.insert(0, top_tree.parent[path[0]])
    nodes = np.array(
        [0, *(top_tree.left[node] + side for node in path[:-1] for side in (0, 1))]
    )
    return Tree(
        *(
            np.concatenate(
                [
                    np.select(
                        [nodes == leaf, np.isin(nodes, path)],
                        [sub[0], top[nodes]],
                        default,
                    ),
                    sub[1:],
                ]
            )
            for top, sub, default in zip(
                top_tree.arrays(), subtree.arrays(), PLACEHOLDER_LEAF, strict=True
            )
        )
    )
