"""Feature binning for tree models, with candidate split thresholds computed from counts over all training rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    count,
    expr,
    floor,
    log1p,
    posexplode,
    signum,
)

from nightrate.columns import COORDINATES, NEIGHBOURHOOD, is_component
from nightrate.functions.arrays import matrix_to_binary, to_matrix
from nightrate.functions.expressions import double_literal
from nightrate.models.trees import LEAF, Tree

# Number of grid cells per feature range. This bounds the aggregation size regardless of feature cardinality.
GRID_CELLS = 65_536
# Targets are rounded to multiples of this. Their sums are then exact, so a tree doesn't depend on row order.
TARGET_RESOLUTION = 2.0**-14


@dataclass(frozen=True)
class BinLimits:
    """Maximum bins per feature, up to 256.

    Location gets the most because prices vary within a few blocks, while a single PCA component carries little signal.
    """

    location: int = 128
    component: int = 16
    other: int = 32

    def of(self, name: str) -> int:
        """Return the bin limit for the named feature."""
        if name in (*COORDINATES, NEIGHBOURHOOD):
            return self.location
        return self.component if is_component(name) else self.other


@dataclass(frozen=True, eq=False)
class HistogramLayout:
    """Layout of a flat histogram with `size` bins. The bins of feature `columns[i]` begin at `starts[i]`."""

    columns: np.ndarray
    starts: np.ndarray
    size: int


@dataclass(frozen=True, eq=False)
class Bins:
    """Candidate split thresholds for each feature. A value's bin index is the number of thresholds below it."""

    edges: list[np.ndarray]

    @classmethod
    def fit(
        cls, examples: DataFrame, names: Sequence[str], limits: BinLimits = BinLimits()
    ) -> "Bins":
        """Place thresholds midway between each feature's occupied grid cells, using quantiles if over the bin limit."""
        max_bins = list(map(limits.of, names))

        def compute_edges(cells: pa.Table) -> pa.Table:
            cells, limit = cells.sort_by("lowest"), max_bins[cells["place"][0].as_py()]
            gaps = np.arange(len(cells) - 1)
            cumulative_counts = cells["n"].to_numpy().cumsum()
            if len(cells) > limit:
                ranks = (cumulative_counts[-1] - 1) * np.arange(1, limit) // limit
                gaps = np.unique(
                    cumulative_counts.searchsorted(ranks, side="right").clip(
                        max=gaps[-1]
                    )
                )
            edges = (
                cells["highest"].to_numpy()[gaps] + cells["lowest"].to_numpy()[gaps + 1]
            ) / 2
            return pa.table({"place": cells["place"][:1], "edges": [edges]})

        rows = (
            _occupied_grid_cells(examples)
            .groupBy("place")
            .applyInArrow(compute_edges, "place int, edges array<double>")
            .collect()
        )
        return cls([np.array(edges) for _, edges in sorted(rows)])

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.edges])

    def of(self, x: np.ndarray) -> np.ndarray:
        """Map a feature matrix to bin indices."""
        return np.array(list(map(np.searchsorted, self.edges, x.T)), np.uint8).T

    def encode(self, features: Column) -> Column:
        """Encode a feature array column as binary, with a one-byte bin index per feature."""

        def encode_bins(vectors: pa.Array) -> pa.Array:
            return matrix_to_binary(self.of(to_matrix(vectors)))

        return arrow_udf(encode_bins, "binary")(features)

    def encode_tree(self, tree: Tree) -> Tree:
        """Convert a tree's thresholds from feature values to bin indices. Inverse of `decode`."""
        is_split = tree.feature != LEAF
        threshold = tree.threshold.copy()
        offsets = np.cumsum(self.sizes - 1) - (self.sizes - 1)
        feature = tree.feature[is_split]
        edge_keys = encode_split_keys(
            np.arange(len(self.edges)).repeat(self.sizes - 1),
            np.concatenate(self.edges),
        )
        threshold[is_split] = (
            edge_keys.searchsorted(encode_split_keys(feature, threshold[is_split]))
            - offsets[feature]
        )
        return replace(tree, threshold=threshold)

    def decode(self, tree: Tree) -> Tree:
        """Convert a tree's thresholds from bin indices to feature values."""
        is_split = tree.feature != LEAF
        threshold = tree.threshold.copy()
        offsets = np.cumsum(self.sizes - 1) - (self.sizes - 1)
        threshold[is_split] = np.concatenate(self.edges)[
            offsets[tree.feature[is_split]] + threshold[is_split].astype(int)
        ]
        return replace(tree, threshold=threshold)

    def layout(self, columns: np.ndarray | None = None) -> HistogramLayout:
        """Return a histogram layout that concatenates the bins of the given features (all by default)."""
        columns = np.arange(len(self.edges)) if columns is None else columns
        ends = self.sizes[columns].cumsum()
        return HistogramLayout(columns, np.concatenate([[0], ends[:-1]]), int(ends[-1]))


def encode_split_keys(feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Encode splits as complex numbers so they sort by feature, then by threshold."""
    return np.column_stack([feature, threshold]).view(np.complex128).ravel()


def mean_label(examples: DataFrame) -> tuple[float, int]:
    """Return the mean label and the row count. The mean is rounded so it doesn't depend on row order."""
    mean, n_rows = examples.agg(F.round(avg("label"), 6), count("*")).first()
    if not n_rows:
        raise ValueError("There are no training rows.")
    return mean, n_rows


def _occupied_grid_cells(examples: DataFrame) -> DataFrame:
    """Return (place, cell, lowest, highest, n) for each occupied grid cell, where `place` is the feature index.

    The grid is log-scaled so outliers don't compress the remaining values into a few cells.
    """
    values = examples.select(posexplode("inputs").alias("place", "value"))
    signed_log = signum("value") * log1p(F.abs("value"))
    ranges = sorted(
        values.groupBy("place").agg(F.min(signed_log), F.max(signed_log)).collect()
    )
    scales = ", ".join(
        double_literal(GRID_CELLS / max(high - low, 1e-9)) for _, low, high in ranges
    )
    cells = values.groupBy(
        "place", floor(signed_log * expr(f"array({scales})[place]")).alias("cell")
    )
    return cells.agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        count("*").alias("n"),
    )
