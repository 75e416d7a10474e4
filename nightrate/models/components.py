"""Dimensionality reduction of the amenity indicators with principal component analysis (PCA)."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from nightrate.columns import COMPONENT_PREFIX, PACKED_COMPONENTS, PACKED_INDICATORS
from nightrate.functions.arrays import map_vectors
from nightrate.listings.amenities import indicator_tags
from nightrate.listings.features import pack_amenities
from nightrate.operators.matrices import cross_products
from nightrate.operators.packing import select_elements, pack_array, packed_names
from nightrate.operators.sizing import collect_bounded
from nightrate.sources.tables import create_local_dataframe

EXPLAINED_VARIANCE_TARGET = 0.8
# Weights are rounded to multiples of this so sums are exact and identical amenities project identically in any batch.
WEIGHT_RESOLUTION = 2.0**-43
MAX_LOADINGS = 25_000_000
LOADINGS_SCHEMA = "component int, column_name string, center double, spread double, tag string, loading double"


@dataclass(frozen=True, eq=False)
class AmenityComponents:
    """A fitted PCA projection: standardisation parameters, known tags, and a `loadings` column per component."""

    indicators: list[str]
    center: np.ndarray
    spread: np.ndarray
    tags: list[str | None]
    loadings: np.ndarray

    @property
    def names(self) -> list[str]:
        """The names of the components."""
        return [f"{COMPONENT_PREFIX}{index}" for index in range(self.loadings.shape[1])]

    def project(self, df: DataFrame) -> DataFrame:
        """Add a packed components column computed from the packed indicators. Missing indicators are treated as 0."""
        if not self.names:
            return df
        weights = (
            np.rint(self.loadings / self.spread[:, None] / WEIGHT_RESOLUTION)
            * WEIGHT_RESOLUTION
        )
        offsets = np.array([math.fsum(self.center * column) for column in weights.T])
        flags = select_elements(df, PACKED_INDICATORS, self.indicators)
        projected = map_vectors(lambda x: x @ weights - offsets, "array<double>", flags)
        return df.select("*", pack_array(projected, PACKED_COMPONENTS, self.names))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a DataFrame with one row per component and indicator."""
        rows = [
            (component, *indicator)
            for component, loadings in enumerate(self.loadings.T)
            for indicator in zip(
                self.indicators,
                self.center,
                self.spread,
                self.tags,
                loadings,
                strict=True,
            )
        ]
        return create_local_dataframe(spark, rows, LOADINGS_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "AmenityComponents":
        """Load the components from a DataFrame produced by `to_table`."""
        rows = collect_bounded(df, MAX_LOADINGS, "component loadings").to_pandas()
        stats = rows.groupby("column_name")[["center", "spread", "tag"]].first()
        loadings = rows.pivot(
            index="column_name", columns="component", values="loading"
        ).to_numpy()
        return cls(
            list(stats.index),
            stats.center.to_numpy(),
            stats.spread.to_numpy(),
            list(stats.tag),
            loadings,
        )


class AmenityPCA:
    """Full PCA of the standardised training indicators, with components ordered by descending variance.

    The indicators' cross products are aggregated in a single pass. Means, standard deviations and components are all
    derived from that matrix, whose size depends only on the number of indicators.
    """

    def __init__(self, train_df: DataFrame):
        self._spark = train_df.sparkSession
        self._tags = indicator_tags(train_df)
        train_df = pack_amenities(train_df)
        self._indicators = names = packed_names(train_df, PACKED_INDICATORS)
        products = cross_products(
            train_df, select_elements(train_df, PACKED_INDICATORS, names), len(names)
        )
        means = products / max(products[0, 0], 1)
        self._center = means[0, 1:]
        covariance = means[1:, 1:] - np.outer(self._center, self._center)
        self._spread = np.sqrt(
            np.where(covariance.diagonal() > 0, covariance.diagonal(), 1)
        )
        variances, axes = np.linalg.eigh(
            covariance / np.outer(self._spread, self._spread)
        )
        self._axes = axes[:, ::-1]
        variance_ratios = variances[::-1] / max(variances.sum(), np.finfo(float).tiny)
        self.shares = np.where(variance_ratios < 1e-12, 0.0, variance_ratios)

    def count_for(self, variance_target: float) -> int:
        """Return the fewest components needed to reach an explained variance ratio, or 0 if there is no variance."""
        explained_before = np.cumsum(self.shares) - self.shares
        return int(
            np.count_nonzero(
                (explained_before < variance_target - 1e-12) & (self.shares > 0)
            )
        )

    def leading(
        self, variance_target: float = EXPLAINED_VARIANCE_TARGET
    ) -> AmenityComponents:
        """Return the leading components that explain `variance_target` of the variance.

        Each component's sign is chosen so that its largest-magnitude loading is positive.
        """
        axes = self._axes[:, : self.count_for(variance_target)]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
        tags = list(map(self._tags.get, self._indicators))
        return AmenityComponents(
            self._indicators, self._center, self._spread, tags, axes * signs
        )

    def to_table(self) -> DataFrame:
        """Return (component, variance_share, cumulative_share) for every component."""
        rows = list(
            zip(
                range(len(self.shares)),
                self.shares,
                np.cumsum(self.shares),
                strict=True,
            )
        )
        return create_local_dataframe(
            self._spark,
            rows,
            "component int, variance_share double, cumulative_share double",
        )
