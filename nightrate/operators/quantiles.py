"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in the memory of one task. Here a large table is
first reduced to a count per bucket of values that share their leading bits, with partial aggregation before the
shuffle. A running total over the buckets identifies those that contain the target ranks. Such a bucket usually has
a single distinct value, as with prices and scores; if not, only its rows are bucketed again using more bits. At
most three passes are needed to resolve all bits of a double.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    nanvl,
    struct,
    when,
)

from nightrate.functions.expressions import quoted
from nightrate.operators.joins import lookup_join
from nightrate.operators.reshape import melt_numeric, union_by_name
from nightrate.operators.sizing import is_small, materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# How many of a double's 53 significant bits the first two passes ignore.
IGNORED_BITS = (35, 17)
# Buckets with up to this many rows skip straight to exact value counts.
EXACT_BLOCK_ROWS = 500_000
# With at least this many columns, pre-aggregating each batch is cheaper than unpivoting to one row per cell.
MANY_COLUMNS = 8


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null numeric value per group, returning (`by`..., value, n)."""
    return (
        _unit_counts(df, value_col, by).groupBy(*by, "value").agg(count("*").alias("n"))
    )


def quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return `by`, `n_values` and one quantile column per `probabilities` entry for each group with a non-null value.

    The quantile for probability p lies at the 0-based sorted position (n - 1) * p. Between two values it is
    interpolated linearly. If `interpolate` is False the nearest value is used, with ties going to the upper one.
    """
    return quantiles_from_counts(
        _unit_counts(df, value_col, by), by, probabilities, interpolate
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute `quantiles` from (`by`..., value, n) rows, each representing `n` occurrences of a value."""
    initial_df = counts_df.selectExpr("*", "0L as _before", "bigint(null) as _total")
    if is_small(counts_df):
        buckets_df = _rank_blocks(initial_df.withColumn("_block", col("value")), by)
    else:
        buckets_df = _find_quantile_blocks(initial_df, by, list(probabilities.values()))
    quantile_fn = _interpolated_quantile if interpolate else _nearest_quantile
    quantile_exprs = [
        quantile_fn(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return buckets_df.groupBy(*by).agg(
        F.max("_total").alias("n_values"), *quantile_exprs
    )


def medians(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Return exact medians as (`by`..., n_values, `output_col`), averaging the middle two values for even counts."""
    return quantiles(df, value_col, by, {output_col: 0.5})


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each given column, omitting all-null columns."""
    if len(columns) < MANY_COLUMNS or is_small(df):
        medians_df = medians(melt_numeric(df, columns), "value", ["feature"], "median")
        return {row.feature: row.median for row in medians_df.collect()}
    medians_df = quantiles_from_counts(
        _batch_counts(df, columns), ["place"], {"median": 0.5}
    )
    return {columns[row.place]: row.median for row in medians_df.collect()}


def _batch_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (place, value, n) counts per batch. Most columns have low cardinality, so this greatly reduces the data."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            histograms = (
                np.unique(column.drop_null().to_numpy(), return_counts=True)
                for column in batch.columns
            )
            values, counts = zip(*histograms, strict=True)
            column_indices = np.arange(len(values)).repeat(list(map(len, values)))
            yield pa.record_batch(
                {
                    "place": column_indices,
                    "value": np.concatenate(values),
                    "n": np.concatenate(counts),
                }
            )

    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) as _{index}" for index, name in enumerate(columns))
    )
    return numeric_df.mapInArrow(count_values, "place bigint, value double, n bigint")


def _unit_counts(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.select(
        *by, col(value_col).cast("double").alias("value"), lit(1).alias("n")
    )


def _rank_blocks(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the min (`value`), max (`_highest`) and cumulative group count (`_through`) of each bucket (`_block`).

    The input may cover only some value ranges of a group. In that case `_before` is the number of values below
    a row's range, and `_total` is the number in the whole group.
    """
    buckets_df = counts_df.groupBy(*by, "_before", "_total", "_block").agg(
        F.min("value").alias("value"),
        F.max("value").alias("_highest"),
        F.sum("n").alias("n"),
    )
    window = Window.partitionBy(*by, "_before").orderBy("value")
    running_count = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return buckets_df.withColumns(
        {
            "_through": col("_before") + running_count,
            "_total": coalesce("_total", total_count),
        }
    )


def _find_quantile_blocks(
    counts_df: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Find the ranked buckets that contain the target ranks, splitting them until each has one distinct value."""
    start_rank = col("_through") - col("n")
    rank_conditions = (
        (start_rank <= ceil(pos)) & (col("_through") > floor(pos))
        for pos in map(_quantile_position, probabilities)
    )
    has_target_rank = reduce(or_, rank_conditions)
    needs_split = col("value") < col("_highest")
    # Wrap the group keys in a struct to make the join null-safe.
    join_key = struct(*by, "_block").alias("_mixed")

    passes, resolved_dfs = iter(IGNORED_BITS), []
    ignored_bits = next(passes)
    while True:
        bucketed_df = counts_df.withColumn(
            "_block", _leading_bits(col("value"), ignored_bits)
        )
        candidates_df = materialize(
            _rank_blocks(bucketed_df, by).filter(has_target_rank)
        )
        resolved_dfs.append(candidates_df.filter(~needs_split))
        max_unresolved_rows = (
            candidates_df.filter(needs_split).agg(F.max("n")).first()[0]
        )
        if max_unresolved_rows is None:
            return union_by_name(resolved_dfs)
        ignored_bits = next(passes, 0) if max_unresolved_rows > EXACT_BLOCK_ROWS else 0
        unresolved_df = candidates_df.filter(needs_split).select(
            join_key, start_rank.alias("_before"), "_total"
        )
        counts_df = lookup_join(
            bucketed_df.select(*by, "value", "n", join_key),
            unresolved_df,
            ["_mixed"],
            "inner",
        )


def _leading_bits(value: Column, ignored_bits: int) -> Column:
    """Round off the low bits of `value` using Veltkamp splitting, which preserves sort order."""
    scaled = value * float(2**ignored_bits + 1)
    return nanvl(scaled - (scaled - value), value)


def _quantile_position(share: float) -> Column:
    return (col("_total") - 1) * float(share)


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("_through") > rank, col("value")))


def _nearest_quantile(share: float) -> Column:
    return _value_at_rank(floor(_quantile_position(share) + 0.5))


def _interpolated_quantile(share: float) -> Column:
    position = _quantile_position(share)
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
