"""Approximate aggregations with known error and bounded memory use."""

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from nightrate.columns import OVERALL
from nightrate.operators.reshape import is_complete

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# 2^15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def approx_quantiles(
    value_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return an approximate quantile aggregate for each named probability, all from one sketch of the column."""
    estimates = percentile_approx(
        value_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def approx_distinct(
    df: DataFrame, group_col: str, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each key, per group and `Overall`, ignoring keys that contain a null.

    Returns (scope, n_rows, `keys`...). The overall counts merge the per-group sketches to avoid a second pass.
    """

    def build_sketch(key_cols: Sequence[str]) -> Column:
        return hll_sketch_agg(
            when(is_complete(key_cols), xxhash64(*key_cols)), DISTINCT_SKETCH_BITS
        )

    sketches = [build_sketch(key_cols).alias(name) for name, key_cols in keys.items()]
    per_group_df = df.groupBy(col(group_col).alias("scope")).agg(
        count("*").alias("n_rows"), *sketches
    )
    overall_df = per_group_df.agg(
        lit(OVERALL).alias("scope"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in keys),
    )
    estimates = {name: hll_sketch_estimate(name) for name in keys}
    return per_group_df.unionByName(overall_df).withColumns(estimates)


def approx_frequent_items(
    df: DataFrame, items: Column, min_support: float, error: float
) -> DataFrame:
    """Return (item, n_occurrences) for string array items averaging at least `min_support` occurrences per row.

    Uses lossy counting. Each batch drops items with at most `error` occurrences per row, so the long tail is
    never shuffled. Counts are underestimated by at most `error` times the row count, and items below the
    threshold by no more than that margin may also be returned.
    """

    def count_frequent_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_counts = pa.RecordBatch.from_struct_array(
                pc.value_counts(batch["items"].flatten())
            )
            yield item_counts.filter(
                pc.greater(item_counts["counts"], error * len(batch))
            )

    n_rows = df.count()
    counts_df = df.select(items.alias("items")).mapInArrow(
        count_frequent_items, "values string, counts bigint"
    )
    totals_df = counts_df.groupBy(col("values").alias("item")).agg(
        F.sum("counts").alias("n_occurrences")
    )
    return totals_df.filter(
        col("n_occurrences")
        >= math.floor(min_support * n_rows) - math.floor(error * n_rows)
    )
