"""Running totals, row numbers, top-k and deduplication. Results are deterministic only if `order` has no ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from nightrate.operators.sizing import is_small, materialize, ensure_size_estimate

Order = Sequence[str | Column]


def with_running_total(
    df: DataFrame, by: Sequence[str], order: Order, weight: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row.

    A window sorts each group in one task, so it is used only after a size check confirms that the table is small.
    """
    df = ensure_size_estimate(df)
    if is_small(df):
        return df.withColumn(output_col, _cumulative_sum(weight, by, order))
    return with_range_partitioned_running_total(df, by, order, weight, output_col)


def with_range_partitioned_running_total(
    df: DataFrame, by: Sequence[str], order: Order, weight: Column, output_col: str
) -> DataFrame:
    """Compute `with_running_total` for groups of any size. `df` is scanned twice and materialized once.

    The table is range-partitioned by the sort order. Each partition is summed independently, then offset by the
    group's total from the preceding partitions.
    """
    # Range boundaries come from a sample, so materialize the partitioning before two branches depend on it.
    range_key = struct(*by, spark_partition_id().alias("_number"))
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", range_key)
    )
    totals_df = partitioned_df.groupBy(*by, "_range").agg(F.sum(weight).alias("_total"))
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(*by).orderBy("_range._number")
    )
    offsets_df = totals_df.select(
        "_range", (cumulative_total - col("_total")).alias("_offset")
    )
    running_total = col("_offset") + _cumulative_sum(weight, ["_range"], order)
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Order, output_col: str, dtype: str = "int"
) -> DataFrame:
    """Add 1-based row numbers within each group, in a column of type `dtype`."""
    return with_running_total(df, by, order, lit(1), output_col).withColumn(
        output_col, col(output_col).cast(dtype)
    )


def top_k(df: DataFrame, order: Order, k: int, rank_col: str) -> DataFrame:
    """Return the first `k` rows, with a 1-based rank in `rank_col`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `rank_col`.

    For `k` up to 1,000 Spark applies the limit in every task before the shuffle, so large groups are cheap.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= k)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate to the first row per key, adding `aggregates` over all of the key's rows. Null keys compare equal.

    Partial aggregation reduces the duplicates of a hot key to one row per task before the shuffle.
    """
    columns = [name for name in df.columns if name not in aggregates]
    row = struct(*(name for name in columns if name not in keys))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated_df = df.groupBy(*keys).agg(
        min_by(row, struct(*order)).alias("_row"), *agg_exprs
    )
    return deduplicated_df.select(*keys, "_row.*", *aggregates).select(
        *columns, *aggregates
    )


def _cumulative_sum(weight: Column, by: Sequence[str], order: Order) -> Column:
    window = Window.partitionBy(*by).orderBy(*order)
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
