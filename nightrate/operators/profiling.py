"""Data profiling and summary statistics for many columns at a time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    posexplode,
    skewness,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from nightrate.functions.expressions import quoted, string_array_literal
from nightrate.operators.joins import lookup_join
from nightrate.operators.quantiles import QUARTILES, medians, quantiles_from_counts
from nightrate.operators.ranking import with_row_numbers, top_k
from nightrate.operators.reshape import melt_numeric, add_missing_summary_rows
from nightrate.operators.sizing import ensure_size_estimate


def is_non_constant(value: str | Column) -> Column:
    """Return an aggregate that tests for multiple distinct values. Rounding error makes a variance test unreliable."""
    return F.min(value) < F.max(value)


def column_totals(df: DataFrame, columns: Sequence[str], aggregate: str) -> DataFrame:
    """Apply an integer SQL aggregate, `count` or `sum`, to each column and return (column_name, total, n_rows)."""
    totals_sql = ", ".join(
        f"coalesce({aggregate}({quoted(name)}), 0)" for name in columns
    )
    totals_df = df.selectExpr(
        f"cast(array({totals_sql}) as array<bigint>) as total", "count(*) as n_rows"
    )
    return totals_df.select(
        inline(arrays_zip(string_array_literal(columns).alias("column_name"), "total")),
        "n_rows",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return (column_name, n_rows, n_null, is_empty, null_rank) for every column, ranked by descending null count."""
    profile_df = column_totals(df, df.columns, "count").select(
        "column_name",
        "n_rows",
        (col("n_rows") - col("total")).alias("n_null"),
        (col("total") == 0).alias("is_empty"),
    )
    return top_k(
        profile_df, [desc("n_null"), "column_name"], len(df.columns), "null_rank"
    )


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, category, n_rows, count_rank) for each non-null value of the given string columns."""
    values_df = df.unpivot([], list(columns), "column_name", "category").filter(
        col("category").isNotNull()
    )
    counts_df = values_df.groupBy("column_name", "category").agg(
        count("*").alias("n_rows")
    )
    return with_row_numbers(
        counts_df, ["column_name"], [desc("n_rows"), "category"], "count_rank"
    )


def group_summary(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return (`by`..., n_values, mean, median, std) for one column. `std` is the sample standard deviation."""
    moments_df = df.groupBy(*by).agg(
        avg(value_col).alias("mean"), stddev_samp(value_col).alias("std")
    )
    summary_df = moments_df.join(medians(df, value_col, by, "median"), list(by))
    return summary_df.select(*by, "n_values", "mean", "median", "std")


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (feature, n_values, mean, std_sample, std_population, skew) for each given column.

    `skew` is the population skewness, or null for a constant column. All-null columns still get a row.
    """
    moments_df = (
        melt_numeric(df, columns)
        .groupBy("feature")
        .agg(
            count("value").alias("n_values"),
            when(is_non_constant("value"), avg("value"))
            .otherwise(F.min("value"))
            .alias("mean"),
            (stddev_samp("value") * is_non_constant("value").cast("int")).alias(
                "std_sample"
            ),
            (stddev_pop("value") * is_non_constant("value").cast("int")).alias(
                "std_population"
            ),
            when(is_non_constant("value"), skewness("value")).alias("skew"),
        )
    )
    return add_missing_summary_rows(moments_df, columns, "feature").fillna(
        {"n_values": 0}
    )


def describe(
    df: DataFrame, columns: Sequence[str], interpolate: bool = True
) -> DataFrame:
    """Compute each column's counts, mean, sample standard deviation, min, max and exact quartiles in one scan."""
    value, n = col("value"), col("n")
    counts_df = ensure_size_estimate(
        melt_numeric(df, columns).groupBy("feature", "value").agg(count("*").alias("n"))
    )
    n_values = F.sum(when(value.isNotNull(), n))
    means_df = counts_df.groupBy("feature").agg(
        (F.sum(value * n) / n_values).alias("mean_value")
    )
    sum_squares = F.sum(n * (value - col("mean_value")) ** 2)
    moments_df = (
        lookup_join(counts_df, means_df, ["feature"])
        .groupBy("feature", "mean_value")
        .agg(
            F.sum(when(value.isNull(), n)).alias("n_null"),
            sqrt(
                try_divide(
                    sum_squares * is_non_constant("value").cast("int"), n_values - 1
                )
            ).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    quartiles_df = quantiles_from_counts(
        counts_df.filter(value.isNotNull()), ["feature"], QUARTILES, interpolate
    )
    summary_df = add_missing_summary_rows(
        moments_df.join(quartiles_df, "feature", "left"), columns, "feature"
    )
    return summary_df.fillna({"n_values": 0, "n_null": 0}).select(
        "feature",
        "n_values",
        "n_null",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def audit_binary_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report integer values other than 0, 1 and null as (column_name, n_bad_rows, n_bad_values, bad_values)."""
    values = expr(
        f"cast(array({', '.join(map(quoted, columns))}) as array<int>)"
    ).alias("values")
    # Invalid rows are rare, so filter for them before unpivoting the columns.
    args_sql = ", ".join(["0", "1", *map(quoted, columns)])
    invalid_rows_df = df.filter(f"greatest({args_sql}) > 1 or least({args_sql}) < 0")
    invalid_values_df = invalid_rows_df.select(
        posexplode(values).alias("place", "value")
    ).filter(~col("value").isin(0, 1))
    counts_df = invalid_values_df.groupBy(
        string_array_literal(columns)[col("place")].alias("column_name"), "value"
    ).count()
    violations_df = counts_df.groupBy("column_name").agg(
        F.sum("count").alias("n_bad_rows"),
        count("*").alias("n_bad_values"),
        sort_array(collect_list("value")).alias("bad_values"),
    )
    audit_df = add_missing_summary_rows(violations_df, columns, "column_name").fillna(
        {"n_bad_rows": 0, "n_bad_values": 0}
    )
    return audit_df.withColumn("bad_values", coalesce("bad_values", array()))
