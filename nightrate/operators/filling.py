"""Impute missing values and limit the cardinality of categorical columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when

from nightrate.columns import OTHER
from nightrate.operators.joins import lookup_join
from nightrate.operators.quantiles import medians
from nightrate.operators.reshape import melt_numeric


def group_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each column's exact median as `median_<name>`, with one row per group that has a non-null value."""
    medians_df = medians(
        melt_numeric(df, columns, by), "value", [*by, "feature"], "median"
    )
    pivot_exprs = [
        F.max(when(col("feature") == name, col("median"))).alias(f"median_{name}")
        for name in columns
    ]
    return medians_df.groupBy(*by).agg(*pivot_exprs)


def impute_group_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], medians_df: DataFrame
) -> DataFrame:
    """Fill nulls from `medians_df`, the output of `group_medians`. Rows with a null group key are not imputed."""
    imputed = {name: coalesce(name, f"median_{name}") for name in columns}
    return lookup_join(df, medians_df, by).withColumns(imputed).select(df.columns)


def most_frequent_values(df: DataFrame, column: str, k: int) -> list[str]:
    """Return the `k` most frequent non-null values of a column, breaking ties by ascending value."""
    counts_df = df.filter(col(column).isNotNull()).groupBy(column).count()
    return [
        row[column]
        for row in counts_df.orderBy(desc("count"), column).limit(k).collect()
    ]


def restrict_categories(category: Column, allowed: Iterable[str]) -> Column:
    """Replace nulls and categories not in `allowed` with `Other`."""
    return when(category.isin(list(allowed)), category).otherwise(OTHER)
