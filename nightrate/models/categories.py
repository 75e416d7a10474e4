"""Categorical encoding using dictionaries fitted on the training data."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from nightrate.columns import UNKNOWN
from nightrate.operators.joins import lookup_join
from nightrate.operators.ranking import with_row_numbers
from nightrate.operators.sizing import materialize_summary

UNSEEN_CODE = -1


def fit_dictionary(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (feature, category, tree_code), indexing each column's sorted values from 0. Nulls map to `Unknown`."""
    values = (
        train_df.unpivot([], list(columns), "feature", "category")
        .fillna({"category": UNKNOWN})
        .distinct()
    )
    indexed = with_row_numbers(values, ["feature"], ["category"], "tree_code")
    return materialize_summary(indexed.withColumn("tree_code", col("tree_code") - 1))


def with_dictionary_entries(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each column to its dictionary entry, for use by `entry_field_sql` and `code`."""
    for name in columns:
        entries = dictionary.filter(col("feature") == name).select(
            col("category").alias("_category"), struct("*").alias(f"_{name}_entry")
        )
        df = lookup_join(
            df.withColumn("_category", coalesce(name, lit(UNKNOWN))),
            entries,
            ["_category"],
        )
    return df.drop("_category")


def entry_field_sql(name: str, field: str, default: float) -> str:
    """Return SQL for a field of the row's dictionary entry, falling back to `default` for unseen categories."""
    return f"coalesce(_{name}_entry.{field}, {default})"


def code(name: str) -> str:
    """Return SQL for the ordinal code of the row's category."""
    return entry_field_sql(name, "tree_code", UNSEEN_CODE)


def codes(columns: Sequence[str]) -> Column:
    """Return the ordinal codes of the row's categories as an array column."""
    return expr(f"array({', '.join(map(code, columns))})")


def sizes(dictionary: DataFrame, columns: Sequence[str]) -> list[int]:
    """Return the number of dictionary categories for each column."""
    counts = dict(dictionary.groupBy("feature").count().collect())
    return [counts.get(name, 0) for name in columns]


def one_hot_layout(dictionary: DataFrame, columns: Sequence[str]) -> tuple[Column, int]:
    """Return the row's active one-hot indices and the total encoding width. Unseen categories set no index."""
    *offsets, width = accumulate(sizes(dictionary, columns), initial=0)
    indices = (
        f"{offset} + _{name}_entry.tree_code"
        for name, offset in zip(columns, offsets, strict=True)
    )
    return expr(f"array_compact(array({', '.join(indices)}))"), width
