"""Helpers for selecting columns, aligning schemas, and unioning and unpivoting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, get, lit, posexplode_outer
from pyspark.sql.types import NumericType

from nightrate.columns import OVERALL
from nightrate.functions.expressions import double_array, quoted, string_array_literal
from nightrate.sources.tables import create_local_dataframe


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `df`, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns that are not in `exclude`."""
    excluded = set(exclude)
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in excluded]


def add_missing_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each column in `schema` that is missing from `df`."""
    columns = set(df.columns)
    null_exprs = [
        f"cast(null as {dtype}) as {quoted(name)}"
        for name, dtype in schema.items()
        if name not in columns
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in `schema`, in order, filling missing columns with nulls."""
    cast_exprs = [
        f"cast({quoted(name)} as {dtype}) as {quoted(name)}"
        for name, dtype in schema.items()
    ]
    return add_missing_columns(df, schema).selectExpr(*cast_exprs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_complete(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return expr(" and ".join(f"{quoted(name)} is not null" for name in columns))


def complete_cases(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, the filter is pushed down to the file scan."""
    return df.filter(is_complete(columns))


def melt_numeric(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    to: str = "feature",
) -> DataFrame:
    """Unpivot numeric columns into (`id_cols`..., `to`, value) rows, so one aggregation covers them all."""
    # Build the array in a separate projection so the explode uses codegen even for wide rows.
    packed_df = df.select(*id_cols, double_array(columns).alias("_values"))
    long_df = packed_df.select(
        *id_cols, posexplode_outer("_values").alias("_place", "value")
    ).filter(lit(bool(columns)))
    return long_df.select(
        *id_cols, get(string_array_literal(columns), "_place").alias(to), "value"
    )


def with_overall_scope(df: DataFrame, group_col: str) -> DataFrame:
    """Emit each row twice: once with `scope` set to its `group_col` value and once with `Overall`.

    Also appends an `Overall` row whose other columns are null. Aggregates ignore the nulls, and the row keeps
    the grand total in the result when the input is empty, unlike `rollup`.
    """
    scoped_df = df.withColumn("scope", explode(array(col(group_col), lit(OVERALL))))
    return union_by_name(
        [
            scoped_df,
            create_local_dataframe(df.sparkSession, [(OVERALL,)], "scope string"),
        ]
    )


def add_missing_summary_rows(
    summary_df: DataFrame, names: Iterable[str], key: str
) -> DataFrame:
    """Pad an aggregate of `melt_numeric` output with a row of nulls for each of `names` that had no input rows."""
    return create_local_dataframe(
        summary_df.sparkSession, [(name,) for name in names], f"{key} string"
    ).join(summary_df, key, "left")
