"""Pack a large set of related columns into a single array column.

Spark copies a row field by field at every join and Python step, and disables whole-stage codegen beyond 100 fields.
A packed array is copied in a single operation. Its element names are stored in the column metadata.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from nightrate.functions.expressions import quoted


def pack_array(array: Column, column: str, names: Sequence[str]) -> Column:
    """Alias `array` as `column`, storing the element `names` in its metadata."""
    return array.alias(column, metadata={"names": list(names)})


def pack(df: DataFrame, names: Sequence[str], column: str, kind: str) -> DataFrame:
    """Replace the named columns with one array of element type `kind`, filling nulls with 0."""
    if not names:
        return df
    array = expr(
        f"array({', '.join(f'coalesce(cast({quoted(name)} as {kind}), 0)' for name in names)})"
    )
    return df.select("*", pack_array(array, column, names)).drop(*names)


def packed_names(df: DataFrame, column: str) -> list[str]:
    """Return the element names of a packed column, or an empty list if `df` has no such column."""
    return df.schema[column].metadata["names"] if column in df.columns else []


def unpack(df: DataFrame, column: str) -> DataFrame:
    """Expand a packed column into one column per element, reversing `pack`."""
    elements = (
        f"{column}[{index}] as {quoted(name)}"
        for index, name in enumerate(packed_names(df, column))
    )
    return df.selectExpr("*", *elements).drop(column)


def select_elements(df: DataFrame, column: str, names: Sequence[str]) -> Column:
    """Return an array of a packed column's elements in `names` order, with 0 for missing elements."""
    indices = {name: index for index, name in enumerate(packed_names(df, column))}
    if not names:
        return F.array().cast("array<int>")
    if list(indices) == list(names):
        return col(column)
    return expr(
        f"array({', '.join(f'{column}[{indices[name]}]' if name in indices else '0' for name in names)})"
    )
