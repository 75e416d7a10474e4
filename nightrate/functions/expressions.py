"""SQL string builders for expressions over hundreds of columns.

Parsing a SQL string takes a single JVM call, whereas the Column API takes several per column.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format `text` as a SQL string literal. `$` is escaped to prevent Spark's `${...}` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(number: float) -> str:
    """Format a finite number as a full-precision SQL double literal."""
    return f"({float(number)!r}D)"


def double_array(names: Iterable[str]) -> Column:
    """The named columns as one `array<double>`."""
    return expr(
        f"cast(array({', '.join(f'double({quoted(name)})' for name in names)}) as array<double>)"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal."""
    return expr(f"cast(array({', '.join(map(text_literal, values))}) as array<string>)")


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to type names."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())
