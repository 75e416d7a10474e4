"""Helpers for building small tables and comparing results."""

import os
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightrate.models.bagging import bootstrap_counts
from nightrate.models.full_trees import grow_tree
from nightrate.models.trees import Tree


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as `sf0.001`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the test tables, one subfolder per scale."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def fit_bagged_tree(x: np.ndarray, y: np.ndarray, tree_index: int) -> Tree:
    """Fit a fully grown tree on a bootstrap sample. Feature values must be small integers."""
    sample_counts = bootstrap_counts(np.arange(len(y)), tree_index)
    return grow_tree(
        x[sample_counts > 0],
        y[sample_counts > 0],
        sample_counts[sample_counts > 0],
        np.arange(x.shape[1]),
    )


def run_duckdb_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (_sorted_columns(table) for table in (actual, expected))
    assert list(actual) == list(expected)
    for name, values in actual.items():
        assert len(values) == len(
            expected[name]
        ), f"{len(values)} rows instead of {len(expected[name])}"
        if any(isinstance(value, float) for value in values):
            assert [value is None for value in values] == [
                value is None for value in expected[name]
            ], name
            arrays = (np.array(column, float) for column in (values, expected[name]))
            np.testing.assert_allclose(
                *arrays, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert values == expected[name], name


def _sorted_columns(table: DataFrame | pa.Table) -> dict[str, list]:
    """Return values by column, sorting rows by non-float columns first so rounding errors can't reorder them."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = table.to_pydict()
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(table[name].type)
    )
    row_order = sorted(
        range(len(table)),
        key=lambda row: _sort_key([columns[name][row] for name in sort_columns]),
    )
    return {
        name: [values[row] for row in row_order] for name, values in columns.items()
    }


def _sort_key(row: Sequence) -> list[tuple]:
    return [(0,) if value is None else (1, value) for value in row]
