"""DuckDB SQL equivalents of the queries in `ingest`."""

from nightrate.columns import RAW_TYPES

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}" if data_type == "string" else name
    for name, data_type in RAW_TYPES.items()
)
EXPORT_CITY_CSV = f"SELECT {_EMPTY_AS_NULL} FROM listings_raw"

RAW_COLUMN_PROFILE = """
    WITH counted AS (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM listings_raw)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values)
    SELECT column_name, n_rows, n_rows - n_values AS n_null, n_values = 0 AS is_empty,
        row_number() OVER (ORDER BY n_values, column_name)::INT AS null_rank
    FROM counted"""
