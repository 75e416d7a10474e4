"""Spatial grid used to key mobility scores.

Cells are identified by integer indexes, because rounded doubles are not reliable join keys.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

# Cell size in degrees: about 110 m of latitude.
CELL_DEGREES = 0.001


def cell_index_columns(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> dict[str, Column]:
    """Return `cell_lat` and `cell_lon`, rounding half to even. Both are null if either coordinate is null."""
    has_coordinates = col(lat_col).isNotNull() & col(lon_col).isNotNull()
    return {
        index_col: when(
            has_coordinates, rint(col(coordinate_col) / CELL_DEGREES).try_cast("bigint")
        )
        for index_col, coordinate_col in (("cell_lat", lat_col), ("cell_lon", lon_col))
    }


def cell_centre_columns() -> dict[str, Column]:
    """Return the coordinates of the cell centre as `snapped_lat` and `snapped_lon`."""
    return {
        "snapped_lat": col("cell_lat") * CELL_DEGREES,
        "snapped_lon": col("cell_lon") * CELL_DEGREES,
    }
