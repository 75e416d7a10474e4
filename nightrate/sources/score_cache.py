"""Persistent score cache: an append-only Parquet table with one row per grid cell."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightrate.functions.expressions import to_ddl_schema
from nightrate.functions.grid import cell_index_columns
from nightrate.operators.reshape import conform_to_schema
from nightrate.sources import storage
from nightrate.sources.tables import read_or_empty

# `run_no` is the collection run that added the row; it is null for rows from any other source.
CACHE_TYPES = {
    "snapped_lat": "double",
    "snapped_lon": "double",
    "walkscore": "bigint",
    "transit_score": "double",
    "bike_score": "double",
    "status": "bigint",
    "run_no": "int",
}


@dataclass(frozen=True)
class ScoreCache:
    """A score cache stored at `path`. Marker files alongside the data track completed collection runs."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return the currently cached rows with their cell indices, or an empty DataFrame with the same schema."""
        cached_df = read_or_empty(self.spark, self.path, to_ddl_schema(CACHE_TYPES))
        return cached_df.withColumns(cell_index_columns("snapped_lat", "snapped_lon"))

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Existing rows are never rewritten."""
        conform_to_schema(df, CACHE_TYPES).write.mode("append").parquet(self.path)

    def seed(self, df: DataFrame) -> "ScoreCache":
        """Seed this cache from another cache's rows. Idempotent, even after an interrupted attempt."""
        marker = storage.join_path(self.path, "_seeded")
        if not storage.exists(self.spark, marker):
            seed_df = df.withColumns(
                {
                    **cell_index_columns("snapped_lat", "snapped_lon"),
                    "run_no": lit(None),
                }
            )
            self.append(
                seed_df.join(self.read(), ["cell_lat", "cell_lon"], "left_anti")
            )
            storage.touch(self.spark, marker)
        return self

    def open_run(self) -> int:
        """Return the last completed run number plus one, so an interrupted run is resumed."""
        markers = storage.glob_paths(
            self.spark, storage.join_path(self.path, "_finished_run_*")
        )
        return 1 + max(
            (int(marker.rpartition("_")[2]) for marker in markers), default=0
        )

    def finish_run(self, run_no: int) -> None:
        """Mark a run as complete."""
        storage.touch(
            self.spark, storage.join_path(self.path, f"_finished_run_{run_no}")
        )
