"""Readers and writers for Parquet tables, CSV tables and folders of named tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightrate.functions.parsing import parse_as
from nightrate.sources import storage

# RFC 4180: quotes inside a field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_SUFFIXES = (".csv", ".csv.gz")


@dataclass(frozen=True)
class TableFolder:
    """A folder that stores each table as `<name>.parquet`, so downstream jobs can read it by name."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "TableFolder":
        """Return an empty TableFolder at a unique path on shared storage."""
        return cls(spark, storage.new_scratch_path(spark, prefix))

    def subfolder(self, name: str) -> "TableFolder":
        """Return a TableFolder for the subfolder `name`."""
        return TableFolder(self.spark, storage.join_path(self.root, name))

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return storage.join_path(self.root, f"{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether the table `name` exists."""
        return storage.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the table `name`, raising FileNotFoundError if it does not exist."""
        return read_table(self.spark, self.path(name))

    def read_optional(self, name: str) -> DataFrame | None:
        """Read the table `name`, or return None if it does not exist."""
        return self.read(name) if self.has(name) else None

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` and read it back, so downstream steps don't recompute it."""
        (df.coalesce(1) if df.isLocal() else df).write.mode("overwrite").parquet(
            self.path(name)
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))


def read_table(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV or Parquet based on the file extension. `column_types` applies only to CSV."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(
            f"There is no table at {path}. Run the job that writes it first."
        )
    if str(path).rstrip("/").endswith(CSV_SUFFIXES):
        return read_csv(spark, path, column_types or {})
    return spark.read.parquet(str(path))


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read plain or gzipped CSV files with the same header. Columns not in `column_types` remain strings."""
    return apply_types(
        spark.read.options(**CSV_DIALECT).csv(str(path), multiLine=True), column_types
    )


def apply_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types by name. Values that fail to parse become null."""
    return df.withColumns(
        {
            name: parse_as(col(name), column_types[name])
            for name in df.columns
            if column_types.get(name, "string") != "string"
        }
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame with `schema` if it does not exist."""
    if storage.exists(spark, path):
        return spark.read.schema(schema).parquet(str(path))
    return create_local_dataframe(spark, [], schema)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few local rows, such as parameters or a report."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def export_csv(
    df: DataFrame, partition_col: str, folder: TableFolder, name: str
) -> DataFrame:
    """Overwrite the export `name` with CSV files partitioned by `partition_col`, and read them back.

    All values round-trip, except that empty strings are read back as null. Each file retains the partition
    column, so it can be used on its own.
    """
    path = folder.subfolder(name).root
    # An explicit line separator stops the reader from auto-detecting one and normalizing line breaks inside fields.
    dialect = {**CSV_DIALECT, "lineSep": "\n"}
    writer = (
        df.withColumn("part", col(partition_col))
        .write.mode("overwrite")
        .partitionBy("part")
    )
    writer.options(**dialect, partitionOverwriteMode="static").csv(path, quoteAll=True)
    reader = folder.spark.read.schema(df.schema).options(**dialect)
    return reader.csv(path, multiLine=True, recursiveFileLookup=True, mode="FAILFAST")
