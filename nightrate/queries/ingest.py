"""Queries on landed snapshot files and on the combined raw table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightrate.columns import CELL_KEY, LISTING_KEY, RAW_TYPES
from nightrate.functions.grid import cell_index_columns
from nightrate.listings import deliveries
from nightrate.operators.profiling import null_profile
from nightrate.operators.sizing import spread
from nightrate.operators.sketches import approx_distinct
from nightrate.plans.ingest import ingest, land
from nightrate.queries import inputs
from nightrate.sources import snapshots
from nightrate.sources.tables import TableFolder, export_csv


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the snapshot files, ingest the preferred file per delivery and city, and return the ingested records."""
    output = TableFolder.fresh(spark, "ingest")
    return ingest(
        land(inputs.load_table(spark, data_dir, "snapshot_files"), output), output
    ).drop("ingest_seq")


def snapshot_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot file's record count, missing and extra columns, and whether it is selected for ingestion."""
    files = snapshots.snapshot_files(
        inputs.load_table(spark, data_dir, "snapshot_files")
    )
    audited = snapshots.audit_headers(
        spread(files.select("file_path", "file_bytes")), count_records=True
    )
    is_chosen = col("preference") == F.min("preference").over(
        Window.partitionBy(*snapshots.SNAPSHOT_KEY)
    )
    return snapshots.snapshot_files(audited).select(
        "file_path",
        "city",
        is_chosen.alias("is_chosen"),
        "n_records",
        "missing_columns",
        "extra_columns",
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bulk deliveries and count new, repeated and repriced listings per delivery and city."""
    output = TableFolder.fresh(spark, "ingest")
    return deliveries.summarize_delivery_changes(
        ingest(land(inputs.load_table(spark, data_dir, "bulk_files"), output), output)
    )


def export_city_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw listings as CSV partitioned by city, then read the files back."""
    raw = spread(inputs.raw_listings(spark, data_dir).select(*RAW_TYPES))
    return export_csv(raw, "city", TableFolder.fresh(spark, "export"), "city_csv")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw table and flag all-null columns."""
    return null_profile(inputs.raw_listings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing, host and grid cell counts per city and overall, for sizing downstream jobs."""
    raw = inputs.raw_listings(spark, data_dir).withColumns(cell_index_columns())
    return approx_distinct(
        raw,
        "city",
        {"n_listings": LISTING_KEY, "n_hosts": ["host_id"], "n_cells": CELL_KEY},
    )
