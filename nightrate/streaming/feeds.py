"""Parquet streaming sources with explicit schemas, and helpers for running queries with the `availableNow` trigger."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import hour, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from nightrate.columns import COORDINATES, LISTING_KEY, RAW_TYPES
from nightrate.functions.expressions import to_ddl_schema
from nightrate.listings.requests import FORM
from nightrate.operators.sizing import effective_parallelism
from nightrate.sources import storage
from nightrate.sources.tables import TableFolder

BatchHandler = Callable[[DataFrame, int], object]

# The streaming jobs don't need the long text columns of raw listings.
STREAMED_RAW_COLUMNS = (
    "ingest_seq",
    *LISTING_KEY,
    "host_id",
    *COORDINATES,
    "room_type",
    "accommodates",
    "price",
)
FEED_SCHEMAS = {
    "snapshot_files": "file_path string, landed_at timestamp_ntz, file_bytes binary",
    "listings_raw": to_ddl_schema(
        {name: RAW_TYPES[name] for name in STREAMED_RAW_COLUMNS}
        | {"scraped_at": "timestamp_ntz"}
    ),
    "score_responses": (
        "response_id bigint, cell_lat bigint, cell_lon bigint, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "quote_requests": (
        "request_id bigint, requested_at timestamp_ntz, neighbourhood string, "
        + to_ddl_schema({name: field.kind for name, field in FORM.items()})
    ),
}
REPLAY_BATCHES = 3


def read_feed_stream(
    spark: SparkSession, feed: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in `folder` using the schema declared for `feed`."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(folder))


def replay_as_stream(
    tables: TableFolder, feed: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in micro-batches. If it has too few files, stream a copy split into smaller files."""
    spark, folder = tables.spark, tables.path(feed)
    source_df = spark.read.schema(FEED_SCHEMAS[feed]).parquet(folder)
    n_files = len(source_df.inputFiles())
    if n_files < n_batches:
        folder = storage.new_scratch_path(spark, f"{feed}-feed")
        n_target_files = n_batches * effective_parallelism(source_df)
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / n_target_files)
        ).parquet(folder)
        n_files = len(spark.read.schema(source_df.schema).parquet(folder).inputFiles())
    return read_feed_stream(spark, feed, folder, math.ceil(n_files / n_batches))


def event_hour(timestamp_col: str) -> Column:
    """Return an event's (date, hour), which is stable across redeliveries and session time zones."""
    return struct(to_date(timestamp_col), hour(timestamp_col))


def start(
    stream: DataFrame,
    out: TableFolder,
    job_name: str,
    process_batch: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, batch_id)` for each available micro-batch.

    The query resumes from the job's checkpoint in `out`. After a restart, the last batch may be replayed with the same ID.
    """
    checkpoint_path = storage.join_path(out.root, "_checkpoints", job_name)
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(availableNow=True)
        .foreachBatch(storage.scratch_scope()(process_batch))
        .start()
    )


def run_until_caught_up(
    stream: DataFrame, out: TableFolder, job_name: str, process_batch: BatchHandler
) -> None:
    """Start a streaming job and block until it has processed all available data."""
    start(stream, out, job_name, process_batch).awaitTermination()
