"""Queries that replay a stored table through a streaming job in micro-batches and return the final output table."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.models.store import BOOSTED, load_model
from nightrate.queries import inputs
from nightrate.sources.tables import TableFolder
from nightrate.streaming import listings, quotes, scores
from nightrate.streaming.feeds import replay_as_stream


def stream_ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest snapshot files incrementally. A late-arriving preferred file replaces the earlier file's records."""
    files = replay_as_stream(TableFolder(spark, data_dir), "snapshot_files")
    return listings.ingest_snapshots(files, TableFolder.fresh(spark, "stream-ingest"))


def stream_first_seen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid record for each listing, updated as raw rows arrive."""
    raw = replay_as_stream(TableFolder(spark, data_dir), "listings_raw")
    return listings.first_seen_listings(
        raw, TableFolder.fresh(spark, "stream-first-seen")
    )


def stream_city_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics of scraped prices per city and day."""
    raw = replay_as_stream(TableFolder(spark, data_dir), "listings_raw")
    return listings.city_price_stats(raw, TableFolder.fresh(spark, "stream-prices"))


def stream_score_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score cache merged with the first successful response for each uncached cell."""
    responses = replay_as_stream(TableFolder(spark, data_dir), "score_responses")
    cache = inputs.score_cache(spark, data_dir)
    return scores.merge_answers(
        responses, cache, TableFolder.fresh(spark, "stream-cache")
    )


def stream_pending_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each uncached grid cell once as raw listings arrive, and return the queue."""
    raw = replay_as_stream(TableFolder(spark, data_dir), "listings_raw")
    cache = inputs.score_cache(spark, data_dir)
    return scores.queue_pending_cells(
        raw, cache, TableFolder.fresh(spark, "stream-queue")
    )


def stream_fetch_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily successful, rate-limited and failed score API responses against the call budget."""
    responses = replay_as_stream(TableFolder(spark, data_dir), "score_responses")
    return scores.fetch_usage(responses, TableFolder.fresh(spark, "stream-usage"))


def stream_price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one quote from the boosted model per valid request, even with late or duplicate deliveries."""
    tables = TableFolder(spark, data_dir)
    out = TableFolder.fresh(spark, "stream-quotes")
    return quotes.answer_requests(
        replay_as_stream(tables, "quote_requests"),
        inputs.listings(spark, data_dir),
        load_model(tables, BOOSTED),
        out,
    )
