"""Queries for collecting mobility scores and joining them to listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightrate.columns import CELL_KEY, LISTING_KEY, MOBILITY_SCORES
from nightrate.functions.grid import cell_index_columns
from nightrate.listings import mobility
from nightrate.plans import collect_scores
from nightrate.queries import inputs
from nightrate.sources.score_cache import ScoreCache
from nightrate.sources.tables import TableFolder


def refresh_score_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector once on a copy of the cache and return the copy with new rows flagged."""
    listings = inputs.listings(spark, data_dir)
    responses = inputs.load_table(spark, data_dir, "score_responses")
    cache = _copy_score_cache(spark, data_dir)
    collect_scores.refresh(listings, responses, cache)
    is_new = col("run_no").isNotNull().alias("is_new")
    return cache.read().select(
        *CELL_KEY, "snapped_lat", "snapped_lon", *mobility.RESPONSE_TYPES, is_new
    )


def backfill_score_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the cache and return each pending cell with the quota-limited run that caches it."""
    listings = inputs.listings(spark, data_dir)
    responses = inputs.load_table(spark, data_dir, "score_responses")
    return collect_scores.backfill(
        listings, responses, _copy_score_cache(spark, data_dir)
    )


def pending_score_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells the collector would request: those that contain listings but are not cached."""
    return mobility.pending_cells(
        inputs.listings(spark, data_dir), inputs.score_cache(spark, data_dir)
    )


def parse_score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse score API responses into typed columns, classify their outcomes and deduplicate them."""
    parsed = mobility.parse_responses(
        inputs.load_table(spark, data_dir, "score_responses")
    )
    return parsed.select(
        "response_id", *CELL_KEY, "outcome", *mobility.RESPONSE_TYPES
    ).distinct()


def link_mobility_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing with its grid cell and that cell's mobility scores."""
    return (
        inputs.linked_listings(spark, data_dir)
        .withColumns(cell_index_columns())
        .select(*LISTING_KEY, *CELL_KEY, *MOBILITY_SCORES)
    )


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings with cached scores, per city and overall."""
    return mobility.score_coverage(inputs.linked_listings(spark, data_dir))


def _copy_score_cache(spark: SparkSession, data_dir: str) -> ScoreCache:
    path = TableFolder.fresh(spark, "scores").path("score_cache")
    return ScoreCache(spark, path).seed(inputs.score_cache(spark, data_dir))
