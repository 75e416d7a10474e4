"""Loaders for the input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.listings.cleaning import with_missing_columns
from nightrate.listings.mobility import join_mobility_scores
from nightrate.sources.score_cache import ScoreCache
from nightrate.sources.tables import TableFolder


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table `name` from `data_dir`."""
    return TableFolder(spark, data_dir).read(name)


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the combined raw snapshots."""
    return load_table(spark, data_dir, "listings_raw")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned listings."""
    return with_missing_columns(load_table(spark, data_dir, "listings"))


def score_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cached mobility scores per grid cell, or an empty DataFrame if none are stored."""
    return ScoreCache(spark, TableFolder(spark, data_dir).path("score_cache")).read()


def linked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned listings joined with their mobility scores."""
    return join_mobility_scores(listings(spark, data_dir), score_cache(spark, data_dir))
