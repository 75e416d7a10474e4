"""Queries for price correlations, trend lines and hypothesis tests."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.listings import prices, profiles, walkability
from nightrate.queries import inputs


def price_correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether amenity count and rating correlate with log price, and fit their trend lines."""
    return prices.price_correlation_tests(inputs.listings(spark, data_dir))


def top_price_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 numeric features most correlated with log price."""
    return profiles.top_price_correlates(inputs.linked_listings(spark, data_dir))


def amenity_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 amenities most correlated with log price."""
    return profiles.amenity_price_correlations(inputs.listings(spark, data_dir))


def interaction_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each of the eight interaction features with log price."""
    return profiles.interaction_price_correlations(
        inputs.linked_listings(spark, data_dir)
    )


def score_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the mobility scores and log price."""
    return walkability.score_correlation_matrix(inputs.linked_listings(spark, data_dir))


def city_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each mobility score with log price per city, and identify the most strongly correlated score."""
    return walkability.city_score_correlations(inputs.linked_listings(spark, data_dir))


def score_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log price on each mobility score per city."""
    return walkability.score_trend_lines(inputs.linked_listings(spark, data_dir))


def superhost_review_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log price on rating, separately for superhosts and other hosts."""
    return prices.superhost_review_trends(inputs.listings(spark, data_dir))


def superhost_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the superhost price premium, overall and per city, and report the effect size."""
    return prices.superhost_welch_test(inputs.listings(spark, data_dir))


def walkability_tier_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANOVA of walkability across the low, middle and high price tiers."""
    return walkability.walkability_tier_anova(inputs.linked_listings(spark, data_dir))


def walkability_tier_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Tukey's test for pairwise differences in walkability between price tiers."""
    return walkability.walkability_tier_tukey(inputs.linked_listings(spark, data_dir))


def city_price_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANOVA of entire-home prices across cities."""
    return prices.city_price_anova(inputs.listings(spark, data_dir))


def city_price_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Tukey's test for pairwise differences in entire-home prices between cities."""
    return prices.city_price_tukey(inputs.listings(spark, data_dir))
