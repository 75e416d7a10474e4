"""Market analysis queries: prices by city, size and location, and the reports that combine them."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.listings import places, prices, scatter, walkability
from nightrate.plans import reports
from nightrate.queries import inputs
from nightrate.sources.tables import TableFolder


def market_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all market analysis tables and return their row counts."""
    cache = TableFolder(spark, data_dir).read_optional("score_cache")
    return reports.market_analysis(
        inputs.listings(spark, data_dir), cache, TableFolder.fresh(spark, "analysis")
    )


def refresh_explorer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the explorer tables and return their row counts per city."""
    cache = TableFolder(spark, data_dir).read_optional("score_cache")
    return reports.explorer_tables(
        inputs.listings(spark, data_dir), cache, TableFolder.fresh(spark, "explorer")
    )


def city_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median and standard deviation of prices per city."""
    return prices.city_price_summary(inputs.listings(spark, data_dir))


def listing_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listing counts and price ranges per city and overall."""
    return prices.summarize_listings(inputs.listings(spark, data_dir))


def price_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price skewness before and after the log transform."""
    return prices.price_skewness(inputs.listings(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 80-bin histograms of raw and log prices."""
    return prices.price_histogram(inputs.listings(spark, data_dir))


def city_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram per city, using 60 shared bins."""
    return prices.city_price_histogram(inputs.listings(spark, data_dir))


def room_type_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate log price density by city and room type for violin plots."""
    return prices.room_type_price_density(inputs.listings(spark, data_dir))


def city_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate log price density by city for violin plots."""
    return prices.estimate_city_price_density(inputs.listings(spark, data_dir))


def price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price by city, and by city and room type."""
    return prices.price_boxes(inputs.listings(spark, data_dir))


def median_price_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price by city and bedroom count."""
    return prices.median_price_by_bedrooms(inputs.listings(spark, data_dir))


def superhost_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean prices for superhosts and other hosts in each city."""
    return prices.superhost_premium(inputs.listings(spark, data_dir))


def listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 3,000 listings for scatter plots."""
    return prices.listing_sample(inputs.listings(spark, data_dir))


def geo_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price-weighted listing density per grid cell for each city's heat map."""
    return places.geo_price_density(inputs.listings(spark, data_dir))


def map_sample_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 2,000 listings with coordinates per city for the price map."""
    return places.map_sample_per_city(inputs.listings(spark, data_dir))


def neighbourhood_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's neighbourhoods with their median coordinates, and flag the default for quotes."""
    return places.neighbourhood_directory(inputs.listings(spark, data_dir))


def approx_neighbourhood_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each neighbourhood's median coordinates in a single pass."""
    return places.approx_neighbourhood_centres(inputs.listings(spark, data_dir))


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top 15 neighbourhoods by median price."""
    return places.top_neighbourhoods(inputs.listings(spark, data_dir))


def neighbourhood_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's 15 most and 15 least expensive neighbourhoods with at least ten listings."""
    return places.neighbourhood_price_extremes(inputs.listings(spark, data_dir))


def city_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of log price and each mobility score per city."""
    return walkability.city_density_curves(inputs.linked_listings(spark, data_dir))


def score_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the three mobility scores by city."""
    return walkability.score_boxes(inputs.linked_listings(spark, data_dir))


def walkscore_price_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5,000 listings for plotting log price against walk score, with each city's trend line."""
    return walkability.walkscore_price_scatter(inputs.linked_listings(spark, data_dir))


def price_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all listings into weighted scatter points of log price against rating and each mobility score."""
    return scatter.build_price_scatter_points(inputs.linked_listings(spark, data_dir))


def bedroom_walkability_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot median price by walkability quartile and bedroom count."""
    return walkability.bedroom_walkability_pivot(
        inputs.linked_listings(spark, data_dir)
    )
