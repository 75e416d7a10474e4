"""Queries for the full cleaning job and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from nightrate.columns import (
    BOOLEAN_COLUMNS,
    LISTING_KEY,
    NEIGHBOURHOOD,
    PRICE,
    RAW_TYPES,
)
from nightrate.listings import amenities, cleaning
from nightrate.listings.screening import Screen
from nightrate.listings.summary import summarize
from nightrate.operators.profiling import group_summary, null_profile
from nightrate.operators.ranking import first_row_per_key
from nightrate.operators.reshape import conform_to_schema
from nightrate.operators.sizing import materialize, materialize_summary
from nightrate.plans.clean import clean
from nightrate.plans.ingest import land
from nightrate.plans.rebuild import snapshots_to_listings
from nightrate.queries import inputs
from nightrate.sources.snapshots import RECORD_KEY, RECORD_TYPES
from nightrate.sources.tables import TableFolder

# Listing columns that `snapshots_to_clean_table` returns in addition to the source record key.
TRACED_COLUMNS = (
    "id",
    NEIGHBOURHOOD,
    "room_type",
    "property_type",
    "accommodates",
    "bedrooms",
    "beds",
    "bathrooms",
    "bathroom_shared",
    "host_is_superhost",
    "years_as_host",
    PRICE,
    "log_price",
    "amenity_count",
    "common_amenities",
)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return its listings, with amenities as an array instead of indicator columns."""
    listings_df = clean(
        TableFolder(spark, data_dir).path("listings_raw"),
        TableFolder.fresh(spark, "clean"),
    )
    return conform_to_schema(listings_df, cleaning.CLEAN_TYPES)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a cleaning run: table size, cities, room types, amenities, value ranges and remaining nulls."""
    cleaning_result = cleaning.clean(inputs.raw_listings(spark, data_dir))
    listings_df = materialize(cleaning_result.listings.drop("common_amenities"))
    return summarize(
        cleaning_result, listings_df, materialize_summary(null_profile(listings_df))
    )


def snapshots_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean the snapshot files in one run, and return each listing with its source record key."""
    out = TableFolder.fresh(spark, "snapshots-to-listings")
    listings_df = snapshots_to_listings(
        land(inputs.load_table(spark, data_dir, "snapshot_files"), out), out
    )
    column_types = RECORD_TYPES | cleaning.CLEAN_TYPES
    return conform_to_schema(
        listings_df, {name: column_types[name] for name in RECORD_KEY + TRACED_COLUMNS}
    )


def raw_to_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw nightly prices by city, excluding invalid prices and outliers."""
    summary_df = group_summary(
        Screen(inputs.raw_listings(spark, data_dir)).fairly_priced(), PRICE, ["city"]
    )
    return summary_df.toDF("city", "n_rows", "mean_price", "median_price", "std_price")


def screen_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's price and validation result: `kept` or the first rule it fails."""
    return (
        Screen(inputs.raw_listings(spark, data_dir))
        .verdicts()
        .select("ingest_seq", *LISTING_KEY, PRICE, "verdict")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows remaining after it."""
    return Screen(inputs.raw_listings(spark, data_dir)).funnel()


def price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's exact price quartiles, IQR fences and outlier counts beyond each fence."""
    return Screen(inputs.raw_listings(spark, data_dir)).fence_report()


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's IQR fences from approximate quartiles, and the exact number of prices outside them."""
    fences_df = Screen(inputs.raw_listings(spark, data_dir), exact=False).fence_report()
    return fences_df.withColumn("n_outside", col("n_below") + col("n_above")).drop(
        "n_below", "n_above"
    )


def fill_numeric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing room counts and review metrics, and cap minimum nights, for each raw row."""
    raw_df = inputs.raw_listings(spark, data_dir)
    transform = cleaning.fit_numeric_imputer(raw_df)
    return transform(raw_df).select(
        "ingest_seq",
        *cleaning.ROOM_COUNTS,
        "minimum_nights",
        *cleaning.ZERO_FILL_COLUMNS
    )


def parse_bathrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's bathroom count and shared flag, imputing the median for unparseable counts."""
    raw_df = inputs.raw_listings(spark, data_dir)
    transform = cleaning.fit_bathrooms(raw_df)
    return transform(raw_df).select(
        "ingest_seq", "bathrooms", "bathroom_shared", "was_filled"
    )


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit room and property type cardinality, fill missing neighbourhoods and encode flags as 0/1 in the raw rows."""
    raw_df = inputs.raw_listings(spark, data_dir)
    transform = cleaning.fit_categories(raw_df)
    return transform(raw_df).select(
        "ingest_seq", "room_type", "property_type", NEIGHBOURHOOD, *BOOLEAN_COLUMNS
    )


def host_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw row's host tenure in years, imputing the median for unparseable start dates."""
    raw_df = inputs.raw_listings(spark, data_dir)
    transform = cleaning.fit_tenure(raw_df)
    return transform(raw_df).select("ingest_seq", "years_as_host", "was_filled")


def amenity_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amenities frequent enough to become indicator columns, with their counts and column names."""
    return amenities.build_vocabulary(inputs.raw_listings(spark, data_dir))


def approx_common_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common amenities with approximate counts, without aggregating the long tail of rare names."""
    return amenities.build_approx_vocabulary(inputs.raw_listings(spark, data_dir))


def amenity_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 0/1 indicator column per common amenity, and return each raw row's amenity count and list."""
    raw_df = inputs.raw_listings(spark, data_dir).select("ingest_seq", "amenities")
    indicator_names = amenities.indicator_names(amenities.build_vocabulary(raw_df))
    encoded_df = amenities.with_indicators(
        amenities.with_common_amenities(raw_df, indicator_names), indicator_names
    )
    stored_df = TableFolder.fresh(spark, "amenities").write(
        "amenity_indicators", encoded_df
    )
    return stored_df.select("ingest_seq", "amenity_count", "common_amenities")


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw listings, keeping the first row per key in ingestion order and adding the key's row count."""
    raw_df = inputs.raw_listings(spark, data_dir).select(*RAW_TYPES)
    return first_row_per_key(raw_df, LISTING_KEY, ["ingest_seq"], n_copies=count("*"))
