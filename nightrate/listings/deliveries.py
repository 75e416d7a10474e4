"""Change metrics for each snapshot delivery relative to earlier deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from nightrate.columns import LISTING_KEY, PRICE
from nightrate.listings.screening import with_price
from nightrate.operators.joins import lookup_join


def summarize_delivery_changes(ingested_df: DataFrame) -> DataFrame:
    """Count new listings, duplicates at the first-seen price and repriced duplicates per delivery and city.

    Cleaning keeps only a listing's first valid record, so a high repriced count means stored prices are going stale.
    Price comparison is null-safe, so unparseable prices match only each other. Null ids are counted separately.
    """
    records = with_price(ingested_df).select(
        "delivery", *LISTING_KEY, "ingest_seq", PRICE
    )
    grouped = records.filter(col("id").isNotNull()).groupBy(*LISTING_KEY)
    first_seen = grouped.agg(
        F.min("ingest_seq").alias("first_seq"),
        min_by(PRICE, "ingest_seq").alias("first_price"),
    )
    is_duplicate = col("ingest_seq") > col("first_seq")
    is_same_price = col(PRICE).eqNullSafe(col("first_price"))
    return (
        lookup_join(records, first_seen, LISTING_KEY)
        .groupBy("delivery", "city")
        .agg(
            count("*").alias("n_records"),
            count_if(~is_duplicate).alias("n_new"),
            count_if(is_duplicate & is_same_price).alias("n_same_price"),
            count_if(is_duplicate & ~is_same_price).alias("n_repriced"),
            count_if(col("id").isNull()).alias("n_without_id"),
        )
    )
