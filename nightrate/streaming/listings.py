"""Streaming jobs for snapshot files and raw listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, to_date, when

from nightrate.columns import LISTING_KEY, PRICE, SNAPSHOT_TYPES
from nightrate.functions.expressions import to_ddl_schema
from nightrate.listings.screening import has_capacity, has_price, with_price
from nightrate.operators.joins import lookup_join
from nightrate.operators.ranking import first_row_per_key
from nightrate.operators.reshape import union_by_name
from nightrate.operators.sizing import spread
from nightrate.session import session_setting
from nightrate.sources import snapshots
from nightrate.sources.tables import TableFolder, apply_types, read_or_empty
from nightrate.streaming.feeds import run_until_caught_up, start
from nightrate.streaming.sinks import UpsertTable

# The price aggregation state is only one row per city and day, and each state partition writes a file per batch.
PRICE_STATE_PARTITIONS = 2


def ingest_snapshots(files: DataFrame, out: TableFolder) -> DataFrame:
    """Upsert records into `combined`, keeping the most preferred file received for each delivery and city."""
    file_key = [*snapshots.SNAPSHOT_KEY, "preference"]

    def filter_to_preferred_files(df: DataFrame) -> DataFrame:
        sentinels_df = df.filter(col("record_no") == 0)
        preferred_df = sentinels_df.groupBy(*snapshots.SNAPSHOT_KEY).agg(
            F.min("preference").alias("preference")
        )
        return lookup_join(df, preferred_df, file_key, "left_semi")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = snapshots.snapshot_files(batch_df.select("file_path", "file_bytes"))
        # Add a sentinel row (record_no 0) per file, so that even an empty file can supersede another.
        sentinels_df = files_df.select(
            *file_key, lit(0).cast("bigint").alias("record_no")
        )
        raw_df = snapshots.read_records(spread(files_df), keep=["preference"])
        # One file can hold most of a batch, so repartition before casting and writing to avoid skew.
        raw_df = raw_df.repartition(*snapshots.RECORD_KEY)
        # The explicit record_no > 0 filter lets Spark find the sentinel rows without parsing any files.
        table.upsert(
            union_by_name(
                [
                    apply_types(raw_df, SNAPSHOT_TYPES).filter(col("record_no") > 0),
                    sentinels_df,
                ]
            ),
            batch_id,
        )

    table = UpsertTable(
        out.subfolder("combined"),
        to_ddl_schema({**snapshots.RECORD_TYPES, "preference": "int"}),
        filter_to_preferred_files,
    )
    run_until_caught_up(files, out, "ingest_snapshots", process_batch)
    return table.read().filter(col("record_no") > 0).drop("preference")


def first_seen_listings(raw: DataFrame, out: TableFolder) -> DataFrame:
    """Upsert each listing's earliest valid row by `ingest_seq` into `first_seen`, along with its valid row count."""
    valid_df = with_price(raw).filter(has_price() & has_capacity())
    observations_df = valid_df.select(
        "ingest_seq",
        *LISTING_KEY,
        "host_id",
        "room_type",
        "accommodates",
        PRICE,
        lit(1).cast("bigint").alias("n_seen"),
    )
    table = UpsertTable(
        out.subfolder("first_seen"),
        observations_df.schema,
        lambda df: first_row_per_key(
            df, LISTING_KEY, ["ingest_seq"], n_seen=F.sum("n_seen")
        ),
    )
    run_until_caught_up(observations_df, out, "first_seen_listings", table.upsert)
    return table.read()


def city_price_stats(raw: DataFrame, out: TableFolder) -> DataFrame:
    """Update `city_price_stats` with the count, mean, stddev, min and max of prices per city and scrape day."""
    price = when(has_price(), col(PRICE))
    timestamped_df = with_price(raw).filter(col("scraped_at").isNotNull())
    stats_df = timestamped_df.groupBy(
        "city", to_date("scraped_at").alias("scrape_day")
    ).agg(
        count("*").alias("n_rows"),
        count(price).alias("n_priced"),
        avg(price).alias("mean_price"),
        stddev_samp(price).alias("std_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    table_name = "city_price_stats"
    with session_setting(
        out.spark, "spark.sql.shuffle.partitions", str(PRICE_STATE_PARTITIONS)
    ):
        query = start(
            stats_df,
            out,
            table_name,
            lambda batch_df, _: out.write(table_name, batch_df),
            "complete",
        )
    query.awaitTermination()
    return read_or_empty(out.spark, out.path(table_name), stats_df.schema)
