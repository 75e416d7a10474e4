"""Streaming jobs for the mobility score API: response caching, request queueing and usage tracking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, greatest, lit, to_date

from nightrate.columns import CELL_KEY
from nightrate.functions.expressions import to_ddl_schema
from nightrate.listings import mobility
from nightrate.operators.ranking import first_row_per_key
from nightrate.operators.reshape import conform_to_schema
from nightrate.operators.sizing import ensure_size_estimate
from nightrate.sources.tables import TableFolder
from nightrate.streaming.feeds import run_until_caught_up, event_hour
from nightrate.streaming.sinks import UpsertTable, DeduplicatedLog

RESPONSE_COLUMN_TYPES = {
    "cell_lat": "bigint",
    "cell_lon": "bigint",
    "fetched_at": "timestamp_ntz",
    "response_id": "bigint",
    **mobility.RESPONSE_TYPES,
}
BEFORE_FIRST_BATCH = -1
# Queued cells are bucketed by district for deduplication. A district is a square with this many cells per side.
DISTRICT_CELLS = 100
OUTCOME_COUNTS = {
    "answer": "n_answers",
    "rate_limited": "n_rate_limited",
    "error": "n_errors",
}


def merge_answers(
    responses: DataFrame, cache: DataFrame, out: TableFolder
) -> DataFrame:
    """Seed `score_cache` from `cache`, then upsert the first successful response for each uncached cell."""
    # Seed rows have a null timestamp and nulls sort first, so responses never overwrite them.
    table = UpsertTable(
        out.subfolder("score_cache"),
        to_ddl_schema(RESPONSE_COLUMN_TYPES),
        lambda df: first_row_per_key(df, CELL_KEY, mobility.RESPONSE_SORT_COLUMNS),
    )
    table.upsert(
        conform_to_schema(mobility.with_cache_cells(cache), RESPONSE_COLUMN_TYPES),
        BEFORE_FIRST_BATCH,
    )
    successful_df = (
        mobility.parse_responses(responses)
        .filter(col("outcome") == "answer")
        .select(*RESPONSE_COLUMN_TYPES)
    )
    run_until_caught_up(successful_df, out, "merge_answers", table.upsert)
    return table.read().drop("fetched_at")


def queue_pending_cells(
    raw: DataFrame, cache: DataFrame, out: TableFolder
) -> DataFrame:
    """Append cells that contain a listing and are missing from `cache` to `score_queue`, without duplicates."""
    schema = "cell_lat bigint, cell_lon bigint, snapped_lat double, snapped_lon double"
    district = array(*(floor(col(name) / DISTRICT_CELLS) for name in CELL_KEY))
    queue = DeduplicatedLog(out.subfolder("score_queue"), schema, CELL_KEY, district)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        queue.append(
            ensure_size_estimate(
                mobility.pending_cells(batch_df, cache).drop("n_listings")
            ),
            batch_id,
        )

    run_until_caught_up(
        raw.select("latitude", "longitude"), out, "queue_pending_cells", process_batch
    )
    return queue.read()


def fetch_usage(
    responses: DataFrame, out: TableFolder, budget: int = mobility.API_CALL_BUDGET
) -> DataFrame:
    """Update `fetch_usage` with daily response counts by outcome, and return it with the remaining call budget."""
    schema = "response_id bigint, fetched_at timestamp_ntz, outcome string"
    response_log = DeduplicatedLog(
        out.subfolder("counted_responses"),
        schema,
        ["response_id"],
        event_hour("fetched_at"),
    )
    usage_table = UpsertTable(
        out.subfolder("fetch_usage"),
        to_ddl_schema(
            {"fetch_day": "date", **dict.fromkeys(OUTCOME_COUNTS.values(), "bigint")}
        ),
        lambda df: df.groupBy("fetch_day").agg(
            *(F.sum(name).alias(name) for name in OUTCOME_COUNTS.values())
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes_df = (
            mobility.parse_responses(batch_df)
            .select("response_id", "fetched_at", "outcome")
            .distinct()
        )
        new_outcomes_df = response_log.append(outcomes_df, batch_id)
        indicators = (
            (col("outcome") == outcome).cast("bigint").alias(name)
            for outcome, name in OUTCOME_COUNTS.items()
        )
        usage_table.upsert(
            new_outcomes_df.select(
                to_date("fetched_at").alias("fetch_day"), *indicators
            ),
            batch_id,
        )

    run_until_caught_up(responses, out, "fetch_usage", process_batch)
    return usage_table.read().withColumn(
        "budget_left", greatest(budget - col("n_answers"), lit(0))
    )
