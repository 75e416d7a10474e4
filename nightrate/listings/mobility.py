"""Join walk, transit and bike scores to listings, and find grid cells that have not been fetched yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    to_json,
    try_divide,
    try_variant_get,
    when,
)

from nightrate.columns import CELL_KEY, COORDINATES, MOBILITY_SCORES
from nightrate.functions.grid import cell_centre_columns, cell_index_columns
from nightrate.functions.parsing import parse_complete_json
from nightrate.operators.joins import lookup_join
from nightrate.operators.reshape import complete_cases, with_overall_scope

# Fields the score API returns for a cell, and their data types in the cache.
RESPONSE_TYPES = {
    "walkscore": "bigint",
    "transit_score": "double",
    "bike_score": "double",
    "status": "bigint",
}
API_SUCCESS_STATUS = 1
# Maximum valid responses per run, kept safely below the API quota of 5,000 calls a day.
API_CALL_BUDGET = 4_900
RESPONSE_SORT_COLUMNS = ("fetched_at", "response_id")
MIN_USABLE_LISTINGS = 100

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_cache_cells(score_cache: DataFrame) -> DataFrame:
    """Add integer grid cell indices to the score cache, derived from its snapped coordinates."""
    return score_cache.withColumns(cell_index_columns("snapped_lat", "snapped_lon"))


def join_mobility_scores(listings: DataFrame, score_cache: DataFrame) -> DataFrame:
    """Join the three mobility scores by grid cell. Scores are null unless the cell is cached with a success status."""
    scores = (
        with_cache_cells(score_cache)
        .filter(col("status") == API_SUCCESS_STATUS)
        .select(*CELL_KEY, *MOBILITY_SCORES)
    )
    return lookup_join(
        listings.withColumns(cell_index_columns()), scores, CELL_KEY
    ).drop(*CELL_KEY)


def score_coverage(linked: DataFrame) -> DataFrame:
    """Count listings with each score, per city and overall, and flag whether there are enough to analyse."""
    counts = (
        with_overall_scope(linked, "city")
        .groupBy("scope")
        .agg(
            count("city").alias("n_listings"),
            count("walkscore").alias("n_walk"),
            count("transit_score").alias("n_transit"),
            count("bike_score").alias("n_bike"),
        )
    )
    return counts.withColumns(
        {
            "hit_rate": try_divide("n_walk", "n_listings"),
            "is_usable": col("n_walk") > MIN_USABLE_LISTINGS,
        }
    )


def filter_geolocated_listings(listings: DataFrame) -> DataFrame:
    """Keep listings that have both coordinates and add their grid cell indices."""
    return complete_cases(listings, COORDINATES).withColumns(cell_index_columns())


def count_listings_per_cell(listings: DataFrame) -> DataFrame:
    """Return (cell_lat, cell_lon, snapped_lat, snapped_lon, n_listings) for each cell with at least one listing."""
    cells = (
        filter_geolocated_listings(listings)
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("n_listings"))
    )
    return cells.withColumns(cell_centre_columns()).select(
        *CELL_KEY, "snapped_lat", "snapped_lon", "n_listings"
    )


def pending_cells(listings: DataFrame, score_cache: DataFrame) -> DataFrame:
    """Return the uncached cells from `count_listings_per_cell`. Cells cached with a failure status are not retried."""
    return count_listings_per_cell(listings).join(
        with_cache_cells(score_cache), list(CELL_KEY), "left_anti"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace the HTTP status and body with an `outcome` (answer, rate_limited or error) and the parsed fields."""
    schema = (
        "struct<walkscore: variant, transit: variant, bike: variant, status: variant>"
    )
    http_status = col("http_status")
    payload = col("reply")
    body = parse_complete_json(col("body"), schema, STRICT_JSON_OPTIONS)
    parsed = responses.withColumn("reply", when(http_status == HTTP_OK, body))
    error_type = when(http_status == HTTP_TOO_MANY_REQUESTS, "rate_limited").otherwise(
        "error"
    )
    outcome = when(payload.isNotNull(), "answer").otherwise(error_type)
    numeric_fields = {
        "walkscore": _extract_json_number(payload.walkscore, "$"),
        "transit_score": _extract_json_number(payload.transit, "$.score"),
        "bike_score": _extract_json_number(payload.bike, "$.score"),
        "status": _extract_json_number(payload.status, "$"),
    }
    typed_fields = {
        name: field.try_cast(RESPONSE_TYPES[name])
        for name, field in numeric_fields.items()
    }
    return parsed.withColumns({"outcome": outcome, **typed_fields}).drop(
        "http_status", "body", "reply"
    )


def summarize_calls_per_cell(responses: DataFrame) -> DataFrame:
    """Return one row per requested cell with its earliest valid response (nulls if none) and failed call count."""
    is_valid = col("outcome") == "answer"
    cells = (
        parse_responses(responses)
        .distinct()
        .groupBy(*CELL_KEY)
        .agg(
            F.min(
                when(is_valid, struct(*RESPONSE_SORT_COLUMNS, *RESPONSE_TYPES))
            ).alias("answer"),
            count_if(~is_valid).alias("n_errors"),
        )
    )
    return cells.select(*CELL_KEY, "answer.*", "n_errors")


def _extract_json_number(value: Column, path: str) -> Column:
    """Extract the number at `path`. Casting via JSON text stops numeric strings and booleans from being coerced."""
    return to_json(try_variant_get(value, path, "variant")).try_cast("double")
