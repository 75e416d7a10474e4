"""Shared DuckDB subqueries and SQL clause builders."""

from collections.abc import Iterable

from nightrate.columns import INTERACTION_FEATURES


def cell(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Build the SELECT expressions for the grid cell indices `cell_lat` and `cell_lon`."""
    has_coordinates = f"{latitude} IS NOT NULL AND {longitude} IS NOT NULL"
    return f"""
        CASE WHEN {has_coordinates} THEN round_even({latitude} / 0.001::DOUBLE, 0)::BIGINT END AS cell_lat,
        CASE WHEN {has_coordinates} THEN round_even({longitude} / 0.001::DOUBLE, 0)::BIGINT END AS cell_lon"""


def melt(columns: Iterable[str], data_type: str = "DOUBLE") -> str:
    """Build the SELECT expressions that unpivot `columns` into (`feature`, `x`) rows."""
    labels = ", ".join(f"'{name}'" for name in columns)
    values = ", ".join(f"{name}::{data_type}" for name in columns)
    return f"unnest([{labels}]) AS feature, unnest([{values}]) AS x"


def pearson(x: str, y: str) -> str:
    """Build an expression for the Pearson correlation of two columns, null if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


CACHE_CELLS = f"(SELECT {cell('snapped_lat', 'snapped_lon')}, * FROM score_cache)"
PRODUCT_ITEMS = ", ".join(
    f"{left}::DOUBLE * {right} AS {name}"
    for name, (left, right) in INTERACTION_FEATURES.items()
)


def join_scores(listings: str) -> str:
    """Build a subquery that left-joins `listings` to the cached mobility scores by grid cell."""
    return f"""(
        SELECT l.* EXCLUDE (cell_lat, cell_lon), c.walkscore, c.transit_score, c.bike_score
        FROM (SELECT *, {cell()} FROM {listings}) l
        LEFT JOIN {CACHE_CELLS} c ON l.cell_lat = c.cell_lat AND l.cell_lon = c.cell_lon AND c.status = 1)"""


LINKED = join_scores("listings")
FULLY_SCORED = (
    f"(SELECT * FROM {LINKED} WHERE walkscore + transit_score + bike_score IS NOT NULL)"
)
SPLIT_HASH = "('0x' || md5('42:split:' || city || ':' || id)[:15])::BIGINT"
MODEL_FEATURES = (
    f"(SELECT *, {PRODUCT_ITEMS}, {SPLIT_HASH} % 5 = 0 AS is_test FROM {LINKED})"
)
INDICATOR_VALUES = """(
    UNPIVOT (SELECT log_price, COLUMNS(lambda c: starts_with(c, 'amenity_') AND c <> 'amenity_count') FROM listings)
    ON COLUMNS(* EXCLUDE (log_price)) INTO NAME feature VALUE x)"""

SPACE = r"[\t-\r\x{85}\p{Z}]"
PRICED = rf"""(
    SELECT *, nullif(nullif(TRY_CAST(regexp_extract(
        regexp_replace(price, '[$,]', '', 'g'), '^{SPACE}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){SPACE}*$', 1
    ) AS DOUBLE), 'inf'), '-inf') AS price_usd
    FROM listings_raw)"""


def _extract_response_number(json_path: str) -> str:
    is_number = f"json_type(reply, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"(CASE WHEN {is_number} THEN json_extract_string(reply, '{json_path}') END)::DOUBLE"


PARSED_RESPONSES = f"""(
    SELECT response_id, cell_lat, cell_lon, fetched_at,
        CASE WHEN reply IS NOT NULL THEN 'answer' WHEN http_status = 429 THEN 'rate_limited' ELSE 'error' END
            AS outcome,
        trunc({_extract_response_number("$.walkscore")})::BIGINT AS walkscore,
        {_extract_response_number("$.transit.score")} AS transit_score,
        {_extract_response_number("$.bike.score")} AS bike_score,
        trunc({_extract_response_number("$.status")})::BIGINT AS status
    FROM (
        SELECT DISTINCT *,
            CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS reply
        FROM score_responses))"""
FIRST_SUCCESSFUL_RESPONSES = f"""(
    SELECT * FROM {PARSED_RESPONSES} WHERE outcome = 'answer'
    QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY fetched_at, response_id) = 1)"""
CELL_CENTRE = (
    "cell_lat * 0.001::DOUBLE AS snapped_lat, cell_lon * 0.001::DOUBLE AS snapped_lon"
)
