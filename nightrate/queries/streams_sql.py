"""DuckDB SQL batch equivalents of the queries in `streams`, computing their final results from the full tables."""

from nightrate.queries.inputs_sql import (
    CACHE_CELLS,
    CELL_CENTRE,
    FIRST_SUCCESSFUL_RESPONSES,
    PARSED_RESPONSES,
    PRICED,
    cell,
)
from nightrate.queries.serving_sql import PRICE_QUOTES

STREAM_FIRST_SEEN_LISTINGS = f"""
    SELECT ingest_seq, city, id, host_id, room_type, accommodates, price_usd,
        count(*) OVER (PARTITION BY city, id) AS n_seen
    FROM {PRICED} WHERE price_usd > 0 AND accommodates >= 1
    QUALIFY row_number() OVER (PARTITION BY city, id ORDER BY ingest_seq) = 1"""

STREAM_CITY_PRICE_STATS = f"""
    SELECT city, scraped_at::DATE AS scrape_day, count(*) AS n_rows, count(x) AS n_priced, avg(x) AS mean_price,
        stddev_samp(x) AS std_price, min(x) AS min_price, max(x) AS max_price
    FROM (SELECT *, CASE WHEN price_usd > 0 THEN price_usd END AS x FROM {PRICED})
    WHERE scraped_at IS NOT NULL GROUP BY ALL"""

STREAM_SCORE_CACHE = f"""
    SELECT cell_lat, cell_lon, response_id, walkscore, transit_score, bike_score, status
    FROM {FIRST_SUCCESSFUL_RESPONSES} ANTI JOIN {CACHE_CELLS} USING (cell_lat, cell_lon)
    UNION ALL
    SELECT cell_lat, cell_lon, NULL, walkscore, transit_score, bike_score, status FROM {CACHE_CELLS}"""

STREAM_PENDING_CELLS = f"""
    SELECT DISTINCT cell_lat, cell_lon, {CELL_CENTRE}
    FROM (SELECT {cell()} FROM listings_raw) ANTI JOIN {CACHE_CELLS} USING (cell_lat, cell_lon)
    WHERE cell_lat IS NOT NULL"""

STREAM_FETCH_USAGE = f"""
    SELECT fetched_at::DATE AS fetch_day, count(*) FILTER (outcome = 'answer') AS n_answers,
        count(*) FILTER (outcome = 'rate_limited') AS n_rate_limited,
        count(*) FILTER (outcome = 'error') AS n_errors, greatest(4900 - n_answers, 0) AS budget_left
    FROM {PARSED_RESPONSES} GROUP BY 1"""

STREAM_PRICE_QUOTES = f"""
    SELECT request_id, city, neighbourhood, price_boosted, range_low, range_high FROM ({PRICE_QUOTES})"""
