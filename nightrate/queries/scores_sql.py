"""DuckDB SQL equivalents of the queries in `scores`."""

from nightrate.queries.inputs_sql import (
    CACHE_CELLS,
    CELL_CENTRE,
    FIRST_SUCCESSFUL_RESPONSES,
    LINKED,
    PARSED_RESPONSES,
    cell,
)

PENDING_SCORE_CELLS = f"""
    SELECT cell_lat, cell_lon, {CELL_CENTRE}, count(*) AS n_listings
    FROM (SELECT {cell()} FROM listings) ANTI JOIN {CACHE_CELLS} USING (cell_lat, cell_lon)
    WHERE cell_lat IS NOT NULL GROUP BY cell_lat, cell_lon"""

PARSE_SCORE_RESPONSES = f"SELECT * EXCLUDE (fetched_at) FROM {PARSED_RESPONSES}"

BACKFILL_SCORE_CACHE = f"""
    SELECT cell_lat, cell_lon,
        CASE WHEN response_id IS NOT NULL
            THEN ceil(row_number() OVER (ORDER BY fetched_at NULLS LAST, response_id) / 4900)::INT END AS run_no,
        walkscore, transit_score, bike_score, status
    FROM ({PENDING_SCORE_CELLS}) LEFT JOIN {FIRST_SUCCESSFUL_RESPONSES} USING (cell_lat, cell_lon)"""

REFRESH_SCORE_CACHE = f"""
    SELECT cell_lat, cell_lon, snapped_lat, snapped_lon, walkscore, transit_score, bike_score, status,
        false AS is_new
    FROM {CACHE_CELLS}
    UNION ALL
    SELECT cell_lat, cell_lon, {CELL_CENTRE}, walkscore, transit_score, bike_score, status, true
    FROM ({BACKFILL_SCORE_CACHE}) WHERE run_no = 1"""

LINK_MOBILITY_SCORES = (
    f"SELECT city, id, {cell()}, walkscore, transit_score, bike_score FROM {LINKED}"
)

SCORE_COVERAGE = f"""
    SELECT coalesce(city, 'Overall') AS scope, count(*) AS n_listings, count(walkscore) AS n_walk,
        count(transit_score) AS n_transit, count(bike_score) AS n_bike,
        count(walkscore) / nullif(count(*), 0) AS hit_rate, count(walkscore) > 100 AS is_usable
    FROM {LINKED} GROUP BY ROLLUP (city)"""
