"""DuckDB SQL equivalents of the queries in `statistics` that do not require p-values."""

from nightrate.columns import (
    COORDINATES,
    CORE_NUMERICS,
    INTERACTION_FEATURES,
    MOBILITY_SCORES,
)
from nightrate.queries.inputs_sql import (
    FULLY_SCORED,
    INDICATOR_VALUES,
    LINKED,
    MODEL_FEATURES,
    melt,
    pearson,
)

_PEARSON_R = pearson("x", "log_price")
_LINEAR_FIT = f"""
    count(*) AS n_rows,
    CASE WHEN min(x) < max(x) THEN regr_slope(log_price, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(log_price, x) END AS intercept,
    {_PEARSON_R} AS r, min(x) AS x_min, max(x) AS x_max"""


def _top_correlations(source_sql: str) -> str:
    return f"""
        SELECT feature, count(*) AS n_pairs, {_PEARSON_R} AS r,
            row_number() OVER (ORDER BY abs({_PEARSON_R}) DESC, feature)::INT AS r_rank
        FROM {source_sql} WHERE x IS NOT NULL
        GROUP BY feature HAVING n_pairs >= 30 AND r IS NOT NULL QUALIFY r_rank <= 20"""


_CORRELATES = [
    name for name in CORE_NUMERICS + MOBILITY_SCORES if name not in COORDINATES
]
TOP_PRICE_CORRELATES = _top_correlations(
    f"(SELECT log_price, {melt(_CORRELATES)} FROM {LINKED})"
)

AMENITY_PRICE_CORRELATIONS = _top_correlations(INDICATOR_VALUES)

INTERACTION_PRICE_CORRELATIONS = f"""
    SELECT *, row_number() OVER (ORDER BY r DESC, feature)::INT AS r_rank
    FROM (
        SELECT feature, count(*) AS n_pairs, round({_PEARSON_R}, 4) AS r
        FROM (SELECT log_price, {melt(INTERACTION_FEATURES)} FROM {MODEL_FEATURES}) WHERE x IS NOT NULL GROUP BY feature)
    WHERE r IS NOT NULL"""

_MATRIX_COLUMNS = melt([*MOBILITY_SCORES, "log_price"])
SCORE_CORRELATION_MATRIX = f"""
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows, {pearson("a.x", "b.x")} AS r
    FROM (SELECT city, id, {_MATRIX_COLUMNS} FROM {FULLY_SCORED}) a
    JOIN (SELECT city, id, {_MATRIX_COLUMNS} FROM {FULLY_SCORED}) b USING (city, id)
    GROUP BY 1, 2"""

CITY_SCORE_CORRELATIONS = f"""
    WITH found AS (
        SELECT city, count(*) AS n_rows,
            CASE WHEN count(*) > 10 THEN {pearson("walkscore", "log_price")} END AS r_walk,
            CASE WHEN count(*) > 10 THEN {pearson("transit_score", "log_price")} END AS r_transit,
            CASE WHEN count(*) > 10 THEN {pearson("bike_score", "log_price")} END AS r_bike
        FROM {FULLY_SCORED} GROUP BY city)
    SELECT city, coalesce(n_rows, 0) AS n_rows, r_walk, r_transit, r_bike,
        CASE greatest(abs(r_walk), abs(r_transit), abs(r_bike), 0)
            WHEN coalesce(abs(r_walk), 0) THEN 'walkscore' WHEN abs(r_transit) THEN 'transit_score'
            ELSE 'bike_score' END AS best_score
    FROM (SELECT DISTINCT city FROM listings) LEFT JOIN found USING (city)"""

SCORE_TREND_LINES = f"""
    SELECT city, feature, {_LINEAR_FIT}
    FROM (SELECT city, log_price, {melt(MOBILITY_SCORES)} FROM {FULLY_SCORED})
    GROUP BY city, feature HAVING count(*) >= 10"""

SUPERHOST_REVIEW_TRENDS = f"""
    SELECT host_is_superhost, {_LINEAR_FIT}
    FROM (SELECT *, review_scores_rating AS x FROM listings) GROUP BY host_is_superhost"""
