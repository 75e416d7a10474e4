"""DuckDB SQL equivalents of the queries in `serving`."""

from nightrate.columns import (
    CATEGORICALS,
    CORE_NUMERICS,
    REVIEW_SCORES,
    MOBILITY_SCORES,
)
from nightrate.queries.cleaning_sql import CLEAN_LISTINGS
from nightrate.queries.inputs_sql import (
    MODEL_FEATURES,
    PRODUCT_ITEMS,
    join_scores,
    melt,
)
from nightrate.queries.market_sql import NEIGHBOURHOOD_DIRECTORY


def _with_predictions(source_sql: str) -> str:
    """Build a subquery that adds the log price predictions `ridge`, `forest` and `boosted` to `source_sql`."""
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source_sql}),
        given AS (
            UNPIVOT (SELECT row_no, TRY_CAST(COLUMNS(* EXCLUDE (row_no)) AS DOUBLE) FROM numbered)
            ON COLUMNS(* EXCLUDE (row_no)) INTO NAME feature VALUE x),
        filled AS (
            SELECT *, if(feature IN (SELECT column_name FROM (DESCRIBE FROM {source_sql})), coalesce(x, fill_value), 0) AS v
            FROM (SELECT row_no, unnest((SELECT list(feature) FROM saved_numerics)) AS feature FROM numbered)
            JOIN saved_numerics USING (feature) LEFT JOIN given USING (row_no, feature)),
        inputs AS MATERIALIZED (
            SELECT row_no, feature, v, weight * (if(take_log, ln(1 + v), v) - center) / spread AS term FROM filled
            UNION ALL
            SELECT row_no, r.feature, coalesce(tree_code, -1), coalesce(weight, 0)
            FROM (SELECT row_no, {melt(CATEGORICALS, "VARCHAR")} FROM numbered) r
            LEFT JOIN saved_categories c ON c.feature = r.feature AND category = coalesce(x, 'Unknown')),
        walk(row_no, model, tree, node) AS (
            SELECT row_no, root.model, root.tree, 1::BIGINT
            FROM (SELECT row_no, unnest((SELECT list(t) FROM saved_trees t WHERE node = 1)) AS root FROM numbered)
            UNION ALL
            SELECT row_no, model, tree, 2 * node + (v > threshold)::INT
            FROM walk JOIN saved_trees USING (model, tree, node) JOIN inputs USING (row_no, feature)
            WHERE NOT is_leaf),
        totals AS (
            SELECT row_no, model, if(model = 'forest', avg(node_value), sum(node_value)) AS total
            FROM walk JOIN saved_trees USING (model, tree, node) WHERE is_leaf GROUP BY row_no, model
            UNION ALL
            SELECT row_no, 'ridge', sum(term) FROM inputs GROUP BY row_no)
        SELECT * FROM numbered JOIN (
            SELECT row_no,
                max(intercept + total) FILTER (model = 'ridge') AS ridge,
                max(intercept + total) FILTER (model = 'forest') AS forest,
                max(intercept + total) FILTER (model = 'boosted') AS boosted
            FROM totals JOIN saved_models USING (model) GROUP BY row_no) USING (row_no))"""


BATCH_SCORE_LISTINGS = f"""
    SELECT city, id, ridge AS pred_ridge, forest AS pred_forest, boosted AS pred_boosted
    FROM {_with_predictions(MODEL_FEATURES)}"""

_SNAPSHOT_FEATURES = (
    f"(SELECT *, {PRODUCT_ITEMS} FROM {join_scores(f'({CLEAN_LISTINGS})')})"
)
SCORE_NEW_SNAPSHOT = f"""
    SELECT ingest_seq, city, id, price_usd, boosted AS predicted, exp(boosted) AS predicted_price
    FROM {_with_predictions(_SNAPSHOT_FEATURES)}"""

_RESIDUALS = f"""(
    SELECT model, city, id, log_price AS actual, predicted, log_price - predicted AS residual
    FROM (
        UNPIVOT {_with_predictions(f"(SELECT * FROM {MODEL_FEATURES} WHERE is_test)")}
        ON ridge, forest, boosted INTO NAME model VALUE predicted))"""

HOLDOUT_RESIDUALS = f"SELECT * FROM {_RESIDUALS} WHERE model <> 'ridge'"

RESIDUALS_BY_CITY = f"""
    SELECT model, city, count(*) AS n_rows, avg(residual) AS bias, stddev_samp(residual) AS spread,
        CASE WHEN min(predicted) < max(predicted) THEN regr_slope(residual, predicted) END AS trend
    FROM {_RESIDUALS} GROUP BY model, city"""

MODEL_SCORECARD = f"""
    SELECT model, count(*) AS n_rows, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
        1 - avg(residual ** 2) / nullif(var_pop(actual), 0) AS r2,
        sqrt(avg((exp(actual) - exp(predicted)) ** 2)) AS rmse_usd,
        avg(abs(exp(actual) - exp(predicted))) AS mae_usd,
        row_number() OVER (ORDER BY avg(residual ** 2), model)::INT AS model_rank
    FROM {_RESIDUALS} GROUP BY model"""

FOREST_IMPURITY_IMPORTANCE = """
    WITH nodes AS (SELECT *, cover * impurity AS mass FROM saved_trees WHERE model = 'forest'),
    splits AS (
        SELECT p.tree, p.feature, p.mass - l.mass - r.mass AS decrease
        FROM nodes p
        JOIN nodes l ON l.tree = p.tree AND l.node = 2 * p.node
        JOIN nodes r ON r.tree = p.tree AND r.node = 2 * p.node + 1)
    SELECT feature,
        array_to_string(list_transform(string_split(feature, '_'), lambda w: upper(w[1]) || w[2:]), ' ')
            AS feature_label,
        sum(part) / (SELECT count(DISTINCT tree) FROM splits) AS importance,
        row_number() OVER (ORDER BY sum(part) DESC, feature)::INT AS importance_rank
    FROM (SELECT feature, decrease / sum(decrease) OVER (PARTITION BY tree) AS part FROM splits)
    GROUP BY feature QUALIFY importance_rank <= 20"""

_VALIDATED = """(
    SELECT *, list_filter([
        if(city IN ('nyc', 'la', 'chi'), NULL, 'city'),
        if(room_type IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room'), NULL, 'room_type'),
        if(bedrooms BETWEEN 0 AND 6, NULL, 'bedrooms'),
        if(bathrooms BETWEEN 0.5 AND 5, NULL, 'bathrooms'),
        if(accommodates BETWEEN 1 AND 16, NULL, 'accommodates'),
        if(amenity_count BETWEEN 0 AND 80, NULL, 'amenity_count'),
        if(walkscore BETWEEN 0 AND 100, NULL, 'walkscore'),
        if(superhost IN (0, 1), NULL, 'superhost'),
        if(review_score BETWEEN 0 AND 5, NULL, 'review_score'),
        if(years_host BETWEEN 0 AND 15, NULL, 'years_host')], lambda name: name IS NOT NULL) AS bad_fields,
        len(bad_fields) = 0 AS is_valid
    FROM (
        SELECT DISTINCT request_id, neighbourhood, coalesce(city, 'nyc') AS city,
            coalesce(room_type, 'Entire home/apt') AS room_type, coalesce(bedrooms, 1) AS bedrooms,
            coalesce(bathrooms, 1) AS bathrooms, coalesce(accommodates, 2) AS accommodates,
            coalesce(amenity_count, 30) AS amenity_count, coalesce(walkscore, 70) AS walkscore,
            coalesce(superhost, 0) AS superhost, coalesce(review_score, 4.7) AS review_score,
            coalesce(years_host, 3) AS years_host
        FROM quote_requests))"""

VALIDATE_QUOTE_REQUESTS = f"SELECT * EXCLUDE (neighbourhood) FROM {_VALIDATED}"

QUOTE_SCENARIO_FEATURES = f"""
    WITH places AS ({NEIGHBOURHOOD_DIRECTORY}),
    named AS (
        SELECT r.*, coalesce(nullif(neighbourhood, ''), neighbourhood_cleansed) AS neighbourhood_cleansed
        FROM {_VALIDATED} r JOIN places USING (city) WHERE is_valid AND is_default),
    expanded AS (
        SELECT named.*,
            if(n_listings IS NULL, city_latitude, median_latitude) AS latitude,
            if(n_listings IS NULL, city_longitude, median_longitude) AS longitude,
            {", ".join(f"review_score AS {name}" for name in REVIEW_SCORES)},
            superhost AS host_is_superhost, years_host AS years_as_host, bedrooms + 1 AS beds,
            0.9::DOUBLE * walkscore AS transit_score, 0.7::DOUBLE * walkscore AS bike_score,
            'Entire rental unit' AS property_type, NULL::VARCHAR AS neighbourhood_group_cleansed,
            2 AS minimum_nights, 365 AS maximum_nights, 20 AS number_of_reviews, 1 AS host_listings_count,
            1 AS host_identity_verified, 0 AS instant_bookable, 180 AS availability_365,
            1 AS calculated_host_listings_count, 1.5 AS reviews_per_month, 0 AS bathroom_shared
        FROM named
        JOIN (
            SELECT city, median(latitude) AS city_latitude, median(longitude) AS city_longitude
            FROM listings GROUP BY city) USING (city)
        LEFT JOIN places USING (city, neighbourhood_cleansed))
    SELECT request_id, {", ".join(CATEGORICALS)},
        {", ".join(f"{name}::DOUBLE AS {name}" for name in CORE_NUMERICS + MOBILITY_SCORES)}, {PRODUCT_ITEMS}
    FROM expanded"""

_BOOSTED_RMSE = "(SELECT saved_rmse FROM saved_models WHERE model = 'boosted')"
PRICE_QUOTES = f"""
    SELECT request_id, city, neighbourhood_cleansed AS neighbourhood,
        exp(ridge) AS price_ridge, exp(forest) AS price_forest, exp(boosted) AS price_boosted,
        exp(boosted - {_BOOSTED_RMSE}) AS range_low, exp(boosted + {_BOOSTED_RMSE}) AS range_high,
        (SELECT count(*) FROM listings l
            WHERE l.city = q.city AND l.latitude IS NOT NULL
                AND l.price_usd BETWEEN greatest(0, exp(q.boosted) - 75) AND exp(q.boosted) + 75) AS n_comparables
    FROM {_with_predictions(f"({QUOTE_SCENARIO_FEATURES})")} q"""
