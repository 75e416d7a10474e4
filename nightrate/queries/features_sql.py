"""DuckDB SQL reference implementations of the queries in `features`."""

from nightrate.columns import CATEGORICALS, NUMERIC_FEATURES
from nightrate.listings.profiles import DESCRIBED_FEATURES, SCALED_FEATURES
from nightrate.queries.inputs_sql import (
    INDICATOR_VALUES,
    LINKED,
    MODEL_FEATURES,
    SPLIT_HASH,
    melt,
)
from nightrate.queries.market_sql import box_plot_stats

HOLDOUT_SPLIT = f"""
    SELECT city, id, h % 5 = 0 AS is_test, CASE WHEN h % 5 > 0 THEN (h // 5 % 5)::INT END AS fold
    FROM (SELECT city, id, {SPLIT_HASH} AS h FROM listings)"""

_SCALED_COLUMNS = ", ".join(
    f"coalesce(max(z) FILTER (feature = '{name}'), 0) AS {name}"
    for name in NUMERIC_FEATURES
)
SCALE_NUMERIC_FEATURES = f"""
    WITH logged AS (
        SELECT * REPLACE (
            if(feature IN ('minimum_nights', 'number_of_reviews', 'reviews_per_month'), ln(1 + x), x) AS x)
        FROM (SELECT city, id, is_test, {melt(NUMERIC_FEATURES)} FROM {MODEL_FEATURES})),
    filled AS (
        SELECT * REPLACE (coalesce(x, middle) AS x)
        FROM logged
        JOIN (SELECT feature, median(x) AS middle FROM logged WHERE NOT is_test GROUP BY 1) USING (feature)),
    scaling AS (
        SELECT feature, avg(x) AS center, if(min(x) < max(x), stddev_pop(x), 1) AS spread
        FROM filled WHERE NOT is_test GROUP BY 1)
    SELECT city, id, is_test, {_SCALED_COLUMNS}
    FROM (SELECT *, (x - center) / spread AS z FROM filled JOIN scaling USING (feature))
    GROUP BY city, id, is_test"""

_CODE_COLUMNS = ", ".join(
    f"coalesce(max(code) FILTER (feature = '{name}'), -1) AS {name.removesuffix('_cleansed')}_code"
    for name in CATEGORICALS
)
ENCODE_CATEGORIES = f"""
    WITH entries AS (
        SELECT * REPLACE (coalesce(x, 'Unknown') AS x)
        FROM (SELECT city, id, {SPLIT_HASH} % 5 = 0 AS is_test, {melt(CATEGORICALS, "VARCHAR")} FROM listings)),
    known AS (
        SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x)::INT - 1 AS code,
            row_number() OVER (ORDER BY list_position({list(CATEGORICALS)}, feature), x)::INT - 1 AS slot
        FROM (SELECT DISTINCT feature, x FROM entries WHERE NOT is_test))
    SELECT city, id, is_test, {_CODE_COLUMNS}, (SELECT count(*)::INT FROM known) AS one_hot_width,
        coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS one_hot_slots
    FROM entries LEFT JOIN known USING (feature, x) GROUP BY city, id, is_test"""

CATEGORY_COUNTS = f"""
    SELECT feature AS column_name, x AS category, count(*) AS n_listings,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x)::INT AS count_rank
    FROM (SELECT {melt(CATEGORICALS, "VARCHAR")} FROM listings) WHERE x IS NOT NULL GROUP BY feature, x"""

INDICATOR_AUDIT = f"""
    SELECT feature AS column_name, count(bad) AS n_bad_rows, count(DISTINCT bad) AS n_bad_values,
        list_sort(list_distinct(list(bad))) AS bad_values
    FROM (SELECT feature, CASE WHEN x NOT IN (0, 1) THEN x END AS bad FROM {INDICATOR_VALUES}) GROUP BY feature"""

_NEAREST_QUARTILES = ", ".join(
    f"list(x ORDER BY x NULLS LAST)[1 + floor((count(x) - 1) * {probability} + 0.5)::BIGINT] AS {name}"
    for name, probability in (("q1", 0.25), ("median_value", 0.5), ("q3", 0.75))
)
DESCRIBE_NUMERIC_FEATURES = f"""
    SELECT feature, count(x) AS n_values, count(*) - count(x) AS n_null, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, {_NEAREST_QUARTILES}, max(x) AS max_value
    FROM (SELECT {melt(DESCRIBED_FEATURES)} FROM {LINKED}) GROUP BY feature"""

LINKED_NULL_PROFILE = f"""
    SELECT *, row_number() OVER (ORDER BY n_null DESC, column_name)::INT AS null_rank
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(lambda c: NOT starts_with(c, 'amenity_'))) FROM {LINKED})
        ON COLUMNS(*) INTO NAME column_name VALUE n_null)
    WHERE n_null > 0 QUALIFY null_rank <= 15"""

_COMPLETE_VALUES = f"SELECT {melt(SCALED_FEATURES)} FROM {LINKED} WHERE {' + '.join(SCALED_FEATURES)} IS NOT NULL"

FEATURE_RANGE_BOXES = box_plot_stats(_COMPLETE_VALUES, "feature")

FEATURE_SCALE_REPORT = f"""
    SELECT feature, count(*) AS n_rows, stddev_samp(x) AS raw_std, stddev_pop(z) AS scaled_std
    FROM (
        SELECT *, (x - avg(x) OVER w) / coalesce(nullif(stddev_pop(x) OVER w, 0), 1) AS z
        FROM ({_COMPLETE_VALUES}) WINDOW w AS (PARTITION BY feature))
    GROUP BY feature"""

TOP_AMENITIES = f"""
    SELECT feature AS column_name, sum(x)::BIGINT AS listing_count,
        100 * sum(x) / (SELECT count(*) FROM listings) AS pct_listings,
        row_number() OVER (ORDER BY sum(x) DESC, feature)::INT AS count_rank
    FROM {INDICATOR_VALUES} GROUP BY feature QUALIFY count_rank <= 20"""

AMENITY_RICHNESS_BY_CITY = """
    SELECT city, count(*) AS n_listings, avg(amenity_count) AS avg_amenity_count,
        row_number() OVER (ORDER BY avg(amenity_count) DESC, city)::INT AS richness_rank
    FROM listings GROUP BY city"""
