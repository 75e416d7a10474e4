"""DuckDB SQL reference implementations of the queries in `cleaning`.

The cleaning transformations read a CTE named `input`. It holds all raw rows when a step runs standalone, and only
the rows that pass validation in the full cleaning job.
"""

from nightrate.columns import BOOLEAN_COLUMNS, RAW_TYPES, REVIEW_SCORES
from nightrate.queries.inputs_sql import PRICED, SPACE

_WITH_FENCES = f"""(
    SELECT *, greatest(q1 - 3 * (q3 - q1), 5) AS fence_low, greatest(q3 + 3 * (q3 - q1), 50) AS fence_high
    FROM {PRICED} LEFT JOIN (
        SELECT city, quantile_cont(price_usd, 0.25) AS q1, quantile_cont(price_usd, 0.75) AS q3
        FROM {PRICED} WHERE price_usd > 0 GROUP BY city) USING (city))"""

_SCREENED = f"""(
    SELECT *, coalesce(failure, if(
        row_number() OVER (PARTITION BY city, id, failure ORDER BY ingest_seq) = 1, 'kept', 'duplicate')) AS verdict
    FROM (
        SELECT *, CASE
            WHEN coalesce(price_usd, 0) <= 0 THEN 'price'
            WHEN price_usd < fence_low OR price_usd > fence_high THEN 'outlier'
            WHEN coalesce(accommodates, 0) < 1 THEN 'capacity' END AS failure
        FROM {_WITH_FENCES}))"""

SCREEN_RAW_LISTINGS = (
    f"SELECT ingest_seq, city, id, price_usd, verdict FROM {_SCREENED}"
)

CLEANING_FUNNEL = f"""
    SELECT step, rule_name, count(verdict) AS n_dropped,
        ((SELECT count(*) FROM listings_raw) - sum(count(verdict)) OVER (ORDER BY step))::BIGINT AS n_left
    FROM (VALUES (1, 'price'), (2, 'outlier'), (3, 'capacity'), (4, 'duplicate')) rules(step, rule_name)
    LEFT JOIN {_SCREENED} ON verdict = rule_name
    GROUP BY step, rule_name"""

PRICE_FENCES = f"""
    SELECT city, count(*) AS n_prices, q1, q3, fence_low, fence_high,
        count(*) FILTER (price_usd < fence_low) AS n_below, count(*) FILTER (price_usd > fence_high) AS n_above
    FROM {_WITH_FENCES} WHERE price_usd > 0 GROUP BY ALL"""

RAW_TO_CITY_PRICES = f"""
    SELECT city, count(*) AS n_rows, avg(price_usd) AS mean_price, median(price_usd) AS median_price,
        stddev_samp(price_usd) AS std_price
    FROM {_WITH_FENCES} WHERE price_usd BETWEEN fence_low AND fence_high GROUP BY city"""

DEDUP_LISTINGS = f"""
    SELECT {", ".join(RAW_TYPES)}, count(*) OVER (PARTITION BY city, id) AS n_copies
    FROM listings_raw QUALIFY row_number() OVER (PARTITION BY city, id ORDER BY ingest_seq) = 1"""

_FILLED_COUNTS = ", ".join(
    f"""coalesce({name}, CASE WHEN room_type IS NOT NULL THEN median({name}) OVER (PARTITION BY room_type) END,
        median({name}) OVER ()) AS {name}"""
    for name in ("bedrooms", "beds")
)
_ZERO_FILLED = ", ".join(
    f"coalesce({name}, 0) AS {name}"
    for name in (
        "number_of_reviews",
        *REVIEW_SCORES,
        "reviews_per_month",
        "availability_365",
    )
)
_NUMERICS = f"""
    SELECT ingest_seq, {_FILLED_COUNTS}, if(minimum_nights > 365, 365, minimum_nights) AS minimum_nights, {_ZERO_FILLED}
    FROM input"""

_BATHROOMS = r"""
    SELECT ingest_seq, coalesce(parsed, median(parsed) OVER ()) AS bathrooms,
        if(bathrooms_text ILIKE '%shared%', 1, 0) AS bathroom_shared, parsed IS NULL AS was_filled
    FROM (
        SELECT *, if(bathrooms_text ILIKE '%half%', 0.5,
            TRY_CAST(regexp_extract(bathrooms_text, '\d+(\.\d+)?') AS DOUBLE)) AS parsed
        FROM input)"""

_FLAGS = ", ".join(
    f"if(lower({name}) IN ('t', 'true'), 1, 0) AS {name}" for name in BOOLEAN_COLUMNS
)
_CATEGORIES = f"""
    SELECT ingest_seq,
        if(room_type IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room'), room_type, 'Other')
            AS room_type,
        if(property_type IN (
            SELECT property_type FROM input WHERE property_type IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15), property_type, 'Other') AS property_type,
        coalesce(neighbourhood_cleansed, 'Unknown') AS neighbourhood_cleansed, {_FLAGS}
    FROM input"""

_TENURE = r"""
    SELECT ingest_seq, coalesce(parsed, median(parsed) OVER ()) AS years_as_host, parsed IS NULL AS was_filled
    FROM (
        SELECT ingest_seq,
            DATE '2024-12-31' - TRY_CAST(regexp_extract(host_since, '^\d{4}-\d\d-\d\d$') AS DATE) AS n_days,
            if(n_days < 0, 0, n_days) / 365.25::DOUBLE AS parsed
        FROM input)"""

_QUOTED_ITEM = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
_TAGGED = rf"""(
    SELECT ingest_seq, list_transform(
        CASE
            WHEN json_type(TRY_CAST(amenities AS JSON)) = 'ARRAY' THEN json_extract_string(amenities, '$[*]')
            WHEN regexp_full_match(amenities, '\s*\[\s*{_QUOTED_ITEM}(\s*,\s*{_QUOTED_ITEM})*\s*\]\s*')
            THEN list_transform(regexp_extract_all(amenities, '{_QUOTED_ITEM}'), lambda item: json_extract_string(
                if(item[1] = '"', item, '"' || replace(replace(item[2:-2], '\''', ''''), '"', '\"') || '"'), '$'))
            ELSE [] END,
        lambda item: lower(regexp_replace(coalesce(item, 'none'), '^{SPACE}+|{SPACE}+$', '', 'g'))) AS tags
    FROM input)"""

_VOCABULARY = f"""
    SELECT tag, count(*) AS n_occurrences,
        'amenity_' || left(trim(regexp_replace(tag, '[^a-z0-9]+', '_', 'g'), '_'), 40) AS column_name
    FROM (SELECT unnest(tags) AS tag FROM {_TAGGED})
    GROUP BY tag HAVING count(*) >= (SELECT count(*) // 100 FROM input)"""

_AMENITIES = f"""
    SELECT ingest_seq, len(tags)::INT AS amenity_count,
        list_sort(list_intersect(tags, (SELECT coalesce(list(tag), []) FROM ({_VOCABULARY})))) AS common_amenities
    FROM {_TAGGED}"""

_ALL_ROWS = "WITH input AS (SELECT * FROM listings_raw)"
FILL_NUMERIC_GAPS = _ALL_ROWS + _NUMERICS
PARSE_BATHROOMS = _ALL_ROWS + _BATHROOMS
NORMALIZE_CATEGORIES = _ALL_ROWS + _CATEGORIES
HOST_TENURE = _ALL_ROWS + _TENURE
AMENITY_VOCABULARY = _ALL_ROWS + _VOCABULARY
AMENITY_INDICATORS = _ALL_ROWS + _AMENITIES

CLEAN_LISTINGS = f"""
    WITH input AS MATERIALIZED (SELECT * FROM {_SCREENED} WHERE failure IS NULL)
    SELECT ingest_seq, city, id, host_id, c.neighbourhood_cleansed, neighbourhood_group_cleansed,
        latitude, longitude, c.room_type, c.property_type, accommodates, n.bedrooms, n.beds,
        n.minimum_nights, maximum_nights, n.number_of_reviews,
        {", ".join(f"n.{name}" for name in REVIEW_SCORES)}, {", ".join(f"c.{name}" for name in BOOLEAN_COLUMNS)},
        host_listings_count, calculated_host_listings_count, n.availability_365, n.reviews_per_month,
        price_usd, ln(1 + price_usd) AS log_price, bathrooms, bathroom_shared, years_as_host,
        amenity_count, common_amenities
    FROM input
    JOIN ({_NUMERICS}) n USING (ingest_seq)
    JOIN ({_BATHROOMS}) b USING (ingest_seq)
    JOIN ({_CATEGORIES}) c USING (ingest_seq)
    JOIN ({_TENURE}) t USING (ingest_seq)
    JOIN ({_AMENITIES}) a USING (ingest_seq)
    WHERE verdict = 'kept'"""

CLEANING_SUMMARY = f"""
    WITH input AS MATERIALIZED (SELECT * FROM {_SCREENED} WHERE failure IS NULL),
    kept AS MATERIALIZED ({CLEAN_LISTINGS}),
    filled AS (
        SELECT name, (SELECT count(*) FROM kept) - n AS n_null
        FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (ingest_seq, common_amenities))) FROM kept)
            ON COLUMNS(*) INTO NAME name VALUE n)
        WHERE n > 0),
    common AS (SELECT count(*) AS n_common FROM ({_VOCABULARY}))
    SELECT 'room_type' AS measure, room_type AS item, count(*)::DOUBLE AS figure FROM ({_CATEGORIES}) GROUP BY 2
    UNION ALL SELECT 'bathrooms', unnest(['min', 'max']), unnest([min(bathrooms), max(bathrooms)]) FROM ({_BATHROOMS})
    UNION ALL SELECT 'years_as_host', unnest(['mean', 'max']), unnest([avg(years_as_host), max(years_as_host)])
        FROM ({_TENURE})
    UNION ALL SELECT 'amenities', 'distinct', count(DISTINCT tag) FROM (SELECT unnest(tags) AS tag FROM {_TAGGED})
    UNION ALL SELECT 'amenities', 'kept', n_common FROM common
    UNION ALL SELECT 'city', city, count(*) FROM kept GROUP BY city
    UNION ALL SELECT 'price_usd', unnest(['mean', 'std', 'min', 'q1', 'median', 'q3', 'max']),
        unnest([avg(price_usd), stddev_samp(price_usd)] || quantile_cont(price_usd, [0, 0.25, 0.5, 0.75, 1])) FROM kept
    UNION ALL SELECT 'table', 'rows', count(*) FROM kept
    UNION ALL SELECT 'table', 'columns', n_common + (SELECT count(*) FROM filled) FROM common
    UNION ALL SELECT 'nulls', name, n_null FROM filled WHERE n_null > 0"""
