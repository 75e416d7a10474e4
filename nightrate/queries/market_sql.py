"""DuckDB SQL equivalents of the queries in `market`."""

from nightrate.columns import MOBILITY_SCORES
from nightrate.queries.inputs_sql import FULLY_SCORED, LINKED, cell, melt


def box_plot_stats(source_sql: str, group_cols: str) -> str:
    """Build a query for box plot statistics of column `x` in `source_sql`, grouped by `group_cols`."""
    within_fences = "x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return f"""
        WITH input AS ({source_sql})
        SELECT {group_cols}, count(*) AS n_rows, q1, median_value, q3, min(x) FILTER ({within_fences}) AS whisker_low,
            max(x) FILTER ({within_fences}) AS whisker_high, count(*) FILTER (NOT {within_fences}) AS n_outliers
        FROM input JOIN (
            SELECT {group_cols}, quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3
            FROM input GROUP BY ALL) USING ({group_cols})
        GROUP BY ALL"""


def _histogram(source_sql: str, group_col: str, bins: int) -> str:
    return f"""
        WITH input AS (
            SELECT *, if(hi = lo, 0, least(floor({bins} * (x - lo) / (hi - lo)), {bins} - 1))::INT AS bin_no
            FROM ({source_sql})),
        all_bins AS (SELECT *, unnest(range({bins}))::INT AS bin_no FROM (SELECT DISTINCT {group_col}, lo, hi FROM input))
        SELECT {group_col}, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_low,
            lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_high, count(x) AS n_listings
        FROM all_bins LEFT JOIN input USING ({group_col}, lo, hi, bin_no) GROUP BY ALL"""


def _densities(source_sql: str, group_cols: str) -> str:
    return f"""
        WITH input AS ({source_sql}),
        points AS (
            SELECT *, unnest(range(101))::INT AS point_no
            FROM (SELECT {group_cols}, min(x - 2 * bandwidth) AS lo, max(x + 2 * bandwidth) AS hi FROM input GROUP BY ALL)),
        curves AS (
            SELECT {group_cols}, point_no, bandwidth, spot,
                avg(exp(-0.5 * pow((spot - x) / bandwidth, 2)) / bandwidth / sqrt(2 * pi())) AS height
            FROM input JOIN (SELECT *, lo + point_no * (hi - lo) / 100 AS spot FROM points) USING ({group_cols})
            GROUP BY ALL)
        SELECT {group_cols}, point_no, bandwidth, spot AS x, if(height < 1e-12, 0, height) AS density FROM curves"""


def _price_densities(group_cols: str) -> str:
    source_sql = f"""
        SELECT {group_cols}, log_price AS x, bandwidth
        FROM listings JOIN (
            SELECT {group_cols}, stddev_samp(log_price) * pow(count(*), -0.2) AS bandwidth
            FROM listings GROUP BY ALL HAVING count(DISTINCT log_price) > 1) USING ({group_cols})"""
    return _densities(source_sql, group_cols)


LISTING_TABLE_SUMMARY = """
    SELECT coalesce(city, 'Overall') AS scope, count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts,
        count(DISTINCT (city, neighbourhood_cleansed)) AS n_neighbourhoods, min(price_usd) AS min_price,
        quantile_cont(price_usd, 0.25) AS q1_price, median(price_usd) AS median_price,
        quantile_cont(price_usd, 0.75) AS q3_price, max(price_usd) AS max_price
    FROM listings GROUP BY ROLLUP (city)"""

CITY_PRICE_SUMMARY = """
    SELECT city,
        CASE city WHEN 'nyc' THEN 'NYC' WHEN 'la' THEN 'Los Angeles' WHEN 'chi' THEN 'Chicago' ELSE city END
            AS city_label,
        count(*) AS n_listings, round(avg(price_usd), 2) AS mean_price, round(median(price_usd), 2) AS median_price,
        round(stddev_samp(price_usd), 2) AS std_price,
        row_number() OVER (ORDER BY avg(price_usd) DESC, city)::INT AS price_rank
    FROM listings GROUP BY city"""

_MEASURES = f"(SELECT feature AS measure, x FROM (SELECT {melt(['price_usd', 'log_price'])} FROM listings))"

PRICE_SKEWNESS = f"""
    SELECT measure, count(*) AS n_rows,
        CASE WHEN min(x) < max(x) THEN avg(pow(x - mean, 3)) / pow(var_pop(x), 1.5) END AS skew
    FROM (SELECT *, avg(x) OVER (PARTITION BY measure) AS mean FROM {_MEASURES}) GROUP BY measure"""

PRICE_HISTOGRAM = _histogram(
    f"SELECT *, min(x) OVER w AS lo, max(x) OVER w AS hi FROM {_MEASURES} WINDOW w AS (PARTITION BY measure)",
    "measure",
    80,
)

CITY_PRICE_HISTOGRAM = _histogram(
    "SELECT city, price_usd AS x, min(price_usd) OVER () AS lo, max(price_usd) OVER () AS hi FROM listings",
    "city",
    60,
)

ROOM_TYPE_PRICE_DENSITY = _price_densities("city, room_type")

CITY_PRICE_DENSITY = _price_densities("city")

_CITY_MEASURES = f"""
    SELECT city, 'log_price' AS measure, log_price AS x, 0.08::DOUBLE AS bandwidth FROM listings
    UNION ALL
    SELECT city, {melt(MOBILITY_SCORES)}, 3
    FROM (SELECT * FROM {FULLY_SCORED} QUALIFY count(*) OVER (PARTITION BY city) >= 10)"""
CITY_DENSITY_CURVES = (
    f"SELECT * EXCLUDE (bandwidth) FROM ({_densities(_CITY_MEASURES, 'city, measure')})"
)

PRICE_BOXES = box_plot_stats(
    "SELECT city, unnest([room_type, 'Overall']) AS room_type, price_usd AS x FROM listings",
    "city, room_type",
)

SCORE_BOXES = box_plot_stats(
    f"SELECT city, {melt(MOBILITY_SCORES)} FROM {FULLY_SCORED}", "city, feature"
)

MEDIAN_PRICE_BY_BEDROOMS = """
    SELECT city, floor(bedrooms)::INT AS bedrooms, count(*) AS n_listings, median(price_usd) AS median_price
    FROM listings WHERE listings.bedrooms BETWEEN 0 AND 6 GROUP BY 1, 2"""

SUPERHOST_PREMIUM = """
    SELECT city,
        count(*) FILTER (host_is_superhost = 1) AS n_superhost,
        coalesce(avg(price_usd) FILTER (host_is_superhost = 1), 0) AS mean_superhost,
        count(*) FILTER (host_is_superhost = 0) AS n_other,
        coalesce(avg(price_usd) FILTER (host_is_superhost = 0), 0) AS mean_other
    FROM listings GROUP BY city"""

GEO_PRICE_DENSITY = f"""
    SELECT city, {cell()}, count(*) AS n_listings, sum(price_usd) AS price_sum
    FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""

NEIGHBOURHOOD_DIRECTORY = """
    SELECT city, neighbourhood_cleansed, count(*) AS n_listings,
        row_number() OVER (PARTITION BY city ORDER BY neighbourhood_cleansed)::INT AS name_order,
        row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, neighbourhood_cleansed) = 1 AS is_default,
        median(latitude) AS median_latitude, median(longitude) AS median_longitude
    FROM listings GROUP BY city, neighbourhood_cleansed"""

_NEIGHBOURHOOD_PRICES = """(
    SELECT city, neighbourhood_cleansed, count(*) AS n_listings, median(price_usd) AS median_price
    FROM listings GROUP BY ALL)"""
_PRICE_RANK = "row_number() OVER (PARTITION BY city ORDER BY median_price DESC, neighbourhood_cleansed)::INT"

TOP_NEIGHBOURHOODS = f"""
    SELECT city, {_PRICE_RANK} AS price_rank, * EXCLUDE (city)
    FROM {_NEIGHBOURHOOD_PRICES} QUALIFY price_rank <= 15"""

NEIGHBOURHOOD_PRICE_EXTREMES = f"""
    WITH ranked AS (
        SELECT *, {_PRICE_RANK} AS place, count(*) OVER (PARTITION BY city)::INT AS n_places
        FROM {_NEIGHBOURHOOD_PRICES} WHERE n_listings >= 10)
    SELECT * FROM (
        SELECT city, unnest(['Top 15', 'Bottom 15']) AS tier, unnest([place, n_places + 1 - place]) AS tier_rank,
            neighbourhood_cleansed, n_listings, median_price
        FROM ranked)
    WHERE tier_rank <= 15"""

_BEDROOM_MEDIANS = ", ".join(
    f"median(price_usd) FILTER (floor(bedrooms) = {n}) AS bedrooms_{n}"
    for n in range(1, 5)
)
BEDROOM_WALKABILITY_PIVOT = f"""
    SELECT CASE WHEN walkscore <= cuts[1] THEN 'Q1' WHEN walkscore <= cuts[2] THEN 'Q2'
            WHEN walkscore <= cuts[3] THEN 'Q3' ELSE 'Q4' END AS quartile,
        count(*) AS n_listings, {_BEDROOM_MEDIANS}
    FROM (
        SELECT *, quantile_cont(walkscore::DOUBLE, [0.25, 0.5, 0.75]) OVER () AS cuts
        FROM {LINKED} WHERE walkscore IS NOT NULL AND bedrooms BETWEEN 1 AND 4)
    GROUP BY 1"""

PRICE_SCATTER_POINTS = f"""
    SELECT chart, series, x, log_price, count(*) AS n_listings
    FROM (
        SELECT 'rating_by_room_type' AS chart, review_scores_rating AS x, room_type AS series, log_price
        FROM listings WHERE room_type IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
        UNION ALL SELECT 'rating_by_superhost', review_scores_rating,
            if(host_is_superhost = 1, 'Superhost', 'Non-superhost'), log_price FROM listings
        UNION ALL SELECT {melt(MOBILITY_SCORES)}, city, log_price
            FROM (SELECT * FROM {FULLY_SCORED} QUALIFY count(*) OVER (PARTITION BY city) >= 10))
    GROUP BY ALL"""
