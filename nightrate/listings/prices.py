"""Nightly price distributions and comparisons by city, property size and host type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
)

from nightrate.columns import (
    CITY_LABELS,
    ENTIRE_HOME,
    LABEL,
    LISTING_KEY,
    NEIGHBOURHOOD,
    PRICE,
)
from nightrate.functions.labels import relabel
from nightrate.operators.correlation import correlation_tests, linear_fit_aggregates
from nightrate.operators.distributions import (
    box_stats,
    density_curves,
    histogram,
    scott_bandwidth,
)
from nightrate.operators.profiling import column_moments, group_summary
from nightrate.operators.quantiles import medians, quantiles
from nightrate.operators.ranking import with_row_numbers
from nightrate.operators.reshape import complete_cases, melt_numeric, with_overall_scope
from nightrate.operators.sampling import sample_rows
from nightrate.operators.significance import GroupComparison, welch_test

PRICE_COLUMNS = (PRICE, LABEL)
OVERALL_BINS = 80
CITY_BINS = 60
MAX_BEDROOMS = 6
SCATTER_SAMPLE_SIZE = 3_000


def city_price_summary(listings: DataFrame) -> DataFrame:
    """Return price count, mean, median and standard deviation per city, rounded to cents and ranked by mean."""
    summary = with_row_numbers(
        group_summary(listings, PRICE, ["city"]),
        [],
        [desc("mean"), "city"],
        "price_rank",
    )
    return summary.select(
        "city",
        relabel(col("city"), CITY_LABELS).alias("city_label"),
        col("n_values").alias("n_listings"),
        *(
            F.round(stat, 2).alias(f"{stat}_price")
            for stat in ("mean", "median", "std")
        ),
        "price_rank",
    )


def summarize_listings(listings: DataFrame) -> DataFrame:
    """Return exact listing, host and neighbourhood counts and a five-number price summary, per city and overall."""
    scoped = with_overall_scope(listings, "city")
    counts = scoped.groupBy("scope").agg(
        count("city").alias("n_listings"),
        count_distinct("host_id").alias("n_hosts"),
        count_distinct("city", NEIGHBOURHOOD).alias("n_neighbourhoods"),
    )
    probabilities = {
        "min_price": 0.0,
        "q1_price": 0.25,
        "median_price": 0.5,
        "q3_price": 0.75,
        "max_price": 1.0,
    }
    return counts.join(
        quantiles(scoped, PRICE, ["scope"], probabilities).drop("n_values"),
        "scope",
        "left",
    )


def price_skewness(listings: DataFrame) -> DataFrame:
    """Compute the skewness of raw and log prices."""
    return column_moments(listings, PRICE_COLUMNS).selectExpr(
        "feature as measure", "n_values as n_rows", "skew"
    )


def price_histogram(listings: DataFrame, bins: int = OVERALL_BINS) -> DataFrame:
    """Compute histograms of raw and log prices."""
    measures = melt_numeric(listings, PRICE_COLUMNS, to="measure")
    return histogram(measures, "value", bins, ["measure"]).withColumnRenamed(
        "n_rows", "n_listings"
    )


def city_price_histogram(listings: DataFrame, bins: int = CITY_BINS) -> DataFrame:
    """Compute a price histogram per city, using the same bin edges for all cities."""
    prices = melt_numeric(listings, [PRICE], ["city"], to="measure")
    binned = histogram(prices, "value", bins, ["measure"], ["city"])
    return binned.drop("measure").withColumnRenamed("n_rows", "n_listings")


def room_type_price_density(listings: DataFrame) -> DataFrame:
    """Estimate log price density per city and room type, using Scott's rule for the bandwidth."""
    return density_curves(
        listings, LABEL, ["city", "room_type"], scott_bandwidth(LABEL)
    )


def estimate_city_price_density(listings: DataFrame) -> DataFrame:
    """Estimate log price density per city, using Scott's rule for the bandwidth."""
    return density_curves(listings, LABEL, ["city"], scott_bandwidth(LABEL))


def price_boxes(listings: DataFrame) -> DataFrame:
    """Compute price box plot statistics for each city, by room type and overall."""
    stats = box_stats(
        with_overall_scope(listings, "room_type"), PRICE, ["city", "scope"]
    )
    return stats.withColumnRenamed("scope", "room_type")


def median_price_by_bedrooms(
    listings: DataFrame, max_bedrooms: int = MAX_BEDROOMS
) -> DataFrame:
    """Compute the median price by city and integer bedroom count, excluding listings above `max_bedrooms`."""
    bedrooms = col("bedrooms")
    filtered = listings.filter(bedrooms.between(0, max_bedrooms)).withColumn(
        "bedrooms", bedrooms.cast("int")
    )
    return medians(
        filtered, PRICE, ["city", "bedrooms"], "median_price"
    ).withColumnRenamed("n_values", "n_listings")


def listing_sample(listings: DataFrame, size: int = SCATTER_SAMPLE_SIZE) -> DataFrame:
    """Return a deterministic sample of `size` listings with the columns used by the scatter and pair plots."""
    plot_df = listings.select(
        *LISTING_KEY,
        LABEL,
        "accommodates",
        "bedrooms",
        "amenity_count",
        "review_scores_rating",
    )
    return sample_rows(plot_df, LISTING_KEY, size)


def price_correlation_tests(listings: DataFrame) -> DataFrame:
    """Test the correlation of log price with amenity count and with rating, and fit a regression line for each."""
    results = correlation_tests(
        listings, ["amenity_count", "review_scores_rating"], LABEL
    )
    return results.select(
        "feature", "n_rows", "r", "p_value", "slope", "intercept", "x_min", "x_max"
    )


def superhost_premium(listings: DataFrame) -> DataFrame:
    """Return listing count and mean price per city for superhosts and other hosts, using 0 for empty groups."""
    agg_exprs = []
    for flag, group in ((1, "superhost"), (0, "other")):
        price = when(col("host_is_superhost") == flag, col(PRICE))
        agg_exprs += [
            count(price).alias(f"n_{group}"),
            coalesce(avg(price), lit(0.0)).alias(f"mean_{group}"),
        ]
    return listings.groupBy("city").agg(*agg_exprs)


def superhost_review_trends(listings: DataFrame) -> DataFrame:
    """Fit a linear regression of log price on rating, separately for superhosts and other hosts."""
    rated = complete_cases(listings, ["review_scores_rating", LABEL])
    return rated.groupBy("host_is_superhost").agg(
        *linear_fit_aggregates("review_scores_rating", LABEL)
    )


def superhost_welch_test(listings: DataFrame) -> DataFrame:
    """Run Welch's t-test on log price between superhosts and other hosts, per city and overall."""
    results = welch_test(
        with_overall_scope(listings, "city"), LABEL, "host_is_superhost", ["scope"]
    )
    return results.withColumnRenamed("n_flagged", "n_super")


def city_price_anova(listings: DataFrame) -> DataFrame:
    """Run a one-way ANOVA on the log price of entire homes across cities."""
    return _compare_entire_homes_by_city(listings).anova()


def city_price_tukey(listings: DataFrame) -> DataFrame:
    """Run Tukey's test on the log price of entire homes for each pair of cities, if the ANOVA is significant."""
    return _compare_entire_homes_by_city(listings).tukey(only_if_significant=True)


def city_price_tests(listings: DataFrame) -> list[DataFrame]:
    """Compute `city_price_anova` and `city_price_tukey` in a single pass."""
    comparison = _compare_entire_homes_by_city(listings)
    return [comparison.anova(), comparison.tukey(only_if_significant=True)]


def _compare_entire_homes_by_city(listings: DataFrame) -> GroupComparison:
    return GroupComparison(
        listings.filter(col("room_type") == ENTIRE_HOME), LABEL, "city"
    )
