"""Log price scatter plot data, computed over all listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from nightrate.columns import LABEL, ROOM_TYPES, MOBILITY_SCORES
from nightrate.listings.walkability import MIN_SCORED_LISTINGS
from nightrate.operators.joins import lookup_join
from nightrate.operators.reshape import is_complete
from nightrate.operators.sizing import ensure_size_estimate


def build_price_scatter_points(scored_listings: DataFrame) -> DataFrame:
    """Count listings per distinct point in five scatter plots, as (chart, series, x, log_price, n_listings).

    Rating is plotted by standard room type and by superhost status. Each mobility score is plotted by city, using
    only listings with all three scores and cities with at least `MIN_SCORED_LISTINGS` such listings.
    """

    def make_point(chart: str, series: Column, x_col: str) -> Column:
        return struct(
            lit(chart).alias("chart"),
            series.alias("series"),
            col(x_col).cast("double").alias("x"),
        )

    rating_col = "review_scores_rating"
    room_type = col("room_type")
    host_type = when(col("host_is_superhost") == 1, "Superhost").otherwise(
        "Non-superhost"
    )
    chart_points = array(
        make_point(
            "rating_by_room_type",
            when(room_type.isin(*ROOM_TYPES), room_type),
            rating_col,
        ),
        make_point("rating_by_superhost", host_type, rating_col),
        *(
            make_point(score, when(is_complete(MOBILITY_SCORES), col("city")), score)
            for score in MOBILITY_SCORES
        ),
    )
    plot_df = scored_listings.select(inline(chart_points), LABEL).filter(
        col("series").isNotNull()
    )
    points = ensure_size_estimate(
        plot_df.groupBy(*plot_df.columns).agg(count("*").alias("n_listings"))
    )
    city_counts = (
        points.filter(col("chart").isin(*MOBILITY_SCORES))
        .groupBy("chart", "series")
        .agg(F.sum("n_listings").alias("n"))
    )
    return lookup_join(
        points,
        city_counts.filter(col("n") < MIN_SCORED_LISTINGS),
        ["chart", "series"],
        "left_anti",
    )
