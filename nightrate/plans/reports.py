"""Jobs that write the tables for the market analysis and the market explorer."""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from nightrate.columns import MOBILITY_SCORES, indicators
from nightrate.listings import mobility, places, prices, profiles, walkability
from nightrate.operators.reshape import union_by_name, add_missing_columns
from nightrate.operators.sizing import materialize
from nightrate.plans.stages import log
from nightrate.session import map_concurrently
from nightrate.sources.storage import scratch_scope
from nightrate.sources.tables import TableFolder, create_local_dataframe

# Each section is written to a table named after its function, unless it is listed in MULTI_TABLE_SECTIONS.
Section = Callable[[DataFrame], DataFrame | list[DataFrame]]
MULTI_TABLE_SECTIONS = {
    prices.city_price_tests: ["city_price_anova", "city_price_tukey"],
    walkability.walkability_tier_tests: [
        "walkability_tier_anova",
        "walkability_tier_tukey",
    ],
}

LISTING_SECTIONS = (
    profiles.amenity_price_correlations,
    prices.city_price_summary,
    prices.price_histogram,
    prices.price_skewness,
    prices.room_type_price_density,
    prices.price_boxes,
    prices.median_price_by_bedrooms,
    prices.price_correlation_tests,
    prices.listing_sample,
    prices.superhost_premium,
    prices.superhost_welch_test,
    prices.superhost_review_trends,
    prices.city_price_tests,
    places.geo_price_density,
    places.map_sample_per_city,
    places.neighbourhood_price_extremes,
)
# These sections combine mobility scores with other columns and are still useful when the scores are missing.
MIXED_SECTIONS = (
    profiles.linked_null_profile,
    profiles.describe_numeric_features,
    profiles.top_price_correlates,
    walkability.city_density_curves,
)
SCORE_SECTIONS = (
    mobility.score_coverage,
    profiles.feature_scale_report,
    profiles.feature_range_boxes,
    walkability.score_correlation_matrix,
    walkability.score_trend_lines,
    walkability.score_boxes,
    walkability.city_score_correlations,
    walkability.walkability_tier_tests,
    walkability.bedroom_walkability_pivot,
)
EXPLORER_SECTIONS = (
    prices.city_price_histogram,
    prices.price_boxes,
    places.top_neighbourhoods,
    places.neighbourhood_directory,
    walkability.city_density_curves,
    walkability.score_trend_lines,
)


@scratch_scope()
def market_analysis(
    listings: DataFrame, cache: DataFrame | None, out: TableFolder
) -> DataFrame:
    """Overwrite all market analysis tables and return the `contents` table: (section, n_rows).

    Without a score cache, the score sections are omitted from `contents` and their existing tables are truncated.
    """
    sections = LISTING_SECTIONS + MIXED_SECTIONS
    if cache is None:
        log.warning(
            "No score cache is stored, so the sections about mobility scores are skipped."
        )
        for name in filter(
            out.has, chain.from_iterable(map(_table_names, SCORE_SECTIONS))
        ):
            out.write(
                name, create_local_dataframe(out.spark, [], out.read(name).schema)
            )
    else:
        sections += SCORE_SECTIONS
    tables = _write_sections(sections, listings, cache, out)
    row_counts = map_concurrently(
        out.spark, lambda name: (name, tables[name].count()), tables
    )
    return out.write(
        "contents",
        create_local_dataframe(out.spark, row_counts, "section string, n_rows bigint"),
    )


@scratch_scope()
def explorer_tables(
    listings: DataFrame, cache: DataFrame | None, out: TableFolder
) -> DataFrame:
    """Overwrite the per-city tables for the explorer and the quote form, and return (section, city, n_rows)."""
    tables = _write_sections(EXPLORER_SECTIONS, listings, cache, out)
    combined_df = union_by_name(
        df.select(lit(name).alias("section"), "city") for name, df in tables.items()
    )
    return combined_df.groupBy("section", "city").agg(count("*").alias("n_rows"))


def _write_sections(
    sections: Sequence[Section],
    listings: DataFrame,
    cache: DataFrame | None,
    out: TableFolder,
) -> dict[str, DataFrame]:
    """Write each section's tables. Scores are joined once, after dropping the amenity columns, and reused."""
    pruned_df = listings.drop("common_amenities", *indicators(listings.columns))
    if cache is None:
        enriched_df = add_missing_columns(
            pruned_df, dict.fromkeys(MOBILITY_SCORES, "double")
        )
    else:
        enriched_df = materialize(mobility.join_mobility_scores(pruned_df, cache))

    def write_section(section: Section) -> list[tuple[str, DataFrame]]:
        result = section(
            enriched_df if section in MIXED_SECTIONS + SCORE_SECTIONS else listings
        )
        tables = zip(
            _table_names(section),
            result if section in MULTI_TABLE_SECTIONS else [result],
            strict=True,
        )
        return [(name, out.write(name, df)) for name, df in tables]

    return dict(
        chain.from_iterable(map_concurrently(out.spark, write_section, sections))
    )


def _table_names(section: Section) -> list[str]:
    return MULTI_TABLE_SECTIONS.get(section, [section.__name__])
