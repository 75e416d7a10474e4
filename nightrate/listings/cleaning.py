"""Clean raw snapshot rows into model-ready listings.

Each `fit_*` function computes statistics from a DataFrame and returns a transform that applies them. Transforms are
fitted on all rows that pass screening, including duplicates, and applied only to the first row of each listing.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p

from nightrate.columns import (
    BOOLEAN_COLUMNS,
    LABEL,
    LISTING_KEY,
    NEIGHBOURHOOD,
    PRICE,
    REVIEW_SCORES,
    ROOM_TYPES,
    UNKNOWN,
)
from nightrate.functions import parsing
from nightrate.listings import amenities
from nightrate.listings.screening import Screen
from nightrate.operators.filling import (
    most_frequent_values,
    impute_group_medians,
    group_medians,
    restrict_categories,
)
from nightrate.operators.quantiles import column_medians
from nightrate.operators.ranking import first_row_per_key
from nightrate.operators.reshape import existing_columns, add_missing_columns
from nightrate.operators.sizing import materialize, materialize_summary, spread
from nightrate.session import run_concurrently

CleaningTransform = Callable[[DataFrame], DataFrame]

REQUIRED_COLUMNS = ("city", "accommodates", "room_type")
ROOM_COUNTS = ("bedrooms", "beds")
ZERO_FILL_COLUMNS = (
    "number_of_reviews",
    *REVIEW_SCORES,
    "reviews_per_month",
    "availability_365",
)
MAX_MINIMUM_NIGHTS = 365
MAX_PROPERTY_TYPES = 15

# Schema of the cleaned listings, excluding amenity indicators.
CLEAN_TYPES = {
    "ingest_seq": "bigint",
    "city": "string",
    "id": "bigint",
    "host_id": "bigint",
    "neighbourhood_cleansed": "string",
    "neighbourhood_group_cleansed": "string",
    "latitude": "double",
    "longitude": "double",
    "room_type": "string",
    "property_type": "string",
    "accommodates": "bigint",
    "bedrooms": "double",
    "beds": "double",
    "minimum_nights": "bigint",
    "maximum_nights": "bigint",
    "number_of_reviews": "bigint",
    **dict.fromkeys(REVIEW_SCORES, "double"),
    **dict.fromkeys(BOOLEAN_COLUMNS, "int"),
    "host_listings_count": "bigint",
    "calculated_host_listings_count": "bigint",
    "availability_365": "bigint",
    "reviews_per_month": "double",
    "price_usd": "double",
    "log_price": "double",
    "bathrooms": "double",
    "bathroom_shared": "int",
    "years_as_host": "double",
    "amenity_count": "int",
    "common_amenities": "array<string>",
}
ATTRIBUTE_TYPES = {
    name: dtype
    for name, dtype in CLEAN_TYPES.items()
    if name not in ("ingest_seq", "common_amenities")
}


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned listings and the state fitted during cleaning.

    `survivors` holds the cleaned rows that pass screening, including duplicates. `firsts` is deduplicated to the first
    row per listing. Both keep the full tag array in `amenities`.
    """

    survivors: DataFrame
    firsts: DataFrame
    indicator_names: dict[str, str]
    screen: Screen

    @property
    def listings(self) -> DataFrame:
        """One row per listing, with `amenity_count` and `common_amenities`."""
        return amenities.with_common_amenities(self.firsts, self.indicator_names)

    def with_indicators(self) -> DataFrame:
        """Return the listings with one 0/1 column per common amenity."""
        return amenities.with_indicators(self.listings, self.indicator_names)


def clean(
    raw: DataFrame, min_amenity_share: float = amenities.MIN_TAG_FREQUENCY
) -> CleaningResult:
    """Filter, clean and deduplicate raw listings, keeping the row with the lowest `ingest_seq` per (city, id).

    Only a price column, `ingest_seq` and REQUIRED_COLUMNS must be present. Other columns pass through.
    """
    if missing := set(REQUIRED_COLUMNS) - set(raw.columns):
        raise ValueError(
            f"The raw listings lack the required columns {sorted(missing)}."
        )
    screen = Screen(add_missing_columns(raw, {"amenities": "string"}))
    # Materialize once: screening and parsing are expensive, and every step below reuses the result.
    valid_df = materialize(
        amenities.with_amenity_tags(
            screen.survivors().drop("name", "description", "price")
        )
    )
    tag_to_col, *transforms = run_concurrently(
        raw.sparkSession,
        lambda: amenities.indicator_names(
            amenities.build_vocabulary(valid_df, min_amenity_share)
        ),
        lambda: fit_numeric_imputer(valid_df),
        lambda: fit_bathrooms(valid_df),
        lambda: fit_categories(valid_df),
        lambda: fit_tenure(valid_df),
    )

    def apply_transforms(df: DataFrame) -> DataFrame:
        df = df.withColumn(LABEL, log1p(PRICE))
        # Order matters: room counts are imputed by raw room type, so imputation must precede category cleaning.
        for transform in transforms:
            df = transform(df)
        return df.drop("bathrooms_text", "host_since", "was_filled")

    deduped_df = (
        spread(first_row_per_key(valid_df, LISTING_KEY, ["ingest_seq"]))
        if "id" in raw.columns
        else valid_df
    )
    return CleaningResult(
        apply_transforms(valid_df), apply_transforms(deduped_df), tag_to_col, screen
    )


def with_missing_columns(listings: DataFrame) -> DataFrame:
    """Restore the all-null attribute columns that were omitted from the stored listings."""
    return add_missing_columns(listings, ATTRIBUTE_TYPES)


def fit_numeric_imputer(fit_df: DataFrame) -> CleaningTransform:
    """Fit a transform that imputes room counts, zero-fills ZERO_FILL_COLUMNS and caps `minimum_nights`.

    Room counts use the median for their room type, falling back to the global median.
    """
    count_cols = existing_columns(fit_df, ROOM_COUNTS)
    room_type_medians, global_medians = run_concurrently(
        fit_df.sparkSession,
        lambda: (
            materialize_summary(group_medians(fit_df, count_cols, ["room_type"]))
            if count_cols
            else None
        ),
        lambda: column_medians(fit_df, count_cols),
    )

    def transform(df: DataFrame) -> DataFrame:
        if count_cols:
            df = impute_group_medians(df, count_cols, ["room_type"], room_type_medians)
        if "minimum_nights" in df.columns:
            df = df.withColumn(
                "minimum_nights",
                parsing.clip(col("minimum_nights"), high=MAX_MINIMUM_NIGHTS),
            )
        return df.fillna(
            {
                **global_medians,
                **dict.fromkeys(existing_columns(df, ZERO_FILL_COLUMNS), 0),
            }
        )

    return transform


def fit_bathrooms(fit_df: DataFrame) -> CleaningTransform:
    """Fit a transform that adds `bathrooms`, `bathroom_shared` and `was_filled`.

    Defaults to one private bathroom if the `bathrooms_text` column is missing.
    """
    if "bathrooms_text" not in fit_df.columns:
        return lambda df: df.withColumns(
            {"bathrooms": lit(1.0), "bathroom_shared": lit(0)}
        )
    text = col("bathrooms_text")
    impute_bathrooms = _fit_median_imputer(
        fit_df, "bathrooms", parsing.parse_bathroom_count(text)
    )
    return lambda df: impute_bathrooms(df).withColumn(
        "bathroom_shared", parsing.bathroom_shared(text)
    )


def fit_categories(
    fit_df: DataFrame, kept_property_types: int = MAX_PROPERTY_TYPES
) -> CleaningTransform:
    """Fit a transform that cleans categorical columns and parses boolean flags.

    Unrecognised room types and rare property types become `Other`. Null neighbourhoods become `Unknown`.
    """
    column_exprs = {"room_type": restrict_categories(col("room_type"), ROOM_TYPES)}
    column_exprs.update(
        {
            name: parsing.parse_flag(col(name))
            for name in existing_columns(fit_df, BOOLEAN_COLUMNS)
        }
    )
    if "property_type" in fit_df.columns:
        top_property_types = most_frequent_values(
            fit_df, "property_type", kept_property_types
        )
        column_exprs["property_type"] = restrict_categories(
            col("property_type"), top_property_types
        )
    if NEIGHBOURHOOD in fit_df.columns:
        column_exprs[NEIGHBOURHOOD] = coalesce(NEIGHBOURHOOD, lit(UNKNOWN))
    return lambda df: df.withColumns(column_exprs)


def fit_tenure(
    fit_df: DataFrame, as_of: date = parsing.TENURE_AS_OF
) -> CleaningTransform:
    """Fit a transform that adds `years_as_host` and `was_filled`. No-op if the `host_since` column is missing."""
    if "host_since" not in fit_df.columns:
        return lambda df: df
    return _fit_median_imputer(
        fit_df, "years_as_host", parsing.years_since(col("host_since"), as_of)
    )


def _fit_median_imputer(
    fit_df: DataFrame, name: str, value_expr: Column
) -> CleaningTransform:
    median = column_medians(fit_df.select(value_expr.alias(name)), [name]).get(name)
    column_exprs = {"was_filled": col(name).isNull(), name: coalesce(name, lit(median))}
    return lambda df: df.withColumn(name, value_expr).withColumns(column_exprs)
