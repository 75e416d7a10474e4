"""Column names, types and feature groups shared across jobs."""

from collections.abc import Iterable

# Market codes and their display names, in snapshot union order.
CITY_LABELS = {"nyc": "NYC", "la": "Los Angeles", "chi": "Chicago"}
CITIES = tuple(CITY_LABELS)

ENTIRE_HOME = "Entire home/apt"
ROOM_TYPES = (ENTIRE_HOME, "Private room", "Shared room", "Hotel room")

# Placeholder labels for rare categories, missing categories and grand totals.
OTHER = "Other"
UNKNOWN = "Unknown"
OVERALL = "Overall"

LISTING_KEY = ("city", "id")
CELL_KEY = ("cell_lat", "cell_lon")
COORDINATES = ("latitude", "longitude")
NEIGHBOURHOOD = "neighbourhood_cleansed"
PRICE = "price_usd"
LABEL = "log_price"

# Schema of the columns selected from a source snapshot.
SNAPSHOT_TYPES = {
    "id": "bigint",
    "name": "string",
    "description": "string",
    "neighbourhood_cleansed": "string",
    "neighbourhood_group_cleansed": "string",
    "latitude": "double",
    "longitude": "double",
    "room_type": "string",
    "property_type": "string",
    "accommodates": "bigint",
    "bedrooms": "double",
    "beds": "double",
    "bathrooms_text": "string",
    "amenities": "string",
    "price": "string",
    "minimum_nights": "bigint",
    "maximum_nights": "bigint",
    "number_of_reviews": "bigint",
    "review_scores_rating": "double",
    "review_scores_accuracy": "double",
    "review_scores_cleanliness": "double",
    "review_scores_checkin": "double",
    "review_scores_communication": "double",
    "review_scores_location": "double",
    "review_scores_value": "double",
    "host_id": "bigint",
    "host_since": "string",
    "host_is_superhost": "string",
    "host_listings_count": "bigint",
    "host_identity_verified": "string",
    "instant_bookable": "string",
    "availability_365": "bigint",
    "calculated_host_listings_count": "bigint",
    "reviews_per_month": "double",
}
RAW_TYPES = {"ingest_seq": "bigint", "city": "string", **SNAPSHOT_TYPES}

REVIEW_SCORES = tuple(
    name for name in SNAPSHOT_TYPES if name.startswith("review_scores_")
)
BOOLEAN_COLUMNS = ("host_is_superhost", "host_identity_verified", "instant_bookable")
MOBILITY_SCORES = ("walkscore", "transit_score", "bike_score")

CATEGORICALS = (
    "room_type",
    "property_type",
    "city",
    NEIGHBOURHOOD,
    "neighbourhood_group_cleansed",
)

# Numeric and boolean source columns (excluding ids), followed by the numeric columns derived during cleaning.
CORE_NUMERICS = (
    *(
        name
        for name, dtype in SNAPSHOT_TYPES.items()
        if (dtype != "string" or name in BOOLEAN_COLUMNS)
        and name not in ("id", "host_id")
    ),
    "bathrooms",
    "bathroom_shared",
    "years_as_host",
    "amenity_count",
)

# Maps each interaction feature to the two columns it multiplies.
INTERACTION_FEATURES = {
    "bedrooms_x_accommodates": ("bedrooms", "accommodates"),
    "review_x_superhost": ("review_scores_rating", "host_is_superhost"),
    "amenity_count_x_accommodates": ("amenity_count", "accommodates"),
    "bedrooms_x_walkability": ("bedrooms", "walkscore"),
    "tenure_x_superhost": ("years_as_host", "host_is_superhost"),
    "bathrooms_x_accommodates": ("bathrooms", "accommodates"),
    "review_x_amenity_count": ("review_scores_rating", "amenity_count"),
    "availability_x_reviews_per_month": ("availability_365", "reviews_per_month"),
}
NUMERIC_FEATURES = (*CORE_NUMERICS, *MOBILITY_SCORES, *INTERACTION_FEATURES)

INDICATOR_PREFIX = "amenity_"
COMPONENT_PREFIX = "pca_amenity_"
# Indicators and their principal components are each packed into a single array column for model input.
PACKED_INDICATORS = "indicators"
PACKED_COMPONENTS = "components"


def is_indicator(name: str) -> bool:
    """Return whether a column is a 0/1 amenity indicator, excluding `amenity_count` and its interaction feature."""
    return name.startswith(INDICATOR_PREFIX) and name not in NUMERIC_FEATURES


def is_component(name: str) -> bool:
    """Return whether a column is a principal component of the indicators."""
    return name.startswith(COMPONENT_PREFIX)


def indicators(names: Iterable[str]) -> list[str]:
    """Return the indicator columns in `names`, preserving order."""
    return [name for name in names if is_indicator(name)]


def components(names: Iterable[str]) -> list[str]:
    """Return the principal component columns in `names`, preserving order."""
    return [name for name in names if is_component(name)]
