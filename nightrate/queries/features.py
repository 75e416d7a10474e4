"""Queries that profile, build and preprocess model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, get, lit, sqrt

from nightrate.columns import (
    CATEGORICALS,
    LISTING_KEY,
    NUMERIC_FEATURES,
    PACKED_COMPONENTS,
    INTERACTION_FEATURES,
    MOBILITY_SCORES,
    indicators,
)
from nightrate.functions.tails import zero_below
from nightrate.listings import profiles
from nightrate.listings.features import (
    get_training_rows,
    with_interaction_features,
    with_train_test_split,
)
from nightrate.models import categories
from nightrate.models.components import AmenityPCA
from nightrate.models.preparation import log_transform_skewed
from nightrate.operators.packing import select_elements
from nightrate.operators.profiling import audit_binary_columns, category_frequencies
from nightrate.operators.scaling import standardize
from nightrate.operators.sizing import spread
from nightrate.plans.features import build_features
from nightrate.queries import inputs
from nightrate.sources.tables import TableFolder


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training table, and return each listing's derived features.

    The PCA vector is summarized by its number of components, first component and L2 norm.
    """
    out = TableFolder.fresh(spark, "features")
    features = build_features(
        inputs.listings(spark, data_dir), inputs.score_cache(spark, data_dir), out
    )
    pca_vector = select_elements(
        features.rows, PACKED_COMPONENTS, features.amenities.names
    ).cast("array<double>")
    return features.rows.select(
        *LISTING_KEY,
        "is_test",
        *MOBILITY_SCORES,
        *INTERACTION_FEATURES,
        lit(len(features.amenities.names)).alias("n_components"),
        get(pca_vector, 0).alias("pca_amenity_0"),
        sqrt(aggregate(pca_vector, lit(0.0), lambda acc, x: acc + x * x)).alias(
            "pca_norm"
        ),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's 80/20 train/test assignment, with a cross-validation fold for training rows."""
    return with_train_test_split(inputs.listings(spark, data_dir).select(*LISTING_KEY))


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess numeric features for linear models: log-transform if skewed, impute medians and standardize."""
    features_df = log_transform_skewed(
        with_train_test_split(
            with_interaction_features(spread(inputs.linked_listings(spark, data_dir)))
        )
    )
    return standardize(
        features_df,
        get_training_rows(features_df),
        NUMERIC_FEATURES,
        [*LISTING_KEY, "is_test"],
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's ordinal codes for tree models and one-hot indices for linear models."""
    listings_df = with_train_test_split(
        inputs.listings(spark, data_dir).select("id", *CATEGORICALS)
    )
    dictionary = categories.fit_dictionary(get_training_rows(listings_df), CATEGORICALS)
    one_hot_indices, one_hot_width = categories.one_hot_layout(dictionary, CATEGORICALS)
    return categories.with_dictionary_entries(
        listings_df, dictionary, CATEGORICALS
    ).select(
        *LISTING_KEY,
        "is_test",
        *(
            expr(categories.code(name)).alias(f"{name.removesuffix('_cleansed')}_code")
            for name in CATEGORICALS
        ),
        lit(one_hot_width).alias("one_hot_width"),
        one_hot_indices.alias("one_hot_slots"),
    )


def amenity_pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance per amenity component, and the component counts needed to reach 80% and 90%."""
    pca = _fit_amenity_pca(spark, data_dir)
    component_counts = {
        "n_for_80": lit(pca.count_for(0.8)),
        "n_for_90": lit(pca.count_for(0.9)),
    }
    return pca.to_table().withColumns(component_counts)


def amenity_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaling parameters and loadings of the components that explain 80% of the variance."""
    loadings_df = (
        _fit_amenity_pca(spark, data_dir).leading().to_table(spark).drop("tag")
    )
    return loadings_df.withColumn("loading", zero_below(col("loading"), 1e-9))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column."""
    counts_df = category_frequencies(inputs.listings(spark, data_dir), CATEGORICALS)
    return counts_df.withColumnRenamed("n_rows", "n_listings")


def indicator_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values other than 0 and 1 in each amenity indicator column."""
    listings_df = inputs.listings(spark, data_dir)
    return audit_binary_columns(listings_df, indicators(listings_df.columns))


def describe_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the main numeric features and the mobility scores."""
    return profiles.describe_numeric_features(inputs.linked_listings(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all numeric model features in a single pass."""
    return profiles.approx_feature_quantiles(inputs.linked_listings(spark, data_dir))


def linked_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with the most nulls after joining listings to their mobility scores."""
    return profiles.linked_null_profile(inputs.linked_listings(spark, data_dir))


def feature_range_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for twelve model features before scaling."""
    return profiles.feature_range_boxes(inputs.linked_listings(spark, data_dir))


def feature_scale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard deviations of twelve model features before and after standardization."""
    return profiles.feature_scale_report(inputs.linked_listings(spark, data_dir))


def top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common amenities."""
    return profiles.top_amenities(inputs.listings(spark, data_dir))


def amenity_richness_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by the average number of amenities per listing."""
    return profiles.amenity_richness_by_city(inputs.listings(spark, data_dir))


def _fit_amenity_pca(spark: SparkSession, data_dir: str) -> AmenityPCA:
    return AmenityPCA(
        get_training_rows(with_train_test_split(inputs.listings(spark, data_dir)))
    )
