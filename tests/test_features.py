"""Tests for amenity PCA, the feature table and preprocessing."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from nightrate.columns import indicators
from nightrate.listings.features import with_train_test_split
from nightrate.models.components import AmenityPCA
from nightrate.models.preparation import fit_preprocessor
from nightrate.queries import features as queries
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def by_numpy(tiny):
    """Return a NumPy reference PCA: standardised indicators in key order, variance ratios and retained components."""
    listings = (
        with_train_test_split(tiny.read("listings")).orderBy("city", "id").toPandas()
    )
    flags = listings[sorted(indicators(listings.columns))]
    train = flags[~listings.is_test]
    scaled = ((flags - train.mean()) / train.std(ddof=0).replace(0, 1)).to_numpy()
    _, singular_values, axes = np.linalg.svd(
        scaled[~listings.is_test], full_matrices=False
    )
    components = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        scaled,
        variance_ratios,
        components[: np.searchsorted(np.cumsum(variance_ratios), 0.8) + 1],
    )


def test_pca_spectrum_matches_svd(spark, tiny, by_numpy):
    _, variance_ratios, components = by_numpy
    spectrum = (
        queries.amenity_pca_spectrum(spark, tiny.root).orderBy("component").toPandas()
    )
    np.testing.assert_allclose(spectrum.variance_share, variance_ratios, atol=1e-12)
    assert set(spectrum.n_for_80) == {len(components)}
    assert set(spectrum.n_for_90) == {
        np.searchsorted(np.cumsum(variance_ratios), 0.9) + 1
    }


def test_pca_loadings_match_svd(spark, tiny, by_numpy):
    loadings = (
        queries.amenity_pca_loadings(spark, tiny.root)
        .orderBy("component", "column_name")
        .toPandas()
    )
    np.testing.assert_allclose(loadings.loading, by_numpy[2].ravel(), atol=1e-8)


def test_pca_projections_match_svd(spark, tiny, by_numpy):
    scaled, _, components = by_numpy
    features = (
        queries.build_feature_table(spark, tiny.root).orderBy("city", "id").toPandas()
    )
    np.testing.assert_allclose(
        features.pca_amenity_0, scaled @ components[0], atol=1e-9
    )
    np.testing.assert_allclose(
        features.pca_norm, np.linalg.norm(scaled @ components.T, axis=1), atol=1e-9
    )


@pytest.mark.parametrize(
    ("schema", "rows"),
    [("amenity_a int", [(1,), (1,)]), ("amenity_a int", []), ("id int", [(1,)])],
)
def test_pca_has_no_components_without_variance(table, schema, rows):
    assert AmenityPCA(table(schema, rows)).leading().names == []


def test_preprocessor_imputes_nulls_and_flags_unseen_categories(table, both_plans):
    df = table(
        "id int, beds double, room_type string",
        [
            (1, 1, "b"),
            (2, 4, None),
            (3, None, "a"),
            (4, None, "new"),
            (5, 9, "Unknown"),
        ],
    )
    preprocessor = fit_preprocessor(df.where(col("id") <= 3))
    transformed_df = preprocessor.apply(df)
    vectors = [
        vector
        for _, vector in collect_sorted_rows(
            transformed_df.select("id", preprocessor.tree_vector(transformed_df))
        )
    ]
    assert vectors == [[1, 2], [4, 0], [2.5, 1], [2.5, -1], [9, 0]]
