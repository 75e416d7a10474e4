"""Tests for model explanations, price quotes, and serving when the forest model is missing."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightrate.columns import LISTING_KEY
from nightrate.listings.features import get_holdout_rows, with_model_features
from nightrate.models.ensemble import TreeEnsemble
from nightrate.models.preparation import fit_preprocessor
from nightrate.models.store import FOREST, load_model
from nightrate.models.trees import LEAF, Tree
from nightrate.queries import serving
from tests.support import assert_same_rows, fit_bagged_tree, collect_sorted_rows


@pytest.fixture
def toy(table):
    """Return listings with four varying features and a constant city, their feature matrix, and a small ensemble."""
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(0, 6, (60, 4)), np.zeros(60)])
    y = x[:, 0] * x[:, 1] + x[:, 2] + rng.normal(size=60)
    schema = "id bigint, log_price double, latitude double, longitude double, bedrooms double, beds double, city string"
    listings_df = table(schema, [(i, y[i], *x[i, :4], "nyc") for i in range(60)])
    trees = [fit_bagged_tree(x, y, 0), fit_bagged_tree(x, y, 1), Tree.single_leaf(60)]
    return listings_df, x, TreeEnsemble(fit_preprocessor(listings_df), 1.5, trees, 0.5)


def conditional_expectation(tree, row, known_features, node=0):
    feature = tree.feature[node]
    left = tree.left[node]
    if feature == LEAF:
        return tree.value[node]
    if feature in known_features:
        return conditional_expectation(
            tree, row, known_features, left + (row[feature] > tree.threshold[node])
        )
    return (
        sum(
            tree.cover[child]
            * conditional_expectation(tree, row, known_features, child)
            for child in (left, left + 1)
        )
        / tree.cover[node]
    )


def test_saved_model_attributions_sum_to_predictions(spark, tiny):
    attributions_df = serving.boosted_attributions(spark, tiny.root)
    totals_df = attributions_df.groupBy(*LISTING_KEY).agg(
        (F.sum("attribution") + F.max("base_value")).alias("predicted")
    )
    assert_same_rows(
        totals_df,
        serving.holdout_residuals(spark, tiny.root)
        .where("model = 'boosted'")
        .select(totals_df.columns),
    )
    pdf = attributions_df.toPandas()
    mean_abs_attributions = pdf.attribution.abs().groupby(pdf.feature).mean()
    summary_pdf = (
        serving.attribution_summary(spark, tiny.root)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert len(mean_abs_attributions) == 42
    assert list(summary_pdf.feature) == list(mean_abs_attributions.nlargest(20).index)

    feature_pdf = pdf[pdf.feature == "accommodates"]
    effect = feature_pdf.attribution
    expected = (
        "accommodates",
        effect.min(),
        effect.max(),
        (effect > 0).mean(),
        effect.corr(feature_pdf.feature_value),
    )
    directions_df = serving.attribution_directions(spark, tiny.root)
    assert collect_sorted_rows(directions_df.where("feature = 'accommodates'")) == [
        pytest.approx(expected)
    ]


def test_permutation_importance_approximates_exhaustive_expectation(spark, tiny):
    model = load_model(tiny, FOREST).model
    holdout_df = get_holdout_rows(
        with_model_features(tiny.read("listings"), tiny.read("score_cache"))
    )
    examples_pdf = model.preparation.examples(holdout_df).toPandas()
    x = np.stack(examples_pdf.inputs)
    y = examples_pdf.label.to_numpy()

    def rmse(features, labels):
        return np.sqrt(
            np.mean(
                (
                    labels
                    - np.mean([tree.predict(features) for tree in model.trees], axis=0)
                )
                ** 2
            )
        )

    actual = {
        row.feature: row
        for row in serving.forest_permutation_importance(spark, tiny.root).collect()
    }
    assert len(actual) == 42
    for feature_index, name in enumerate(model.preparation.tree_inputs):
        x_permuted = np.repeat(x, len(x), axis=0)
        x_permuted[:, feature_index] = np.tile(x[:, feature_index], len(x))
        assert actual[name].base_rmse == pytest.approx(rmse(x, y))
        assert actual[name].importance == pytest.approx(
            rmse(x_permuted, y.repeat(len(x))) - rmse(x, y), abs=0.2 / math.sqrt(len(x))
        )


def test_comparables_are_an_unbiased_sample_of_the_price_band(spark, small):
    listings_pdf = (
        small.read("listings")
        .where("latitude is not null")
        .select(*LISTING_KEY, "price_usd")
        .toPandas()
    )
    comparables_pdf = serving.comparable_listings(spark, small.root).toPandas()
    assert len(comparables_pdf.merge(listings_pdf)) == len(comparables_pdf)
    quotes = (
        serving.price_quotes(spark, small.root).where("n_comparables > 0").collect()
    )
    samples = comparables_pdf.groupby("request_id")
    assert samples.ngroups == len(quotes)
    for quote in quotes:
        band_prices = listings_pdf.price_usd[
            (listings_pdf.city == quote.city)
            & ((listings_pdf.price_usd - quote.price_boosted).abs() <= 75)
        ]
        sample = samples.get_group(quote.request_id)
        assert len(sample) == sample.id.nunique() == min(500, len(band_prices))
        assert sample.price_usd.between(band_prices.min(), band_prices.max()).all()
        assert abs(
            sample.price_usd.mean() - band_prices.mean()
        ) <= 5 * band_prices.std() / math.sqrt(len(sample))


def test_serving_handles_missing_forest_model(spark, tiny, out):
    for name in (
        "listings",
        "score_cache",
        "quote_requests",
        "saved_numerics",
        "saved_categories",
    ):
        out.write(name, tiny.read(name))
    for name in ("saved_models", "saved_trees"):
        out.write(name, tiny.read(name).where(col("model") != FOREST))
    quotes_pdf = serving.price_quotes(spark, out.root).toPandas()
    assert quotes_pdf.price_forest.isna().all()
    assert quotes_pdf.price_boosted.count() > 0
    assert (
        serving.batch_score_listings(spark, out.root)
        .where("pred_forest is null and pred_ridge > 0")
        .count()
        == 600
    )
    assert collect_sorted_rows(serving.model_scorecard(spark, out.root), "model") == [
        ("boosted",),
        ("ridge",),
    ]
    assert collect_sorted_rows(
        serving.holdout_residuals(spark, out.root).select("model").distinct()
    ) == [("boosted",)]
    assert serving.forest_impurity_importance(spark, out.root).count() == 0

    out.write("saved_models", tiny.read("saved_models").where("model = 'ridge'"))
    ridge_only_df = serving.holdout_residuals(spark, out.root)
    assert (ridge_only_df.collect(), ridge_only_df.dtypes) == (
        [],
        serving.holdout_residuals(spark, tiny.root).dtypes,
    )
