"""Queries that apply and explain the saved models, and use them to serve quote requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightrate.columns import LISTING_KEY
from nightrate.listings import requests
from nightrate.listings.features import build_holdout_features
from nightrate.models import evaluation, importance, quotes, shapley
from nightrate.models.store import BOOSTED, FOREST, load_model, load_models
from nightrate.operators.reshape import add_missing_columns
from nightrate.plans import serving
from nightrate.queries import inputs
from nightrate.sources.tables import TableFolder

SERVED_MODELS = ("ridge", FOREST, BOOSTED)


def batch_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's predicted log price for every listing; null if the model is not saved."""
    saved_models = load_models(TableFolder(spark, data_dir))
    output = TableFolder.fresh(spark, "predictions")
    scored = serving.score_listings(
        inputs.listings(spark, data_dir),
        inputs.score_cache(spark, data_dir),
        saved_models,
        output,
    )
    prediction_types = {f"pred_{name}": "double" for name in SERVED_MODELS}
    return add_missing_columns(scored, prediction_types).select(
        *LISTING_KEY, *prediction_types
    )


def score_new_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings, then write and return the boosted model's price predictions."""
    raw = inputs.raw_listings(spark, data_dir)
    cache = inputs.score_cache(spark, data_dir)
    boosted = load_model(TableFolder(spark, data_dir), BOOSTED)
    return serving.score_snapshot(
        raw, cache, boosted, TableFolder.fresh(spark, "scored-snapshot")
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a comparison of the saved models' holdout error metrics."""
    saved_models = load_models(TableFolder(spark, data_dir))
    output = TableFolder.fresh(spark, "scorecard")
    scorecard = serving.compare_models(
        inputs.listings(spark, data_dir),
        inputs.score_cache(spark, data_dir),
        saved_models,
        output,
    )
    return scorecard.drop("rmse_gain", "r2_gain")


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout listing's actual, predicted and residual log price for the saved tree models."""
    saved_models = load_models(TableFolder(spark, data_dir), [FOREST, BOOSTED])
    models = {name: entry.model for name, entry in saved_models.items()}
    return evaluation.residuals(
        _load_holdout_features(spark, data_dir), models, LISTING_KEY
    )


def residuals_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each saved model's holdout residuals by city to compare bias and accuracy."""
    models = {
        name: entry.model
        for name, entry in load_models(TableFolder(spark, data_dir)).items()
    }
    return evaluation.residual_summary(
        evaluation.residuals(_load_holdout_features(spark, data_dir), models, ["city"]),
        ["city"],
    )


def forest_impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's top 20 features by impurity decrease."""
    nodes = inputs.load_table(spark, data_dir, "saved_trees").filter(
        col("model") == FOREST
    )
    return importance.impurity_importance(importance.saved_impurity_decreases(nodes))


def forest_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the saved forest's holdout error when each feature is permuted."""
    forest = load_model(TableFolder(spark, data_dir), FOREST)
    return importance.permutation_importance(
        forest.model, _load_holdout_features(spark, data_dir)
    )


def boosted_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each of the boosted model's holdout predictions into exact per-feature Shapley values."""
    boosted = load_model(TableFolder(spark, data_dir), BOOSTED)
    return shapley.attributions(
        boosted.model, _load_holdout_features(spark, data_dir), LISTING_KEY
    )


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 features that contribute most to the boosted model's holdout predictions."""
    return shapley.attribution_summary(boosted_attributions(spark, data_dir))


def attribution_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the direction and range of each feature's effect on the boosted model's holdout predictions."""
    return shapley.attribution_directions(boosted_attributions(spark, data_dir))


def validate_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the form's defaults to each request and list the fields that fail validation."""
    return _load_validated_requests(spark, data_dir).drop("neighbourhood")


def quote_scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full row of model features for each valid request."""
    return requests.Scenarios(inputs.listings(spark, data_dir)).features(
        _load_validated_requests(spark, data_dir)
    )


def price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each valid request's predicted price per model, price range and comparable listing count."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.fresh(spark, "quotes")
    listings = inputs.listings(spark, data_dir)
    quoted = serving.answer_requests(
        tables.read("quote_requests"), listings, load_models(tables), output
    )
    price_types = {f"price_{name}": "double" for name in SERVED_MODELS}
    return add_missing_columns(quoted, price_types).select(
        "request_id",
        "city",
        "neighbourhood",
        *price_types,
        "range_low",
        "range_high",
        "n_comparables",
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quote, sample up to 500 listings in the same city within $75 of the quoted price."""
    listings = inputs.listings(spark, data_dir)
    saved_models = load_models(TableFolder(spark, data_dir), [BOOSTED])
    return quotes.comparable_listings(
        serving.quote_requests(
            _load_validated_requests(spark, data_dir), listings, saved_models
        ),
        listings,
    )


def _load_holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_holdout_features(
        inputs.listings(spark, data_dir), inputs.score_cache(spark, data_dir)
    )


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(inputs.load_table(spark, data_dir, "quote_requests"))
