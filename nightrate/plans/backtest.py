"""Backtest a price model trained on one season's listings against the next season's."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_remove, col, get, lit, size, sqrt

from nightrate.columns import (
    COMPONENT_PREFIX,
    LABEL,
    LISTING_KEY,
    PACKED_COMPONENTS,
    PACKED_INDICATORS,
    components,
)
from nightrate.models.evaluation import regression_metrics
from nightrate.models.linear import PENALTY_GRIDS
from nightrate.models.store import load_model
from nightrate.operators.packing import select_elements
from nightrate.operators.reshape import union_by_name
from nightrate.plans.features import FeatureTable
from nightrate.plans.serving import snapshot_features
from nightrate.plans.stages import write_report
from nightrate.plans.training import train_linear
from nightrate.sources.storage import scratch_scope
from nightrate.sources.tables import TableFolder


@scratch_scope()
def backtest(
    listings: DataFrame, raw: DataFrame, cache: DataFrame, out: TableFolder
) -> DataFrame:
    """Train a ridge model on `listings`, save it to `ridge/`, then reload it and score the `raw` snapshot.

    Overwrites and returns the `backtest` table, which holds each listing's prediction, residual and amenity features:
    the number of the model's indicators that are set, the first principal component and the L2 norm of the PCA
    vector. Also writes `backtest_metrics`, which compares errors on the snapshot with those on the holdout set.
    """
    ridge_folder = out.subfolder("ridge")
    train_linear(
        FeatureTable.derive(listings, cache),
        ridge_folder,
        {"ridge": PENALTY_GRIDS["ridge"]},
    )
    artifact = load_model(ridge_folder.subfolder("model"), "ridge")

    preparation = artifact.model.preparation
    features_df = preparation.apply(snapshot_features(raw, cache, preparation))
    amenity_flags = select_elements(
        features_df, PACKED_INDICATORS, list(preparation.indicator_tags)
    )
    pca_vector = select_elements(
        features_df, PACKED_COMPONENTS, components(preparation.fills)
    ).cast("array<double>")
    amenity_cols = {
        "n_indicators": size(array_remove(amenity_flags, 0)),
        f"{COMPONENT_PREFIX}0": get(pca_vector, 0),
        "pca_norm": sqrt(aggregate(pca_vector, lit(0.0), lambda acc, x: acc + x * x)),
    }
    scored_df = artifact.model.predict(
        features_df.withColumns(amenity_cols),
        "predicted",
        ["ingest_seq", *LISTING_KEY, LABEL, *amenity_cols],
    )
    diagnostic_cols = {
        "residual": col(LABEL) - col("predicted"),
        "alpha": lit(artifact.parameters["alpha"]),
    }
    scored_df = out.write("backtest", scored_df.withColumns(diagnostic_cols))

    eval_sets = {
        "stored holdout": ridge_folder.read("residuals"),
        "new snapshot": scored_df.withColumnRenamed(LABEL, "actual"),
    }
    residuals_df = union_by_name(
        df.withColumn("listings", lit(name)) for name, df in eval_sets.items()
    )
    write_report(
        out, "backtest_metrics", regression_metrics(residuals_df, ["listings"])
    )
    return scored_df
