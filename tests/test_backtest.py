"""Tests for training a model and scoring a new snapshot, checked against a pandas reference implementation."""

import json
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, size, when

from nightrate.columns import CATEGORICALS, NUMERIC_FEATURES, indicators
from nightrate.listings import cleaning
from nightrate.listings.features import unpack_amenities, with_model_features
from nightrate.models.preparation import SKEWED_FEATURES
from nightrate.plans.backtest import backtest
from tests.support import collect_sorted_rows


def column_name(tag):
    return "amenity_" + re.sub("[^a-z0-9]+", "_", tag).strip("_")[:40]


def test_backtest_matches_pandas_ridge_model(tiny, out):
    minimum_nights = when(col("ingest_seq") % 9 == 0, -3).otherwise(
        col("minimum_nights")
    )
    raw_df = tiny.read("listings_raw").withColumn("minimum_nights", minimum_nights)
    cache_df = tiny.read("score_cache")
    actual = (
        backtest(tiny.read("listings"), raw_df, cache_df, out)
        .orderBy("ingest_seq")
        .toPandas()
    )

    train = (
        unpack_amenities(with_model_features(tiny.read("listings"), cache_df))
        .where("not is_test")
        .toPandas()
    )
    cleaned_df = cleaning.clean(raw_df).firsts.withColumn(
        "amenity_count", size("amenities")
    )
    snapshot = (
        with_model_features(cleaned_df, cache_df).orderBy("ingest_seq").toPandas()
    )
    indicator_columns = indicators(train.columns)
    flags = np.array(
        [
            np.isin(indicator_columns, [column_name(tag) for tag in tags])
            for tags in snapshot.amenities
        ]
    )
    combined = pd.concat([train, snapshot], ignore_index=True)
    is_train = np.arange(len(train) + len(snapshot)) < len(train)

    def standardise(pdf):
        return (pdf - pdf[is_train].mean()) / pdf[is_train].std(ddof=0).replace(0, 1)

    scaled_flags = standardise(
        pd.DataFrame(np.vstack([train[indicator_columns], flags]))
    )
    _, singular_values, components = np.linalg.svd(
        scaled_flags[is_train], full_matrices=False
    )
    projected = (
        scaled_flags
        @ components[
            : np.searchsorted(
                np.cumsum(singular_values**2) / (singular_values**2).sum(), 0.8
            )
            + 1
        ].T
    )
    numeric = combined[list(NUMERIC_FEATURES)].astype(float)
    skewed = list(SKEWED_FEATURES)
    numeric[skewed] = np.log1p(numeric[skewed].where(numeric[skewed] > -1))
    one_hot = pd.get_dummies(
        combined[list(CATEGORICALS)].fillna("Unknown"), dtype=float
    )
    numeric = numeric.fillna(numeric[is_train].median())
    x = np.hstack([standardise(numeric), scaled_flags, standardise(projected), one_hot])
    x -= x[is_train].mean(axis=0)
    inverse = np.linalg.pinv(
        x[is_train].T @ x[is_train] + actual.alpha[0] * np.eye(x.shape[1]),
        hermitian=True,
    )
    predicted = (
        x[~is_train] @ inverse @ x[is_train].T @ train.log_price
        + train.log_price.mean()
    )

    assert list(actual.n_indicators) == list(flags.sum(axis=1))
    np.testing.assert_allclose(
        actual.pca_amenity_0.abs(), projected[~is_train][0].abs(), atol=1e-8
    )
    np.testing.assert_allclose(
        actual.pca_norm, np.linalg.norm(projected[~is_train], axis=1)
    )
    np.testing.assert_allclose(
        [actual.predicted, actual.residual],
        [predicted, snapshot.log_price - predicted],
        atol=1e-8,
    )
    snapshot_metrics, holdout_metrics = collect_sorted_rows(
        out.read("backtest_metrics"), "listings", "rmse"
    )
    assert snapshot_metrics == (
        "new snapshot",
        pytest.approx(np.sqrt((actual.residual**2).mean())),
    )
    assert holdout_metrics == (
        "stored holdout",
        pytest.approx(out.subfolder("ridge").read("metrics").first().test_rmse),
    )
