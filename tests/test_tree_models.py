"""Tests for forests and boosted trees on Spark: holdout accuracy, large-table plans and model persistence."""

import os
import time
from dataclasses import replace

import numpy as np
import pytest
from nightrate.models.bins import BinLimits, Bins
from nightrate.operators.sizing import materialize
from nightrate.sources.storage import glob_paths


def predictions(model, table, x):
    df = table("kept int, inputs array<double>", enumerate(x))
    return np.array(
        [
            result[0]
            for _, result in sorted(model.predict_under(df, [model.settings]).collect())
        ]
    )


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        name
        for path in local_dirs
        for *_, names in os.walk(path)
        for name in names
        if name.endswith(".data")
    }


def test_bin_edges_fall_between_values_even_with_many_ties(table):
    values = [0.5] * 100 + [*range(40)] + [99.0] * 100
    examples_df = table(
        "draw bigint, inputs array<double>",
        [(i, [value, 1.0]) for i, value in enumerate(values)],
    )
    tied_edges, constant_edges = Bins.fit(
        examples_df, ["pca_amenity_0", "beds"], BinLimits(component=8)
    ).edges
    assert (list(tied_edges), list(constant_edges)) == ([0.75, 19.5, 69], [])
