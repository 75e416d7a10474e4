"""Tests for vectorized operations on wide rows with hundreds of values."""

import math

import numpy as np
import pytest

from nightrate.listings.amenities import with_indicators_for_tags
from nightrate.models.linear import LinearModel, NumericTerm
from nightrate.models.preparation import Preprocessor, with_predictions
from nightrate.operators.quantiles import column_medians
from tests.support import get_physical_plan, collect_sorted_rows


def test_tag_indicators_are_encoded_without_array_contains(table):
    tags = {f"amenity_t{i}": f"t{i}" if i % 2 else None for i in range(140)}
    tag_lists = [
        ["t126", "(t0)", "t127", "t127", "t139", "other"],
        [],
        None,
        [f"t{i}" for i in range(140)],
    ]
    encoded_df = with_indicators_for_tags(
        table("id int, amenities array<string>", enumerate(tag_lists)).repartition(1),
        tags,
    )
    expected_first_row = [int(i in (0, 126, 127, 139)) for i in range(140)]
    assert [list(row[1:]) for row in collect_sorted_rows(encoded_df, "id", *tags)] == [
        expected_first_row,
        [0] * 140,
        [None] * 140,
        [1] * 140,
    ]
    assert "array_contains" not in get_physical_plan(encoded_df)


def test_linear_model_predicts_without_zip_with(table):
    preprocessor = Preprocessor(
        {"beds": 2.0, "minimum_nights": 3.0}, [], table("feature string", [])
    )
    terms = {
        "beds": NumericTerm(False, 1.0, 2.0, 4.0),
        "minimum_nights": NumericTerm(True, 0.0, 1.0, 1.0),
    }
    df = table(
        "id int, beds double, minimum_nights double",
        [(0, 3, 9), (1, None, None), (2, 1, -1), (3, 1, -5)],
    )
    scored_df = with_predictions(
        df.repartition(1), {"p": LinearModel(preprocessor, 5.0, terms)}, ["id"]
    )
    expected = [9 + math.log(10), 7 + math.log(4), 5 + math.log(4), 5 + math.log(4)]
    assert [
        predicted for _, predicted in collect_sorted_rows(scored_df)
    ] == pytest.approx(expected, rel=1e-14)
    assert "zip_with" not in get_physical_plan(scored_df)


def test_medians_of_many_columns_are_exact(table, distributed_plans):
    rng = np.random.default_rng(2)
    columns = [f"x{i}" for i in range(9)]
    x = np.column_stack(
        [
            rng.integers(0, 5, (400, 6)),
            rng.normal(size=400),
            40.7 + rng.random(400) * 1e-9,
        ]
    )
    x[rng.random(x.shape) < 0.2] = np.nan
    rows = ([*(None if np.isnan(value) else value for value in row), None] for row in x)
    medians = column_medians(
        table(", ".join(f"{name} double" for name in columns), rows), columns
    )
    assert medians == dict(zip(columns[:-1], np.nanmedian(x, axis=0), strict=True))
