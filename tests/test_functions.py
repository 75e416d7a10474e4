"""Tests for column expressions. All malformed input is synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct
from nightrate.functions import parsing, tails
from nightrate.functions.arrays import binary_to_matrix, matrix_to_binary
from nightrate.functions.expressions import string_array_literal
from nightrate.functions.grid import cell_index_columns


@pytest.fixture
def check(table):
    """Return a helper that asserts an expression maps each input in `cases` to its expected value."""

    def assert_cases(expression, cases, data_type="string"):
        df = table(f"given {data_type}", [(value,) for value in cases])
        assert dict(df.select("given", expression(col("given"))).collect()) == cases

    return assert_cases


def test_parse_price(check):
    valid = {
        "$1,250.00": 1250,
        "$0.00": 0,
        "-$20.50": -20.5,
        " $75\t": 75,
        "\xa099.5": 99.5,
        ".5": 0.5,
    }
    invalid = [
        "n/a",
        "12d",
        "NaN",
        "Infinity",
        "$",
        "",
        "€80.00",
        "$90 a night",
        "1 2",
        "1e999",
        None,
    ]
    check(parsing.parse_price, valid | dict.fromkeys(invalid))


def test_parse_double_handles_long_exponents_and_overflow(check):
    cases = {
        "1.5E+002": 150,
        "25e-001": 2.5,
        "1e308": 1e308,
        "1e309": None,
        "-1e309": None,
        "9" * 400: None,
    }
    check(parsing.parse_double, cases)


def test_parse_complete_json_rejects_trailing_content(check):
    suffixes = [
        ',"b":1',
        ',"value":[2]',
        "}]",
        '},{"value":[2]',
        ',"0":null}]',
        "]",
        " x",
        ",[2]",
    ]
    cases = {" [1]\n": [1]} | {f"[1]{suffix}": None for suffix in suffixes}
    check(lambda text: parsing.parse_complete_json(text, "array<int>"), cases)
    cases = {
        '{"status":1,"x":2}': (1,),
        '{"status":1},"x":1': None,
        "[]": None,
        "1": None,
        "": None,
    }
    check(lambda text: parsing.parse_complete_json(text, "struct<status: int>"), cases)


def test_parse_integer_preserves_precision(check):
    valid = {
        "2.0": 2,
        "-7": -7,
        "9007199254740993": 2**53 + 1,
        "9007199254740993.00": 2**53 + 1,
    }
    check(
        parsing.parse_integer,
        valid | dict.fromkeys(["2.5", "20.50", "two", "3+", "9" * 20, "", None]),
    )


def test_parse_flag(check):
    true_values = ["t", "T", "TRUE", "true"]
    false_values = ["f", "1", "yes", " t", "t\n", "", None]
    check(
        parsing.parse_flag,
        dict.fromkeys(true_values, 1) | dict.fromkeys(false_values, 0),
    )


def test_parse_bathroom_count_and_shared_flag(check):
    cases = {
        "1.5 shared baths": (1.5, 1),
        "Half-bath": (0.5, 0),
        "SHARED HALF-BATH": (0.5, 1),
        "1 and a half baths": (0.5, 0),
        "Baths: 3. Showers: 2": (3, 0),
        "0 baths": (0, 0),
        "-2 baths": (2, 0),
        "bath": (None, 0),
        None: (None, 0),
    }
    check(
        lambda text: struct(
            parsing.parse_bathroom_count(text), parsing.bathroom_shared(text)
        ),
        cases,
    )


def test_years_since(check):
    invalid = [
        "2019-02-30",
        "0000-01-01",
        "2020",
        "2020-1-1",
        " 2020-12-31",
        "2020-12-31 10:00",
        "unknown",
        None,
    ]
    check(
        parsing.years_since,
        {"2020-12-31": 4.0, "2025-06-01": 0.0} | dict.fromkeys(invalid),
    )


def test_clip_preserves_nulls(check):
    check(
        lambda nights: parsing.clip(nights, high=365),
        {1000: 365, 365: 365, -1: -1, None: None},
        "bigint",
    )


def test_cell_indices_round_half_to_even_and_require_both_coordinates(table):
    points_df = table(
        "latitude double, longitude double",
        [(40.7128, -74.0060), (0.0025, 0.0035), (40.0, None)],
    )
    cells = points_df.select(*cell_index_columns().values()).collect()
    assert list(map(tuple, cells)) == [(40713, -74006), (2, 4), (None, None)]


def test_binary_matrix_round_trip_handles_sliced_and_chunked_arrays():
    matrix = np.arange(24, dtype=np.uint8).reshape(3, 8).T
    blobs = matrix_to_binary(matrix)
    np.testing.assert_array_equal(binary_to_matrix(blobs[2:5]), matrix[2:5])
    np.testing.assert_array_equal(
        binary_to_matrix(pa.chunked_array([blobs[1:3], blobs[3:]])), matrix[1:]
    )


def test_string_array_literal_preserves_special_characters(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "\\u0041",
        "50%_",
        "🏠",
        "",
    ]
    assert spark.range(1).select(string_array_literal(strings)).first()[0] == strings


@pytest.mark.parametrize("t", [-3.0, 0.0, 0.7, 12.0, 4000.0])
def test_student_tail_matches_closed_forms(t):
    assert tails.student_tail(t, 1) == pytest.approx(
        0.5 - math.atan(t) / math.pi, rel=1e-9
    )
    assert tails.student_tail(t, 2) == pytest.approx(
        0.5 - t / (2 * math.sqrt(2 + t * t)), rel=1e-7
    )


def test_student_tail_converges_to_normal_for_large_dof():
    assert tails.student_tail(6.0, 1e12) == pytest.approx(
        math.erfc(6 / math.sqrt(2)) / 2, rel=1e-7, abs=0
    )


@pytest.mark.parametrize(("f", "dof"), [(27, 6), (0.2, 3), (25, 50_000)])
def test_fisher_tail_matches_closed_forms(f, dof):
    assert tails.fisher_tail(f, 2, dof) == pytest.approx(
        (1 + 2 * f / dof) ** (-dof / 2), rel=1e-9, abs=0
    )
    assert tails.fisher_tail(f, 1, dof) == pytest.approx(
        2 * tails.student_tail(math.sqrt(f), dof), rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    ("f", "dof_between", "dof_within"),
    [(3.3258, 5, 10), (2.8661, 4, 20), (1.9317, 20, 30)],
)
def test_fisher_tail_matches_published_critical_values(f, dof_between, dof_within):
    assert tails.fisher_tail(f, dof_between, dof_within) == pytest.approx(
        0.05, abs=1e-5
    )


@pytest.mark.parametrize(
    ("groups", "dof", "q"),
    [(3, 6, 4.339), (3, 10, 3.877), (5, 20, 4.232), (10, 1e9, 4.474)],
)
def test_studentized_range_matches_published_critical_values(groups, dof, q):
    assert tails.studentized_critical_value(0.05, groups, dof) == pytest.approx(
        q, abs=6e-4
    )


def test_studentized_tail_for_two_groups_matches_student_tail():
    assert tails.studentized_tail(3.0, 2, 7) == pytest.approx(
        2 * tails.student_tail(3 / math.sqrt(2), 7), rel=1e-9
    )
