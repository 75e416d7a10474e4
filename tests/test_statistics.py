"""Check significance tests, correlations and distributions against hand-computed values and pandas."""

import math

import numpy as np
import pytest

from nightrate.functions import tails
from nightrate.operators.correlation import (
    correlation_matrix,
    correlation_tests,
    sparse_correlations,
    top_correlations,
    target_correlations,
)
from nightrate.operators.profiling import audit_binary_columns, column_moments, describe
from nightrate.queries import inputs, statistics
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def grouped(table):
    """Return a factory that builds a (name, x) DataFrame from named lists of values."""
    return lambda **groups: table(
        "name string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )


def test_correlation_tests(table):
    df = table(
        "exact int, noisy int, flat double, y double",
        [(1, 1, 0.1, 2), (2, 3, 0.1, 4), (3, 2, 0.1, 6), (4, 4, 0.1, 8)],
    )
    exact, constant, noisy = collect_sorted_rows(
        correlation_tests(df, ["exact", "noisy", "flat"], "y"),
        "feature",
        "r",
        "p_value",
        "slope",
        "intercept",
    )
    assert exact[1:] == pytest.approx((1, 0, 2, 0))
    assert constant[1:] == (None, None, None, None)
    assert noisy[1:] == pytest.approx((0.8, 0.2, 1.6, 1))
    assert collect_sorted_rows(
        correlation_tests(df.limit(2), ["exact"], "y"), "p_value"
    ) == [(None,)]
    assert (
        collect_sorted_rows(
            correlation_matrix(df.limit(0), ["exact", "y"]), "n_rows", "r"
        )
        == [(0, None)] * 4
    )


def test_constant_and_sparse_features_are_not_ranked(spark):
    df = spark.range(40).selectExpr(
        "id as y", "-id as good", "0.3D as flat", "if(id < 29, id, null) as sparse"
    )
    assert collect_sorted_rows(
        top_correlations(target_correlations(df, ["good", "flat", "sparse"], "y")),
        "feature",
    ) == [("good",)]


def test_sparse_correlations_match_dense_correlations(spark):
    df = spark.range(50).selectExpr(
        "sqrt(id) as y", "0 as never", "1 as always", "int(id % 7 = 0) * 2 as rare"
    )
    args = df, ["never", "always", "rare"], "y"
    assert_same_rows(sparse_correlations(*args), target_correlations(*args))


def test_skewness_and_summaries_handle_constant_and_null_columns(table):
    df = table(
        "x int, flat double, empty double",
        [(x, 0.1, None) for x in (1, 2, 3, 10, 20, 21)],
    )
    skews = dict(collect_sorted_rows(column_moments(df, df.columns), "feature", "skew"))
    assert skews == {
        "x": pytest.approx(0.398518, abs=1e-6),
        "flat": None,
        "empty": None,
    }
    all_null, constant, _ = collect_sorted_rows(
        describe(df, df.columns), "feature", "n_values", "n_null", "std_value", "q1"
    )
    assert (all_null, constant) == (("empty", 0, 6, None, None), ("flat", 6, 0, 0, 0.1))


def test_binary_audit(table):
    df = table("clean int, dirty int", [(0, 2), (1, -1), (None, 2), (1, None)])
    assert collect_sorted_rows(audit_binary_columns(df, df.columns)) == [
        ("clean", 0, 0, []),
        ("dirty", 3, 2, [-1, 2]),
    ]


def test_walkability_tiers_match_pandas(spark, small):
    pdf = (
        inputs.linked_listings(spark, small.root)
        .select("log_price", "walkscore")
        .dropna()
        .toPandas()
    )
    tertiles = np.quantile(pdf.log_price, [1 / 3, 2 / 3], method="nearest")
    tiers = pdf.walkscore.groupby(
        np.array(["Low", "Mid", "High"])[np.searchsorted(tertiles, pdf.log_price)]
    )
    ss_between = (tiers.size() * (tiers.mean() - pdf.walkscore.mean()) ** 2).sum()
    ss_within = (tiers.var() * (tiers.size() - 1)).sum()

    for row in statistics.walkability_tier_anova(spark, small.root).collect():
        expected = (
            tiers.size()[row.tier],
            ss_between / 2 / (ss_within / (len(pdf) - 3)),
            ss_between / (ss_between + ss_within),
        )
        assert (row.n_rows, row.f_stat, row.eta_sq) == pytest.approx(expected)
    pairs = collect_sorted_rows(
        statistics.walkability_tier_tukey(spark, small.root),
        "group_a",
        "group_b",
        "ci_high",
    )
    assert [pair[:2] for pair in pairs] == [
        ("High", "Low"),
        ("High", "Mid"),
        ("Low", "Mid"),
    ]
    for a, b, ci_high in pairs:
        std_error = math.sqrt(
            ss_within / (len(pdf) - 3) / 2 * (1 / tiers.size()[a] + 1 / tiers.size()[b])
        )
        assert ci_high == pytest.approx(
            tiers.mean()[b] - tiers.mean()[a] + 3.316 * std_error, abs=1e-3
        )


def test_price_tests_match_pandas(spark, small):
    pdf = small.read("listings").toPandas()
    superhost, non_superhost = (
        pdf.log_price[pdf.host_is_superhost == flag] for flag in (1, 0)
    )
    t_stat = (superhost.mean() - non_superhost.mean()) / math.hypot(
        superhost.sem(), non_superhost.sem()
    )
    overall = (
        statistics.superhost_welch_test(spark, small.root)
        .where("scope = 'Overall'")
        .first()
    )
    assert (overall.n_super, overall.t_stat) == pytest.approx((len(superhost), t_stat))
    assert overall.p_value == pytest.approx(tails.student_tail(t_stat, overall.dof))

    amenity_stats = (
        statistics.price_correlation_tests(spark, small.root)
        .where("feature = 'amenity_count'")
        .first()
    )
    coefficients = np.polyfit(pdf.amenity_count, pdf.log_price, 1)
    assert (
        amenity_stats.r,
        amenity_stats.slope,
        amenity_stats.intercept,
    ) == pytest.approx((pdf.amenity_count.corr(pdf.log_price), *coefficients))

    means = pdf[pdf.room_type == "Entire home/apt"].groupby("city").log_price.mean()
    anova_df = statistics.city_price_anova(spark, small.root)
    assert dict(collect_sorted_rows(anova_df, "city", "mean_value")) == pytest.approx(
        dict(means)
    )
    differences = collect_sorted_rows(
        statistics.city_price_tukey(spark, small.root),
        "group_a",
        "group_b",
        "mean_diff",
    )
    assert differences == [
        (a, b, pytest.approx(means[b] - means[a]))
        for a, b in (("chi", "la"), ("chi", "nyc"), ("la", "nyc"))
    ]
