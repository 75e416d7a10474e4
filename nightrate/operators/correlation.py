"""Pearson correlations and least-squares fits for many features in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from nightrate.functions.parsing import clip
from nightrate.functions.tails import t_sf, zero_below
from nightrate.operators.profiling import is_non_constant
from nightrate.operators.ranking import top_k
from nightrate.operators.reshape import complete_cases, melt_numeric
from nightrate.operators.sizing import spread

MIN_P_VALUE = 1e-12


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate complete pairs into Pearson's r. Returns null for a constant column, where `corr` would raise."""
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(is_non_constant(x) & is_non_constant(y), clip(r, -1.0, 1.0))


def linear_fit_aggregates(x: str, y: str) -> list[Column]:
    """Return aggregates that regress `y` on `x` over complete pairs: n_rows, slope, intercept, r, x_min and x_max."""
    slope = when(is_non_constant(x), try_divide(covar_pop(x, y), var_pop(x)))
    return [
        count(x).alias("n_rows"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        pearson(x, y).alias("r"),
        F.min(x).cast("double").alias("x_min"),
        F.max(x).cast("double").alias("x_max"),
    ]


def fit_trend_lines(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress `target` on each feature within each group, using `linear_fit_aggregates`."""
    return (
        _feature_target_pairs(df, features, target, by)
        .groupBy(*by, "feature")
        .agg(*linear_fit_aggregates("value", target))
    )


def correlation_tests(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return one row per feature with `linear_fit_aggregates` and the two-sided `p_value` of r, over complete rows."""
    fits = [
        struct(lit(name).alias("feature"), *linear_fit_aggregates(name, target))
        for name in features
    ]
    fits_df = (
        complete_cases(df, [*features, target])
        .agg(array(*fits).alias("fits"))
        .select(inline("fits"))
    )
    r = F.abs("r")
    dof = when(col("n_rows") > 2, col("n_rows") - 2)
    t = r * sqrt(try_divide(dof, 1 - r * r))
    p_value = when(dof.isNotNull() & (r == 1), 0.0).otherwise(2 * t_sf(t, dof))
    return fits_df.withColumn("p_value", zero_below(p_value, MIN_P_VALUE))


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return (feature, n_pairs, r) for each feature whose correlation with `target` is defined."""
    pairs_df = _feature_target_pairs(
        spread(df.select(*features, target)), features, target
    )
    correlations_df = pairs_df.groupBy("feature").agg(
        count("*").alias("n_pairs"), pearson("value", target).alias("r")
    )
    return correlations_df.filter(col("r").isNotNull())


def sparse_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute `target_correlations` for sparse integer features, summing only nonzero values. Nulls count as 0."""
    complete_df = complete_cases(df, [target]).select(*features, target)
    n, mean, variance = complete_df.agg(
        count("*"), avg(target), when(is_non_constant(target), var_pop(target))
    ).first()
    x = col("value")
    x_sum_squares = F.sum(x * x) - F.sum(x) * (F.sum(x) / n)
    r = try_divide(
        F.sum(x * (col(target) - lit(mean))), sqrt(x_sum_squares * n * lit(variance))
    )
    nonzero_df = melt_numeric(complete_df, features, [target]).filter(x != 0)
    correlations_df = nonzero_df.groupBy("feature").agg(
        lit(n).cast("bigint").alias("n_pairs"), clip(r, -1.0, 1.0).alias("r")
    )
    return correlations_df.filter(col("r").isNotNull())


def top_correlations(
    correlations_df: DataFrame, k: int = 20, min_pairs: int = 30
) -> DataFrame:
    """Return the top `k` correlations by magnitude, ranked in `r_rank`, among those with at least `min_pairs` pairs."""
    return top_k(
        correlations_df.filter(col("n_pairs") >= min_pairs),
        [F.abs("r").desc(), "feature"],
        k,
        "r_rank",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (feature_a, feature_b, n_rows, r) for each ordered pair in a small set of columns, over complete rows."""
    cells = [
        struct(
            lit(a).alias("feature_a"),
            lit(b).alias("feature_b"),
            count("*").alias("n_rows"),
            pearson(*sorted((a, b))).alias("r"),
        )
        for a in columns
        for b in columns
    ]
    return (
        complete_cases(df, columns)
        .agg(array(*cells).alias("cells"))
        .select(inline("cells"))
    )


def _feature_target_pairs(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    return complete_cases(melt_numeric(df, features, [*by, target]), ["value", target])
