"""Survival functions (upper-tail probabilities) of test statistics, intended for small aggregated results.

The t, F and studentized range statistics each divide a quantity with a known distribution by an estimated standard
deviation S, where S squared is a chi-square variable divided by its degrees of freedom. Each survival function is
therefore an expectation over S, so all three share one quadrature rule. It stays accurate at trillions of degrees of
freedom, where formulas based on log-gamma lose precision.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, when

# The quadrature covers S wherever its density exceeds exp(-LOG_DENSITY_CUTOFF) times the peak.
LOG_DENSITY_CUTOFF = 70.0


def t_sf(t: Column, dof: Column) -> Column:
    """Return P(T > t) under Student's t distribution."""
    return _apply_scalar_udf(student_tail, t, dof)


def f_sf(f: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return P(F > f) under the F distribution. `dof_between` must be integer-valued."""
    return _apply_scalar_udf(fisher_tail, f, dof_between, dof_within)


def studentized_range_sf(q: Column, n_groups: Column, dof: Column) -> Column:
    """Return P(Q > q) for the studentized range of `n_groups` means."""
    return _apply_scalar_udf(studentized_tail, q, n_groups, dof)


def studentized_range_critical_value(
    alpha: float, n_groups: Column, dof: Column
) -> Column:
    """Return the critical value of the studentized range at significance level `alpha`."""
    return _apply_scalar_udf(studentized_critical_value, lit(alpha), n_groups, dof)


def zero_below(value: Column, threshold: float) -> Column:
    """Set values with magnitude below `threshold` to 0 to avoid reporting numerical noise."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def normal_sf(z: np.ndarray) -> np.ndarray:
    """Return P(Z > z) under the standard normal distribution."""
    return np.vectorize(math.erfc, otypes=[float])(z / math.sqrt(2)) / 2


def student_tail(t: float, dof: float) -> float:
    """Compute `t_sf` for scalar inputs."""
    scales, weights = _deviation_quadrature(dof)
    return float(weights @ normal_sf(t * scales))


def fisher_tail(f: float, dof_between: float, dof_within: float) -> float:
    """Compute `f_sf` for scalar inputs, using the finite series for the chi-square survival function."""
    if f <= 0:
        return 1.0
    scales, weights = _deviation_quadrature(dof_within, sharpness=dof_between)
    half_chi2 = dof_between * f * scales**2 / 2
    parity = dof_between % 2
    chi2_sf = 2 * parity * normal_sf(np.sqrt(2 * half_chi2))
    for power in np.arange(parity / 2, dof_between / 2):
        chi2_sf += np.exp(
            power * np.log(half_chi2) - half_chi2 - math.lgamma(power + 1)
        )
    return float(weights @ chi2_sf)


def studentized_tail(q: float, n_groups: float, dof: float) -> float:
    """Compute `studentized_range_sf` for scalar inputs: the probability that the range of the means exceeds q * S."""
    scales, weights = _deviation_quadrature(dof, sharpness=n_groups)
    z_min, step = np.linspace(-8, 8, 129, retstep=True)
    density = np.exp(-(z_min**2) / 2) * step / math.sqrt(2 * math.pi)
    interval_prob = normal_sf(z_min) - normal_sf(z_min + q * scales[:, None])
    return float(
        np.clip(
            1 - n_groups * weights @ (interval_prob ** int(n_groups - 1) @ density),
            0,
            1,
        )
    )


def studentized_critical_value(alpha: float, n_groups: float, dof: float) -> float:
    """Compute `studentized_range_critical_value` for scalar inputs, using bisection."""
    low, high = 0.0, 4.0
    while studentized_tail(high, n_groups, dof) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-11 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if studentized_tail(mid, n_groups, dof) > alpha else (low, mid)
        )
    return high


def _deviation_quadrature(
    dof: float, sharpness: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-spaced quadrature nodes for S and weights that sum to 1. Higher `sharpness` gives a finer grid."""
    log_bound = math.sqrt(LOG_DENSITY_CUTOFF / dof)
    log_scales = np.arange(
        -log_bound - LOG_DENSITY_CUTOFF / dof,
        log_bound,
        0.3 / math.sqrt(dof + sharpness + 8),
    )
    weights = np.exp(dof * (log_scales - np.expm1(2 * log_scales) / 2))
    return np.exp(log_scales), weights / weights.sum()


def _apply_scalar_udf(func: Callable[..., float], *cols: Column) -> Column:
    """Apply `func` as an Arrow UDF, once per distinct row in each batch. The result is null if any argument is null."""

    def apply(*batches: pa.Array) -> pa.Array:
        rows = list(zip(*(batch.to_pylist() for batch in batches), strict=True))
        results = {row: func(*row) for row in set(rows) if None not in row}
        return pa.array([results.get(row) for row in rows], pa.float64())

    return arrow_udf(apply, "double")(*(col.cast("double") for col in cols))
