"""Column expressions for the vote-share model and the what-if interval.

Spark SQL has no log-gamma or binomial function, so ``log_gamma`` is a Stirling series
written as built-in arithmetic; it stays JVM-side and inside codegen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Stirling series coefficients of ln Γ(x): 1/12, -1/360, 1/1260, -1/1680, 1/1188.
_STIRLING = (1.0 / 12.0, -1.0 / 360.0, 1.0 / 1260.0, -1.0 / 1680.0, 1.0 / 1188.0)
# Arguments below this are shifted up by the recurrence Γ(x+1) = xΓ(x).
_SHIFT = 10
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
# Grid over the knot range on which the spline basis is orthonormalized.
SPLINE_GRID_POINTS = 201


def log_gamma(x: Column) -> Column:
    """ln Γ(x) for x >= 1, accurate to about 1e-13 (absolute).

    Written so that ``x`` is referenced few times (Horner form, one shift, the small-x
    correction as the log of one product): a tree that repeats its argument grows past
    the generated-code size limit inside aggregations and falls back to slow paths.
    """
    x = x.cast("double")
    small = x < _SHIFT
    shifted = x + F.when(small, F.lit(float(_SHIFT))).otherwise(F.lit(0.0))
    inv = 1.0 / shifted
    inv2 = F.pow(inv, 2)
    series = F.lit(_STIRLING[-1])
    for c in reversed(_STIRLING[:-1]):
        series = series * inv2 + c
    stirling = (shifted - 0.5) * F.log(shifted) - shifted + _HALF_LOG_2PI + inv * series
    rising = x
    for k in range(1, _SHIFT):
        rising = rising * (x + k)
    return stirling - F.when(small, F.log(rising)).otherwise(F.lit(0.0))


def log_choose(n: Column, k: Column) -> Column:
    """ln C(n, k) for integers 0 <= k <= n."""
    return log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)


def xlogx(x: Column) -> Column:
    """x·ln(x) with 0·ln(0) = 0."""
    x = x.cast("double")
    return F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0))


def share(part: Column, whole: Column) -> Column:
    """part / whole, NULL when either is NULL or the whole is 0."""
    return F.try_divide(part.cast("double"), F.nullif(whole, F.lit(0)).cast("double"))


def shift_log_odds(p: Column, beta: Column) -> Column:
    """Inverse logit of logit(p) + beta; p of 0 stays 0 and p of 1 stays 1."""
    p = p.cast("double")
    logit = F.log(p) - F.log1p(-p)
    shifted = 1.0 / (1.0 + F.exp(-(logit + beta)))
    return F.when(p <= 0, F.lit(0.0)).when(p >= 1, F.lit(1.0)).otherwise(shifted)


def _truncated_power_basis(t, scaled: Sequence[float], pos_cube):
    """The natural-spline columns on scaled inputs, for Columns or NumPy arrays."""
    last = scaled[-1]

    def d(j: int):
        return (pos_cube(t - scaled[j]) - pos_cube(t - last)) / (last - scaled[j])

    d_last = d(len(scaled) - 2)
    return [t] + [d(j) - d_last for j in range(len(scaled) - 2)]


def _scaled_knots(knots: Sequence[float]) -> tuple[float, float, list[float]]:
    ks = sorted({float(k) for k in knots})
    if len(ks) < 2:
        raise ValueError("spline knots span no range")
    lo, width = ks[0], ks[-1] - ks[0]
    return lo, width, [(k - lo) / width for k in ks]


def spline_orthonormalizer(knots: Sequence[float], grid_points: int = SPLINE_GRID_POINTS) -> np.ndarray:
    """Matrix M so that the basis times M is orthonormal over an even grid of the range.

    The raw truncated-power columns are nearly collinear (their coefficients run into
    the thousands), which stalls iterative fits whose stopping rule is an absolute
    coefficient change. M = R^-1 from the QR decomposition of the basis on the grid;
    it depends on the knots only, so every row of any size of data uses the same M.
    """
    _, _, scaled = _scaled_knots(knots)
    grid = np.linspace(0.0, 1.0, grid_points)
    cols = _truncated_power_basis(grid, scaled, lambda v: np.maximum(v, 0.0) ** 3)
    _, r = np.linalg.qr(np.column_stack(cols))
    return np.linalg.inv(r)


def natural_spline_basis(x: Column, knots: Sequence[float], orthonormal: bool = True) -> list[Column]:
    """Natural cubic spline basis of ``x`` without the constant, ``len(knots) - 1`` columns.

    With x and the knots k1..kK scaled to [0, 1] by the boundary knots, and
    d_j = ((x - k_j)+^3 - (x - kK)+^3) / (kK - k_j), the raw columns are x and
    d_j - d_(K-1) for j = 1..K-2 (Hastie, Tibshirani and Friedman, The Elements of
    Statistical Learning, 2nd ed., section 5.2.1). By default they are recombined with
    ``spline_orthonormalizer``, a fixed linear map, so the span is unchanged. The basis
    is 0 at the lowest knot, so the model intercept is the log-odds at the lowest
    position. It spans the same space as the B-spline form of a natural spline with the
    same knots.
    """
    lo, width, scaled = _scaled_knots(knots)
    t = (x.cast("double") - lo) / width
    raw = _truncated_power_basis(t, scaled, lambda v: F.pow(F.greatest(v, F.lit(0.0)), 3))
    if not orthonormal:
        return raw
    m = spline_orthonormalizer(knots)
    out = []
    for j in range(m.shape[1]):
        col = F.lit(0.0)
        for i, b in enumerate(raw):
            if m[i, j] != 0.0:
                col = col + b * float(m[i, j])
        out.append(col)
    return out
