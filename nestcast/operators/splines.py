"""Knot slopes of cubic splines, solved with NumPy inside ``applyInPandas``.

Only the knots (bins with a mean) of one series travel to a Python worker, and only
one slope per knot comes back; the dense grid is evaluated in Spark from those slopes
(cubic Hermite pieces reproduce the spline exactly). The work per group is a banded
linear solve, linear in the number of knots. Both the quadratic and the cubic (not-a-knot ends,
de Boor 1978) are solved per block of a series with borrowed knots on each side, so a long
series is spread over tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's solvers with the task by value, so Python workers need numpy and
# pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _thomas(sub: np.ndarray, diag: np.ndarray, sup: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a tridiagonal system (sub[0] and sup[-1] unused)."""
    n = len(diag)
    c = np.zeros(n)
    d = np.zeros(n)
    c[0] = sup[0] / diag[0]
    d[0] = rhs[0] / diag[0]
    for i in range(1, n):
        m = diag[i] - sub[i] * c[i - 1]
        c[i] = sup[i] / m if i < n - 1 else 0.0
        d[i] = (rhs[i] - sub[i] * d[i - 1]) / m
    x = np.zeros(n)
    x[-1] = d[-1]
    for i in range(n - 2, -1, -1):
        x[i] = d[i] - c[i] * x[i + 1]
    return x


def not_a_knot_second_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Second derivatives M at the knots of the not-a-knot cubic spline (n >= 4)."""
    n = len(x)
    h = np.diff(x)
    delta = np.diff(y) / h
    r = 6.0 * (delta[1:] - delta[:-1])          # equations for knots 1..n-2
    sub = h[:-1].copy()
    diag = 2.0 * (h[:-1] + h[1:])
    sup = h[1:].copy()
    a = h[0] / h[1]
    diag[0] = h[0] * (1.0 + a) + 2.0 * (h[0] + h[1])
    sup[0] = h[1] - h[0] * a
    b = h[-1] / h[-2]
    sub[-1] = h[-2] - h[-1] * b
    diag[-1] = 2.0 * (h[-2] + h[-1]) + h[-1] * (1.0 + b)
    inner = _thomas(sub, diag, sup, r)
    m = np.empty(n)
    m[1:-1] = inner
    m[0] = (1.0 + a) * m[1] - a * m[2]
    m[-1] = (1.0 + b) * m[-2] - b * m[-3]
    return m


def quadratic_slopes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slopes at the points of the quadratic interpolating spline whose knots are the
    midpoints between points, the first and last midpoint left out (n >= 3).

    The spline is one quadratic across each point, which for an interior point gives
    ``s[i-1]/h[i-1] + 3 s[i] (1/h[i-1] + 1/h[i]) + s[i+1]/h[i] = 4 (d[i-1]/h[i-1] + d[i]/h[i])``
    with ``d`` the secant slopes; the first and last intervals hold no knot, so one
    quadratic spans each: ``s[0] + s[1] = 2 d[0]`` and ``s[n-2] + s[n-1] = 2 d[n-2]``.
    The interior rows are diagonally dominant with ratio 1/3 whatever the spacing.
    """
    n = len(x)
    h = np.diff(x)
    d = np.diff(y) / h
    sub, diag, sup, rhs = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    diag[0], sup[0], rhs[0] = 1.0, 1.0, 2.0 * d[0]
    diag[-1], sub[-1], rhs[-1] = 1.0, 1.0, 2.0 * d[-1]
    sub[1:-1] = 1.0 / h[:-1]
    sup[1:-1] = 1.0 / h[1:]
    diag[1:-1] = 3.0 * (1.0 / h[:-1] + 1.0 / h[1:])
    rhs[1:-1] = 4.0 * (d[:-1] / h[:-1] + d[1:] / h[1:])
    return _thomas(sub, diag, sup, rhs)


def slopes_from_second_derivatives(x: np.ndarray, y: np.ndarray, m: np.ndarray) -> np.ndarray:
    """First derivatives at the knots of the cubic spline with knot values y and curvature m."""
    h = np.diff(x)
    delta = np.diff(y) / h
    d = np.empty(len(x))
    d[:-1] = delta - h * (2.0 * m[:-1] + m[1:]) / 6.0
    d[-1] = delta[-1] + h[-1] * (m[-2] + 2.0 * m[-1]) / 6.0
    return d


SLOPE_FIELDS = [T.StructField("_bin", T.LongType()), T.StructField("_x", T.DoubleType()),
                T.StructField("_mean", T.DoubleType()), T.StructField("_g", T.DoubleType()),
                T.StructField("_d", T.DoubleType()), T.StructField("_gmin", T.LongType()),
                T.StructField("_gmax", T.LongType()), T.StructField("_nk", T.LongType())]
NEIGHBOUR_COLUMNS = ["_bin", "_x", "_mean", "_g", "_d"]


def spline_slopes(knots: DataFrame, keys: list[str], min_knots: int = 4, quadratic: bool = False) -> DataFrame:
    """Per series: fitted knot values ``_g`` and slopes ``_d`` of the cubic spline, and for
    every knot the same fields of the previous (``<c>_p1``) and next (``<c>_n1``) knot.
    ``quadratic=True`` gives the knot slopes of the quadratic interpolating spline
    (``quadratic_slopes``) instead, with ``_g`` equal to the knot values.

    The solve sees its whole group, so it hands out the neighbours too and no window is
    needed afterwards. A group is one series, or, when the knots carry ``_blk`` and
    ``_halo`` (blocks with borrowed knots on each side), one block of a series; the
    interpolating spline is then solved per block, its borrowed edges standing in for the
    series' far knots. Series with fewer than ``min_knots`` knots (``_nk``) get NULL
    slopes, which leaves their gaps empty.
    """
    extra = [c for c in ("_origin", "_blk", "_halo") if c in knots.columns]
    cols = [*keys, *extra, "_bin", "_x", "_mean", "_gmin", "_gmax", "_nk"]
    src = knots.select(*cols)
    key_fields = [f for f in src.schema.fields if f.name in keys or f.name in extra]
    by_name = {f.name: f.dataType for f in SLOPE_FIELDS}
    neighbour_fields = [T.StructField(f"{c}_{side}", by_name[c]) for side in ("p1", "n1") for c in NEIGHBOUR_COLUMNS]
    schema = T.StructType(key_fields + SLOPE_FIELDS + neighbour_fields)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_x").reset_index(drop=True)
        x = pdf["_x"].to_numpy(dtype=float)
        y = pdf["_mean"].to_numpy(dtype=float)
        g = y.copy()
        d = np.full(len(x), np.nan)
        if len(x) >= min_knots and int(pdf["_nk"].iloc[0]) >= min_knots:
            if quadratic:
                d = quadratic_slopes(x, y)
            else:
                m = not_a_knot_second_derivatives(x, y)
                d = slopes_from_second_derivatives(x, g, m)
        out = pdf[[f.name for f in key_fields] + ["_bin", "_x", "_mean", "_gmin", "_gmax", "_nk"]].copy()
        out["_g"] = g
        out["_d"] = d
        for c in NEIGHBOUR_COLUMNS:
            col = out[c].astype("Int64") if c == "_bin" else out[c]
            out[f"{c}_p1"] = col.shift(1)
            out[f"{c}_n1"] = col.shift(-1)
        return out[[f.name for f in schema.fields]]

    group = [*keys, *(["_blk"] if "_blk" in extra else [])]
    return src.groupBy(*group).applyInPandas(solve, schema)


def interpolating_knots(x: np.ndarray, k: int) -> np.ndarray:
    """Default knots of an interpolating spline of degree ``k`` through the points ``x``.

    Odd degrees put knots at the points and even ones at the midpoints between them. As a spline
    has one coefficient for each point, the same number of knots is left out at either end.
    """
    ends = (k + 1) // 2
    inner = x[ends:len(x) - ends] if k % 2 else ((x[1:] + x[:-1]) / 2)[ends:len(x) - 1 - ends]
    return np.r_[(x[0],) * (k + 1), inner, (x[-1],) * (k + 1)]


def bspline_basis(t: np.ndarray, k: int, xs: np.ndarray):
    """Span index and the k+1 non-zero B-spline values at each point (Cox-de Boor)."""
    n_coef = len(t) - k - 1
    span = np.clip(np.searchsorted(t, xs, side="right") - 1, k, n_coef - 1)
    basis = np.zeros((len(xs), k + 1))
    basis[:, 0] = 1.0
    left = np.zeros((len(xs), k + 1))
    right = np.zeros((len(xs), k + 1))
    for j in range(1, k + 1):
        left[:, j] = xs - t[span + 1 - j]
        right[:, j] = t[span + j] - xs
        saved = np.zeros(len(xs))
        for r in range(j):
            temp = basis[:, r] / (right[:, r + 1] + left[:, j - r])
            basis[:, r] = saved + right[:, r + 1] * temp
            saved = left[:, j - r] * temp
        basis[:, j] = saved
    return span, basis


def spline_values(t: np.ndarray, c: np.ndarray, k: int, xs: np.ndarray) -> np.ndarray:
    span, basis = bspline_basis(t, k, xs)
    idx = span[:, None] - k + np.arange(k + 1)[None, :]
    return np.sum(basis * c[idx], axis=1)
