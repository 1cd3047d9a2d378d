"""Cubic fills against direct NumPy versions built from their textbook definitions.

The references loop over knots and solve the full (dense) systems, so they share no
code with the Spark plans or the banded solvers.
"""

import datetime as dt

import numpy as np
import pytest

from nestcast.operators import resample as rs

BASE = dt.datetime(2024, 1, 1)


def _hermite(x, x0, y0, d0, x1, y1, d1):
    h = x1 - x0
    t = (x - x0) / h
    return (y0 * (2 * t**3 - 3 * t**2 + 1) + h * d0 * (t**3 - 2 * t**2 + t)
            + y1 * (-2 * t**3 + 3 * t**2) + h * d1 * (t**3 - t**2))


def _pchip_slopes(x, y):
    n = len(x)
    h = np.diff(x)
    m = np.diff(y) / h
    if n == 2:
        return np.array([m[0], m[0]])
    d = np.zeros(n)
    for k in range(1, n - 1):
        if m[k - 1] * m[k] > 0:
            w1 = 2 * h[k] + h[k - 1]
            w2 = h[k] + 2 * h[k - 1]
            d[k] = (w1 + w2) / (w1 / m[k - 1] + w2 / m[k])

    def edge(h0, h1, m0, m1):
        e = ((2 * h0 + h1) * m0 - h0 * m1) / (h0 + h1)
        if np.sign(e) != np.sign(m0):
            return 0.0
        if np.sign(m0) != np.sign(m1) and abs(e) > 3 * abs(m0):
            return 3 * m0
        return e

    d[0] = edge(h[0], h[1], m[0], m[1])
    d[-1] = edge(h[-1], h[-2], m[-1], m[-2])
    return d


def _akima_slopes(x, y):
    n = len(x)
    m = list(np.diff(y) / np.diff(x))
    if n == 2:
        return np.array([m[0], m[0]])
    ext = [3 * m[0] - 2 * m[1], 2 * m[0] - m[1]] + m + [2 * m[-1] - m[-2], 3 * m[-1] - 2 * m[-2]]
    d = np.zeros(n)
    f12 = [abs(ext[k + 3] - ext[k + 2]) + abs(ext[k + 1] - ext[k]) for k in range(n)]
    big = max(f12)
    for k in range(n):
        f1, f2 = abs(ext[k + 3] - ext[k + 2]), abs(ext[k + 1] - ext[k])
        if f1 + f2 > 1e-9 * big:
            d[k] = (f1 * ext[k + 1] + f2 * ext[k + 2]) / (f1 + f2)
        else:
            d[k] = 0.5 * (ext[k + 1] + ext[k + 2])
    return d


def _not_a_knot_dense(x, y):
    """Second derivatives from the full n x n system (interior equations + two end rows)."""
    n = len(x)
    h = np.diff(x)
    a = np.zeros((n, n))
    r = np.zeros(n)
    a[0, 0], a[0, 1], a[0, 2] = h[1], -(h[0] + h[1]), h[0]
    a[-1, -3], a[-1, -2], a[-1, -1] = h[-1], -(h[-2] + h[-1]), h[-2]
    for i in range(1, n - 1):
        a[i, i - 1], a[i, i], a[i, i + 1] = h[i - 1], 2 * (h[i - 1] + h[i]), h[i]
        r[i] = 6 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    return np.linalg.solve(a, r)


def _spline_value(x, xs, ys, ms):
    i = np.searchsorted(xs, x) - 1
    h = xs[i + 1] - xs[i]
    return (ms[i] * (xs[i + 1] - x) ** 3 / (6 * h) + ms[i + 1] * (x - xs[i]) ** 3 / (6 * h)
            + (ys[i] / h - ms[i] * h / 6) * (xs[i + 1] - x) + (ys[i + 1] / h - ms[i + 1] * h / 6) * (x - xs[i]))


def _series(seed, n=30, span=120):
    rng = np.random.default_rng(seed)
    hours = np.sort(rng.choice(span, size=n, replace=False))
    vals = np.round(rng.normal(0, 10, n).cumsum(), 3)
    return hours.astype(float), vals


def _spark_fill(spark, hours, vals, method, order=1):
    rows = [(1, BASE + dt.timedelta(hours=int(h)), float(v)) for h, v in zip(hours, vals)]
    df = spark.createDataFrame(rows, "sid long, ts timestamp_ntz, v double")
    g = rs.fill_gaps(rs.bin_means(df, ["sid"], "ts", "v", "1h"), ["sid"], "1h", method, order)
    out = {r._bin: r.value for r in g.collect()}
    base_bin = min(out)
    return {k - base_bin + int(hours[0]): v for k, v in out.items()}


@pytest.mark.parametrize("block", [4096, 7])
@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("method", ["pchip", "akima", "cubic"])
def test_cubic_fills_match_reference(spark, monkeypatch, seed, method, block):
    # small blocks put most neighbours of a knot in other blocks, exercising the halos
    monkeypatch.setattr(rs, "BLOCK_BINS", block)
    x, y = _series(seed)
    got = _spark_fill(spark, x, y, "polynomial" if method == "cubic" else method, 3)
    if method == "cubic":
        ms = _not_a_knot_dense(x, y)
    else:
        d = _pchip_slopes(x, y) if method == "pchip" else _akima_slopes(x, y)
    for b in range(int(x[0]), int(x[-1]) + 1):
        if b in x:
            want = y[list(x).index(b)]
        elif method == "cubic":
            want = _spline_value(b, x, y, ms)
        else:
            i = np.searchsorted(x, b) - 1
            want = _hermite(b, x[i], y[i], d[i], x[i + 1], y[i + 1], d[i + 1])
        assert got[b] == pytest.approx(want, rel=1e-7, abs=1e-7), (method, b)


def test_pchip_extrapolates_last_piece(spark):
    x = np.array([0.0, 2.0, 5.0])
    y = np.array([1.0, 3.0, 4.0])
    pts = list(zip(x, y)) + [(8.0, None)]
    rows = [(1, BASE + dt.timedelta(hours=int(h)), None if v is None else float(v)) for h, v in pts]
    df = spark.createDataFrame(rows, "sid long, ts timestamp_ntz, v double")
    g = rs.fill_gaps(rs.bin_means(df, ["sid"], "ts", "v", "1h"), ["sid"], "1h", "pchip")
    out = {r._bin: r.value for r in g.collect()}
    d = _pchip_slopes(x, y)
    base = min(out)
    assert out[base + 8] == pytest.approx(_hermite(8.0, 2.0, 3.0, d[1], 5.0, 4.0, d[2]))


def test_cubic_spline_solved_in_blocks_matches_whole_series(spark, monkeypatch):
    # a long series cut into many blocks whose borrowed edges are far shorter than it,
    # so each block's solve starts from an artificial end condition
    monkeypatch.setattr(rs, "BLOCK_BINS", 16)
    monkeypatch.setattr(rs, "SPLINE_HALO", 24)
    x, y = _series(7, n=240, span=900)
    got = _spark_fill(spark, x, y, "polynomial", 3)
    ms = _not_a_knot_dense(x, y)
    for b in range(int(x[0]), int(x[-1]) + 1):
        want = y[list(x).index(b)] if b in x else _spline_value(b, x, y, ms)
        assert got[b] == pytest.approx(want, rel=1e-7, abs=1e-7), b


def test_pchip_on_quarter_hour_bins(spark):
    # readings at odd minutes: two share a bin (their mean is the knot), one is NaN,
    # one is a redelivered copy of an earlier reading id
    rows = [
        (1, 1, BASE + dt.timedelta(minutes=3), 2.0),
        (2, 1, BASE + dt.timedelta(minutes=11), 4.0),
        (3, 1, BASE + dt.timedelta(minutes=50), 5.0),
        (4, 1, BASE + dt.timedelta(minutes=95), float("nan")),
        (5, 1, BASE + dt.timedelta(minutes=121), 1.0),
        (5, 1, BASE + dt.timedelta(minutes=121), 1.0),
        (6, 1, BASE + dt.timedelta(minutes=200), 6.5),
    ]
    df = spark.createDataFrame(rows, "rid long, sid long, ts timestamp_ntz, v double")
    binned = rs.bin_means(df, ["sid"], "ts", "v", "15min", dedup_on=["rid"])
    g = rs.labelled(rs.fill_gaps(binned, ["sid"], "15min", "pchip"), ["sid"], "15min", "ts", "v")
    got = {int((r.ts - BASE).total_seconds() // 900): r.v for r in g.collect()}
    x = np.array([0.0, 3.0, 8.0, 13.0])
    y = np.array([3.0, 5.0, 1.0, 6.5])
    d = _pchip_slopes(x, y)
    assert sorted(got) == list(range(14))
    for b in range(14):
        if b in x:
            want = y[list(x).index(b)]
        else:
            i = np.searchsorted(x, b) - 1
            want = _hermite(b, x[i], y[i], d[i], x[i + 1], y[i + 1], d[i + 1])
        assert got[b] == pytest.approx(want, rel=1e-9, abs=1e-9), b


def _quadratic_dense(x, y):
    """Quadratic spline through (x, y) with knots at the midpoints m_1..m_(n-3), from the
    full system in the truncated power basis 1, t, t^2, (t - m_j)_+^2 (t scaled to [0, 1])."""
    lo, span = x[0], x[-1] - x[0]
    t = (x - lo) / span
    knots = ((t[1:] + t[:-1]) / 2)[1:-1]

    def basis(v):
        v = np.atleast_1d(v)
        return np.column_stack([np.ones_like(v), v, v**2] + [np.clip(v - k, 0, None) ** 2 for k in knots])

    coef = np.linalg.solve(basis(t), y)
    return lambda v: float((basis((np.asarray(v, dtype=float) - lo) / span) @ coef)[0])


@pytest.mark.parametrize("block", [4096, 7])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_quadratic_fill_matches_dense_reference(spark, monkeypatch, seed, block):
    monkeypatch.setattr(rs, "BLOCK_BINS", block)
    x, y = _series(seed)
    got = _spark_fill(spark, x, y, "polynomial", 2)
    ref = _quadratic_dense(x, y)
    for b in range(int(x[0]), int(x[-1]) + 1):
        want = y[list(x).index(b)] if b in x else ref(b)
        assert got[b] == pytest.approx(want, rel=1e-7, abs=1e-7), b


def test_quadratic_spline_solved_in_blocks_matches_collocation(spark, monkeypatch):
    # uneven spacing, many blocks and borrowed edges far shorter than the series
    from nestcast.operators.block_splines import Fit
    monkeypatch.setattr(rs, "BLOCK_BINS", 16)
    monkeypatch.setattr(rs, "SPLINE_HALO", 24)
    x, y = _series(9, n=240, span=900)
    got = _spark_fill(spark, x, y, "polynomial", 2)
    for b in range(int(x[0]), int(x[-1]) + 1):
        want = y[list(x).index(b)] if b in x else float(Fit(x, y, 2).values(np.array([float(b)]))[0])
        assert got[b] == pytest.approx(want, rel=1e-7, abs=1e-7), b
