"""Splines of every degree: against dense systems, and in blocks against whole series."""

import numpy as np
import pytest

from nestcast.operators import block_splines as bs
from nestcast.operators import resample as rs


def series(seed, n, span):
    rng = np.random.default_rng(seed)
    x = np.sort(rng.choice(span, n, replace=False))
    return x, np.sin(x / 20) * 5 + rng.normal(0, 2, n)


def filled(spark, x, y, degree, smooth=False, ends=(0, 0), **options):
    """Values by bin of one series with empty bins before and after its means."""
    rows = [("a", int(x[0]) - 1 - i, None) for i in range(ends[0])] + [("a", int(x[-1]) + 1 + i, None) for i in range(ends[1])]
    rows += [("a", int(b), float(v)) for b, v in zip(x, y)]
    out = bs.fill_with_spline(spark.createDataFrame(rows, "k string, _bin long, _mean double"), ["k"], degree, smooth, **options).collect()
    got = {r._bin: r.value for r in out}
    assert len(got) == len(out) == x[-1] - x[0] + 1 + sum(ends)
    assert all(got[b] == v for b, v in zip(x, y)) and sum(r._mean is not None for r in out) == len(x)
    return got


def dense(x, y, degree):
    """The interpolating spline from the full system in the truncated power basis."""
    low, span, ends = x[0], x[-1] - x[0], (degree + 1) // 2
    t = (x - low) / span
    knots = t[ends:-ends] if degree % 2 else ((t[1:] + t[:-1]) / 2)[ends:-ends]
    basis = lambda v: np.column_stack([v**i for i in range(degree + 1)] + [np.clip(v - k, 0, None) ** degree for k in knots])
    solution = np.linalg.solve(basis(t), y)
    return lambda v: basis((np.asarray(v, float) - low) / span) @ solution


@pytest.mark.parametrize("degree", [4, 5])
def test_interpolation_matches_a_dense_system(spark, degree):
    x, y = series(degree, 24, 60)
    got = filled(spark, x, y, degree, ends=(3, 2))
    bins = np.arange(x[0], x[-1] + 1)
    assert [got[b] for b in bins] == pytest.approx(dense(x, y, degree)(bins).tolist(), rel=1e-5, abs=1e-5)
    assert all(got[b] is None for b in got if not x[0] <= b <= x[-1])
    back = filled(spark, -x[::-1], y[::-1], degree)  # turning time round turns the result round
    assert [back[-b] for b in bins] == pytest.approx([got[b] for b in bins], abs=1e-7)


@pytest.mark.parametrize("degree,smooth", [(4, False), (5, False), (1, True), (2, True), (3, True), (5, True)])
def test_blocks_equal_the_whole_series(spark, degree, smooth):
    x, y = series(degree, 900, 1_500)
    blocks, whole = (filled(spark, x, y, degree, smooth, size=size) for size in (130, 10_000))
    assert max(abs(blocks[b] - whole[b]) for b in whole) < 1e-4


@pytest.mark.parametrize("degree", [1, 2, 3, 4, 5])
def test_smoothing_reproduces_polynomials_of_its_degree(spark, degree):
    x, _ = series(degree, 300, 500)
    curve = lambda b: sum((b / 250 - 1) ** i * (i + 1) for i in range(degree + 1))
    got = filled(spark, x, curve(x), degree, smooth=True)
    assert max(abs(got[b] - curve(b)) for b in got) < 1e-5


def test_smoothing_spends_its_budget(spark):
    x, y = series(1, 400, 400)
    fit, everywhere = bs.Fit(x.astype(float), y, 1), np.ones(len(x), bool)
    tried = fit.distances(bs.tried_weights(1), everywhere)
    knots = spark.createDataFrame([("a", int(b), float(v), 399) for b, v in zip(x, y)], "k string, _bin long, _mean double, _gmax long")
    parts = bs.with_weights(bs.blocks(knots, ["k"], bs.SMOOTHING_HALO), ["k"], 1, 200.0)
    weight = parts.select("_weight").distinct().collect()[0][0]
    assert tried == sorted(tried) and tried[0] < 200 < tried[-1]
    assert fit.distances([weight], everywhere)[0] == pytest.approx(200, rel=0.15)


def test_blocks_are_solved_side_by_side(monkeypatch):
    fits = [bs.Fit(x.astype(float), y, 4) for x, y in (series(n, n, 2 * n) for n in range(6, 40))]
    alone, calls, solved = [bs.coefficients([f], [[0.0]])[0] for f in fits], [], bs.solved
    monkeypatch.setattr(bs, "solved", lambda *a: calls.append(1) or solved(*a))
    for one, other in zip(bs.coefficients(fits, [[0.0]] * len(fits)), alone, strict=True):
        assert one == pytest.approx(other, rel=1e-9)
    assert len(calls) == 3


def test_default_order_few_means_and_own_origins(spark):
    rows = [("a", 0, 1.0), ("a", 4, 5.0), ("a", 8, 9.0), ("a", 10, None), ("b", 3, None), ("b", 5, None), ("c", 2, 7.0), ("c", 4, None)]
    binned = spark.createDataFrame(rows, "k string, _bin long, _mean double")
    got = {(r.k, r._bin): r.value for r in rs.fill_gaps(binned, ["k"], "1h", "spline").collect()}
    assert [got["a", b] for b in range(11)] == pytest.approx([b + 1 for b in range(11)], abs=1e-6)
    assert [got["b", b] for b in (3, 4, 5)] == [None] * 3 and [got["c", b] for b in (2, 3, 4)] == [7.0, None, None]
    assert len(got) == 17
    quartic = rs.fill_gaps(binned, ["k"], "1h", "polynomial", 4).where("value is not null")
    assert quartic.count() == 4


@pytest.mark.parametrize("degree", [1, 3])
def test_smoothing_weights_are_tried_side_by_side(monkeypatch, degree):
    fits = [bs.Fit(x.astype(float), y, degree) for x, y in (series(n, n, 2 * n) for n in range(10, 30))]
    weights, calls, solved = bs.tried_weights(degree), [], bs.solved
    alone = [bs.coefficients([f], [weights])[0] for f in fits]
    monkeypatch.setattr(bs, "solved", lambda *a: calls.append(1) or solved(*a))
    for one, other in zip(bs.coefficients(fits, [weights] * len(fits)), alone, strict=True):
        assert one == pytest.approx(other, rel=1e-9)
    assert len(calls) == 1


@pytest.mark.parametrize("degree", [1, 3])
def test_short_arrow_batches_are_solved_together(spark, monkeypatch, degree):
    x, y = series(degree, 4_000, 6_000)  # 31 blocks
    whole = filled(spark, x, y, degree, smooth=True, size=130)
    tasks, coefficients = spark.sparkContext.accumulator(0), bs.coefficients
    monkeypatch.setattr(bs, "coefficients", lambda *a: tasks.add(1) or coefficients(*a))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert filled(spark, x, y, degree, smooth=True, size=130) == pytest.approx(whole, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert 0 < tasks.value <= 2 * 8  # once in each of the 8 partitions, for the weights and for the values


def test_knots_are_dealt_to_blocks_once(spark):
    x, y = series(5, 900, 1_500)
    binned = spark.createDataFrame([("a", int(b), float(v)) for b, v in zip(x, y)], "k string, _bin long, _mean double").localCheckpoint()
    out = bs.fill_with_spline(binned, ["k"], 3, smooth=True)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line and "ReusedExchange" not in line]
    assert len(dealt) == 1
