"""Exact medians by digit selection, against NumPy and against the in-group median."""

import collections
import math
import random
import struct

import numpy as np
import pytest

from nestcast.functions.numeric import from_order_key, order_key
from nestcast.operators.quantiles import exact_medians
from nestcast.operators.scoring import score_pairs


def _ieee_key(v):
    b = struct.unpack(">q", struct.pack(">d", abs(v)))[0]
    return -b if v < 0 else b


def test_order_key_is_the_bit_pattern(spark):
    vals = [0.0, 5e-324, 1e-310, 2.0**-1022, 1.0, 0.1, 1 / 3, 1.7976931348623157e308, float("inf")]
    for e in range(-1074, 1024, 11):
        p = 2.0**e
        vals += [p, float(np.nextafter(p, 0)), float(np.nextafter(p, np.inf))]
    rng = random.Random(5)
    vals += [math.ldexp(rng.random(), rng.randint(-1070, 1020)) for _ in range(500)]
    vals += [-v for v in vals]
    got = spark.createDataFrame([(float(v),) for v in vals], "v double").select("v", order_key("v").alias("k"))
    got = got.withColumn("back", from_order_key("k"))
    for r in got.collect():
        assert r.k == (0 if r.v == 0 else _ieee_key(r.v)), r.v
        assert r.back == r.v, r.v


def test_medians_match_numpy_with_ties_nulls_and_a_hot_group(spark):
    rng = random.Random(3)
    rows = []
    for g in range(30):
        for _ in range(rng.randint(1, 25)):
            a = rng.choice([rng.uniform(-5, 5), 1.0, 2.5, None, float("nan"), round(rng.uniform(0, 3), 1), -1e-310])
            rows.append((g, a, rng.uniform(0, 1)))
    rows.append((30, None, 4.0))
    # one group holding most rows, many of them copies of one value
    rows += [(99, 7.0, 1.0)] * 3000 + [(99, rng.gauss(0, 1e-3), rng.random()) for _ in range(2001)]
    df = spark.createDataFrame(rows, "g long, a double, b double")
    got = {r.g: (r.a, r.b) for r in exact_medians(df, ["g"], ["a", "b"]).collect()}
    want = collections.defaultdict(lambda: ([], []))
    for g, a, b in rows:
        if a is not None and not math.isnan(a):
            want[g][0].append(a)
        want[g][1].append(b)
    assert set(got) == set(want)
    for g, (a, b) in want.items():
        assert got[g][0] == (pytest.approx(float(np.median(a)), abs=1e-12) if a else None), g
        assert got[g][1] == pytest.approx(float(np.median(b)), abs=1e-12), g


def test_selected_medians_equal_in_group_medians(spark):
    rng = random.Random(8)
    rows = [(rng.randint(0, 6), rng.choice([0.0, rng.uniform(-50, 50), None]), rng.uniform(-50, 50))
            for _ in range(600)]
    df = spark.createDataFrame(rows, "k long, y double, p double")
    cols = ["k", "num_pts", "med_ae", "med_ape"]
    group = sorted(tuple(r) for r in score_pairs(df, ["k"], "y", "p").select(*cols).collect())
    selected = sorted(tuple(r) for r in score_pairs(df, ["k"], "y", "p", medians="selection").select(*cols).collect())
    assert selected == group


def test_sketched_medians_stay_within_their_rank_error(spark):
    rng = random.Random(4)
    errors = {g: [rng.choice([rng.expovariate(1), 2.0]) for _ in range(n)] for g, n in ((0, 20_000), (1, 999), (2, 1))}
    df = spark.createDataFrame([(g, 10.0, 10.0 + e) for g, v in errors.items() for e in v], "k long, y double, p double")
    for r in score_pairs(df, ["k"], "y", "p", decimals=None, exact_medians=False).select("k", "med_ae", "med_ape").collect():
        n = len(errors[r.k])
        for got in (r.med_ae, r.med_ape / 10):
            below = sum(e < got - 1e-9 for e in errors[r.k])
            upto = sum(e <= got + 1e-9 for e in errors[r.k])
            # The middle rank lies among the ranks of the returned value, give or take n / 1000.
            assert below - n / 1000 - 1 <= n / 2 <= upto + n / 1000 + 1


def test_median_without_keys(spark):
    rng = random.Random(11)
    vals = [rng.choice([rng.uniform(-1, 1), 0.5]) for _ in range(1001)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    got = exact_medians(df, [], ["a"]).collect()
    assert len(got) == 1
    assert got[0].a == pytest.approx(float(np.median([v for v in vals if v is not None])), abs=1e-12)
