"""Laws that must hold for any input, and the shape of the physical plans."""

import datetime as dt
import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestcast.operators import resample as rs
from nestcast.operators.forecast import nested_forecast
from nestcast.operators.scoring import score_pairs
from nestcast.operators.shares import share_of_period
from nestcast.plans import forecasting, hourly, readings, scoring

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 500))),
                min_size=1, max_size=40))
def test_shares_add_up_to_100(spark, rows):
    df = spark.createDataFrame(rows, "k int, p int, n long")
    out = share_of_period(df, ["k"], "p", ["n"])
    sums = out.groupBy("k", "p").agg(F.sum("n_prc_pd").alias("s"), F.max("n_sum_pd").alias("t")).collect()
    for r in sums:
        if r.t and r.t > 0:
            assert abs(r.s - 100.0) < 1e-9
        else:
            assert r.s is None


@SETTINGS
@given(st.lists(st.tuples(st.floats(-100, 100), st.floats(-100, 100)), min_size=2, max_size=30))
def test_metric_laws(spark, pairs):
    df = spark.createDataFrame([("a", y, p) for y, p in pairs], "k string, y double, p double")
    m = score_pairs(df, ["k"], "y", "p").collect()[0]
    assert m.rmse + 1e-4 >= m.mean_ae
    if m.cd is not None and m.ev is not None:
        assert m.ev + 1e-4 >= m.cd


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 240), st.one_of(st.none(), st.floats(-50, 50))), min_size=1, max_size=25),
       st.sampled_from(["linear", "pad", "backfill", "nearest", "pchip", "akima", "slinear", "none"]))
def test_observed_bins_keep_their_means(spark, points, method):
    rs.BLOCK_BINS, saved = 16, rs.BLOCK_BINS
    try:
        _check_observed(spark, points, method)
    finally:
        rs.BLOCK_BINS = saved


def _check_observed(spark, points, method):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, base + dt.timedelta(hours=h), v) for h, v in points],
                               "sid long, ts timestamp_ntz, v double")
    b = rs.bin_means(df, ["sid"], "ts", "v", "1h")
    filled = rs.fill_gaps(b, ["sid"], "1h", method)
    got = {r._bin: r.value for r in filled.collect()}
    means = {r._bin: r._mean for r in b.collect()}
    assert set(got) == set(range(min(means), max(means) + 1))
    for k, m in means.items():
        if m is not None:
            assert got[k] == pytest.approx(m)


def test_keyed_run_equals_one_run_per_key(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    all_keys = {r.series_id: r for r in forecasting.backtest_metrics(spark, root).collect()}
    hourly_df, fc = forecasting._inputs(spark, root)
    sid = sorted(all_keys)[0]
    one = nested_forecast(hourly_df.where(F.col("series_id") == sid), fc.where(F.col("series_id") == sid),
                          ["series_id"], num_test_pds=1).metrics.collect()[0]
    assert one.rmse == all_keys[sid].rmse and one.num_pts == all_keys[sid].num_pts


def test_sweep_and_horizons_match_single_backtest(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    single = {r.series_id: (r.rmse, r.mean_ae, r.prc_err_sum) for r in forecasting.backtest_metrics(spark, root).collect()}
    sweep = {r.series_id: (r.RMSE, r.MeanAE, r.test_prc_err)
             for r in forecasting.percentile_sweep(spark, root).where("percentile = 50").collect()}
    horizons = {r.series_id: (r.rmse, r.mean_ae, r.prc_err_sum)
                for r in forecasting.rolling_horizons(spark, root).where("num_test_pds = 1").collect()}
    assert single == sweep == horizons


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    before = sorted(forecasting.backtest_metrics(spark, root).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(forecasting.backtest_metrics(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_approx_median_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {(r.series_id, r.dow, r.hour): r.target for r in hourly.share_profile_approx(spark, root).collect()}
    shares = hourly.shares(spark, root).where("n_prc_pd IS NOT NULL").groupBy("series_id", "dow", "hour").agg(
        F.sort_array(F.collect_list("n_prc_pd")).alias("v")).collect()
    for r in shares:
        v = r.v
        t = approx[(r.series_id, r.dow, r.hour)]
        centre = 0.5 * (len(v) - 1)
        ranks = [i for i, x in enumerate(v) if x == t]
        assert ranks and min(abs(i - centre) for i in ranks) <= max(1, 0.01 * len(v))


# ---------------------------------------------------------------- plan shape

def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_or_python_outside_splines(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (forecasting.backtest_metrics, forecasting.percentile_sweep, forecasting.future_predictions,
                scoring.full_metrics, readings.interpolated, readings.pchip, hourly.zero_filled_hours):
        p = _plan(job(spark, root))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_sweep_plan_does_not_grow_with_candidates(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        small = _plan(forecasting.percentile_sweep(spark, root, percentiles=(25, 50)))
        large = _plan(forecasting.percentile_sweep(spark, root, percentiles=tuple(range(5, 100, 5))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange ", small)) == len(re.findall(r"Exchange ", large))


def test_filters_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    p = _plan(scoring.log(spark, root).where("role = 'test'").select("series_id", "y_true"))
    assert "PushedFilters: [IsNotNull(role), EqualTo(role,test)]" in p
    assert "ReadSchema: struct<series_id:bigint,role:string,y_true:double>" in p
