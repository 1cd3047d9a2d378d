"""Streaming jobs fed in several deliveries with restarts: the final tables equal batch results.

All rows here are made up for the test: a few readings and hourly counts, with
copies and late hours delivered in later files.
"""

import datetime as dt
import os
import tempfile

from nestcast.operators.shares import share_of_period
from nestcast.sources.tables import HOURLY_COUNTS, PREDICTION_LOG, RAW_READINGS
from nestcast.streaming import jobs

TS = dt.datetime


def _deliver(spark, folder, i, rows, schema):
    """Write one delivery as a single file, then move it into the source folder whole."""
    staging = tempfile.mkdtemp(prefix="nestcast-staging-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "d"))
    part = [f for f in os.listdir(os.path.join(staging, "d")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, "d", part), os.path.join(folder, f"delivery-{i}.parquet"))


def _readings():
    a = [(1, 10, TS(2024, 1, 1, 0, 5), 1.0, "ok", TS(2024, 1, 1, 0, 6), None),
         (2, 10, TS(2024, 1, 1, 0, 30), float("nan"), "ok", TS(2024, 1, 1, 0, 31), None),
         (3, 11, TS(2024, 1, 1, 1, 0), 5.0, "ok", TS(2024, 1, 1, 1, 1), "note")]
    b = [a[0], (4, 10, TS(2024, 1, 1, 0, 50), 3.0, "OK ", TS(2024, 1, 5), None)]  # a copy and a late reading
    c = [a[2], b[1], (5, 10, TS(2024, 1, 1, 0, 5), 7.0, None, TS(2024, 1, 6), None)]
    return [a, b, c]


def _drain(spark, starter, deliveries, schema, tmp):
    src, out, ck = (os.path.join(tmp, x) for x in ("src", "out", "ck"))
    os.makedirs(src)
    for i, rows in enumerate(deliveries):
        _deliver(spark, src, i, rows, schema)
        # each run stops after draining what is there and restarts from the checkpoint
        starter(spark, src, out, ck, None, once=True)
    return spark.read.parquet(out)


def test_dedup_stream_keeps_each_reading_once(spark):
    tmp = tempfile.mkdtemp(prefix="nestcast-stream-")
    out = _drain(spark, jobs.stream_readings_dedup, _readings(), RAW_READINGS, tmp)
    rows = {r.reading_id: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[2].value is None


def test_hourly_means_include_late_readings(spark):
    tmp = tempfile.mkdtemp(prefix="nestcast-stream-")
    out = _drain(spark, jobs.stream_hourly_reading_means, _readings(), RAW_READINGS, tmp)
    got = {(r.series_id, r.ts): (r.value_mean, r.n_readings) for r in out.collect()}
    assert got == {(10, TS(2024, 1, 1, 0)): (11.0 / 3, 4), (11, TS(2024, 1, 1, 1)): (5.0, 1)}


def _files(folder):
    return sum(f.endswith(".parquet") for _, _, names in os.walk(folder) for f in names)


def test_hourly_means_write_few_files_and_keep_no_state(spark):
    tmp = tempfile.mkdtemp(prefix="nestcast-stream-")
    days = [TS(2024, 1, 1) + dt.timedelta(days=d) for d in range(30)]
    rows = [(100 * d + s, s, t, float(s), "ok", t, None) for d, t in enumerate(days) for s in range(20)]
    out = _drain(spark, jobs.stream_hourly_reading_means, [rows], RAW_READINGS, tmp)
    assert out.count() == 600
    assert _files(os.path.join(tmp, "out")) <= 30 + 8  # days and shuffle partitions
    assert not os.path.exists(os.path.join(tmp, "ck", "state"))


def test_period_shares_write_few_files(spark):
    tmp = tempfile.mkdtemp(prefix="nestcast-stream-")
    ends = [dt.date(2024, 1, 7) + dt.timedelta(weeks=w) for w in range(30)]
    rows = [(s, TS(e.year, e.month, e.day), e, e, 7, 0, s) for e in ends for s in range(20)]
    out = _drain(spark, jobs.stream_period_shares, [rows], HOURLY_COUNTS, tmp)
    assert out.count() == 600
    assert _files(os.path.join(tmp, "out")) <= 30 + 8  # weeks and shuffle partitions


def test_period_shares_revise_a_week_when_late_hours_arrive(spark):
    tmp = tempfile.mkdtemp(prefix="nestcast-stream-")
    pe = dt.date(2024, 1, 7)

    def row(h, n):
        t = TS(2024, 1, 1, h)
        return (1, t, t.date(), pe, 1, h, n)

    deliveries = [[row(0, 10), row(1, 30)], [row(1, 30), row(2, 60)], [row(3, None)]]
    out = _drain(spark, jobs.stream_period_shares, deliveries, HOURLY_COUNTS, tmp)
    batch = spark.createDataFrame([r for d in deliveries for r in d], HOURLY_COUNTS).dropDuplicates(["series_id", "ts"])
    want = share_of_period(batch, ["series_id"], "period_end", ["n"]).select("ts", "n_sum_pd", "n_prc_pd")
    assert sorted(out.select("ts", "n_sum_pd", "n_prc_pd").collect()) == sorted(want.collect())
    assert {r.n_sum_pd for r in out.collect()} == {100}


def test_metrics_stream_counts_a_pair_once(spark):
    tmp = tempfile.mkdtemp(prefix="nestcast-stream-")
    p = [(1, 7, "m", TS(2024, 1, 1, 0), "test", 10.0, 12.0), (2, 7, "m", TS(2024, 1, 1, 1), "test", 20.0, 18.0),
         (3, 7, "m", TS(2024, 1, 1, 2), "train", 5.0, 5.0)]
    q = [p[0], (4, 7, "m", TS(2024, 1, 1, 3), "test", 0.0, 1.0), (5, 7, "m", TS(2024, 1, 1, 4), "test", 40.0, 44.0)]
    out = _drain(spark, jobs.stream_prediction_metrics, [p, q], PREDICTION_LOG, tmp).collect()[0]
    assert (out.num_pts, out.rmse, out.mean_ae, out.cd) == (4, 2.5, 2.25, 0.9714)
    assert (out.med_ae, out.med_ape) == (2.0, 10.0)
    assert out.series_id == 7


def test_metrics_stream_keeps_groups_a_batch_does_not_touch(spark):
    tmp = tempfile.mkdtemp(prefix="nestcast-stream-")
    p = [(1, 7, "m", TS(2024, 1, 1, 0), "test", 10.0, 12.0), (2, 8, "m", TS(2024, 1, 1, 0), "test", 5.0, 4.0),
         (3, 8, "n", TS(2024, 1, 1, 0), "test", 3.0, 3.0)]
    q = [(4, 7, "m", TS(2024, 1, 1, 1), "test", 20.0, 17.0)]
    out = {(r.series_id, r.model): r for r in _drain(spark, jobs.stream_prediction_metrics, [p, q], PREDICTION_LOG, tmp).collect()}
    assert set(out) == {(7, "m"), (8, "m"), (8, "n")}
    assert (out[(7, "m")].num_pts, out[(7, "m")].mean_ae, out[(7, "m")].med_ae) == (2, 2.5, 2.5)
    assert (out[(8, "m")].num_pts, out[(8, "m")].mean_ae) == (1, 1.0)
    assert (out[(8, "n")].num_pts, out[(8, "n")].rmse) == (1, 0.0)
