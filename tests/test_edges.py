"""Cases that ordinary tables rarely hold: series without counts, odd bin widths, odd white space, reruns."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from nestcast.functions.dates import parse_iso_date
from nestcast.operators import resample as rs
from nestcast.operators.forecast import nested_forecast
from nestcast.plans import forecasting, readings
from nestcast.sources.sinks import upsert, write_replace


@pytest.fixture(scope="module")
def sweep_inputs(spark):
    """Two weeks of two series made up for the test; the second has no counts at all."""
    start = dt.datetime(2024, 1, 1)
    rows = []
    for s in (1, 2):
        for h in range(14 * 24):
            ts = start + dt.timedelta(hours=h)
            week = ts.date() + dt.timedelta(days=6 - ts.weekday())
            rows.append((s, ts, ts.date(), week, ts.isoweekday(), ts.hour, h % 7 + 1 if s == 1 else None))
    hourly = spark.createDataFrame(rows, "series_id long, ts timestamp_ntz, date date, period_end date, dow int, hour int, n long")
    weeks = [(s, dt.date(2024, 1, d), 600.0, 600.0) for s in (1, 2) for d in (7, 14)]
    return hourly, spark.createDataFrame(weeks, "series_id long, ds date, y double, yhat double")


def test_sweep_keeps_series_without_counts_and_fractional_percentiles(sweep_inputs):
    metrics = nested_forecast(*sweep_inputs, ["series_id"], num_test_pds=1, percentile=[97, 97.5]).metrics.collect()
    assert sorted((r.series_id, r.percentile) for r in metrics) == [(1, 97), (1, 97.5), (2, 97), (2, 97.5)]
    # The split week is scored too.
    assert sorted((r.series_id, r.num_pts, r.rmse is None) for r in metrics) == [(1, 336, False)] * 2 + [(2, 0, True)] * 2


def test_a_rerun_returns_only_its_own_grid(spark, tmp_path):
    row = lambda day, n: (1, dt.datetime(2024, 1, day), dt.date(2024, 1, 7), n)
    schema = "series_id long, ts timestamp_ntz, period_end date, n_pred double"
    cols = ["series_id", "ts", "period_end", "n_pred"]
    for rows in ([row(1, 1.0), row(2, 1.0)], [row(2, 2.0), row(3, 2.0)]):
        out = forecasting._upsert_predictions(spark, str(tmp_path), "rerun_test", spark.createDataFrame(rows, schema), cols)
        assert sorted(map(tuple, out.collect())) == rows


def test_upsert_reads_touched_partitions_only(spark, tmp_path):
    path = str(tmp_path / "t")
    table = spark.range(40).select("id", (F.col("id") % 10).cast("int").alias("part"), F.lit("old").alias("v"))
    write_replace(table, path, ["part"])
    for p in os.listdir(path):  # a partition that is read would now fail
        if p.startswith("part=") and p not in ("part=0", "part=3"):  # the schema comes from the first file
            for f in os.listdir(f"{path}/{p}"):
                if f.endswith(".parquet"):
                    open(f"{path}/{p}/{f}", "w").close()
    upsert(spark, table.where("id = 3").withColumn("v", F.lit("new")), path, ["id", "part"], ["part"])
    got = spark.read.schema("id long, v string").parquet(f"{path}/part=3").collect()
    assert sorted(map(tuple, got)) == [(3, "new"), (13, "old"), (23, "old"), (33, "old")]


@pytest.mark.parametrize("day", [1, 2])
def test_two_day_bins_count_from_the_first_day(spark, day):
    first = dt.datetime(2024, 1, day)
    df = spark.createDataFrame([(1, first + dt.timedelta(days=i), float(i)) for i in range(5)], "k int, ts timestamp_ntz, v double")
    got = rs.downsample_first(df, ["k"], "ts", "v", "2D").orderBy("ts").collect()
    assert [(r.ts, r.v) for r in got] == [(first + dt.timedelta(days=i), float(i)) for i in (0, 2, 4)]
    c = rs.coverage(rs.bin_means(df, ["k"], "ts", "v", "2D"), ["k"], "2D").first()
    assert (c.first_ts, c.last_ts, c.bins) == (first, first + dt.timedelta(days=4), 3)


def test_month_ends_lie_within_the_readings(spark, data_dir):
    got = readings.month_end_values(spark, f"{data_dir}/sf0.001")
    assert got.where(F.col("target_date") != F.last_day("target_date")).count() == 0
    assert got.count() == got.select("series_id", "target_date").distinct().count() > 0


def test_daily_forecasts_spread_over_their_day(spark, data_dir):
    out = forecasting.future_from_daily_forecasts(spark, f"{data_dir}/sf0.001")
    assert out.count() > 0 and out.where("period_end <> date").count() == 0


def test_dates_padded_with_any_white_space(spark):
    df = spark.createDataFrame([("\t2024-03-05",), ("\n 2024-3-5 \r\n",)], "s string")
    assert {r[0] for r in df.select(parse_iso_date("s")).collect()} == {dt.date(2024, 3, 5)}


def test_splines_refuse_other_orders():
    with pytest.raises(ValueError, match="degree"):
        rs.fill_gaps(None, ["k"], "1h", "spline", 6)


def test_filling_gaps_stays_small_enough_to_compile(spark):
    # The JVM never compiles methods of more than 8,000 bytes, and interprets them for every bin.
    binned = spark.createDataFrame([("a", 0, 1.0), ("a", 3, 2.0), ("a", 9, 5.0)], "k string, _bin long, _mean double")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for method in ("linear", "pchip", "akima", "cubic", "quadratic"):
            grid = rs.labelled(rs.fill_gaps(binned, ["k"], "15min", method), ["k"], "15min", "ts")
            sizes = re.findall(r"maxMethodCodeSize:(\d+)", grid._jdf.queryExecution().explainString(mode))
            assert sizes and max(map(int, sizes)) < 8000, method
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
