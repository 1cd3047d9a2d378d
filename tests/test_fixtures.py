"""Small hand-worked cases: metrics, nested forecast, sweep, interpolation, calendars."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestcast.functions.dates import iso_weekday, month_end, month_start, parse_iso_date, week_end, week_start
from nestcast.operators import resample as rs
from nestcast.operators.forecast import (
    holdout_rows,
    nested_forecast,
    nested_forecast_future,
    true_count_threshold,
)
from nestcast.operators.scoring import regression_metrics, score_pairs
from nestcast.operators.shares import share_of_period
from nestcast.sources.calendar import future_hourly_calendar, holiday_calendar_for_years

D = dt.date
TS = dt.datetime


def rows_of(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# ---------------------------------------------------------------- metrics

PAIRS = [(10.0, 12.0), (20.0, 18.0), (0.0, 1.0), (40.0, 44.0), (None, 5.0)]


def test_metric_record_matches_hand_values(spark):
    df = spark.createDataFrame([("a", y, p) for y, p in PAIRS], "k string, y double, p double")
    m = score_pairs(df, ["k"], "y", "p", total_sum=True).collect()[0]
    assert m.num_pts == 4
    assert (m.cd, m.ev, m.rmse, m.mean_ae, m.med_ae) == (0.9714, 0.9786, 2.5, 2.25, 2.0)
    assert (m.mean_ape, m.med_ape, m.weighted_ape) == (13.3333, 10.0, 0.1143)
    assert (m.y_true_sum, m.y_pred_sum, m.prc_err_sum) == (70, 75, 7.14)
    assert m.n_zero_true == 1


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([("a", y, p) for y, p in PAIRS] + [("a", float("nan"), 3.0)],
                               "k string, y double, p double")
    m = score_pairs(df, ["k"], "y", "p").collect()[0]
    assert m.num_pts == 4 and m.rmse == 2.5


def test_mase_uses_row_count_minus_one(spark):
    train = [10.0, 12.0, None, 15.0, 19.0]
    rows = [("a", TS(2024, 1, 1, i), "train", y, None) for i, y in enumerate(train)]
    rows += [("a", TS(2024, 1, 2, i), "test", y, p) for i, (y, p) in enumerate(PAIRS)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, role string, y double, p double")
    m = regression_metrics(df, ["k"], "y", "p", test=F.col("role") == "test",
                           train=F.col("role") == "train", mase_decimals=5).collect()[0]
    assert m.mase == 1.5
    assert m.num_pts == 4


def test_constant_actuals_give_one_or_zero(spark):
    df = spark.createDataFrame([("a", 5.0, 5.0), ("a", 5.0, 5.0), ("b", 5.0, 4.0), ("b", 5.0, 6.0)],
                               "k string, y double, p double")
    got = {r.k: (r.cd, r.ev) for r in score_pairs(df, ["k"], "y", "p").collect()}
    assert got["a"] == (1.0, 1.0)
    assert got["b"] == (0.0, 0.0)


def test_group_without_pairs_is_kept(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("b", 1.0, 1.0)], "k string, y double, p double")
    got = {r.k: (r.num_pts, r.rmse, r.cd) for r in score_pairs(df, ["k"], "y", "p").collect()}
    assert got["a"] == (0, None, None)
    assert got["b"] == (1, 0.0, None)


# ---------------------------------------------------------------- nested forecast

WEEKS = [(D(2024, 3, 4), D(2024, 3, 10), 20, 80), (D(2024, 3, 11), D(2024, 3, 17), 60, 140),
         (D(2024, 3, 18), D(2024, 3, 24), 40, 60), (D(2024, 3, 25), D(2024, 3, 31), 50, 150)]
FORECAST = [(D(2024, 3, 10), 100.0, 100.0), (D(2024, 3, 17), 200.0, 200.0), (D(2024, 3, 24), 100.0, 112.0),
            (D(2024, 3, 31), 200.0, 181.0), (D(2024, 4, 7), None, 300.0)]
HOURLY_SCHEMA = "series_id long, ts timestamp_ntz, date date, period_end date, dow int, hour int, n long"


@pytest.fixture()
def nested_inputs(spark):
    rows = []
    for d, pe, n9, n10 in WEEKS:
        rows.append((1, TS(d.year, d.month, d.day, 9), d, pe, 1, 9, n9))
        rows.append((1, TS(d.year, d.month, d.day, 10), d, pe, 1, 10, n10))
    hourly = spark.createDataFrame(rows, HOURLY_SCHEMA)
    fc = spark.createDataFrame([(1, ds, y, yh) for ds, y, yh in FORECAST], "series_id long, ds date, y double, yhat double")
    return share_of_period(hourly, ["series_id"], "period_end", ["n"]), fc


def test_backtest_predictions_and_split(nested_inputs):
    hourly, fc = nested_inputs
    run = nested_forecast(hourly, fc, ["series_id"], num_test_pds=1)
    preds = sorted(round(r.n_pred, 6) for r in run.test_rows.collect())
    assert preds == [33.6, 54.3, 78.4, 126.7]
    m = run.metrics.collect()[0]
    assert m.split_period == D(2024, 3, 24)
    assert (m.num_pts, m.cd, m.mean_ae, m.rmse, m.prc_err_sum) == (4, 0.8778, 13.1, 15.337, -2.33)


SWEEP_EXPECTED = {25: (0.8212, 15.475, 20.6, 0.2063, 18.5535, -12.0),
                  50: (0.8778, 13.1, 17.7, 0.1747, 15.337, -2.33),
                  75: (0.8756, 13.1, 19.55, 0.1747, 15.4752, 7.67)}


def test_sweep_matches_single_backtests(nested_inputs):
    hourly, fc = nested_inputs
    m = nested_forecast(hourly, fc, ["series_id"], num_test_pds=1, percentile=[25, 50, 75]).metrics
    got = {r.percentile: (r.cd, r.mean_ae, r.mean_ape, r.weighted_ape, r.rmse, r.prc_err_sum) for r in m.collect()}
    assert got == SWEEP_EXPECTED


def test_backtest_variants(nested_inputs):
    hourly, fc = nested_inputs
    clean = nested_forecast(hourly, fc, ["series_id"], num_test_pds=1, overlap=False).metrics.collect()[0]
    assert (clean.num_pts, clean.cd, clean.mean_ae, clean.mean_ape, clean.weighted_ape, clean.rmse,
            clean.prc_err_sum) == (2, 0.8877, 13.8, 12.0667, 0.138, 16.7538, -9.5)
    thr = nested_forecast(hourly, fc, ["series_id"], num_test_pds=1, true_count_thr=50).metrics.collect()[0]
    assert (thr.num_pts, thr.cd, thr.mean_ae, thr.mean_ape, thr.weighted_ape, thr.rmse,
            thr.prc_err_sum) == (3, 0.8517, 15.3333, 18.2667, 0.1769, 17.3199, 0.0)


def test_future_grid_and_predictions(nested_inputs):
    hourly, fc = nested_inputs
    out = nested_forecast_future(hourly, fc, ["series_id"])
    rows = out.collect()
    assert len(rows) == 313
    assert min(r.ts for r in rows) == TS(2024, 3, 25) and max(r.ts for r in rows) == TS(2024, 4, 7)
    preds = sorted((r.ts, round(r.n_pred, 6)) for r in rows if r.n_pred is not None)
    assert preds == [(TS(2024, 3, 25, 9), 49.775), (TS(2024, 3, 25, 10), 131.225),
                     (TS(2024, 4, 1, 9), 82.5), (TS(2024, 4, 1, 10), 217.5)]


def test_full_horizon_starts_after_last_hour(nested_inputs):
    hourly, fc = nested_inputs
    rows = nested_forecast_future(hourly, fc, ["series_id"], full_horizon=True).collect()
    assert min(r.ts for r in rows) == TS(2024, 3, 25, 11)
    assert max(r.ts for r in rows) == TS(2024, 4, 7, 23)
    assert len(rows) == len({r.ts for r in rows})


def test_future_with_daily_periods(spark):
    # periods are days: each hour takes its own day's forecast, not its week's
    hist = [(1, TS(2024, 2, 28, 9), D(2024, 2, 28), D(2024, 2, 28), 3, 9, 30),
            (1, TS(2024, 2, 28, 10), D(2024, 2, 28), D(2024, 2, 28), 3, 10, 70),
            (1, TS(2024, 3, 5, 9), D(2024, 3, 5), D(2024, 3, 5), 2, 9, 20),
            (1, TS(2024, 3, 5, 10), D(2024, 3, 5), D(2024, 3, 5), 2, 10, 80)]
    hourly = share_of_period(spark.createDataFrame(hist, HOURLY_SCHEMA), ["series_id"], "period_end", ["n"])
    fc = spark.createDataFrame([(1, D(2024, 2, 28), 100.0, 100.0), (1, D(2024, 3, 5), 100.0, 100.0),
                                (1, D(2024, 3, 6), None, 200.0)], "series_id long, ds date, y double, yhat double")
    rows = nested_forecast_future(hourly, fc, ["series_id"], full_horizon=True, period_unit="day").collect()
    assert len(rows) == 37
    assert all(r.period_end == r.ts.date() for r in rows)
    preds = sorted((r.ts, round(r.n_pred, 6)) for r in rows if r.n_pred is not None)
    assert preds == [(TS(2024, 3, 6, 9), 60.0), (TS(2024, 3, 6, 10), 140.0)]
    weekly = nested_forecast_future(hourly, fc, ["series_id"], full_horizon=True).collect()
    assert all(r.n_pred is None for r in weekly)


def test_future_calendar_month_labels_and_bad_unit(spark):
    hourly = spark.createDataFrame([(1, TS(2024, 1, 31, 22), D(2024, 1, 31))], "series_id long, ts timestamp, date date")
    fc = spark.createDataFrame([(1, D(2024, 2, 1))], "series_id long, ds date")
    grid = future_hourly_calendar(hourly, fc, ["series_id"], full_horizon=True, period="month_start").collect()
    labels = sorted({(r.date, r.period_end) for r in grid})
    assert labels == [(D(2024, 1, 31), D(2024, 1, 1)), (D(2024, 2, 1), D(2024, 2, 1))]
    grid = future_hourly_calendar(hourly, fc, ["series_id"], full_horizon=True, period="month_end").collect()
    assert sorted({r.period_end for r in grid}) == [D(2024, 1, 31), D(2024, 2, 29)]
    with pytest.raises(ValueError):
        future_hourly_calendar(hourly, fc, ["series_id"], period="quarter")


# ---------------------------------------------------------------- interpolation


def test_business_day_bins(spark):
    # Friday and Saturday readings share Friday's bin; Tuesday is empty and filled
    raw = spark.createDataFrame([(1, TS(2024, 3, 1, 9), 2.0), (1, TS(2024, 3, 2, 12), 4.0),
                                 (1, TS(2024, 3, 4, 8), 6.0), (1, TS(2024, 3, 6, 23), 10.0)],
                                "sid long, ts timestamp_ntz, v double")
    out = rs.interpolate(raw, ["sid"], "ts", "v", "B", "linear", label_col="day").orderBy("day").collect()
    assert [(r.day, r.v_interp) for r in out] == [(D(2024, 3, 1), 3.0), (D(2024, 3, 4), 6.0),
                                                 (D(2024, 3, 5), 8.0), (D(2024, 3, 6), 10.0)]
    old = spark.createDataFrame([(1, TS(1969, 12, 27), 1.0), (1, TS(1970, 1, 5), 3.0)],
                                "sid long, ts timestamp_ntz, v double")
    out = rs.interpolate(old, ["sid"], "ts", "v", "B", "none", label_col="day").orderBy("day").collect()
    assert [r.day for r in out] == [D(1969, 12, 26), D(1969, 12, 29), D(1969, 12, 30), D(1969, 12, 31),
                                    D(1970, 1, 1), D(1970, 1, 2), D(1970, 1, 5)]


def test_target_dates_off_grid_and_aligned(spark):
    raw = spark.createDataFrame([(1, TS(2024, 1, 1, 6, 30), 10.0), (1, TS(2024, 1, 3, 6, 30), 30.0)],
                                "sid long, ts timestamp_ntz, v double")
    filled = rs.interpolate(raw, ["sid"], "ts", "v", "1h", "linear", label_col="ts")
    exact = rs.extract_target_dates(filled, raw, ["sid"], "ts", "v_interp").orderBy("target_date").collect()
    assert [(r.target_date, r.v_interp) for r in exact] == [(TS(2024, 1, 1, 6, 30), None), (TS(2024, 1, 2, 6, 30), None),
                                                    (TS(2024, 1, 3, 6, 30), None)]
    aligned = rs.extract_target_dates(filled, raw, ["sid"], "ts", "v_interp", align=True).orderBy("target_date").collect()
    assert [(r.target_date, r.v_interp) for r in aligned] == [(TS(2024, 1, 1, 6), 10.0), (TS(2024, 1, 2, 6), 20.0),
                                                      (TS(2024, 1, 3, 6), 30.0)]
    half = rs.extract_target_dates(filled, raw, ["sid"], "ts", "v_interp", "12 hours", align=True).collect()
    assert sorted(r.v_interp for r in half) == [10.0, 15.0, 20.0, 25.0, 30.0]
    monthly = rs.extract_target_dates(filled, raw, ["sid"], "ts", "v_interp", "1 month").collect()
    assert [(r.target_date, r.v_interp) for r in monthly] == [(TS(2024, 1, 1, 6, 30), None)]

POINTS = [(TS(2023, 12, 31), None), (TS(2024, 1, 1, 6), 10.0), (TS(2024, 1, 1, 18), 20.0),
          (TS(2024, 1, 4), 45.0), (TS(2024, 1, 6), 20.0), (TS(2024, 1, 7), None)]
DAYS = [D(2023, 12, 31)] + [D(2024, 1, i) for i in range(1, 8)]
EXPECTED = {
    "none": [None, 15, None, None, 45, None, 20, None],
    "linear": [None, 15, 25, 35, 45, 32.5, 20, 20],
    "pad": [None, 15, 15, 15, 45, 45, 20, 20],
    "backfill": [15, 15, 45, 45, 45, 20, 20, None],
    "nearest": [None, 15, 15, 45, 45, 45, 20, None],
    "slinear": [None, 15, 25, 35, 45, 32.5, 20, None],
}


def _series(spark, points):
    return spark.createDataFrame([(1, t, v) for t, v in points], "sid long, ts timestamp_ntz, v double")


def _fill(spark, points, method, freq="1D", order=1):
    df = _series(spark, points)
    grid = rs.fill_gaps(rs.bin_means(df, ["sid"], "ts", "v", freq), ["sid"], freq, method, order)
    out = rs.labelled(grid, ["sid"], freq, "ts", "value").orderBy("ts").collect()
    return [(r.ts, r.value) for r in out]


@pytest.mark.parametrize("method", sorted(EXPECTED))
def test_daily_fill_methods(spark, method):
    got = _fill(spark, POINTS, method)
    assert [t.date() for t, _ in got] == DAYS
    assert [v for _, v in got] == EXPECTED[method]


def test_round_downsample_and_targets(spark):
    df = _series(spark, POINTS)
    out = rs.interpolate(df, ["sid"], "ts", "v", "1D", "linear", as_integer=True).orderBy("ts").collect()
    assert [r.v_interp for r in out] == [None, 15, 25, 35, 45, 32, 20, 20]
    two = rs.interpolate(df, ["sid"], "ts", "v", "1D", "linear", final_freq="2D").orderBy("ts").collect()
    # two-day bins counted from the epoch: 2023-12-31 is an even day, as the fixture expects
    assert [(r.ts.date(), r.v_interp) for r in two] == [
        (D(2023, 12, 31), 15.0), (D(2024, 1, 2), 25.0), (D(2024, 1, 4), 45.0), (D(2024, 1, 6), 20.0)]
    filled = rs.interpolate(df, ["sid"], "ts", "v", "1D", "linear")
    tg = rs.extract_target_dates(filled, df, ["sid"], "ts", "v_interp", "3 days").orderBy("target_date").collect()
    assert [(r.target_date, r.v_interp) for r in tg] == [
        (TS(2023, 12, 31), None), (TS(2024, 1, 3), 35.0), (TS(2024, 1, 6), 20.0)]
    tg2 = rs.extract_target_dates(filled, _series(spark, POINTS[1:]), ["sid"], "ts", "v_interp", "3 days")
    assert [r.v_interp for r in tg2.collect()] == [None, None]


def test_monthly_time_and_linear(spark):
    pts = [(TS(2024, 1, 15), 0.0), (TS(2024, 3, 15), 60.0)]
    lin = _fill(spark, pts, "linear", "M")
    tim = _fill(spark, pts, "time", "M")
    assert [t for t, _ in lin] == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)]
    assert lin[1][1] == 30.0 and tim[1][1] == 29.0


def test_cubic_spline_reproduces_cubic(spark):
    pts = [(TS(2024, 1, 1) + dt.timedelta(days=x), float(x ** 3)) for x in (0, 1, 3, 4)]
    got = dict(_fill(spark, pts, "polynomial", "1D", order=3))
    assert got[TS(2024, 1, 3)] == pytest.approx(8.0)


def test_quadratic_spline_reproduces_square(spark):
    pts = [(TS(2024, 1, 1) + dt.timedelta(days=x), float(x ** 2)) for x in (0, 1, 3, 4)]
    got = dict(_fill(spark, pts, "polynomial", "1D", order=2))
    assert got[TS(2024, 1, 3)] == pytest.approx(4.0)


def test_pchip_keeps_monotone_data_monotone(spark):
    pts = [(TS(2024, 1, 1) + dt.timedelta(days=x), v) for x, v in [(0, 0.0), (1, 1.0), (4, 1.5), (6, 9.0), (7, 9.5)]]
    vals = [v for _, v in _fill(spark, pts, "pchip")]
    assert all(b >= a for a, b in zip(vals, vals[1:]))
    akima = [v for _, v in _fill(spark, pts, "akima")]
    assert akima[0] == 0.0 and akima[-1] == 9.5 and None not in akima


# ---------------------------------------------------------------- calendars

def test_period_bounds(spark):
    df = spark.createDataFrame([("2024-01-07",), ("2024-02-29",), ("2024-12-31",), ("2024-1-5",), ("2023-02-29",)],
                               "s string")
    d = parse_iso_date("s")
    out = df.select("s", d.alias("d"), week_start(d).alias("sow"), week_end(d).alias("eow"),
                    month_start(d).alias("som"), month_end(d).alias("eom"), iso_weekday(d).alias("dow")).collect()
    got = {r.s: (r.sow, r.eow, r.som, r.eom, r.dow) for r in out}
    assert got["2024-01-07"] == (D(2024, 1, 1), D(2024, 1, 7), D(2024, 1, 1), D(2024, 1, 31), 7)
    assert got["2024-02-29"] == (D(2024, 2, 26), D(2024, 3, 3), D(2024, 2, 1), D(2024, 2, 29), 4)
    assert got["2024-12-31"] == (D(2024, 12, 30), D(2025, 1, 5), D(2024, 12, 1), D(2024, 12, 31), 2)
    assert got["2024-1-5"][0] == D(2024, 1, 1)
    assert got["2023-02-29"] == (None, None, None, None, None)


def test_holidays_2021(spark):
    got = sorted(r.holiday_date for r in holiday_calendar_for_years(spark, 2021, 2021).collect())
    want = [D(2021, 1, 1), D(2021, 1, 18), D(2021, 2, 15), D(2021, 5, 31), D(2021, 6, 18), D(2021, 6, 19),
            D(2021, 7, 4), D(2021, 7, 5), D(2021, 9, 6), D(2021, 10, 11), D(2021, 11, 11), D(2021, 11, 25),
            D(2021, 12, 24), D(2021, 12, 25), D(2021, 12, 31)]
    assert got == want


def test_schema_of_shares(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 7), None), (1, D(2024, 1, 7), 3)], "k long, p date, n long")
    out = share_of_period(df, ["k"], "p", ["n"]).collect()
    assert {r.n_sum_pd for r in out} == {3}
    assert sorted((r.n_prc_pd is None) for r in out) == [False, True]
    assert isinstance(share_of_period(df, ["k"], "p", ["n"]).schema["n_sum_pd"].dataType, T.LongType)


# ---------------------------------------------------------------- row filters


def test_holdout_and_threshold_filters(spark):
    df = spark.createDataFrame(
        [(1, True, 7), (2, True, 4), (3, True, None), (4, False, 9), (5, True, 5)],
        "id int, is_test boolean, n long",
    )
    assert sorted(r.id for r in holdout_rows(df).collect()) == [1, 2, 3, 5]
    assert sorted(r.id for r in true_count_threshold(holdout_rows(df), "n", 5).collect()) == [1, 5]
    assert true_count_threshold(df, "n", 0).count() == 5
    with pytest.raises(ValueError):
        true_count_threshold(df, "n", -1)
