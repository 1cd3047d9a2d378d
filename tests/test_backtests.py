"""Laws of the rolling backtest, the reconciled plan and the fine percentile sweep."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nestcast.operators.backtests import rolling_origin
from nestcast.plans import forecasting
from nestcast.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_later_weeks_change_no_earlier_row(spark, root):
    hourly, forecast = tables.hourly_counts(spark, root), tables.period_forecasts(spark, root)
    cut = dt.date(2024, 6, 30)
    whole = rolling_origin(hourly, forecast, ["series_id"]).where(F.col("period_end") <= cut)
    early = rolling_origin(hourly.where(F.col("period_end") <= cut), forecast, ["series_id"])
    assert sorted(map(str, whole.collect())) == sorted(map(str, early.collect())) != []


def test_planned_hours_add_up_to_their_forecast(spark, root):
    plan = forecasting.reconciled_hourly_plan(spark, root)
    sums = plan.groupBy("series_id", F.col("period_end").alias("ds")).agg(
        F.count(F.lit(1)).alias("hours"), *[F.sum(c).alias(c) for c in ("n_pred", "n_lower", "n_upper")])
    rows = sums.join(tables.period_forecasts(spark, root), ["series_id", "ds"]).collect()
    assert rows and all(r.hours == 168 for r in rows)
    for r in rows:
        for got, want in ((r.n_pred, r.yhat), (r.n_lower, r.yhat_lower), (r.n_upper, r.yhat_upper)):
            assert got is None or got == pytest.approx(want)


def test_a_rerun_leaves_the_plan_as_it_is(spark, root):
    first, again = (sorted(map(str, forecasting.reconciled_hourly_plan(spark, root).collect())) for _ in range(2))
    assert first == again


def test_fractional_percentiles_equal_a_single_backtest(spark, root):
    sweep = forecasting.fine_sweep(spark, root)
    assert dict(sweep.dtypes)["percentile"] == "double"
    assert sorted(r[0] for r in sweep.select("percentile").distinct().collect()) == [40 + 2.5 * i for i in range(13)]
    got = {r.series_id: (r.RMSE, r.MeanAE, r.WAPE) for r in sweep.where("percentile = 42.5").collect()}
    single = forecasting.backtest_metrics(spark, root, percentile=42.5, num_test_pds=4, add_holidays=True, true_count_thr=5)
    assert got == {r.series_id: (r.rmse, r.mean_ae, r.weighted_ape) for r in single.collect()}
