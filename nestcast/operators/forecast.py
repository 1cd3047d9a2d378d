"""Nested forecasts: spread a period forecast over hours with a learned share profile.

    share(row)        = 100 * count(row) / total count of the row's period
    target(dow, hour) = a percentile, or the mean, of share over the training periods
    prediction        = target(dow, hour) / 100 * yhat(period)

Plan shape, for any number of series: the hourly rows are shuffled once on
(keys, period) for the shares; the split flags and the period forecast are joined on
the same (keys, period), so only the small sides move; the profile is one partial
aggregate on (keys, dow, hour) and is joined back on those columns. Small sides are
left to adaptive execution, which broadcasts them only when their measured size is
under the broadcast threshold and otherwise keeps a shuffle join.

``scenario`` columns let several backtests share one plan: a list of ``num_test_pds``
adds a ``num_test_pds`` key, a list of percentiles adds a ``percentile`` key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcast.functions.metrics import METRIC_COLUMNS, TOTAL_COLUMNS
from nestcast.functions.numeric import nan_to_null, safe_divide
from nestcast.operators.holidays import holiday_dow_recode
from nestcast.operators.profiles import fit_profile
from nestcast.operators.scoring import score_pairs
from nestcast.operators.shares import share_of_period
from nestcast.operators.split import period_split
from nestcast.sources.calendar import future_hourly_calendar

BACKTEST_COLUMNS = ["split_period"] + METRIC_COLUMNS + ["mase"] + TOTAL_COLUMNS


class NestedForecast(NamedTuple):
    """Lazy results of one nested-forecast run: scored rows, held-out rows, metrics."""

    rows: DataFrame
    test_rows: DataFrame | None
    metrics: DataFrame | None


class Columns(NamedTuple):
    period: str = "period_end"
    date: str = "date"
    dow: str = "dow"
    hour: str = "hour"
    count: str = "n"
    ts: str = "ts"


def with_shares(hourly: DataFrame, keys: list[str], c: Columns) -> DataFrame:
    """Use ``<count>_prc_pd`` when the caller already normalised, else compute the shares."""
    if f"{c.count}_prc_pd" in hourly.columns:
        return hourly
    return share_of_period(hourly, keys, c.period, [c.count], ts_col=c.ts)


def forecast_columns(forecast: DataFrame, keys: list[str], period_col: str) -> DataFrame:
    """Period forecast as join columns: ds becomes the period, y and yhat get their roles."""
    return forecast.select(
        *keys,
        F.col("ds").alias(period_col),
        F.col("y").alias("pd_events_true"),
        F.col("yhat").alias("pd_events_pred"),
    )


def attach_profile(rows: DataFrame, profile: DataFrame, keys: list[str], c: Columns,
                   scenario: list[str] | None = None) -> DataFrame:
    """Left-join the profile by (keys, scenario, dow, hour); an unseen cell gives NULL."""
    return rows.join(profile, [*keys, *(scenario or []), c.dow, c.hour], "left")


def attach_period_forecast(rows: DataFrame, forecast: DataFrame, keys: list[str], c: Columns,
                           keep_actual: bool = True) -> DataFrame:
    """Left-join the forecast of the row's period: ``pd_events_pred`` (and ``pd_events_true``)."""
    f = forecast_columns(forecast, keys, c.period)
    if not keep_actual:
        f = f.drop("pd_events_true")
    return rows.join(f, [*keys, c.period], "left")


def holdout_rows(rows: DataFrame) -> DataFrame:
    """The scored rows of the held-out periods (``is_test``), with no count threshold."""
    return rows.where(F.col("is_test"))


def true_count_threshold(rows: DataFrame, count_col: str, thr: float) -> DataFrame:
    """Keep rows whose actual count reaches ``thr``; ``thr = 0`` keeps every row.

    NULL counts never reach a positive threshold, so they leave with it.
    """
    if thr < 0:
        raise ValueError("true_count_thr must be 0 or more")
    return rows if thr == 0 else rows.where(F.col(count_col) >= F.lit(thr))


def predict(rows: DataFrame, c: Columns, target_col: str = "target") -> DataFrame:
    """``<count>_pred = target / 100 * pd_events_pred``, unrounded; NULL if either is NULL."""
    return rows.withColumn(
        f"{c.count}_pred", F.col(target_col) / F.lit(100.0) * F.col("pd_events_pred")
    )


def _pick_target(rows: DataFrame, percentiles: list[float] | None) -> DataFrame:
    """Turn an array of per-percentile targets into one row per percentile."""
    if percentiles is None:
        return rows
    whole = all(float(p).is_integer() for p in percentiles)
    labels = F.array(*[F.lit(int(p) if whole else float(p)) for p in percentiles])
    # The labels are exploded, not the targets: a row without a profile cell has none of
    # those, yet its series still belongs to every percentile.
    return (
        rows.select("*", F.posexplode(labels).alias("_i", "percentile"))
        .withColumn("target", F.get("target", F.col("_i")))
        .drop("_i")
    )


def nested_forecast(hourly: DataFrame, forecast: DataFrame, keys: list[str], *,
                    cols: Columns = Columns(), num_test_pds: int | list[int] = 0,
                    overlap: bool = True, estimator: str = "percentile",
                    percentile: float | list[float] = 50, true_count_thr: float = 0,
                    add_holidays: bool = False, apply_holiday_profile: bool = False,
                    approx: bool = False, score: bool = True) -> NestedForecast:
    """Fit the profile on the training periods, predict every row and score.

    With ``num_test_pds = 0`` the profile is fitted on all history and every row is
    scored in sample. Otherwise the rows with ``is_test`` are scored; with
    ``true_count_thr > 0`` only test rows whose actual reaches it. ``add_holidays``
    moves holiday training rows to day class 8 before fitting; scored rows keep their
    weekday unless ``apply_holiday_profile``. A list of percentiles gives one metric row
    per (keys, percentile); a list of ``num_test_pds`` one per (keys, num_test_pds).
    """
    if true_count_thr < 0:
        raise ValueError("true_count_thr must be 0 or more")
    c = cols
    rows = with_shares(hourly, keys, c)
    horizons = num_test_pds
    multi_h = isinstance(horizons, (list, tuple))
    scenario = ["num_test_pds"] if multi_h else []
    split = period_split(rows, keys, c.period, horizons, overlap)
    rows = rows.join(split, [*keys, c.period], "inner")
    rows = attach_period_forecast(rows, forecast, keys, c)

    train = rows.where(F.col("is_train"))
    if add_holidays:
        train = holiday_dow_recode(train, c.date, c.dow)
    profile = fit_profile(train, [*keys, *scenario], f"{c.count}_prc_pd", c.dow, c.hour,
                          estimator, percentile, approx=approx)
    scored = holiday_dow_recode(rows, c.date, c.dow) if apply_holiday_profile else rows
    scored = attach_profile(scored, profile, keys, c, scenario)

    multi_p = isinstance(percentile, (list, tuple)) and estimator == "percentile"
    nothing_held_out = (not multi_h) and horizons == 0
    if nothing_held_out:
        scored = scored.withColumn("is_test", F.lit(False))
    if not score:
        return NestedForecast(predict(scored, c), None, None)

    to_score = scored if nothing_held_out else holdout_rows(scored)
    to_score = predict(_pick_target(to_score, list(percentile) if multi_p else None), c)
    group = [*keys, *scenario, *(["percentile"] if multi_p else [])]
    valid = None
    if true_count_thr > 0:
        valid = F.col(c.count) >= F.lit(true_count_thr)
    metrics = holdout_metrics(to_score, group, c, valid, total_sum=not nothing_held_out)
    test_rows = None if nothing_held_out else to_score
    return NestedForecast(predict(scored, c) if not multi_p else scored, test_rows, metrics)


def holdout_metrics(rows: DataFrame, group: list[str], c: Columns = Columns(), valid=None,
                    total_sum: bool = True) -> DataFrame:
    """One metric row per group of scored rows, with their ``split_period``.

    A group holds at most one row per hour of a series (copies of an hour are dropped
    first), so its medians are exact in the aggregate: 8,784 values a year at most.
    """
    metrics = score_pairs(
        rows, group, c.count, f"{c.count}_pred", valid=valid, total_sum=total_sum,
        empty_sums="null", extra_aggs=[F.max("split_period").alias("split_period")],
    )
    return none_when_empty(metrics.withColumn("mase", F.lit(None).cast("double")))


def none_when_empty(metrics: DataFrame) -> DataFrame:
    """A group without pairs reports ``num_pts`` 0 and NULL for every metric."""
    out = metrics
    for m in METRIC_COLUMNS[1:] + TOTAL_COLUMNS:
        if m in out.columns:
            out = out.withColumn(m, F.when(F.col("num_pts") > 0, F.col(m)))
    return out


def nested_forecast_future(hourly: DataFrame, forecast: DataFrame, keys: list[str], *,
                           cols: Columns = Columns(), num_test_pds: int = 0, overlap: bool = True,
                           estimator: str = "percentile", percentile: float | list[float] = 50,
                           add_holidays: bool = False, full_horizon: bool = False,
                           approx: bool = False, profile: DataFrame | None = None,
                           period_unit: str = "week") -> DataFrame:
    """Predict every future hour of each series from its profile and period forecast.

    The grid comes from ``future_hourly_calendar``. A holdout, if requested, still
    keeps its periods out of the fit. ``profile`` lets a caller pass targets fitted
    elsewhere (for example one tuned percentile per series). ``period_unit`` says how
    the forecast's ``ds`` labels a period (``week``: its Sunday; ``day``;
    ``month_start``; ``month_end``); the history's period column must use the same.
    """
    c = cols
    if profile is None:
        rows = with_shares(hourly, keys, c)
        train = rows
        if num_test_pds > 0:
            split = period_split(rows, keys, c.period, num_test_pds, overlap)
            train = rows.join(split.where("is_train").select(*keys, c.period), [*keys, c.period], "left_semi")
        if add_holidays:
            train = holiday_dow_recode(train, c.date, c.dow)
        profile = fit_profile(train, keys, f"{c.count}_prc_pd", c.dow, c.hour, estimator, percentile,
                              approx=approx)
    grid = future_hourly_calendar(hourly, forecast, keys, ts_col=c.ts, date_col=c.date,
                                  full_horizon=full_horizon, period=period_unit)
    grid = grid.withColumnRenamed("period_end", c.period) if c.period != "period_end" else grid
    grid = attach_profile(grid, profile, keys, c)
    grid = attach_period_forecast(grid, forecast, keys, c, keep_actual=False)
    return predict(grid, c)


def reconciled_plan(hourly: DataFrame, forecast: DataFrame, keys: list[str], c: Columns = Columns()) -> DataFrame:
    """An hourly plan of every coming forecast week whose hours add up to the week's forecast.

    Each of a week's 168 hours gets its part of ``yhat`` and of both bounds by the median share of
    its (weekday, hour) over all history; a cell never seen has no part. ``weight_share`` is null
    where a series has no shares at all. Weeks count as coming when they end after the latest
    hourly date, so hours of a running week that were already counted are planned too.
    """
    rows = with_shares(hourly, keys, c)
    profile = fit_profile(rows, keys, f"{c.count}_prc_pd", c.dow, c.hour)
    last = rows.groupBy(*keys).agg(F.max(c.date).alias("_last"))
    # Every week holds each cell once, so the weights of all weeks have the same sum.
    whole = profile.where(F.col(c.dow).between(1, 7) & F.col(c.hour).between(0, 23)).groupBy(*keys).agg(F.sum("target").alias("_whole"))
    weeks = forecast.join(last, keys).where(F.col("ds") > F.col("_last")).join(whole, keys, "left")
    weeks = weeks.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(167))))
    start = F.date_sub("ds", 6).cast("timestamp_ntz")
    hours = weeks.withColumns({c.period: F.col("ds"), c.ts: F.timestamp_add("HOUR", F.col("_i"), start),
                               c.dow: (F.floor(F.col("_i") / 24) + 1).cast("int"), c.hour: (F.col("_i") % 24).cast("int")})
    share = safe_divide(F.coalesce("target", F.lit(0.0)), "_whole")
    part = lambda name: F.col("weight_share") * nan_to_null(name)
    return attach_profile(hours, profile, keys, c).withColumn("weight_share", share).select(
        *keys, c.period, c.ts, "weight_share", part("yhat").alias(f"{c.count}_pred"),
        part("yhat_lower").alias(f"{c.count}_lower"), part("yhat_upper").alias(f"{c.count}_upper"))
