"""Nested-forecast jobs: fit, backtest, predict the future, tune the share percentile.

Every job keys on ``series_id`` and runs all series in one plan. The percentile sweep
computes all candidate percentiles in one aggregate (an array of percentiles) and
scores them in one grouped pass, instead of one full backtest per candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.functions.metrics import harmonic_mean3
from nestcast.functions.numeric import round_half_even
from nestcast.operators.backtests import compare_grains, rolling_origin
from nestcast.operators.forecast import (
    BACKTEST_COLUMNS,
    Columns,
    attach_period_forecast,
    attach_profile,
    holdout_metrics,
    holdout_rows,
    nested_forecast,
    nested_forecast_future,
    reconciled_plan,
    true_count_threshold,
)
from nestcast.operators.profiles import fit_profile
from nestcast.operators.scoring import score_pairs
from nestcast.operators.shares import share_of_period
from nestcast.operators.split import period_split
from nestcast.session import cut_lineage, job_folder
from nestcast.sources import tables
from nestcast.sources.sinks import upsert, write_replace

KEYS = ["series_id"]
SWEEP_PERCENTILES = [10, 20, 30, 40, 50, 60, 70, 80, 90]
THRESHOLD = 5
FUTURE_COLUMNS = ["series_id", "ts", "date", "period_end", "dow", "hour", "target", "pd_events_pred", "n_pred"]
SWEEP_COLUMNS = ["series_id", "percentile", "CD", "MeanAE", "MeanAPE", "WAPE", "RMSE", "test_prc_err"]


def _inputs(spark: SparkSession, root: str):
    """Normalised hourly rows, computed once per job, and the weekly forecasts.

    The split, the profile fit and the scored rows all start from the hourly rows;
    computing them once keeps the hourly table to one read and one de-duplicating
    shuffle per job instead of one per branch.
    """
    hourly = share_of_period(tables.hourly_counts(spark, root), KEYS, "period_end", ["n"], ts_col="ts")
    return cut_lineage(spark, hourly), tables.period_forecasts(spark, root)


def backtest(spark: SparkSession, root: str, inputs=None, **options):
    hourly, forecast = inputs or _inputs(spark, root)
    opts = {"num_test_pds": 1, "overlap": True, "estimator": "percentile", "percentile": 50}
    opts.update(options)
    return nested_forecast(hourly, forecast, KEYS, **opts)


def backtest_metrics(spark: SparkSession, root: str, **options) -> DataFrame:
    """One metric row per series for the backtest described by ``options``."""
    return backtest(spark, root, **options).metrics.select(*KEYS, *BACKTEST_COLUMNS)


def nested_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest with one held-out week (shared with training), median shares.

    Writes all scored rows with ``is_test`` once; the tables of test rows and metrics are
    made from those. Returns the written metrics.
    """
    out_dir = job_folder(spark, "nested_backtest", root)
    run = backtest(spark, root, score=False)
    write_replace(run.rows.select(*_row_columns(), "split_period"), f"{out_dir}/scored_rows", ["period_end"])
    test_rows = holdout_rows(spark.read.parquet(f"{out_dir}/scored_rows"))
    write_replace(test_rows.select(*_row_columns()), f"{out_dir}/test_rows", ["period_end"])
    write_replace(holdout_metrics(test_rows, KEYS).select(*KEYS, *BACKTEST_COLUMNS), f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics").select(*KEYS, *BACKTEST_COLUMNS)


def _row_columns():
    return ["series_id", "ts", "period_end", "dow", "hour", "n", "is_train", "is_test", "target",
            "pd_events_true", "pd_events_pred", "n_pred"]


def backtest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every scored hourly row of the default backtest, training and test alike."""
    return backtest(spark, root).rows.select(*_row_columns())


def holdout(spark: SparkSession, root: str) -> DataFrame:
    """The held-out hourly rows of the default backtest with their predictions, unthresholded."""
    return backtest(spark, root).test_rows.select(*_row_columns())


def holdout_above_threshold(spark: SparkSession, root: str, thr: float = THRESHOLD) -> DataFrame:
    """The held-out rows the thresholded backtest scores: actual count at least ``thr``."""
    rows = backtest(spark, root, true_count_thr=thr).test_rows
    return true_count_threshold(rows, "n", thr).select(*_row_columns())


def profiled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly row with the median share of its (weekday, hour) cell over training weeks.

    The profile is fitted on the training weeks of the default split (one held-out week
    shared with training); a cell that training never saw gives a NULL ``target``.
    """
    hourly, _ = _inputs(spark, root)
    split = period_split(hourly, KEYS, "period_end", 1, True)
    rows = hourly.join(split, [*KEYS, "period_end"], "inner")
    profile = fit_profile(rows.where(F.col("is_train")), KEYS, "n_prc_pd", "dow", "hour", "percentile", 50)
    return attach_profile(rows, profile, KEYS, Columns()).select(
        "series_id", "ts", "period_end", "dow", "hour", "n", "n_prc_pd", "is_train", "target")


def rows_with_period_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly row with its week's recorded total and forecast; NULL where the week has none."""
    rows = tables.hourly_counts(spark, root).select("series_id", "ts", "period_end", "n")
    out = attach_period_forecast(rows, tables.period_forecasts(spark, root), KEYS, Columns())
    return out.select("series_id", "ts", "period_end", "n", "pd_events_true", "pd_events_pred")


def backtest_no_overlap(spark: SparkSession, root: str) -> DataFrame:
    return backtest_metrics(spark, root, overlap=False)


def backtest_holidays(spark: SparkSession, root: str) -> DataFrame:
    return backtest_metrics(spark, root, add_holidays=True)


def backtest_holiday_apply(spark: SparkSession, root: str) -> DataFrame:
    """Holidays form day class 8 in the profile and scored holiday hours use that class too."""
    return backtest_metrics(spark, root, add_holidays=True, apply_holiday_profile=True)


def backtest_threshold(spark: SparkSession, root: str) -> DataFrame:
    return backtest_metrics(spark, root, true_count_thr=THRESHOLD)


def backtest_mean(spark: SparkSession, root: str) -> DataFrame:
    return backtest_metrics(spark, root, estimator="mean")


def rolling_horizons(spark: SparkSession, root: str, horizons=(1, 2, 4)) -> DataFrame:
    """Backtests with 1, 2 and 4 held-out weeks in one plan, one row per series and horizon."""
    m = backtest(spark, root, num_test_pds=list(horizons)).metrics
    return m.select("series_id", F.col("num_test_pds").cast("int"), "split_period", "num_pts", "rmse",
                    "mean_ae", "weighted_ape", "prc_err_sum")


def nested_forecast_fitted(spark: SparkSession, root: str) -> DataFrame:
    """Fit on all history, predict every historical hour, score in sample.

    Writes the scored rows and the in-sample metrics; returns the written rows.
    """
    out_dir = job_folder(spark, "nested_fitted", root)
    run = backtest(spark, root, num_test_pds=0)
    cols = ["series_id", "ts", "period_end", "dow", "hour", "n", "target", "pd_events_true",
            "pd_events_pred", "n_pred"]
    write_replace(run.rows.select(*cols), f"{out_dir}/scored_rows", ["period_end"])
    metrics = score_pairs(spark.read.parquet(f"{out_dir}/scored_rows"), KEYS, "n", "n_pred")
    write_replace(metrics, f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/scored_rows").select(*cols)


def future_predictions(spark: SparkSession, root: str, full_horizon: bool = False) -> DataFrame:
    hourly, forecast = _inputs(spark, root)
    out = nested_forecast_future(hourly, forecast, KEYS, full_horizon=full_horizon)
    return out.select(*FUTURE_COLUMNS)


def _upsert_predictions(spark: SparkSession, root: str, job: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Upsert one run's predictions into the job's table; returns those of this run.

    The run is written on its own first, so it is computed once, and hours that earlier runs
    predicted stay in the table but out of the result.
    """
    folder = job_folder(spark, job, root)
    write_replace(df.select(*cols), f"{folder}/latest_run")
    latest = spark.read.parquet(f"{folder}/latest_run").select(*cols)
    upsert(spark, latest, f"{folder}/hourly_predictions", ["series_id", "ts"], ["period_end"] if "period_end" in cols else ["series_id"])
    return latest


def nested_forecast_future_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert future hourly predictions by (series_id, ts); returns this run's grid."""
    return _upsert_predictions(spark, root, "future_predictions", future_predictions(spark, root), FUTURE_COLUMNS)


def nested_forecast_future_full_job(spark: SparkSession, root: str) -> DataFrame:
    """As the future job, over the full horizon of the last forecast week."""
    return _upsert_predictions(spark, root, "future_predictions_full",
                               future_predictions(spark, root, full_horizon=True), FUTURE_COLUMNS)


def future_from_daily_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Spread daily forecasts over future hours by each series' median share of its day."""
    hourly = tables.hourly_counts(spark, root).withColumn("period_end", F.col("date"))
    out = nested_forecast_future(hourly, tables.daily_forecasts(spark, root), KEYS, period_unit="day")
    return out.select(*FUTURE_COLUMNS)


def percentile_sweep(spark: SparkSession, root: str, percentiles=tuple(SWEEP_PERCENTILES),
                     inputs=None, **options) -> DataFrame:
    """One backtest per candidate share percentile, all in one plan.

    ``percentile`` is an int where all candidates are whole, else a double.
    """
    m = backtest(spark, root, inputs, percentile=list(percentiles), **options).metrics
    return m.select(
        "series_id", "percentile",
        F.col("cd").alias("CD"), F.col("mean_ae").alias("MeanAE"), F.col("mean_ape").alias("MeanAPE"),
        F.col("weighted_ape").alias("WAPE"), F.col("rmse").alias("RMSE"), F.col("prc_err_sum").alias("test_prc_err"),
    )


def percentile_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the sweep table and return it."""
    path = f"{job_folder(spark, 'percentile_sweep', root)}/sweep"
    write_replace(percentile_sweep(spark, root), path)
    return spark.read.parquet(path).select(*SWEEP_COLUMNS)


def sweep_composite(spark: SparkSession, root: str, inputs=None, **options) -> DataFrame:
    """Sweep rows plus ``geomean_err``: the harmonic mean of MeanAE, MeanAPE and RMSE.

    The name is historical; the value is a harmonic mean, 0 when any input is 0.
    """
    s = percentile_sweep(spark, root, inputs=inputs, **options)
    return s.withColumn("geomean_err", harmonic_mean3(round_half_even("MeanAE", 4),
                                                      round_half_even("MeanAPE", 4),
                                                      round_half_even("RMSE", 4)))


def fine_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Candidates from 40 to 70 in steps of 2.5 over four test weeks, holidays kept out of the
    weekday profiles, scoring only hours with enough events."""
    return sweep_composite(spark, root, percentiles=[40 + 2.5 * i for i in range(13)], num_test_pds=4,
                           add_holidays=True, true_count_thr=THRESHOLD)


def best_percentile(spark: SparkSession, root: str, inputs=None) -> DataFrame:
    """Per series, the candidate with the smallest composite error (lower percentile on ties)."""
    s = sweep_composite(spark, root, inputs).where(F.col("geomean_err").isNotNull())
    best = s.groupBy("series_id").agg(
        F.min(F.struct("geomean_err", "percentile", "RMSE", "MeanAE")).alias("_b"))
    return best.select("series_id", F.col("_b.percentile").alias("percentile"),
                       F.col("_b.geomean_err").alias("geomean_err"), F.col("_b.RMSE").alias("RMSE"),
                       F.col("_b.MeanAE").alias("MeanAE"))


def tuned_future(spark: SparkSession, root: str) -> DataFrame:
    """Future predictions with each series' best sweep percentile, else the median.

    One profile aggregate yields every candidate percentile as an array; each series
    then takes the element of its tuned percentile, so no per-series refit is needed.
    """
    inputs = _inputs(spark, root)
    hourly, forecast = inputs
    cands = SWEEP_PERCENTILES
    all_p = fit_profile(hourly, KEYS, "n_prc_pd", "dow", "hour", "percentile", list(cands))
    best = best_percentile(spark, root, inputs).select("series_id", "percentile")
    tuned = F.coalesce(F.col("percentile"), F.lit(50)).cast("int")
    profile = all_p.join(best, KEYS, "left").withColumn("percentile", tuned)
    idx = F.array_position(F.array(*[F.lit(p) for p in cands]), F.col("percentile"))
    profile = profile.withColumn("target", F.element_at(F.col("target"), idx.cast("int")))
    out = nested_forecast_future(hourly, forecast, KEYS, profile=profile.drop("percentile"))
    # Joined by series, so that hours without a profile cell have their percentile too.
    out = out.join(best, KEYS, "left").withColumn("percentile", tuned)
    return out.select("series_id", "ts", "percentile", "target", "pd_events_pred", "n_pred", "period_end")


def tuned_future_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["series_id", "ts", "percentile", "target", "pd_events_pred", "n_pred"]
    out = _upsert_predictions(spark, root, "tuned_predictions", tuned_future(spark, root), cols + ["period_end"])
    return out.select(*cols)


def catalog_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest metrics with each series' catalog code, metric and tidied site name."""
    m = backtest_metrics(spark, root)
    cat = tables.series_catalog(spark, root).select(
        "series_id", "series_code", "metric",
        F.nullif(F.regexp_replace(F.col("site_name"), r"^\s+|\s+$", ""), F.lit("")).alias("site"),
    )
    return m.join(cat, KEYS, "left").select("series_id", "series_code", "metric", "site", "num_pts",
                                            "rmse", "weighted_ape")


def weekly_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Score each series' weekly forecast against the weeks with a known actual total."""
    f = tables.period_forecasts(spark, root)
    m = score_pairs(f, KEYS, "y", "yhat")
    return m.select("series_id", "num_pts", "cd", "rmse", "mean_ae", "mean_ape", "weighted_ape")



def rolling_origin_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every week of each series predicted from the weeks before it only."""
    return rolling_origin(tables.hourly_counts(spark, root), tables.period_forecasts(spark, root), KEYS)


def forecast_grains(spark: SparkSession, root: str) -> DataFrame:
    """Whether weekly or daily forecasts predict each series' held-out hours better."""
    return compare_grains(tables.hourly_counts(spark, root), tables.period_forecasts(spark, root),
                          tables.daily_forecasts(spark, root), KEYS)


def reconciled_hourly_plan(spark: SparkSession, root: str) -> DataFrame:
    """Write the hourly plan of all coming weeks, partitioned by week; return it. A rerun replaces it."""
    path = f"{job_folder(spark, 'reconciled_plan', root)}/hourly_plan"
    plan = reconciled_plan(tables.hourly_counts(spark, root), tables.period_forecasts(spark, root), KEYS)
    write_replace(plan, path, ["period_end"])
    return spark.read.parquet(path).select(*plan.columns)
