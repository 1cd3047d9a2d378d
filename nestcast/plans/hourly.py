"""Jobs over the hourly event counts: calendars, holidays, splits, shares and profiles.

Each job is a function of (spark, folder holding the tables) returning a lazy
DataFrame; jobs that also persist tables write them under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.functions.dates import with_calendar_parts
from nestcast.functions.numeric import explode_int_range
from nestcast.operators.holidays import holiday_dow_recode, holiday_flag, holiday_row_count
from nestcast.operators.profiles import fit_profile, profile_curves, profile_stats, profile_support
from nestcast.operators.shares import hourly_event_counts, period_totals, share_audit, share_of_period
from nestcast.operators.split import period_split, split_summary
from nestcast.session import job_folder
from nestcast.sources import calendar, tables
from nestcast.sources.sinks import write_replace

KEYS = ["series_id"]
HOURLY_COLUMNS = ["series_id", "ts", "date", "period_end", "dow", "hour", "n"]


def hourly(spark: SparkSession, root: str) -> DataFrame:
    return tables.hourly_counts(spark, root)


def shares(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hourly rows with ``n_sum_pd`` and ``n_prc_pd`` per weekly period."""
    return share_of_period(hourly(spark, root), KEYS, "period_end", ["n"], ts_col="ts")


# --- holidays ---------------------------------------------------------------------

def us_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Holiday dates for the years of the hourly data plus the next year."""
    return calendar.us_holiday_calendar(tables.read_table(spark, root, "hourly_counts"), "date")


def holiday_flag_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct hourly row with ``is_holiday``."""
    out = holiday_flag(hourly(spark, root), "date", "is_holiday")
    return out.select("series_id", "ts", "date", "dow", "hour", "n", "is_holiday")


def holiday_dow_recoded(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct hourly row with holidays moved to day class 8."""
    out = holiday_dow_recode(hourly(spark, root), "date", "dow")
    return out.select("series_id", "ts", "date", "dow", "hour", "n")


def holiday_rows_per_series(spark: SparkSession, root: str) -> DataFrame:
    return holiday_row_count(hourly(spark, root), KEYS, "date")


# --- splits -------------------------------------------------------------------------

def backtest_split(spark: SparkSession, root: str) -> DataFrame:
    """Per series and week: the split week of a one-week holdout and the train/test flags."""
    out = period_split(hourly(spark, root), KEYS, "period_end", 1, overlap=True)
    return out.select("series_id", "period_end", "split_period", "is_train", "is_test")


def backtest_split_summary(spark: SparkSession, root: str) -> DataFrame:
    return split_summary(hourly(spark, root), KEYS, "period_end", 1)


# --- calendars ------------------------------------------------------------------------

def future_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each series' future hours from its last observed date to its last forecast week."""
    return calendar.future_hourly_calendar(
        hourly(spark, root), tables.period_forecasts(spark, root), KEYS
    ).select("series_id", "ts", "date", "hour", "dow", "period_end")


def zero_filled_hours(spark: SparkSession, root: str) -> DataFrame:
    """Dense hourly counts: a zero row, flagged ``filled``, for every hour without events.

    The grid is generated per series from its first and last hour; present rows are
    joined onto it by (series_id, ts). Grid and rows are the same size order, so this
    is a shuffle join on the full key, with no skew beyond one row per key.
    """
    rows = hourly(spark, root)
    span = rows.groupBy(*KEYS).agg(F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    span = span.withColumn("_n", F.expr("timestampdiff(HOUR, _t0, _t1)")).withColumn("_z", F.lit(0).cast("long"))
    grid = explode_int_range(span, "_z", "_n", "_k").select(
        *KEYS, F.timestamp_add("HOUR", F.col("_k"), F.col("_t0")).alias("ts"))
    present = rows.select(*KEYS, "ts", "n", F.lit(False).alias("_present"))
    out = grid.join(present, [*KEYS, "ts"], "left")
    out = out.withColumn("filled", F.col("_present").isNull())
    out = out.withColumn("n", F.when(F.col("filled"), F.lit(0).cast("long")).otherwise(F.col("n")))
    out = with_calendar_parts(out, "ts", period_end="period_end")
    return out.select("series_id", "ts", "date", "period_end", "dow", "hour", "n", "filled")


# --- shares -----------------------------------------------------------------------

def share_of_week(spark: SparkSession, root: str) -> DataFrame:
    return shares(spark, root).select("series_id", "ts", "period_end", "n", "n_sum_pd", "n_prc_pd")


def weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    return period_totals(hourly(spark, root), KEYS, "period_end", ["n"], "n_hours")


def weekly_share_audit(spark: SparkSession, root: str) -> DataFrame:
    return share_audit(shares(spark, root), KEYS, "period_end", "n")


def hourly_shares_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the normalised hourly table (partitioned by week) and its share audit.

    Returns the written table. A rerun replaces both tables.
    """
    out_dir = job_folder(spark, "hourly_shares", root)
    normalised = shares(spark, root).select(*HOURLY_COLUMNS, "n_sum_pd", "n_prc_pd")
    write_replace(normalised, f"{out_dir}/hourly_normalised", ["period_end"])
    written = spark.read.parquet(f"{out_dir}/hourly_normalised")
    write_replace(share_audit(written, KEYS, "period_end", "n"), f"{out_dir}/share_audit")
    return written.select(*HOURLY_COLUMNS, "n_sum_pd", "n_prc_pd")


def event_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the normalised hourly table of the event log, one series per event type; return it.

    A rerun replaces the table.
    """
    path = f"{job_folder(spark, 'event_log_hourly', root)}/hourly_normalised"
    counts = hourly_event_counts(tables.read_table(spark, root, "events"), ["event_type"])
    columns = ["event_type", "ts", "date", "period_end", "dow", "hour", "n", "n_sum_pd", "n_prc_pd"]
    write_replace(share_of_period(counts, ["event_type"], "period_end", ["n"]).select(*columns), path, ["period_end"])
    return spark.read.parquet(path).select(*columns)


# --- profiles -----------------------------------------------------------------------

def share_profile_stats(spark: SparkSession, root: str, percentile: float = 50) -> DataFrame:
    return profile_stats(shares(spark, root), KEYS, "n_prc_pd", "dow", "hour", percentile)


def share_profile(spark: SparkSession, root: str, estimator: str = "percentile",
                  percentile: float = 50) -> DataFrame:
    out = fit_profile(shares(spark, root), KEYS, "n_prc_pd", "dow", "hour", estimator, percentile)
    return out.select("series_id", "dow", "hour", "target")


def share_profile_p25(spark: SparkSession, root: str) -> DataFrame:
    return share_profile(spark, root, "percentile", 25)


def share_profile_mean(spark: SparkSession, root: str) -> DataFrame:
    return share_profile(spark, root, "mean")


def share_profile_count(spark: SparkSession, root: str) -> DataFrame:
    return share_profile(spark, root, "count")


def share_profile_with_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Median shares with holiday rows moved to day class 8 (shares computed before)."""
    recoded = holiday_dow_recode(shares(spark, root), "date", "dow")
    out = fit_profile(recoded, KEYS, "n_prc_pd", "dow", "hour", "percentile", 50, with_count=True)
    return out.select("series_id", "dow", "hour", "cnt", "target")


def share_profile_support(spark: SparkSession, root: str) -> DataFrame:
    return profile_support(share_profile_stats(spark, root), KEYS)


def share_profile_curves(spark: SparkSession, root: str) -> DataFrame:
    return profile_curves(share_profile_stats(spark, root), KEYS, min_points=2)


def share_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median share per cell from a bounded-memory quantile sketch, with exact counts."""
    out = fit_profile(shares(spark, root), KEYS, "n_prc_pd", "dow", "hour", "percentile", 50,
                      approx=True, with_count=True)
    return out.select("series_id", "dow", "hour", "cnt", "target")
