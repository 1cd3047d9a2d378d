"""Jobs over irregular sensor readings: loading, hourly resampling and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.functions.dates import hour_of, iso_weekday
from nestcast.functions.numeric import round_half_even
from nestcast.operators import resample as rs
from nestcast.session import cut_lineage, job_folder
from nestcast.sources import tables
from nestcast.sources.sinks import bucket_of, write_replace

KEYS = ["series_id"]
READING_COLUMNS = ["reading_id", "series_id", "ts", "value", "quality", "ingested_at", "note"]
SERIES_BUCKETS = 64


def readings(spark: SparkSession, root: str) -> DataFrame:
    return tables.raw_readings(spark, root)


def readings_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned readings table, partitioned by reading date; return it.

    Read with the declared schema, one row per reading_id, NaN values as NULL; nothing
    else is judged. A rerun replaces the table.
    """
    path = f"{job_folder(spark, 'readings_load', root)}/readings"
    out = readings(spark, root).withColumn("reading_date", F.to_date("ts"))
    write_replace(out.select(*READING_COLUMNS, "reading_date"), path, ["reading_date"])
    return spark.read.parquet(path).select(*READING_COLUMNS)


def reading_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    r = tables.read_table(spark, root, "raw_readings").select("reading_id", "ts").dropDuplicates(["reading_id"])
    return r.select("reading_id", F.to_date("ts").alias("date"), hour_of("ts").alias("hour"),
                    iso_weekday(F.to_date("ts")).alias("dow"))


def binned(spark: SparkSession, root: str, freq: str = "1h") -> DataFrame:
    """Bin means of the raw readings; redelivered copies are dropped inside the bins.

    The bins are computed once per job: the grid bounds, the knots and their
    neighbours all start from them, and each would otherwise scan and shuffle the raw
    readings again. The bin table is far smaller than the readings it summarises.
    """
    raw = tables.read_table(spark, root, "raw_readings")
    return cut_lineage(spark, rs.bin_means(raw, KEYS, "ts", "value", freq, dedup_on=["reading_id"]))


def _fill(spark: SparkSession, root: str, method: str, freq: str = "1h", order: int = 1,
          out_col: str = "value_interp", label: str = "ts") -> DataFrame:
    grid = rs.fill_gaps(binned(spark, root, freq), KEYS, freq, method, order)
    return rs.labelled(grid, KEYS, freq, label, out_col)


def resample_mean(spark, root):
    return _fill(spark, root, "none", out_col="value_mean")


def interpolated(spark, root):
    """Hourly bin means with gaps filled by straight lines between observed bins."""
    return _fill(spark, root, "linear")


def interpolated_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the dense hourly series, partitioned by a bucket of series_id; return it."""
    path = f"{job_folder(spark, 'interpolated_series', root)}/dense_hourly"
    out = interpolated(spark, root).withColumn("series_bucket", bucket_of("series_id", SERIES_BUCKETS))
    write_replace(out, path, ["series_bucket"])
    return spark.read.parquet(path).select("series_id", "ts", "value_interp")


def monthly_time_interpolated(spark, root):
    return _fill(spark, root, "time", freq="M", label="month_end")


def pad(spark, root):
    return _fill(spark, root, "pad")


def backfill(spark, root):
    return _fill(spark, root, "backfill")


def nearest(spark, root):
    return _fill(spark, root, "nearest")


def pchip(spark, root):
    return _fill(spark, root, "pchip")


def pchip_quarter_hourly(spark, root):
    """15-minute bin means with gaps filled by PCHIP.

    A quarter hour divides a day, so the bins line up with every midnight, including
    each series' first one. The grid is four times the hourly one; the plan is the same.
    """
    return _fill(spark, root, "pchip", freq="15min")


def business_day_linear(spark, root):
    """Business-day bin means with gaps filled by straight lines.

    Weekend readings count towards the Friday before, as a business-day calendar has no
    weekend bins; each bin is labelled with its business day.
    """
    return _fill(spark, root, "linear", freq="B", label="day")


def akima(spark, root):
    return _fill(spark, root, "akima")


def cubic_spline(spark, root):
    return _fill(spark, root, "polynomial", order=3)


def quadratic_spline(spark, root):
    """Hourly gaps filled by the quadratic interpolating spline through the bin means."""
    return _fill(spark, root, "quadratic")


def smoothing_spline(spark, root):
    return _fill(spark, root, "spline", order=3)


def linear_smoothing_spline(spark, root):
    """Hourly gaps filled by the smoothing spline of degree 1."""
    return _fill(spark, root, "spline")


def quartic_spline(spark, root):
    """Hourly gaps filled by the interpolating spline of degree 4 through the bin means."""
    return _fill(spark, root, "polynomial", order=4)


def daily_first(spark, root):
    """Hourly straight-line fill, re-binned to days keeping each day's first value."""
    return rs.downsample_first(interpolated(spark, root), KEYS, "ts", "value_interp", "1D").select(
        "series_id", "ts", F.col("value_interp").alias("value"))


def rounded(spark, root):
    h = interpolated(spark, root)
    return h.select("series_id", "ts", round_half_even("value_interp", 0).cast("long").alias("value_int"))


def target_dates(spark, root):
    """Filled hourly values at daily targets from each series' first raw reading time."""
    raw = tables.read_table(spark, root, "raw_readings")
    return rs.extract_target_dates(interpolated(spark, root), raw, KEYS, "ts",
                                   "value_interp", "1 day", "target_date")


def month_end_values(spark, root):
    """Daily means, gaps filled by straight lines, at every month end within the readings."""
    raw = tables.read_table(spark, root, "raw_readings")
    out = rs.extract_target_dates(_fill(spark, root, "linear", freq="D"), raw, KEYS, "ts", "value_interp", "M")
    return out.select(*KEYS, F.to_date("target_date").alias("target_date"), "value_interp")


def overlay(spark, root):
    return rs.overlay(readings(spark, root), interpolated(spark, root), KEYS, "ts", "value", "value_interp")


def coverage(spark, root):
    return rs.coverage(binned(spark, root, "1h"), KEYS, "1h")
