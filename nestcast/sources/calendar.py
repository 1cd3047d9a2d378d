"""Generated tables: the US federal holiday calendar and each series' future hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.functions.dates import PERIOD_UNITS, period_label, with_calendar_parts
from nestcast.functions.holidays import is_us_federal_holiday
from nestcast.functions.numeric import explode_int_range


def holiday_calendar_for_years(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """US federal holidays, observed days included, dated within the given years."""
    years = spark.range(1).select(F.lit(first_year).alias("y0"), F.lit(last_year).alias("y1"))
    return _holidays_between(years)


def us_holiday_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Holiday dates for every year of ``date_col`` in ``df`` plus the next year.

    One row per distinct ``holiday_date``. A 31 December of a covered year appears when
    the next New Year's Day falls on a Saturday. The year span is one global min/max
    aggregate; the calendar itself has about 11 rows per year.
    """
    years = df.agg(
        F.min(F.year(F.col(date_col))).alias("y0"),
        (F.max(F.year(F.col(date_col))) + F.lit(1)).alias("y1"),
    ).where(F.col("y0").isNotNull())
    return _holidays_between(years)


def _holidays_between(years: DataFrame) -> DataFrame:
    days = years.select(
        F.explode(
            F.sequence(F.make_date(F.col("y0"), F.lit(1), F.lit(1)),
                       F.make_date(F.col("y1"), F.lit(12), F.lit(31)))
        ).alias("holiday_date")
    )
    return days.where(is_us_federal_holiday("holiday_date"))


def future_hourly_calendar(hourly: DataFrame, forecast: DataFrame, keys: list[str],
                           ts_col: str = "ts", date_col: str = "date", ds_col: str = "ds",
                           full_horizon: bool = False, period: str = "week") -> DataFrame:
    """Every future hour per series, with ``date``, ``hour``, ``dow`` and ``period_end``.

    ``period_end`` labels the period forecast each hour belongs to: the week's Sunday by
    default, or the day, or the first or last day of the month (``period``, see
    ``period_label``), so daily and monthly forecasts can be spread over hours too.

    By default the grid runs from 00:00 of the series' last observed date to 00:00 of
    its last forecast ``ds``, both inclusive, so the last observed day is repeated and
    the last forecast day stops at midnight. ``full_horizon=True`` runs instead from
    the hour after the last observed hour to 23:00 of the last ``ds``. Series missing
    from either table, or whose start lies after the end, get no rows.

    Both inputs are reduced to one row per series before the join, so the join is of
    two small per-series tables and the hourly table is never shuffled whole.
    """
    if period not in PERIOD_UNITS:
        raise ValueError(f"unknown period unit {period!r}; use one of {PERIOD_UNITS}")
    last_seen = hourly.groupBy(*keys).agg(
        F.max(F.col(ts_col)).alias("_last_ts"), F.max(F.col(date_col)).alias("_last_date")
    )
    last_ds = forecast.groupBy(*keys).agg(F.max(F.col(ds_col)).alias("_last_ds"))
    bounds = last_seen.join(last_ds, keys, "inner")
    if full_horizon:
        start = F.timestamp_add("HOUR", F.lit(1), F.col("_last_ts"))
        end = F.timestamp_add("HOUR", F.lit(23), F.to_timestamp_ntz(F.col("_last_ds").cast("string")))
    else:
        start = F.to_timestamp_ntz(F.col("_last_date").cast("string"))
        end = F.to_timestamp_ntz(F.col("_last_ds").cast("string"))
    bounds = bounds.select(*keys, start.alias("_start"), end.alias("_end"))
    bounds = bounds.withColumn(
        "_n", F.expr("timestampdiff(HOUR, _start, _end)")
    ).withColumn("_zero", F.lit(0).cast("long"))
    grid = explode_int_range(bounds, "_zero", "_n", "_k")
    grid = grid.withColumn(ts_col, F.timestamp_add("HOUR", F.col("_k"), F.col("_start")))
    grid = with_calendar_parts(grid, ts_col, date="date", hour="hour", dow="dow")
    grid = grid.withColumn("period_end", period_label("date", period))
    return grid.select(*keys, ts_col, "date", "hour", "dow", "period_end")
