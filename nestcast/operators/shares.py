"""Period totals and each row's percentage share of its period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcast.functions.dates import with_calendar_parts
from nestcast.functions.numeric import round_half_even, safe_divide


def share_of_period(df: DataFrame, keys: list[str], period_col: str, metrics: list[str],
                    ts_col: str | None = None, sort: bool = False) -> DataFrame:
    """Add ``<m>_sum_pd`` and ``<m>_prc_pd = 100 * m / <m>_sum_pd`` for each metric.

    The total is the sum of non-null values of the row's (keys, period) group, 0 when
    there are none; the share is NULL when the value is NULL or the total is 0. Rows
    without a period are dropped. Implemented as a window partitioned by (keys, period):
    one shuffle, and each partition group is one period of one series, so its size is
    bounded by the period length however skewed the series are.
    """
    if not metrics:
        raise ValueError("metrics must name at least one column")
    w = Window.partitionBy(*keys, period_col)
    out = df.where(F.col(period_col).isNotNull())
    for m in metrics:
        out = out.withColumn(f"{m}_sum_pd", F.coalesce(F.sum(F.col(m)).over(w), F.lit(0)))
        out = out.withColumn(
            f"{m}_prc_pd",
            F.when(F.col(f"{m}_sum_pd") != 0,
                   safe_divide(F.lit(100.0) * F.col(m), F.col(f"{m}_sum_pd"))),
        )
    if sort:
        out = out.orderBy(*keys, ts_col or period_col)
    return out


def period_totals(df: DataFrame, keys: list[str], period_col: str, metrics: list[str],
                  count_col: str | None = "n_hours") -> DataFrame:
    """One row per (keys, period): ``<m>_sum_pd`` (0 when all NULL) and the row count."""
    if not metrics:
        raise ValueError("metrics must name at least one column")
    aggs = [F.coalesce(F.sum(F.col(m)), F.lit(0)).alias(f"{m}_sum_pd") for m in metrics]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.where(F.col(period_col).isNotNull()).groupBy(*keys, period_col).agg(*aggs)


def share_audit(shares: DataFrame, keys: list[str], period_col: str, metric: str) -> DataFrame:
    """Per key: the smallest and largest per-period share sum, rounded to a whole number.

    ``ok`` is true when both are 100. A period whose values are all NULL or zero sums
    to 0 and makes ``ok`` false.
    """
    per_period = shares.groupBy(*keys, period_col).agg(
        round_half_even(F.coalesce(F.sum(F.col(f"{metric}_prc_pd")), F.lit(0.0)), 0).alias("_s")
    )
    return per_period.groupBy(*keys).agg(
        F.min("_s").alias("min_sum"), F.max("_s").alias("max_sum")
    ).withColumn("ok", (F.col("min_sum") == 100) & (F.col("max_sum") == 100))


def hourly_event_counts(events: DataFrame, keys: list[str], ts_col: str = "ts", id_col: str = "event_id") -> DataFrame:
    """Distinct events per (keys, clock hour) with calendar parts: the hourly table that shares start from.

    An event delivered again in the same hour counts once. Rows without a time or a key are left
    out, and hours without events have no row. Copies collapse before anything is shuffled by hour,
    and a hot key is spread by its event ids.
    """
    rows = events.where(F.col(ts_col).isNotNull()).dropna(subset=keys)
    hour = F.date_trunc("HOUR", F.col(ts_col)).cast("timestamp_ntz")
    once = rows.select(*keys, hour.alias("ts"), F.col(id_col).alias("_id")).distinct()
    return with_calendar_parts(once.groupBy(*keys, "ts").agg(F.count("_id").alias("n")), "ts", period_end="period_end")
