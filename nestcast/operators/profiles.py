"""Seasonal share profiles: one value per (weekday, hour) cell of each series.

A profile cell holds one share per observed week, so the exact percentile buffers at
most a few hundred values per cell however large a series is. The aggregate runs with
map-side partial aggregation before the shuffle on (keys, dow, hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun", "Hol"]
ESTIMATORS = ("percentile", "mean", "count")


def _check_percentile(p: float) -> None:
    if not 0 <= p <= 100:
        raise ValueError(f"percentile must lie in 0..100, got {p}")


def profile_stats(df: DataFrame, keys: list[str], value_col: str, dow_col: str = "dow",
                  hour_col: str = "hour", percentile: float = 50) -> DataFrame:
    """Per (keys, dow, hour): ``cnt`` non-null values, ``mean``, ``min``, ``median``, ``pctl``.

    Percentiles are exact and linear between ranks (position p/100 * (cnt-1)).
    """
    _check_percentile(percentile)
    v = F.col(value_col)
    q = F.percentile(v, F.array(F.lit(0.5), F.lit(percentile / 100.0)))
    return (
        df.groupBy(*keys, dow_col, hour_col)
        .agg(F.count(v).alias("cnt"), F.avg(v).alias("mean"), F.min(v).alias("min"), q.alias("_q"))
        .withColumn("median", F.col("_q")[0])
        .withColumn("pctl", F.col("_q")[1])
        .drop("_q")
    )


def target_expr(value_col: str, estimator: str = "percentile", percentile: float | list[float] = 50,
                approx: bool = False, approx_accuracy: int = 10000) -> Column:
    """Aggregate giving a cell's target share.

    ``percentile`` may be a list, giving an array of targets in one aggregate (used by
    the percentile sweep, so that all candidates cost one pass). ``approx=True`` uses
    ``percentile_approx`` with rank error at most 1/approx_accuracy of the cell count.
    """
    v = F.col(value_col)
    if estimator == "percentile":
        ps = percentile if isinstance(percentile, (list, tuple)) else [percentile]
        for p in ps:
            _check_percentile(p)
        fr = [F.lit(p / 100.0) for p in ps]
        arg = F.array(*fr) if isinstance(percentile, (list, tuple)) else fr[0]
        if approx:
            return F.percentile_approx(v, arg, F.lit(approx_accuracy))
        return F.percentile(v, arg)
    if estimator == "mean":
        return F.avg(v)
    if estimator == "count":
        return F.count(v).cast("double")
    raise ValueError(f"estimator must be one of {ESTIMATORS}, got {estimator!r}")


def fit_profile(df: DataFrame, keys: list[str], value_col: str, dow_col: str = "dow",
                hour_col: str = "hour", estimator: str = "percentile",
                percentile: float | list[float] = 50, approx: bool = False,
                with_count: bool = False) -> DataFrame:
    """Per (keys, dow, hour): ``target``, the cell's typical share, and optionally ``cnt``."""
    aggs = [target_expr(value_col, estimator, percentile, approx).alias("target")]
    if with_count:
        aggs.append(F.count(F.col(value_col)).alias("cnt"))
    return df.groupBy(*keys, dow_col, hour_col).agg(*aggs)


def profile_support(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: smallest and largest ``cnt`` over its cells, and the number of cells."""
    return stats.groupBy(*keys).agg(
        F.min("cnt").alias("min_cnt"), F.max("cnt").alias("max_cnt"), F.count(F.lit(1)).alias("cells")
    )


def profile_curves(stats: DataFrame, keys: list[str], dow_col: str = "dow", hour_col: str = "hour",
                   min_points: int = 2, value_col: str = "median") -> DataFrame:
    """Plottable daily curves: cells with ``cnt >= min_points``, labelled Mon..Sun (Hol for 8)."""
    labels = F.array(*[F.lit(x) for x in DAY_LABELS])
    return stats.where(F.col("cnt") >= min_points).select(
        *keys,
        F.element_at(labels, F.col(dow_col)).alias("day"),
        F.col(hour_col).alias("hour"),
        F.col(value_col).alias("share"),
    )
