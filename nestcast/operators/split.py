"""Backtest splits by period: which weeks train the profile and which are scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_split(df: DataFrame, keys: list[str], period_col: str, num_test_pds: int | list[int] = 1,
                 overlap: bool = True) -> DataFrame:
    """One row per (keys, period[, num_test_pds]) with ``split_period``, ``is_train``, ``is_test``.

    With ``overlap=True`` (the classic behaviour) ``split_period`` is the earliest of the
    last N+1 distinct periods, or the first period when there are fewer; training is
    ``period <= split_period`` and test ``period >= split_period``, so the split period is
    in both and N+1 periods are scored. ``overlap=False`` gives a clean holdout: test is
    the last N periods only and ``split_period`` the last training period (NULL when
    nothing is left to train on). N = 0 trains on everything and tests nothing.

    ``num_test_pds`` may be a list: the result then has a ``num_test_pds`` column and
    one row per period and horizon, for several backtests in one plan.

    The work is on the distinct (keys, period) pairs, a table of series x periods, so
    the windows here never see the hourly rows.
    """
    many = isinstance(num_test_pds, (list, tuple))
    horizons = list(num_test_pds) if many else [num_test_pds]
    for n in horizons:
        if n < 0:
            raise ValueError("num_test_pds must be 0 or more")
    periods = df.select(*keys, period_col).where(F.col(period_col).isNotNull()).distinct()
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(period_col).desc()))
    periods = periods.withColumn("_rn", rn)
    hz = F.array(*[F.lit(n) for n in horizons])
    periods = periods.withColumn("num_test_pds", F.explode(hz))
    per_key = Window.partitionBy(*keys, "num_test_pds")
    n = F.col("num_test_pds")
    p = F.col(period_col)
    if overlap:
        split = F.min(F.when(F.col("_rn") <= n + 1, p)).over(per_key)
        out = periods.withColumn("split_period", split)
        out = out.withColumn("is_train", p <= F.col("split_period"))
        out = out.withColumn("is_test", (n > 0) & (p >= F.col("split_period")))
    else:
        split = F.max(F.when(F.col("_rn") > n, p)).over(per_key)
        out = periods.withColumn("split_period", split)
        out = out.withColumn("is_train", F.coalesce(p <= F.col("split_period"), F.lit(False)))
        out = out.withColumn("is_test", F.col("_rn") <= n)
    out = out.drop("_rn")
    if not many:
        out = out.drop("num_test_pds")
    return out


def split_summary(df: DataFrame, keys: list[str], period_col: str, num_test_pds: int = 1,
                  overlap: bool = True) -> DataFrame:
    """Per key: ``n_rows``, ``split_period``, ``n_periods``, ``n_train_periods``, ``n_test_requested``."""
    split = period_split(df, keys, period_col, num_test_pds, overlap)
    per_period = split.groupBy(*keys).agg(
        F.max("split_period").alias("split_period"),
        F.count(F.lit(1)).alias("n_periods"),
        F.count_if(F.col("is_train")).alias("n_train_periods"),
    )
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.join(per_period, keys, "left").withColumn(
        "n_test_requested", F.lit(num_test_pds).cast("int")
    ).select(*keys, "n_rows", "split_period", "n_periods", "n_train_periods", "n_test_requested")
