"""Backtests beyond a single holdout: every week from its past alone, and weekly against daily forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcast.functions.numeric import nan_to_null
from nestcast.operators.forecast import Columns, attach_period_forecast, attach_profile, none_when_empty, predict, with_shares
from nestcast.operators.profiles import fit_profile
from nestcast.operators.scoring import score_pairs
from nestcast.operators.shares import share_of_period
from nestcast.operators.split import period_split

SCORES = ["num_pts", "rmse", "mean_ae", "weighted_ape", "prc_err_sum"]


def growing_targets(rows: DataFrame, keys: list[str], c: Columns = Columns()) -> DataFrame:
    """``rows`` with ``target``: the median share of their (weekday, hour) over all earlier periods.

    A cell of a series has one share a period, so the growing window holds as many values as there
    are periods, and one pass gives what refitting a profile for every period would.
    """
    day = F.datediff(F.col(c.period), F.lit("1970-01-01").cast("date"))
    past = Window.partitionBy(*keys, c.dow, c.hour).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("target", F.percentile(F.col(f"{c.count}_prc_pd"), F.lit(0.5)).over(past))


def rolling_origin(hourly: DataFrame, forecast: DataFrame, keys: list[str], c: Columns = Columns()) -> DataFrame:
    """One row per series and period, scored with a profile of the periods before it only.

    ``train_pds`` counts those. The first period, and any without pairs, has ``num_pts`` 0 and
    null scores. Later periods never change an earlier row.
    """
    rows = growing_targets(with_shares(hourly, keys, c), keys, c)
    rows = predict(attach_period_forecast(rows, forecast, keys, c, keep_actual=False), c)
    scored = none_when_empty(score_pairs(rows, [*keys, c.period], c.count, f"{c.count}_pred", total_sum=True))
    earlier = F.row_number().over(Window.partitionBy(*keys).orderBy(c.period)) - 1
    return scored.withColumn("train_pds", earlier.cast("long")).select(*keys, c.period, "train_pds", *SCORES)


def compare_grains(hourly: DataFrame, weekly: DataFrame, daily: DataFrame, keys: list[str], num_test_pds: int = 1,
                   c: Columns = Columns()) -> DataFrame:
    """Hourly predictions from weekly and from daily forecasts, scored on the same held-out hours.

    Two rows per series, ``grain`` 'week' and 'day'. Both profiles learn from the training weeks.
    ``is_best`` marks the lower rounded rmse, 'week' on a tie and neither without pairs.
    """
    split = period_split(hourly, keys, c.period, num_test_pds, True)
    rows = with_shares(hourly, keys, c).join(split, [*keys, c.period])

    def predicted(rows: DataFrame, share: str, forecast: DataFrame, period: str, name: str) -> DataFrame:
        profile = fit_profile(rows.where("is_train"), keys, share, c.dow, c.hour)
        out = attach_period_forecast(attach_profile(rows, profile, keys, c), forecast, keys, c._replace(period=period), keep_actual=False)
        return predict(out, c).withColumnRenamed(f"{c.count}_pred", name).drop("target", "pd_events_pred")

    rows = predicted(rows, f"{c.count}_prc_pd", weekly, c.period, "week")
    shares = share_of_period(rows.drop(f"{c.count}_sum_pd", f"{c.count}_prc_pd"), keys, c.date, [c.count])
    test = predicted(shares, f"{c.count}_prc_pd", daily, c.date, "day").where("is_test")

    both = nan_to_null("week").isNotNull() & nan_to_null("day").isNotNull()
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.col(g).alias("pred")) for g in ("week", "day")])).alias("_g")
    pairs = test.select(*keys, F.when(both, F.col(c.count)).alias(c.count), grains).select(*keys, c.count, "_g.grain", "_g.pred")
    scored = none_when_empty(score_pairs(pairs, [*keys, "grain"], c.count, "pred", total_sum=True))
    order = Window.partitionBy(*keys).orderBy(F.col("rmse").asc_nulls_last(), F.col("grain").desc())
    best = (F.row_number().over(order) == 1) & (F.col("num_pts") > 0)
    return scored.withColumn("is_best", best).select(*keys, "grain", *SCORES, "is_best")
