"""Scoring: accuracy metric records per key from (actual, predicted) pairs.

``regression_metrics`` folds every metric in one aggregate per key and joins the MASE
scale, computed from the naive one-step differences of the training actuals over time
blocks, so a key with a very long history is still split across tasks. Medians are exact
inside the aggregate by default (``medians="group"``, for groups known to be bounded);
``medians="selection"`` finds them exactly for groups of any size without holding a
group in one task, and ``medians="sketch"`` (or ``exact_medians=False``) uses
bounded-memory quantile sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestcast.functions.metrics import (
    METRIC_COLUMNS,
    TOTAL_COLUMNS,
    PairAggregates,
    finish_metrics,
    valid_pair,
)
from nestcast.functions.numeric import col, nan_to_null, round_half_even, safe_divide
from nestcast.operators.quantiles import exact_medians as selected_medians


def valid_pairs(df: DataFrame, y: str, p: str) -> DataFrame:
    """Rows whose actual and prediction are both present (NaN counts as missing)."""
    return df.where(valid_pair(y, p))


def score_pairs(df: DataFrame, keys: list[str], y: str, p: str, valid: Column | None = None,
                total_sum: bool = False, empty_sums: str = "zero", decimals: int | None = 4,
                exact_medians: bool = True, extra_aggs: list[Column] | None = None,
                medians: str | None = None) -> DataFrame:
    """One metric record per group of ``keys`` present in ``df``.

    Columns: keys, ``num_pts``, ``cd``, ``ev``, ``rmse``, ``mean_ae``, ``med_ae``,
    ``mean_ape``, ``med_ape``, ``weighted_ape``, ``n_zero_true`` and, with ``total_sum``,
    ``y_true_sum``, ``y_pred_sum``, ``prc_err_sum``. Only rows where ``valid`` holds and
    both values are present are scored; other rows only make their group appear.
    """
    pa = PairAggregates(y, p, valid, exact_medians=exact_medians, medians=medians)
    aggs = pa.raw() + list(extra_aggs or [])
    out = _with_selected_medians(df.groupBy(*keys).agg(*aggs), df, keys, pa)
    return finish_metrics(out, decimals=decimals, total_sum=total_sum, empty_sums=empty_sums)


def _with_selected_medians(out: DataFrame, df: DataFrame, keys: list[str], pa: PairAggregates) -> DataFrame:
    """Join the separately selected exact medians when ``pa`` leaves them out of ``raw``."""
    if pa.medians != "selection":
        return out
    if pa.valid_filter is not None:  # unscored rows hold no median, and the scan can skip them
        df = df.where(pa.valid_filter)
    med = selected_medians(df.select(*keys, *pa.median_inputs()), keys, ["_med_ae", "_med_ape"])
    return out.join(med, keys, "left")


def naive_step_scale(df: DataFrame, keys: list[str], y: str, order_col: str, train: Column,
                     block_days: int = 7) -> DataFrame:
    """Per key: ``_sum_d``, the sum of |y_t - y_(t-1)| over consecutive training rows in
    time order (steps touching a missing actual are skipped), and ``_n_train``, the
    number of training rows, missing actuals included.

    Rows are cut into time blocks of ``block_days``: steps inside a block come from a
    window partitioned by (key, block), steps across block boundaries from a per-block
    summary (first and last actual) with a window over the blocks of a key. No task
    ever holds more than one block of one key, however long a key's history is.
    """
    blk = F.floor(F.timestamp_diff("DAY", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(order_col))
                  / F.lit(block_days)).cast("long")
    t = df.where(F.coalesce(train, F.lit(False))).select(
        *keys, F.col(order_col).alias("_t"), nan_to_null(y).alias("_y"), blk.alias("_blk"))
    within = Window.partitionBy(*keys, "_blk").orderBy("_t")
    steps = t.withColumn("_d", F.abs(F.col("_y") - F.lag("_y").over(within)))
    per_block = steps.groupBy(*keys, "_blk").agg(
        F.sum("_d").alias("_sd"), F.count(F.lit(1)).alias("_n"),
        F.min_by("_y", "_t").alias("_first"), F.max_by("_y", "_t").alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_blk")
    per_block = per_block.withColumn("_bd", F.abs(F.col("_first") - F.lag("_last").over(across)))
    return per_block.groupBy(*keys).agg(
        (F.coalesce(F.sum("_sd"), F.lit(0.0)) + F.coalesce(F.sum("_bd"), F.lit(0.0))).alias("_sum_d"),
        F.sum("_n").alias("_n_train"),
        F.count(F.coalesce(F.col("_sd"), F.col("_bd"))).alias("_has_step"),
    )


def finish_mase(df: DataFrame, mae_col: str, decimals: int) -> DataFrame:
    """``mase = mae / (sum of naive steps / (training rows - 1))``; NULL when undefined."""
    scale = F.when((F.col("_n_train") >= 2) & (F.col("_has_step") > 0),
                   safe_divide(F.col("_sum_d"), F.col("_n_train") - 1))
    mase = F.when((scale > 0) & (F.col("num_pts") > 0), round_half_even(F.col(mae_col) / scale, decimals))
    return df.withColumn("mase", mase)


def regression_metrics(df: DataFrame, keys: list[str], y: str = "y_true", p: str = "y_pred",
                       test: Column | None = None, train: Column | None = None,
                       order_col: str = "ts", decimals: int = 4, mase_decimals: int | None = None,
                       total_sum: bool = False, exact_medians: bool = True,
                       medians: str | None = None) -> DataFrame:
    """Full metric record per key; ``mase`` is computed when ``train`` marks training rows.

    ``test`` selects the scored rows (all rows when omitted). Groups are all key values
    present in ``df``, scored or not. The metric aggregate and the MASE scale are two
    per-key results joined on the key; both reduce their input map-side first.
    """
    mase_decimals = decimals if mase_decimals is None else mase_decimals
    pa = PairAggregates(y, p, test, exact_medians=exact_medians, medians=medians)
    out = _with_selected_medians(df.groupBy(*keys).agg(*pa.raw()), df, keys, pa)
    if train is not None:
        out = out.join(naive_step_scale(df, keys, y, order_col, train), keys, "left")
        out = out.withColumn("_mae_raw", F.col("_mean_ae"))
        out = finish_mase(out, "_mae_raw", mase_decimals)
    else:
        out = out.withColumn("mase", F.lit(None).cast("double"))
    out = finish_metrics(out, decimals=decimals, total_sum=total_sum)
    cols = list(keys) + METRIC_COLUMNS + ["mase"] + (TOTAL_COLUMNS if total_sum else [])
    return out.select(*cols)


def metric_mase(df: DataFrame, keys: list[str], y: str = "y_true", p: str = "y_pred",
                test: Column | None = None, train: Column | None = None, order_col: str = "ts",
                decimals: int = 5) -> DataFrame:
    """MASE alone, rounded to 5 decimals by default."""
    full = regression_metrics(df, keys, y, p, test=test, train=train, order_col=order_col,
                              mase_decimals=decimals)
    return full.select(*keys, "mase")


def rank_models(metrics: DataFrame, keys: list[str], model_col: str = "model",
                by: str = "rmse") -> DataFrame:
    """Rank models within each key by ascending ``by``; NULL last, ties by model name."""
    w = Window.partitionBy(*keys).orderBy(F.col(by).asc_nulls_last(), F.col(model_col).asc())
    return metrics.withColumn("model_rank", F.row_number().over(w).cast("int"))
