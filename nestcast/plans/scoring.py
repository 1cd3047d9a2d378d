"""Scoring jobs over the prediction log: per-series, per-model accuracy on test hours.

All metrics come from ``regression_metrics``: one hash partitioning on (series_id,
model) serves both the MASE window over training rows and the metric aggregate.
Nothing bounds how many pairs one (series_id, model) holds, so exact medians are
selected across tasks (``medians="selection"``) rather than finished in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.operators.scoring import (
    metric_mase,
    rank_models,
    regression_metrics,
    score_pairs,
    valid_pairs,
)
from nestcast.sources import tables

KEYS = ["series_id", "model"]


def _role(name: str):
    return F.col("role") == F.lit(name)


def log(spark: SparkSession, root: str) -> DataFrame:
    return tables.prediction_log(spark, root)


def scorable_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Prediction-log rows with both the actual and the prediction present."""
    return valid_pairs(log(spark, root), "y_true", "y_pred").select(
        "pair_id", "series_id", "model", "ts", "role", "y_true", "y_pred")


def test_metrics(spark: SparkSession, root: str, total_sum: bool = False) -> DataFrame:
    """Metric record per (series_id, model) over the test rows, without MASE."""
    return score_pairs(log(spark, root), KEYS, "y_true", "y_pred", valid=_role("test"), total_sum=total_sum,
                       medians="selection")


def full_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Full record with MASE scaled by the naive one-step error of the training actuals."""
    return regression_metrics(log(spark, root), KEYS, "y_true", "y_pred", test=_role("test"), train=_role("train"),
                              order_col="ts", decimals=4, medians="selection")


def explained_variance(spark, root):
    return test_metrics(spark, root).select(*KEYS, "ev")


def r2(spark, root):
    return test_metrics(spark, root).select(*KEYS, "cd")


def rmse(spark, root):
    return test_metrics(spark, root).select(*KEYS, "rmse")


def mean_ae(spark, root):
    return test_metrics(spark, root).select(*KEYS, "mean_ae")


def median_ae(spark, root):
    return test_metrics(spark, root).select(*KEYS, "med_ae")


def mean_ape(spark, root):
    return test_metrics(spark, root).select(*KEYS, "mean_ape", "n_zero_true")


def median_ape(spark, root):
    """Median percentage error per group that has at least one scorable test pair."""
    m = test_metrics(spark, root).where(F.col("num_pts") > 0)
    return m.select(*KEYS, "med_ape")


def wape(spark, root):
    return test_metrics(spark, root).select(*KEYS, "weighted_ape")


def mase(spark, root):
    return metric_mase(log(spark, root), KEYS, "y_true", "y_pred", test=_role("test"), train=_role("train"), decimals=5)


def total_error(spark, root):
    return test_metrics(spark, root, total_sum=True).select(*KEYS, "y_true_sum", "y_pred_sum", "prc_err_sum")


def approx_medians(spark, root):
    """Median absolute and percentage errors from bounded-memory quantile sketches."""
    m = score_pairs(log(spark, root), KEYS, "y_true", "y_pred", valid=_role("test"), decimals=None,
                    exact_medians=False)
    return m.select(*KEYS, "num_pts", "med_ae", "med_ape")


def leaderboard(spark, root):
    """Models of each series ranked by test RMSE (NULL last, ties by model name)."""
    m = test_metrics(spark, root).select(*KEYS, "num_pts", "rmse")
    return rank_models(m, ["series_id"], "model", "rmse")
