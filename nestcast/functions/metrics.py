"""Accuracy metrics as aggregate column expressions.

All metrics of one scoring run are built as plain aggregate ``Column`` objects so that
they evaluate in a single ``groupBy(keys).agg(...)`` pass with map-side partial
aggregation, whatever the number of series.

Rows take part only when ``valid`` is true: the actual and the prediction are both
present (NaN counts as missing) and any caller filter holds. Invalid rows still keep
their group alive, so every group seen in the input gets a row, with ``num_pts`` 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestcast.functions.numeric import ceil_sum, col, round_half_even, safe_divide

# Columns of the full metric record, in output order.
METRIC_COLUMNS = [
    "num_pts", "cd", "ev", "rmse", "mean_ae", "med_ae", "mean_ape", "med_ape", "weighted_ape",
]
TOTAL_COLUMNS = ["y_true_sum", "y_pred_sum", "prc_err_sum"]


def valid_pair(y: str | Column, p: str | Column) -> Column:
    """Both sides present; NaN is treated as missing."""
    y, p = col(y), col(p)
    return y.isNotNull() & p.isNotNull() & ~F.isnan(y) & ~F.isnan(p)


class PairAggregates:
    """Aggregate expressions over the valid (actual, predicted) pairs of a group.

    ``medians`` chooses how ``med_ae`` and ``med_ape`` are found:

    - ``"group"``: exact, inside the aggregate; the task finishing a group holds its
      distinct error values, so use it where groups are bounded (a fixed test window).
    - ``"selection"``: exact, computed apart by ``operators.quantiles.exact_medians``
      and joined on the keys, for groups of any size; ``raw`` then leaves them out.
    - ``"sketch"``: ``percentile_approx`` with rank error at most ``1 / approx_accuracy``
      of the group size (``exact_medians=False`` is the same).
    """

    MEDIANS = ("group", "selection", "sketch")

    def __init__(self, y: str | Column, p: str | Column, valid: Column | None = None,
                 exact_medians: bool = True, approx_accuracy: int = 1000, medians: str | None = None):
        ok = valid_pair(y, p)
        if valid is not None:
            ok = ok & valid
        self.ok = F.coalesce(ok, F.lit(False))
        self.valid_filter = valid
        self.y = F.when(self.ok, col(y).cast("double"))
        self.p = F.when(self.ok, col(p).cast("double"))
        self.e = self.y - self.p
        self.ae = F.abs(self.e)
        nonzero = self.ok & (col(y) != 0)
        self.ape = F.when(nonzero, F.lit(100.0) * self.ae / self.y)
        self.ae_nonzero = F.when(nonzero, self.ae)
        self.medians = medians or ("group" if exact_medians else "sketch")
        if self.medians not in self.MEDIANS:
            raise ValueError(f"medians must be one of {self.MEDIANS}, got {self.medians!r}")
        self.accuracy = approx_accuracy

    def _median(self, c: Column) -> Column:
        if self.medians == "group":
            return F.percentile(c, F.lit(0.5))
        return F.percentile_approx(c, F.lit(0.5), F.lit(self.accuracy))

    def median_inputs(self) -> list[Column]:
        """The per-row values whose medians are ``_med_ae`` and ``_med_ape``."""
        return [self.ae.alias("_med_ae"), self.ape.alias("_med_ape")]

    def raw(self) -> list[Column]:
        """Unrounded partial results, named with a leading underscore."""
        return [
            F.count(F.when(self.ok, F.lit(1))).alias("num_pts"),
            F.sum(self.e * self.e).alias("_sse"),
            F.var_pop(self.y).alias("_var_y"),
            F.var_pop(self.e).alias("_var_e"),
            F.avg(self.e * self.e).alias("_mse"),
            F.avg(self.ae).alias("_mean_ae"),
            *([] if self.medians == "selection" else [self._median(self.ae).alias("_med_ae")]),
            F.avg(self.ape).alias("_mean_ape"),
            *([] if self.medians == "selection" else [self._median(self.ape).alias("_med_ape")]),
            F.sum(self.ae_nonzero).alias("_sum_ae_nz"),
            F.sum(self.y).alias("_sum_y"),
            F.count(F.when(self.ok & (self.y == 0), F.lit(1))).alias("n_zero_true"),
            ceil_sum(self.y).alias("_y_true_sum"),
            ceil_sum(self.p).alias("_y_pred_sum"),
        ]


def finish_metrics(df, decimals: int | None = 4, total_sum: bool = False, empty_sums: str = "zero"):
    """Turn the partial columns of ``PairAggregates.raw`` into the rounded metric record.

    ``cd`` is 1 - SSE/SST (null below two pairs), ``ev`` is 1 - Var(e)/Var(y); for a
    constant actual either is 1.0 when its numerator is 0 and 0.0 otherwise.
    ``empty_sums`` decides the totals of a group without pairs: ``"zero"`` or ``"null"``.
    ``decimals=None`` leaves the metrics unrounded.
    """
    n = F.col("num_pts")
    var_y = F.col("_var_y")
    sse = F.col("_sse")
    var_e = F.col("_var_e")

    def r(c):
        return c if decimals is None else round_half_even(c, decimals)

    cd = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(var_y == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - safe_divide(sse, n * var_y))
    )
    ev = (
        F.when(n < 1, F.lit(None).cast("double"))
        .when(var_y == 0, F.when(var_e == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - safe_divide(var_e, var_y))
    )
    out = (
        df.withColumn("cd", r(cd))
        .withColumn("ev", r(ev))
        .withColumn("rmse", r(F.sqrt(F.col("_mse"))))
        .withColumn("mean_ae", r(F.col("_mean_ae")))
        .withColumn("med_ae", r(F.col("_med_ae")))
        .withColumn("mean_ape", r(F.col("_mean_ape")))
        .withColumn("med_ape", r(F.col("_med_ape")))
        .withColumn("weighted_ape", r(safe_divide(F.col("_sum_ae_nz"), F.col("_sum_y"))))
    )
    if total_sum:
        ts, ps = F.col("_y_true_sum"), F.col("_y_pred_sum")
        if empty_sums == "null":
            ts = F.when(n > 0, ts)
            ps = F.when(n > 0, ps)
        out = (
            out.withColumn("y_true_sum", ts)
            .withColumn("y_pred_sum", ps)
            .withColumn(
                "prc_err_sum",
                round_half_even(
                    safe_divide(F.lit(100.0) * (F.col("y_pred_sum") - F.col("y_true_sum")),
                                F.col("y_true_sum")),
                    2,
                ),
            )
        )
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def harmonic_mean3(a: str | Column, b: str | Column, c: str | Column) -> Column:
    """3 / (1/a + 1/b + 1/c): 0 when any input is 0, NULL when any is negative or NULL."""
    a, b, c = col(a), col(b), col(c)
    any_null = a.isNull() | b.isNull() | c.isNull()
    any_neg = (a < 0) | (b < 0) | (c < 0)
    any_zero = (a == 0) | (b == 0) | (c == 0)
    return (
        F.when(any_null | any_neg, F.lit(None).cast("double"))
        .when(any_zero, F.lit(0.0))
        .otherwise(F.lit(3.0) / (F.lit(1.0) / a + F.lit(1.0) / b + F.lit(1.0) / c))
    )
