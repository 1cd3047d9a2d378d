"""Exact medians of groups of any size, without holding a group in one task.

An exact median needs the value at the middle rank, which a plain aggregate can only
find by buffering every distinct value of the group in the task that finishes it. Here
the selection is done by digits of an order-preserving 64-bit key of each value
(``order_key``), 16 bits at a time:

1. ``(keys, metric, key) -> count, value``: one aggregate over the rows, with map-side
   partial aggregation, so copies of one value collapse before the shuffle and a hot
   group is spread over tasks by its distinct values.
2. Coarser histograms by the leading 16, 32 and 48 bits are aggregates of that table.
3. For each group the two middle ranks are located level by level: a window over the
   at most 65,536 buckets of the level that share the chosen prefix gives the bucket
   holding the rank and the rank left inside it.

Every step works on per-group tables of at most 65,536 rows per selected prefix, so
the largest unit of work does not grow with the group, and the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestcast.functions.numeric import from_order_key, nan_to_null, order_key

DIGIT_BITS = 16
LEVELS = 64 // DIGIT_BITS


def exact_medians(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One row per group of ``keys`` having a non-null value in any of ``cols``, with
    one column per name in ``cols``: the median of its non-null values (the middle one,
    or the mean of the two middle ones), NULL when the group has none."""
    parts = [F.struct(F.lit(i).alias("_m"), nan_to_null(F.col(c)).cast("double").alias("_v"))
             for i, c in enumerate(cols)]
    values = (
        df.select(*keys, F.explode(F.array(*parts)).alias("_e"))
        .select(*keys, F.col("_e._m").alias("_m"), F.col("_e._v").alias("_v"))
        .where(F.col("_v").isNotNull())
    )
    group = [*keys, "_m"]
    # Only (group, key, count): every step below reads these same columns, so Spark
    # computes this aggregate once and reuses its shuffle; values are decoded from keys.
    # The key is declared non-null (NULL values are already gone), so the optimizer infers
    # no null checks from the joins below and pushes none into this aggregate's input.
    key = F.coalesce(order_key("_v"), F.lit(0).cast("long"))
    finest = values.groupBy(*group, key.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))

    counts = finest.groupBy(*group).agg(F.sum("_c").alias("_n"))
    # 0-based ranks of the two middle values; equal when the count is odd.
    targets = counts.select(*group, F.explode(F.array(
        F.struct(F.lit(0).alias("_r"), F.expr("(_n - 1) div 2").alias("_k")),
        F.struct(F.lit(1).alias("_r"), F.expr("_n div 2").alias("_k")),
    )).alias("_t")).select(*group, "_t._r", "_t._k")

    for level in range(1, LEVELS + 1):
        shift = 64 - DIGIT_BITS * level
        if shift:
            hist = finest.groupBy(*group, F.shiftright("_b", shift).alias("_b")).agg(F.sum("_c").alias("_c"))
        else:
            hist = finest
        if level == 1:
            cand = hist.join(targets, group, "inner")
        else:
            hist = hist.withColumn("_parent", F.shiftright("_b", DIGIT_BITS))
            cand = hist.join(targets, [*group, "_parent"], "inner")
        w = Window.partitionBy(*group, "_r").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        cand = cand.withColumn("_cum", F.sum("_c").over(w))
        chosen = cand.where((F.col("_cum") - F.col("_c") <= F.col("_k")) & (F.col("_k") < F.col("_cum")))
        targets = chosen.select(*group, "_r", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
                                F.col("_b").alias("_parent"))

    # After the last level the chosen bucket is a whole key, that is, one value.
    med = targets.groupBy(*group).agg((F.sum(from_order_key("_parent")) / F.lit(2.0)).alias("_med"))
    return med.groupBy(*keys).agg(*[F.max(F.when(F.col("_m") == i, F.col("_med"))).alias(c)
                                    for i, c in enumerate(cols)])
