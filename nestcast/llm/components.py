"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.llm.texts import stored


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for every node of links (a, b).

    Each round takes the smallest label among neighbours and then that label's own label, so
    long chains shorten by half; it ends when no label changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(spark, both.where("a <> b").distinct(), "links")
    labels = stored(spark, edges.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        above = labels.select(F.col("node").alias("above"), F.col("component").alias("top"))
        moved = stored(spark, step.join(above, step.new == above.above, "left").select(
            "node", "old", F.least("new", F.coalesce("top", "new")).alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
