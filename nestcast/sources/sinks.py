"""Table writers: replace a partitioned Parquet table, or upsert rows into one by key.

Without a transactional table format, an upsert is expressed with the DataFrame API:
the touched partitions are read, rows whose key arrives again are replaced, the
result is checkpointed to cut it loose from the files it was read from, and only
those partitions are overwritten (dynamic partition overwrite). Rerunning with the
same input rewrites the same rows, so the table does not change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without this every task writes one file per partition value it holds (tasks x
    weeks files). The ``rebalance`` hint shuffles rows by the partition columns, and
    adaptive execution splits a value holding too much data into advisory-size pieces
    and merges small ones, so a busy week still spreads over many tasks and the number
    of files follows the data size.

    Spark ignores the hint without adaptive execution, as in the batches of a stream with
    state. Rows are then cut into ranges, which splits a busy week too. That reads ``df``
    twice; pass a stored one.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", *partition_by)
    return df.repartitionByRange(*partition_by, F.xxhash64(*df.columns))


def write_replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole table at ``path``, replacing any earlier version."""
    if partition_by:
        df = rebalanced(df, partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def upsert(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
           partition_by: list[str]) -> None:
    """Insert or replace rows of ``df`` in the Parquet table at ``path`` by ``keys``.

    ``partition_by`` columns must be functions of ``keys`` (a row never moves between
    partitions), so only partitions present in ``df`` can change and only those are
    read and rewritten. ``df`` is read several times; pass a stored one.
    """
    if not table_exists(spark, path):
        write_replace(df, path, partition_by)
        return
    existing = spark.read.schema(df.schema).parquet(path)
    # At most one row per partition of the table; as literals they prune its scan.
    touched = df.select(*partition_by).distinct().collect()
    for c in partition_by:
        values = {row[c] for row in touched}
        inside = F.col(c).isin([v for v in values if v is not None])
        existing = existing.where(inside | F.col(c).isNull() if None in values else inside)
    if len(partition_by) > 1:
        existing = existing.join(df.select(*partition_by).distinct(), partition_by, "left_semi")
    kept = existing.join(df.select(*keys), keys, "left_anti")
    merged = kept.unionByName(df).checkpoint(eager=True)
    (
        rebalanced(merged, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def bucket_of(c: str, buckets: int):
    """Stable bucket number of an id column, for partitioning wide tables by series."""
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")
