"""Structured Streaming jobs: readings de-duplication, hourly means, weekly shares, metrics.

Each job reads a folder of Parquet files as a stream (new files are new data), keeps
its progress and operator state in a checkpoint folder on shared storage, and writes
with an exactly-once or idempotent sink, so a stopped or failed job restarted from
its checkpoint neither loses nor repeats rows.

State: de-duplication by id keeps every id seen (copies may arrive at any delay). Hourly
means and metrics are recomputed from stored readings and pairs instead. For large state, run the session with
``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider, which
keeps state on local disk and checkpoints it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nestcast.functions.metrics import METRIC_COLUMNS
from nestcast.functions.numeric import nan_to_null
from nestcast.operators import resample as rs
from nestcast.operators.scoring import score_pairs
from nestcast.operators.shares import share_of_period
from nestcast.session import cut_lineage
from nestcast.sources.sinks import bucket_of, rebalanced, table_exists, upsert
from nestcast.sources.tables import HOURLY_COUNTS, PREDICTION_LOG, RAW_READINGS


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``folder`` as a stream; ``file_glob`` picks some of them by name."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def dedup_readings(stream: DataFrame) -> DataFrame:
    """Each reading_id once, with NaN values as NULL."""
    return stream.dropDuplicates(["reading_id"]).withColumn("value", nan_to_null("value"))


def stream_readings_dedup(spark: SparkSession, folder: str, out: str, checkpoint: str,
                          file_glob: str | None = None, once: bool = True) -> StreamingQuery:
    """Append each reading once to the Parquet table ``out`` (file sink, exactly once)."""
    s = dedup_readings(read_stream(spark, folder, RAW_READINGS, file_glob))
    writer = s.writeStream.format("parquet").option("path", out).outputMode("append")
    return _run(writer, checkpoint, once)


def hourly_reading_means(readings: DataFrame) -> DataFrame:
    """Mean and reading count per (series_id, hour), late readings included."""
    f = rs.parse_freq("1h")
    d = dedup_readings(readings)
    return d.groupBy("series_id", rs.bin_index(F.col("ts"), f).alias("_bin")).agg(
        F.avg("value").alias("value_mean"), F.count(F.lit(1)).alias("n_readings")
    ).select("series_id", rs.bin_label(F.col("_bin"), f).alias("ts"), "value_mean", "n_readings")


def stream_hourly_reading_means(spark: SparkSession, folder: str, out: str, checkpoint: str,
                                file_glob: str | None = None, once: bool = True,
                                readings: str | None = None) -> StreamingQuery:
    """Upsert hourly means by (series_id, ts) as readings arrive.

    No watermark: a reading may arrive any time later and still updates its hour. Each
    batch's readings go to the table ``readings`` (default: ``out`` + ``_readings``) in a
    folder named by the batch id, so a replayed batch overwrites its own files, and below it
    by date. The days that a batch touches are then averaged again from their stored readings,
    each reading_id once, so no state grows with the readings seen.
    """
    readings = readings or out.rstrip("/") + "_readings"
    s = read_stream(spark, folder, RAW_READINGS, file_glob).select("reading_id", "series_id", "ts", "value", F.to_date("ts").alias("reading_date"))

    def apply(batch: DataFrame, epoch: int) -> None:
        fresh_path = f"{readings}/batch={epoch}"
        rebalanced(batch, ["reading_date"]).write.mode("overwrite").partitionBy("reading_date").parquet(fresh_path)
        stored = spark.read.schema(batch.schema).parquet(fresh_path)
        if epoch:
            # At most one value per partition of the table; as literals they prune its scan.
            dates = [r[0] for r in stored.select("reading_date").distinct().collect()]
            stored = spark.read.schema(batch.schema).parquet(readings).where(F.col("reading_date").isin(dates))
        rows = hourly_reading_means(stored).withColumn("reading_date", F.to_date("ts"))
        upsert(spark, cut_lineage(spark, rows), out, ["series_id", "ts"], ["reading_date"])

    return _run(s.writeStream.outputMode("append").foreachBatch(apply), checkpoint, once)


def stream_period_shares(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         file_glob: str | None = None, once: bool = True) -> StreamingQuery:
    """Maintain the normalised hourly table: late hours revise their whole week.

    New distinct (series_id, ts) rows of a micro-batch are merged with the stored rows of
    the weeks they touch; those weeks' totals and shares are recomputed and upserted.
    Only touched weeks are read and rewritten (the table is partitioned by week).
    """
    s = read_stream(spark, folder, HOURLY_COUNTS, file_glob).dropDuplicates(["series_id", "ts"])
    cols = ["series_id", "ts", "period_end", "n"]

    def apply(batch: DataFrame, _epoch: int) -> None:
        rows = batch.select(*cols)
        if table_exists(spark, out):
            # Read several times below; stored, the stream's state is gone through once.
            new = cut_lineage(spark, rows)
            weeks = new.select("series_id", "period_end").distinct()
            # At most one value per partition of the table; as literals they prune its scan.
            ends = [r[0] for r in weeks.select("period_end").distinct().collect()]
            stored = spark.read.parquet(out).select(*cols).where(F.col("period_end").isin(ends))
            stored = stored.join(weeks, ["series_id", "period_end"], "left_semi")
            stored = stored.join(new.select("series_id", "ts"), ["series_id", "ts"], "left_anti")
            rows = stored.unionByName(new)
        shares = share_of_period(rows, ["series_id"], "period_end", ["n"])
        shares = cut_lineage(spark, shares.select(*cols, "n_sum_pd", "n_prc_pd"))
        upsert(spark, shares, out, ["series_id", "ts"], ["period_end"])

    return _run(s.writeStream.outputMode("append").foreachBatch(apply), checkpoint, once)


METRIC_BUCKETS = 16  # partitions of the metrics table, by a hash of series_id


def stream_prediction_metrics(spark: SparkSession, folder: str, out: str, checkpoint: str,
                              file_glob: str | None = None, once: bool = True,
                              pairs: str | None = None) -> StreamingQuery:
    """Keep the table ``out`` equal to the test metrics of every prediction pair seen.

    The stream keeps each pair_id once (its state is the ids seen). Each batch's new
    pairs go to the table ``pairs`` (default: ``out`` + ``_pairs``) in a folder named by
    the batch id, so a replayed batch overwrites its own files, and below it by a bucket of
    series_id, so that only the buckets a batch touches are read. Then only the
    (series_id, model) groups the batch touched are scored again from their stored pairs
    and upserted into ``out`` (partitioned by a bucket of series_id), so a batch costs
    the history of the groups it touches, not of all groups. Exact medians need every
    value of a group, so they are selected across tasks from the stored pairs instead of
    being buffered per group in one state-store task.
    """
    pairs = pairs or out.rstrip("/") + "_pairs"
    s = read_stream(spark, folder, PREDICTION_LOG, file_glob).dropDuplicates(["pair_id"])
    keys = ["series_id", "model"]

    def apply(batch: DataFrame, epoch: int) -> None:
        fresh_path = f"{pairs}/batch={epoch}"
        fresh = batch.select("pair_id", *keys, "ts", "role", "y_true", "y_pred", bucket_of("series_id", METRIC_BUCKETS).alias("series_bucket"))
        fresh.write.mode("overwrite").partitionBy("series_bucket").parquet(fresh_path)
        touched = spark.read.parquet(fresh_path).select("series_bucket", *keys).distinct()
        buckets = [r[0] for r in touched.select("series_bucket").distinct().collect()]
        stored = spark.read.parquet(pairs).where(F.col("series_bucket").isin(buckets))
        stored = stored.join(touched.select(*keys), keys, "left_semi")
        m = score_pairs(stored, keys, "y_true", "y_pred", valid=F.col("role") == F.lit("test"),
                        medians="selection")
        rows = m.select(*keys, *METRIC_COLUMNS).withColumn("series_bucket", bucket_of("series_id", METRIC_BUCKETS))
        upsert(spark, cut_lineage(spark, rows), out, keys, ["series_bucket"])

    return _run(s.writeStream.outputMode("append").foreachBatch(apply), checkpoint, once)
