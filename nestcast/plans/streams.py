"""Streaming jobs over the project tables: each table file is read as a stream source.

Each job drains what is available (``availableNow``), then returns the table it
maintains. Outputs and checkpoints live under the session's shared checkpoint folder,
so running a job again resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nestcast.session import job_folder
from nestcast.sources.tables import table_path
from nestcast.streaming import jobs


def _source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Stream source folder and file filter for table ``name`` (a file or a folder).

    A stream reads a folder; a table stored as a single file is read through its parent
    folder with a filter on the file name.
    """
    path = table_path(root, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path)):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def _run(spark, root, job, table, starter, cols) -> DataFrame:
    base = job_folder(spark, job, root)
    folder, glob = _source(spark, root, table)
    starter(spark, folder, f"{base}/table", f"{base}/checkpoint", glob, once=True)
    return spark.read.parquet(f"{base}/table").select(*cols)


def readings_dedup(spark: SparkSession, root: str) -> DataFrame:
    cols = ["reading_id", "series_id", "ts", "value", "quality", "ingested_at", "note"]
    return _run(spark, root, "stream_readings_dedup", "raw_readings", jobs.stream_readings_dedup, cols)


def hourly_means(spark: SparkSession, root: str) -> DataFrame:
    cols = ["series_id", "ts", "value_mean", "n_readings"]
    return _run(spark, root, "stream_hourly_means_by_date", "raw_readings", jobs.stream_hourly_reading_means, cols)


def period_shares(spark: SparkSession, root: str) -> DataFrame:
    cols = ["series_id", "ts", "period_end", "n", "n_sum_pd", "n_prc_pd"]
    return _run(spark, root, "stream_period_shares", "hourly_counts", jobs.stream_period_shares, cols)


def prediction_metrics(spark: SparkSession, root: str) -> DataFrame:
    cols = ["series_id", "model", "num_pts", "cd", "ev", "rmse", "mean_ae", "med_ae", "mean_ape", "med_ape",
            "weighted_ape"]
    return _run(spark, root, "stream_prediction_metric_buckets", "prediction_log", jobs.stream_prediction_metrics, cols)
