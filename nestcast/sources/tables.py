"""Readers for the project tables, each with a declared schema.

A declared schema keeps a job from inferring types from whatever file it meets first,
and lets Spark prune columns and push filters into the Parquet scan. Each loader
applies the cleaning that every downstream job relies on: NaN becomes NULL, and
redelivered copies of a row are kept once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestcast.functions.numeric import nan_to_null

SERIES_CATALOG = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("series_code", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("period_kind", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RAW_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

HOURLY_COUNTS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("dow", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("n", T.LongType()),
])

PERIOD_FORECASTS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("ds", T.DateType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
    T.StructField("issued_at", T.TimestampNTZType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("role", T.StringType()),
    T.StructField("y_true", T.DoubleType()),
    T.StructField("y_pred", T.DoubleType()),
])

DATE_STRINGS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("date_str", T.StringType()),
    T.StructField("source", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "events": EVENTS,
    "series_catalog": SERIES_CATALOG,
    "raw_readings": RAW_READINGS,
    "hourly_counts": HOURLY_COUNTS,
    "period_forecasts": PERIOD_FORECASTS,
    "daily_forecasts": PERIOD_FORECASTS,
    "prediction_log": PREDICTION_LOG,
    "date_strings": DATE_STRINGS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root`` (a ``<name>.parquet`` file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts, one row per (series_id, ts); repeated deliveries of a row count once.

    The de-duplication is an aggregate with a map-side partial step, so copies collapse
    inside each input task before anything is shuffled: even a group of copies holding
    a large share of the table never lands in one task.
    """
    return read_table(spark, root, "hourly_counts").dropDuplicates(["series_id", "ts"])


def period_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly forecasts, one row per (series_id, ds); repeated rows count once."""
    return read_table(spark, root, "period_forecasts").dropDuplicates(["series_id", "ds"])


def daily_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Daily forecasts, one row per (series_id, ds); repeated rows count once."""
    return read_table(spark, root, "daily_forecasts").dropDuplicates(["series_id", "ds"])


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Sensor readings, one row per reading_id, with NaN values turned into NULL."""
    return clean_readings(read_table(spark, root, "raw_readings"))


def clean_readings(df: DataFrame) -> DataFrame:
    """Keep each reading_id once and turn a NaN value into NULL; nothing else changes."""
    return df.dropDuplicates(["reading_id"]).withColumn("value", nan_to_null("value"))


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    """Hourly actual and predicted values of several models, NaN turned into NULL."""
    return (
        read_table(spark, root, "prediction_log")
        .withColumn("y_true", nan_to_null("y_true"))
        .withColumn("y_pred", nan_to_null("y_pred"))
    )


def date_strings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "date_strings")


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_catalog")
