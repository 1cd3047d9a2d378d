"""Prepares a document table for training: filter, de-duplicate, decontaminate, redact, encode.

``run(spark, folder)`` reads ``documents.parquet`` (and ``benchmark.parquet``) in ``folder``.
Every stage takes all that the one before it kept; its result is written as Parquet and read
again, so a lost executor costs a stage's task, not the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestcast.llm import contamination, near_duplicates, personal_data, quality, sentence_pieces
from nestcast.llm.encoding import tokenizer_file
from nestcast.llm.texts import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule, and those without text."""
    return quality.passing(docs)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.one_of_each(spark, docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, as it is or slightly changed."""
    return contamination.without_items(docs, table(spark, folder, "benchmark"))


def personal_data_redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal identifiers in the text by their kind."""
    return personal_data.redacted(spark, docs)


def sentence_piece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text and whether they decode to it."""
    return sentence_pieces.encoded_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_groups),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data_redaction),
    ("token ids", sentence_piece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
