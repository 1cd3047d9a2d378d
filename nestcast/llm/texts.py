"""Shared text handling: what a word is, cheap word hashes, table access, scratch folders.

A word is a run of characters other than the six ASCII white-space characters. In bytes
that is exactly ``bytes.split()``, and ``bytes.lower()`` changes A to Z only, so operators
that run Python inside tasks work on UTF-8 bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
FEW_KEYS = 3_000_000  # 64-bit keys that a join may broadcast, some 50 bytes each
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(c: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone."""
    return F.translate(c, UPPER, LOWER)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content. Equal rows share it, so their answers agree."""
    return F.xxhash64(*[F.col(c) for c in columns])


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/nestcast-llm/{job}-{uuid.uuid4().hex}"


def stored(spark: SparkSession, df: DataFrame, job: str, lean: bool = False) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files that outlive any executor, read only the columns
    they need, and don't repeat the Python work that made the rows. ``lean`` is for
    rows with much binary data: they are packed tighter, in pages of few rows, and Spark
    drops the shuffle files of the write at its end instead of some time later.
    """
    path = scratch_folder(spark, job)
    if lean:
        before = spark.conf.get(CLEANUP, None)
        spark.conf.set(CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").option("parquet.page.size.row.check.min", 1).parquet(path)
        finally:
            spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column``, a long, is among ``keys``, which has that column too and is stored.

    Up to ``FEW_KEYS`` of them go to every executor, so that rows without a match never
    move. More than that meet the rows in a shuffle.
    """
    few = keys.limit(FEW_KEYS + 1).count() <= FEW_KEYS
    return rows.join(F.broadcast(keys) if few else keys, column, "left_semi")


class Remembered(dict):
    """Values of a function, computed once for each distinct key.

    Words repeat so often that a look-up replaces nearly all calls. The memory is bounded:
    ``trim`` empties it beyond ``limit`` entries.
    """

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= 64:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


_hashes = Remembered(xxhash.xxh3_64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, as an array."""
    _hashes.trim()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def forget_words() -> None:
    """Free what ``word_hashes`` remembers, before steps that need the memory for something else."""
    _hashes.clear()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, by start; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mixed(total)


def bucketed(bucket_of: np.ndarray, buckets: int, **columns: np.ndarray) -> pd.DataFrame:
    """Columns cut into one row per bucket, each value an array's bytes."""
    order = np.argsort(bucket_of, kind="stable")
    cuts = np.searchsorted(bucket_of[order], np.arange(buckets + 1))
    columns = {c: x[order] for c, x in columns.items()}
    return pd.DataFrame([{"bucket": b, **{c: x[i:j].tobytes() for c, x in columns.items()}}
                         for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if j > i])


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text; none where it is null."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()
