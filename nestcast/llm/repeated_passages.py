"""Removal of passages that occur more than once anywhere in a corpus.

A passage counts from ``WINDOW`` words on. Comparing every window of that length would move
more data than the corpus itself holds, so the search has two steps. Each window first names
one short run of its words, the one with the lowest hash. Equal windows name the same run, and
neighbouring windows mostly do too, so few runs need counting. Only windows whose run occurs
twice are then compared themselves.

In both steps every task settles what repeats among its own texts and sends on each value
once; a passage in a third of all documents weighs no more than one entry per batch of texts.
What repeats elsewhere comes back to a batch as a whole, and is dealt to its texts there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.llm.texts import bucketed, mixed, row_key, shingle_hashes, stored, table, word_hashes, words_of

WINDOW = 35
RUN = 8
SHARED = np.uint32(0xFFFFFFFF)  # in place of a text's number: repeats within the batch


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbouring values."""
    span, out = 1, x
    while 2 * span <= size:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    rest = size - span
    return np.minimum(out[:len(out) - rest], out[rest:])


def named_runs(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of words its hash, and for each window the hash of the run it names."""
    hashes = word_hashes(words_of(text))
    if len(hashes) < window:
        return hashes[:0], hashes[:0]
    runs = shingle_hashes(hashes, min(RUN, window))
    return runs, sliding_min(runs, len(runs) - (len(hashes) - window))


def _anchors(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all runs that some window names, ties included."""
    runs, named = named_runs(text, window)
    if not len(named):
        return runs, np.empty(0, np.int64)
    size = len(runs) - len(named) + 1
    edge = np.zeros(size - 1, np.uint64)
    highest = ~sliding_min(~np.concatenate([edge, named, edge]), size)
    at = np.flatnonzero(runs == highest)
    return runs[at], at


def _windows(text: str | None, window: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the windows that name one of the runs at ``anchors``."""
    runs, named = named_runs(text, window)
    at = np.flatnonzero(np.isin(named, runs[anchors]))
    if not len(at):
        return runs[:0], at
    return shingle_hashes(word_hashes(words_of(text)), window)[at], at


def _places(columns: pd.Series) -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(columns), "<u4"))


def own_keys(doc: bytes, keys: np.ndarray) -> tuple[bytes, bytes]:
    """A bucket's text numbers, counted anew over the texts it refers to, and only their keys."""
    doc = np.frombuffer(doc, "<u4")
    texts, number = np.unique(doc, return_inverse=True)
    return np.where(doc == SHARED, SHARED, number).astype("<u4").tobytes(), keys[texts[texts != SHARED]].tobytes()


def _count(group: pd.DataFrame) -> pd.DataFrame:
    """For each batch of texts, the places of a bucket's values that occur twice."""
    read = lambda c, kind: np.concatenate([np.frombuffer(x, kind) for x in group[c]])
    doc = read("doc", "<u4")
    _, value, n = np.unique(read("values", "<u8"), return_inverse=True, return_counts=True)
    shared = np.bincount(value[doc == SHARED], minlength=len(n)) > 0
    hits = (doc != SHARED) & ((n > 1) | shared)[value]
    ends, out = np.cumsum([len(x) // 4 for x in group["doc"]]), []
    for row, hit in zip(group.itertuples(), np.split(hits, ends[:-1]), strict=True):
        if hit.any():
            own = own_keys(np.frombuffer(row.doc, "<u4")[hit].tobytes(), np.frombuffer(row.docs, "<i8"))
            out.append((row.batch, *own, np.frombuffer(row.at, "<u4")[hit].tobytes()))
    return pd.DataFrame(out, columns=["batch", "doc", "docs", "at"])


def _by_text(group: pd.DataFrame) -> pd.DataFrame:
    """The places found in a batch, by text."""
    keys = np.concatenate([np.frombuffer(docs, "<i8")[np.frombuffer(doc, "<u4")] for doc, docs in zip(group["doc"], group["docs"], strict=True)])
    order = np.argsort(keys, kind="stable")
    texts, first = np.unique(keys[order], return_index=True)
    at = np.frombuffer(b"".join(group["at"]), "<u4")[order]
    return pd.DataFrame({"key": texts, "at": [x.tobytes() for x in np.split(at, first[1:])]})


def found_twice(spark: SparkSession, texts: DataFrame, values: Callable[[pd.DataFrame], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Per text key, the places (list of binary) of values that occur more than once in all texts.

    ``values`` gives hashes and places for every row of a batch, which has a column key.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = ["bucket", "batch", "values", "doc", "docs", "at"]

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            found = list(values(batch))
            if not found:
                continue
            value, at = (np.concatenate(x) for x in zip(*found, strict=True))
            doc, keys = np.repeat(np.arange(len(found)), [len(v) for v, _ in found]), batch["key"].to_numpy("<i8")
            distinct, which, n = np.unique(value, return_inverse=True, return_counts=True)
            several = n[which] > 1
            if several.any():
                own = own_keys(doc[several].astype("<u4").tobytes(), keys)
                yield pd.DataFrame([(-1, number, None, *own, at[several].astype("<u4").tobytes())], columns=names)
            shared = distinct[n > 1]
            all_values = np.concatenate([value[~several], shared])
            parts = bucketed((mixed(all_values) % np.uint64(buckets)).astype(np.int64), buckets, values=all_values,
                             doc=np.concatenate([doc[~several].astype("<u4"), np.full(len(shared), SHARED, "<u4")]),
                             at=np.concatenate([at[~several].astype("<u4"), np.zeros(len(shared), "<u4")]))
            if len(parts):
                parts["doc"], parts["docs"] = zip(*[own_keys(x, keys) for x in parts["doc"]], strict=True)
                yield parts.assign(batch=number)[names]

    looked = stored(spark, texts.mapInPandas(look, "bucket int, batch long, values binary, doc binary, docs binary, at binary"), "values")
    hits = "batch long, doc binary, docs binary, at binary"
    apart = looked.where("bucket >= 0").groupBy("bucket").applyInPandas(_count, hits)
    both = looked.where("bucket < 0").select("batch", "doc", "docs", "at").unionByName(apart)
    found = both.groupBy("batch").applyInPandas(_by_text, "key long, at binary")
    return stored(spark, found.groupBy("key").agg(F.collect_list("at").alias("places")), "places")


def without_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """For every row: id, n_words, n_removed and kept, the text left, words joined by one space.

    A word goes if a run of ``window`` words that covers it also begins anywhere else, in the
    same text or another. All copies go, the first included. A null text has no words.
    """
    texts = docs.select(row_key(id_column, text_column).alias("key"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    anchors = found_twice(spark, texts.select("key", "text"), lambda b: (_anchors(t, window) for t in b["text"]))
    chosen = texts.select("key", "text").join(anchors, "key")
    repeats = found_twice(spark, chosen, lambda b: (_windows(t, window, _places(p)) for t, p in zip(b["text"], b["places"], strict=True)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                words, total = words_of(text), 0
                n = len(words)
                if places is not None:
                    edges = np.zeros(n + 1, np.int64)
                    starts = _places(places).astype(np.int64)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    total = int(gone.sum())
                    words = [w for w, x in zip(words, gone.tolist(), strict=True) if not x]
                out.append((n, total, b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept"]).assign(id=batch["id"].to_numpy())

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return texts.join(repeats, "key", "left").select("id", "text", "places").mapInPandas(cut, schema).withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words or more that occur twice, and report what is left of each document."""
    out = without_repeats(spark, table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
