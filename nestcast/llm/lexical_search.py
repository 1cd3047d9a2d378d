"""Ranked lexical search turned around: the queries are indexed and the documents stream past.

The index lists, for every term of the query items, the items that hold it. It travels to every
task, which runs its documents' term counts through it and keeps each item's best documents in
a bounded heap. The heaps of all tasks are then merged. Documents are never shuffled, and what
is shuffled depends on the number of items and tasks only. Items beyond ``PART`` bytes of text
are searched in several passes, so the index that a task holds is bounded however many there are.

Scores are those of BM25 in whole numbers, so they don't depend on the order of summation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestcast.llm.texts import table

BEST = 10
PART = 16 << 20  # bytes of item text whose index one pass over the documents carries
LENGTH_WEIGHT = 90  # percent of a document's relative length that counts (b of BM25)
SATURATION = 8  # tenths; how soon further occurrences stop to matter (k1 of BM25)

TOKENS = 1 << 18  # terms, and twice as many scores, that a task handles at a time
SPREAD = 64  # parts in which the heaps of one item are merged first

#: Bytes of a term stay, A to Z lower-cased; others become blanks. Digits, letters and every
#: character beyond ASCII belong to terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order; none where it is null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class ItemIndex(NamedTuple):
    """Items by term: those of term t are ``items[starts[t]:starts[t + 1]]``, as places in ``ids``."""

    ids: list
    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray


def item_index(rows: list) -> ItemIndex:
    """The index of (id, text) rows; rows that share an id make one item."""
    sets: dict = {}
    for key, text in rows:
        sets.setdefault(key, set()).update(terms_of(text))
    terms = {t: i for i, t in enumerate(sorted(set().union(*sets.values())))}
    pairs = np.array([(terms[t], i) for i, own in enumerate(sets.values()) for t in own], np.int64).reshape(-1, 2)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    return ItemIndex(list(sets), terms, np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1)), pairs[:, 1])


class Portion(NamedTuple):
    """Some documents: ids, numbers of terms, and how often (tf) each holds which indexed term."""

    ids: pd.Series
    sizes: list[int]
    doc: np.ndarray
    term: np.ndarray
    tf: np.ndarray


def portions(batches: Iterator[pd.DataFrame], index: ItemIndex) -> Iterator[Portion]:
    """The documents (id, text) in portions that bound a task's memory."""
    rows = max(1, 2 * TOKENS // max(1, len(index.ids)))
    for batch in batches:
        texts, start, total = [], 0, 0
        for i, text in enumerate(batch["text"], 1):
            texts.append(terms_of(text))
            total += len(texts[-1])
            if total >= TOKENS or i - start >= rows or i == len(batch):
                sizes = [len(t) for t in texts]
                term = np.fromiter(map(index.terms.get, chain.from_iterable(texts), repeat(-1)), np.int64, total)
                doc = np.repeat(np.arange(len(texts)), sizes)[term >= 0]
                width = max(1, len(index.terms))
                pairs, tf = np.unique(doc * width + term[term >= 0], return_counts=True)
                yield Portion(batch["id"].iloc[start:i], sizes, pairs // width, pairs % width, tf)
                texts, start, total = [], i, 0


class Statistics(NamedTuple):
    documents: int  # those with a term
    length: int  # terms of all documents
    holding: np.ndarray  # documents that hold each indexed term


def statistics(docs: DataFrame, index: ItemIndex) -> Statistics:
    """Counts over all of ``docs`` (id, text); a task sends one row per indexed term it met."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding = np.zeros(len(shared.value.terms) + 2, np.int64)
        for p in portions(batches, shared.value):
            holding[:-2] += np.bincount(p.term, minlength=len(holding) - 2)
            holding[-2:] += len(p.sizes) - p.sizes.count(0), sum(p.sizes)
        met = np.flatnonzero(holding)
        yield pd.DataFrame({"term": met, "n": holding[met]})

    rows = docs.mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    holding = np.zeros(len(index.terms) + 2, np.int64)
    for term, n in rows:
        holding[term] = n
    return Statistics(int(holding[-2]), int(holding[-1]), holding[:-2])


def scores(p: Portion, index: ItemIndex, weights: np.ndarray, stats: Statistics) -> np.ndarray:
    """The score of every document of a portion for every item."""
    norm = np.array([100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n * stats.documents // stats.length for n in p.sizes], np.int64)
    gain = weights[p.term] * (10**9 * p.tf // (1000 * p.tf + SATURATION * norm[p.doc]))
    count = index.starts[p.term + 1] - index.starts[p.term]
    ends = np.cumsum(count)
    out = np.zeros(len(p.sizes) * len(index.ids), np.int64)
    cuts = np.searchsorted(ends, np.arange(2 * TOKENS, ends[-1] if len(ends) else 0, 2 * TOKENS))
    for part in np.split(np.arange(len(count)), cuts):
        n = count[part]
        pair = np.repeat(part, n)
        place = np.arange(len(pair)) + np.repeat(index.starts[p.term[part]] - np.cumsum(n) + n, n)
        cell = p.doc[pair] * len(index.ids) + index.items[place]
        # Sums of doubles are exact here, as each half of a gain is short.
        for half, shift in ((gain & 0x3FFFFFF, 0), (gain >> 26, 26)):
            out += np.bincount(cell, half[pair], len(out)).astype(np.int64) << shift
    return out.reshape(len(p.sizes), len(index.ids))


def _merged(heap: pd.DataFrame, new: pd.DataFrame, best: int) -> pd.DataFrame:
    both = pd.concat([heap, new]) if len(heap) else new
    both = both.sort_values(["item", "score", "id"], ascending=[True, False, True])
    return both[both.groupby("item").cumcount() < best]


def _searched(docs: DataFrame, index: ItemIndex, stats: Statistics, best: int, kind: str) -> DataFrame:
    """The best documents of each item within each task: item, id and score."""
    weights = np.array([math.floor(1000 * math.log((2 * stats.documents + 2) / (2 * int(n) + 1))) for n in stats.holding], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights, stats))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, weights, stats = shared.value
        heap, least = pd.DataFrame(), np.ones(len(index.ids), np.int64)
        for p in portions(batches, index):
            found = scores(p, index, weights, stats)
            if len(found) >= best:
                least = np.maximum(least, np.partition(found, -best, axis=0)[-best])
            doc, item = np.nonzero(found >= least)
            heap = _merged(heap, pd.DataFrame({"item": item, "id": p.ids.to_numpy()[doc], "score": found[doc, item]}), best)
            full = heap.groupby("item")["score"].agg(["size", "min"]).query("size >= @best", local_dict={"best": best})
            least[full.index] = np.maximum(least[full.index], full["min"])
        if len(heap):
            yield heap.assign(item=[index.ids[i] for i in heap["item"]])

    return docs.mapInPandas(search, f"item {kind}, id {docs.schema['id'].dataType.simpleString()}, score long")


def _passes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over parts of ``items`` (id, text) of about ``PART`` bytes each."""
    size = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    parts = -(-size // PART)
    for k in range(parts):
        index = item_index(items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == k).collect())
        if index.terms:
            yield index


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each item's ``best`` highest-scoring documents: item id, rank (from 1), document id and score.

    Equal scores rank by document id, a null one last. Documents that share no term with an item
    don't rank, so items without terms, and items among documents without any, have no rows. Rows
    of ``items`` with the same id are one item; equal rows of ``docs`` each rank. Other columns
    are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_column).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    kind = items.schema["id"].dataType.simpleString()
    found = []
    for index in _passes(items):
        stats = statistics(docs, index)
        if stats.documents:
            found.append(_searched(docs, index, stats, best, kind))
    heaps = (reduce(DataFrame.unionByName, found) if found else
             docs.sparkSession.createDataFrame([], f"item {kind}, id {docs.schema['id'].dataType.simpleString()}, score long"))
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    for keys in (["item", F.pmod(F.xxhash64("id"), F.lit(SPREAD))], ["item"]):
        heaps = heaps.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return heaps.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
