"""Passages of benchmark items inside documents, exact or slightly changed.

Windows as long as an item get a 64-bit SimHash of their word shingles. Fingerprints within
``RADIUS`` bits agree on at least one of ``RADIUS + 1`` blocks of bits, so looking items up by
block misses none of them. Candidates are then compared by their shingles, with repeats
weighing as often as they occur. Windows without any shingle of an item are never tried:
their similarity is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.llm.texts import shingle_hashes, table, word_hashes, words_of

SHINGLE = 5  # words
SIMILARITY = 0.8
RADIUS = 20  # bits; at similarity 0.8 fingerprints differ in about 10 of 64
ITEMS = 20_000  # items that one pass over the documents carries to every task
WINDOWS = 20_000  # windows fingerprinted at once

CUTS = np.linspace(0, 64, RADIUS + 2).astype(int)
BITS = np.arange(64, dtype=np.uint64)


class Match(NamedTuple):
    item: int
    start: int  # first word of the passage
    similarity: float


def fingerprints(shingles: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` shingles, by start."""
    signs = ((shingles[:, None] >> BITS) & np.uint64(1)).astype(np.int32) * 2 - 1
    total = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])
    return ((total[size:] - total[:-size]) > 0) @ (np.uint64(1) << BITS)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two runs of shingles; a repeated one weighs as often."""
    values, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(which[:len(a)], minlength=len(values)), np.bincount(which[len(a):], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Items by length, with their fingerprints sorted by each block of bits."""

    def __init__(self, texts: tuple[str, ...]):
        self.items = [shingle_hashes(word_hashes(words_of(t.lower())), SHINGLE) for t in texts]
        self.words = [len(words_of(t)) for t in texts]
        self.sizes: dict[tuple[int, int], np.ndarray] = {}
        for i, item in enumerate(self.items):
            if len(item):
                self.sizes.setdefault((min(SHINGLE, self.words[i]), len(item)), []).append(i)
        owners = [(s, k) for k, members in self.sizes.items() for i in members for s in self.items[i]]
        self.shingles = {width: np.unique(np.array([s for s, k in owners if k[0] == width], np.uint64)) for width in {k[0] for k in self.sizes}}
        self.by_size = {k: np.unique(np.concatenate([self.items[i] for i in m])) for k, m in self.sizes.items()}
        self.tables = {}
        for k, members in self.sizes.items():
            prints = np.concatenate([fingerprints(self.items[i], k[1]) for i in members])
            blocks = [self._block(prints, b) for b in range(RADIUS + 1)]
            orders = [np.argsort(b, kind="stable") for b in blocks]
            self.tables[k] = prints, np.array(members), [b[o] for b, o in zip(blocks, orders, strict=True)], orders

    @staticmethod
    def _block(prints: np.ndarray, b: int) -> np.ndarray:
        return (prints >> np.uint64(CUTS[b])) & np.uint64((1 << int(CUTS[b + 1] - CUTS[b])) - 1)

    def near(self, key: tuple[int, int], windows: np.ndarray) -> list[tuple[int, int]]:
        """(window, item) pairs whose fingerprints lie within the radius."""
        prints, members, blocks, orders = self.tables[key]
        found = set()
        for b in range(RADIUS + 1):
            value = self._block(windows, b)
            low, high = np.searchsorted(blocks[b], value, "left"), np.searchsorted(blocks[b], value, "right")
            count = high - low
            w = np.repeat(np.arange(len(windows)), count)
            at = np.arange(len(w)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            i = orders[b][at]
            close = np.bitwise_count(windows[w] ^ prints[i]) <= RADIUS
            found.update(zip(w[close].tolist(), members[i[close]].tolist(), strict=True))
        return sorted(found)

    def matches(self, text: str | None) -> list[Match]:
        """The best passage for each item that the text holds."""
        hashes = word_hashes(words_of((text or "").lower()))
        best: dict[int, Match] = {}
        for width, known in self.shingles.items():
            if len(hashes) < width:
                continue
            shingles = shingle_hashes(hashes, width)
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            hits = np.flatnonzero(known[at] == shingles)
            if not len(hits):
                continue
            for key, own in self.by_size.items():
                size = key[1]
                if key[0] != width or len(shingles) < size:
                    continue
                mine = hits[np.isin(shingles[hits], own)]
                # Starts of windows that hold one of the items' shingles.
                marks = np.zeros(len(shingles) + 1, np.int32)
                np.add.at(marks, np.maximum(mine - size + 1, 0), 1)
                np.add.at(marks, mine + 1, -1)
                starts = np.flatnonzero(np.cumsum(marks)[:len(shingles) - size + 1] > 0)
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                    for first in range(0, len(run), WINDOWS):
                        part = run[first:first + WINDOWS]
                        piece = shingles[part[0]:part[-1] + size]
                        for w, i in self.near(key, fingerprints(piece, size)):
                            s = similarity(piece[w:w + size], self.items[i])
                            if s >= SIMILARITY and (i not in best or s > best[i].similarity):
                                best[i] = Match(i, int(part[0]) + w, s)
        return list(best.values())


@lru_cache(maxsize=2)
def item_index(texts: tuple[str, ...]) -> ItemIndex:
    return ItemIndex(texts)


def _passes(items: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list, tuple[str, ...]]]:
    """Ids and texts of the items in parts of about ``ITEMS``, however many there are."""
    items = items.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = -(-items.count() // ITEMS)
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k).orderBy("id", "text").collect()
        if rows:
            yield [r.id for r in rows], tuple(r.text for r in rows)


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item found in it: both ids, first word, words and similarity.

    Letters match in either case. Items and documents without words match nothing;
    items shorter than a shingle must occur as they are. Equal rows each count.
    """
    kinds = docs.schema[id_column].dataType.simpleString(), items.schema[item_column].dataType.simpleString()
    schema = f"doc {kinds[0]}, item {kinds[1]}, start_word int, n_words int, similarity double"
    rows, out = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")), None

    def search(ids: list, texts: tuple[str, ...]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = item_index(texts)
            for batch in batches:
                found = [(doc, ids[m.item], m.start, index.words[m.item], m.similarity)
                         for doc, text in zip(batch["doc"], batch["text"], strict=True) for m in index.matches(text)]
                yield pd.DataFrame(found, columns=["doc", "item", "start_word", "n_words", "similarity"])
        return run

    for ids, texts in _passes(items, item_column, item_text):
        part = rows.mapInPandas(search(ids, texts), schema)
        out = part if out is None else out.unionByName(part)
    out = docs.sparkSession.createDataFrame([], schema) if out is None else out
    return out.withColumnsRenamed({"doc": id_column, "item": item_column})


def without_items(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """The documents that hold no passage of any item."""
    def free_of(texts: tuple[str, ...]):
        @F.pandas_udf("boolean")
        def clean(column: pd.Series) -> pd.Series:
            index = item_index(texts)
            return pd.Series([not index.matches(t) for t in column], dtype=bool)
        return clean(F.col(text_column))

    for _, texts in _passes(items, item_column, item_text):
        docs = docs.where(free_of(texts))
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find which documents hold which benchmark items."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
