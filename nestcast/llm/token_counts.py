"""Token counts of texts under a byte-pair vocabulary, merged in numpy for many words at once.

Texts fall into words, and each distinct word is counted once per worker process. New words
are held together as one ragged array of symbols; each step merges, in every word at once,
the pair that the vocabulary ranks lowest there, until no pair is left to merge.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestcast.llm.encoding import LIMIT, tokenizer_file
from nestcast.llm.texts import table

NONE = np.iinfo(np.int64).max
TOGETHER = 50_000  # words merged at once, which bounds the arrays


class WordCounter:
    """Counts the tokens of words under a BPE tokenizer that drops white space between them."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        self.tokenizer = Tokenizer.from_str(model.decode())
        bpe = spec["model"]
        if bpe["type"] != "BPE" or bpe["continuing_subword_prefix"] or bpe["ignore_merges"]:
            raise ValueError("a plain BPE vocabulary is needed")
        vocab, suffix = bpe["vocab"], bpe["end_of_word_suffix"] or ""
        self.size = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in bpe["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        letters = {ord(x): i for x, i in vocab.items() if len(x) == 1}
        self.inner = np.zeros(max(letters) + 1, np.int64)
        self.inner[list(letters)] = list(letters.values())
        self.final = self.inner.copy()
        for c in letters:
            self.final[c] = vocab.get(chr(c) + suffix, self.inner[c])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[bytes, int] = {}

    def merged(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """How many symbols survive in each word; ``word`` numbers the word of each symbol from 0."""
        total = np.zeros(word[-1] + 1 if len(word) else 0, np.int64)
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.ranks[at], NONE)
            rank = np.append(rank, NONE)
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(heads, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), sizes)
            done = lowest == NONE
            total += np.bincount(word[done], minlength=len(total))
            hit = (rank == lowest) & ~done
            # In a run such as "aaa" pairs overlap; from its left, every other one merges.
            i = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), i, 0))
            hit &= (i - run) % 2 == 0
            symbols = np.where(hit, self.made[np.where(hit, rank, 0)], symbols)
            keep = ~done & ~np.append(False, hit[:-1])
            symbols, word = symbols[keep], word[keep]
        return total

    def _joined(self, words: list[str]) -> np.ndarray:
        """Token counts of normalised words that hold no white space."""
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str("\n".join(words))
        if not pieces:
            return np.zeros(len(words), np.int64)
        starts = np.cumsum([len(w) + 1 for w in words])
        owner = np.searchsorted(starts, [span[0] for _, span in pieces], "right")
        sizes = np.array([len(p) for p, _ in pieces])
        codes = np.frombuffer("".join([p for p, _ in pieces]).encode("utf-32-le"), np.uint32)
        symbols, ends = self.inner[codes], np.cumsum(sizes) - 1
        symbols[ends] = self.final[codes[ends]]
        counts = self.merged(symbols, np.repeat(np.arange(len(pieces)), sizes))
        return np.bincount(owner, weights=counts, minlength=len(words)).astype(np.int64)

    def plain(self, words: list[str]) -> np.ndarray:
        """Token counts of words without special strings.

        Normalising turns white space beyond ASCII into plain spaces, so such a word may
        fall into several, or none.
        """
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        odd = {i: normal(w).split(" ") for i, w in enumerate(words) if w.split() != [w]}
        rest = [w for i, w in enumerate(words) if i not in odd]
        out = np.zeros(len(words), np.int64)
        if rest:  # a line end keeps words apart while they are normalised together
            out[[i for i in range(len(words)) if i not in odd]] = self._joined(normal("\n".join(rest)).split(" ") if self.tokenizer.normalizer else rest)
        for i, parts in odd.items():
            out[i] = self._joined(parts).sum()
        return out

    def learn(self, words: set[bytes]) -> None:
        """Count new words and remember them."""
        if len(self.known) > LIMIT:
            self.known.clear()
        texts = [w.decode("utf-8", "surrogatepass") for w in words]
        counts = [n for i in range(0, len(texts), TOGETHER) for n in self.plain(texts[i:i + TOGETHER]).tolist()]
        ready = dict(zip(words, counts, strict=True))
        for word, text in zip(words, texts, strict=True):
            if special := self.special.findall(text):
                rest = [x for x in self.special.split(text) if x]
                ready[word] = len(special) + (int(self.plain(rest).sum()) if rest else 0)
        self.known.update(ready)


@lru_cache(maxsize=2)
def word_counter(model: bytes) -> WordCounter:
    return WordCounter(model)


def counted_tokens(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, n_bytes (UTF-8) and n_tokens, without added tokens; both 0 for a null text.

    Special strings inside a text count as one token each.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = word_counter(model)
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"]]
            split = [t.split() for t in texts]
            new = set().union(*split).difference(counter.known)
            if len(counter.known) + len(new) > LIMIT:
                counter.known.clear()
                new = set().union(*split)
            counter.learn(new)
            known = counter.known.__getitem__
            yield pd.DataFrame({"id": batch["id"], "n_bytes": [len(t) for t in texts],
                                "n_tokens": [sum(map(known, words)) for words in split]})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those beyond a context of 2,048 tokens."""
    out = counted_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return out.withColumn("over_limit", F.col("n_tokens") > 2048)
