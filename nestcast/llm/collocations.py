"""Phrases whose words occur together far more often than apart, by language.

Phrases are not counted length by length. Each place in a text gives one window, of the longest
length, padded where the piece of text ends; ROLLUP over its columns then adds up all shorter
phrases, as every phrase is the beginning of some windows.

Frequent phrases consist of frequent word pairs and triples, so a window ends where one is rare.
Which are frequent is told to every task by bitmaps of fixed size. Pairs or triples that share a
bit only lengthen some windows, so the counts are exact however many there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestcast.llm.texts import mixed, stored, table, word_hashes

LONGEST = 5  # words of a phrase
LEAST = 100  # occurrences of a phrase
BEST = 2000  # phrases returned for each language

BITS = 1 << 27  # of each bitmap of frequent words, pairs or triples; 16 MB
BLOCK = 1 << 15  # bits in one value of Spark's bitmap functions
TOKENS = 1 << 20  # words that a task handles at a time
ROWS = 20_000  # windows that a task sends on at a time
DISTINCT = 500_000  # different words that a task counts before it sends them on
HELD = 250_000  # different windows that a task counts before it sends them on
SPREAD = 64  # parts of a language that are ranked first

#: Bytes of texts: A to Z lower-cased, what ends a piece as a line feed, and a tab as a blank.
BYTES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def pieces_of(text: str | None) -> list[list[bytes]]:
    """The words of each piece of a text that has any."""
    pieces = (text or "").encode("utf-8", "surrogatepass").translate(BYTES).split(b"\n")
    return [words for piece in pieces if (words := piece.split())]


def _text(word: bytes) -> str:
    return word.decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word and n for all words of ``docs`` (lang, text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}

        def found() -> pd.DataFrame:
            rows = [(lang, _text(w), n) for lang, own in counts.items() for w, n in own.items()]
            counts.clear()
            return pd.DataFrame(rows, columns=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                counts.setdefault(lang, Counter()).update(chain.from_iterable(pieces_of(text)))
                if sum(map(len, counts.values())) > DISTINCT:
                    yield found()
        yield found()

    return docs.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def bitmap(keys: DataFrame) -> np.ndarray:
    """Bits, as booleans by place, that are set where a key (long) of ``keys`` falls."""
    place = F.pmod("key", F.lit(BITS))
    blocks = keys.groupBy(F.floor(place / BLOCK).alias("block")).agg(F.bitmap_construct_agg((place % BLOCK).cast("long")).alias("bits")).collect()
    out = np.zeros((BITS // BLOCK, BLOCK // 8), np.uint8)
    for block, bits in blocks:
        out[block] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def among(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the bits of 64-bit keys are set."""
    place = (keys % np.uint64(BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


class Portion(NamedTuple):
    """Consecutive words of some texts, with 64-bit keys by language, and which end a piece."""

    langs: np.ndarray  # language of every word
    words: list[bytes]
    keys: np.ndarray
    last: np.ndarray


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[Portion]:
    for batch in batches:
        words, sizes_of_pieces, langs, total, once = [], [], [], 0, {}
        for i, (lang, text) in enumerate(zip(batch["lang"], batch["text"], strict=True), 1):
            own = pieces_of(text)
            sizes_of_pieces += map(len, own)
            own = list(chain.from_iterable(own))
            words += map(once.setdefault, own, own)  # equal words share their memory
            langs.append((lang, len(own)))
            total += len(own)
            if total >= TOKENS or total and i == len(batch):
                last = np.zeros(total, bool)
                last[np.cumsum(sizes_of_pieces) - 1] = True
                names, sizes = np.array([x for x, _ in langs], object), [n for _, n in langs]
                salt = np.repeat(word_hashes([x.encode() for x in names]), sizes)
                yield Portion(np.repeat(names, sizes), words, mixed(word_hashes(words) + salt), last)
                words, sizes_of_pieces, langs, total, once = [], [], [], 0, {}


def _next(x: np.ndarray, i: int) -> np.ndarray:
    """Every value's ``i``-th follower; nothing where there is none."""
    return np.append(x[i:], np.zeros(min(i, len(x)), x.dtype))


def run_keys(p: Portion, size: int) -> np.ndarray:
    """A key for every word and the ``size`` - 1 next ones; of no meaning where a piece ends before."""
    keys = p.keys
    for i in range(1, size):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + _next(p.keys, i))
    return keys


def run_counts(docs: DataFrame, size: int, shorter: np.ndarray) -> DataFrame:
    """key and n of all runs of ``size`` words within pieces whose first and last ``size`` - 1 words have their bits set in ``shorter``."""
    shared = docs.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in portions(batches):
            known = among(run_keys(p, size - 1), shared.value)
            known &= _next(known, 1)
            for i in range(size - 1):
                known &= _next(~p.last, i)
            key, n = np.unique(run_keys(p, size)[known], return_counts=True)
            yield pd.DataFrame({"key": key.view(np.int64), "n": n})

    return docs.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def windows(docs: DataFrame, pairs: np.ndarray, triples: np.ndarray | None, longest: int, most: int = HELD) -> DataFrame:
    """lang, w1 to w``longest`` and n: the windows that begin with a frequent pair.

    A window ends with its piece or before a pair or triple whose bit isn't set in ``pairs`` or
    ``triples``; nulls pad it. Windows of two words need no triples. A task counts equal windows
    of all its texts together, so that it sends on each one once, or again after ``most`` different ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast((pairs, triples))
    names = [f"w{i}" for i in range(1, longest + 1)]

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list] = {}  # by key: n, language and words

        def found() -> Iterator[pd.DataFrame]:
            rows = iter(held.values())
            while some := list(islice(rows, ROWS)):
                columns = {c: [_text(words[i]) if i < len(words) else None for _, _, words in some] for i, c in enumerate(names)}
                yield pd.DataFrame({"lang": [lang for _, lang, _ in some], **columns, "n": [n for n, _, _ in some]})
            held.clear()

        for p in portions(batches):
            pairs, triples = shared.value
            going = among(run_keys(p, 2), pairs) & ~p.last
            going[-1] = False
            further = going & _next(going, 1)
            if triples is not None:
                further &= among(run_keys(p, 3), triples)
            key, size, run = p.keys.copy(), np.ones(len(p.keys), np.int64), going.copy()
            for i in range(1, longest):
                size += run
                key[run] = mixed(key[run] * np.uint64(0x9E3779B97F4A7C15) + p.keys[np.flatnonzero(run) + i])
                run &= _next(further, i - 1)
            at = np.flatnonzero(going)
            keys, first, counts = np.unique(key[at], return_index=True, return_counts=True)
            first = at[first]
            for k, n, j, m in zip(keys.tolist(), counts.tolist(), first.tolist(), size[first].tolist(), strict=True):
                if k in held:
                    held[k][0] += n
                else:
                    held[k] = [n, p.langs[j], p.words[j:j + m]]
            if len(held) >= most:
                yield from found()
        yield from found()

    return docs.mapInPandas(look, f"lang string, {', '.join(f'{c} string' for c in names)}, n long")


def phrase_counts(found: DataFrame, longest: int) -> DataFrame:
    """lang, words (array of two or more) and n for every beginning of the windows ``found``."""
    names = [f"w{i}" for i in range(1, longest + 1)]
    rolled = found.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("open"))
    # A phrase of i words has the last longest - i columns rolled up, and padding in none of its own.
    whole = [(F.col("open") == (1 << longest - i) - 1) & F.col(f"w{i}").isNotNull() for i in range(2, longest + 1)]
    sizes = F.coalesce(*[F.when(c, i) for i, c in enumerate(whole, 2)])
    return rolled.withColumn("size", sizes).where("size is not null").select("lang", F.slice(F.array(*names), 1, F.col("size")).alias("words"), "n")


def _joined(words: Column | str) -> Column:
    return F.array_join(words, " ")


def _scores(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, words, a) with l, r, n and score of the cut that scores lowest."""
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        _joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("right"))
    side = lambda name, count: parts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang")
    cuts = cuts.withColumns({"top": (F.col("a") * 1000).cast("decimal(19,0)") * exact("n"), "bottom": exact("l") * exact("r")})
    least = F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r", "n")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def _outer(phrases: DataFrame) -> DataFrame:
    """lang, phrase and longer: for phrases within longer ones, the most occurrences of such a one."""
    inner = phrases.where(F.size("words") > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda i: _joined(F.slice("words", i, F.col("size"))))).alias("phrase"))
    return inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(spark: SparkSession, docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST, within: int = 100,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Each language's ``best`` phrases: lang, rank, phrase, a, l, r, n and score.

    Phrases have two to ``longest`` words, lie within a piece of text (marks and line ends cut it)
    and occur ``least`` times or more, which is a. With n words in the language, a phrase cut in
    two parts that occur l and r times scores 1000 * a * n / (l * r), rounded down; the cut that
    scores lowest counts. A phrase inside a longer one goes if that one has at least ``within`` %
    of its occurrences. Ranks are by score, then a, then phrase.

    A null language is "und"; null and empty texts have no words. Equal rows each count.
    """
    docs = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words = stored(spark, word_counts(docs), "words")
    frequent = words.where(F.col("n") >= least)

    @F.pandas_udf("long")
    def key_of(lang: pd.Series, word: pd.Series) -> pd.Series:
        hashes = [word_hashes([x.encode("utf-8", "surrogatepass") for x in c]) for c in (word, lang)]
        return pd.Series(mixed(hashes[0] + hashes[1]).view(np.int64))

    pairs = bitmap(run_counts(docs, 2, bitmap(frequent.select(key_of("lang", "word").alias("key")))).where(F.col("n") >= least))
    triples = bitmap(run_counts(docs, 3, pairs).where(F.col("n") >= least)) if longest > 2 else None
    found = phrase_counts(windows(docs, pairs, triples, longest), longest).where(F.col("n") >= least)
    phrases = stored(spark, found.select("lang", "words", _joined("words").alias("phrase"), F.col("n").alias("a")), "phrases")

    parts = phrases.select("lang", "phrase", "a").unionByName(frequent.select("lang", F.col("word").alias("phrase"), F.col("n").alias("a")))
    scored = _scores(phrases, parts, words.groupBy("lang").agg(F.sum("n").alias("n")))
    kept = scored.join(_outer(phrases), ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return kept.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that stand out most in the documents."""
    return collocations(spark, table(spark, folder, "documents"))
