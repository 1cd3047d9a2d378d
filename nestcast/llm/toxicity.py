"""Toxicity of texts by a support vector machine over a string subsequence kernel.

Two words are similar when they share subsequences of three characters, those with gaps
counting less. So an insult is still known when characters are put between its letters, and
one with an ending never seen before by its stem. The machine is trained on single words of
labelled sentences: those found in toxic sentences far more often than chance allows, against
words of clean ones. A sentence is as toxic as its most toxic word, and a text as its most
toxic sentence.

The kernel is approximated from landmark words (Nyström). Its subsequences are explicit, so the
trained machine folds into one weight for each, and scoring a word costs a few look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.llm.texts import Remembered, table

SAMPLE = 6_000  # labelled documents to learn from, chosen by hash
WORDS = 300_000  # most frequent words of theirs that reach the driver
LANDMARKS = 300  # words of each kind that span the kernel's approximation
CLEAN = 6_000  # clean words to begin with; the most mistaken ones are added round by round
ROUNDS = 5
CAUTION = 10  # evidence, in natural logarithms beyond chance, that makes a word an example of toxic ones
MARKS = "*.-_"  # what is put between the letters of toxic words to make further examples
THRESHOLD = 0.7
STEEPNESS = 4.0

LETTERS = 101  # characters are told apart by their code point modulo this prime
DECAY = 0.6  # weight of a subsequence for each character in its gaps
STEPS = [(i, j) for j in range(2, 5) for i in range(1, j)]  # places of the second and third character
LONG, PIECE, STRIDE = 30, 15, 5  # characters; words longer than LONG are scored piece by piece
REMEMBERED = 500_000  # scored words that a task keeps
PORTION = 200  # texts scored at once

EDGES = re.compile(r"^[\W_]+|[\W_]+$")
SPELLED = re.compile(r"(?<!\S)\w(?:[ .*_-]+\w){3,}(?!\S)")  # single letters apart, as in "a b c d"
SENTENCE = re.compile(r"[.!?\n]+")


def spellings(text: str) -> list[str]:
    """What a text may spell, lower-cased: its words, and runs of single letters as one word each."""
    text = text.lower()
    return text.split() + [re.sub(r"[\W_]+", "", m) for m in SPELLED.findall(text)]


def pieces(word: str) -> list[str]:
    """A word without marks at its ends; a long one as overlapping pieces."""
    word = EDGES.sub("", word) or word
    return [word] if len(word) <= LONG else [word[i:i + PIECE] for i in range(0, len(word) - PIECE + STRIDE, STRIDE)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three-character subsequences of words: number of the word, code and weight.

    A word's squared weights add up to 1, so the product of two words is their normalised kernel.
    """
    text = np.frombuffer("".join(f"\x02{w}\n" for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
    end = text == 10
    word, char = np.cumsum(end) - end, (text % LETTERS).astype(np.int64)
    keys, weights = [], []
    for i, j in STEPS:
        at = np.flatnonzero((word[:-j] == word[j:]) & ~end[j:])
        keys.append(((word[at] * LETTERS + char[at]) * LETTERS + char[at + i]) * LETTERS + char[at + j])
        weights.append(np.full(len(at), DECAY ** (j - 2)))
    keys, which = np.unique(np.concatenate(keys), return_inverse=True)
    weight = np.bincount(which, np.concatenate(weights), len(keys))
    word = keys // LETTERS**3
    return word, keys % LETTERS**3, weight / np.sqrt(np.bincount(word, weight**2, len(words)))[word]


class Machine(NamedTuple):
    """A linear function of a word's subsequences; above 0 a word is toxic."""

    weights: np.ndarray
    bias: float

    def __call__(self, words: list[str]) -> np.ndarray:
        out = [np.empty(0)]
        for i in range(0, len(words), 20_000):
            part = words[i:i + 20_000]
            word, code, weight = subsequences(part)
            out.append(np.bincount(word, weight * self.weights[code], len(part)) + self.bias)
        return np.concatenate(out)


def _spread(words: list[str], codes: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Words in the space that the landmarks span; ``basis`` has a row for each of ``codes``."""
    out = np.empty((len(words), basis.shape[1]))
    for i in range(0, len(words), 500):
        part = words[i:i + 500]
        word, code, weight = subsequences(part)
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        known = codes[at] == code
        features = np.zeros((len(part), len(codes)), np.float32)
        features[word[known], at[known]] = weight[known]
        out[i:i + 500] = features @ basis
    return out


def trained(toxic: list[str], clean: list[str]) -> Machine:
    """A machine that tells the two lists of words apart, most telling ones first in each."""
    landmarks = toxic[:LANDMARKS] + clean[:LANDMARKS]
    word, code, weight = subsequences(landmarks)
    codes, at = np.unique(code, return_inverse=True)
    features = np.zeros((len(codes), len(landmarks)))
    features[at, word] = weight
    values, vectors = np.linalg.eigh(features.T @ features)
    basis = features @ (vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6]))
    x = np.column_stack([_spread(toxic + clean, codes, basis.astype(np.float32)), np.ones(len(toxic) + len(clean))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.where(y > 0, max(1.0, 0.1 * len(clean) / len(toxic)), 1.0) * 30
    shrink, solution = np.append(np.ones(x.shape[1] - 1), 1e-3), np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps on the squared hinge loss
        margin = 1 - y * (x @ solution)
        near = margin > 0
        pull = x[near] * cost[near, None]
        step = np.linalg.solve(np.diag(shrink) + pull.T @ x[near], shrink * solution - pull.T @ (y * margin)[near])
        solution = solution - step
        if np.abs(step).max() < 1e-6:
            break
    weights = np.zeros(LETTERS**3)
    weights[codes] = basis @ solution[:-1]
    return Machine(weights, float(solution[-1]))


def word_counts(labelled: DataFrame) -> DataFrame:
    """Per word of ``labelled`` (text, toxic): how many toxic and clean sentences hold it.

    A sentence counts once however many documents repeat it, and is clean if any of those is.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Remembered(pieces, REMEMBERED)
        for batch in batches:
            known.trim()
            for i in range(0, len(batch), PORTION):
                part = batch.iloc[i:i + PORTION]
                found = pd.DataFrame({"words": [list(set(SENTENCE.split((t or "").lower()))) for t in part["text"]], "toxic": part["toxic"]}).explode("words")
                yield found.assign(words=[" ".join(sorted({p for w in s.split() for p in known[w]})) for s in found["words"]]).query("words != ''")

    sentences = labelled.mapInPandas(split, "words string, toxic int").groupBy("words").agg(F.min("toxic").alias("toxic"))
    return sentences.select("toxic", F.explode(F.split("words", " ")).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def telling(counts: pd.DataFrame) -> pd.Series:
    """Whether a word is in too many toxic sentences for chance, given how many words there are."""
    a, b = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    share = a.sum() / max(1.0, a.sum() + b.sum())
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.nan_to_num(a * np.log(a / (a + b) / share)) + np.nan_to_num(b * np.log(b / (a + b) / (1 - share)))
    return pd.Series((a > b) & (surprise > np.log(len(counts) + 1) + CAUTION), counts.index)


def learned(docs: DataFrame, labels: DataFrame) -> Machine | None:
    """The machine that ``labels`` (id, toxic) on ``docs`` (id, text) teach; None if they can't.

    It takes a bounded sample of labelled documents. Null labels and texts teach nothing.
    """
    labels = labels.where("toxic is not null and id is not null").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = SAMPLE / max(SAMPLE, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = word_counts(docs.join(F.broadcast(chosen), "id").select("text", "toxic"))
    return taught(counts.orderBy((F.col("toxic") + F.col("clean")).desc(), "word").limit(WORDS).toPandas())


def taught(words: pd.DataFrame) -> Machine | None:
    """The machine that counted ``words`` (word, toxic, clean) teach, if any of them tell enough.

    Each round adds the clean words that the last machine took for toxic, until there are none.
    """
    told = telling(words)
    toxic = words[told].sort_values(["toxic", "word"], ascending=[False, True])["word"].tolist()
    known = words[(words["clean"] > 0) & ~told]["word"].tolist()
    if not toxic or not known:
        return None
    toxic += [v for w in toxic[:LANDMARKS] for v in disguised(w)]
    clean, rest = known[:CLEAN], known[CLEAN:]
    for _ in range(ROUNDS):
        machine = trained(toxic, clean)
        score = machine(rest)
        order = np.argsort(-score, kind="stable")
        wrong = order[:CLEAN // 4][score[order[:CLEAN // 4]] > -0.5]
        if not len(wrong):
            break
        clean = [rest[i] for i in wrong] + clean
        # Words far on the clean side don't come near the border in later rounds.
        rest = [rest[i] for i in order[len(wrong):] if score[i] > -1.5]
    else:
        machine = trained(toxic, clean)
    return machine


def disguised(word: str) -> list[str]:
    """A word with a mark, or a letter twice, at some place within it."""
    return [word[:i] + (word[i - 1] if i % 2 else MARKS[i % len(MARKS)]) + word[i:] for i in range(1, len(word))] + [
        MARKS[len(word) % len(MARKS)].join(word)]


def scored(docs: DataFrame, labels: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
           label_column: str = "toxic") -> DataFrame:
    """For every row of ``docs``: id, learned (whether ``training`` holds) and score, from 0 to 1.

    ``training`` chooses, by the id, the rows of ``labels`` to learn from. Texts without words, null ones too,
    score near 0. If the labels teach nothing, as when none is toxic, every score is 0.5.
    """
    own = labels.where(F.coalesce(training, F.lit(False))).select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("learned"))
    machine = learned(rows.select("id", "text"), own)
    if machine is None:
        return rows.select(F.col("id").alias(id_column), "learned", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine, known = shared.value, {}
        for batch in batches:
            for i in range(0, len(batch), PORTION):
                part = batch.iloc[i:i + PORTION]
                texts = [spellings(t or "") for t in part["text"]]
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                if new:
                    parts = [pieces(w) for w in new]
                    starts = np.cumsum([0, *map(len, parts[:-1])])
                    known.update(zip(new, np.maximum.reduceat(machine([p for own in parts for p in own]), starts).tolist(), strict=True))
                margins = np.array([max(map(known.__getitem__, words), default=-1.0) for words in texts])
                yield part[["id", "learned"]].assign(score=1 / (1 + np.exp(-STEEPNESS * np.clip(margins, -9, 9))))

    out = rows.mapInPandas(score, f"id {rows.schema['id'].dataType.simpleString()}, learned boolean, score double")
    return out.withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by labels on two thirds of them, the rest held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    out = scored(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out)
    return out.select("doc_id", (~F.col("learned")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
