"""Phrases against a plain count of all n-grams, on small texts that the test makes up."""

import collections
import random
import re

import numpy as np
import pandas as pd
import pytest

from nestcast.llm import collocations


def expected(rows, least, longest, best, within=100):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = tuple(re.findall("[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", words[i:j]) for i in range(len(words)) for j in range(i + 1, min(len(words), i + longest) + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in candidates.items():
        inside = any(other == lang and len(w) > len(words) and 100 * b >= within * a and any(w[i:i + len(words)] == words for i in range(len(w)))
                     for (other, w), b in candidates.items())
        if not inside:
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    out.sort()
    ranks = collections.Counter()
    rows = []
    for lang, score, a, phrase, l, r in out:
        ranks[lang] += 1
        if ranks[lang] <= best:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    phrases = ["New York", "the quick brown fox", "as well as", "Ärger über Äpfel", "in\tthe", "a \x00 b", "one two three four five six"]
    text = lambda: " ".join(rng.choice(phrases) if rng.random() < .4 else rng.choice("abcdefghij") + rng.choice(["", "", ".", ",", "\n", "!?"]) for _ in range(rng.randrange(1, 80)))
    out = [(rng.choice(["en", "de", None, "und"]), text()) for _ in range(250)]
    return [*out, *[out[0]] * 20, ("en", None), (None, ""), ("xx", " .\n"), ("fr", "la la " * 30_000), ("fr", "la\x0bla\x1cla la")]


@pytest.mark.parametrize("least,longest,best,within", [(5, 5, 2000, 100), (12, 3, 7, 60)])
def test_phrases_equal_a_plain_count(spark, rows, least, longest, best, within):
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    got = collocations.collocations(spark, docs, least, longest, best, within)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, least, longest, best, within))


def test_portions_hold_every_word_once(rows, monkeypatch):
    frame = pd.DataFrame([(lang or "und", text) for lang, text in rows], columns=["lang", "text"])
    whole = list(collocations.portions(iter([frame])))
    monkeypatch.setattr(collocations, "TOKENS", 50)
    parts = list(collocations.portions(iter([frame])))
    assert len(parts) > 100 > len(whole)
    for field in collocations.Portion._fields:
        assert [x for p in parts for x in getattr(p, field)] == [x for p in whole for x in getattr(p, field)]


def test_shared_bits_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "among", lambda keys, bits: keys == keys)  # as if every bit were set
    got = collocations.collocations(spark, spark.createDataFrame(rows, "lang string, text string"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, 5, 5, 2000))


def test_windows_end_at_rare_triples(spark):
    docs = spark.createDataFrame([("en", t) for t in ["a b"] * 9 + ["b c"] * 9 + ["a b c"]], "lang string, text string")
    pairs = collocations.bitmap(collocations.run_counts(docs, 2, np.full(collocations.BITS // 8, 255, np.uint8)).where("n >= 5"))
    triples = collocations.bitmap(collocations.run_counts(docs, 3, pairs).where("n >= 5"))
    found = collocations.windows(docs, pairs, triples, 3)
    assert {(r.w1, r.w2, r.w3) for r in found.collect()} == {("a", "b", None), ("b", "c", None)}


@pytest.mark.parametrize("most,times", [(250_000, 1), (1, 40)])
def test_a_task_sends_on_equal_windows_once(spark, most, times):
    docs = spark.createDataFrame([("en", "a b c")] * 40, "lang string, text string").coalesce(1)
    every = np.full(collocations.BITS // 8, 255, np.uint8)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")  # so that texts are looked at one by one
    try:
        found = [tuple(r) for r in collocations.windows(docs, every, every, 3, most).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(found, key=str) == [("en", "a", "b", "c", 40 // times)] * times + [("en", "b", "c", None, 40 // times)] * times


def test_no_documents(spark):
    assert collocations.collocations(spark, spark.createDataFrame([], "lang string, text string")).count() == 0
