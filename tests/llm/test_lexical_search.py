"""Ranked search against a plain scorer, on small tables that the test makes up."""

import math
import random
import re

import numpy as np
import pandas as pd
import pytest

from nestcast.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return TERM.findall(lower)


def expected(docs, items, best):
    texts = [(key, terms(t)) for key, t in docs]
    n, length = sum(1 for _, t in texts if t), sum(len(t) for _, t in texts)
    wanted = {}
    for key, text in items:
        wanted.setdefault(key, set()).update(terms(text))
    rows = []
    for key, own in wanted.items():
        found = []
        for doc, t in texts:
            m, score = 10 + (90 * len(t) * n) // max(length, 1), 0
            for term in own & set(t):
                df = sum(1 for _, other in texts if term in other)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * ((10**9 * t.count(term)) // (1000 * t.count(term) + 8 * m))
            if score > 0:
                found.append((-score, doc is None, doc, -score))
        found.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        rows += [(key, rank, doc, -s) for rank, (s, _, doc, _) in enumerate(found[:best], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["Ärger", "b2", "ccc", "dd-e", "F_f", "日本", "x", "y\x7fz", "É"]) + rng.choice(["", ",", "\n"]) for _ in range(n))
    docs = [(i, say(rng.randrange(1, 60))) for i in range(120)]
    docs += [(200 + i, docs[7][1]) for i in range(30)] + [(7, docs[7][1]), (None, docs[3][1]), (301, None), (302, ""), (303, " .,"), (304, "x " * 70_000)]
    items = [(1, "Ärger x X ccc"), (2, "b2 nowhere"), (2, "É"), (3, None), (4, ""), (5, "nowhere"), (None, "日本"), (6, say(40)), (6, None)]
    return docs, items


@pytest.mark.parametrize("small_parts", [False, True])
def test_best_documents_equal_a_plain_search(spark, tables, monkeypatch, small_parts):
    docs, items = tables
    if small_parts:  # several passes over the items
        monkeypatch.setattr(lexical_search, "PART", 200)
    frame = spark.createDataFrame([(*r, "x", 0) for r in docs], "doc_id long, text string, item string, score int").repartition(5)
    got = lexical_search.best_documents(frame, spark.createDataFrame(items, "item_id long, text string"), best=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, 10)


def test_small_portions_score_alike(tables, monkeypatch):
    docs, items = tables
    index, frame = lexical_search.item_index([r for r in items if r[1]]), pd.DataFrame(docs, columns=["id", "text"])
    stats, weights = lexical_search.Statistics(150, 90_000, np.ones(len(index.terms))), np.arange(len(index.terms)) * 1000

    def scores():
        parts = list(lexical_search.portions(iter([frame]), index))
        return len(parts), np.concatenate([lexical_search.scores(p, index, weights, stats) for p in parts])

    few, whole = scores()
    monkeypatch.setattr(lexical_search, "TOKENS", 20)
    many, parts = scores()
    assert many > 50 > few and (whole == parts).all()


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.best_documents(docs, items).collect()] == [("q", 1, 1)]
