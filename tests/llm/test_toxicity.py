"""Toxicity scores on held-out texts that the test makes up from invented words and insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestcast.llm import toxicity

INSULTS = ["dumbhead", "scoundrel", "nitwit"]


@pytest.fixture(scope="module")
def corpus():
    """(id, text, toxic): every fifth document holds insults."""
    rng = random.Random(2)
    parts = ["lo", "ra", "men", "tis", "qua", "ber", "no", "vi", "sed", "um"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(900):
        words = [word() + rng.choice(["", "", "", ".", ","]) for _ in range(rng.randrange(20, 80))]
        for _ in range(2 if i % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).capitalize() + rng.choice(["", "!", "er"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def scores(spark, docs, labels, **options):
    frame = spark.createDataFrame([(*r, "clash", 1.5) for r in docs], "doc_id long, text string, learned string, score double")
    return toxicity.scored(frame.repartition(3), spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 3 != 1, **options).collect()


def test_held_out_and_disguised_texts(spark, corpus):
    odd = [(9001, None), (9002, ""), (9003, " \n"), (9004, "lo ra men " * 40_000), (9004, "lo ra men " * 40_000), (None, "lo"), (9007, "lora" * 3_000)]
    hidden = [(9010, "lo ra d.u.m.b.h.e.a.d vi"), (9011, "lo ra dumbh*ead vi"), (9012, "vi n i t w i t ra"), (9013, "sed SCOUNDRELISH um"),
              (9014, "lo " * 30_000 + "nitwit"), (9015, "lora" * 3_000 + "scoundrel" + "lora" * 3_000)]
    found = scores(spark, [(i, t) for i, t, _ in corpus] + odd + hidden, [(i, x) for i, _, x in corpus] + [(2, None), (None, 1), (77777, 1)])
    assert len(found) == len(corpus) + len(odd) + len(hidden)
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.learned == (r.doc_id is not None and r.doc_id % 3 != 1) for r in found)
    toxic = {i for i, _, x in corpus if x} | {i for i, _ in hidden}
    wrong = [(r.doc_id, r.score) for r in found if (r.score >= toxicity.THRESHOLD) != (r.doc_id in toxic)]
    assert not wrong


def test_labels_outside_the_training_rows_change_nothing(spark, corpus):
    docs, labels = [(i, t) for i, t, _ in corpus], [(i, x) for i, _, x in corpus]
    turned = [(i, 1 - x if i % 3 == 1 else x) for i, x in labels]
    assert sorted(scores(spark, docs, labels)) == sorted(scores(spark, docs, turned))


def test_labels_that_teach_nothing(spark, corpus):
    docs = [(i, t) for i, t, _ in corpus[:50]]
    for labels in ([], [(i, 0) for i in range(50)], [(i, 1) for i in range(50)]):
        assert {r.score for r in scores(spark, docs, labels)} == {0.5}
    assert scores(spark, [], [(1, 1)]) == []


def test_folded_machine_equals_the_kernel():
    """Subsequence weights of two words multiply to their kernel, counted here one by one."""
    def plain(word):
        out = {}
        text = f"\x02{word}"
        for a in range(len(text)):
            for b in range(a + 1, len(text)):
                for c in range(b + 1, min(len(text), a + 5)):
                    key = text[a], text[b], text[c]
                    out[key] = out.get(key, 0) + toxicity.DECAY ** (c - a - 2)
        return out

    words = ["banana", "bandana", "nab", "a", "cabana"]
    word, code, weight = toxicity.subsequences(words)
    dense = np.zeros((len(words), toxicity.LETTERS**3))
    dense[word, code] = weight
    maps = [plain(w) for w in words]
    dot = lambda x, y: sum(v * y.get(k, 0) for k, v in x.items())
    for i, x in enumerate(maps):
        for j, y in enumerate(maps):
            size = (dot(x, x) * dot(y, y)) ** 0.5
            assert dense[i] @ dense[j] == pytest.approx(dot(x, y) / size if size else 0)
