"""Quality scores on held-out texts, and word vectors against a plain count (all texts are made up)."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import quality

GOOD = "the of river stone lamp winter glass under paper moon field clay wire and with from over small bright".split()


def text(rng: random.Random, good: bool) -> str:
    words = [rng.choice(GOOD) + rng.choice(["", "", ",", "s"]) for _ in range(rng.randint(8, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([lambda: " ".join(w.upper() + "!!" for w in words), lambda: " | ".join(words), lambda: " ".join([words[0]] * 40)])()


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 4 > 0), i % 4 > 0) for i in range(900)]
    odd = [(900, None, True), (901, "", True), (902, "naïve " * 70_000, True), (None, "lamp", True), (3, "river " * 9, True)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t, _ in rows + odd], "doc_id long, text string, score string")
    labels = [(i, int(g), 0) for i, _, g in rows if i % 3] + [(1, 1, 1), (2, None, 0), (None, 0, 0), (5000, 1, 0)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), rows


def test_held_out_texts_are_told_apart(tables):
    docs, labels, rows = tables
    vectors = quality.word_vectors(docs)
    found = quality.with_quality(docs, vectors, quality.learn_quality(docs, labels, vectors)).collect()
    assert len(found) == 905 and all(0 <= r["score"] <= 1 for r in found)
    scores = {r["doc_id"]: r["score"] for r in found if r["doc_id"] != 3}
    held = [(scores[i] >= 0.5) == good for i, _, good in rows if i % 3 == 0 and i != 3]
    assert sum(held) > 0.95 * len(held)


def test_vectors_add_up_the_patterns_of_near_words(spark):
    texts = ["lamp under the moon", "the lamp the lamp", None, "moon"]
    vectors = quality.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string"))
    (places, signs), numbers = quality.patterns(), quality.Numbers()
    total = np.zeros((quality.WORDS, quality.SIZE))
    for words in (t.split() for t in texts if t):
        for i, a in enumerate(words):
            for j, b in enumerate(words):
                if 0 < abs(i - j) <= quality.WINDOW:
                    np.add.at(total[numbers[a]], places[numbers[b]], signs[numbers[b]])
    total /= np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    assert np.allclose(vectors, total, atol=1e-6)


def test_long_texts_are_described_as_a_whole(monkeypatch):
    rng, numbers = random.Random(1), quality.Numbers()
    vectors = np.random.default_rng(1).standard_normal((quality.WORDS, quality.SIZE)).astype(np.float32)
    words = " ".join(rng.choices(GOOD, k=1000))
    whole = quality.describe(words, vectors, numbers)
    monkeypatch.setattr(quality, "PIECE", 7)
    assert np.allclose(quality.describe(words, vectors, numbers), whole, atol=1e-5)
    assert not quality.describe(None, vectors, numbers).any()


@pytest.mark.parametrize("labels,share", [([], 0.5), ([(0, 1), (1, 1)], 1.0), ([(0, 0)], 0.0)])
def test_labels_that_agree_give_their_share(spark, labels, share):
    docs = spark.createDataFrame([(0, "lamp"), (1, "moon")], "doc_id long, text string")
    vectors = quality.word_vectors(docs)
    learned = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), vectors)
    assert learned == share and [r["score"] for r in quality.with_quality(docs, vectors, learned).collect()] == [share] * 2


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert not quality.word_vectors(docs).any()
