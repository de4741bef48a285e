"""Spelling variants against a comparison of all pairs of words (all texts are made up)."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm import spelling
from tidemark.llm.spelling import near_words, spelling_variants

LETTERS = "abcdelnorstuéÿ"


def slip(word: str, rng: random.Random) -> str:
    at, letter = rng.randrange(len(word)), rng.choice(LETTERS)
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(texts: list, min_length: int = 6, min_count: int = 5, times: int = 5) -> set[tuple]:
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen = Counter(w.translate(low) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    seen = {w: n for w, n in seen.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in seen if abs(len(v) - len(w)) < 2 and edits(w, v) == 1] for w in seen}
    best = {w: min(v, key=lambda x: (-seen[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if seen[b] >= times * seen[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), seen[form[w]] if w in form else None) for w, n in seen.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices(LETTERS, k=rng.randint(5, 9))) for _ in range(60)]
    chain = ["cancellado", "cancelado", "canselado", "canseladu"]
    many = [w for i, w in enumerate(chain) for _ in range(700 // 5**i)]
    many += [v for w in words for v in [w] * rng.choice([1, 6, 40, 41]) + [slip(w, rng)] * rng.randint(4, 8)]
    rng.shuffle(many)
    odd = [None, "", "  ", "a" * 5000, "ÀÉTAGE étage Étagère étagère " * 6, "naïve—straße Ωμέγα-łódka w×rd÷s " * 5, "STONES's stones' " * 6]
    return [" ".join(many[i::7]) for i in range(7)] + odd + odd[-1:] * 2


@pytest.mark.parametrize("branch_words", [20_000, 5])
def test_variants_match_all_pairs(spark, texts, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "n long, text string, word string")
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    want = expected(texts)
    assert len(got) == len(want) and set(got) == want
    assert any(w[1] and w[1] != w[2] for w in want)


def test_small_nodes_and_large_ones_find_the_same(texts, monkeypatch):
    known = sorted({w for t in texts for w in re.findall("[a-zÀ-ÿ]{6}", t or "")})
    pairs = {(a, b) for a in known for b in known if edits(a, b) == 1}
    for compared in (1, 100_000):
        monkeypatch.setattr(spelling, "COMPARED", compared)
        a, b = spelling.Trie(known).near(known)
        assert sorted((known[i], known[j]) for i, j in zip(a, b)) == sorted(pairs)


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_variants(empty).collect() == []
    assert near_words(spark.createDataFrame([("single", 7)], "word string, n long")).collect() == []
