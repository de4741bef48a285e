"""Groups of spelling variants: frequent words one letter apart, each led to its usual form.

Words are arranged in a trie by how often they hold the letters of one group after the other.  Two
words one letter apart differ by at most one letter too many and one too few over all groups, so a
search down the trie may spend one of each; the words it reaches are compared letter by letter.
The first levels of the trie deal the words out to tasks; the rest is built there.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut_lineage
from tidemark.session import ship_by_value

ship_by_value(__name__)

# UTF-8 of characters beyond ASCII other than U+00C0 to U+00FF
OTHER = re.compile(rb"[\xc2\xc4-\xff][\x80-\xbf]*")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Letters by falling frequency, dealt to the groups in turn; other characters go by code point.
GROUPS, LETTERS = 12, "etaoinshrdlucmfwypvbgkjqxz"
# Levels of the trie that deal words out, and words in one task's trie; a larger branch is cut into several.
SHARED_LEVELS, BRANCH_WORDS = 2, 20_000
# Pairs, or words below a node, from which on words are compared with all below it at once.
COMPARED, LEAF_WORDS = 16_384, 8
# Words per task of the search.
TASK_WORDS = 10_000
# Distinct words counted in a task before they are handed on.
COUNTED = 500_000


def only_letters(text: bytes) -> bytes:
    """A text's words, A-Z lower-cased, at their places; each byte of anything else is a space."""
    return OTHER.sub(lambda other: b" " * len(other[0]), text).translate(LOWER)


def letter_counts(words: list[str]) -> np.ndarray:
    """How many characters of each word (a row) fall into each letter group."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    group = np.arange(128) % GROUPS
    group[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS)) % GROUPS
    group = np.where(points < 128, group[np.minimum(points, 127)], points % GROUPS)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(word * GROUPS + group, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def neighbours(length: int, counts: list[int]) -> set[tuple[int, ...]]:
    """Branches that can hold words one letter apart, the word's own included.

    A branch is a length and the counts of the first groups.  Of two branches of one length only
    the later one is named, and of two lengths the greater, so that each pair is searched once.
    """
    own = (length, *counts)
    more = {tuple(c + (i == up) for i, c in enumerate(counts)) for up in range(-1, len(counts))}
    same = {tuple(c - (i == down) for i, c in enumerate(m)) for m in more for down in range(-1, len(counts))}
    return {(length + 1, *m) for m in more} | {b for s in same if min(s) >= 0 and (b := (length, *s)) >= own}


def letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)


class Trie:
    """Words of one length by their letter-group counts, one level per group.

    The words stand in the order of their counts, so every node is a run of them.
    """

    def __init__(self, words: list[str]):
        self.length = len(words[0])
        counts = letter_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        self.counts, self.letters = counts[self.order], letters(words, self.length)[self.order]

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places of asking and stored words one letter apart; those asked for have one length, the same or one less."""
        length = len(words[0])
        counts, asked = letter_counts(words), letters(words, length)
        # start and end of the node, its level, the words that reach it, and what each may still spend
        todo = [(0, len(self.order), 0, np.arange(len(words)), np.ones(len(words), np.int32), np.full(len(words), 1 - self.length + length, np.int32))]
        found = []
        while todo:
            start, end, level, at, surplus, deficit = todo.pop()
            if not len(at):
                continue
            if level == GROUPS or (end - start) * len(at) <= COMPARED or end - start <= LEAF_WORDS:
                for some in np.array_split(np.arange(len(at)), -(-(end - start) * len(at) // (16 * COMPARED))):
                    apart = self.counts[None, start:end, level:] - counts[at[some], None, level:]
                    a, b = np.nonzero(np.abs(apart).sum(axis=2) <= (surplus + deficit)[some, None])
                    a, b = at[some[a]], b + start
                    same = one_apart(asked[a], self.letters[b])
                    found.append((a[same], self.order[b[same]]))
                continue
            own = self.counts[start:end, level]
            edges = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), end - start]
            for first, last in zip(edges, edges[1:]):
                more = own[first] - counts[at, level]
                on = np.flatnonzero((more <= surplus) & (-more <= deficit))
                more = more[on]
                todo.append((start + first, start + last, level + 1, at[on], surplus[on] - (more > 0), deficit[on] - (more < 0)))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2


def one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b`` are those of ``a`` with exactly one letter replaced or, where longer, put in."""
    length = a.shape[1]
    same = a == b[:, :length]
    if b.shape[1] == length:
        return same.sum(axis=1) == length - 1
    ahead = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= length


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least ``min_length`` letters with their number ``n`` of occurrences in all texts, if frequent enough.

    A word is a longest run of letters a-z, A-Z (lower-cased) and U+00C0 to U+00FF (kept as they are).
    """

    def long_ones(seen: Counter[bytes]) -> pd.DataFrame:
        found = [(word, n) for w, n in seen.items() if len(word := w.decode("utf-8", "replace")) >= min_length]
        return pd.DataFrame(found, columns=["word", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch["text"]:
                seen.update(only_letters(value).split())
                if len(seen) > COUNTED:
                    yield long_ones(seen)
                    seen.clear()
        yield long_ones(seen)

    texts = docs.select(F.col(f"`{text}`").cast("binary").alias("text")).filter("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words one inserted, deleted or replaced letter apart, each once: (a, n_a, b, n_b).

    ``words`` holds each word once, with a number ``n`` that is carried along.
    """

    def branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            counts = letter_counts(batch["word"].to_list())[:, :SHARED_LEVELS].tolist()
            for word, n, own in zip(batch["word"], batch["n"], counts):
                home = name((len(word), *own))
                rows.append((home, home, False, word, n))
                rows.extend((name(b), home, True, word, n) for b in neighbours(len(word), own))
            yield pd.DataFrame(rows, columns=["branch", "home", "asks", "word", "n"])

    def name(branch: tuple[int, ...]) -> str:
        return ".".join(map(str, branch))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, stored, trie = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(["branch", "part"], sort=False):
                if key != at:
                    at, stored, trie = key, [], None
                stored.append(rows[~rows["asks"]])
                rows = rows[rows["asks"]]
                if not len(rows):
                    continue
                if trie is None:
                    known = pd.concat(stored)
                    trie = Trie(known["word"].to_list())
                for _, asking in rows.groupby(rows["word"].str.len()):
                    a, b = trie.near(asking["word"].to_list())
                    a, b = asking.iloc[a], known.iloc[b]
                    pairs = pd.DataFrame({"a": a["word"].array, "n_a": a["n"].array, "b": b["word"].array, "n_b": b["n"].array})
                    # within a branch both words ask
                    yield pairs[(a["home"].array != key[0]) | (pairs["a"] < pairs["b"])]

    dealt = words.select("word", "n").mapInPandas(branches, "branch string, home string, asks boolean, word string, n long")
    parts = F.ceil(F.count("*") / BRANCH_WORDS).cast("int").alias("parts")
    # branches without words of their own drop out here, with the questions to them
    sizes = dealt.filter("not asks").groupBy("branch").agg(parts)
    dealt = dealt.join(sizes, "branch").withColumn(
        "part",
        F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.hash("word"), "parts")))),
    )
    return (
        dealt.select("branch", "part", "home", "asks", "word", "n")
        .repartition(1 + words.count() // TASK_WORDS, "branch", "part")
        .sortWithinPartitions("branch", "part", "asks")
        .mapInPandas(search, "a string, n_a long, b string, n_b long")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms.  The steps taken double with every pass."""
    chains = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        on = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = cut_lineage(chains.join(on, "root", "left"))
        chains = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further is not null").isEmpty():
            return chains


def spelling_variants(
    docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, times: int = 5
) -> DataFrame:
    """Frequent words with the usual form each is a variant of: (word, form, root, n, n_near, form_n).

    A word's form is the most frequent word one letter apart (of equally frequent ones the first in
    code-point order) if that is at least ``times`` as frequent, else null.  ``root`` is where the
    forms of forms end, the word itself without any; ``n`` counts occurrences, ``n_near`` words one
    letter apart, ``form_n`` occurrences of the form.  Null texts count as empty; the other columns
    of ``docs`` are not read.
    """
    words = cut_lineage(word_counts(docs, text, min_length, min_count))
    pairs = near_words(words)
    ways = F.array(F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    both = pairs.select(F.inline(ways)).unionByName(words, allowMissingColumns=True)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near"))).alias("best")
    led = cut_lineage(both.groupBy("word").agg(F.first("n").alias("n"), F.count("near").alias("n_near"), best))
    usual = -F.col("best.rank") >= times * F.col("n")
    led = led.select("word", F.when(usual, F.col("best.near")).alias("form"), "n", "n_near", F.when(usual, -F.col("best.rank")).alias("form_n"))
    roots = last_forms(led.filter("form is not null"))
    return led.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
