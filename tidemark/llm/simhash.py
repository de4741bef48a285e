"""Near duplicates by SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints within ``max_distance`` bits of each other agree closely on at least one
group of bits: if the groups' thresholds add up to ``max_distance - groups + 1``, some group
differs by no more than its own threshold.  The groups follow the correlations between bits, and
dynamic programming gives each group the threshold that keeps the estimated number of rows and
candidates lowest.  Every candidate is checked on the whole fingerprint, so the plan never changes
the result.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut_lineage, text_digest
from tidemark.llm.components import connected_components
from tidemark.session import ship_by_value

ship_by_value(__name__)

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory that one very long document takes.
SHINGLE_BLOCK = 1 << 16
# Cost of one shuffled row, in checks of one candidate pair.
ROW_COST = 50.0


def fingerprint_bytes(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").lower().split()  # on bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLE_BLOCK):
        block = zip(starts[at : at + SHINGLE_BLOCK], ends[at : at + SHINGLE_BLOCK])
        hashes = b"".join([digest(line[s:e], HASH_SEED) for s, e in block])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """Add ``simhash`` (bigint): per bit, whether over half of the word shingles' hashes set it.

    Words are split at ASCII white space after lower-casing A-Z; repeats count.  A shorter text is
    one shingle; null, empty and blank texts get 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_bytes(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("simhash", simhash(F.col(text).cast("binary")))


def bit_groups(agree: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into equal groups, each grown from a seed by its most correlated free bits."""
    free, out = set(range(BITS)), []
    for size in (BITS // groups + (g < BITS % groups) for g in range(groups)):
        rest = sorted(free)
        group = [max(rest, key=lambda b: agree[b, rest].sum())]
        free.remove(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda b: agree[b, group].sum())
            group.append(best)
            free.remove(best)
        out.append(sorted(group))
    return out


def search_plan(counts: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, for ``total`` fingerprints.

    ``counts[i, j]`` is how many fingerprints set both bits.  A group's candidates within t bits
    are estimated from its bits' chances to differ; a threshold of -1 leaves a group out.
    """
    share = counts / max(total, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    agree = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    np.fill_diagonal(agree, 0)
    differ = 2 * ones * (1 - ones)
    best_cost, best = float("inf"), []
    for m in range(1, max_distance + 2):
        groups = bit_groups(agree, m)
        table = {0: (0.0, [])}  # sum of (threshold + 1) over the groups so far -> cost, thresholds
        for bits in groups:
            chance = np.zeros(max_distance + 2)
            chance[0] = 1
            for b in bits:
                chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
                chance[0] *= 1 - differ[b]
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, max_distance - used + 1):
                    probes = sum(comb(len(bits), k) for k in range(t + 1))
                    price = 0 if t < 0 else total * ((probes + 1) * ROW_COST + total * chance[: t + 1].sum())
                    if used + t + 1 not in step or cost + price < step[used + t + 1][0]:
                        step[used + t + 1] = (cost + price, [*chosen, t])
            table = step
        cost, thresholds = table[max_distance + 1]
        if cost < best_cost:
            best_cost, best = cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best


def _bit_counts(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints set each pair of bits, summed over all of them, and their number."""

    def partial(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            for at in range(0, len(batch), SHINGLE_BLOCK):
                values = batch["simhash"].to_numpy()[at : at + SHINGLE_BLOCK].astype(">i8")
                bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
                total += bits.T @ bits
                n += len(values)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), n).astype("int64")})

    rows = prints.select("simhash").mapInPandas(partial, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for row in rows.collect():  # one row per pair of bits, however many fingerprints
        cells[row["cell"]] = row["n"]
    return cells[:-1].reshape(BITS, BITS), int(cells[-1])


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per distinct fingerprint in ``simhash``.
    """
    counts, total = _bit_counts(prints)
    index, probes = [], []
    for number, (bits, threshold) in enumerate(search_plan(counts, total, max_distance)):
        # numpy unpacks the highest bit first
        places = [1 << (BITS - 1 - b) for b in bits]
        part = F.col("simhash").bitwiseAND(F.lit(_signed(sum(places))))
        index.append(F.struct(F.lit(number).alias("grp"), part.alias("part")))
        for flips in (c for k in range(threshold + 1) for c in combinations(places, k)):
            probes.append(F.struct(F.lit(number).alias("grp"), part.bitwiseXOR(F.lit(_signed(sum(flips)))).alias("part")))

    def side(entries: list, name: str) -> DataFrame:
        return prints.select(F.col("simhash").alias(name), F.inline(F.array(*entries)))

    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return side(probes, "a").join(side(index, "b"), ["grp", "part"]).filter(near).select("a", "b").distinct()


def _first_of_groups(marked: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """Lowest value of ``first`` in the group of every distinct fingerprint: (simhash, first)."""
    prints = cut_lineage(marked.groupBy("simhash").agg(F.min(first).alias("own_first")))
    groups = connected_components(near_links(prints, max_distance))
    grouped = prints.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "own_first", F.coalesce("component", "simhash").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("own_first").alias("first"))
    return grouped.join(lowest, "component").select("simhash", "first")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of near-duplicate documents: (key, fingerprint, component_id), one row per input row.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and a
    group is everything reachable over links; ``component_id`` is its smallest key.  Equal
    fingerprints are merged before the search, so copies never meet pairwise.  Texts without words
    share fingerprint 0 and are linked like any other; null keys take part but never name a group.
    ``fingerprint`` is 16 lowercase hex digits.  An empty table gives an empty result.
    """
    marked = cut_lineage(with_fingerprints(docs.select(key, text), shingle_words, text).select(key, "simhash"))
    named = _first_of_groups(marked, F.col(key), max_distance).withColumnRenamed("first", "component_id")
    return marked.join(named, "simhash").select(
        key, F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest key; null keys come last.

    Columns stay as they are.  Keys need not be unique: a row is known by its key and the digest of
    its text, so different texts under one key, or without a key, are different documents.
    """
    rows = docs.select(
        F.struct("*").alias("own"), F.col(key).alias("key"), F.col(text).alias("text"), text_digest(text).alias("digest")
    )
    marked = cut_lineage(with_fingerprints(rows.drop("own"), shingle_words, "text").drop("text"))
    first = F.struct(F.col("key").isNull().alias("last"), "key", "digest")
    kept = _first_of_groups(marked, first, max_distance).select(
        F.col("first.key").alias("kept_key"), F.col("first.digest").alias("kept_digest")
    )
    same = F.col("key").eqNullSafe(F.col("kept_key")) & (F.col("digest") == F.col("kept_digest"))
    return rows.drop("text").join(kept.distinct(), same, "left_semi").dropDuplicates(["key", "digest"]).select("own.*")
