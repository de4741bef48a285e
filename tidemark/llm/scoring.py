"""Language-model scores from an n-gram trie in Elias-Fano levels.

The first level holds words, the second the words seen after them, the third the words seen after
those pairs, however rare.  All are monotone sequences in Elias-Fano code: the entries below a word
or pair follow each other, numbered relative to it, and are found by successor search.  The trie is
cut into shards by word pair, so the successors of a frequent word spread over all of them; the
words' own counts are in files of their own.  Tasks write the files to the shared folder, where
those that score texts map them into memory.

A word's probability after two others mixes what was seen there with its probability after the
nearer one, and that with its overall frequency:
``p(w|t,u) = (n(t,u,w) - d) / n(t,u) + b(t,u) * p(w|u)`` and
``p(w|u) = (n(u,w) - d) / n(u) + b(u) * p(w)``, where ``b`` is the share that discounts leave.
"""

from __future__ import annotations

import os
import uuid
from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem, copy_files
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import elias_fano
from tidemark.llm.common import cut_lineage
from tidemark.session import new_work_dir, ship_by_value

ship_by_value(__name__)
ship_by_value("tidemark.llm.elias_fano")

WORD_BITS, NEXT_BITS = 48, 32
# End of a text and start of the next; no word holds a space.
END, START = (xxhash.xxh64_intdigest(mark) >> (64 - WORD_BITS) for mark in (b" ", b"  "))
DISCOUNT = 0.75
# Tokens handled at a time in a task, and bytes of training text per shard of the trie.
TOKENS, SHARD_BYTES = 400_000, 32 << 20
# Natural logarithms from 0 down to -25 in 255 steps; code 0 is the highest.
LOG_STEP = 25 / 255
WORD_LEVELS = ("word_upper", "word_zeros", "word_lows", "count", "left")
PAIR_LEVELS = ("word_upper", "word_zeros", "word_lows", "next_upper", "next_zeros", "next_lows", "third_upper", "third_zeros", "third_lows", "count", "left", "seen")
# Odd, with evenly spread bits: multiplying by it spreads pairs over the shards.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def token_blocks(texts):
    """Hashed tokens of texts, about ``TOKENS`` at a time: (tokens, places after each text's end).

    Texts are UTF-8; A-Z is lower-cased, ASCII white space parts words, and an end and a start follow each text.
    A longer text comes in several blocks, of which only the last one has its end.
    """
    digest, shift = xxhash.xxh64_intdigest, np.uint64(64 - WORD_BITS)
    held, ends, size = [], [], 0
    for text in texts:
        words = (text or b"").lower().split()
        for at in range(0, len(words), TOKENS):
            hashes = np.fromiter(map(digest, words[at : at + TOKENS]), np.uint64) >> shift
            held.append(hashes)
            size += len(hashes)
            if size >= TOKENS:
                yield np.concatenate(held), np.array(ends, np.int64)
                held, ends, size = [], [], 0
        held.append(np.array([END, START], np.uint64))
        size += 2
        ends.append(size)
    if held:
        yield np.concatenate(held), np.array(ends, np.int64)


def quantise(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log(np.maximum(p, 1e-300)) / LOG_STEP), 0, 255).astype(np.uint8)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and where each value stands among them; sorts only the distinct ones."""
    place, found = pd.factorize(values)
    order = np.argsort(found)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return found[order], rank[place]


def merge(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of the key columns in order, with their counts added up."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    heads = np.flatnonzero(new)
    return [k[heads] for k in keys], np.add.reduceat(counts[order], heads)


def short(words: np.ndarray) -> np.ndarray:
    """Words as they are numbered below another word."""
    return words >> np.uint64(WORD_BITS - NEXT_BITS)


def shard_of(words: np.ndarray, nexts: np.ndarray, power: int) -> np.ndarray:
    """Which of ``2 ** power`` shards holds each pair of a word and a shortened next word."""
    return (((words ^ (nexts * SPREAD)) * SPREAD) >> np.uint64(63 - power) >> np.uint64(1)).astype(np.int64)


def below(places: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """Numbers of a level's entries, relative to the places of the entries above them."""
    return (places.astype(np.uint64) << np.uint64(NEXT_BITS)) | nexts


def level(name: str, values: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    return {f"{name}_{k}": v for k, v in elias_fano.encode(values, bits).items()}


def find(levels: dict[str, np.ndarray], name: str, wanted: np.ndarray) -> np.ndarray:
    return elias_fano.find({k: levels[f"{name}_{k}"] for k in ("upper", "zeros", "lows")}, wanted)


def pair_levels(
    words: np.ndarray, nexts: np.ndarray, thirds: np.ndarray, counts: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Levels for rows (three words in a row, how often), and per first word: itself, its count, what is seen of it."""
    (words, nexts, thirds), counts = merge([words, nexts, thirds], counts)
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (nexts[1:] != nexts[:-1])
    heads, pair = np.flatnonzero(new), np.cumsum(new) - 1
    totals = np.add.reduceat(counts, heads)
    share = (counts - DISCOUNT) / totals[pair]
    known, place = np.unique(words[heads], return_inverse=True)
    levels = (
        level("word", known, WORD_BITS)
        | level("next", below(place, nexts[heads]), NEXT_BITS + len(known).bit_length())
        | level("third", below(pair, thirds), NEXT_BITS + len(heads).bit_length())
        | {"count": quantise((1 - DISCOUNT) / (totals - DISCOUNT)), "left": quantise(1 - np.bincount(pair, share)), "seen": quantise(share)}
    )
    return levels, known, np.bincount(place, totals), np.bincount(place, totals - DISCOUNT)


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed planes of bytes: the upper bytes of sorted or small numbers take little room."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(parts: pd.Series, kind: type) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    size, unzip = np.dtype(kind).itemsize, zstandard.ZstdDecompressor().decompress
    return np.concatenate([np.frombuffer(unzip(p), np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0] for p in parts])


def store(folder: str, levels: dict[str, np.ndarray]) -> str:
    """Write levels to a new file in a shared folder and return its name."""
    files, path = FileSystem.from_uri(folder)
    name = uuid.uuid4().hex
    with files.open_output_stream(f"{path}/{name}") as out:
        for array in levels.values():
            np.save(out, array)
    return name


def load(folder: str, name: str, names: tuple[str, ...]) -> dict[str, np.ndarray]:
    """Map a file's levels into memory; each executor first copies it if the folder is no local path."""
    files, path = FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if not isinstance(files, LocalFileSystem):
        own = os.path.join(SparkFiles.getRootDirectory(), name)
        if not os.path.exists(own):
            part = f"{own}-{uuid.uuid4().hex}"
            copy_files(path, part, source_filesystem=files, destination_filesystem=LocalFileSystem())
            os.replace(part, own)
        path = own
    data, out = np.asarray(np.memmap(path, np.uint8, "r")), {}
    with open(path, "rb") as file:
        for level_name in names:
            np.lib.format.read_magic(file)
            shape, _, kind = np.lib.format.read_array_header_1_0(file)
            start = file.tell()
            end = file.seek(int(np.prod(shape)) * kind.itemsize, 1)
            out[level_name] = data[start:end].view(kind).reshape(shape)
    return out


class Trie:
    """A model's files, mapped into memory: words by range, pairs by shard."""

    def __init__(self, folder: str, words: dict[int, str], pairs: dict[int, str], power: int, tokens: int, distinct: int):
        self.words = {k: load(folder, name, WORD_LEVELS) for k, name in words.items()}
        self.pairs = {k: load(folder, name, PAIR_LEVELS) for k, name in pairs.items()}
        self.power, self.tokens, self.distinct = power, tokens, distinct

    @staticmethod
    def _by_file(files: dict[int, dict[str, np.ndarray]], numbers: np.ndarray):
        order = np.argsort(numbers, kind="stable")
        found, heads = np.unique(numbers[order], return_index=True)
        for number, own in zip(found.tolist(), np.split(order, heads[1:])):
            if number in files:
                yield own, files[number]

    def score(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token after the first two: its count in the training texts, and base and model log10 probabilities."""
        words, place = distinct(run)
        count, left = np.zeros(len(words), np.int64), np.zeros(len(words))
        for own, levels in self._by_file(self.words, word_range(words, self.power)):
            at = find(levels, "word", words[own])
            own, at = own[at >= 0], at[at >= 0]
            count[own] = levels["count"][at]
            left[own] = -LOG_STEP * levels["left"][at]
        base = np.log((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))
        pairs, pair = distinct(place[:-1] * len(words) + place[1:])
        u, w = pairs // len(words), pairs % len(words)
        p, nexts = np.exp(left[u] + base[w]), short(words)
        shard, entry, pair_left = shard_of(words[u], nexts[w], self.power), np.full(len(pairs), -1), np.zeros(len(pairs))
        for own, levels in self._by_file(self.pairs, shard):
            above, under = np.unique(u[own], return_inverse=True)
            at = find(levels, "word", words[above])[under]
            own, at = own[at >= 0], at[at >= 0]
            at = find(levels, "next", below(at, nexts[w[own]]))
            own, at = own[at >= 0], at[at >= 0]
            p[own] += (1 - DISCOUNT) * np.exp(LOG_STEP * levels["count"][at]) / count[u[own]]
            entry[own], pair_left[own] = at, -LOG_STEP * levels["left"][at]
        triples, triple = distinct(pair[:-1] * len(words) + place[2:])
        above, w = triples // len(words), triples % len(words)
        nearer = np.empty(len(triples), np.int64)
        nearer[triple] = pair[1:]
        q = np.exp(pair_left[above]) * p[nearer]
        for own, levels in self._by_file(self.pairs, np.where(entry[above] >= 0, shard[above], -1)):
            at = find(levels, "third", below(entry[above[own]], nexts[w[own]]))
            own, at = own[at >= 0], at[at >= 0]
            q[own] += np.exp(-LOG_STEP * levels["seen"][at])
        return count[place[2:]], base[place[2:]] / np.log(10), np.log10(np.minimum(q, 1))[triple]


def word_range(words: np.ndarray, power: int) -> np.ndarray:
    """Which file holds each word's own count: a quarter as many as there are shards of pairs."""
    return (words >> np.uint64(WORD_BITS - max(0, power - 2))).astype(np.int64)


def train(docs: DataFrame, text: str = "text") -> tuple[tuple, int, int]:
    """Build the trie from all texts, in files of the shared folder.

    Returns what finds the files, the number of training tokens and of distinct tokens.  Counts are
    added up within blocks of text before they meet in their shard.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    power = (size // SHARD_BYTES).bit_length()
    folder = new_work_dir(spark, "trie")

    def count(batches):
        zipped = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            before = np.array([END, START], np.uint64)
            for tokens, _ in token_blocks(batch["text"]):
                run = np.concatenate((before, tokens))
                before = run[-2:]
                words, nexts = run[:-2], short(run[1:-1])
                keys, counts = merge([shard_of(words, nexts, power), words, nexts, short(run[2:])], np.ones(len(words), np.uint32))
                shards, words, *others = keys
                columns = {k: v.astype(np.uint32) for k, v in zip(("nexts", "thirds", "counts"), (*others, counts))}
                found, heads = np.unique(shards, return_index=True)
                for shard, start, end in zip(found, heads, np.append(heads[1:], len(shards))):
                    known, times = np.unique(words[start:end], return_counts=True)
                    row = {"shard": [shard], "words": [pack(known)], "times": [pack(times)]}
                    yield pd.DataFrame(row | {k: [zipped(v[start:end].tobytes())] for k, v in columns.items()})

    def column(frame: pd.DataFrame, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, frame[name])), kind)

    def build_pairs(frame: pd.DataFrame) -> pd.DataFrame:
        nexts, thirds = (column(frame, name, np.uint32).astype(np.uint64) for name in ("nexts", "thirds"))
        words = np.repeat(unpack(frame["words"], np.uint64), unpack(frame["times"], np.int64))
        levels, *sums = pair_levels(words, nexts, thirds, column(frame, "counts", np.uint32).astype(np.int64))
        name = store(folder, levels)
        found, heads = np.unique(word_range(sums[0], power), return_index=True)
        parts = [[pack(p) for p in np.split(s, heads[1:])] for s in sums]
        return pd.DataFrame({"part": found, "shard": frame["shard"].iloc[0], "name": name, "words": parts[0], "counts": parts[1], "seen": parts[2]})

    def build_words(frame: pd.DataFrame) -> pd.DataFrame:
        known, place = np.unique(unpack(frame["words"], np.uint64), return_inverse=True)
        total, seen = (np.bincount(place, unpack(frame[name], np.float64)) for name in ("counts", "seen"))
        name = store(folder, level("word", known, WORD_BITS) | {"count": total.astype(np.int64), "left": quantise(1 - seen / total)})
        real = known != START
        return pd.DataFrame({"part": frame["part"].iloc[:1], "name": name, "tokens": int(total[real].sum()), "distinct": int(real.sum())})

    pairs = cut_lineage(
        docs.select(F.col(text).cast("binary").alias("text"))
        .mapInPandas(count, "shard int, words binary, times binary, nexts binary, thirds binary, counts binary")
        .groupBy("shard")
        .applyInPandas(build_pairs, "part int, shard int, name string, words binary, counts binary, seen binary")
    )
    # one row per file
    words = pairs.groupBy("part").applyInPandas(build_words, "part int, name string, tokens long, distinct long").collect()
    shards = {r["shard"]: r["name"] for r in pairs.select("shard", "name").distinct().collect()}
    files = (folder, {r["part"]: r["name"] for r in words}, shards, power)
    return files, sum(r["tokens"] for r in words), sum(r["distinct"] for r in words)


def with_scores(docs: DataFrame, model: tuple[tuple, int, int], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities of the text).

    A text's tokens are its words and one end.  ``base_score`` sums smoothed single-word
    probabilities, ``score`` those of each word after the two before it.  Null counts as empty.
    """
    files, tokens, distinct = model

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = Trie(*files, tokens, distinct)
        for texts in batches:
            out, rest, before = [], np.zeros(4), np.array([END, START], np.uint64)
            for block, ends in token_blocks(texts):
                run = np.concatenate((before, block))
                count, base, full = trie.score(run)
                before = run[-2:]
                values = np.stack((np.ones(len(block)), count > 0, base, full))
                sums = np.cumsum(np.where(block == START, 0, values), axis=1)
                edges = np.concatenate((np.zeros((4, 1)), sums[:, ends - 1]), axis=1)
                each = np.diff(edges, axis=1)
                if len(ends):
                    each[:, 0] += rest
                    rest = np.zeros(4)
                rest = rest + sums[:, -1] - edges[:, -1]
                out.append(each)
            n_tokens, n_known, base, full = np.concatenate(out, axis=1) if out else np.zeros((4, 0))
            yield pd.DataFrame({"n_tokens": n_tokens.astype(int), "n_known": n_known.astype(int), "base_score": base, "score": full})

    names_out = ("n_tokens", "n_known", "base_score", "score")
    return docs.withColumn("_score", score(F.col(text).cast("binary"))).withColumns({c: F.col(f"_score.{c}") for c in names_out}).drop("_score")
