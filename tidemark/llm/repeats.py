"""Removal of long byte strings that an earlier document already has.

Every string of ``length`` bytes is a truncated suffix, so equal ones are neighbours in a suffix
array.  Sorting all suffixes of a corpus is out of reach, and needless:

1. A string is filed under the smallest hash among its short substrings.  Equal strings have equal
   smallest hashes, and neighbouring strings mostly share theirs, so they travel as one block.
2. Hashes that only one place in the corpus has are ruled out through a bitmap of fixed size.  It
   only saves work: a bit set by chance costs a comparison.
3. Blocks meet by hash, and their suffixes are ordered by deep-shallow sorting: a multikey sort on
   machine words down to a shallow depth, then blind tries for groups that still agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut_lineage
from tidemark.session import ship_by_value

ship_by_value(__name__)

LENGTH = 50
SUBSTRING = 20
# Bytes of text handled at a time in a task, and bytes of the corpus per group of the two shuffles.
PIECE, GROUP = 1 << 19, 1 << 20
# Bytes of blocks that a task gathers before it sends them on; more of them compress better.
GATHERED = 8 << 20
# Bits of the bitmap of repeated hashes, as a power of two: 16 MB.
BITMAP_POWER = 27
SHALLOW_WORDS = 2
# The bits of a hash that tell repeated hashes apart.
HASH_MASK = np.uint64(0xFFFFFFFFFF000000)

_MIX = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def smallest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each start, the smallest hash of a ``SUBSTRING``-byte string inside the next ``length`` bytes."""
    one = _MIX[data]
    factors = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
    join = lambda a, b, shift, f: a[: len(a) - shift] * f + b[shift:]
    two = join(one, one, 1, factors[0])
    four = join(two, two, 2, factors[1])
    eight = join(four, four, 4, factors[2])
    sixteen = join(eight, eight, 8, factors[3])
    h = sixteen[: len(data) - SUBSTRING + 1] * factors[4] + four[16 : 16 + len(data) - SUBSTRING + 1]
    h ^= h >> np.uint64(31)
    h *= factors[0]
    h ^= h >> np.uint64(29)
    span, reach = length - SUBSTRING + 1, 1
    while reach * 2 <= span:
        h = np.minimum(h[:-reach], h[reach:])
        reach *= 2
    rest = span - reach
    low = np.minimum(h[: len(h) - rest], h[rest:]) if rest else h
    # the smallest of many hashes is small; spread the values again, so that groups are even
    low = (low ^ (low >> np.uint64(32))) * factors[1]
    return low ^ (low >> np.uint64(32))


def blocks(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts that share their smallest hash: (hash, first start, number of starts).

    ``ends`` holds where each text in ``data`` ends; no string crosses an end.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    low = smallest_hashes(data, length)
    inside = np.ones(len(low) + length, bool)
    for end in ends:
        inside[max(0, end - length + 1) : end] = False
    inside = inside[: len(low)]
    new = np.ones(len(low) + 1, bool)
    new[1:-1] = (low[1:] != low[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    starts, counts = edges[:-1], np.diff(edges)
    real = inside[starts]
    return low[starts[real]], starts[real], counts[real]


def pieces(batch: pa.RecordBatch, length: int):
    """Texts of (id, mark, text) rows packed into pieces of about ``PIECE`` bytes: (data, ends, id, mark and offset of each part).

    A longer text is cut into parts that overlap by ``length - 1`` bytes, so each string is in one.
    """
    held, size = [], 0
    for i, m, value in zip(*batch.columns):
        i, m, text = i.as_py(), m.as_py(), value.as_py()
        for at in range(0, max(1, len(text) - length + 1), PIECE):
            part = text[at : at + PIECE + length - 1]
            if len(part) >= length:
                held.append((part, i, m, at))
                size += len(part)
            if size >= PIECE:
                yield _packed(held)
                held, size = [], 0
    if held:
        yield _packed(held)


def _packed(held: list):
    parts, ids, marks, offsets = zip(*held)
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(ids, np.int64), np.array(marks, np.int64), np.array(offsets, np.int64)


def _planes(values: np.ndarray) -> bytes:
    """Sorted numbers byte by byte, highest bytes first, which compresses well; the lowest three are 0."""
    return np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(5, -1)
    return np.concatenate((planes, np.zeros((3, planes.shape[1]), np.uint8))).T.copy().view(">u8").ravel().astype(np.uint64)


def _bytes_at(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given ranges of ``data``, one after another."""
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    return data[np.arange(len(shift)) + shift]


def string_classes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Class number of the ``length``-byte string at each start; equal strings have equal numbers."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))

    def refine(group: np.ndarray, key: np.ndarray) -> np.ndarray:
        order = np.lexsort((key, group))
        g, k = group[order], key[order]
        out = np.empty(len(group), np.int32)
        out[order] = np.cumsum(np.concatenate(([0], (g[1:] != g[:-1]) | (k[1:] != k[:-1]))), dtype=np.int32)
        return out

    # shallow: multikey sort, eight bytes as one character
    group = np.zeros(len(starts), np.int32)
    for depth in range(SHALLOW_WORDS):
        word = np.zeros(len(starts), np.uint64)
        for b in range(8):
            word = (word << np.uint64(8)) | padded[starts + 8 * depth + b]
        group = refine(group, word)
    # deep: one level of every group's blind trie at a time.  A group's first string is its path;
    # the others leave it at their first difference, and go on with those that leave alike.
    depth = 8 * SHALLOW_WORDS
    open_ = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)
    fresh = int(group.max(initial=0)) + 1
    while len(open_):
        _, first, inverse = np.unique(group[open_], return_index=True, return_inverse=True)
        path, own = starts[open_[first]][inverse], starts[open_]
        leaves = np.full(len(open_), length)
        todo = np.arange(len(open_))
        for at in range(depth, length):
            same = data[own[todo] + at] == data[path[todo] + at]
            leaves[todo[~same]] = at
            todo = todo[same]
        away = np.flatnonzero(leaves < length)
        if not len(away):
            break
        branch = leaves[away] * 256 + data[own[away] + leaves[away]].astype(np.int64)
        group[open_[away]] = fresh + refine(group[open_[away]], branch)
        fresh = int(group.max()) + 1
        open_ = open_[away]
    return np.unique(group, return_inverse=True)[1]


def covered_runs(data: np.ndarray, begins: np.ndarray, counts: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings that a smaller document has too, as runs: (block, first string in it, strings).

    Block i has ``counts[i]`` strings, the first at ``begins[i]`` of ``data``, and ``docs[i]`` is the
    smallest document that has the block.
    """
    block = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    within = np.arange(len(block), dtype=np.int32) - np.repeat((np.cumsum(counts) - counts).astype(np.int32), counts)
    group = string_classes(data, begins.astype(np.int32)[block] + within, length)
    lowest = np.full(int(group.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, docs[block])
    hit = np.flatnonzero(docs[block] > lowest[group])
    new = np.ones(len(hit) + 1, bool)
    new[1:-1] = (np.diff(hit) != 1) | (np.diff(block[hit]) != 0)
    edges = np.flatnonzero(new)
    heads = hit[edges[:-1]] if len(hit) else hit
    return block[heads], within[heads], np.diff(edges)[: len(heads)]


def repeated_spans(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """Byte spans that earlier documents have: (key, mark, spans), several rows per document.

    ``mark`` is the text's hash, and ``spans`` packs (start, stop) pairs.
    """
    rows = docs.filter(F.col(key).isNotNull() & (F.octet_length(text) >= length)).select(
        F.col(key).cast("long").alias("id"), F.hash(text).cast("long").alias("mark"), F.col(text).cast("binary").alias("text")
    )
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    power = min(BITMAP_POWER - 3, max(0, (total // GROUP).bit_length()))
    groups, shift = 1 << power, np.uint64(64 - power) if power else None
    group_of = lambda h: (h >> shift).astype(np.int64) if power else np.zeros(len(h), np.int64)

    def hashes(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        held: list[np.ndarray] = []

        def sent():
            values = np.sort(np.concatenate([np.zeros(0, np.uint64), *held]))
            held.clear()
            cuts = np.searchsorted(group_of(values), np.arange(groups + 1))
            full = np.flatnonzero(np.diff(cuts))
            data = [pack(_planes(values[cuts[g] : cuts[g + 1]])) for g in full]
            return pa.RecordBatch.from_pydict({"part": pa.array(full, pa.int32()), "data": pa.array(data, pa.binary())})

        for batch in batches:
            for data, ends, *_ in pieces(batch, length):
                low, starts, _ = blocks(data, ends, length)
                doc = np.searchsorted(ends, starts, side="right")
                low &= HASH_MASK
                order = np.lexsort((doc, low))
                low, doc = low[order], doc[order]
                once = np.concatenate(([True], (np.diff(doc) != 0) | (low[1:] != low[:-1])))[: len(low)]
                # once per text; a second text in this piece settles that the hash repeats
                values, times = np.unique(low[once], return_counts=True)
                held += [values, values[times > 1]]
                if sum(map(len, held)) * 8 >= GATHERED:
                    yield sent()
        yield sent()

    def repeated_bits(frame: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        values, times = np.unique(np.concatenate([_from_planes(unpack(d)) for d in frame["data"]]), return_counts=True)
        bits = np.zeros(1 << (BITMAP_POWER - power), np.uint8)
        bits[((values[times > 1] >> np.uint64(64 - BITMAP_POWER)) & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
        return pd.DataFrame({"part": frame["part"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    segments = rows.mapInArrow(hashes, "part int, data binary").groupBy("part").applyInPandas(repeated_bits, "part int, bits binary")
    bitmap = np.zeros(1 << (BITMAP_POWER - 3), np.uint8)
    for segment in segments.toLocalIterator():  # together as large as the bitmap, whatever the corpus
        size = len(segment["bits"])
        bitmap[segment["part"] * size : (segment["part"] + 1) * size] = np.frombuffer(segment["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def contents(batches):
        pack = zstandard.ZstdCompressor(level=3).compress
        tables: dict[int, list] = {}
        strings: dict[int, list] = {}

        def sent():
            whole = {
                "part": pa.array(list(tables), pa.int32()),
                "blocks": pa.array([pack(np.concatenate(t, axis=1).tobytes()) for t in tables.values()], pa.binary()),
                "data": pa.array([pack(b"".join(strings[g])) for g in tables], pa.binary()),
            }
            tables.clear()
            strings.clear()
            return pa.RecordBatch.from_pydict(whole)

        size = 0
        for batch in batches:
            for data, ends, ids, marks, offsets in pieces(batch, length):
                low, starts, counts = blocks(data, ends, length)
                bit = (low >> np.uint64(64 - BITMAP_POWER)).astype(np.int64)
                known = (shared.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                low, starts, counts = low[known], starts[known], counts[known]
                part, raw = group_of(low), data.tobytes()
                content = np.fromiter(
                    map(xxhash.xxh64_intdigest, (raw[a:b] for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist()))), np.uint64, len(low)
                ).view(np.int64)
                order = np.lexsort((content, part))
                part, content, starts, counts = part[order], content[order], starts[order], counts[order]
                doc = np.searchsorted(ends, starts, side="right")
                begins = np.concatenate(([0], ends[:-1]))
                # copies within the piece share one copy of the bytes
                first = np.concatenate(([True], (np.diff(content) != 0) | (np.diff(part) != 0)))[: len(part)]
                table = np.stack((ids[doc], marks[doc], starts - begins[doc] + offsets[doc], counts, content, first))
                cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))) if len(part) else [0]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    own = a + np.flatnonzero(first[a:b])
                    tables.setdefault(int(part[a]), []).append(table[:, a:b])
                    found = _bytes_at(data, starts[own], counts[own] + length - 1).tobytes()
                    strings.setdefault(int(part[a]), []).append(found)
                    size += len(found)
                if size >= GATHERED:
                    yield sent()
                    size = 0
        yield sent()

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        tables = [np.frombuffer(unpack(t), np.int64).reshape(6, -1) for t in frame["blocks"]]
        data = np.frombuffer(b"".join(map(unpack, frame["data"])), np.uint8)
        firsts = np.concatenate([t[3:5, t[5] == 1] for t in tables], axis=1)
        begins = np.cumsum(firsts[0] + length - 1) - (firsts[0] + length - 1)
        known, first = np.unique(firsts[1], return_index=True)
        ids, marks, starts, counts, content, _ = np.concatenate(tables, axis=1)
        del tables
        content = np.searchsorted(known, content)
        lowest = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(lowest, content, ids)
        block, at, strings = covered_runs(data, begins[first], firsts[0][first], lowest, length)
        # all but the smallest document of a block lose it whole; that one loses the runs found
        later = np.flatnonzero(ids > lowest[content])
        least = np.flatnonzero(ids == lowest[content])
        runs = np.bincount(block, minlength=len(known))
        own = runs[content[least]]
        run = np.arange(own.sum()) + np.repeat((np.cumsum(runs) - runs)[content[least]] - (np.cumsum(own) - own), own)
        owner, begin = np.concatenate((later, np.repeat(least, own))), np.concatenate((np.zeros(len(later), int), at[run]))
        begin = begin + starts[owner]
        spans = np.stack((begin, begin + np.concatenate((counts[later], strings[run])) + length - 1), axis=1)
        order = np.lexsort((marks[owner], ids[owner]))
        i, m, spans = ids[owner][order], marks[owner][order], spans[order]
        cuts = np.flatnonzero(np.concatenate(([True], (i[1:] != i[:-1]) | (m[1:] != m[:-1]), [True]))) if len(i) else np.zeros(1, int)
        return pd.DataFrame({"id": i[cuts[:-1]], "mark": m[cuts[:-1]], "spans": [spans[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

    return rows.mapInArrow(contents, "part int, blocks binary, data binary").groupBy("part").applyInPandas(
        compare, "id long, mark long, spans binary"
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept``, the text's bytes without strings that a document with a smaller key has.

    Every byte covered by such a string of ``length`` UTF-8 bytes goes; strings are judged on the
    texts as given.  ``n_removed`` counts removed bytes, ``n_spans`` the gaps they leave.  Null texts
    count as empty.  Rows with a null key stay whole and remove nothing, and rows with equal keys
    do not affect each other.
    """
    found = cut_lineage(repeated_spans(docs, length, key, text))
    per_text = found.groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark")).agg(F.collect_list("spans").alias("_spans"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for data, packed in zip(texts, spans):
            data = data or b""
            if packed is None or not len(packed):
                out.append((data, 0, 0))
                continue
            runs = np.frombuffer(b"".join(packed), np.int64).reshape(-1, 2)
            runs = runs[np.argsort(runs[:, 0], kind="stable")]
            reach = np.maximum.accumulate(runs[:, 1])
            head = np.concatenate(([True], runs[1:, 0] > reach[:-1]))
            starts, stops = runs[head, 0], reach[np.concatenate((head[1:], [True]))]
            kept = b"".join(data[a:b] for a, b in zip([0, *stops.tolist()], [*starts.tolist(), len(data)]))
            out.append((kept, len(data) - len(kept), len(starts)))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    joined = docs.join(per_text, (F.col(key).cast("long") == F.col("_id")) & (F.hash(text) == F.col("_mark")), "left")
    done = joined.withColumn("_cut", cut(F.col(text).cast("binary"), "_spans"))
    return done.withColumns({c: F.col(f"_cut.{c}") for c in ("kept", "n_removed", "n_spans")}).drop("_cut", "_id", "_mark", "_spans")
