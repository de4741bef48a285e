"""Benchmark decontamination: word windows of benchmark items found inside documents.

An item is cut into windows of consecutive words.  A window can only occur where its rarest
shingle occurs, so each window is looked up by that one shingle alone (for exact containment the
necessary prefix has length one).  The place of the shingle in the window gives the place of the
window in the document; bounds on length and position, then a comparison of all its words decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut_lineage, text_digest

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if one word in so many, or more, is hit.
WORDS_PER_HIT = 20
# Windows broadcast at a time (about 300 bytes each); a larger benchmark takes several passes.
WINDOWS_PER_PASS = 100_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and letters parts words; other characters belong to them.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str) -> F.Column:
    """Lower-cased (A-Z only) words of a text column; an empty array for null."""
    return F.filter(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), NO_WORD), lambda w: w != "")


def _shingle(column: str, at: F.Column, width: int) -> F.Column:
    return F.xxhash64(*[F.get(F.col(column), at + k) for k in range(width)])


def item_windows(items: DataFrame, size: int, item: str, text: str) -> DataFrame:
    """Distinct windows per item; an item shorter than a window is one window, one without words has none."""
    return (
        items.select(F.col(item).cast("string").alias("item_id"), words(text).alias("w"))
        .filter(F.size("w") > 0)
        .select("item_id", "w", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("w") - size))).alias("at"))
        .select("item_id", F.slice("w", F.col("at") + 1, size).alias("window"))
        .distinct()
        .withColumn("width", F.least(F.lit(SHINGLE_WORDS), F.size("window")))
    )


def window_occurrences(
    docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Every place where an item's window occurs: (key, start, length, item_id)."""
    windows = cut_lineage(item_windows(items, size, item, text))
    bounds = windows.groupBy("width").count().collect()  # one row per shingle width, three at most
    tokens = docs.select(key, words(text).alias("words"))
    found = []
    for width, number in sorted(map(tuple, bounds)):
        places = windows.filter(F.col("width") == width).select(
            "item_id", "window", F.explode(F.sequence(F.lit(0), F.size("window") - width)).alias("offset")
        ).withColumn("shingle", _shingle("window", F.col("offset"), width))
        passes = -(-number // WINDOWS_PER_PASS)
        for part in range(passes):
            own = places if passes == 1 else places.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == part)
            positions = tokens.select(key, "words", F.posexplode("words").alias("at", "word")).withColumn(
                "shingle", _shingle("words", F.col("at"), width)
            )
            wanted = own.select("shingle").distinct()
            often = positions.join(F.broadcast(wanted), "shingle", "left_semi").groupBy("shingle").agg(F.count("*").alias("n"))
            # a window with a shingle that no document has cannot occur at all
            ranked = cut_lineage(
                own.join(often, "shingle", "left")
                .groupBy("item_id", "window")
                .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
                .filter("rarest.n > 0")
                .select("item_id", "window", "rarest.offset", "rarest.shingle")
            )
            start, length = F.col("at") - F.col("offset"), F.size("window")
            found.append(
                positions.join(F.broadcast(ranked), "shingle")
                .filter((start >= 0) & (start + length <= F.size("words")))
                .filter(F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
                .select(key, start.alias("start"), length.alias("length"), "item_id")
            )
    if not found:
        return docs.select(key).limit(0).selectExpr(f"`{key}`", "0 start", "0 length", "'' item_id")
    return reduce(DataFrame.unionByName, found)


def _passages(rows: DataFrame, items: DataFrame, size: int, item: str, item_text: str) -> DataFrame:
    """Add to rows of (row, text, ...) what ``contamination`` returns; equal ``row`` means equal text."""
    hits = window_occurrences(rows, items.select(item, F.col(item_text).alias("text")), size, "row", "text", item)
    runs = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], s["stop"]).alias("end"),
        ),
        lambda acc: acc["n"].cast("long"),
    )
    per_row = hits.groupBy("row").agg(runs.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    counted = rows.withColumn("n_words", F.size(words("text")).cast("long")).drop("text")
    return counted.join(per_row, "row", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))


def _row(key: str, text: str) -> F.Column:
    """Tells rows apart by key and text, as keys may be missing or repeated."""
    return F.concat_ws(" ", F.col(key).cast("string"), F.hex(text_digest(text)))


IS_CONTAMINATED = f"n_hit > 0 AND n_hit * {WORDS_PER_HIT} >= n_words"


def contamination(
    docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """How much of each document consists of benchmark passages, one row per input row.

    Returns (key, n_words, n_hit, n_items, items_sha256, contaminated): words of the document,
    words inside any window occurrence, items with an occurring window, the digest of those items'
    ids (sorted as strings, comma-joined), and whether hit words make up at least a twentieth.
    Null texts have no words and are clean.  Every row is judged by its own text, also where keys are
    null or repeated.  An empty benchmark leaves everything clean.
    """
    rows = docs.select(F.col(key).alias("key"), _row(key, text).alias("row"), F.col(text).alias("text"))
    return _passages(rows, items, size, item, text).select(
        F.col("key").alias(key),
        "n_words",
        "n_hit",
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.expr(IS_CONTAMINATED).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Documents without those that ``contamination`` marks; columns stay as they are, whatever their names."""
    row = _row(key, text).alias("row")
    marked = _passages(docs.select(row, F.col(text).alias("text")), items, size, item, text).filter(IS_CONTAMINATED)
    return docs.select(F.struct("*").alias("own"), row).join(marked.select("row").distinct(), "row", "left_anti").select("own.*")
