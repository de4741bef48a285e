"""Document fingerprints from content words that follow common words.

A signature is the chain of the next content words after a common word (or a run of them).  Prose
has many, menus and lists few, so the set of signatures describes what a page says.  Sets are
compared by Jaccard similarity; sizes that differ too much are ruled out first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut_lineage

# Common words of English, German, French and Spanish after which signatures start.
ANCHORS = (
    "the a an of and to in is was be it that this for on with as are at by from or not which were has have "
    "der die das den dem des ein eine einen einer und ist von zu mit auf im für nicht sich als auch "
    "le la les un une du et est que qui dans pour pas sur au aux ce par plus avec ne se "
    "el los las una y en es por con para del al lo como su o"
).split()
MARK = "\u0001"
CHAIN_WORDS = 2


def signatures(text: str | Column, chain_words: int = CHAIN_WORDS) -> Column:
    """Sorted distinct 32-bit hashes of a text's signatures.

    A text without common words has one signature, the text itself; so has null, as the empty text.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.split(F.lower(text), r"[\s\p{Punct}]+")
    marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(ANCHORS), F.lit(MARK)).otherwise(w)), " ")
    # what follows each run of common words, up to the next run; possessive, as long runs would overflow the stack
    runs = F.split(marked, f"(?:{MARK} ?)++")

    def chains(runs: Column) -> Column:
        def chain(run: Column, at: Column) -> Column:
            ahead = [F.coalesce(F.get(runs, at + k), F.lit("")) for k in range(1, chain_words)]
            return F.hash(F.substring_index(F.concat(run, *ahead), " ", chain_words))

        found = F.slice(F.transform(runs, chain), F.lit(2), F.greatest(F.size(runs) - 1, F.lit(0)))
        return F.when(F.size(runs) > 1, F.array_sort(F.array_distinct(found))).otherwise(F.array(F.hash(text)))

    # through an array of one, so that the runs are worked out once and not for each chain
    return F.get(F.transform(F.array(runs), chains), F.lit(0))


def as_text(found: str | Column) -> Column:
    """A signature set as text: 8 hex digits for each, in order."""
    found = F.col(found) if isinstance(found, str) else found
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: str | Column, b: str | Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 if their sizes alone rule out ``at_least``."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(
        F.least(F.size(a), F.size(b)) < F.greatest(F.size(a), F.size(b)) * at_least, F.lit(0.0)
    ).otherwise(shared / (F.size(a) + F.size(b) - shared))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs (a, b, likeness) of different signature sets at least ``threshold`` alike.

    Documents with equal sets are represented by their smallest key.  Sets are partitioned by
    length so that alike sets lie in one partition or in neighbouring ones, and meet only on the
    rarest signatures that alike sets must share.
    """
    found = docs.select(F.col(key).alias("key"), signatures(text).alias("sigs"))
    sets = cut_lineage(found.groupBy("sigs").agg(F.min("key").alias("key")).filter("key is not null"))
    each = sets.select("key", F.size("sigs").alias("size"), F.explode("sigs").alias("sig"))
    often = each.groupBy("sig").agg(F.count("*").alias("often"))
    by_rarity = each.join(often, "sig").groupBy("key", "size").agg(
        F.array_sort(F.collect_list(F.struct("often", "sig"))).alias("ranked")
    )
    # lengths from 1 / threshold to 1 times each other differ by one partition at most
    step = F.floor(F.log(F.col("size")) / F.log(F.lit(1 / threshold)))
    needed = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9).cast("int") + 1
    prefix = by_rarity.select("key", step.alias("part"), F.explode(F.slice("ranked", F.lit(1), needed)).alias("s")).select(
        "key", "part", "s.sig"
    )
    left = prefix.select(F.col("key").alias("a"), F.explode(F.array("part", F.col("part") + 1)).alias("part"), "sig", F.col("part").alias("own"))
    right = prefix.select(F.col("key").alias("b"), "part", "sig")
    pairs = left.join(right, ["part", "sig"]).filter((F.col("own") < F.col("part")) | (F.col("a") < F.col("b"))).select("a", "b").distinct()
    a, b = (sets.select(F.col("key").alias(n), F.col("sigs").alias(f"{n}_sigs")) for n in "ab")
    return (
        pairs.join(a, "a").join(b, "b").withColumn("likeness", likeness("a_sigs", "b_sigs", threshold))
        .filter(F.col("likeness") >= threshold)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness")
    )
