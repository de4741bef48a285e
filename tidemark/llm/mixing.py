"""Mixing sources to target weights.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources alike)
and 1 (natural shares).  Bisection finds the smallest exponent that keeps the mixture within a
target entropy and a repetition limit.  The weights are then realised as a stream of blocks: every
block holds each source in proportion to its weight, and has a random order of its own.
"""

from __future__ import annotations

from math import ceil, exp, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import cut_lineage

# Rows of the corpus per slice of the random order; within a slice rows are ordered in one task.
SLICE_ROWS = 1000
# Exponents tried per pass over the source table, and passes: sixteenfold narrowing, five times.
SECTIONS, PASSES = 16, 5


def mixing_exponent(sources: DataFrame, target_entropy: float | None, max_repeats: float | None) -> float:
    """Smallest exponent in [0, 1] whose weights keep both limits.

    ``sources`` has one row per source with its token share in ``share``.  Entropy (in nats) and
    repetitions both fall as the exponent grows, so each pass keeps the section in which the
    limits start to hold.  If even natural shares exceed the entropy, the result is 1.
    """
    spread = sources.agg(F.max("share"), F.min("share")).first()
    if spread[0] is None:
        return 1.0
    width = log(spread[0] / spread[1])

    def fits(exponent: float, total: float, weighted_logs: float) -> bool:
        entropy = log(total) - exponent * weighted_logs / total
        return (target_entropy is None or entropy <= target_entropy) and (
            max_repeats is None or exp((1 - exponent) * width) <= max_repeats
        )

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        points = [low + (high - low) * k / SECTIONS for k in range(SECTIONS)]
        sums = sources.agg(
            *[f(F.pow("share", F.lit(a))) for a in points for f in (F.sum, lambda w: F.sum(w * F.log("share")))]
        ).first()
        good = [a for k, a in enumerate(points) if fits(a, sums[2 * k], sums[2 * k + 1])]
        if good and good[0] == low:
            return low
        step = (high - low) / SECTIONS
        high = good[0] if good else high
        low = high - step
    return high


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = 2.0,
    target_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """A training stream in which the sources have their target weights.

    Returns the rows of ``docs``, repeated as the weights ask, with ``n_tokens`` (white-space
    words, one at least), ``mix_weight`` (the source's share of the stream), ``mix_pass`` (from 0),
    ``mix_block`` and ``mix_order``; sorting by the last two gives the stream.  Without a
    ``budget`` (tokens of the whole stream) every document occurs at least once.  With one, each
    source stops when its part is used up.  Null sources form one source with the empty name.
    Columns of the same names are replaced.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    tokens = F.greatest(F.lit(1), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+"))).cast("long")
    rows = docs.select(
        F.struct("*").alias("own"),
        F.col(key).alias("_key"),
        tokens.alias("n_tokens"),
        name.alias("_source"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("_draw"),
    )
    slices = max(1, ceil(docs.count() / SLICE_ROWS))
    # the draws' order cut into equal ranges
    rows = rows.withColumn("_slice", F.floor((F.col("_draw") / 2.0**64 + 0.5) * slices))
    parts = cut_lineage(rows.groupBy("_source", "_slice").agg(F.sum("n_tokens").alias("size")))
    per_source = parts.groupBy("_source").agg(F.sum("size").alias("tokens"))
    total = parts.agg(F.sum("size")).first()[0] or 1
    shares = cut_lineage(per_source.withColumn("share", F.col("tokens") / total))
    exponent = mixing_exponent(shares, target_entropy, max_repeats)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    weights = shares.withColumn("mix_weight", F.pow("share", F.lit(exponent)) / norm)
    if budget is None:
        stream = ceil(weights.agg(F.max(F.col("tokens") / F.col("mix_weight"))).first()[0] or 0)
        quota = F.greatest("tokens", F.round(F.col("mix_weight") * stream).cast("long"))
    else:
        stream, quota = budget, F.round(F.col("mix_weight") * budget).cast("long")
    blocks = max(1, ceil(stream / block_tokens))
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = parts.withColumn("_start", F.coalesce(F.sum("size").over(before), F.lit(0))).join(
        weights.withColumn("_quota", quota).withColumnRenamed("tokens", "_tokens").drop("share"), "_source"
    ).drop("size")
    earlier = Window.partitionBy("_source", "_slice").orderBy("_draw", "_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    passes = F.sequence(F.lit(0), F.ceil(F.col("_quota") / F.col("_tokens")).cast("int"))
    added = ("n_tokens", "mix_weight", "mix_pass", "mix_block", "mix_order")
    own = [F.col("own")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return (
        placed.join(plan, ["_source", "_slice"])
        .withColumn("mix_pass", F.explode(passes))
        .withColumn("_place", F.col("mix_pass") * F.col("_tokens") + F.col("_start") + F.col("_within"))
        .filter("_place < _quota")
        .select(
            *own,
            "n_tokens",
            "mix_weight",
            "mix_pass",
            F.floor(F.col("_place") / F.col("_quota") * blocks).alias("mix_block"),
            F.xxhash64("mix_pass", "_draw").alias("mix_order"),
        )
    )
