"""Order-dependent computations per key that stay balanced when one key is hot.

A plain window partitioned by the key sorts every row of a key in one task, so a key holding a
third of the rows becomes a third of the job in a single task.  These helpers split each key's
rows into ordered buckets, do the row-level work per (key, bucket), and stitch buckets together
through a small per-(key, bucket) summary, whose per-key window only sees one row per bucket.
Results are exact.

A row's bucket follows from the row alone, so every branch of a plan agrees on it whatever the
number of rows or partitions.  By default it is the hour of the first ordering column; a caller may
pass a finer or coarser bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

HOUR_MS = 3_600_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_order_buckets(df: DataFrame, order: Sequence[str], bucket: Column | None) -> DataFrame:
    """Add ``_bucket_n``, non-decreasing along ``order``; nulls, which come first, get the lowest.

    Without a bucket column it is the hour of the first ordering column, a timestamp or epoch
    milliseconds.  Rows ordered by another type share one bucket.
    """
    if bucket is None:
        kind = df.schema[order[0]].dataType
        if isinstance(kind, TimestampType):
            bucket = F.floor(F.unix_millis(order[0]) / HOUR_MS)
        elif isinstance(kind, NumericType):
            bucket = F.floor(F.col(order[0]) / HOUR_MS)
        else:
            bucket = F.lit(0)
    return df.withColumn("_bucket_n", F.coalesce(bucket.cast("long"), F.lit(-(2**63))))


def stitch(rows: DataFrame, summary: DataFrame, part: Sequence[str]) -> DataFrame:
    """Join the per-bucket summary to its rows; null keys meet null keys.

    The summary grows with the rows, so it is never sent through the driver.
    """
    names = {c: f"_summary_{c}" for c in part}
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()])
    return rows.join(summary.withColumnsRenamed(names).hint("merge"), same, "left").drop(*names.values())


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    value: str,
    out: str = "next_value",
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order`` (null for the last).

    A given ``bucket`` must never decrease along ``order`` within a key (for example the hour
    of the ordering time when ordering by time first); None buckets by hour.
    """
    keys, order = list(keys), list(order)
    b = with_order_buckets(df, order, bucket)
    part = keys + ["_bucket_n"]
    w_in = Window.partitionBy(*part).orderBy(*_cols(order))
    rows = b.withColumns(
        {"_next_in": F.lead(F.col(value)).over(w_in), "_last_in": F.lead(F.lit(True)).over(w_in).isNull()}
    )
    firsts = b.groupBy(*part).agg(F.min_by(F.col(value), F.struct(*_cols(order))).alias("_first"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket_n")
    firsts = firsts.withColumn("_next_bucket_first", F.lead("_first").over(w_b)).drop("_first")
    joined = stitch(rows, firsts, part)
    result = F.when(F.col("_last_in"), F.col("_next_bucket_first")).otherwise(F.col("_next_in"))
    return joined.withColumn(out, result).drop("_next_in", "_last_in", "_next_bucket_first", "_bucket_n")


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    value: str,
    out: str = "max_before",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key in ``order``.

    Null when no earlier row has a value.  A given ``bucket`` must never decrease along
    ``order``; None buckets by hour.
    """
    keys, order = list(keys), list(order)
    b = with_order_buckets(df, order, bucket)
    part = keys + ["_bucket_n"]
    w_in = Window.partitionBy(*part).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    rows = b.withColumn("_max_in", F.max(F.col(value)).over(w_in))
    per_bucket = b.groupBy(*part).agg(F.max(F.col(value)).alias("_bucket_max"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket_n").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_max_prev", F.max("_bucket_max").over(w_b)).drop("_bucket_max")
    joined = stitch(rows, per_bucket, part)
    return joined.withColumn(out, F.greatest(F.col("_max_in"), F.col("_max_prev"))).drop("_max_in", "_max_prev", "_bucket_n")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, bucket_width: int = 1 << 16, out: str = "median") -> DataFrame:
    """Exact median of an integral ``value`` per key, without gathering a key's rows in one task.

    A histogram of value ranges per key (a partial aggregate) locates the range holding the two
    middle ranks; inside those ranges rows are counted per distinct value (again a partial
    aggregate, so repeated values collapse before the shuffle) and the middle values are found
    by a running count over at most ``bucket_width`` distinct values.  The median of an even
    count is the mean of the two middle values.
    """
    keys = list(keys)
    v = F.col(value).cast("long")
    rows = df.where(v.isNotNull()).select(*_cols(keys), v.alias("_v"), F.floor(v / bucket_width).alias("_b"))
    hist = rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumns({"_end": F.sum("_c").over(w), "_n": F.sum("_c").over(Window.partitionBy(*keys))})
    hist = hist.withColumn("_start", F.col("_end") - F.col("_c"))
    middle = F.array(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))
    targets = hist.select(*_cols(keys), "_b", "_start", "_end", F.explode(middle).alias("_k")).where(
        (F.col("_k") >= F.col("_start")) & (F.col("_k") < F.col("_end"))
    )
    targets = targets.select(*_cols(keys), "_b", (F.col("_k") - F.col("_start")).alias("_local"))
    wanted = rows.join(targets.select(*keys, "_b").distinct(), keys + ["_b"], "left_semi")
    counts = wanted.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    wv = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_upto", F.sum("_vc").over(wv))
    counts = counts.withColumn("_from", F.col("_upto") - F.col("_vc"))
    picked = counts.join(targets, keys + ["_b"]).where((F.col("_local") >= F.col("_from")) & (F.col("_local") < F.col("_upto")))
    return picked.groupBy(*keys).agg(F.avg("_v").alias(out))


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    value: str,
    out: str = "previous_value",
    flag: str = "has_previous",
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``, and ``flag``: whether
    there is a previous row (so a null previous value is told apart from none).

    A given ``bucket`` must never decrease along ``order`` within a key; None buckets by hour.
    """
    keys, order = list(keys), list(order)
    b = with_order_buckets(df, order, bucket)
    part = keys + ["_bucket_n"]
    w_in = Window.partitionBy(*part).orderBy(*_cols(order))
    rows = b.withColumns({"_prev_in": F.lag(F.col(value)).over(w_in), "_first_in": F.lag(F.lit(True)).over(w_in).isNull()})
    lasts = b.groupBy(*part).agg(F.max_by(F.col(value), F.struct(*_cols(order))).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket_n")
    lasts = lasts.withColumns(
        {"_prev_bucket_last": F.lag("_last").over(w_b), "_prev_bucket": F.lag(F.lit(True)).over(w_b).isNotNull()}
    ).drop("_last")
    joined = stitch(rows, lasts, part)
    return (
        joined.withColumns(
            {
                out: F.when(F.col("_first_in"), F.col("_prev_bucket_last")).otherwise(F.col("_prev_in")),
                flag: F.when(F.col("_first_in"), F.col("_prev_bucket")).otherwise(F.lit(True)),
            }
        )
        .drop("_prev_in", "_first_in", "_prev_bucket_last", "_prev_bucket", "_bucket_n")
    )
