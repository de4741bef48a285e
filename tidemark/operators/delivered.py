"""Which records of a topic have been taken in, as runs of offsets.

A run ``[start, end)`` stands for every offset between, so what is kept grows with the gaps in a
partition and not with its records.  Work on single records is dealt out by spans of offsets, which
keeps a partition that holds most of the records from being handled in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = 1 << 20


def _span(offset: Column) -> Column:
    return F.floor(offset / SPAN)


def merge_runs(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Runs (``start``, ``end``) per partition, joined where they touch or overlap."""
    before = Window.partitionBy(*by).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*by).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    numbered = runs.select(*by, "start", "end", apart.alias("_apart")).withColumn("_run", F.sum("_apart").over(upto))
    return numbered.groupBy(*by, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run")


def offset_runs(records: DataFrame, by: Sequence[str], offset: str) -> DataFrame:
    """The runs of offsets that a set of records covers, repeats included."""
    rows = records.select(*by, F.col(offset).cast("long").alias("_at")).distinct().withColumn("_span", _span(F.col("_at")))
    place = F.row_number().over(Window.partitionBy(*by, "_span").orderBy("_at"))
    runs = rows.withColumn("_run", F.col("_at") - place).groupBy(*by, "_span", "_run")
    return merge_runs(runs.agg(F.min("_at").alias("start"), (F.max("_at") + 1).alias("end")), by)


def undelivered(records: DataFrame, seen: DataFrame, by: Sequence[str], offset: str) -> DataFrame:
    """Records whose offset lies in none of the runs ``seen``."""
    spans = F.explode(F.sequence(_span(F.col("start")), _span(F.col("end") - 1)))
    known = seen.select(*[F.col(c).alias(f"_seen_{c}") for c in by], "start", "end", spans.alias("_span"))
    same = [records[c] == known[f"_seen_{c}"] for c in by]
    inside = (F.col(offset) >= F.col("start")) & (F.col(offset) < F.col("end"))
    return records.join(known, [*same, _span(records[offset]) == known["_span"], inside], "left_anti")
