"""Skew-safe ordered steps against plain per-key windows, on rows with a hot key, ties and nulls."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import exact_median, max_before, next_value, previous_value


def rows(seed: int = 7, n: int = 3000):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # One hot key holds about a third of the rows.
        key = "hot" if rng.random() < 0.34 else f"k{rng.randint(0, 40)}"
        t = rng.randint(0, 50) * 1_000_000 + rng.choice([0, 0, 17])
        value = None if rng.random() < 0.05 else rng.randint(-5, 500)
        out.append((key, t, i, value))
    return out


SCHEMA = "k string, t long, o long, v long"


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("by_hour", [True, False])
def test_next_value_matches_lead(spark, by_hour):
    df = spark.createDataFrame(rows(), SCHEMA)
    bucket = None if by_hour else F.floor(F.col("t") / 7_000_000)
    got = next_value(df, ["k"], ["t", "o"], bucket, "t", out="nxt")
    want = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t", "o")))
    assert collect(got, "k", "o", "nxt") == collect(want, "k", "o", "nxt")


@pytest.mark.parametrize("by_hour", [True, False])
def test_previous_value_matches_lag(spark, by_hour):
    df = spark.createDataFrame(rows(3), SCHEMA)
    w = Window.partitionBy("k").orderBy("t", "o")
    bucket = None if by_hour else F.floor(F.col("t") / 5_000_000)
    got = previous_value(df, ["k"], ["t", "o"], bucket, "v", out="prv", flag="has")
    want = df.withColumns({"prv": F.lag("v").over(w), "has": F.lag(F.lit(True)).over(w).isNotNull()})
    assert collect(got, "k", "o", "prv", "has") == collect(want, "k", "o", "prv", "has")


@pytest.mark.parametrize("by_hour", [True, False])
def test_max_before_matches_running_max(spark, by_hour):
    df = spark.createDataFrame(rows(5), SCHEMA)
    w = Window.partitionBy("k").orderBy("t", "o").rowsBetween(Window.unboundedPreceding, -1)
    bucket = None if by_hour else F.floor(F.col("t") / 3_000_000)
    got = max_before(df, ["k"], ["t", "o"], bucket, "v", out="m")
    want = df.withColumn("m", F.max("v").over(w))
    assert collect(got, "k", "o", "m") == collect(want, "k", "o", "m")


def test_exact_median_matches_percentile(spark):
    # Repeated values included: each row counts.
    df = spark.createDataFrame(rows(11) + rows(11)[:500], SCHEMA)
    got = exact_median(df, ["k"], "v", bucket_width=16)
    want = df.where("v is not null").groupBy("k").agg(F.percentile("v", 0.5).alias("median"))
    assert collect(got, "k", "median") == collect(want, "k", "median")


def test_ordered_steps_agree_with_windows_on_many_small_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        made = [(k, None if o % 97 == 0 else t, o, v, "x" * (o % 50)) for k, t, o, v in rows(11, 20_000)]
        df = spark.createDataFrame(made, SCHEMA + ", extra string").repartition(16)
        w = Window.partitionBy("k").orderBy("t", "o")
        want = df.withColumns(
            {"n": F.lead("t").over(w), "p": F.lag("v").over(w), "m": F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))}
        )
        for got, name in (
            (next_value(df, ["k"], ["t", "o"], None, "t", out="n"), "n"),
            (previous_value(df, ["k"], ["t", "o"], None, "v", out="p"), "p"),
            (max_before(df, ["k"], ["t", "o"], None, "v", out="m"), "m"),
        ):
            pairs = got.select("o", F.col(name).alias("got")).join(want.select("o", F.col(name).alias("want")), "o")
            assert pairs.count() == len(made)
            assert pairs.filter(~F.col("got").eqNullSafe(F.col("want"))).count() == 0, name
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_summaries_are_joined_without_the_driver(spark, capsys):
    rows = spark.range(100).selectExpr("id % 5 AS k", "id * 1000000 AS t")
    max_before(rows, ["k"], ["t"], None, "t").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
