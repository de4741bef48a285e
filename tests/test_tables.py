"""Keyed tables: winner rules, copy-on-write upserts, tombstones, replays and split invariance."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.operators.merge import merge_upsert
from tidemark.plans import landed
from tidemark.plans.inputs import release_table_spec
from tidemark.session import new_work_dir, table_path
from tidemark.sinks.table import read_snapshot, read_stored, register_table, remove_rows, sync_partitions, upsert_table
from tidemark.sources.landed import scan_landed
from tidemark.spec import TableSpec

ROW = "k string, day date, ts long, p int, o long, v string, op string"
D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def spec_for(spark, name, **kw):
    work = new_work_dir(spark, f"test-{name}")
    base = dict(name=name, path=f"{work}/{name}", keys=("k",), ordering=("ts",), tiebreak=("p", "o"))
    base.update(kw)
    return TableSpec(**base)


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_ties_go_to_the_later_position_and_nulls_lose(spark):
    df = spark.createDataFrame(
        [("a", D1, 5, 0, 1, "old", "u"), ("a", D1, 5, 0, 2, "new", "u"), ("b", D1, None, 0, 9, "null", "u"), ("b", D1, 1, 0, 3, "one", "u")],
        ROW,
    )
    out = latest_per_key(df, ["k"], ["ts"], ["p", "o"])
    assert rows_of(out, "k", "v") == [("a", "new"), ("b", "one")]


def test_upsert_rules(spark):
    spec = spec_for(spark, "rules", partition_by=("day",))
    first = spark.createDataFrame([("a", D1, 10, 0, 1, "x", "c"), ("a", D2, 20, 0, 2, "y", "u"), ("b", D1, 10, 0, 3, "z", "c")], ROW)
    upsert_table(spark, first, spec)
    # An older late change, a newer change with a null column, and a new key.
    second = spark.createDataFrame([("a", D1, 5, 0, 9, "late", "u"), ("b", D1, 11, 0, 10, None, "u"), ("c", D2, 1, 0, 11, "n", "c")], ROW)
    result = upsert_table(spark, second, spec)
    table = read_stored(spark, spec)
    assert rows_of(table, "k", "day", "v") == [("a", D1, "x"), ("a", D2, "y"), ("b", D1, None), ("c", D2, "n")]
    assert sorted(result.touched) == [(D1,), (D2,)]


def test_only_touched_partitions_are_rewritten(spark):
    spec = spec_for(spark, "touched", partition_by=("day",))
    upsert_table(spark, spark.createDataFrame([("a", D1, 1, 0, 1, "x", "c"), ("b", D2, 1, 0, 2, "y", "c")], ROW), spec)

    def files():
        return set(read_stored(spark, spec).inputFiles())

    before = files()
    upsert_table(spark, spark.createDataFrame([("a", D1, 2, 0, 3, "x2", "u")], ROW), spec)
    after = files()
    day2 = {f for f in before if "day=2026-03-02" in f}
    assert day2 and day2 <= after
    assert not ({f for f in before if "day=2026-03-01" in f} & after)


def test_replay_and_empty_batch_change_nothing(spark):
    spec = spec_for(spark, "replay", partition_by=("day",))
    batch = spark.createDataFrame([("a", D1, 1, 0, 1, "x", "c"), ("a", D1, 1, 0, 1, "x", "c"), ("b", D2, 3, 1, 7, "y", "u")], ROW)
    upsert_table(spark, batch, spec)
    first = rows_of(read_stored(spark, spec), "k", "day", "ts", "v")
    upsert_table(spark, batch, spec)
    result = upsert_table(spark, batch.limit(0), spec)
    assert result.empty_batch
    assert rows_of(read_stored(spark, spec), "k", "day", "ts", "v") == first


def test_deletes_are_tombstones(spark):
    spec = spec_for(spark, "deletes", delete_when="op = 'd'")
    upsert_table(spark, spark.createDataFrame([("a", D1, 10, 0, 1, "x", "c"), ("b", D1, 10, 0, 2, "y", "c")], ROW), spec)
    upsert_table(spark, spark.createDataFrame([("a", D1, 20, 0, 3, None, "d")], ROW), spec)
    assert rows_of(read_snapshot(spark, spec), "k") == [("b",)]
    # An older late update does not bring the key back.
    upsert_table(spark, spark.createDataFrame([("a", D1, 15, 0, 4, "late", "u")], ROW), spec)
    assert rows_of(read_snapshot(spark, spec), "k") == [("b",)]
    # A newer insert does.
    upsert_table(spark, spark.createDataFrame([("a", D1, 30, 0, 5, "back", "c")], ROW), spec)
    assert rows_of(read_snapshot(spark, spec), "k", "v") == [("a", "back"), ("b", "y")]


def test_deleting_a_partitions_only_row_leaves_it_empty(spark):
    spec = spec_for(spark, "only-row", partition_by=("day",), delete_when="op = 'd'")
    upsert_table(spark, spark.createDataFrame([("a", D1, 1, 0, 1, "x", "c"), ("b", D2, 1, 0, 2, "y", "c")], ROW), spec)
    upsert_table(spark, spark.createDataFrame([("a", D1, 2, 0, 3, None, "d")], ROW), spec)
    snap = read_snapshot(spark, spec)
    assert snap.where(F.col("day") == D1).count() == 0
    assert rows_of(snap, "k") == [("b",)]


def test_merge_keeps_schema_drift(spark):
    stored = spark.createDataFrame([("a", D1, 1, 0, 1, "x", "c")], ROW)
    batch = spark.createDataFrame([("b", D1, 2, 0, 2, "y", "c", "new")], ROW + ", extra string")
    spec = TableSpec(name="drift", path="unused", keys=("k",), ordering=("ts",), partition_by=("day",), tiebreak=("p", "o"))
    merged = merge_upsert(stored, batch, spec)
    assert rows_of(merged, "k", "extra") == [("a", None), ("b", "new")]


def test_schema_drift_on_disk_and_in_catalog(spark):
    spec = spec_for(spark, "drift_disk", partition_by=("day",))
    r1 = upsert_table(spark, spark.createDataFrame([("a", D1, 1, 0, 1, "x", "c")], ROW), spec)
    register_table(spark, spec, r1.schema)
    r2 = upsert_table(spark, spark.createDataFrame([("b", D2, 2, 0, 2, "y", "c", "new")], ROW + ", extra string"), spec)
    register_table(spark, spec, r2.schema)
    assert "extra" in spark.table(spec.qualified_name).columns
    assert rows_of(read_stored(spark, spec), "k", "extra") == [("a", None), ("b", "new")]
    assert sorted(r[0] for r in sync_partitions(spark, spec).collect()) == ["day=2026-03-01", "day=2026-03-02"]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_or_order_of_the_log_gives_the_same_table(spark, small_tables_dir, seed):
    log = scan_landed(spark, table_path(small_tables_dir, "release_log"))
    whole_spec = release_table_spec(f"{new_work_dir(spark, 'whole')}/t", name=f"whole_{seed}")
    landed.load_landed(spark, log, whole_spec, register=False)
    expected = rows_of(read_stored(spark, whole_spec), "ts_date", "oid", "ts_ms", "op", "kafka_offset")

    rng = random.Random(seed)
    parts = log.withColumn("_part", (F.rand(seed) * 3).cast("int"))
    order = list(range(3))
    rng.shuffle(order)
    split_spec = release_table_spec(f"{new_work_dir(spark, 'split')}/t", name=f"split_{seed}")
    for i in order:
        landed.load_landed(spark, parts.where(F.col("_part") == i).drop("_part"), split_spec, register=False)
    landed.load_landed(spark, log, split_spec, register=False)
    assert rows_of(read_stored(spark, split_spec), "ts_date", "oid", "ts_ms", "op", "kafka_offset") == expected


def test_catalog_name_of_a_table_with_tombstones_hides_them(spark):
    spec = spec_for(spark, "tomb_view", partition_by=("day",), delete_when="op = 'd'")
    r = upsert_table(spark, spark.createDataFrame([("a", D1, 1, 0, 1, "x", "c"), ("b", D1, 1, 0, 2, "y", "c")], ROW), spec)
    register_table(spark, spec, r.schema, r.touched)
    r = upsert_table(spark, spark.createDataFrame([("a", D1, 2, 0, 3, None, "d")], ROW), spec)
    register_table(spark, spec, r.schema, r.touched)
    assert rows_of(spark.table(spec.qualified_name), "k") == [("b",)]
    assert "_deleted" not in spark.table(spec.qualified_name).columns
    assert spark.table(spec.storage_name).count() == 2


def test_literal_and_joined_partition_filters_give_the_same_table(spark, monkeypatch):
    from tidemark.sinks import table as sink

    batches = [
        [("a", D1, 10, 0, 1, "x", "c"), ("a", D2, 20, 0, 2, "y", "u"), ("b", None, 10, 0, 3, "z", "c")],
        [("a", D1, 5, 0, 9, "late", "u"), ("b", None, 11, 0, 10, None, "u"), ("c", D2, 1, 0, 11, "n", "c")],
    ]
    results = []
    for literal_limit in (2000, 0):
        monkeypatch.setattr(sink, "LITERAL_PARTITION_LIMIT", literal_limit)
        spec = spec_for(spark, f"paths_{literal_limit}", partition_by=("day",))
        for rows in batches:
            upsert_table(spark, spark.createDataFrame(rows, ROW), spec)
        results.append(rows_of(read_stored(spark, spec), "k", "day", "ts", "v"))
    assert results[0] == results[1]
    assert results[0] == [("a", D1, 10, "x"), ("a", D2, 20, "y"), ("b", None, 11, None), ("c", D2, 1, "n")]


def test_unpartitioned_table_is_published_without_its_storage_buckets(spark):
    spec = spec_for(spark, "flat_keys")
    r = upsert_table(spark, spark.createDataFrame([("a", D1, 1, 0, 1, "x", "c"), ("b", D2, 1, 0, 2, "y", "c")], ROW), spec)
    register_table(spark, spec, r.schema, r.touched)
    published = spark.table(spec.qualified_name)
    assert "_bucket" not in published.columns
    assert rows_of(published, "k", "v") == [("a", "x"), ("b", "y")]


def test_keys_are_rejected_with_a_reason(spark):
    from tidemark.operators.keys import composite_key, record_key

    df = spark.createDataFrame([("a", "x"), (None, "x"), ("  ", "x"), ("b", None)], "k string, c string")
    valid, rejected = record_key(df, "k", reject_blank=True)
    assert rows_of(valid, "k") == [("a",), ("b",)]
    assert rows_of(rejected, "reject_reason") == [("empty_k",), ("null_k",)]
    valid, rejected = composite_key(df, ["c", "k"])
    assert rows_of(valid, "k", "c") == [("  ", "x"), ("a", "x")]
    assert rows_of(rejected, "reject_reason") == [("null_c",), ("null_k",)]


def test_a_record_that_changes_partition_moves(spark):
    spec = spec_for(spark, "moving", partition_by=("day",), unique_across_partitions=True)
    upsert_table(spark, spark.createDataFrame([("a", D1, 1, 0, 1, "x", "c"), ("b", None, 1, 0, 2, "y", "c")], ROW), spec)
    upsert_table(spark, spark.createDataFrame([("a", D2, 5, 0, 3, "moved", "u"), ("b", D2, 5, 0, 4, "moved", "u")], ROW), spec)
    assert rows_of(read_stored(spark, spec), "k", "day", "v") == [("a", D2, "moved"), ("b", D2, "moved")]
    upsert_table(spark, spark.createDataFrame([("a", D1, 2, 0, 5, "late", "u")], ROW), spec)
    assert rows_of(read_stored(spark, spec), "k", "day", "v") == [("a", D2, "moved"), ("b", D2, "moved")]


def test_removed_rows_leave_the_files_and_other_partitions_stay(spark):
    spec = spec_for(spark, "removal", partition_by=("day",))
    rows = [("a", D1, 1, 0, 1, "x", "c"), ("a", D2, 1, 0, 2, "y", "c"), ("b", D2, 1, 0, 3, "z", "c"), ("c", None, 1, 0, 4, "w", "c")]
    upsert_table(spark, spark.createDataFrame(rows, ROW), spec)
    files = {r["day"]: r["f"] for r in read_stored(spark, spec).select("day", F.col("_metadata.file_path").alias("f")).collect()}
    gone = spark.createDataFrame([("a",)], "k string")
    assert set(remove_rows(spark, gone, spec)) == {(D1,), (D2,)}
    assert rows_of(read_stored(spark, spec), "k", "day") == [("b", D2), ("c", None)]
    assert remove_rows(spark, gone, spec) == []
    assert read_stored(spark, spec).where("k = 'c'").select("_metadata.file_path").first()[0] == files[None]


@pytest.mark.parametrize("folder", ["plain", "a folder"])
def test_rows_leave_partitions_whatever_their_names(spark, folder):
    names = ["in use", "a:b", "50%", "it's", "x=y/z", "back\\slash", "é 100%25"]
    row = "k string, day string, ts long, p int, o long, v string, op string"
    spec = spec_for(spark, "names", partition_by=("day",), unique_across_partitions=True)
    spec = dataclasses.replace(spec, path=f"{spec.path}/{folder}/table")
    upsert_table(spark, spark.createDataFrame([(f"moved{d}", d, 1, 0, 1, "v", "c") for d in names] + [(f"gone{d}", f"{d}2", 1, 0, 1, "v", "c") for d in names], row), spec)
    result = upsert_table(spark, spark.createDataFrame([(f"moved{d}", "new", 2, 0, 2, "v", "u") for d in names], row), spec)
    register_table(spark, spec, result.schema, result.touched, replace=True)
    remove_rows(spark, spark.createDataFrame([(f"gone{d}",) for d in names], "k string"), spec)
    assert rows_of(read_stored(spark, spec), "k", "day") == sorted((f"moved{d}", "new") for d in names)
    result = upsert_table(spark, spark.createDataFrame([("k", "it's", 3, 0, 3, "v", "u")], row), spec)
    register_table(spark, spec, result.schema, result.touched, replace=True)
    assert spark.table(spec.qualified_name).where("k = 'k'").count() == 1


def test_columns_widen_and_other_type_changes_are_refused(spark):
    spec = spec_for(spark, "widening", partition_by=("day",))

    def load(k, day, amount, kind):
        batch = spark.createDataFrame([(k, day, 1, 0, 1, amount)], ROW.split(", v")[0] + f", amount {kind}")
        result = upsert_table(spark, batch, spec)
        register_table(spark, spec, result.schema, result.touched)

    load("a", D1, 3, "long")
    load("b", D2, 2.5, "double")
    assert rows_of(read_stored(spark, spec), "k", "amount") == [("a", 3.0), ("b", 2.5)]
    assert rows_of(spark.table(spec.qualified_name), "k", "amount") == [("a", 3.0), ("b", 2.5)]
    with pytest.raises(ValueError, match="amount"):
        load("c", D2, "x", "string")
    assert rows_of(read_stored(spark, spec), "k") == [("a",), ("b",)]


def test_a_partition_gets_files_by_its_size_and_is_scanned_once(spark):
    spec = spec_for(spark, "files", partition_by=("day",))
    rows = spark.range(0, 4000, numPartitions=8).select(
        F.col("id").cast("string").alias("k"), F.date_add(F.lit(D1), (F.col("id") % 20).cast("int")).alias("day"),
        F.lit(1).cast("long").alias("ts"), F.lit(0).alias("p"), F.col("id").alias("o"),
    )
    for _ in range(2):
        upsert_table(spark, rows, spec)
        assert read_stored(spark, spec).select("_metadata.file_path").distinct().count() == 20
