"""Documents rebuilt from patches and schemas merged day by day, against plain folds (all documents are made up)."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from tidemark.operators.patches import apply_change, rebuild_documents
from tidemark.operators.schema_summary import document_kinds, merged_type, summarise
from tidemark.plans import documents, flatten
from tidemark.session import new_work_dir

PATHS = ["a", "a.b", "a.b.c", "d", "d.0", "d.3", "d.1.x", "é", "e.f"]
LOG = (
    "oid string, ts_ms long, kafka_partition int, kafka_offset long, op string, after string, "
    "updateDescription struct<removedFields: array<string>, updatedFields: string, truncatedArrays: array<struct<field: string, size: int>>>"
)


def test_patches_in_any_order_of_arrival_match_a_fold(spark):
    rng, rows, state = random.Random(4), [], {}
    values = [1, 2.5, "x", None, {"b": {"c": 1}}, [1, {"x": 2}, 3, 4], {}, []]
    for n in range(900):
        oid, kind = f"k{rng.randrange(12)}", rng.random()
        after = json.dumps({p: rng.choice(values) for p in ("a", "d")}) if kind < 0.1 else rng.choice([None, None, "[1]", '{"cut'])
        patch = None
        if kind >= 0.15:
            removed, cut, updated = [rng.choice(PATHS)] if kind < 0.4 else None, ("d", rng.randrange(3)), {rng.choice(PATHS): rng.choice(values)}
            patch = (removed, json.dumps(updated, ensure_ascii=False), [cut] if kind > 0.8 else [])
        op = "d" if 0.1 <= kind < 0.12 else "u"
        rows.append((oid, n // 3 or None, 0, n, op, after, patch))
        if op == "d":
            state.pop(oid, None)
        elif kind < 0.1:
            state[oid] = json.loads(after)
        elif patch and oid in state:
            for path in patch[0] or []:
                apply_change(state[oid], 0, path, None)
            for field, size in patch[2]:
                apply_change(state[oid], 1, field, size)
            for path, value in json.loads(patch[1]).items():
                apply_change(state[oid], 2, path, value)
    shuffled = rng.sample(rows, len(rows)) + rows[:50]
    built = rebuild_documents(spark.createDataFrame(shuffled, LOG), "oid", ("ts_ms", "kafka_partition", "kafka_offset"))
    assert {r["oid"]: json.loads(r["document"]) for r in built.collect()} == state and state


def test_arrays_are_cut_beside_other_changes_of_the_same_documents(spark):
    whole = json.dumps({"d": [1, 2, 3], "a": 0})
    rows = [(oid, 1, 0, n, "c", whole, None) for n, oid in enumerate("xyz")]
    rows += [(oid, 2, 0, 9 + n, "u", None, (["a"], json.dumps({"b": n}), [("d", n)])) for n, oid in enumerate("xyz")]
    built = rebuild_documents(spark.createDataFrame(rows, LOG).coalesce(1), "oid", ("ts_ms", "kafka_partition", "kafka_offset"))
    assert {r["oid"]: json.loads(r["document"]) for r in built.collect()} == {oid: {"d": [1, 2, 3][:n], "b": n} for n, oid in enumerate("xyz")}


def test_changes_of_single_fields():
    document = {"a": 1, "d": [1, 2]}
    for kind, path, value in [(2, "a.b", 5), (2, "d.3", "x"), (0, "d.0", None), (0, "no.such", None), (1, "a", 0), (2, "d.x", 1), (2, "n.0", 7)]:
        apply_change(document, kind, path, value)
    assert document == {"a": {"b": 5}, "d": [None, 2, None, "x"], "n": {"0": 7}}


def test_summaries_of_parts_merge_to_that_of_the_whole(spark):
    texts = ['{"a": 1, "b": [1, {"c": null}], "A": true}', '{"a": 2.0, "b": [{"c": "x"}], "big": 99999999999999999999}', '{"a": {"x": 5.0}}', "[1]", '{"cut', None, "{}", '{"n": NaN}']
    whole = {("a", "bigint"), ("a", "double"), ("a", "struct"), ("a.x", "double"), ("b", "array"), ("b[]", "bigint"), ("b[]", "struct"),
             ("b[].c", "string"), ("A", "boolean"), ("big", "double")}
    parts = [summarise(spark.createDataFrame([(t,) for t in some], "t string"), "t") for some in (texts[:3], texts[2:])]
    merged = parts[0].union(parts[1]).distinct()
    assert {tuple(r) for r in merged.collect()} == whole == set().union(*[document_kinds(t) for t in texts if t])
    types = {r["path"]: r["t"] for r in merged.groupBy("path").agg(merged_type(F.collect_set("kind")).alias("t")).collect()}
    assert types["a"] == "string" and types["b[]"] == "string" and types["big"] == "double"


def test_schema_changes_end_at_the_schema_of_all_documents(spark, small_tables_dir):
    changes = [r.asDict() for r in documents.document_schema_changes(spark, small_tables_dir).collect()]
    last = {}
    for r in sorted(changes, key=lambda r: r["land_day"]):
        assert last.get((r["topic"], r["path"])) == r["old_type"] != r["new_type"]
        last[r["topic"], r["path"]] = r["new_type"]
    log = spark.read.parquet(f"{small_tables_dir}/release_log.parquet")
    types = summarise(log, "after", ["topic"]).groupBy("topic", "path").agg(merged_type(F.collect_set("kind")).alias("t"))
    assert {(r["topic"], r["path"]): r["t"] for r in types.collect()}.items() <= last.items()


def test_decimals_become_text_and_stay_apart_from_whole_numbers(spark):
    work = new_work_dir(spark, "test-decimals")
    days = [['{"_id": {"$oid": "a"}, "amount": 3.0}', '{"_id": {"$oid": "b"}, "amount": 2.5, "slot": 4}'], ['{"_id": {"$oid": "c"}, "amount": "x"}'], ['{"_id": {"$oid": "d"}, "amount": 7}']]
    row = "topic string, kafka_partition int, kafka_offset long, ts_ms long, op string, after string, land_day string"
    rows = [("t", 0, 10 * d + i, 86_400_000 * d + i, "c", text, f"2026-03-0{d + 1}") for d, own in enumerate(days) for i, text in enumerate(own)]
    log = spark.createDataFrame(rows, row)
    spec = flatten.flattened_spec(f"{work}/flat", "flat_decimals")
    for day in ("2026-03-01", "2026-03-02", "2026-03-03"):
        flatten.flatten_day(spark, log, day, spec)
    table = spark.table(spec.qualified_name)
    assert {(r["oid"], r["amount"], r["slot"]) for r in table.collect()} == {("a", "3.0", None), ("b", "2.5", 4), ("c", "x", None), ("d", "7", None)}
