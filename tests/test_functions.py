"""Column expressions on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.json import json_to_map, json_to_struct, parsed_ok
from tidemark.functions.time import epoch_ms_to_date, epoch_ms_to_day_string, mongo_date_to_timestamp
from tidemark.operators.documents import RELEASE_DOC_DDL, envelope_oid, key_oid, referral, text_oid


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_epoch_days_are_exact(spark):
    values = [1704153599999, 1704153600000, -1, 0, None, 86_400_000 * 20000 - 1]
    got = one_column(spark, values, "t long", epoch_ms_to_date(F.col("t")))
    assert got[:5] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(1969, 12, 31), dt.date(1970, 1, 1), None]
    assert got[5] == dt.date(1970, 1, 1) + dt.timedelta(days=19999)
    text = one_column(spark, [1704153600000], "t long", epoch_ms_to_day_string(F.col("t")))
    assert text == ["2024-01-02"]


def test_object_id_rules(spark):
    docs = [
        '{"_id": {"$oid": "abc"}, "x": 1}',
        '{"_id": "abc"}',
        '{"_id": {"oid": "abc"}}',
        '{"_id": {"$oid": "abc"}, "x": [1, ',  # made up for the test: a truncated document
        None,
        '{"_id": {"$OID": "abc"}}',
    ]
    assert one_column(spark, docs, "d string", text_oid(F.col("d"))) == ["abc", None, None, None, None, None]


def test_key_and_preimage_ids(spark):
    df = spark.createDataFrame(
        [('{"id": "{\\"$oid\\": \\"k1\\"}"}', None, '{"_id": {"$oid": "b1"}}')], "k string, a string, b string"
    )
    row = df.select(key_oid("k").alias("k"), envelope_oid("a", "b").alias("e")).first()
    assert row["k"] == "k1" and row["e"] == "b1"


def test_json_to_map_values(spark):
    df = spark.createDataFrame([('{"a": 1.50, "b": {"c": [1, 2]}, "d": null, "e": "x"}',), ("{bad",)], "d string")
    rows = df.select(json_to_map("d").alias("m")).collect()
    assert rows[0]["m"] == {"a": "1.5", "b": '{"c":[1,2]}', "d": None, "e": "x"}
    assert rows[1]["m"] is None


def test_typed_parse_keeps_other_fields_on_type_clash(spark):
    df = spark.createDataFrame([('{"q": "7", "s": "x"}',), ('{"q": 7',), ("[1, 2]",)], "d string")
    parsed = df.select(json_to_struct("d", "q bigint, s string").alias("p"), "d")
    rows = parsed.select("p.q", "p.s", parsed_ok(F.col("d"), F.col("p")).alias("ok")).collect()
    assert (rows[0]["q"], rows[0]["s"], rows[0]["ok"]) == (None, "x", True)
    assert rows[1]["ok"] is False and rows[2]["ok"] is False


def test_mongo_dates(spark):
    docs = ['{"c": {"$date": 1704067207179}}', '{"c": {"$date": "x"}}', '{"c": 5}', "{}"]
    df = spark.createDataFrame([(d,) for d in docs], "d string").select(
        json_to_struct("d", "c struct<`$date`: variant>").alias("p")
    )
    got = [r[0] for r in df.select(F.unix_millis(mongo_date_to_timestamp(F.col("p.c")))).collect()]
    assert got == [1704067207179, None, None, None]


def test_referral_takes_first_message_only(spark):
    docs = [
        '{"metadata": {"metadata": {"entry": [{"changes": [{"value": {"messages": ['
        '{"referral": {"body": "one", "source_id": "ad-1"}}, {"referral": {"body": "two", "source_id": "ad-2"}}]}}]}]}}}',
        '{"metadata": {"metadata": {"entry": []}}}',
        '{"metadata": {"metadata": {"entry": [{"changes": [{"value": {"messages": [{"type": "text"}]}}]}]}}}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "d string").withColumn("doc", json_to_struct("d", RELEASE_DOC_DDL))
    got = [(r[0], r[1]) for r in df.select(referral("doc").getField("body"), referral("doc").getField("source_id")).collect()]
    assert got == [("one", "ad-1"), (None, None), (None, None)]


def test_day_partitions_from_epoch_units(spark):
    from tidemark.operators.keys import partition_by_timestamp

    df = spark.createDataFrame([(1704153599999, 1704153599, 1704193200000000, -1)], "ms long, s long, us long, neg long")
    row = (
        partition_by_timestamp(df, "ms")
        .transform(lambda d: partition_by_timestamp(d, "s", unit="s"))
        .transform(lambda d: partition_by_timestamp(d, "us", unit="us", fmt="yyyy/MM/dd HH"))
        .transform(lambda d: partition_by_timestamp(d, "neg"))
        .first()
    )
    assert (row["ms_day"], row["s_day"], row["us_day"], row["neg_day"]) == ("2024-01-01", "2024-01-01", "2024/01/02 11", "1969-12-31")
    assert row["ms"] == 1704153599999
