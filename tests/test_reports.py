"""Approximate reports within their stated error, and document maps against Python's JSON reader."""

from __future__ import annotations

import json
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from tidemark.plans import fields, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_percentiles_have_ranks_within_one_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    got = {r["ts_date"]: r for r in reports.consumer_lag_percentiles(spark, tables_dir).collect()}
    con = duckdb.connect()
    delays = con.sql(
        f"""SELECT CAST(epoch_ms(ts_ms) AS DATE) d, list(epoch_ms(kafka_ts) - ts_ms ORDER BY epoch_ms(kafka_ts) - ts_ms) v
            FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM
                  read_parquet('{os.path.join(tables_dir, "release_log.parquet")}') WHERE ts_ms IS NOT NULL)
            GROUP BY 1"""
    ).fetchall()
    assert set(got) == {d for d, _ in delays}
    for day, values in delays:
        n = len(values)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            value = got[day][name]
            lo = sum(1 for v in values if v < value)
            hi = sum(1 for v in values if v <= value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (day, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_documents_within_five_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    got = {(r["collection"], r["ts_date"]): r["n_docs"] for r in reports.distinct_documents_per_day_approx(spark, tables_dir).collect()}
    con = duckdb.connect()
    exact = con.sql(
        f"""SELECT source.collection, CAST(epoch_ms(ts_ms) AS DATE),
                   count(DISTINCT json_extract_string(json_extract_string(kafka_key, '$.id'), '$."$oid"'))
            FROM (SELECT * FROM read_parquet('{os.path.join(tables_dir, "release_log.parquet")}')
                  UNION ALL SELECT * FROM read_parquet('{os.path.join(tables_dir, "request_log.parquet")}'))
            WHERE ts_ms IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert set(got) == {(c, d) for c, d, _ in exact}
    for c, d, n in exact:
        assert abs(got[(c, d)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_maps_match_pythons_reading(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    got = {}
    for r in fields.json_to_map_fields(spark, tables_dir).collect():
        got.setdefault((r["kafka_partition"], r["kafka_offset"]), {})[r["field"]] = r["value"]
    table = pq.read_table(os.path.join(tables_dir, "release_log.parquet"), columns=["kafka_partition", "kafka_offset", "after"])
    expected = {}
    for p, o, text in zip(*[table.column(i).to_pylist() for i in range(3)]):
        if text is None:
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if isinstance(doc, dict):
            expected[(p, o)] = doc
    assert set(got) == set(expected)
    for key, doc in expected.items():
        for field, value in doc.items():
            text = got[key][field]
            if value is None:
                assert text is None
            elif isinstance(value, str):
                assert text == value
            else:
                # Nested values and numbers are JSON text; compare what they mean.
                assert json.loads(text) == value, (key, field)
