"""Each job compared with the DuckDB statement that states its result, on sf0.01 and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from tidemark.plans import  fields, flatten, landed, state


def test_flagship_load_counts_match_sql(spark, small_tables_dir):
    table = landed.landed_release_upsert(spark, small_tables_dir)
    expected = duck(small_tables_dir).sql(state.LATEST_PER_DAY_KEY_SQL).fetchall()
    got = {(r["ts_date"], r["oid"], r["ts_ms"], r["op"]) for r in table.collect()}
    assert got == {tuple(r) for r in expected}


def test_daily_flatten_runs_match_sql(spark, odd_tables_dir):
    problem = diff(flatten.flatten_release_daily_runs(spark, odd_tables_dir), duck(odd_tables_dir), flatten.FLATTEN_DAILY_SQL)
    assert problem is None, problem


def test_daily_loads_match_sql(spark, small_tables_dir):
    problem = diff(landed.landed_daily_incremental(spark, small_tables_dir), duck(small_tables_dir), landed.KEYED_RELEASE_ROWS_SQL)
    assert problem is None, problem
