"""Physical plans: pruned scans, pushed filters, partition pruning on the stored side, no
row-at-a-time Python, and one shuffle for the newest-per-key step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import fields, landed, reports, state
from tidemark.plans.inputs import release_table_spec
from tidemark.session import new_work_dir, table_path
from tidemark.sinks.table import read_stored, upsert_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = plan_text(fields.change_dates(spark, tables_dir))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,ts_ms:bigint>" in plan


def test_day_filter_is_pushed_to_the_scan(spark, tables_dir):
    plan = plan_text(fields.landed_day_rows(spark, tables_dir, "2026-03-05"))
    assert "PushedFilters: [IsNotNull(land_day), EqualTo(land_day,2026-03-05)]" in plan


def test_no_python_in_release_jobs(spark, tables_dir):
    for job in (state.latest_per_day_key_state, reports.change_volume_by_day_op, fields.referral_paths):
        plan = plan_text(job(spark, tables_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_newest_per_key_limits_before_the_shuffle(spark, tables_dir):
    text = plan_text(state.latest_per_day_key_state(spark, tables_dir))
    assert "WindowGroupLimit" in text and text.count("Exchange hashpartitioning") == 1


def test_upsert_reads_only_touched_partitions(spark, small_tables_dir):
    spec = release_table_spec(f"{new_work_dir(spark, 'test-prune')}/t", name="prune")
    log = spark.read.parquet(table_path(small_tables_dir, "release_log"))
    landed.load_landed(spark, log, spec, register=False)
    stored = read_stored(spark, spec).where(F.col("ts_date").isin([dt.date(2026, 3, 5)]))
    plan = plan_text(stored)
    assert "PartitionFilters: [isnotnull(ts_date" in plan and "2026-03-05" in plan
    result = upsert_table(spark, landed.normalize_mongo_cdc(log.where("land_day = '2026-03-05'")).where("oid is not null"), spec)
    assert 0 < len(result.touched) < 31
