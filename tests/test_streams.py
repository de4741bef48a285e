"""Streaming ingestion: restart on a checkpoint, replays, several tables with isolated failures,
bounded lateness, and reruns that read nothing new."""

from __future__ import annotations

import dataclasses
import os
from tidemark.plans.inputs import release_table_spec
from tidemark.session import new_work_dir, table_path
from tidemark.sources.offsets import offset_stream, records_of


def land(spark, tables_dir, files=6):
    """The release log laid out as several files, so a stream sees several micro-batches."""
    work = new_work_dir(spark, "test-landing")
    log = spark.read.parquet(table_path(tables_dir, "release_log"))
    path = f"{work}/landing"
    log.repartitionByRange(files, "kafka_ts", "kafka_partition", "kafka_offset").write.parquet(path)
    return work, path, log.schema


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_a_restart_goes_on_at_the_saved_offsets(spark):
    work, seen = new_work_dir(spark, "test-offsets"), []
    path, row = f"{work}/log", "topic string, kafka_partition int, kafka_offset long"

    def read(records: int) -> None:
        log = spark.read.parquet(path)
        step = records_of(log, lambda batch, _: seen.append(rows(batch, "kafka_partition", "kafka_offset")))
        query = offset_stream(spark, log, records).writeStream.foreachBatch(step).option("checkpointLocation", f"{work}/cp").start()
        query.processAllAvailable()
        query.stop()

    spark.createDataFrame([("t", 0, i) for i in (0, 1, 2, 2, 4)] + [("t", 1, 0)], row).write.parquet(path)
    read(3)
    read(3)
    assert seen == [[(0, 0), (0, 1), (0, 2), (0, 2), (1, 0)], [(0, 4)]]
    spark.createDataFrame([("t", 0, 5), ("t", 1, 1), ("t", 7, 0)], row).write.mode("append").parquet(path)
    read(3)
    assert seen[2:] == [[(0, 5), (1, 1), (7, 0)]]


def test_quarantine_is_written_once_per_batch_and_day(spark, small_tables_dir):
    from tidemark.plans import landed
    from tidemark.plans.inputs import landed_log

    work = new_work_dir(spark, "test-quarantine")
    spec = release_table_spec(f"{work}/t", name="quarantine_once")
    log = landed_log(spark, small_tables_dir)
    for _ in range(2):
        landed.load_landed(spark, log, spec, quarantine_path=f"{work}/rejected", register=False)
    rejected = spark.read.parquet(f"{work}/rejected")
    expected = log.where("after is null or get_json_object(after, '$._id.$oid') is null").count()
    assert rejected.count() == expected
