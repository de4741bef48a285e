"""Jobs over the framed Avro topics: relational campaign changes and the redemption-status stream.

The campaign topic carries change envelopes of a relational table (``before``, ``after``,
``source`` with binlog position, ``op``, ``ts_ms``); the status topic carries plain records.
Both are decoded through the schema registry (see :mod:`tidemark.sources.avro`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_ms_to_date, timestamp_to_epoch_ms
from tidemark.operators.envelope import unwrap_mysql_cdc
from tidemark.operators.keys import partition_by_timestamp
from tidemark.operators.ordered import previous_value
from tidemark.operators.schema import resolve_schema_versions
from tidemark.plans.inputs import (
    CAMPAIGN_MESSAGES,
    CAMPAIGN_TOPIC,
    MESSAGE_TIEBREAK,
    SCHEMA_REGISTRY,
    load,
)
from tidemark.session import apply_job_settings, new_work_dir
from tidemark.sinks.table import read_snapshot, remove_rows, upsert_table
from tidemark.sources.avro import OK, decode_avro_messages, frame_columns
from tidemark.spec import TableSpec


def value_subject(topic: str) -> str:
    """Registry subject of a topic's values."""
    return f"{topic}-value"


def decoded_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Non-null values of one topic decoded with their writer schemas: ``status`` and ``record``."""
    messages = load(spark, tables_dir, CAMPAIGN_MESSAGES).where(F.col("topic") == topic)
    registry = load(spark, tables_dir, SCHEMA_REGISTRY)
    return decode_avro_messages(
        messages, registry, value_subject(topic), keep=["key", "topic", "partition", "offset", "timestamp"]
    )


def campaign_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign change records that decoded fully, as envelope columns beside their position."""
    decoded = decoded_topic(spark, tables_dir, CAMPAIGN_TOPIC).where(F.col("status") == OK)
    return decoded.select("topic", "partition", "offset", "timestamp", "schema_id", "record.*")


def campaign_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat campaign rows (``after``, or ``before`` for deletes) with origin time, operation and position."""
    return unwrap_mysql_cdc(campaign_envelopes(spark, tables_dir), row_columns=["partition", "offset", "schema_id"])


def decode_campaign_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null campaign record with its decode status and, when decoded, its key fields."""
    decoded = decoded_topic(spark, tables_dir, CAMPAIGN_TOPIC)
    ok = F.col("status") == OK
    row = F.coalesce(F.col("record.after"), F.col("record.before"))
    return decoded.select(
        "partition",
        "offset",
        "schema_id",
        "status",
        F.when(ok, F.col("record.op")).alias("op"),
        F.when(ok, F.col("record.ts_ms")).alias("ts_ms"),
        F.when(ok, F.col("record.source.ts_ms")).alias("source_ts_ms"),
        F.when(ok, row.getField("campaign_id")).alias("campaign_id"),
        F.when(ok, row.getField("budget")).alias("budget"),
    )


def resolve_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each framed record paired with its writer schema version and its subject's latest version."""
    messages = load(spark, tables_dir, CAMPAIGN_MESSAGES).withColumns(frame_columns("value"))
    framed = messages.where(F.col("frame_ok")).select("topic", "partition", "offset", "schema_id")
    registry = load(spark, tables_dir, SCHEMA_REGISTRY)
    resolved = resolve_schema_versions(framed, registry, F.concat(F.col("topic"), F.lit("-value")))
    return resolved.select("topic", "partition", "offset", "schema_id", "writer_version", "latest_version")


def schema_version_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic, day and writer schema id, with whether the id is registered."""
    messages = load(spark, tables_dir, CAMPAIGN_MESSAGES).withColumns(frame_columns("value"))
    framed = messages.where(F.col("frame_ok"))
    ids = load(spark, tables_dir, SCHEMA_REGISTRY).select("schema_id").distinct().withColumn("registered", F.lit(True))
    day = epoch_ms_to_date(timestamp_to_epoch_ms(F.col("timestamp")))
    counts = framed.groupBy("topic", day.alias("day"), "schema_id").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    joined = counts.join(ids, "schema_id", "left")
    return joined.select("topic", "day", "schema_id", F.coalesce("registered", F.lit(False)).alias("registered"), "n_messages")


def unwrap_campaign_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat campaign rows of every decodable record, retries included."""
    rows = campaign_rows(spark, tables_dir)
    return rows.select("partition", "offset", "campaign_id", "status", "created_on", "_event_origin_ts_ms", "_op", "_file", "_pos")


def partition_by_created_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (campaign, creation day) pairs, the day derived from ``created_on`` epoch milliseconds."""
    rows = partition_by_timestamp(campaign_rows(spark, tables_dir), "created_on", unit="ms")
    return rows.select("campaign_id", F.col("created_on_day")).distinct()


def campaign_table_spec(path: str, name: str = "campaigns", by_day: bool = True, checkpoint: str | None = None) -> TableSpec:
    """Current campaign rows: key campaign_id, newest commit time wins, deletes as tombstones."""
    return TableSpec(
        name=name,
        path=path,
        keys=("campaign_id",),
        ordering=("_event_origin_ts_ms",),
        partition_by=("created_day",) if by_day else (),
        tiebreak=MESSAGE_TIEBREAK,
        delete_when="_op = 'd'",
        unique_across_partitions=by_day,
        checkpoint=checkpoint,
    )


def apply_campaign_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns whose newest change is not a delete; deletes are stored as tombstones.

    An older late update cannot bring a deleted campaign back, a newer create does.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "campaign-deletes")
    spec = campaign_table_spec(f"{work}/campaigns_current", name="campaigns_current", by_day=False)
    rows = campaign_rows(spark, tables_dir).select("campaign_id", "status", "_event_origin_ts_ms", "_op", "partition", "offset")
    upsert_table(spark, rows.where(F.col("campaign_id").isNotNull()), spec)
    return read_snapshot(spark, spec).select("campaign_id", "status", "_event_origin_ts_ms")


def take_back(spark: SparkSession, wrong: DataFrame, others: DataFrame, spec: TableSpec) -> None:
    """Undo changes in a stored table: every row that ``wrong`` touches becomes what the ``others`` make of it.

    Rows are removed and merged anew from the other changes of the same keys, deletes included.  The
    keys come from the changes and not from the table, so an interrupted undo can be run again.
    """
    keys = wrong.select(*spec.keys).distinct()
    remove_rows(spark, keys, spec)
    upsert_table(spark, others.join(keys, list(spec.keys), "left_semi"), spec)


def undo_landed_day(spark: SparkSession, tables_dir: str, day: str = "2026-03-16") -> DataFrame:
    """Merge all campaign changes into the stored table, then take one wrongly landed day back out of it.

    The table is partitioned by creation day; only partitions that hold campaigns of the undone day are
    rewritten.  The result equals a table merged from the changes of all other days.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "undo-day")
    rows = unwrap_mysql_cdc(campaign_envelopes(spark, tables_dir), row_columns=["partition", "offset", "timestamp"])
    rows = partition_by_timestamp(rows.where(F.col("campaign_id").isNotNull()), "created_on").withColumnRenamed("created_on_day", "created_day")
    rows.write.parquet(f"{work}/changes")
    changes, spec = spark.read.parquet(f"{work}/changes"), campaign_table_spec(f"{work}/campaigns", name="campaigns_undone")
    upsert_table(spark, changes, spec)
    landed = F.to_date("timestamp") == F.lit(day).cast("date")
    take_back(spark, changes.where(landed), changes.where(~landed), spec)
    return read_snapshot(spark, spec).select("campaign_id", "status", F.col("budget").cast("double").alias("budget"), "_event_origin_ts_ms")


def campaign_budget_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence of budget values each campaign took: a change is kept when its budget differs
    from the previous change's budget in (commit time, partition, offset) order."""
    env = campaign_envelopes(spark, tables_dir).where(F.col("after").isNotNull())
    rows = env.select(
        F.col("after.campaign_id").alias("campaign_id"),
        F.col("source.ts_ms").alias("_event_origin_ts_ms"),
        F.col("after.budget").alias("budget"),
        "partition",
        "offset",
    )
    with_prev = previous_value(
        rows, ["campaign_id"], ["_event_origin_ts_ms", "partition", "offset"], None, "budget", out="_prev", flag="_has_prev"
    )
    changed = with_prev.where(~F.col("_has_prev") | ~F.col("budget").eqNullSafe(F.col("_prev")))
    return changed.select("campaign_id", "_event_origin_ts_ms", "budget").distinct()


# DuckDB statements stating what the frame-level jobs return, over views named after the tables.

RESOLVE_VERSIONS_SQL = """
WITH f AS (
  SELECT topic, "partition", "offset", CAST(('0x' || substring(hex(value), 3, 8)) AS BIGINT) AS sid
  FROM campaign_messages
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND substring(hex(value), 1, 2) = '00')
SELECT f.topic, f."partition", f."offset", CAST(f.sid AS INTEGER) AS schema_id,
       r.version AS writer_version, l.latest_version
FROM f
LEFT JOIN schema_registry r ON r.subject = f.topic || '-value' AND r.schema_id = f.sid
LEFT JOIN (SELECT subject, max(version) AS latest_version FROM schema_registry GROUP BY subject) l
  ON l.subject = f.topic || '-value'
"""

SCHEMA_VERSION_USAGE_SQL = """
WITH f AS (
  SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         CAST(('0x' || substring(hex(value), 3, 8)) AS BIGINT) AS sid
  FROM campaign_messages
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND substring(hex(value), 1, 2) = '00')
SELECT topic, day, CAST(sid AS INTEGER) AS schema_id,
       sid IN (SELECT schema_id FROM schema_registry) AS registered, count(*) AS n_messages
FROM f GROUP BY topic, day, sid
"""
