"""Release history in two times, so that a past answer can be repeated as it was known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import json_to_struct
from tidemark.operators.documents import key_oid
from tidemark.operators.history import versions_in_two_times
from tidemark.operators.latest import drop_copies
from tidemark.plans.inputs import LOG_POSITION, LOG_TIEBREAK, RELEASE_LOG, load


def release_bitemporal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each release document, by capture time and by arrival time.

    For a moment v and an instant k, the row with ``valid_from <= v < valid_to`` and
    ``known_from <= k < known_to`` is the version that a report run at k showed for v.
    """
    log = load(spark, tables_dir, RELEASE_LOG).where(F.col("ts_ms").isNotNull() & F.col("kafka_ts").isNotNull())
    kept = [
        key_oid("kafka_key").alias("oid"),
        "ts_ms",
        "kafka_ts",
        F.coalesce(F.col("op") == "d", F.lit(False)).alias("is_deleted"),
        json_to_struct("after", "status string")["status"].alias("status"),
    ]
    changes = drop_copies(log, LOG_POSITION, kept).where(F.col("oid").isNotNull())
    return versions_in_two_times(changes, ["oid"], "ts_ms", "kafka_ts", LOG_TIEBREAK).select(
        "oid", F.col("ts_ms").alias("valid_from"), "valid_to", "known_from", "known_to", "kafka_offset", "is_deleted", "status"
    )


# Lists what was known at every arrival, then joins equal answers into spans.
RELEASE_BITEMPORAL_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *,
                  json_extract_string(json_extract_string(kafka_key, '$.id'), '$."$oid"') AS oid
           FROM release_log WHERE ts_ms IS NOT NULL AND kafka_ts IS NOT NULL),
k AS (SELECT oid, ts_ms, kafka_ts, kafka_partition, kafka_offset, coalesce(op = 'd', false) AS is_deleted,
             CASE WHEN json_valid(after) THEN json_extract_string(after, '$.status') END AS status
      FROM d WHERE oid IS NOT NULL),
arrivals AS (SELECT oid, t, lead(t) OVER (PARTITION BY oid ORDER BY t) AS next_t
             FROM (SELECT DISTINCT oid, kafka_ts AS t FROM k)),
shown AS (SELECT k.oid, t, next_t, ts_ms, max((kafka_partition, kafka_offset)) AS place
          FROM k JOIN arrivals a ON k.oid = a.oid AND k.kafka_ts <= a.t GROUP BY ALL),
ends AS (SELECT *, lead(ts_ms) OVER (PARTITION BY oid, t ORDER BY ts_ms) AS valid_to FROM shown),
spans AS (SELECT oid, ts_ms, place, valid_to, min(t) AS known_from, arg_max(coalesce(next_t, 'infinity'), t) AS known_to
          FROM ends GROUP BY ALL)
SELECT s.oid, s.ts_ms AS valid_from, valid_to, known_from,
       CASE WHEN isfinite(known_to) THEN known_to END AS known_to, kafka_offset, is_deleted, status
FROM spans s JOIN k ON k.oid = s.oid AND k.ts_ms = s.ts_ms AND (k.kafka_partition, k.kafka_offset) = s.place
"""
