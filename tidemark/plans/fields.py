"""Per-row jobs over the change logs: decoding, field extraction, validation and projections.

Each is one projection (plus a filter) over the log: no shuffle, the JSON document is parsed
once per row with a narrow declared schema, and only the log columns a job reads are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import (
    json_to_map,
    json_to_struct,
    parsed_ok,
    variant_text,
    variant_type_name,
)
from tidemark.functions.text import normalize_phone
from tidemark.functions.time import epoch_ms_to_date, mongo_date_to_timestamp
from tidemark.operators.flatten import received_at
from tidemark.operators.documents import RELEASE_DOC_DDL, parse_document, referral, text_oid
from tidemark.operators.envelope import expand_struct, normalize_mongo_cdc, preview, project, transform_mongo_cdc
from tidemark.operators.keys import composite_key as split_composite_key
from tidemark.operators.keys import partition_by_field
from tidemark.operators.schema import apply_source_schema as hold_to_source_schema
from tidemark.operators.schema import split_valid
from tidemark.plans.inputs import RELEASE_LOG, REQUEST_LOG, landed_log, load
from tidemark.session import new_work_dir
from tidemark.sinks.table import write_partitioned

POS = ["kafka_partition", "kafka_offset"]


def _release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, RELEASE_LOG)


def json_to_map_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per top-level field of each release document, its value as text.

    Nested values stay as compact JSON, numbers are written in shortest form, JSON null gives a
    null value; malformed documents give no rows.
    """
    df = _release(spark, tables_dir).where(F.col("after").isNotNull())
    return df.select(*POS, F.explode(json_to_map("after")).alias("field", "value"))


def coupon_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``coupon_code`` looked up in each release document's field map (exact, case-sensitive)."""
    df = _release(spark, tables_dir).where(F.col("after").isNotNull())
    return df.select(*POS, json_to_map("after").getItem("coupon_code").alias("coupon_code"))


def object_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``_id.$oid`` of every release document; null for null, malformed or plain-string ids."""
    return _release(spark, tables_dir).select(*POS, text_oid("after").alias("oid"))


# Declared fields of request documents for the typed parse; strings are read as variants so a
# value of another JSON type gives null instead of its text.
REQUEST_STRUCT_DDL = "request_status variant, quantity bigint, campaign_id bigint, createdAt struct<`$date`: bigint>"


def request_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request documents parsed into declared typed fields, with a flag for malformed documents."""
    df = load(spark, tables_dir, REQUEST_LOG).where(F.col("after").isNotNull())
    parsed = df.withColumn("doc", json_to_struct("after", REQUEST_STRUCT_DDL))
    ok = parsed_ok("after", "doc")
    status = F.col("doc.request_status")
    return parsed.select(
        *POS,
        F.when(ok & (variant_type_name(status) == "STRING"), variant_text(status)).alias("request_status"),
        F.when(ok, F.col("doc.quantity")).alias("quantity"),
        F.when(ok, F.col("doc.campaign_id")).alias("campaign_id"),
        F.when(ok, F.col("doc.createdAt").getField("$date")).alias("created_ms"),
        (~ok).alias("bad"),
    )


def change_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar date of every change's ``ts_ms`` (exact integer arithmetic)."""
    return _release(spark, tables_dir).select(*POS, epoch_ms_to_date("ts_ms").alias("ts_date"))


# Document dates as `{"$date": millis}`; the millis are read as variants so any JSON number counts.
DATES_DDL = "createdAt struct<`$date`: variant>, updatedAt struct<`$date`: variant>"


def document_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``createdAt.$date`` and ``updatedAt.$date`` of release documents as UTC timestamps."""
    df = _release(spark, tables_dir).withColumn("doc", json_to_struct("after", DATES_DDL))
    df = df.where(parsed_ok("after", "doc"))
    return df.select(
        *POS,
        mongo_date_to_timestamp(F.col("doc.createdAt")).alias("created_at_ts"),
        mongo_date_to_timestamp(F.col("doc.updatedAt")).alias("updated_at_ts"),
    )


def received_at_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``metadata.receivedAt`` of release documents as an event timestamp."""
    df = _release(spark, tables_dir).withColumn("doc", json_to_struct("after", "metadata struct<receivedAt: variant>"))
    df = df.where(parsed_ok("after", "doc"))
    return df.select(*POS, received_at(F.col("doc.metadata.receivedAt")).alias("release_date"))


def phone_text(v) -> F.Column:
    """A phone value (variant) as text; a JSON number as its digits."""
    return variant_text(v)


def normalized_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers of release and request documents read as whole numbers and written back."""
    logs = load(spark, tables_dir, RELEASE_LOG).unionByName(load(spark, tables_dir, REQUEST_LOG))
    df = logs.withColumn("doc", json_to_struct("after", "phone_number variant")).where(parsed_ok("after", "doc"))
    return df.select("topic", *POS, normalize_phone(phone_text(F.col("doc.phone_number"))).alias("user_phone_number"))


def referral_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad referral body and source id of the first message of the first change of the first entry."""
    df = parse_document(_release(spark, tables_dir), RELEASE_DOC_DDL).where(F.col("doc_ok"))
    ref = referral("doc")
    return df.select(*POS, ref.getField("body").alias("message_body"), ref.getField("source_id").alias("meta_ads_id"))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` normalised release rows in (partition, offset) order, repeats kept."""
    rows = normalize_mongo_cdc(_release(spark, tables_dir)).select(*POS, "oid", "ts_ms", "op")
    return preview(rows, n, order_by=POS)


def source_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the ``source`` block as a top-level column beside the log position."""
    return expand_struct(_release(spark, tables_dir), "source", keep=POS)


def projected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request envelopes reduced to offset, operation, time, collection and a delete flag."""
    df = load(spark, tables_dir, REQUEST_LOG)
    return project(
        df,
        keep=["kafka_offset", "op", "ts_ms"],
        derive={"collection": F.col("source.collection"), "is_delete": F.col("op") == "d"},
        drop=["payload_size"],
    ).select("kafka_offset", "op", "ts_ms", "collection", "is_delete")


def write_rejected(spark: SparkSession, checked: DataFrame, label: str) -> str:
    """Write the rows flagged invalid to a new table partitioned by ``reason``; returns its path."""
    _, rejected = split_valid(checked)
    path = f"{new_work_dir(spark, label)}/rows"
    write_partitioned(rejected, path, ["reason"])
    return path


def validate_record_keys(df: DataFrame) -> DataFrame:
    """Tag each change with its document id, whether it is usable, and why not."""
    oid = text_oid("after")
    reason = (
        F.when(F.col("after").isNull(), F.lit("null_after"))
        .when(json_to_map("after").isNull(), F.lit("bad_json"))
        .when(oid.isNull(), F.lit("no_oid"))
    )
    valid = oid.isNotNull() & (F.regexp_replace(oid, r"^\s+|\s+$", "") != "")
    return df.withColumns({"oid": oid, "valid": F.coalesce(valid, F.lit(False)), "reason": reason})


def record_key_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every release change with its document id, a usable-key flag and a rejection reason.

    Rejected changes also go to a table of their own, one folder per reason.
    """
    checked = validate_record_keys(_release(spark, tables_dir))
    write_rejected(spark, checked, "rejected-keys")
    return checked.select(*POS, "oid", "valid", "reason")


def source_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release envelopes held to the declared source schema: defaults filled, missing fields named.

    Rejected envelopes also go to a table of their own, one folder per missing field.
    """
    checked = hold_to_source_schema(_release(spark, tables_dir))
    write_rejected(spark, checked, "rejected-sources")
    return checked.select(*POS, "valid", "reason", F.col("source.snapshot").alias("snapshot"))


def normalized_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release envelopes normalised: document map, change date, document id; bulky parts dropped."""
    df = normalize_mongo_cdc(_release(spark, tables_dir))
    return df.select(*POS, "op", "ts_ms", "values", "ts_date", "oid")


def transformed_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release envelopes in the target change-row shape, the key falling back to the pre-image."""
    df = transform_mongo_cdc(_release(spark, tables_dir), values_as="json")
    return df.select(*POS, "op", "ts", "oid", "ts_date", F.col("values").alias("values_json"), "has_patch")


def landed_day_rows(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Landed release envelopes of one day (``yyyy-MM-dd``), or of every day when ``day`` is None."""
    df = landed_log(spark, tables_dir, day)
    return df.select(*POS, "op", "ts_ms", "before", "after")


def partition_counts(spark: SparkSession, tables_dir: str, field: str | None = "op") -> DataFrame:
    """Rows per partition value when normalised release rows are partitioned by ``field``."""
    df = partition_by_field(_release(spark, tables_dir), [field] if field else None)
    return df.groupBy("partition").agg(F.count(F.lit(1)).alias("n_rows"))


def quarantine_reasons(df: DataFrame) -> F.Column:
    """First rejection reason of a release change: missing_db, null_after, bad_json, no_oid, else none."""
    return (
        F.when(F.col("source.db").isNull(), F.lit("missing_db"))
        .when(F.col("after").isNull(), F.lit("null_after"))
        .when(json_to_map("after").isNull(), F.lit("bad_json"))
        .when(text_oid("after").isNull(), F.lit("no_oid"))
        .otherwise(F.lit("none"))
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release changes counted by their first rejection reason (repeats counted)."""
    df = _release(spark, tables_dir)
    return df.groupBy(quarantine_reasons(df).alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))


def composite_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of both logs identified by (collection, document id) together, with their counts."""
    logs = load(spark, tables_dir, RELEASE_LOG).unionByName(load(spark, tables_dir, REQUEST_LOG))
    keyed = logs.select(F.col("source.collection").alias("collection"), text_oid("after").alias("oid"))
    valid, _ = split_composite_key(keyed, ["collection", "oid"], reject_blank=False)
    return valid.groupBy("collection", "oid").agg(F.count(F.lit(1)).alias("n_changes"))


# DuckDB statements stating what the jobs above return, over views named after the source tables.
# `release_oid` follows the document id rule: `_id.$oid` of a valid JSON document, else null.

OBJECT_IDS_SQL = """
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid
FROM release_log
"""

CHANGE_DATES_SQL = """
SELECT kafka_partition, kafka_offset, CAST(epoch_ms(ts_ms) AS DATE) AS ts_date FROM release_log
"""

COUPON_CODE_LOOKUP_SQL = """
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_valid(after) AND json_type(after) = 'OBJECT'
            THEN json_extract_string(after, '$.coupon_code') END AS coupon_code
FROM release_log WHERE after IS NOT NULL
"""

REFERRAL_PATHS_SQL = """
SELECT kafka_partition, kafka_offset,
       json_extract_string(after, '$.metadata.metadata.entry[0].changes[0].value.messages[0].referral.body') AS message_body,
       json_extract_string(after, '$.metadata.metadata.entry[0].changes[0].value.messages[0].referral.source_id') AS meta_ads_id
FROM release_log WHERE json_valid(after) AND json_type(after) = 'OBJECT'
"""

PREVIEW_ROWS_SQL = """
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid, ts_ms, op
FROM release_log ORDER BY kafka_partition, kafka_offset LIMIT 10
"""

SOURCE_FIELDS_SQL = """
SELECT kafka_partition, kafka_offset, source.version, source.connector, source.name, source.ts_ms,
       source.snapshot, source.db, source.sequence, source.ts_us, source.ts_ns, source.collection,
       source.ord, source.lsid, source.txnNumber, source.wallTime
FROM release_log
"""

PROJECTED_REQUESTS_SQL = """
SELECT kafka_offset, op, ts_ms, source.collection AS collection, op = 'd' AS is_delete FROM request_log
"""

RECORD_KEY_VALIDATION_SQL = """
WITH k AS (
  SELECT kafka_partition, kafka_offset, after,
         CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid
  FROM release_log)
SELECT kafka_partition, kafka_offset, oid,
       coalesce(oid IS NOT NULL AND trim(oid) <> '', false) AS valid,
       CASE WHEN after IS NULL THEN 'null_after'
            WHEN NOT json_valid(after) OR json_type(after) <> 'OBJECT' THEN 'bad_json'
            WHEN oid IS NULL THEN 'no_oid' END AS reason
FROM k
"""

SOURCE_SCHEMA_CHECK_SQL = """
WITH c AS (
  SELECT kafka_partition, kafka_offset, source,
         CASE WHEN source.version IS NULL THEN 'version'
              WHEN source.connector IS NULL THEN 'connector'
              WHEN source.name IS NULL THEN 'name'
              WHEN source.ts_ms IS NULL THEN 'ts_ms'
              WHEN source.db IS NULL THEN 'db'
              WHEN source.collection IS NULL THEN 'collection'
              WHEN source.ord IS NULL THEN 'ord' END AS reason
  FROM release_log)
SELECT kafka_partition, kafka_offset, reason IS NULL AS valid, reason,
       coalesce(source.snapshot, 'false') AS snapshot
FROM c
"""

TRANSFORMED_RELEASE_SQL = """
SELECT kafka_partition, kafka_offset, op, ts_ms AS ts,
       coalesce(CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END,
                CASE WHEN json_valid(before) THEN json_extract_string(before, '$._id."$oid"') END) AS oid,
       strftime(CAST(epoch_ms(ts_ms) AS DATE), '%Y-%m-%d') AS ts_date,
       after AS values_json, "updateDescription" IS NOT NULL AS has_patch
FROM release_log
"""

LANDED_DAY_ROWS_SQL = """
SELECT kafka_partition, kafka_offset, op, ts_ms, before, after FROM release_log
"""

PARTITION_COUNTS_SQL = """
SELECT coalesce(op, '__NULL__') AS partition, count(*) AS n_rows FROM release_log GROUP BY 1
"""

QUARANTINE_SUMMARY_SQL = """
SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE WHEN source.db IS NULL THEN 'missing_db'
              WHEN after IS NULL THEN 'null_after'
              WHEN NOT json_valid(after) OR json_type(after) <> 'OBJECT' THEN 'bad_json'
              WHEN json_extract_string(after, '$._id."$oid"') IS NULL THEN 'no_oid'
              ELSE 'none' END AS reason
  FROM release_log)
GROUP BY reason
"""

COMPOSITE_KEYS_SQL = """
WITH logs AS (
  SELECT source.collection AS collection,
         CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid
  FROM (SELECT source, after FROM release_log UNION ALL SELECT source, after FROM request_log))
SELECT collection, oid, count(*) AS n_changes FROM logs
WHERE collection IS NOT NULL AND oid IS NOT NULL GROUP BY collection, oid
"""

NORMALIZED_PHONES_SQL = """
WITH p AS (
  SELECT topic, kafka_partition, kafka_offset,
         CASE WHEN json_type(after, '$.phone_number') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(after, '$.phone_number') END AS raw
  FROM (SELECT topic, kafka_partition, kafka_offset, after FROM release_log
        UNION ALL SELECT topic, kafka_partition, kafka_offset, after FROM request_log)
  WHERE json_valid(after) AND json_type(after) = 'OBJECT'),
w AS (SELECT *, regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '\\.[0-9]*$', '') AS whole FROM p)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN regexp_full_match(whole, '[+-]?[0-9]+') THEN CAST(TRY_CAST(whole AS BIGINT) AS VARCHAR) END AS user_phone_number
FROM w
"""

REQUEST_STRUCTS_SQL = """
WITH r AS (SELECT *, CASE WHEN json_valid(after) THEN json_type(after) = 'OBJECT' ELSE false END AS ok
           FROM request_log WHERE after IS NOT NULL)
SELECT kafka_partition, kafka_offset,
       CASE WHEN ok AND json_type(after, '$.request_status') = 'VARCHAR' THEN json_extract_string(after, '$.request_status') END AS request_status,
       CASE WHEN ok AND json_type(after, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(after, '$.quantity') AS BIGINT) END AS quantity,
       CASE WHEN ok AND json_type(after, '$.campaign_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(after, '$.campaign_id') AS BIGINT) END AS campaign_id,
       CASE WHEN ok AND json_type(after, '$.createdAt."$date"') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(after, '$.createdAt."$date"') AS BIGINT) END AS created_ms,
       NOT ok AS bad
FROM r
"""

DOCUMENT_TIMESTAMPS_SQL = """
WITH r AS (SELECT * FROM release_log WHERE CASE WHEN json_valid(after) THEN json_type(after) = 'OBJECT' ELSE false END)
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_type(after, '$.createdAt."$date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN epoch_ms(CAST(json_extract(after, '$.createdAt."$date"') AS BIGINT)) END AS created_at_ts,
       CASE WHEN json_type(after, '$.updatedAt."$date"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN epoch_ms(CAST(json_extract(after, '$.updatedAt."$date"') AS BIGINT)) END AS updated_at_ts
FROM r
"""

RECEIVED_AT_SQL = """
WITH r AS (SELECT kafka_partition, kafka_offset, json_type(after, '$.metadata.receivedAt') AS t,
                  json_extract_string(after, '$.metadata.receivedAt') AS s
           FROM release_log WHERE CASE WHEN json_valid(after) THEN json_type(after) = 'OBJECT' ELSE false END)
SELECT kafka_partition, kafka_offset,
       CASE WHEN t = 'VARCHAR' AND regexp_matches(s, '^\\s*[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN timezone('UTC', TRY_CAST(s AS TIMESTAMPTZ))
            WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN timezone('UTC', to_timestamp(CAST(s AS DOUBLE))) END AS release_date
FROM r
"""

