"""Flattened release tables: schema inference over documents and the flatten job.

The flatten job reads the keyed release change table (documents kept as JSON text), infers one
schema over every document (or takes a declared one), expands the documents into typed columns
with the derived phone, time, message and ad columns, and upserts the result by (ts_date, oid)
into a day-partitioned table that it registers in the catalog.  Re-running with documents that
gained a field adds that column; older rows read it as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tidemark.functions.time import epoch_ms_to_date
from tidemark.operators.documents import text_oid
from tidemark.operators.flatten import flatten_documents, flatten_fixed
from tidemark.operators.latest import latest_per_key
from tidemark.operators.schema import infer_json_schema, schema_paths
from tidemark.plans.inputs import LOG_TIEBREAK, RELEASE_LOG, landed_log, load
from tidemark.session import apply_job_settings, new_work_dir
from tidemark.sinks.table import read_stored, register_table, replace_table, stored_schema, upsert_table
from tidemark.operators.envelope import transform_mongo_cdc
from tidemark.operators.keys import record_key
from tidemark.sources.landed import landed_days, scan_catalog, scan_json
from tidemark.spec import TableSpec


def _object_texts(df: DataFrame, column: str = "after") -> DataFrame:
    """Document texts that look like JSON objects (malformed ones are dropped by the reader)."""
    return df.where(F.col(column).rlike(r"^\s*\{"))


def infer_release_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field path of the schema inferred over all release documents, with its merged type."""
    apply_job_settings(spark)
    schema = infer_json_schema(spark, _object_texts(load(spark, tables_dir, RELEASE_LOG)), "after")
    return spark.createDataFrame(schema_paths(schema), "path string, type string")


def release_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest change per (ts_date, oid) with its document as JSON text: the flatten job's input."""
    return newest_changes(load(spark, tables_dir, RELEASE_LOG))


def newest_changes(log: DataFrame) -> DataFrame:
    """Newest change per (ts_date, oid) of a log, its document as the text column ``values``."""
    df = log.withColumns(
        {"oid": text_oid("after"), "ts_date": epoch_ms_to_date("ts_ms"), "ts": F.col("ts_ms"), "values": F.col("after")}
    )
    latest = latest_per_key(df.where(F.col("oid").isNotNull()), ["ts_date", "oid"], ["ts_ms"], LOG_TIEBREAK)
    return latest.select("oid", "ts_date", "ts", "values", "kafka_partition", "kafka_offset")


def flattened_spec(path: str, name: str) -> TableSpec:
    return TableSpec(
        name=name, path=path, keys=("oid",), ordering=("ts",), partition_by=("ts_date",), tiebreak=LOG_TIEBREAK
    )


def release_changes_table(spark: SparkSession, tables_dir: str, work: str) -> TableSpec:
    """Load the release log into the keyed change table (documents as JSON text) and publish it.

    Rows take the target change-row shape (``ts``, ``oid`` falling back to the pre-image,
    ``ts_date`` as text); identity (ts_date, oid), newest ``ts`` wins.
    """
    spec = TableSpec(
        name="release_changes", path=f"{work}/release_changes", keys=("oid",), ordering=("ts",),
        partition_by=("ts_date",), tiebreak=LOG_TIEBREAK,
    )
    rows = transform_mongo_cdc(landed_log(spark, tables_dir), values_as="json")
    valid, _ = record_key(rows, "oid")
    result = upsert_table(spark, valid, spec)
    register_table(spark, spec, result.schema, result.touched, replace=True)
    return spec


def flatten_release_table(spark: SparkSession, tables_dir: str, schema: StructType | None = None) -> DataFrame:
    """Flatten the published release change table into typed columns, upserted by (ts_date, oid).

    The job reads the change table by its catalog name, infers one schema over every document
    (unless ``schema`` is given), expands the documents with the derived columns, upserts the
    flattened rows into a day-partitioned table and registers it.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "flatten")
    changes = release_changes_table(spark, tables_dir, work)
    rows = scan_catalog(spark, changes.qualified_name, ["oid", "ts_date", "ts", "values", "kafka_partition", "kafka_offset"])
    if schema is None:
        schema = infer_json_schema(spark, _object_texts(rows, "values"), "values")
    flat = flatten_documents(rows, schema, keep=("oid", "ts_date", "ts", "kafka_partition", "kafka_offset"))
    spec = flattened_spec(f"{work}/release_flat", "release_flat")
    result = upsert_table(spark, flat, spec)
    register_table(spark, spec, result.schema, result.touched, replace=True)
    return read_stored(spark, spec).drop("kafka_partition", "kafka_offset")


def flatten_release_fixed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest release document per (ts_date, oid) flattened to the six derived columns."""
    apply_job_settings(spark)
    work = new_work_dir(spark, "flatten-fixed")
    rows = release_change_rows(spark, tables_dir)
    flat = flatten_fixed(rows, keep=("oid", "ts_date", "ts", "kafka_partition", "kafka_offset"))
    spec = flattened_spec(f"{work}/release_flat_fixed", "release_flat_fixed")
    result = upsert_table(spark, flat, spec)
    register_table(spark, spec, result.schema, result.touched, replace=True)
    return read_stored(spark, spec).select(
        "oid", "ts_date", "ts", "user_phone_number", "created_at_ts", "updated_at_ts", "release_date", "message_body", "meta_ads_id"
    )


def scalar_fields(inferred: StructType, stored: StructType | None) -> StructType:
    """The top-level scalar fields of inferred documents; those stored as text are read as text, so
    that a number keeps the way it was written."""
    text = {f.name for f in stored.fields if isinstance(f.dataType, StringType)} if stored else set()
    return StructType(
        [
            StructField(f.name, StringType() if f.name in text else f.dataType, True)
            for f in inferred.fields
            if not isinstance(f.dataType, (StructType, ArrayType))
        ]
    )


DAILY_COLUMNS = {"coupon_code": "string", "status": "string", "amount": "double", "slot": "string", "channel": "string"}


def decimals_to_text(stored: StructType | None, inferred: StructType) -> list[StructField]:
    """Columns stored as decimals whose documents now hold text."""
    decimals = {f.name for f in stored.fields if isinstance(f.dataType, DoubleType)} if stored else set()
    return [f for f in inferred.fields if f.name in decimals and isinstance(f.dataType, StringType)]


def flatten_day(spark: SparkSession, log: DataFrame, day: str, spec: TableSpec) -> None:
    """Flatten the documents that landed on one day into the table, with fields inferred from them.

    New fields become new columns, and a column whose type widens is converted for every stored row.
    Decimals cannot be turned into text from the stored numbers, as 3.0 and 3 are equal; the rows
    are then flattened again from the documents landed so far, where the two differ.
    """
    rows, keep = newest_changes(log.where(F.col("land_day").cast("string") == day)), ("oid", "ts_date", "ts", "kafka_partition", "kafka_offset")
    inferred = infer_json_schema(spark, _object_texts(rows, "values"), "values", drop_empty=True)
    stored = stored_schema(spark, spec)
    text = decimals_to_text(stored, inferred)
    if text:
        rows = newest_changes(log.where(F.col("land_day").cast("string") <= day))
        inferred = infer_json_schema(spark, _object_texts(rows, "values"), "values", drop_empty=True)
        as_text = [f for f in stored.fields if isinstance(f.dataType, StringType)] + text
        flat = flatten_documents(rows, scalar_fields(inferred, StructType(as_text)), keep=keep)
        result = replace_table(spark, flat, spec)
    else:
        result = upsert_table(spark, flatten_documents(rows, scalar_fields(inferred, stored), keep=keep), spec)
    if not result.empty_batch:
        register_table(spark, spec, result.schema, result.touched, replace=True)


def flatten_release_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the flatten job once per landed day into one table while fields appear and change type."""
    apply_job_settings(spark)
    spec = flattened_spec(f"{new_work_dir(spark, 'flatten-daily')}/release_flat_daily", "release_flat_daily")
    log = landed_log(spark, tables_dir)
    for day in landed_days(log):
        flatten_day(spark, log, day, spec)
    table = spark.table(spec.qualified_name)
    columns = [(F.col(c) if c in table.columns else F.lit(None)).cast(t).alias(c) for c, t in DAILY_COLUMNS.items()]
    return table.select("ts_date", "oid", "ts", *columns)


FLATTEN_DAILY_SQL = """
WITH k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid,
                  CAST(epoch_ms(ts_ms) AS DATE) AS ts_date FROM release_log)
SELECT ts_date, oid, ts_ms AS ts, json_extract_string(after, '$.coupon_code') AS coupon_code,
       json_extract_string(after, '$.status') AS status, CAST(json_extract_string(after, '$.amount') AS DOUBLE) AS amount,
       json_extract_string(after, '$.slot') AS slot, json_extract_string(after, '$.channel') AS channel
FROM k WHERE oid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts_date, oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
"""


def scan_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines documents read with a schema inferred over every line, malformed lines kept apart."""
    df = scan_json(spark, path)
    wanted = ["coupon_code", "status", "campaign_id", "_corrupt_record"]
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in wanted]
    return df.select(*cols)


# DuckDB statement stating what the fixed-column flatten returns, over views named after the tables.

FLATTEN_FIXED_SQL = """
WITH k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid,
                  CAST(epoch_ms(ts_ms) AS DATE) AS ts_date FROM release_log),
w AS (SELECT * FROM k WHERE oid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ts_date, oid
                                 ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1),
f AS (SELECT oid, ts_date, ts_ms AS ts,
             CASE WHEN json_type(after, '$.phone_number') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN regexp_replace(regexp_replace(json_extract_string(after, '$.phone_number'), '^\\s+|\\s+$', '', 'g'),
                                      '\\.[0-9]*$', '') END AS whole,
             json_type(after, '$.createdAt."$date"') AS ct, json_extract(after, '$.createdAt."$date"') AS cv,
             json_type(after, '$.updatedAt."$date"') AS ut, json_extract(after, '$.updatedAt."$date"') AS uv,
             json_type(after, '$.metadata.receivedAt') AS rt, json_extract_string(after, '$.metadata.receivedAt') AS rs,
             json_extract_string(after, '$.metadata.metadata.entry[0].changes[0].value.messages[0].referral.body') AS message_body,
             json_extract_string(after, '$.metadata.metadata.entry[0].changes[0].value.messages[0].referral.source_id') AS meta_ads_id
      FROM w)
SELECT oid, ts_date, ts,
       CASE WHEN regexp_full_match(whole, '[+-]?[0-9]+') THEN CAST(TRY_CAST(whole AS BIGINT) AS VARCHAR) END AS user_phone_number,
       CASE WHEN ct IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN epoch_ms(CAST(cv AS BIGINT)) END AS created_at_ts,
       CASE WHEN ut IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN epoch_ms(CAST(uv AS BIGINT)) END AS updated_at_ts,
       CASE WHEN rt = 'VARCHAR' AND regexp_matches(rs, '^\\s*[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN timezone('UTC', TRY_CAST(rs AS TIMESTAMPTZ))
            WHEN rt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN timezone('UTC', to_timestamp(CAST(rs AS DOUBLE))) END AS release_date,
       message_body, meta_ads_id
FROM f
"""
