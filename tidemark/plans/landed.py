"""Landed change envelopes to a keyed, day-partitioned table.

The landed job reads Parquet envelopes of the release collection, normalises them (document as a
string map, change day, document id), rejects rows without a document id into a quarantine
table, keeps the newest version of each document per change day and upserts into a table
partitioned by that day, which it then registers in the catalog.  Loading the landing folders
in any order, in any split, or twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.envelope import normalize_mongo_cdc
from tidemark.operators.keys import REJECT_REASON, record_key
from tidemark.plans.inputs import RELEASE_LOG, landed_log, release_table_spec
from tidemark.session import apply_job_settings, new_work_dir, table_path
from tidemark.sinks.table import UpsertResult, read_stored, register_table, upsert_table, write_partitioned
from tidemark.sources.landed import landed_days, scan_landed
from tidemark.spec import TableSpec

TABLE_COLUMNS = ["oid", "ts_date", "ts_ms", "op", "values"]


def quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected rows, with their reason, to a quarantine table by landing day and reason.

    The landing days of a load replace their own quarantine partitions, so loading a day again
    leaves one copy of its rejected rows.
    """
    write_partitioned(rejected, path, ["land_day", REJECT_REASON], mode="overwrite")


def load_landed(spark: SparkSession, envelopes: DataFrame, spec: TableSpec, quarantine_path: str | None = None,
                register: bool = True) -> UpsertResult:
    """Normalise, key, and upsert one load of landed envelopes into ``spec``'s table."""
    normalized = normalize_mongo_cdc(envelopes)
    valid, rejected = record_key(normalized, "oid")
    if quarantine_path:
        quarantine(rejected, quarantine_path)
    result = upsert_table(spark, valid, spec)
    if register and not result.empty_batch:
        register_table(spark, spec, result.schema, result.touched, replace=True)
    return result


def landed_release_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed release folder into the keyed release table and read it back."""
    apply_job_settings(spark)
    work = new_work_dir(spark, "landed-release")
    spec = release_table_spec(f"{work}/release_cdc")
    envelopes = landed_log(spark, tables_dir)
    load_landed(spark, envelopes, spec, quarantine_path=f"{work}/release_cdc_rejected")
    return read_stored(spark, spec).select(*TABLE_COLUMNS)


def landed_daily_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed release folders one day per run, in day order, into the same table.

    Each run rewrites only the change-day partitions its rows touch; a late row landing on a
    later day never replaces a stored row with a greater ``ts_ms``.  The final table equals a
    single load of all folders.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "landed-daily")
    spec = release_table_spec(f"{work}/release_cdc", name="release_cdc_daily")
    for day in landed_days(scan_landed(spark, table_path(tables_dir, RELEASE_LOG))):
        load_landed(spark, landed_log(spark, tables_dir, day), spec, quarantine_path=f"{work}/release_cdc_rejected")
    return read_stored(spark, spec).select("oid", "ts_date", "ts_ms", "op")


def write_partitioned_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay out normalised release rows (repeats kept) as one folder per change day, and count them back.

    The read-back uses an explicit schema so the day stays a date.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "write-partitioned")
    rows = normalize_mongo_cdc(landed_log(spark, tables_dir))
    valid, _ = record_key(rows, "oid")
    path = f"{work}/release_rows"
    write_partitioned(valid, path, ["ts_date"])
    back = spark.read.schema(valid.schema).parquet(path)
    return back.groupBy("ts_date").agg(F.count(F.lit(1)).alias("n_rows"))


# DuckDB statement stating the keyed release table after loading every landing day (one row per
# (ts_date, oid) with its winning change), over a view named after the source table.
KEYED_RELEASE_ROWS_SQL = """
WITH k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid,
                  CAST(epoch_ms(ts_ms) AS DATE) AS ts_date FROM release_log)
SELECT oid, ts_date, ts_ms, op FROM k WHERE oid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts_date, oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
"""
