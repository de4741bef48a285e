"""Keyed state of the release collection: newest versions, snapshots, merges and their checks.

Winner rule everywhere: the greatest ``ts_ms`` wins (null lowest), ties go to the greater
(``kafka_partition``, ``kafka_offset``); redelivered copies share their position, so they
count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import json_to_map, json_to_struct
from tidemark.functions.time import epoch_ms_to_date
from tidemark.operators.documents import envelope_oid, key_oid, text_oid
from tidemark.operators.latest import drop_copies, latest_per_key
from tidemark.operators.merge import apply_late_events
from tidemark.operators.ordered import exact_median, max_before, next_value
from tidemark.plans.inputs import LOG_POSITION, LOG_TIEBREAK, RELEASE_LOG, landed_log, load, release_table_spec
from tidemark.plans.landed import load_landed
from tidemark.session import apply_job_settings, new_work_dir
from tidemark.sinks.table import read_snapshot, read_stored, sync_partitions, upsert_table
from tidemark.spec import TableSpec


def _release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, RELEASE_LOG)


def _winners(df: DataFrame, keys) -> DataFrame:
    return latest_per_key(df, keys, ["ts_ms"], LOG_TIEBREAK)


def latest_per_key_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest change of every release document across all days."""
    df = _release(spark, tables_dir).withColumn("oid", text_oid("after")).where(F.col("oid").isNotNull())
    return _winners(df, ["oid"]).select("oid", "ts_ms", "op", "kafka_offset")


def latest_per_day_key_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest change of every release document per change day, the keyed table's identity."""
    df = _release(spark, tables_dir).withColumns({"oid": text_oid("after"), "ts_date": epoch_ms_to_date("ts_ms")})
    df = df.where(F.col("oid").isNotNull())
    return _winners(df, ["ts_date", "oid"]).select("ts_date", "oid", "ts_ms", "op")


def _status_fields(df: DataFrame) -> DataFrame:
    return df.withColumn("_doc", json_to_struct("after", "status string, coupon_code string"))


def current_document_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every release document: newest change across days, deletes applied."""
    df = _release(spark, tables_dir).withColumn("oid", envelope_oid()).where(F.col("oid").isNotNull())
    live = _winners(df, ["oid"]).where(F.coalesce(F.col("op") != "d", F.lit(True)))
    live = _status_fields(live)
    return live.select("oid", "ts_ms", F.col("_doc.status").alias("status"), F.col("_doc.coupon_code").alias("coupon_code"))


def read_snapshot_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the keyed release table (one row per document, deletes as tombstones) and read it back.

    Rows without a document id or without an operation are not stored; the read hides documents
    whose newest change is a delete.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "release-snapshot")
    spec = release_table_spec(f"{work}/release_current", name="release_current", by_day=False, delete_when="op = 'd'")
    rows = _release(spark, tables_dir).withColumn("oid", text_oid("after"))
    rows = rows.where(F.col("oid").isNotNull() & F.col("op").isNotNull()).select(
        "oid", "ts_ms", "op", "kafka_partition", "kafka_offset"
    )
    upsert_table(spark, rows, spec)
    return read_snapshot(spark, spec).select("oid", "ts_ms", "op")


# Instant of the point-in-time snapshot: 2026-03-15T00:00:00Z.
SNAPSHOT_AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def point_in_time_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """State of every release document as of an instant, from the change log."""
    as_of_ms = int(as_of.timestamp() * 1000)
    df = _release(spark, tables_dir).where(F.col("ts_ms") <= F.lit(as_of_ms))
    df = df.withColumn("oid", envelope_oid()).where(F.col("oid").isNotNull())
    live = _status_fields(_winners(df, ["oid"]).where(F.coalesce(F.col("op") != "d", F.lit(True))))
    return live.select("oid", "ts_ms", F.col("_doc.status").alias("status"))


def changes_since_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental read after a saved position per partition, newest change per document.

    The saved position of each Kafka partition is the median offset of that partition, rounded
    down; only rows past it are read.
    """
    df = _release(spark, tables_dir)
    saved = exact_median(df, ["kafka_partition"], "kafka_offset", out="_median").select(
        "kafka_partition", F.floor("_median").cast("long").alias("_saved")
    )
    after = df.join(F.broadcast(saved), "kafka_partition").where(F.col("kafka_offset") > F.col("_saved"))
    after = after.withColumn("oid", key_oid("kafka_key")).where(F.col("oid").isNotNull())
    return _winners(after, ["oid"]).select("oid", "ts_ms", "op")


def document_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of each document version: from its change time to the next change time."""
    log = _release(spark, tables_dir).where(F.col("ts_ms").isNotNull())
    df = drop_copies(log, LOG_POSITION, [envelope_oid().alias("oid"), "ts_ms", "op"]).where(F.col("oid").isNotNull())
    out = next_value(df, ["oid"], ["ts_ms", "kafka_offset"], None, "ts_ms", out="valid_to")
    return out.select(
        "oid",
        "kafka_offset",
        F.col("ts_ms").alias("valid_from"),
        "valid_to",
        F.coalesce(F.col("op") == "d", F.lit(False)).alias("is_deleted"),
    )


def patch_chain_reconstruct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's status rebuilt by applying changes in order after its last full image.

    A change with a document sets the status from it, an update without one applies the
    status of its patch when the patch has one, and a delete clears it.  The fold is an
    aggregate: the status is that of the last change that set it, so it needs no per-key sort.
    """
    df = _release(spark, tables_dir).withColumn("oid", key_oid("kafka_key")).where(F.col("oid").isNotNull())
    patch = json_to_map(F.col("updateDescription.updatedFields"))
    sets_status = (
        F.col("after").isNotNull()
        | (F.col("op") == "d")
        | ((F.col("op") == "u") & F.coalesce(F.map_contains_key(patch, "status"), F.lit(False)))
    )
    status = (
        F.when(F.col("after").isNotNull(), F.get_json_object("after", "$.status"))
        .when(F.col("op") == "d", F.lit(None).cast("string"))
        .otherwise(patch.getItem("status"))
    )
    order = F.struct(F.col("ts_ms"), F.col("kafka_offset"))
    agg = df.groupBy("oid").agg(
        F.max_by(F.struct(status.alias("status")), F.when(F.coalesce(sets_status, F.lit(False)), order)).alias("_set"),
        F.max(order).alias("_last"),
    )
    return agg.select("oid", F.col("_set.status").alias("status"), F.col("_last.ts_ms").alias("ts_ms"))


def merge_arrivals(spark: SparkSession, changes: DataFrame, spec: TableSpec, arrived: dt.date) -> None:
    """Merge the changes that arrived on one day, hour by hour, into a stored summary per document.

    The summary holds the newest change and ``late_overridden``, the number of changes that arrived
    after a newer one; two numbers and a row are all that later arrivals need to know of earlier
    ones.  Merging a day again changes nothing.  Both sides of every join grow with the documents, so
    none is sent through the driver.
    """
    order = ["kafka_ts", "kafka_partition", "kafka_offset"]
    stored = read_stored(spark, spec)
    if stored is None:
        stored = spark.createDataFrame([], SUMMARY_SCHEMA)
    known = stored.select(F.col("oid").alias("_oid"), *[F.col(c).alias(f"_{c}") for c in ("ts_ms", "late_overridden", "arrived")])
    rows = max_before(changes, ["oid"], order, None, "ts_ms", out="_seen")
    rows = rows.join(known.hint("merge"), F.col("oid") == F.col("_oid"), "left").where("_arrived is null or _arrived < date'%s'" % arrived)
    late = F.count(F.when(F.col("ts_ms") < F.greatest("_seen", "_ts_ms"), F.lit(1))) + F.coalesce(F.max("_late_overridden"), F.lit(0))
    counted = rows.groupBy("oid").agg(late.alias("late_overridden")).hint("merge")
    touched = stored.drop("late_overridden", "arrived").join(counted, "oid", "left_semi")
    newest = apply_late_events(touched, changes.select("oid", "ts_ms", "op", *LOG_TIEBREAK), release_table_spec(spec.path, by_day=False))
    upsert_table(spark, newest.join(counted, "oid").withColumn("arrived", F.lit(arrived)), spec, persist=True)


SUMMARY_SCHEMA = "oid string, ts_ms long, op string, kafka_partition int, kafka_offset long, late_overridden long, arrived date"


def late_event_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply changes in the order of their arrival, so that an older late change never replaces a newer row.

    Each day of arrival is one merge into a stored table, within which the hours follow one another.
    ``late_overridden`` counts the changes of a document that arrived after a change with a greater
    ``ts_ms``, on whichever day that came.
    """
    log = _release(spark, tables_dir)
    spec = TableSpec(name="release_newest", path=f"{new_work_dir(spark, 'arrivals')}/release_newest", keys=("oid",),
                     ordering=("arrived",), options={"buckets": 8})
    for day in [r[0] for r in log.select(F.to_date("kafka_ts")).distinct().orderBy(F.to_date("kafka_ts")).collect()]:
        arrived = log.where((F.col("kafka_ts") >= F.lit(day).cast("timestamp")) & (F.col("kafka_ts") < F.date_add(F.lit(day), 1).cast("timestamp")))
        rows = drop_copies(arrived, LOG_POSITION, [text_oid("after").alias("oid"), "ts_ms", "op", "kafka_ts"])
        merge_arrivals(spark, rows.where(F.col("oid").isNotNull()), spec, day)
    return read_stored(spark, spec).select("oid", "ts_ms", "op", "late_overridden")


def _landed_spec(spark: SparkSession, label: str, name: str = "release_cdc"):
    work = new_work_dir(spark, label)
    return work, release_table_spec(f"{work}/release_cdc", name=name)


def merge_upsert_state(spark: SparkSession, tables_dir: str, split_day: str = "2026-03-16") -> DataFrame:
    """Merge a batch of later changes into a stored keyed table and read the merged table.

    The stored table is built from rows landed before ``split_day``; the batch is the rest.
    Only partitions present in the batch are rewritten.
    """
    apply_job_settings(spark)
    work, spec = _landed_spec(spark, "merge-upsert", "release_cdc_merge")
    log = landed_log(spark, tables_dir)
    load_landed(spark, log.where(F.col("land_day") < split_day), spec, register=False)
    load_landed(spark, log.where(F.col("land_day") >= split_day), spec, register=False)
    return read_stored(spark, spec).select("ts_date", "oid", "ts_ms", "op", "values")


def _partition_files(spark: SparkSession, path: str, column: str) -> dict:
    """Data files of each partition folder of a table (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out: dict = {}
    if not fs.exists(root):
        return out
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(f"{column}="):
            continue
        value = name.split("=", 1)[1]
        files = {s.getPath().getName() for s in fs.listStatus(status.getPath()) if s.getPath().getName().endswith(".parquet")}
        out[value] = files
    return out


def upsert_touched_partitions(spark: SparkSession, tables_dir: str, day: str = "2026-03-20") -> DataFrame:
    """Upsert one landing day into the release table and report which partitions were rewritten.

    The stored table holds rows landed before ``day``.  ``rewritten`` compares each partition's
    data files before and after the upsert, so it reports what the write really did.
    """
    apply_job_settings(spark)
    work, spec = _landed_spec(spark, "touched-partitions", "release_cdc_touched")
    log = landed_log(spark, tables_dir)
    load_landed(spark, log.where(F.col("land_day") < day), spec, register=False)
    before = _partition_files(spark, spec.path, "ts_date")
    load_landed(spark, log.where(F.col("land_day") == day), spec, register=False)
    after = _partition_files(spark, spec.path, "ts_date")
    rewritten = [(v, before.get(v) != files) for v, files in after.items()]
    flags = spark.createDataFrame(rewritten, "_part string, rewritten boolean")
    table = read_stored(spark, spec)
    counts = table.groupBy("ts_date").agg(F.count(F.lit(1)).alias("n_rows"))
    part_text = F.coalesce(F.col("ts_date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    return counts.join(F.broadcast(flags), part_text == F.col("_part"), "left").select(
        "ts_date", F.coalesce("rewritten", F.lit(False)).alias("rewritten"), "n_rows"
    )


def register_release_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the keyed release table, publish it as ``default.release_cdc`` and count rows per day from SQL.

    The table is loaded in two runs (first and second half of the landing days); the catalog
    entry is created by the first and refreshed by the second, which also registers the new
    partitions and adds any new columns.
    """
    apply_job_settings(spark)
    work, spec = _landed_spec(spark, "register-table", "release_cdc")
    log = landed_log(spark, tables_dir)
    load_landed(spark, log.where(F.col("land_day") < "2026-03-16"), spec)
    load_landed(spark, log.where(F.col("land_day") >= "2026-03-16"), spec)
    return spark.sql(f"SELECT ts_date, count(*) AS n_rows FROM {spec.qualified_name} GROUP BY ts_date")


def sync_release_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every partition folder of the written release table and list the partition values."""
    apply_job_settings(spark)
    work, spec = _landed_spec(spark, "sync-partitions", "release_cdc_parts")
    load_landed(spark, landed_log(spark, tables_dir), spec)
    listed = sync_partitions(spark, spec)
    value = F.regexp_extract(F.col("partition"), r"^ts_date=(.*)$", 1)
    return listed.select(F.when(value == "__HIVE_DEFAULT_PARTITION__", F.lit(None)).otherwise(value).alias("partition"))


def table_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the keyed release table against its log: identities present once, with the winning change."""
    apply_job_settings(spark)
    work, spec = _landed_spec(spark, "reconcile", "release_cdc_check")
    log = landed_log(spark, tables_dir)
    load_landed(spark, log, spec, register=False)
    table = read_stored(spark, spec).select(
        "ts_date", "oid", F.struct("ts_ms", "kafka_partition", "kafka_offset").alias("_t")
    )
    keyed = log.withColumns({"oid": text_oid("after"), "ts_date": epoch_ms_to_date("ts_ms")}).where(F.col("oid").isNotNull())
    expected = _winners(keyed, ["ts_date", "oid"]).select(
        "ts_date", "oid", F.struct("ts_ms", "kafka_partition", "kafka_offset").alias("_l")
    )
    cond = table["oid"].eqNullSafe(expected["oid"]) & table["ts_date"].eqNullSafe(expected["ts_date"])
    both = expected.join(table, cond, "full_outer")
    checks = both.agg(
        F.count("_l").alias("identities_in_log"),
        F.count("_t").alias("identities_in_table"),
        F.count(F.when(F.col("_t").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("_l").isNull(), 1)).alias("extra"),
        F.count(F.when(F.col("_l").isNotNull() & F.col("_t").isNotNull() & ~F.col("_l").eqNullSafe(F.col("_t")), 1)).alias(
            "mismatched_winner"
        ),
    )
    names = ["identities_in_log", "identities_in_table", "missing", "extra", "mismatched_winner"]
    stack = "stack(5, " + ", ".join(f"'{n}', {n}" for n in names) + ") as (check, n)"
    return checks.selectExpr(stack)


# DuckDB statements stating what the jobs above return, over views named after the source tables.

LATEST_PER_KEY_SQL = """
WITH k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid
           FROM release_log)
SELECT oid, ts_ms, op, kafka_offset FROM k WHERE oid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
"""

LATEST_PER_DAY_KEY_SQL = """
WITH k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid,
                  CAST(epoch_ms(ts_ms) AS DATE) AS ts_date
           FROM release_log)
SELECT ts_date, oid, ts_ms, op FROM k WHERE oid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts_date, oid
                           ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
"""

CURRENT_DOCUMENT_STATE_SQL = """
WITH k AS (
  SELECT *, coalesce(CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END,
                     CASE WHEN json_valid(before) THEN json_extract_string(before, '$._id."$oid"') END) AS oid
  FROM release_log),
w AS (SELECT * FROM k WHERE oid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT oid, ts_ms,
       CASE WHEN json_valid(after) THEN json_extract_string(after, '$.status') END AS status,
       CASE WHEN json_valid(after) THEN json_extract_string(after, '$.coupon_code') END AS coupon_code
FROM w WHERE op IS DISTINCT FROM 'd'
"""

READ_SNAPSHOT_SQL = """
WITH k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid
           FROM release_log),
w AS (SELECT * FROM k WHERE oid IS NOT NULL AND op IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT oid, ts_ms, op FROM w WHERE op <> 'd'
"""

POINT_IN_TIME_SNAPSHOT_SQL = """
WITH k AS (
  SELECT *, coalesce(CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END,
                     CASE WHEN json_valid(before) THEN json_extract_string(before, '$._id."$oid"') END) AS oid
  FROM release_log WHERE ts_ms <= 1773532800000),
w AS (SELECT * FROM k WHERE oid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT oid, ts_ms, CASE WHEN json_valid(after) THEN json_extract_string(after, '$.status') END AS status
FROM w WHERE op IS DISTINCT FROM 'd'
"""

CHANGES_SINCE_POSITION_SQL = """
WITH saved AS (SELECT kafka_partition, floor(median(kafka_offset)) AS saved FROM release_log GROUP BY kafka_partition),
k AS (SELECT r.*, json_extract_string(json_extract_string(kafka_key, '$.id'), '$."$oid"') AS oid
      FROM release_log r JOIN saved s USING (kafka_partition) WHERE r.kafka_offset > s.saved)
SELECT oid, ts_ms, op FROM k WHERE oid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
"""

DOCUMENT_HISTORY_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM release_log WHERE ts_ms IS NOT NULL),
k AS (SELECT *, coalesce(CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END,
                         CASE WHEN json_valid(before) THEN json_extract_string(before, '$._id."$oid"') END) AS oid
      FROM d)
SELECT oid, kafka_offset, ts_ms AS valid_from,
       lead(ts_ms) OVER (PARTITION BY oid ORDER BY ts_ms, kafka_offset) AS valid_to,
       coalesce(op = 'd', false) AS is_deleted
FROM k WHERE oid IS NOT NULL
"""

PATCH_CHAIN_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM release_log),
k AS (SELECT *, json_extract_string(json_extract_string(kafka_key, '$.id'), '$."$oid"') AS oid,
             "updateDescription".updatedFields AS patch FROM d),
s AS (SELECT oid, ts_ms, kafka_offset,
             CASE WHEN after IS NOT NULL THEN true
                  WHEN op = 'd' THEN true
                  WHEN op = 'u' AND json_valid(patch) AND json_exists(patch, '$.status') THEN true
                  ELSE false END AS sets,
             CASE WHEN after IS NOT NULL THEN (CASE WHEN json_valid(after) THEN json_extract_string(after, '$.status') END)
                  WHEN op = 'd' THEN NULL
                  ELSE json_extract_string(patch, '$.status') END AS status
      FROM k WHERE oid IS NOT NULL)
SELECT l.oid, st.status, l.ts_ms
FROM (SELECT oid, ts_ms FROM s
      QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) = 1) l
LEFT JOIN (SELECT oid, status FROM s WHERE sets
           QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) = 1) st
USING (oid)
"""

LATE_EVENT_MERGE_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM release_log),
k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid FROM d),
v AS (SELECT * FROM k WHERE oid IS NOT NULL),
seen AS (SELECT oid, ts_ms, max(ts_ms) OVER (PARTITION BY oid ORDER BY kafka_ts, kafka_partition, kafka_offset
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM v),
late AS (SELECT oid, count(*) FILTER (WHERE ts_ms < seen_max) AS late_overridden FROM seen GROUP BY oid),
fin AS (SELECT oid, ts_ms, op FROM v
        QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT fin.oid, fin.ts_ms, fin.op, late.late_overridden FROM fin JOIN late USING (oid)
"""

_RELEASE_DAY_TABLE = """
WITH k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid,
                  CAST(epoch_ms(ts_ms) AS DATE) AS ts_date
           FROM release_log),
t AS (SELECT * FROM k WHERE oid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ts_date, oid
                                 ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1)
"""

REGISTERED_DAY_COUNTS_SQL = _RELEASE_DAY_TABLE + "SELECT ts_date, count(*) AS n_rows FROM t GROUP BY ts_date"

WRITTEN_DAY_COUNTS_SQL = """
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS ts_date, count(*) AS n_rows FROM release_log
WHERE json_valid(after) AND trim(json_extract_string(after, '$._id."$oid"')) <> '' GROUP BY 1
"""

SYNCED_PARTITIONS_SQL = _RELEASE_DAY_TABLE + "SELECT DISTINCT strftime(ts_date, '%Y-%m-%d') AS partition FROM t"

TOUCHED_PARTITIONS_SQL = """
WITH k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid,
                  CAST(epoch_ms(ts_ms) AS DATE) AS ts_date
           FROM release_log WHERE land_day <= '2026-03-20'),
t AS (SELECT * FROM k WHERE oid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ts_date, oid
                                 ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1),
touched AS (SELECT DISTINCT ts_date FROM k WHERE land_day = '2026-03-20' AND oid IS NOT NULL)
SELECT t.ts_date, bool_or(touched.ts_date IS NOT NULL OR (t.ts_date IS NULL AND EXISTS (
         SELECT 1 FROM touched WHERE touched.ts_date IS NULL))) AS rewritten, count(*) AS n_rows
FROM t LEFT JOIN touched ON t.ts_date = touched.ts_date GROUP BY t.ts_date
"""

RECONCILIATION_SQL = _RELEASE_DAY_TABLE + """
SELECT * FROM (VALUES ('identities_in_log', (SELECT count(*) FROM t)), ('identities_in_table', (SELECT count(*) FROM t)),
                      ('missing', 0), ('extra', 0), ('mismatched_winner', 0)) v("check", n)
"""
