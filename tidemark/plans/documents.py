"""Jobs on whole documents: how their schema changes from day to day, and their content rebuilt from patches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.documents import key_oid
from tidemark.operators.patches import rebuild_documents
from tidemark.operators.schema_summary import merged_type, summarise
from tidemark.plans.inputs import CHAT_REQUEST_LOG, RELEASE_LOG, REQUEST_LOG, landed_log, load
from tidemark.session import apply_job_settings, new_work_dir
from tidemark.sources.landed import landed_days

DOCUMENT_LOGS = (RELEASE_LOG, REQUEST_LOG, CHAT_REQUEST_LOG)


def document_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the documents' schema, by the day on which it landed.

    One run per landed day reads only that day's documents, merges their field types into the schema
    that the run before stored, and stores the result.  A row says that a path of a topic's documents
    first got a type on that day (``old_type`` is null) or that its type changed.
    """
    apply_job_settings(spark)
    path, before = f"{new_work_dir(spark, 'schema-changes')}/schemas", None
    days = sorted({day for name in DOCUMENT_LOGS for day in landed_days(landed_log(spark, tables_dir, name=name))})
    for day in days:
        logs = [landed_log(spark, tables_dir, day, name).select("topic", "after") for name in DOCUMENT_LOGS]
        schema = summarise(reduce(DataFrame.unionByName, logs), "after", ["topic"])
        if before is not None:
            schema = schema.union(spark.read.parquet(before)).distinct()
        before = f"{path}/land_day={day}"
        schema.coalesce(1).write.mode("overwrite").parquet(before)
    if before is None:
        return spark.createDataFrame([], "topic string, path string, land_day string, old_type string, new_type string")
    stored = spark.read.schema("topic string, path string, kind string, land_day string").parquet(path)
    types = stored.groupBy("topic", "path", "land_day").agg(merged_type(F.collect_set("kind")).alias("new_type"))
    old = F.lag("new_type").over(Window.partitionBy("topic", "path").orderBy("land_day"))
    changed = types.withColumn("old_type", old).where(~F.col("old_type").eqNullSafe(F.col("new_type")))
    return changed.select("topic", "path", "land_day", "old_type", "new_type")


def rebuild_release_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full current content of every release document: its last full image with the later patches applied."""
    log = load(spark, tables_dir, RELEASE_LOG).withColumn("oid", key_oid("kafka_key")).where(F.col("oid").isNotNull())
    built = rebuild_documents(log, "oid", ("ts_ms", "kafka_partition", "kafka_offset"))
    entries = F.try_variant_get(F.try_parse_json("document"), F.lit("$.metadata.metadata.entry"), "array<variant>")
    return built.select(
        "oid",
        "document",
        F.get_json_object("document", "$.status").alias("status"),
        F.get_json_object("document", "$.updatedAt.$date").cast("long").alias("updated_ms"),
        F.get_json_object("document", "$.metadata.receivedAt").alias("received_at"),
        F.size(entries).alias("n_entries"),
    )
