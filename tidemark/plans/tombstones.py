"""Delete markers of the stored campaign table that expire without letting a late update bring a campaign back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import DELETED
from tidemark.plans.coupons import QUOTA_TOPIC, campaign_changes
from tidemark.plans.inputs import CAMPAIGN_MESSAGES, CAMPAIGN_TOPIC, MESSAGE_TIEBREAK, QUOTA_MESSAGES
from tidemark.session import apply_job_settings, new_work_dir
from tidemark.sinks.table import read_stored, remove_rows, upsert_table
from tidemark.spec import TableSpec

KEPT_DAYS = 3
COUNTS = "run_day date, n_live long, n_tombstones long, n_expired long, n_too_late long"


def merge_and_expire(spark: SparkSession, changes: DataFrame, spec: TableSpec, too_late: str, limit_ms: int) -> tuple[int, int, int, int]:
    """Merge changes into a stored table with delete markers, then remove the markers older than a limit.

    A change older than the limit of a key that the table does not hold may belong to a row whose
    marker has expired.  It is written to ``too_late`` instead, so that it brings nothing back.
    Returns the numbers of live rows and markers left, markers removed and changes set aside.
    """
    stored, (order,) = read_stored(spark, spec), spec.ordering
    old = F.coalesce(F.col(order) < limit_ms, F.lit(False))
    late = changes.where(old)
    if stored is not None:
        known = stored.select(*spec.keys)
        late = late.join(known, list(spec.keys), "left_anti")
        changes = changes.where(~old).unionByName(changes.where(old).join(known, list(spec.keys), "left_semi"))
    else:
        changes = changes.where(~old)
    late.write.mode("overwrite").parquet(too_late)
    upsert_table(spark, changes, spec)
    stored = read_stored(spark, spec)
    n_late = spark.read.schema(late.schema).parquet(too_late).count()
    if stored is None:
        return 0, 0, 0, n_late
    expired = F.col(DELETED) & old
    live, marked, gone = stored.agg(F.count_if(~F.col(DELETED)), F.count_if(DELETED), F.count_if(expired)).first()
    if gone:
        remove_rows(spark, stored.where(expired).select(*spec.keys), spec)
    return live, marked - gone, gone, n_late


def expire_campaign_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the campaign table day by day with delete markers kept for three days, and report each run.

    Campaign changes and later quota changes are decoded once and laid out by day of arrival; each run
    reads its own day.  The newest commit time wins, ties go to the quota topic and the later position.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "tombstones")
    sources = ((CAMPAIGN_MESSAGES, CAMPAIGN_TOPIC), (QUOTA_MESSAGES, QUOTA_TOPIC))
    parts = [campaign_changes(spark, tables_dir, *source, (*MESSAGE_TIEBREAK, "timestamp")).withColumn("quota_topic", F.lit(n)) for n, source in enumerate(sources)]
    decoded = parts[0].unionByName(parts[1]).withColumn("run_day", F.to_date("timestamp")).drop("timestamp")
    decoded.write.partitionBy("run_day").parquet(f"{work}/changes")
    changes = spark.read.schema(decoded.schema).parquet(f"{work}/changes")
    spec = TableSpec(
        name="campaigns_expiring", path=f"{work}/campaigns", keys=("campaign_id",), ordering=("changed_ms",),
        tiebreak=("quota_topic", *MESSAGE_TIEBREAK), delete_when="deleted", options={"buckets": 8},
    )
    report = []
    for day in sorted(r[0] for r in changes.select("run_day").distinct().collect()):
        end = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1 - KEPT_DAYS)
        own = changes.where(F.col("run_day") == F.lit(day)).drop("run_day")
        counts = merge_and_expire(spark, own, spec, f"{work}/too_late/run_day={day}", int(end.timestamp() * 1000))
        report.append((day, *counts))
    return spark.createDataFrame(report, COUNTS)
