"""Source tables of the coupon platform's change streams and the row shapes derived from them.

A tables folder holds one Parquet table per source: ``release_log`` and ``request_log``
(document-store change envelopes landed as decoded rows, with their Kafka position and landing
day), ``redeem_messages`` (raw JSON topic records), ``campaign_messages`` (raw framed Avro topic
records of two topics) and ``schema_registry`` (Avro schema versions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import apply_job_settings, table_path
from tidemark.sources.landed import scan_landed
from tidemark.spec import TableSpec

RELEASE_LOG = "release_log"
REQUEST_LOG = "request_log"
CHAT_REQUEST_LOG = "chat_request_log"
REDEEM_MESSAGES = "redeem_messages"
OUTLET_REDEEM_MESSAGES = "outlet_redeem_messages"
CAMPAIGN_MESSAGES = "campaign_messages"
QUOTA_MESSAGES = "quota_messages"
SCHEMA_REGISTRY = "schema_registry"

CAMPAIGN_TOPIC = "cdc.reldb.couponcore.campaigns"
REDEEM_STATUS_TOPIC = "stream.coupon.redeem_status"

# Source position of a landed change: equal positions are redelivered copies of one record.
LOG_POSITION = ("topic", "kafka_partition", "kafka_offset")
LOG_TIEBREAK = ("kafka_partition", "kafka_offset")
MESSAGE_TIEBREAK = ("partition", "offset")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One source table of the folder, with the job settings applied to the session."""
    apply_job_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def landed_log(spark: SparkSession, tables_dir: str, day: str | None = None, name: str = RELEASE_LOG) -> DataFrame:
    """Landed change envelopes of one log, one landing day or all of them."""
    apply_job_settings(spark)
    return scan_landed(spark, table_path(tables_dir, name), day)


def release_table_spec(path: str, name: str = "release_cdc", by_day: bool = True, **kw) -> TableSpec:
    """The keyed release table: identity (ts_date, oid), newest ts_ms wins, ties to the later position."""
    return TableSpec(
        name=name,
        path=path,
        keys=("oid",),
        ordering=("ts_ms",),
        partition_by=("ts_date",) if by_day else (),
        tiebreak=LOG_TIEBREAK,
        **kw,
    )


def position_text(partition: Column | str, offset: Column | str) -> Column:
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.concat_ws(":", p.cast("string"), o.cast("string"))
