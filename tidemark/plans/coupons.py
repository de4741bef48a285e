"""Coupon jobs that bring several topics together: the coupon ledger, quota use, status
transitions, fulfilment of requests, the campaign's state at release, and erasure of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_ms_to_date
from tidemark.operators.documents import REDEEM_DOC_DDL, doc_oid, parse_document
from tidemark.operators.latest import latest_per_key
from tidemark.operators.ordered import exact_median, max_before, previous_value
from tidemark.plans.campaigns import value_subject
from tidemark.plans.inputs import (
    CAMPAIGN_MESSAGES,
    CAMPAIGN_TOPIC,
    CHAT_REQUEST_LOG,
    LOG_TIEBREAK,
    MESSAGE_TIEBREAK,
    OUTLET_REDEEM_MESSAGES,
    QUOTA_MESSAGES,
    REDEEM_MESSAGES,
    RELEASE_LOG,
    REQUEST_LOG,
    SCHEMA_REGISTRY,
    load,
)
from tidemark.plans.reports import current_documents, phone_number
from tidemark.session import apply_job_settings, new_work_dir
from tidemark.sinks.table import read_stored, register_table, remove_rows, upsert_table
from tidemark.sources.avro import OK, decode_avro_messages
from tidemark.sources.messages import decode_json_messages
from tidemark.spec import TableSpec

COUPON_DDL = (
    "_id struct<`$oid`: string>, campaign_id bigint, coupon_code string, status string, phone_number variant, "
    "createdAt struct<`$date`: bigint>"
)
REQUEST_DDL = (
    "_id struct<`$oid`: string>, campaign_id bigint, phone_number variant, request_status string, "
    "createdAt struct<`$date`: bigint>, metadata struct<channel: string>"
)


def documents_with_id(log: DataFrame, ddl: str) -> DataFrame:
    """Changes whose ``after`` is a JSON object with a document id, parsed into ``doc`` and ``oid``."""
    parsed = parse_document(log, ddl).where(F.col("doc_ok"))
    return parsed.withColumn("oid", doc_oid()).where(F.col("oid").isNotNull())


def campaign_changes(spark: SparkSession, tables_dir: str, table: str, topic: str, keep: tuple[str, ...] = MESSAGE_TIEBREAK) -> DataFrame:
    """Decodable changes of one campaign topic: campaign id, commit time, the message columns ``keep`` and the row's fields."""
    decoded = decode_avro_messages(
        load(spark, tables_dir, table).where(F.col("topic") == topic),
        load(spark, tables_dir, SCHEMA_REGISTRY),
        value_subject(CAMPAIGN_TOPIC),
        keep=list(keep),
    ).where(F.col("status") == OK)
    record = F.col("record")
    row = F.when(record["op"] == "d", record["before"]).otherwise(record["after"])
    return decoded.select(
        row["campaign_id"].alias("campaign_id"), record["source"]["ts_ms"].alias("changed_ms"), *keep,
        (record["op"] == "d").alias("deleted"), row["status"].alias("status"), row["budget"].alias("budget"),
        row["coupon_quota"].alias("coupon_quota"),
    ).where(F.col("campaign_id").isNotNull())


QUOTA_TOPIC = "cdc.reldb.couponcore.campaign_quotas"


def campaign_quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct coupons released per campaign against the quota of the campaign's current row.

    Campaign rows come from the campaign topic and the quota topic; the newest commit wins, and a
    campaign whose newest change is a delete has no quota.
    """
    release = parse_document(load(spark, tables_dir, RELEASE_LOG), "campaign_id bigint, coupon_code string")
    released = (
        release.where(F.col("doc_ok"))
        .select("doc.campaign_id", "doc.coupon_code")
        .where(F.col("campaign_id").isNotNull() & F.col("coupon_code").isNotNull())
        .distinct()
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("n_released"))
    )
    changes = campaign_changes(spark, tables_dir, CAMPAIGN_MESSAGES, CAMPAIGN_TOPIC).withColumn("quota_topic", F.lit(0))
    changes = changes.unionByName(
        campaign_changes(spark, tables_dir, QUOTA_MESSAGES, QUOTA_TOPIC).withColumn("quota_topic", F.lit(1))
    )
    current = latest_per_key(changes, ["campaign_id"], ["changed_ms", "quota_topic"], MESSAGE_TIEBREAK).where(~F.col("deleted"))
    quota = F.col("coupon_quota")
    joined = released.join(current.select("campaign_id", "coupon_quota"), "campaign_id", "full")
    return joined.select("campaign_id", F.coalesce("n_released", F.lit(0)).alias("n_released"), "coupon_quota").withColumns(
        {"used_share": F.when(quota != 0, F.col("n_released") / quota), "over_quota": F.col("n_released") > quota}
    )


def release_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between consecutive versions of each release document, per campaign and day."""
    versions = (
        documents_with_id(load(spark, tables_dir, RELEASE_LOG), COUPON_DDL)
        .select("oid", "ts_ms", *LOG_TIEBREAK, "doc.status", "doc.campaign_id")
        .where(F.col("ts_ms").isNotNull() & F.col("status").isNotNull())
        .distinct()
    )
    paired = previous_value(versions, ["oid"], ["ts_ms", *LOG_TIEBREAK], None, "status", out="from_status")
    changed = paired.where(F.col("has_previous") & (F.col("from_status") != F.col("status")))
    return changed.groupBy(
        "campaign_id", epoch_ms_to_date("ts_ms").alias("ts_date"), "from_status", F.col("status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("n_transitions"))


def request_fulfilment_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per channel and day, how many got a coupon later, and the median wait.

    A request is fulfilled by the earliest later release with its campaign and phone.  Requests and
    releases are walked together from the newest to the oldest, so no pairs are formed.
    """
    created = F.col("doc.createdAt").getField("$date")
    person = [F.col("doc.campaign_id").alias("campaign_id"), phone_number(F.col("doc.phone_number")).alias("phone")]
    requests = None
    for log in (REQUEST_LOG, CHAT_REQUEST_LOG):
        docs = current_documents(load(spark, tables_dir, log), REQUEST_DDL)
        docs = docs.select(*person, created.alias("created_ms"), F.col("doc.metadata.channel").alias("channel"))
        requests = docs if requests is None else requests.unionByName(docs)
    releases = current_documents(load(spark, tables_dir, RELEASE_LOG), COUPON_DDL).select(*person, created.alias("created_ms"))
    comparable = F.col("campaign_id").isNotNull() & F.col("phone").isNotNull() & F.col("created_ms").isNotNull()
    requests = requests.withColumns({"is_release": F.lit(0), "comparable": comparable})
    events = requests.where("comparable").unionByName(
        releases.where(comparable).withColumn("is_release", F.lit(1)), allowMissingColumns=True
    )
    events = events.withColumn("newest_first", -F.col("created_ms"))
    events = events.withColumn("release_at", F.when(F.col("is_release") == 1, F.col("newest_first")))
    waited = max_before(events, ["campaign_id", "phone"], ["newest_first", "is_release"], None, "release_at", out="served")
    waited = waited.where(F.col("is_release") == 0).withColumn("delay_ms", -F.col("served") - F.col("created_ms"))
    rows = waited.unionByName(requests.where(~F.col("comparable")), allowMissingColumns=True)
    rows = rows.select("channel", epoch_ms_to_date("created_ms").alias("request_date"), "delay_ms")
    # The text of both columns stands for the group, so that null channels and days meet in joins.
    rows = rows.withColumn("group", F.to_json(F.struct("channel", "request_date")))
    counts = rows.groupBy("group", "channel", "request_date").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("delay_ms").alias("n_fulfilled")
    )
    medians = exact_median(rows, ["group"], "delay_ms", out="median_delay_ms")
    return counts.join(medians, "group", "left").drop("group")


def release_campaign_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each released coupon with its campaign's state at the moment of release.

    The state is that of the campaign's newest change not after the release; it is null when there
    is none or when that change is a delete.
    """
    releases = current_documents(load(spark, tables_dir, RELEASE_LOG), COUPON_DDL).select(
        "oid", F.col("doc.campaign_id").alias("campaign_id"), F.col("doc.createdAt").getField("$date").alias("released_ms")
    )
    datable = F.col("campaign_id").isNotNull() & F.col("released_ms").isNotNull()
    changes = campaign_changes(spark, tables_dir, CAMPAIGN_MESSAGES, CAMPAIGN_TOPIC).where(F.col("changed_ms").isNotNull())
    changes = changes.select(
        "campaign_id", F.col("changed_ms").alias("at_ms"), F.lit(0).alias("is_release"),
        F.struct("changed_ms", *MESSAGE_TIEBREAK, "deleted", "status", "budget").alias("change"),
    )
    events = releases.where(datable).withColumns({"at_ms": F.col("released_ms"), "is_release": F.lit(1)})
    events = events.unionByName(changes, allowMissingColumns=True)
    found = max_before(events, ["campaign_id"], ["at_ms", "is_release"], None, "change", out="in_force")
    found = found.where(F.col("is_release") == 1).select("oid", "campaign_id", "released_ms", "in_force")
    every = found.unionByName(releases.where(~datable), allowMissingColumns=True)
    live = F.when(~F.col("in_force.deleted"), F.col("in_force"))
    return every.select(
        "oid", "campaign_id", "released_ms", live["status"].alias("campaign_status"),
        live["budget"].alias("campaign_budget"), live["changed_ms"].alias("in_force_since_ms"),
    )


def redemption_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable version of a redemption document, from both redemption topics."""
    messages = load(spark, tables_dir, REDEEM_MESSAGES).unionByName(load(spark, tables_dir, OUTLET_REDEEM_MESSAGES))
    docs = documents_with_id(decode_json_messages(messages).where(F.col("parsed")), REDEEM_DOC_DDL)
    return docs.select(
        "topic", "oid", "ts_ms", *MESSAGE_TIEBREAK, "timestamp", "doc.coupon_code", "doc.status",
        F.col("doc.redeemedAt").getField("$date").alias("redeemed_ms"),
    )


def ledger_rows(coupons: DataFrame, redemptions: DataFrame) -> DataFrame:
    """One row per coupon document with its redemptions counted and its state."""
    coupon = latest_per_key(coupons, ["oid"], ["ts_ms"], LOG_TIEBREAK).select("oid", "coupon_code", "campaign_id")
    redeemed = F.col("status") == "redeemed"
    used = latest_per_key(redemptions, ["topic", "oid"], ["ts_ms"], MESSAGE_TIEBREAK).groupBy("coupon_code").agg(
        F.count_if(redeemed).alias("n_redeemed"), F.min(F.when(redeemed, F.col("redeemed_ms"))).alias("first_redeemed_ms")
    )
    joined = coupon.join(used, "coupon_code", "left")
    state = F.when(F.col("n_redeemed") > 0, "redeemed").when(F.col("n_redeemed") == 0, "reversed").otherwise("open")
    return joined.select(
        "oid", "coupon_code", "campaign_id", state.alias("state"), F.coalesce("n_redeemed", F.lit(0)).alias("n_redeemed"),
        "first_redeemed_ms",
    )


def coupon_ledger(spark: SparkSession, tables_dir: str, until: str = "2026-03-16") -> DataFrame:
    """Keep one row per released coupon, with its redemptions, in a table partitioned by state.

    The first run covers what had arrived by ``until``; the second upserts the coupons that later
    records concern.  A coupon whose state changed moves to its new partition.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "coupon-ledger")
    spec = TableSpec(name="coupon_ledger", path=f"{work}/coupon_ledger", keys=("oid",), ordering=("run",),
                     partition_by=("state",), unique_across_partitions=True)
    coupons = documents_with_id(load(spark, tables_dir, RELEASE_LOG), COUPON_DDL).select(
        "oid", "ts_ms", *LOG_TIEBREAK, "kafka_ts", "doc.coupon_code", "doc.campaign_id"
    )
    # Both runs read these several times; stored once, their JSON is parsed once.
    coupons.write.parquet(f"{work}/coupon_versions")
    redemption_versions(spark, tables_dir).write.parquet(f"{work}/redemption_versions")
    coupons = spark.read.parquet(f"{work}/coupon_versions")
    redemptions = spark.read.parquet(f"{work}/redemption_versions")
    first = ledger_rows(coupons.where(F.col("kafka_ts") < until), redemptions.where(F.col("timestamp") < until))

    later = redemptions.where(F.col("timestamp") >= until).select("topic", "oid").distinct()
    codes = redemptions.join(later, ["topic", "oid"], "left_semi").select("coupon_code").distinct()
    concerned = coupons.where(F.col("kafka_ts") >= until).select("oid").union(
        coupons.join(codes, "coupon_code", "left_semi").select("oid")
    )
    second = ledger_rows(coupons.join(concerned.distinct(), "oid", "left_semi"), redemptions)
    for run, rows in enumerate((first, second)):
        result = upsert_table(spark, rows.withColumn("run", F.lit(run)), spec)
        if not result.empty_batch:
            register_table(spark, spec, result.schema, result.touched, replace=True)
    return read_stored(spark, spec).select("oid", "coupon_code", "campaign_id", "state", "n_redeemed", "first_redeemed_ms")


def erase_person_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the documents of people who cancelled a chat request from the release and chat tables.

    People are known by phone number.  A document goes from all its days when any of its versions
    carries a listed number; days without such documents keep their files.  Returns, per table and
    day, the rows removed and left.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "erase")
    phone = phone_number(F.col("doc.phone_number")).alias("phone")
    chats = current_documents(load(spark, tables_dir, CHAT_REQUEST_LOG), REQUEST_DDL)
    listed = chats.where(F.col("doc.request_status") == "cancelled").select(phone).where("phone is not null").distinct()
    for name, log in (("release", RELEASE_LOG), ("chat_request", CHAT_REQUEST_LOG)):
        spec = TableSpec(name=f"{name}_documents", path=f"{work}/{name}", keys=("oid",), ordering=("ts_ms",),
                         partition_by=("ts_date",), tiebreak=LOG_TIEBREAK)
        docs = documents_with_id(load(spark, tables_dir, log), REQUEST_DDL).withColumn("ts_date", epoch_ms_to_date("ts_ms"))
        upsert_table(spark, docs.select("oid", "ts_date", "ts_ms", *LOG_TIEBREAK, "after"), spec)
        named = docs.select("oid", phone).join(listed, "phone", "left_semi").select("oid").distinct()
        # Written before the removal: the counts tell how the table was.
        stored = read_stored(spark, spec)
        flagged = (docs if stored is None else stored).join(named.withColumn("listed", F.lit(True)), "oid", "left")
        flagged.groupBy("ts_date").agg(
            F.count("listed").alias("n_erased"), F.count_if(F.col("listed").isNull()).alias("n_left")
        ).withColumn("table_name", F.lit(name)).write.mode("append").parquet(f"{work}/report")
        remove_rows(spark, named, spec)
    return spark.read.parquet(f"{work}/report").select("table_name", "ts_date", "n_erased", "n_left")


# DuckDB statements stating what the jobs over JSON topics return, over views named after the tables.

_DOCUMENTS = """
WITH logs AS (SELECT 'release' AS log, * FROM release_log UNION ALL BY NAME SELECT 'request' AS log, * FROM request_log
              UNION ALL BY NAME SELECT 'chat_request' AS log, * FROM chat_request_log),
docs AS (
  SELECT log, ts_ms, kafka_partition, kafka_offset, CAST(epoch_ms(ts_ms) AS DATE) AS ts_date, after,
         json_extract_string(after, '$._id."$oid"') AS oid, json_extract_string(after, '$.status') AS status,
         CASE WHEN json_type(after, '$.campaign_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(after, '$.campaign_id') AS BIGINT) END AS campaign_id,
         CASE WHEN json_type(after, '$.createdAt."$date"') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(after, '$.createdAt."$date"') AS BIGINT) END AS created_ms,
         regexp_replace(regexp_replace(json_extract_string(after, '$.phone_number'), '^\\s+|\\s+$', '', 'g'), '\\.[0-9]*$', '') AS digits,
         TRY_CAST(CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN digits END AS BIGINT) AS phone
  FROM (SELECT * REPLACE (CASE WHEN json_valid(after) THEN after END AS after) FROM logs)
  WHERE json_type(after) = 'OBJECT' AND oid IS NOT NULL),
newest AS (SELECT * FROM docs QUALIFY row_number() OVER (
  PARTITION BY log, oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1)
"""

STATUS_TRANSITIONS_SQL = _DOCUMENTS + """
, v AS (SELECT DISTINCT oid, ts_ms, kafka_partition, kafka_offset, ts_date, campaign_id, status FROM docs
        WHERE log = 'release' AND ts_ms IS NOT NULL AND status IS NOT NULL),
p AS (SELECT *, lag(status) OVER (PARTITION BY oid ORDER BY ts_ms, kafka_partition, kafka_offset) AS from_status FROM v)
SELECT campaign_id, ts_date, from_status, status AS to_status, count(*) AS n_transitions
FROM p WHERE from_status <> status GROUP BY ALL
"""

REQUEST_FULFILMENT_SQL = _DOCUMENTS + """
, d AS (SELECT json_extract_string(q.after, '$.metadata.channel') AS channel, CAST(epoch_ms(q.created_ms) AS DATE) AS request_date,
               (SELECT min(r.created_ms) FROM newest r WHERE r.log = 'release' AND r.campaign_id = q.campaign_id
                AND r.phone = q.phone AND r.created_ms > q.created_ms) - q.created_ms AS delay_ms
        FROM newest q WHERE q.log <> 'release')
SELECT channel, request_date, count(*) AS n_requests, count(delay_ms) AS n_fulfilled, median(delay_ms) AS median_delay_ms
FROM d GROUP BY ALL
"""

ERASED_DOCUMENTS_SQL = _DOCUMENTS + """
, listed AS (SELECT DISTINCT phone FROM newest WHERE log = 'chat_request' AND json_extract_string(after, '$.request_status') = 'cancelled'),
named AS (SELECT DISTINCT log, oid FROM docs WHERE log <> 'request' AND phone IN (SELECT phone FROM listed WHERE phone IS NOT NULL)),
stored AS (SELECT DISTINCT log, ts_date, oid FROM docs WHERE log <> 'request')
SELECT s.log AS table_name, ts_date, count(n.oid) AS n_erased, count(*) - count(n.oid) AS n_left
FROM stored s LEFT JOIN named n ON n.log = s.log AND n.oid = s.oid GROUP BY ALL
"""

COUPON_LEDGER_SQL = _DOCUMENTS + """
, t AS (SELECT topic, "partition", "offset", decode(value) AS txt FROM redeem_messages WHERE value IS NOT NULL
        UNION ALL SELECT topic, "partition", "offset", decode(value) FROM outlet_redeem_messages WHERE value IS NOT NULL),
o AS (SELECT * FROM (SELECT * REPLACE (CASE WHEN json_valid(txt) THEN txt END AS txt) FROM t) WHERE json_type(txt) = 'OBJECT'),
e AS (SELECT *, CASE WHEN coalesce(json_type(txt, '$.payload') <> 'NULL', false) THEN json_extract(txt, '$.payload') ELSE txt END AS env FROM o),
a AS (SELECT *, CASE WHEN json_type(env, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(env, '$.ts_ms') AS BIGINT) END AS ts_ms,
             CASE WHEN json_valid(json_extract_string(env, '$.after')) THEN json_extract_string(env, '$.after') END AS doc FROM e),
r AS (SELECT *, json_extract_string(doc, '$._id."$oid"') AS oid FROM a WHERE json_type(doc) = 'OBJECT' AND oid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY topic, oid ORDER BY ts_ms DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1),
used AS (SELECT json_extract_string(doc, '$.coupon_code') AS coupon_code, count(*) AS n,
                count(*) FILTER (json_extract_string(doc, '$.status') = 'redeemed') AS n_redeemed,
                min(CAST(json_extract(doc, '$.redeemedAt."$date"') AS BIGINT))
                  FILTER (json_extract_string(doc, '$.status') = 'redeemed') AS first_redeemed_ms
         FROM r GROUP BY 1),
c AS (SELECT oid, json_extract_string(after, '$.coupon_code') AS coupon_code, campaign_id FROM newest WHERE log = 'release')
SELECT oid, c.coupon_code, campaign_id,
       CASE WHEN n_redeemed > 0 THEN 'redeemed' WHEN n > 0 THEN 'reversed' ELSE 'open' END AS state,
       coalesce(n_redeemed, 0) AS n_redeemed, first_redeemed_ms
FROM c LEFT JOIN used u ON u.coupon_code = c.coupon_code
"""
