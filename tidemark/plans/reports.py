"""Operational reports over the change logs: volumes, lag, duplicates, hot keys, drift, matching.

Counts use partial (map-side) aggregation, distinct counts dedupe on the source position first,
and approximate statistics use mergeable sketches (quantile summaries, HyperLogLog++), so a hot
key or a large day never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.json import json_to_map, json_to_struct, parsed_ok, variant_text
from tidemark.functions.text import normalize_phone, phone_form
from tidemark.functions.time import epoch_ms_to_date
from tidemark.operators.documents import (
    REDEEM_DOC_DDL,
    RELEASE_DOC_DDL,
    REQUEST_DOC_DDL,
    doc_oid,
    key_oid,
    parse_document,
    referral,
    text_oid,
)
from tidemark.operators.latest import drop_copies, latest_per_key
from tidemark.operators.ordered import next_value
from tidemark.plans.inputs import (
    CAMPAIGN_MESSAGES,
    CHAT_REQUEST_LOG,
    LOG_POSITION,
    LOG_TIEBREAK,
    MESSAGE_TIEBREAK,
    OUTLET_REDEEM_MESSAGES,
    QUOTA_MESSAGES,
    REDEEM_MESSAGES,
    RELEASE_LOG,
    REQUEST_LOG,
    load,
    position_text,
)
from tidemark.plans.messages import redeem_envelopes

LATE_AFTER_MS = 3_600_000
# Offsets per block when a topic partition is searched for gaps.
GAP_BLOCK = 1 << 20


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, RELEASE_LOG).unionByName(load(spark, tables_dir, REQUEST_LOG))


def change_volume_by_day_op(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events per change day, collection and operation; redelivered copies count once."""
    keep = [F.col("source.collection").alias("collection"), epoch_ms_to_date("ts_ms").alias("ts_date"), "op"]
    df = drop_copies(_logs(spark, tables_dir), LOG_POSITION, keep)
    return df.groupBy("collection", "ts_date", "op").agg(F.count(F.lit(1)).alias("n_events"))


def _delay_ms() -> F.Column:
    return F.unix_millis(F.col("kafka_ts")) - F.col("ts_ms")


def consumer_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of broker delay per change day.

    Quantile summaries are merged across tasks; accuracy 10,000 keeps every value within 0.01%
    of the row count of its requested rank.
    """
    log = load(spark, tables_dir, RELEASE_LOG).where(F.col("ts_ms").isNotNull())
    df = drop_copies(log, LOG_POSITION, [epoch_ms_to_date("ts_ms").alias("ts_date"), _delay_ms().alias("delay_ms")])
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], 10000)
    agg = df.groupBy("ts_date").agg(q.alias("_q"))
    return agg.select("ts_date", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def distinct_documents_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct documents changed per day and collection (HyperLogLog++, 1% error)."""
    df = _logs(spark, tables_dir).where(F.col("ts_ms").isNotNull())
    return df.groupBy(F.col("source.collection").alias("collection"), epoch_ms_to_date("ts_ms").alias("ts_date")).agg(
        F.approx_count_distinct(key_oid("kafka_key"), 0.01).alias("n_docs")
    )


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once.

    ``position``: a landed (partition, offset) that occurs more than once, with its occurrences.
    ``value``: a raw message value repeated byte for byte at several positions (producer
    retries), with the number of positions; the item is the message key as text and the first
    offset.  Values are grouped by their SHA-256 digest, so only digests are shuffled.
    """
    release = load(spark, tables_dir, RELEASE_LOG)
    positions = (
        release.groupBy("kafka_partition", "kafka_offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit("position").alias("kind"), position_text("kafka_partition", "kafka_offset").alias("item"), "copies")
    )
    redeem = load(spark, tables_dir, "redeem_messages").where(F.col("value").isNotNull())
    values = (
        redeem.groupBy(F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_len"))
        .agg(
            F.count_distinct("partition", "offset").alias("copies"),
            F.min_by(F.col("key"), F.struct("offset", "partition")).alias("_key"),
            F.min("offset").alias("_first"),
        )
        .where(F.col("copies") > 1)
        .select(
            F.lit("value").alias("kind"),
            F.concat_ws(":", F.col("_key").cast("string"), F.col("_first").cast("string")).alias("item"),
            "copies",
        )
    )
    return positions.unionByName(values)


def hot_key_report(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Top documents by number of change events (redelivered copies counted once), to spot skew."""
    df = drop_copies(load(spark, tables_dir, RELEASE_LOG), LOG_POSITION, [key_oid("kafka_key").alias("oid")])
    total = df.count()
    counts = df.groupBy("oid").agg(F.count(F.lit(1)).alias("n_changes"))
    order = [F.col("n_changes").desc(), F.col("oid").asc_nulls_last()]
    top_rows = counts.orderBy(*order).limit(top)
    ranked = top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "oid",
        "n_changes",
        (F.col("n_changes") / F.lit(max(total, 1))).alias("share_of_rows"),
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: rows, rows that reached the broker over an hour late, and the worst delay."""
    log = load(spark, tables_dir, RELEASE_LOG).where(F.col("ts_ms").isNotNull())
    df = drop_copies(log, LOG_POSITION, ["land_day", _delay_ms().alias("delay_ms")])
    delay = F.col("delay_ms")
    return df.groupBy("land_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay > LATE_AFTER_MS, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_ms"),
    )


def schema_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First change day each top-level release document field appears, and how many rows hold it."""
    df = load(spark, tables_dir, RELEASE_LOG).select("ts_ms", json_to_map("after").alias("m")).where(F.col("m").isNotNull())
    fields = df.select(F.explode(F.map_keys("m")).alias("field"), epoch_ms_to_date("ts_ms").alias("ts_date"))
    return fields.groupBy("field").agg(F.min("ts_date").alias("first_day"), F.count(F.lit(1)).alias("n_docs"))


def phone_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every written form of document phone numbers across both logs, with normalisation failures.

    One row per (collection, form): how many values take that form, how many normalise to
    digits, and how many fail (absent values count as failures of their own form).
    """
    df = _logs(spark, tables_dir).withColumn("doc", json_to_struct("after", "phone_number variant"))
    df = df.where(parsed_ok("after", "doc"))
    raw = variant_text(F.col("doc.phone_number"))
    norm = normalize_phone(raw)
    return df.groupBy(F.col("source.collection").alias("collection"), phone_form(raw).alias("form")).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(norm).alias("n_normalized"),
        F.count(F.when(norm.isNull(), 1)).alias("n_failed"),
    )


def ad_referral_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest release documents per ad id and change day, from the flattened referral column."""
    df = load(spark, tables_dir, RELEASE_LOG).withColumns({"oid": text_oid("after"), "ts_date": epoch_ms_to_date("ts_ms")})
    latest = latest_per_key(df.where(F.col("oid").isNotNull()), ["ts_date", "oid"], ["ts_ms"], LOG_TIEBREAK)
    flat = parse_document(latest, RELEASE_DOC_DDL).withColumn("meta_ads_id", referral("doc").getField("source_id"))
    return flat.groupBy("ts_date", "meta_ads_id").agg(F.count(F.lit(1)).alias("n_docs"))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of offsets that never landed, per topic partition, over all landed topics.

    Offsets are compared within blocks and the blocks are stitched together, so a topic partition
    of any length is spread over many tasks.
    """
    landed = None
    for table, (partition, offset) in {
        **dict.fromkeys((RELEASE_LOG, REQUEST_LOG, CHAT_REQUEST_LOG), LOG_TIEBREAK),
        **dict.fromkeys((REDEEM_MESSAGES, OUTLET_REDEEM_MESSAGES, CAMPAIGN_MESSAGES, QUOTA_MESSAGES), MESSAGE_TIEBREAK),
    }.items():
        rows = load(spark, tables_dir, table).select("topic", F.col(partition).alias("partition"), F.col(offset).alias("offset"))
        landed = rows if landed is None else landed.unionByName(rows)
    block = F.floor(F.col("offset") / GAP_BLOCK)
    paired = next_value(landed.distinct(), ["topic", "partition"], ["offset"], block, "offset", out="following")
    return paired.where(F.col("following") > F.col("offset") + 1).select(
        "topic", "partition", (F.col("offset") + 1).alias("first_missing"), (F.col("following") - F.col("offset") - 1).alias("n_missing")
    )


OFFSET_GAP_SQL = """
WITH p AS (
  SELECT topic, kafka_partition AS "partition", kafka_offset AS "offset" FROM release_log
  UNION SELECT topic, kafka_partition, kafka_offset FROM request_log
  UNION SELECT topic, kafka_partition, kafka_offset FROM chat_request_log
  UNION SELECT topic, "partition", "offset" FROM redeem_messages
  UNION SELECT topic, "partition", "offset" FROM outlet_redeem_messages
  UNION SELECT topic, "partition", "offset" FROM campaign_messages
  UNION SELECT topic, "partition", "offset" FROM quota_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS following FROM p)
SELECT topic, "partition", "offset" + 1 AS first_missing, following - "offset" - 1 AS n_missing
FROM n WHERE following > "offset" + 1
"""


def current_documents(df: DataFrame, ddl: str) -> DataFrame:
    """Newest parseable document per id (greatest ts_ms, ties to the later position)."""
    parsed = parse_document(df, ddl).where(F.col("doc_ok"))
    parsed = parsed.withColumn("oid", doc_oid()).where(F.col("oid").isNotNull())
    return latest_per_key(parsed, ["oid"], ["ts_ms"], LOG_TIEBREAK)


def phone_number(c) -> F.Column:
    return normalize_phone(variant_text(c)).cast("long")


def request_to_release_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match current coupon requests to current releases of the same campaign and phone number."""
    requests = current_documents(load(spark, tables_dir, REQUEST_LOG), REQUEST_DOC_DDL)
    releases = current_documents(load(spark, tables_dir, RELEASE_LOG), RELEASE_DOC_DDL)
    pairs = (
        releases.select(F.col("doc.campaign_id").alias("campaign_id"), phone_number(F.col("doc.phone_number")).alias("phone"))
        .where(F.col("campaign_id").isNotNull() & F.col("phone").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    req = requests.select(
        F.col("oid").alias("request_oid"),
        F.col("doc.campaign_id").alias("campaign_id"),
        phone_number(F.col("doc.phone_number")).alias("phone"),
    )
    joined = req.join(pairs, ["campaign_id", "phone"], "left")
    return joined.select("request_oid", "campaign_id", F.coalesce("_hit", F.lit(False)).alias("matched"))


def release_redeem_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: coupons released versus released coupons that were redeemed."""
    release = parse_document(load(spark, tables_dir, RELEASE_LOG), "campaign_id bigint, coupon_code string").where(F.col("doc_ok"))
    released = release.select(F.col("doc.campaign_id").alias("campaign_id"), F.col("doc.coupon_code").alias("coupon_code")).distinct()
    redeem = redeem_envelopes(spark, tables_dir).where(F.col("parsed"))
    redeem = parse_document(redeem, REDEEM_DOC_DDL).where(F.col("doc_ok"))
    redeemed = (
        redeem.where(F.col("doc.status") == "redeemed")
        .select(F.col("doc.coupon_code").alias("coupon_code"))
        .where(F.col("coupon_code").isNotNull())
        .distinct()
        .withColumn("_redeemed", F.lit(True))
    )
    joined = released.join(redeemed, "coupon_code", "left")
    return joined.groupBy("campaign_id").agg(
        F.count_distinct("coupon_code").alias("n_released"),
        F.count_distinct(F.when(F.col("_redeemed"), F.col("coupon_code"))).alias("n_redeemed"),
    )


# DuckDB statements stating what the exact reports above return, over views named after the tables.

CHANGE_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM
           (SELECT * FROM release_log UNION ALL BY NAME SELECT * FROM request_log))
SELECT source.collection AS collection, CAST(epoch_ms(ts_ms) AS DATE) AS ts_date, op, count(*) AS n_events
FROM d GROUP BY ALL
"""

DUPLICATE_DELIVERY_SQL = """
SELECT 'position' AS kind, kafka_partition || ':' || kafka_offset AS item, count(*) AS copies
FROM release_log GROUP BY kafka_partition, kafka_offset HAVING count(*) > 1
UNION ALL
SELECT 'value', decode(arg_min(key, ("offset", "partition"))) || ':' || min("offset"),
       count(DISTINCT ("partition", "offset"))
FROM redeem_messages WHERE value IS NOT NULL GROUP BY value HAVING count(DISTINCT ("partition", "offset")) > 1
"""

HOT_KEY_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
                  json_extract_string(json_extract_string(kafka_key, '$.id'), '$."$oid"') AS oid FROM release_log),
c AS (SELECT oid, count(*) AS n_changes FROM d GROUP BY oid)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, oid ASC NULLS LAST) AS INTEGER) AS rank, oid, n_changes,
       n_changes / (SELECT count(*) FROM d) AS share_of_rows
FROM c ORDER BY n_changes DESC, oid ASC NULLS LAST LIMIT 20
"""

LATE_ARRIVAL_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM release_log WHERE ts_ms IS NOT NULL)
SELECT land_day, count(*) AS n_rows, count(*) FILTER (WHERE epoch_ms(kafka_ts) - ts_ms > 3600000) AS n_late,
       max(epoch_ms(kafka_ts) - ts_ms) AS max_delay_ms
FROM d GROUP BY land_day
"""

SCHEMA_DRIFT_SQL = """
WITH f AS (SELECT unnest(json_keys(after)) AS field, CAST(epoch_ms(ts_ms) AS DATE) AS ts_date
           FROM release_log WHERE json_valid(after) AND json_type(after) = 'OBJECT')
SELECT field, min(ts_date) AS first_day, count(*) AS n_docs FROM f GROUP BY field
"""

AD_REFERRAL_SQL = """
WITH k AS (SELECT *, CASE WHEN json_valid(after) THEN json_extract_string(after, '$._id."$oid"') END AS oid,
                  CAST(epoch_ms(ts_ms) AS DATE) AS ts_date FROM release_log),
w AS (SELECT * FROM k WHERE oid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ts_date, oid
                                 ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT ts_date,
       json_extract_string(after, '$.metadata.metadata.entry[0].changes[0].value.messages[0].referral.source_id') AS meta_ads_id,
       count(*) AS n_docs
FROM w GROUP BY ALL
"""

_CURRENT_DOCS = """
  SELECT oid, json_extract(after, '$.campaign_id') AS campaign_json,
         CASE WHEN json_type(after, '$.phone_number') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(after, '$.phone_number') END AS phone_raw
  FROM (SELECT *, json_extract_string(after, '$._id."$oid"') AS oid
        FROM {table} WHERE json_valid(after) AND json_type(after) = 'OBJECT')
  WHERE oid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts_ms DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
"""

REQUEST_MATCH_SQL = (
    "WITH req AS (" + _CURRENT_DOCS.format(table="request_log") + "), rel AS (" + _CURRENT_DOCS.format(table="release_log") + """),
norm AS (
  SELECT 'req' AS side, oid,
         CASE WHEN json_type(campaign_json) IN ('BIGINT', 'UBIGINT') THEN CAST(campaign_json AS BIGINT) END AS campaign_id,
         TRY_CAST(CASE WHEN regexp_full_match(w, '[+-]?[0-9]+') THEN w END AS BIGINT) AS phone
  FROM (SELECT *, regexp_replace(regexp_replace(phone_raw, '^\\s+|\\s+$', '', 'g'), '\\.[0-9]*$', '') AS w FROM req)
  UNION ALL
  SELECT 'rel', oid,
         CASE WHEN json_type(campaign_json) IN ('BIGINT', 'UBIGINT') THEN CAST(campaign_json AS BIGINT) END,
         TRY_CAST(CASE WHEN regexp_full_match(w, '[+-]?[0-9]+') THEN w END AS BIGINT)
  FROM (SELECT *, regexp_replace(regexp_replace(phone_raw, '^\\s+|\\s+$', '', 'g'), '\\.[0-9]*$', '') AS w FROM rel))
SELECT r.oid AS request_oid, r.campaign_id,
       EXISTS (SELECT 1 FROM norm x WHERE x.side = 'rel' AND x.campaign_id = r.campaign_id AND x.phone = r.phone) AS matched
FROM norm r WHERE r.side = 'req'
"""
)

RELEASE_REDEEM_FUNNEL_SQL = """
WITH rel AS (
  SELECT DISTINCT
         CASE WHEN json_type(after, '$.campaign_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(after, '$.campaign_id') AS BIGINT) END AS campaign_id,
         json_extract_string(after, '$.coupon_code') AS coupon_code
  FROM release_log WHERE CASE WHEN json_valid(after) THEN json_type(after) = 'OBJECT' ELSE false END),
t AS (SELECT decode(value) AS txt FROM redeem_messages WHERE value IS NOT NULL),
o AS (SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS outer_ok FROM t),
e AS (SELECT CASE WHEN outer_ok AND coalesce(json_type(txt, '$.payload') <> 'NULL', false) THEN json_extract(txt, '$.payload')
                  WHEN outer_ok THEN txt END AS env FROM o),
a AS (SELECT json_extract_string(env, '$.after') AS doc FROM e
      WHERE CASE WHEN env IS NOT NULL THEN json_type(env) = 'OBJECT' ELSE false END),
red AS (SELECT DISTINCT json_extract_string(doc, '$.coupon_code') AS coupon_code FROM a
        WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
          AND json_extract_string(doc, '$.status') = 'redeemed' AND json_extract_string(doc, '$.coupon_code') IS NOT NULL)
SELECT campaign_id, count(DISTINCT coupon_code) AS n_released,
       count(DISTINCT CASE WHEN coupon_code IN (SELECT coupon_code FROM red) THEN coupon_code END) AS n_redeemed
FROM rel GROUP BY campaign_id
"""


def release_to_redeem_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from a coupon's first release change to its first redemption, per campaign.

    Each coupon code is reduced to one row on each side first (earliest release change with its
    campaign; earliest redeemed change), so the join is one-to-one however many changes a code
    has.  Percentiles are approximate (quantile summaries, 0.01% rank error).
    """
    release = parse_document(load(spark, tables_dir, RELEASE_LOG), "campaign_id bigint, coupon_code string").where(F.col("doc_ok"))
    released = (
        release.where(F.col("doc.coupon_code").isNotNull() & F.col("ts_ms").isNotNull())
        .groupBy(F.col("doc.coupon_code").alias("coupon_code"))
        .agg(
            F.min("ts_ms").alias("released_ms"),
            F.min_by(F.col("doc.campaign_id"), F.struct("ts_ms", "kafka_partition", "kafka_offset")).alias("campaign_id"),
        )
    )
    redeem = parse_document(redeem_envelopes(spark, tables_dir).where(F.col("parsed")), REDEEM_DOC_DDL)
    redeemed = (
        redeem.where(F.col("doc_ok") & (F.col("doc.status") == "redeemed") & F.col("ts_ms").isNotNull())
        .groupBy(F.col("doc.coupon_code").alias("coupon_code"))
        .agg(F.min("ts_ms").alias("redeemed_ms"))
    )
    pairs = released.join(redeemed, "coupon_code").withColumn("latency_ms", F.col("redeemed_ms") - F.col("released_ms"))
    q = F.percentile_approx("latency_ms", [0.5, 0.9], 10000)
    return pairs.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_redeemed"),
        q[0].alias("p50_ms"),
        q[1].alias("p90_ms"),
        F.max("latency_ms").alias("max_ms"),
    )

PHONE_QUALITY_SQL = """
WITH p AS (
  SELECT source.collection AS collection,
         CASE WHEN json_type(after, '$.phone_number') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(after, '$.phone_number') END AS raw
  FROM (SELECT source, after FROM release_log UNION ALL SELECT source, after FROM request_log)
  WHERE CASE WHEN json_valid(after) THEN json_type(after) = 'OBJECT' ELSE false END),
n AS (SELECT *, regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '\\.[0-9]*$', '') AS whole FROM p),
f AS (
  SELECT collection,
         CASE WHEN raw IS NULL THEN 'absent'
              WHEN regexp_matches(raw, '^\\s|\\s$') THEN 'padded'
              WHEN regexp_full_match(raw, '\\+[0-9]+') THEN 'plus_prefix'
              WHEN regexp_full_match(raw, '0[0-9]+') THEN 'leading_zero'
              WHEN regexp_full_match(raw, '[0-9]+\\.[0-9]*') THEN 'decimal_suffix'
              WHEN regexp_full_match(raw, '[0-9]{20,}') THEN 'too_long'
              WHEN regexp_full_match(raw, '[0-9]+') THEN 'digits'
              WHEN regexp_matches(raw, '[-\\s]') THEN 'separators'
              ELSE 'other' END AS form,
         CASE WHEN regexp_full_match(whole, '[+-]?[0-9]+') THEN TRY_CAST(whole AS BIGINT) END AS norm
  FROM n)
SELECT collection, form, count(*) AS n_values, count(norm) AS n_normalized, count(*) - count(norm) AS n_failed
FROM f GROUP BY collection, form
"""
