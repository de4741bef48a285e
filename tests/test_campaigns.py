"""Campaign and status jobs: decoding is checked by round trips elsewhere; here the table logic on
top of the decoded rows is checked against SQL over those rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import spark_rows
from tidemark.operators.envelope import unwrap_mysql_cdc
from tidemark.plans import campaigns
from tidemark.plans.inputs import CAMPAIGN_TOPIC


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def decoded(spark, tables_dir):
    con = duckdb.connect()
    rows = campaigns.campaign_rows(spark, tables_dir).toPandas()
    con.register("rows", rows)
    status = campaigns.decoded_topic(spark, tables_dir, "stream.coupon.redeem_status")
    status = status.where("status = 'ok'").select("partition", "offset", "schema_id", "record.*").toPandas()
    con.register("status_rows", status)
    return con


def as_set(df):
    return set(spark_rows(df))


def test_deletes_hide_campaigns(spark, tables_dir, decoded):
    got = as_set(campaigns.apply_campaign_deletes(spark, tables_dir))
    want = decoded.sql(
        """SELECT campaign_id, status, _event_origin_ts_ms FROM (
             SELECT * FROM rows WHERE campaign_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY campaign_id
                                        ORDER BY _event_origin_ts_ms DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1)
           WHERE _op IS DISTINCT FROM 'd'"""
    ).fetchall()
    assert got == set(want)


def test_budget_history_drops_repeats(spark, tables_dir, decoded):
    got = as_set(campaigns.campaign_budget_history(spark, tables_dir))
    want = decoded.sql(
        """WITH a AS (SELECT campaign_id, _event_origin_ts_ms, budget, "partition", "offset" FROM rows WHERE _op <> 'd'),
           l AS (SELECT *, lag(budget) OVER w AS prev, row_number() OVER w AS rn FROM a
                 WINDOW w AS (PARTITION BY campaign_id ORDER BY _event_origin_ts_ms, "partition", "offset"))
           SELECT DISTINCT campaign_id, _event_origin_ts_ms, budget FROM l WHERE rn = 1 OR budget IS DISTINCT FROM prev"""
    ).fetchall()
    assert got == {tuple(None if v != v else v for v in r) for r in want}


def test_decode_statuses_cover_every_record(spark, tables_dir):
    out = campaigns.decode_campaign_avro(spark, tables_dir)
    counts = {r["status"]: r["count"] for r in out.groupBy("status").count().collect()}
    total = spark.read.parquet(f"{tables_dir}/campaign_messages.parquet").where(f"topic = '{CAMPAIGN_TOPIC}' and value is not null").count()
    assert sum(counts.values()) == total and counts.get("ok", 0) > 0


def test_an_undone_day_leaves_the_table_of_the_other_days(spark, tables_dir):
    day, newest = "2026-03-16", {}
    rows = unwrap_mysql_cdc(campaigns.campaign_envelopes(spark, tables_dir), row_columns=["partition", "offset", "timestamp"])
    changes = rows.where("campaign_id is not null").selectExpr("*", "cast(to_date(timestamp) as string) as day").collect()
    for r in changes:
        at = (r["_event_origin_ts_ms"], r["partition"], r["offset"])
        if r["day"] != day and at > newest.get(r["campaign_id"], ((),))[0]:
            newest[r["campaign_id"]] = (at, r)
    want = {(k, r["status"], r["budget"], at[0]) for k, (at, r) in newest.items() if r["_op"] != "d"}
    got = [tuple(r) for r in campaigns.undo_landed_day(spark, tables_dir, day).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r["day"] == day for r in changes)
