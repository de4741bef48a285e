"""Expiring delete markers against a plain replay of the same changes."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans.coupons import QUOTA_TOPIC, campaign_changes
from tidemark.plans.inputs import CAMPAIGN_MESSAGES, CAMPAIGN_TOPIC, QUOTA_MESSAGES
from tidemark.plans.tombstones import expire_campaign_tombstones, merge_and_expire
from tidemark.session import new_work_dir
from tidemark.sinks.table import read_snapshot
from tidemark.spec import TableSpec


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_daily_runs_match_a_replay(spark, data_root, folder):
    tables, days = f"{data_root}/{folder}", {}
    for n, source in enumerate([(CAMPAIGN_MESSAGES, CAMPAIGN_TOPIC), (QUOTA_MESSAGES, QUOTA_TOPIC)]):
        for r in campaign_changes(spark, tables, *source, ("partition", "offset", "timestamp")).selectExpr("*", "to_date(timestamp) as day").collect():
            days.setdefault(r["day"], []).append((r["campaign_id"], (r["changed_ms"], n, r["partition"], r["offset"]), r["deleted"]))
    stored, want = {}, []
    for day in sorted(days):
        limit = (day - dt.date(1970, 1, 1)).days * 86_400_000 - 2 * 86_400_000
        late = [c for c in days[day] if c[1][0] < limit and c[0] not in stored]
        known = set(stored)
        for key, at, deleted in days[day]:
            if (at[0] >= limit or key in known) and (key not in stored or at >= stored[key][0]):
                stored[key] = (at, deleted)
        gone = [k for k, (at, deleted) in stored.items() if deleted and at[0] < limit]
        for key in gone:
            del stored[key]
        dead = sum(deleted for _, deleted in stored.values())
        want.append((day, len(stored) - dead, dead, len(gone), len(late)))
    got = sorted(tuple(r) for r in expire_campaign_tombstones(spark, tables).collect())
    assert got == want and any(r[3] for r in want)


def test_a_late_update_after_expiry_brings_nothing_back(spark):
    work = new_work_dir(spark, "test-expiry")
    spec = TableSpec(name="t", path=f"{work}/t", keys=("k",), ordering=("ts",), delete_when="gone", options={"buckets": 2})
    runs = [([("a", 10, False), ("b", 10, False)], 0), ([("a", 20, True)], 5), ([("b", 40, False)], 30), ([("a", 15, False), ("b", 16, False), ("c", 90, False)], 60)]
    counts = [merge_and_expire(spark, spark.createDataFrame(rows, "k string, ts long, gone boolean"), spec, f"{work}/late{n}", limit) for n, (rows, limit) in enumerate(runs)]
    assert counts == [(2, 0, 0, 0), (1, 1, 0, 0), (1, 0, 1, 0), (2, 0, 0, 1)]
    assert sorted((r["k"], r["ts"]) for r in read_snapshot(spark, spec).collect()) == [("b", 40), ("c", 90)]
    assert [r["k"] for r in spark.read.parquet(f"{work}/late3").collect()] == ["a"]
