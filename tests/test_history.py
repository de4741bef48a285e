"""History in two times against a replay of every instant, for changes that arrive in any order."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators.history import versions_in_two_times

START = dt.datetime(2026, 1, 1)
HOUR = 3_600_000


def test_every_past_answer_can_be_repeated(spark):
    rng = random.Random(5)
    rows = []
    for key in range(6):
        for n in range(24):
            # in order, backwards in threes, and mixed with many ties
            valid = n * HOUR if key < 2 else n // 3 * HOUR
            arrived = {0: n, 1: n - n % 3 * 2}.get(key, n + rng.randrange(4))
            rows.append((key, valid, rng.randrange(9) * 100 + n, START + dt.timedelta(minutes=40 * arrived)))
    changes = spark.createDataFrame(rows, "doc long, valid long, spot int, arrived timestamp")
    got = versions_in_two_times(changes, ["doc"], "valid", "arrived", ["spot"]).collect()
    assert len(got) <= 2 * len(rows)
    for key in range(6):
        own = [r for r in got if r["doc"] == key]
        moments = sorted({r[1] for r in rows if r[0] == key})
        for instant in {r[3] for r in rows if r[0] == key} | {START - dt.timedelta(days=1)}:
            for moment in [-1, *moments, moments[-1] + 1]:
                known = [(v, s) for k, v, s, a in rows if k == key and a <= instant and v <= moment]
                found = [
                    (r["valid"], r["spot"]) for r in own
                    if r["valid"] <= moment and (r["valid_to"] is None or moment < r["valid_to"])
                    and r["known_from"] <= instant and (r["known_to"] is None or instant < r["known_to"])
                ]
                assert found == ([max(known)] if known else [])


def test_work_does_not_grow_with_changes_that_overtake_one_another(spark):
    rows = [("a", n * HOUR // 4, n, START - dt.timedelta(minutes=n)) for n in range(120)]
    changes = spark.createDataFrame(rows, "doc string, valid long, spot int, arrived timestamp")
    spark.sparkContext.setJobGroup("backwards", "all changes arrive in reverse order")
    try:
        got = versions_in_two_times(changes, ["doc"], "valid", "arrived", ["spot"]).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("backwards")) < 60
    ends = {r["spot"]: r["valid_to"] for r in got}
    assert len(got) == 120 and ends == {n: (n + 1) * HOUR // 4 if n < 119 else None for n in range(120)}


def test_no_changes_have_no_history(spark):
    changes = spark.createDataFrame([], "doc long, valid long, spot int, arrived timestamp")
    assert versions_in_two_times(changes, ["doc"], "valid", "arrived", ["spot"]).count() == 0
