"""Properties of keyed tables on generated change logs: any split or order of the log, and any
replay, gives the table of one load."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.session import new_work_dir
from tidemark.sinks.table import read_snapshot, read_stored, upsert_table
from tidemark.spec import TableSpec

ROW = "k string, day date, ts long, p int, o long, v string, op string"
DAYS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]

change = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(DAYS),
    st.one_of(st.none(), st.integers(0, 4)),
    st.integers(0, 1),
    st.sampled_from(["x", "y", None]),
    st.sampled_from(["c", "u", "d"]),
)


def as_rows(changes):
    return [(k, day, ts, p, i, v, op) for i, (k, day, ts, p, v, op) in enumerate(changes)]


def table(spark, label, batches):
    spec = TableSpec(
        name=label, path=f"{new_work_dir(spark, label)}/t", keys=("k",), ordering=("ts",),
        partition_by=("day",), tiebreak=("p", "o"), delete_when="op = 'd'",
    )
    for batch in batches:
        upsert_table(spark, spark.createDataFrame(batch, ROW), spec)
    return spec


def snapshot(spark, spec):
    df = read_snapshot(spark, spec)
    return sorted((tuple(r) for r in df.select("k", "day", "ts", "v", "op").collect()), key=repr)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=st.lists(change, min_size=1, max_size=25), cuts=st.lists(st.integers(0, 25), max_size=3), seed=st.randoms())
def test_split_order_and_replay_do_not_matter(spark, changes, cuts, seed):
    rows = as_rows(changes)
    whole = table(spark, "prop_whole", [rows])
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:]) if rows[a:b]]
    seed.shuffle(batches)
    split = table(spark, "prop_split", batches + [rows[: len(rows) // 2]])
    assert snapshot(spark, split) == snapshot(spark, whole)
    stored = read_stored(spark, split)
    assert stored.count() == stored.select("k", "day").distinct().count()
