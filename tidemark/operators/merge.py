"""Merging a batch of changes into stored rows of a keyed table.

The merge is a full outer equi-match on the table identity in meaning, built as a union followed
by the newest-per-key step: one shuffle on the identity, and the whole row of the winner
replaces the stored row (nulls included).  Ties on the ordering and the source position go to
the incoming row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.operators.schema import evolve_schema
from tidemark.spec import TableSpec

DELETED = "_deleted"
INCOMING = "_incoming"


def check_columns(df: DataFrame, spec: TableSpec) -> None:
    """Fail early when a spec names columns that the rows do not have."""
    needed = list(spec.identity) + list(spec.ordering) + list(spec.tiebreak)
    missing = [c for c in needed if c.split(".")[0] not in df.columns]
    if missing:
        raise ValueError(f"table {spec.name!r}: rows lack spec columns {missing}; they have {df.columns}")


def mark_deletes(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the tombstone flag ``_deleted`` from the spec's delete predicate (false when unset)."""
    if DELETED in df.columns:
        return df
    flag = F.coalesce(F.expr(spec.delete_when), F.lit(False)) if spec.delete_when else F.lit(False)
    return df.withColumn(DELETED, flag)


def hide_deleted(df: DataFrame) -> DataFrame:
    """Rows that are not tombstones, without the flag."""
    if DELETED not in df.columns:
        return df
    return df.where(~F.col(DELETED)).drop(DELETED)


def merge_upsert(stored: DataFrame | None, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Insert new identities, replace matched rows whole by newer versions, keep the rest.

    ``stored`` may be None for a first load.  Columns present on one side only are null on the
    other (schema drift adds fields).  A stored row wins only when it is strictly newer, so
    replaying a batch leaves the table unchanged and an older late change never replaces a
    newer stored row.
    """
    check_columns(batch, spec)
    incoming = batch.withColumn(INCOMING, F.lit(1))
    if stored is not None:
        combined = evolve_schema(stored.withColumn(INCOMING, F.lit(0)), incoming)
    else:
        combined = incoming
    merged = latest_per_key(combined, spec.identity, spec.ordering, list(spec.tiebreak) + [INCOMING])
    return merged.drop(INCOMING)


def apply_deletes(stored: DataFrame | None, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge with deletes kept as tombstones, so an older late update cannot bring a key back.

    A newer insert does bring it back, because the newest version always wins.
    """
    batch = mark_deletes(batch, spec)
    if stored is not None:
        stored = mark_deletes(stored, spec)
    return merge_upsert(stored, batch, spec)


def apply_late_events(stored: DataFrame | None, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge a micro-batch that may hold late changes: nothing is dropped for its age.

    The ordering field decides, so an older change arriving late never replaces a newer stored
    row, and a late change that is newer than what is stored does.  No watermark is involved.
    """
    return merge_upsert(stored, batch, spec)
