"""Projections and change-envelope transforms.

All of these are single projections: no shuffle, and Catalyst collapses them with the scan so
that only the columns they read are loaded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import json_to_map
from tidemark.functions.time import epoch_ms_to_date, epoch_ms_to_day_string
from tidemark.operators.documents import envelope_oid, text_oid

BULKY_ENVELOPE_PARTS = ("after", "before", "updateDescription", "source")


def project(
    df: DataFrame,
    keep: Iterable[str] | None = None,
    derive: Mapping[str, Column] | None = None,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Select ``keep`` (all columns when None), add ``derive`` and drop ``drop``.

    Dropping a column that does not exist does nothing.
    """
    derive = dict(derive or {})
    out = df.withColumns(derive) if derive else df
    if keep is not None:
        keep = list(keep)
        out = out.select(*keep, *[c for c in derive if c not in keep])
    drops = [c for c in drop if c in out.columns]
    return out.drop(*drops) if drops else out


def expand_struct(df: DataFrame, column: str, keep: Iterable[str] = ()) -> DataFrame:
    """Promote the fields of struct ``column`` to top-level columns after ``keep``, one level only."""
    return df.select(*keep, f"{column}.*")


def normalize_mongo_cdc(df: DataFrame, document: str = "after") -> DataFrame:
    """Normalise document-store envelopes for a keyed table.

    Adds ``values`` (the document as a string map), ``ts_date`` (UTC date of ``ts_ms``) and
    ``oid`` (``_id.$oid`` of the document; null when the document is null, malformed or its id
    is a plain string).  Drops ``after``, ``before``, ``updateDescription`` and ``source``;
    every other column passes through.
    """
    return df.withColumns(
        {
            "values": json_to_map(F.col(document)),
            "ts_date": epoch_ms_to_date(F.col("ts_ms")),
            "oid": text_oid(F.col(document)),
        }
    ).drop(*[c for c in BULKY_ENVELOPE_PARTS if c in df.columns])


def transform_mongo_cdc(df: DataFrame, values_as: str = "map") -> DataFrame:
    """Turn document-store envelopes into the target change-row shape.

    ``ts`` is ``ts_ms``; ``oid`` comes from ``after`` and falls back to ``before`` (deletes);
    ``ts_date`` is the UTC day of ``ts`` as ``yyyy-MM-dd`` text; ``values`` is the document as a
    string map, or its unchanged JSON text with ``values_as="json"``.  ``updateDescription``,
    ``source``, ``op`` and ``transaction`` are kept, ``has_patch`` tells whether a patch came along.
    """
    if values_as not in ("map", "json"):
        raise ValueError("values_as must be 'map' or 'json'")
    values = json_to_map(F.col("after")) if values_as == "map" else F.col("after")
    return df.withColumns(
        {
            "ts": F.col("ts_ms"),
            "oid": envelope_oid("after", "before"),
            "ts_date": epoch_ms_to_day_string(F.col("ts_ms")),
            "values": values,
            "has_patch": F.col("updateDescription").isNotNull(),
        }
    ).drop("ts_ms", "after", "before")


def unwrap_mysql_cdc(df: DataFrame, row_columns: Iterable[str] | None = None) -> DataFrame:
    """Turn relational change envelopes into flat table rows.

    The row is ``after``, or ``before`` for a delete.  Adds ``_event_origin_ts_ms`` (the
    database's commit time, ``source.ts_ms``), ``_op`` and the binlog position ``_file``/``_pos``.
    Envelope columns other than the row fields are dropped; pass ``row_columns`` to keep
    position columns such as ``partition`` and ``offset``.
    """
    row = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    keep = list(row_columns or [])
    return df.select(
        *keep,
        row.alias("_row"),
        F.col("source.ts_ms").alias("_event_origin_ts_ms"),
        F.col("op").alias("_op"),
        F.col("source.file").alias("_file"),
        F.col("source.pos").alias("_pos"),
    ).select(*keep, "_row.*", "_event_origin_ts_ms", "_op", "_file", "_pos")


def apply_transforms(df: DataFrame, transforms: Iterable[Callable[[DataFrame], DataFrame]] = ()) -> DataFrame:
    """Run user-supplied ``DataFrame -> DataFrame`` steps in the given order."""
    for step in transforms:
        df = df.transform(step)
    return df


def preview(df: DataFrame, n: int = 10, order_by: Iterable[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a repeatable preview)."""
    order = list(order_by)
    return (df.orderBy(*order) if order else df).limit(n)
