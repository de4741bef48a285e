"""Documents rebuilt from a change log that holds full images and patches.

Of a document's patches only the newest per field path and kind of change matter: a value set later
replaces everything below its path.  They are reduced to those before they meet their document, so
what is gathered per document grows with its fields and not with its history.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.operators.latest import latest_per_key
from tidemark.session import ship_by_value

ship_by_value(__name__)

# Kinds of change, in the order in which one patch makes them.
REMOVE, TRUNCATE, SET = 0, 1, 2


def apply_change(document: dict, kind: int, path: str, value) -> None:
    """Make one change in place; a target that is absent changes nothing, except that setting creates it.

    A whole-number step into an array is a position from 0.  A removed array element becomes null, so
    that the others keep their positions; a value set beyond the end is preceded by nulls.
    """
    *way, last = path.split(".")
    at = document

    def place(step: str):
        return int(step) if isinstance(at, list) and step.isdecimal() else step if isinstance(at, dict) else None

    def known(key) -> bool:
        return key in at if isinstance(at, dict) else key is not None and key < len(at)

    def put(key, new) -> None:
        if isinstance(at, list):
            at.extend([None] * (key + 1 - len(at)))
        at[key] = new

    for step in way:
        key = place(step)
        if key is None or kind != SET and not known(key):
            return
        if not known(key) or not isinstance(at[key], (dict, list)):
            if kind != SET:
                return
            put(key, {})
        at = at[key]
    key = place(last)
    if key is None:
        return
    if kind == SET:
        put(key, value)
    elif known(key) and kind == TRUNCATE and isinstance(at[key], list):
        del at[key][value:]
    elif known(key) and kind == REMOVE:
        if isinstance(at, dict):
            del at[key]
        else:
            at[key] = None


def _changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per field that a patch changes."""
    for batch in batches:
        rows = []
        for key, at, removed, truncated, updated in batch.itertuples(index=False):
            try:
                values = json.loads(updated) if updated else {}
            except ValueError:
                values = {}
            rows += [(key, at, REMOVE, path, None, None) for path in (removed if removed is not None else ()) if path is not None]
            for cut in truncated if truncated is not None else ():
                if cut["field"] is not None and cut["size"] is not None:
                    rows.append((key, at, TRUNCATE, cut["field"], int(cut["size"]), None))
            if isinstance(values, dict):
                rows += [(key, at, SET, path, None, json.dumps(v, ensure_ascii=False)) for path, v in values.items()]
        out = pd.DataFrame(rows, columns=["key", "at", "kind", "path", "size", "value"])
        yield out.astype({"size": "Int64"})


@F.pandas_udf(StringType())
def _patched(images: pd.Series, changes: pd.Series) -> pd.Series:
    out = []
    for image, own in zip(images, changes):
        document = json.loads(image)
        for c in sorted(own, key=lambda c: (c["at"]["_t"], c["at"]["_p"], c["at"]["_o"], c["kind"])):
            # sizes beside nulls arrive as decimals
            apply_change(document, c["kind"], c["path"], int(c["size"]) if c["kind"] == TRUNCATE else json.loads(c["value"] or "null"))
        out.append(json.dumps(document, ensure_ascii=False))
    return pd.Series(out, dtype=object)


def rebuild_documents(log: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """(``key``, ``document``): the current content of every document that exists at the end of a change log.

    ``order`` names the capture time (null lowest), partition and offset.  A delete removes the
    document; ``after``, if a JSON object, replaces it whole; else ``updateDescription`` patches it.
    Repeated rows count once and patches of an absent document change nothing.
    """
    time, partition, offset = order
    at = F.struct(F.coalesce(F.col(time), F.lit(-(2**63))).alias("_t"), F.col(partition).alias("_p"), F.col(offset).alias("_o"))
    rows = log.select(F.col(key).alias("key"), at.alias("at"), "op", "after", "updateDescription")
    gone = F.coalesce(F.col("op") == "d", F.lit(False))
    whole = F.json_object_keys("after").isNotNull()
    images = latest_per_key(rows.where(gone | whole).select("key", "at", F.when(~gone, F.col("after")).alias("image")), ["key"], ["at"])
    images = images.where("image is not null")
    patches = rows.where(~gone & ~whole & F.col("updateDescription").isNotNull())
    patches = patches.join(images.select("key", F.col("at").alias("since")), "key").where("at > since")
    parts = patches.select("key", "at", *[f"updateDescription.{c}" for c in ("removedFields", "truncatedArrays", "updatedFields")])
    kinds = "key string, at struct<_t: long, _p: int, _o: long>, kind int, path string, size long, value string"
    newest = latest_per_key(parts.mapInPandas(_changes, kinds), ["key", "path", "kind", "size"], ["at"])
    changes = newest.groupBy("key").agg(F.collect_list(F.struct("at", "kind", "path", "size", "value")).alias("changes"))
    built = images.join(changes, "key", "left")
    content = F.when(F.col("changes").isNull(), F.col("image")).otherwise(_patched("image", F.coalesce("changes", F.array())))
    return built.select(F.col("key").alias(key), content.alias("document"))
