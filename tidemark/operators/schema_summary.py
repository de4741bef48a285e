"""Schemas of JSON documents that grow by merging: which types each field path has taken so far.

A summary is a small table of (path, kind).  Summaries of different days are merged by a distinct
union, so a later day adds its own documents to a stored summary without reading earlier ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.session import ship_by_value

ship_by_value(__name__)


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def _kind(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, int) and not isinstance(value, bool):
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {bool: "boolean", float: "double", str: "string", dict: "struct", list: "array"}[type(value)]


def document_kinds(text: str) -> set[tuple[str, str]]:
    """The (path, kind) pairs of one document; none if the text is no JSON object."""
    try:
        document = json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(document, dict):
        return set()
    found, todo = set(), [("", document)]
    while todo:
        path, value = todo.pop()
        inner = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
        found.update((p, k) for p, v in inner if (k := _kind(v)))
        todo.extend((p, v) for p, v in inner if isinstance(v, (dict, list)))
    return found


def summarise(documents: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (``by``, path, kind) over all documents of a text column.

    Paths join field names with dots and mark array elements with ``[]``.  Kinds are bigint, double,
    boolean, string, struct and array; nulls have none.
    """
    names = [*by, "path", "kind"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[tuple] = set()
        for batch in batches:
            new = {(*key, *kind) for *key, text in batch.itertuples(index=False) for kind in document_kinds(text)} - seen
            seen |= new
            yield pd.DataFrame(list(new), columns=names)

    rows = documents.where(F.col(column).isNotNull()).select(*by, F.col(column).alias("_text"))
    schema = StructType([*[documents.schema[c] for c in by], *[StructField(c, StringType()) for c in ("path", "kind")]])
    return rows.mapInPandas(run, schema).distinct()


def merged_type(kinds: Column) -> Column:
    """The type that holds all kinds of a path: a lone kind, double for numbers, else string."""
    numbers = F.forall(kinds, lambda k: k.isin("bigint", "double"))
    return F.when(F.size(kinds) == 1, F.element_at(kinds, 1)).when(numbers, "double").otherwise("string")
