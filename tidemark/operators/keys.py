"""Record keys and partition values.

Key checks split a DataFrame into rows that can be merged and rows rejected with a reason;
nothing with a null key is ever merged together.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_ms_to_day_string, epoch_ms_to_timestamp

REJECT_REASON = "reject_reason"
NULL_PARTITION = "__NULL__"


def _key_problem(field: str, reject_blank: bool) -> Column:
    c = F.col(field)
    problem = F.when(c.isNull(), F.lit(f"null_{field}"))
    if reject_blank:
        blank = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "") == ""
        problem = problem.when(blank, F.lit(f"empty_{field}"))
    return problem


def key_reason(fields: Iterable[str], reject_blank: bool = False) -> Column:
    """The first key problem of a row (``null_<field>``, or ``empty_<field>`` for blank text), else null."""
    problems = [_key_problem(f, reject_blank) for f in fields]
    return F.coalesce(*problems) if len(problems) > 1 else problems[0]


def record_key(df: DataFrame, field: str, reject_blank: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split on a single key field: (rows with a usable key, rejected rows with ``reject_reason``)."""
    return composite_key(df, [field], reject_blank)


def composite_key(df: DataFrame, fields: Iterable[str], reject_blank: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split on several key fields taken together, compared as given and never concatenated."""
    fields = list(fields)
    tagged = df.withColumn(REJECT_REASON, key_reason(fields, reject_blank))
    valid = tagged.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    rejected = tagged.where(F.col(REJECT_REASON).isNotNull())
    return valid, rejected


def partition_by_field(df: DataFrame, fields: Iterable[str] | None, out: str = "partition") -> DataFrame:
    """Add the partition value ``out`` taken from columns' values, or none.

    Values are written as text; a null value goes to the ``__NULL__`` partition and several
    fields are joined as a ``a/b`` path.  With no fields every row's partition is empty text.
    """
    fields = list(fields or [])
    if not fields:
        return df.withColumn(out, F.lit(""))
    parts = [F.coalesce(F.col(f).cast("string"), F.lit(NULL_PARTITION)) for f in fields]
    return df.withColumn(out, F.concat_ws("/", *parts))


def partition_by_timestamp(
    df: DataFrame, field: str, unit: str = "ms", fmt: str = "yyyy-MM-dd", suffix: str = "_day"
) -> DataFrame:
    """Add ``<field>_day``: the UTC day of an epoch field as text (``yyyy-MM-dd`` by default, or
    another pattern, which may hold hours), keeping the field."""
    scale = {"s": 1000, "ms": 1, "us": None, "ns": None}
    if unit not in scale:
        raise ValueError("unit must be one of s, ms, us, ns")
    c = F.col(field).cast("long")
    if unit == "s":
        ms = c * 1000
    elif unit == "us":
        ms = c - F.pmod(c, F.lit(1000))
        ms = (ms / 1000).cast("long")
    elif unit == "ns":
        ms = c - F.pmod(c, F.lit(1_000_000))
        ms = (ms / 1_000_000).cast("long")
    else:
        ms = c
    if fmt == "yyyy-MM-dd":
        return df.withColumn(f"{field}{suffix}", epoch_ms_to_day_string(ms))
    return df.withColumn(f"{field}{suffix}", F.date_format(epoch_ms_to_timestamp(ms), fmt))
