"""Newest version per key (the pre-combine step) and removal of redelivered copies.

``latest_per_key`` is a ``row_number() = 1`` filter over a window partitioned by the key.  Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so each map task sends at most
one row per key: a hot key that holds a large share of the rows costs one row per task in the
shuffle, not its whole history.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last()


def winner_order(ordering: Iterable[str | Column], tiebreak: Iterable[str | Column] = ()) -> list[Column]:
    """Sort order that puts the winning version first: greatest ordering, nulls lowest, then tiebreak."""
    return [_desc(c) for c in list(ordering) + list(tiebreak)]


def latest_per_key(
    df: DataFrame,
    keys: Iterable[str],
    ordering: Iterable[str | Column],
    tiebreak: Iterable[str | Column] = (),
) -> DataFrame:
    """Keep one row per key: the greatest ``ordering`` (null lowest), ties to the greatest ``tiebreak``.

    Rows equal in keys, ordering and tiebreak are copies of one another, so which of them is kept
    does not change the result.  Null keys form their own group; reject them beforehand when
    they must not be merged.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*winner_order(ordering, tiebreak))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def drop_copies(df: DataFrame, position: Iterable[str], keep: Iterable[str | Column] | None = None) -> DataFrame:
    """Drop redelivered copies: rows equal in their source position are the same record.

    With ``keep``, only the position and those columns (names or named expressions) are kept
    and copies are removed by a plain ``distinct`` over them: copies are equal in every column,
    so this is exact, and it runs as a hash aggregate with map-side combine, which collapses even
    a record delivered millions of times before the shuffle.  Without ``keep`` every column is
    kept (``dropDuplicates`` on the position).
    """
    position = list(position)
    if keep is None:
        return df.dropDuplicates(position)
    return df.select(*position, *keep).distinct()
