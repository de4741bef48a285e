"""History in two times: when a change was captured, and when it became known.

A late change alters what was known about the past.  Each arrival touches two versions at most: it
begins its own, and shortens the newest older one known until then.  So the history grows with the
changes, and all it needs is each change's two neighbours in capture order among earlier arrivals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tidemark.operators.ordered import stitch, with_order_buckets
from tidemark.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

Batches = Iterator[pa.RecordBatch]


def _nearest_earlier(group: Sequence[str], arrival: Sequence[str], near: str, passed: str) -> Callable[[Batches], Batches]:
    """For rows sorted within their groups: the arrival of the nearest row above that had arrived earlier.

    A row that arrived before all above it has none; ``passed`` is then the earliest arrival above.
    Only rows that a later one can still refer to are remembered.
    """

    def run(batches: Batches) -> Batches:
        own, open_rows = None, []
        for batch in batches:
            found, lows = [], []
            keys, arrivals = (zip(*(batch.column(c).to_pylist() for c in columns)) for columns in (group, arrival))
            for key, at in zip(keys, arrivals):
                if key != own:
                    own, open_rows = key, []
                low = None
                while open_rows and open_rows[-1] > at:
                    low = open_rows.pop()
                found.append(dict(zip(arrival, open_rows[-1])) if open_rows else None)
                lows.append(None if open_rows or low is None else dict(zip(arrival, low)))
                open_rows.append(at)
            kind = pa.struct([(c, pa.int64()) for c in arrival])
            columns = [*batch.columns, pa.array(found, kind), pa.array(lows, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, near, passed])

    return run


def _both_ways(rows: DataFrame, group: Sequence[str], place: Sequence[str], arrival: Sequence[str], out: str) -> DataFrame:
    """Add the nearest earlier arrivals below and above each row in the order of ``place``, as ``<out>_below`` and ``<out>_above``."""
    rows = rows.repartition(*group)
    kind = StructType([StructField(c, LongType()) for c in arrival])
    for side, order in (("below", F.asc), ("above", F.desc)):
        names = f"{out}_{side}", f"{out}_{side}_low"
        schema = StructType([*rows.schema, *[StructField(name, kind) for name in names]])
        rows = rows.sortWithinPartitions(*group, *map(order, place)).mapInArrow(_nearest_earlier(group, arrival, *names), schema)
    return rows


def known_neighbours(changes: DataFrame, keys: Sequence[str], place: Sequence[str], known: str) -> DataFrame:
    """Add ``before`` and ``after``: the nearest places of the same key that had arrived by then.

    ``place`` names whole-number columns that order a key's changes and tell them apart.  Each hour of
    a key is searched by itself.  Only the changes at its edges, and those that an arrival in another
    hour can still concern, are then searched once more over the whole key.
    """
    keys, place = list(keys), list(place)
    checkpoint_root(changes.sparkSession)
    spots = [f"_at_{n}" for n in range(len(place))]
    arrival = ["_known", *spots]
    moment = F.unix_micros(known) if isinstance(changes.schema[known].dataType, TimestampType) else F.col(known).cast("long")
    rows = changes.withColumns({"_known": moment, **{s: F.col(p).cast("long") for s, p in zip(spots, place)}})
    part = [*keys, "_bucket_n"]
    rows = _both_ways(with_order_buckets(rows, place, None), part, spots, arrival, "_hour").checkpoint()

    hours = rows.groupBy(*part).agg(F.min(F.struct(*arrival)).alias("_first"))
    hour = Window.partitionBy(*keys).orderBy("_bucket_n")
    hours = hours.select(
        *part,
        F.min("_first").over(hour.rowsBetween(Window.unboundedPreceding, -1)).alias("_first_below"),
        F.min("_first").over(hour.rowsBetween(1, Window.unboundedFollowing)).alias("_first_above"),
    )

    def open_to(side: str) -> Column:
        low = F.col(f"_hour_{side}_low")
        return F.col(f"_hour_{side}").isNull() & F.col(f"_first_{side}").isNotNull() & (low.isNull() | (low > F.col(f"_first_{side}")))

    rows = stitch(rows, hours, part).withColumn("_open", open_to("below") | open_to("above")).drop("_first_below", "_first_above")
    edges = _both_ways(rows.where("_open"), keys, spots, arrival, "_key")
    none = F.lit(None).cast(rows.schema["_hour_below"].dataType)
    found = edges.unionByName(rows.where("NOT _open").withColumns({f"_key_{s}": none for s in ("below", "above", "below_low", "above_low")}))

    def nearest(side: str) -> Column:
        at = F.coalesce(f"_hour_{side}", f"_key_{side}")
        return F.when(at.isNotNull(), F.struct(*[at[s].alias(p) for s, p in zip(spots, place)]))

    return found.select(*changes.columns, nearest("below").alias("before"), nearest("above").alias("after")).checkpoint()


def versions_in_two_times(
    changes: DataFrame, keys: Sequence[str], valid: str, known: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Versions of each key with the span of time they hold for and the span in which that was known.

    Adds ``valid_to``, ``known_from`` and ``known_to`` to the changes, one row for each ``valid_to``
    that a change had.  At any instant, the changes known by then give one version for every moment
    since the first: the newest by ``valid``, ties to the greater ``tiebreak``.  Open ends are null.
    Keys, ``valid`` and ``known`` must not be null, and (key, valid, tiebreak) must tell changes apart.
    """
    keys, place = list(keys), [valid, *tiebreak]
    near = known_neighbours(changes.select(*keys, *place, known), keys, place, known)
    # a change that ties with a greater one known before is never seen
    seen = near.where(F.col("after").isNull() | (F.col(f"after.{valid}") != F.col(valid)))
    cause = F.struct(*place).alias("_cause")
    own = seen.select(
        *keys, *place, F.col(known).alias("known_from"), cause, F.col(f"after.{valid}").alias("valid_to"), F.lit(False).alias("_over")
    )
    older = seen.where(F.col("before").isNotNull()).select(
        *keys,
        *[F.col("before")[p].cast(changes.schema[p].dataType).alias(p) for p in place],
        F.col(known).alias("known_from"),
        cause,
        F.col(valid).alias("valid_to"),
        (F.col("before")[valid] == F.col(valid)).alias("_over"),
    )
    steps = Window.partitionBy(*keys, *place).orderBy("known_from", "_cause")
    spans = own.unionByName(older).withColumn("known_to", F.lead("known_from").over(steps))
    spans = spans.where(~F.col("_over") & (F.col("known_to").isNull() | (F.col("known_to") > F.col("known_from"))))
    return changes.join(spans.drop("_cause", "_over"), [*keys, *place])
