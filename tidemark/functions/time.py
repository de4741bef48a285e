"""Time expressions for epoch values and document dates.

Every conversion is independent of the session time zone where the result is a calendar day:
days are computed from epoch milliseconds with exact integer arithmetic, never through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_day_number(c) -> Column:
    """Days since 1970-01-01 for epoch milliseconds, rounding toward minus infinity.

    ``c - pmod(c, day)`` is an exact multiple of the day length, so the division below is exact.
    """
    c = _col(c).cast("long")
    return ((c - F.pmod(c, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")


def epoch_ms_to_date(c) -> Column:
    """UTC calendar date of epoch milliseconds; null stays null.

    1704153599999 gives 2024-01-01, 1704153600000 gives 2024-01-02 and -1 gives 1969-12-31.
    """
    return F.date_from_unix_date(epoch_ms_to_day_number(c))


def epoch_ms_to_day_string(c) -> Column:
    """UTC calendar date of epoch milliseconds as ``yyyy-MM-dd`` text."""
    return epoch_ms_to_date(c).cast("string")


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds as a timestamp with millisecond precision."""
    return F.timestamp_millis(_col(c).cast("long"))


def timestamp_to_epoch_ms(c) -> Column:
    """Milliseconds since the epoch of a timestamp (truncating sub-millisecond digits)."""
    return F.unix_millis(_col(c).cast("timestamp"))


def mongo_date_to_timestamp(c) -> Column:
    """``{"$date": millis}`` parsed as ``struct<$date: variant>`` to a UTC timestamp.

    Null when the field is absent or its value is not a JSON number.
    """
    v = _col(c).getField("$date")
    t = F.schema_of_variant(v)
    is_number = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return F.when(is_number, epoch_ms_to_timestamp(F.try_variant_get(v, "$", "bigint")))


def to_event_timestamp(text, number) -> Column:
    """An event time given as ISO text or as a JSON number of epoch seconds.

    ``text`` is the value when it was a JSON string and ``number`` when it was a JSON number.
    ISO text honours its offset (``Z`` or ``+07:00``); numeric text and junk give null.
    """
    text, number = _col(text), _col(number)
    iso = F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("timestamp"))
    return F.coalesce(iso, F.timestamp_seconds(number))
