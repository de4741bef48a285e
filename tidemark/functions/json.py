"""JSON column expressions for change documents held as text.

Documents arrive as MongoDB extended JSON inside a string column, with ``{"$oid": ...}`` and
``{"$date": millis}`` wrappers.  All helpers are built-in Spark expressions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

STRING_MAP = MapType(StringType(), StringType(), True)
CORRUPT_FIELD = "_corrupt_record"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_to_map(c) -> Column:
    """Parse a JSON object into ``map<string,string>`` of its top-level fields.

    Nested objects and arrays stay as compact JSON text, numbers are written in shortest form
    (``1.50`` gives ``"1.5"``), JSON null gives a null value, and malformed text or anything that
    is not an object gives a null map.
    """
    return F.from_json(_col(c), STRING_MAP)


def map_lookup(m, key: str) -> Column:
    """Value of ``key`` in a string map; null when the key is absent or the map is null."""
    return _col(m).getItem(key)


def is_json_object(c) -> Column:
    """True when the text parses as a JSON object, false when it does not, null for null text."""
    return F.when(_col(c).isNull(), F.lit(None).cast("boolean")).otherwise(json_to_map(c).isNotNull())


def object_id(doc) -> Column:
    """``_id.$oid`` of a JSON document.

    Null when the text is null or malformed, when ``_id`` is a plain string, or when ``$oid`` is
    absent.  Case-sensitive, no trimming.
    """
    return F.get_json_object(_col(doc), "$._id.$oid")


def with_corrupt_field(schema: StructType) -> StructType:
    if CORRUPT_FIELD in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField(CORRUPT_FIELD, StringType(), True)])


def json_to_struct(c, schema: StructType | str) -> Column:
    """Parse JSON text into a typed struct.

    A field whose JSON value has the wrong type is null; other fields keep their values.  The
    result carries ``_corrupt_record``: null when every declared field converted cleanly,
    otherwise the input text.  Use :func:`parsed_ok` to tell malformed text from a type clash.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return F.from_json(_col(c), with_corrupt_field(schema), {"columnNameOfCorruptRecord": CORRUPT_FIELD})


def parsed_ok(text, parsed) -> Column:
    """Whether ``text`` is a JSON object, given its :func:`json_to_struct` result.

    A clean parse settles it without a second look; only rows flagged as corrupt are parsed
    again to tell malformed text from a field of the wrong type.
    """
    text, parsed = _col(text), _col(parsed)
    return (
        F.when(text.isNull(), F.lit(False))
        .when(parsed[CORRUPT_FIELD].isNull(), F.lit(True))
        .otherwise(json_to_map(text).isNotNull())
    )


def json_field(c, path: str) -> Column:
    """Text at a JSON path (``$.a.b[0]``); null when a step is missing or the text is malformed."""
    return F.get_json_object(_col(c), path)


def nested_path(c, *steps) -> Column:
    """Walk a parsed value: strings name struct fields, integers index arrays (null past the end)."""
    out = _col(c)
    for step in steps:
        if isinstance(step, int):
            out = F.get(out, step)
        else:
            out = out.getField(step)
    return out


def variant_type_name(v) -> Column:
    """Type name of a variant value, such as ``STRING``, ``BIGINT``, ``DOUBLE`` or ``DECIMAL(9,1)``."""
    return F.schema_of_variant(_col(v))


def is_variant_number(v) -> Column:
    t = variant_type_name(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def variant_text(v) -> Column:
    """A variant scalar as text (a JSON number as its digits)."""
    return F.try_variant_get(_col(v), "$", "string")
