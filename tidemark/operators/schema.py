"""Schema operators: declared source schemas, target conformance, registry lookup, inference, drift.

All are DataFrame plans.  The registry lookup joins messages with a broadcast of the registry's
(schema id, version) pairs, whose size is bounded by the number of registered schema versions,
never by the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# Required fields of a document-store change's `source` block, in declared order, and the
# default of its optional `snapshot` field.
MONGO_SOURCE_REQUIRED = ("version", "connector", "name", "ts_ms", "db", "collection", "ord")
SNAPSHOT_DEFAULT = "false"

# Registry lookups broadcast the registry only up to this many versions; beyond it they join.
REGISTRY_BROADCAST_LIMIT = 100_000


def missing_required(struct_col: str, required: Sequence[str]) -> Column:
    """Name of the first required field of a struct that is null (in declared order), else null."""
    s = F.col(struct_col)
    checks = [F.when(s.getField(f).isNull(), F.lit(f)) for f in required]
    return F.when(s.isNull(), F.lit(struct_col)).otherwise(F.coalesce(*checks))


def apply_source_schema(
    df: DataFrame,
    struct_col: str = "source",
    required: Sequence[str] = MONGO_SOURCE_REQUIRED,
    defaults: dict | None = None,
) -> DataFrame:
    """Hold rows to a declared schema: fill defaults, flag rows missing a required field.

    Adds ``valid`` and ``reason`` (the first missing required field) and fills the defaults
    inside the struct.  Use :func:`split_valid` for separate valid and rejected outputs.
    """
    defaults = {"snapshot": SNAPSHOT_DEFAULT} if defaults is None else defaults
    s = F.col(struct_col)
    filled = s
    for name, value in defaults.items():
        filled = filled.withField(name, F.coalesce(s.getField(name), F.lit(value)))
    reason = missing_required(struct_col, required)
    return df.withColumns(
        {
            struct_col: F.when(s.isNull(), s).otherwise(filled),
            "reason": reason,
            "valid": reason.isNull(),
        }
    )


def split_valid(df: DataFrame, flag: str = "valid") -> tuple[DataFrame, DataFrame]:
    """(rows with ``flag`` true, the others)."""
    return df.where(F.col(flag)), df.where(~F.col(flag))


def conform_to_target(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Reorder, cast and prune columns to a target schema; optional missing columns become null.

    A missing required (non-nullable) column raises.  With no schema the rows keep their own.
    """
    if schema is None:
        return df
    return df.to(schema)


def resolve_schema_versions(messages: DataFrame, registry: DataFrame, subject: Column) -> DataFrame:
    """Pair each message's ``schema_id`` with its writer version and the subject's latest version.

    ``writer_version`` is the version registered for the id under the message's subject, null
    when the id is not registered there; ``latest_version`` is the subject's greatest version,
    null when the subject is absent.
    """
    versions = registry.select("subject", "schema_id", F.col("version").alias("writer_version"))
    latest = registry.groupBy("subject").agg(F.max("version").alias("latest_version"))
    if registry.count() <= REGISTRY_BROADCAST_LIMIT:
        versions, latest = F.broadcast(versions), F.broadcast(latest)
    tagged = messages.withColumn("_subject", subject)
    out = tagged.join(
        versions,
        (tagged["_subject"] == versions["subject"]) & (tagged["schema_id"] == versions["schema_id"]),
        "left",
    ).drop(versions["subject"]).drop(versions["schema_id"])
    out = out.join(latest, out["_subject"] == latest["subject"], "left").drop(latest["subject"])
    return out.drop("_subject")


def evolve_schema(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union stored rows with a batch whose schema gained fields; new fields are null in old rows."""
    return stored.unionByName(batch, allowMissingColumns=True)


def _wider_type(old: DataType, new: DataType, path: str) -> DataType:
    """The type that holds the values of both without changing them; raises when there is none."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        return merge_schemas(old, new, f"{path}.")
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(_wider_type(old.elementType, new.elementType, f"{path}[]"), True)
    if type(old) is type(new):
        return old
    whole = (ByteType, ShortType, IntegerType, LongType)
    if isinstance(old, whole) and isinstance(new, whole):
        return max(old, new, key=lambda t: whole.index(type(t)))
    if isinstance(old, (*whole, DoubleType)) and isinstance(new, (*whole, DoubleType)):
        return DoubleType()
    # Decimals do not become text: 3.0 and 3 are one number but two texts.
    if isinstance(new, StringType) and isinstance(old, (*whole, BooleanType)):
        return new
    if isinstance(old, StringType) and isinstance(new, (*whole, BooleanType)):
        return old
    raise ValueError(f"column {path} is stored as {old.simpleString()} and cannot take {new.simpleString()} values")


def merge_schemas(old: StructType, new: StructType, prefix: str = "") -> StructType:
    """``old`` with its types widened to hold the values of ``new``, then the fields only ``new`` has.

    Whole numbers widen to decimals, and whole numbers and booleans to text.  A change that would
    alter stored values raises ``ValueError``.
    """
    incoming = {f.name: f for f in new.fields}
    fields = []
    for f in old.fields:
        dtype = _wider_type(f.dataType, incoming[f.name].dataType, prefix + f.name) if f.name in incoming else f.dataType
        fields.append(StructField(f.name, dtype, True))
    known = set(old.fieldNames())
    return StructType(fields + [StructField(f.name, f.dataType, True) for f in new.fields if f.name not in known])


def only_adds_fields(old: DataType, new: DataType) -> bool:
    """Whether rows written as ``old`` can be read as ``new``: no type differs but for added fields."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        names = set(new.fieldNames())
        return all(f.name not in names or only_adds_fields(f.dataType, new[f.name].dataType) for f in old.fields)
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return only_adds_fields(old.elementType, new.elementType)
    return type(old) is type(new)


def _type_name(dt: DataType) -> str:
    if isinstance(dt, StructType):
        return "struct"
    if isinstance(dt, ArrayType):
        return "array"
    return dt.simpleString()


def schema_paths(schema: StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Every field path of a schema (dot-joined, array elements as ``[]``) with its type name."""
    out: list[tuple[str, str]] = []

    def walk(dt: DataType, path: str) -> None:
        if isinstance(dt, StructType):
            for f in dt.fields:
                p = f"{path}.{f.name}" if path else f.name
                out.append((p, _type_name(f.dataType)))
                walk(f.dataType, p)
        elif isinstance(dt, ArrayType):
            p = f"{path}[]"
            out.append((p, _type_name(dt.elementType)))
            walk(dt.elementType, p)

    walk(schema, prefix)
    return out


def infer_json_schema(spark: SparkSession, texts: DataFrame, column: str, drop_empty: bool = False) -> StructType:
    """Infer one schema over every JSON document of a string column.

    The column goes straight to the JSON reader's inference, a distributed fold over every
    document, line breaks included: integers only give bigint, integers with decimals give double,
    any other mix gives string.  Malformed documents are ignored.  A field that is null in every
    document is text, or left out with ``drop_empty``.
    """
    strings = texts.select(column).where(F.col(column).isNotNull())._jdf
    encoder = spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING()
    # Field names are case-sensitive: `status` and `Status` are two fields.
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        reader = spark._jsparkSession.read().option("mode", "DROPMALFORMED").option("prefersDecimal", "false")
        reader = reader.option("dropFieldIfAllNull", drop_empty)
        inferred = StructType.fromJson(json.loads(reader.json(getattr(strings, "as")(encoder)).schema().json()))
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    return StructType([f for f in inferred.fields if f.name != "_corrupt_record"])
