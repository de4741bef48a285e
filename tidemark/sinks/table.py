"""Partitioned Parquet tables: writes, copy-on-write upserts, row removal and catalog registration.

A keyed table is plain Parquet laid out as ``col=value`` folders.  An upsert reads the partitions
the batch touches once (partition pruning on the stored side), keeps the newest version of each
identity in one shuffle, and replaces exactly those partitions with Spark's dynamic partition
overwrite; every other partition keeps its files.  Rows are rebalanced by partition before the
write, so a partition gets as many files as its size calls for, whatever the number of tasks.

When a record may move between partitions (``TableSpec(unique_across_partitions=True)``), the
partitions that hold the batch's keys are looked up first and rewritten too.

A table without partition columns is stored in hash buckets of its key (``_bucket=<n>``
folders), so an upsert rewrites only the buckets that hold changed keys and never overwrites
the folder it is reading as a whole.  Size the bucket count to the table with
``TableSpec(options={"buckets": n})``, for example one bucket per gigabyte.

One writer per table is assumed.  The partition swap at commit is not atomic across partitions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.merge import DELETED, hide_deleted, mark_deletes, merge_upsert
from tidemark.operators.schema import merge_schemas, only_adds_fields
from tidemark.spec import TableSpec

BUCKET = "_bucket"
# Schema of the stored rows, kept beside the data so a table reads back with its own types
# (a `yyyy-MM-dd` text partition stays text) without a catalog entry.
SCHEMA_FILE = "_table_schema.json"
DEFAULT_BUCKETS = 64
# Above this many touched partitions the stored side is filtered by a semi-join on the partition
# columns instead of a literal list in the scan's partition filter.
LITERAL_PARTITION_LIMIT = 2000


@dataclass
class UpsertResult:
    """What an upsert did: the partition values it rewrote and whether the table was new."""

    table: TableSpec
    touched: list[tuple] = field(default_factory=list)
    created: bool = False
    empty_batch: bool = False
    schema: StructType | None = None


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def file_to_path(spark: SparkSession, file: str) -> str:
    """The path of a file that Spark names in URL-encoded form, as ``_metadata.file_path`` does."""
    jvm = spark.sparkContext._jvm
    return str(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)).toString())


def sql_text(value) -> str:
    """A value as a quoted SQL string."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(spark: SparkSession, path: str) -> str:
    fs, jpath = _hadoop_fs(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists once a write has committed data: a partition folder or a data file."""
    if not path_exists(spark, path):
        return False
    fs, jpath = _hadoop_fs(spark, path)
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if "=" in name or not name.startswith(("_", ".")):
            return True
    return False


def catalog_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None when the name is not registered."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/") if rows else None


def registered_here(spark: SparkSession, spec: TableSpec) -> bool:
    """Whether the spec's catalog name points at the spec's own path."""
    location = catalog_location(spark, spec.storage_name)
    return location is not None and location == qualified(spark, spec.path)


def storage_partitions(spec: TableSpec) -> list[str]:
    return list(spec.partition_by) if spec.partition_by else [BUCKET]


def with_storage_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.partition_by or BUCKET in df.columns:
        return df
    buckets = int(spec.options.get("buckets", DEFAULT_BUCKETS))
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in spec.keys]), F.lit(buckets)).cast("int"))


def write_partitioned(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    """Write rows as ``col=value`` folders (or one folder when unpartitioned).

    With ``mode="overwrite"`` only the partitions present in ``df`` are replaced.  Rows of one
    partition are brought together first; adaptive execution splits large partitions over several
    tasks and files.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_schema_file(spark: SparkSession, path: str, schema: StructType) -> None:
    fs, _ = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{SCHEMA_FILE}"), True)
    try:
        out.write(bytearray(schema.json().encode("utf-8")))
    finally:
        out.close()


def read_schema_file(spark: SparkSession, path: str) -> StructType | None:
    fs, _ = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/{SCHEMA_FILE}")
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return StructType.fromJson(json.loads(text))


def stored_schema(spark: SparkSession, spec: TableSpec) -> StructType | None:
    """Schema of the stored rows: from the table's schema file, else from its catalog entry, else
    from the data files' footers."""
    if not table_exists(spark, spec.path):
        return None
    kept = read_schema_file(spark, spec.path)
    if kept is not None:
        return kept
    if registered_here(spark, spec):
        return spark.table(spec.storage_name).schema
    return spark.read.option("mergeSchema", "true").parquet(spec.path).schema


def read_stored(spark: SparkSession, spec: TableSpec, schema: StructType | None = None, live_only: bool = False) -> DataFrame | None:
    """All stored rows of a table (tombstones included unless ``live_only``), or None before the first write."""
    schema = schema or stored_schema(spark, spec)
    if schema is None or not table_exists(spark, spec.path):
        return None
    df = spark.read.schema(schema).option("basePath", spec.path).parquet(spec.path)
    if not spec.partition_by and BUCKET in df.columns:
        df = df.drop(BUCKET)
    return hide_deleted(df) if live_only else df


def read_snapshot(spark: SparkSession, spec: TableSpec, schema: StructType | None = None) -> DataFrame | None:
    """Current state of a keyed table: stored rows minus tombstones."""
    return read_stored(spark, spec, schema, live_only=True)


def _value_match(column: str, value) -> Column:
    return F.col(column).isNull() if value is None else F.col(column) == F.lit(value)


def _partition_filter(columns: list[str], values: list[tuple]) -> Column:
    """A pruning predicate for the stored side: the touched partition values, nulls included."""
    if len(columns) == 1:
        present = [v[0] for v in values if v[0] is not None]
        cond = F.col(columns[0]).isin(present) if present else F.lit(False)
        return cond | F.col(columns[0]).isNull() if len(present) < len(values) else cond
    terms = [reduce(lambda a, b: a & b, [_value_match(c, v) for c, v in zip(columns, row)]) for row in values]
    return reduce(lambda a, b: a | b, terms)


def _in_partitions(stored: DataFrame, parts: list[str], values: list[tuple]) -> DataFrame:
    """Stored rows of the given partitions, read from those partitions' folders only."""
    if len(values) <= LITERAL_PARTITION_LIMIT:
        return stored.where(_partition_filter(parts, values))
    wanted = stored.sparkSession.createDataFrame(values, StructType([stored.schema[p] for p in parts]))
    return stored.join(wanted, [stored[p].eqNullSafe(wanted[p]) for p in parts], "left_semi")


def _partitions_holding(stored: DataFrame, keys: DataFrame, columns: tuple[str, ...], parts: list[str]) -> dict[tuple, str]:
    """Partitions with a stored row whose ``columns`` equal a row of ``keys``, each with one of its
    data files.  Reads the key columns only."""
    wanted = keys.select(*[F.col(c).alias(f"_k_{c}") for c in columns]).distinct()
    found = stored.select(*dict.fromkeys([*parts, *columns]), F.col("_metadata.file_path").alias("_file"))
    found = found.join(wanted, [found[c].eqNullSafe(wanted[f"_k_{c}"]) for c in columns], "left_semi")
    return _data_files(found, parts, "_file")


def _data_files(stored: DataFrame, parts: list[str], file: str = "_metadata.file_path") -> dict[tuple, str]:
    """One data file of every partition that has rows."""
    held = stored.select(*parts, F.col(file).alias("_file")).groupBy(*parts).agg(F.min("_file").alias("_file")).collect()
    return {tuple(r[p] for p in parts): file_to_path(stored.sparkSession, r["_file"]) for r in held}


def _replace_partitions(spark: SparkSession, rows: DataFrame, spec: TableSpec, files: dict[tuple, str]) -> None:
    """Overwrite the partitions of ``rows``; those of ``files`` that got no row become empty.

    A dynamic overwrite leaves a partition without new rows alone, so its old file is still there
    afterwards; such a partition is then overwritten with no rows.
    """
    parts = storage_partitions(spec)
    write_partitioned(rows, spec.path, parts)
    write_schema_file(spark, spec.path, rows.schema)
    nothing = spark.createDataFrame([], StructType([f for f in rows.schema.fields if f.name not in parts]))
    for file in files.values():
        if path_exists(spark, file):
            nothing.write.mode("overwrite").parquet(file.rsplit("/", 1)[0])


def upsert_table(spark: SparkSession, batch: DataFrame, spec: TableSpec, persist: bool = False) -> UpsertResult:
    """Create the table or upsert ``batch`` into it, rewriting only the partitions it touches.

    One light pass over the batch finds the partition values it touches (Catalyst prunes it to
    the columns those need; documents are not parsed for it).  Fields may be added, and a field's
    type may widen (whole numbers to decimals, any scalar but a decimal to text): the stored rows are
    then converted in one rewrite of the table.  Any other change of type raises ``ValueError``
    before anything is written.  ``persist=True`` keeps the batch cached between its two reads,
    for inputs that are expensive to recompute and small enough to cache.
    """
    batch = with_storage_partition(mark_deletes(batch, spec) if spec.delete_when else batch, spec)
    parts = storage_partitions(spec)
    result = UpsertResult(table=spec)
    old_schema = stored_schema(spark, spec)
    schema = merge_schemas(old_schema, batch.schema) if old_schema is not None else batch.schema
    if persist:
        batch = batch.persist()
    try:
        touched = {tuple(r) for r in batch.select(*parts).distinct().collect()}
        if not touched:
            result.empty_batch = True
            return result
        files: dict[tuple, str] = {}
        if old_schema is None:
            result.created = True
            merged = merge_upsert(None, batch, spec)
        else:
            widened = not only_adds_fields(old_schema, schema)
            stored = spark.read.schema(old_schema if widened else schema).option("basePath", spec.path).parquet(spec.path)
            if spec.unique_across_partitions:
                files = _partitions_holding(stored, batch, spec.keys, parts)
                touched |= set(files)
            if widened:
                touched |= {tuple(r) for r in stored.select(*parts).distinct().collect()}
                stored, batch = stored.to(schema), batch.to(schema)
            else:
                stored = _in_partitions(stored, parts, list(touched))
            merged = merge_upsert(stored, batch, spec).select(*schema.fieldNames())
        result.touched = sorted(touched, key=lambda t: tuple("" if v is None else str(v) for v in t))
        _replace_partitions(spark, merged, spec, files)
        result.schema = merged.schema
    finally:
        if persist:
            batch.unpersist()
    return result


def replace_table(spark: SparkSession, rows: DataFrame, spec: TableSpec) -> UpsertResult:
    """Write all rows of a table anew, one per identity; ``rows`` must not read from the table.

    Partitions that are left without rows become empty.
    """
    schema, parts = stored_schema(spark, spec), storage_partitions(spec)
    files: dict[tuple, str] = {}
    if schema is not None:
        stored = spark.read.schema(schema).option("basePath", spec.path).parquet(spec.path)
        files = _data_files(stored, parts)
    merged = merge_upsert(None, with_storage_partition(mark_deletes(rows, spec) if spec.delete_when else rows, spec), spec)
    _replace_partitions(spark, merged, spec, files)
    kept = spark.read.schema(merged.schema).option("basePath", spec.path).parquet(spec.path)
    touched = [tuple(r) for r in kept.select(*parts).distinct().collect()]
    return UpsertResult(spec, touched, created=schema is None, empty_batch=not touched, schema=merged.schema)


def remove_rows(spark: SparkSession, keys: DataFrame, spec: TableSpec) -> list[tuple]:
    """Remove the stored rows whose key columns equal a row of ``keys`` from the table's files.

    Only partitions that hold such rows are rewritten; their values are returned.  Removing the
    same keys again changes nothing.
    """
    schema = stored_schema(spark, spec)
    if schema is None:
        return []
    parts = storage_partitions(spec)
    stored = spark.read.schema(schema).option("basePath", spec.path).parquet(spec.path)
    files = _partitions_holding(stored, keys, spec.keys, parts)
    if files:
        gone = keys.select(*[F.col(c).alias(f"_k_{c}") for c in spec.keys]).distinct()
        rows = _in_partitions(stored, parts, list(files))
        left = rows.join(gone, [rows[c].eqNullSafe(gone[f"_k_{c}"]) for c in spec.keys], "left_anti")
        _replace_partitions(spark, left, spec, files)
    return list(files)


def _ddl_columns(schema: StructType, partition_by: list[str]) -> str:
    data = [f for f in schema.fields if f.name not in partition_by]
    part = [schema[p] for p in partition_by if p in schema.fieldNames()]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + part)


def register_table(
    spark: SparkSession, spec: TableSpec, schema: StructType | None = None, touched: list[tuple] | None = None, replace: bool = False
) -> str:
    """Publish the table as ``database.name`` at its path, or refresh an existing entry.

    New columns in the stored rows are added to the entry (``ALTER TABLE ADD COLUMNS``).  A new
    entry registers every partition folder; a refresh after an upsert registers only the
    partitions that upsert wrote (``touched``), so the cost follows the batch, not the table.
    A table with tombstones is stored under ``<name>_stored`` and published as a view that
    hides deleted rows.  A name that belongs to a table stored elsewhere raises ``ValueError``;
    ``replace=True`` takes the name over, unless that would delete the other table's data.
    """
    name = spec.storage_name
    if schema is None:
        schema = spark.read.option("mergeSchema", "true").parquet(spec.path).schema
    parts = storage_partitions(spec)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{spec.database}`")
    if spark.catalog.tableExists(name) and not registered_here(spark, spec):
        if not replace or spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is another table; choose another name or pass replace=True")
        spark.sql(f"DROP TABLE {name}")
    created = False
    if spark.catalog.tableExists(name) and not only_adds_fields(spark.table(name).schema, schema):
        # A catalog entry cannot change a column's type; the entry is made anew over the same files.
        spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} ({_ddl_columns(schema, parts)}) USING parquet "
            f"PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)}) LOCATION {sql_text(spec.path)}"
        )
        created = True
    else:
        current = set(spark.table(name).schema.fieldNames())
        added = [f for f in schema.fields if f.name not in current]
        if added:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    if created or touched is None or any(v is None for t in touched for v in t):
        sync_partitions(spark, spec)
    else:
        add_partitions(spark, spec, touched)
    if name != spec.qualified_name:
        hidden = {DELETED} | ({BUCKET} if not spec.partition_by else set())
        cols = ", ".join(f"`{c}`" for c in spark.table(name).columns if c not in hidden)
        live = f" WHERE NOT `{DELETED}`" if spec.delete_when else ""
        spark.sql(f"CREATE OR REPLACE VIEW {spec.qualified_name} AS SELECT {cols} FROM {name}{live}")
    return spec.qualified_name


# Partitions added to a catalog entry per statement.
PARTITIONS_PER_STATEMENT = 500


def add_partitions(spark: SparkSession, spec: TableSpec, values: list[tuple]) -> None:
    """Register the given partition values (written folders) with the table's catalog entry."""
    parts = storage_partitions(spec)
    name = spec.storage_name
    specs = [
        "PARTITION (" + ", ".join(f"`{c}` = {sql_text(v)}" for c, v in zip(parts, row)) + ")" for row in values
    ]
    for i in range(0, len(specs), PARTITIONS_PER_STATEMENT):
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(specs[i : i + PARTITIONS_PER_STATEMENT]))
    spark.catalog.refreshTable(name)


def sync_partitions(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Register every partition folder of the table with its catalog entry and list them."""
    name = spec.storage_name
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.sql(f"SHOW PARTITIONS {name}")
