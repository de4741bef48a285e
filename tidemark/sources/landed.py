"""Readers for landed data: Parquet envelopes, JSON lines, and tables in the catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAND_DAY = "land_day"


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read Parquet from any Hadoop path (``s3a://``, ``hdfs://``, local), with an optional schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_landed(spark: SparkSession, path: str, day: str | None = None, day_column: str = LAND_DAY) -> DataFrame:
    """Envelopes landed under ``path``, one day (``yyyy-MM-dd``) or all days.

    The landing zone is partitioned by day (``<day_column>=<date>`` folders, or a day column in
    the files).  A day filter becomes a partition filter or a pushed-down Parquet filter, so only
    that day is read; a day with no data gives zero rows.
    """
    df = spark.read.parquet(path)
    if day is not None:
        df = df.where(F.col(day_column).cast("string") == F.lit(day))
    return df


def landed_days(df: DataFrame, day_column: str = LAND_DAY) -> list[str]:
    """Distinct landing days in ascending order (one value per landed folder)."""
    return [r[0] for r in df.select(F.col(day_column).cast("string")).distinct().orderBy(1).collect()]


def scan_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    corrupt_column: str = "_corrupt_record",
) -> DataFrame:
    """JSON lines files as rows.

    Without a schema, one schema is inferred over every line (``samplingRatio`` 1), widening
    integers and decimals to double and other conflicts to string.  Lines that do not parse as a
    JSON object are kept in ``corrupt_column`` with the other fields null.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if corrupt_column not in schema.fieldNames():
            schema = schema.add(corrupt_column, "string")
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", 1.0)
    return reader.json(path)


def scan_catalog(spark: SparkSession, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Columns of a registered table by name."""
    df = spark.table(table)
    return df.select(*columns) if columns else df
