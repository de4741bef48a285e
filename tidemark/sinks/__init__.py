"""Sinks: partitioned Parquet writes, copy-on-write upserts, catalog registration."""

from tidemark.sinks.table import (
    UpsertResult,
    read_snapshot,
    read_stored,
    register_table,
    remove_rows,
    sync_partitions,
    upsert_table,
    write_partitioned,
)

__all__ = [
    "UpsertResult",
    "read_snapshot",
    "read_stored",
    "register_table",
    "remove_rows",
    "sync_partitions",
    "upsert_table",
    "write_partitioned",
]
