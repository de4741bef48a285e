"""Readers and decoders: landed Parquet and JSON lines, catalog tables, JSON and framed Avro messages."""
from tidemark.sources.landed import scan_catalog, scan_json, scan_landed

__all__ = [
    "scan_catalog",
    "scan_json",
    "scan_landed",
]
