"""tidemark: change-data-capture streams turned into keyed, partitioned, queryable tables on Spark.

The package reads change events from document and relational databases (JSON or framed Avro
messages, or envelopes already landed as Parquet), normalises their envelopes, derives record keys
and partition values, keeps the newest version of every key, upserts the result into partitioned
Parquet tables, registers them in the Spark catalog, and flattens nested documents into typed
columns.  Everything runs as DataFrame plans, in batch or as checkpointed Structured Streaming
queries.

Layout:

* ``functions``  column expressions (JSON, map, time, phone and nested-path helpers)
* ``sources``    readers and message decoders
* ``operators``  table-to-table steps: envelopes, keys, newest-per-key, merge, schema, flatten
* ``sinks``      partitioned writes, copy-on-write upserts, catalog registration
* ``streaming``  checkpointed ingestion and streaming monitors
* ``plans``      named jobs over a folder of source tables, each returning a DataFrame
"""

from tidemark.spec import TableSpec

__all__ = ["TableSpec"]
__version__ = "0.1.0"
