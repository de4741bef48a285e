"""Table-to-table steps: envelopes, keys, newest-per-key, merges, schemas, flattening, ordered steps."""

from tidemark.operators.envelope import (
    apply_transforms,
    expand_struct,
    normalize_mongo_cdc,
    preview,
    project,
    transform_mongo_cdc,
    unwrap_mysql_cdc,
)
from tidemark.operators.keys import composite_key, partition_by_field, partition_by_timestamp, record_key
from tidemark.operators.latest import drop_copies, latest_per_key
from tidemark.operators.merge import apply_deletes, apply_late_events, merge_upsert
from tidemark.operators.ordered import exact_median, max_before, next_value, previous_value
from tidemark.operators.schema import (
    apply_source_schema,
    conform_to_target,
    evolve_schema,
    infer_json_schema,
    resolve_schema_versions,
)

__all__ = [
    "apply_deletes",
    "apply_late_events",
    "apply_source_schema",
    "composite_key",
    "conform_to_target",
    "drop_copies",
    "evolve_schema",
    "exact_median",
    "expand_struct",
    "infer_json_schema",
    "latest_per_key",
    "max_before",
    "merge_upsert",
    "next_value",
    "normalize_mongo_cdc",
    "partition_by_field",
    "partition_by_timestamp",
    "preview",
    "previous_value",
    "project",
    "record_key",
    "resolve_schema_versions",
    "transform_mongo_cdc",
    "unwrap_mysql_cdc",
]
