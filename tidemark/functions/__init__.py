"""Column expressions used by the operators: JSON, map, time, phone and nested-path helpers."""

from tidemark.functions.json import (
    STRING_MAP,
    is_json_object,
    json_field,
    json_to_map,
    json_to_struct,
    map_lookup,
    object_id,
    parsed_ok,
    nested_path,
)
from tidemark.functions.time import (
    epoch_ms_to_date,
    epoch_ms_to_day_string,
    epoch_ms_to_timestamp,
    mongo_date_to_timestamp,
    timestamp_to_epoch_ms,
    to_event_timestamp,
)

__all__ = [
    "STRING_MAP",
    "epoch_ms_to_date",
    "epoch_ms_to_day_string",
    "epoch_ms_to_timestamp",
    "is_json_object",
    "json_field",
    "json_to_map",
    "json_to_struct",
    "map_lookup",
    "mongo_date_to_timestamp",
    "object_id",
    "parsed_ok",
    "nested_path",
    "timestamp_to_epoch_ms",
    "to_event_timestamp",
]
