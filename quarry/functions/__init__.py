"""Column expressions shared by the operators; all are native Spark expressions."""

from quarry.functions.columns import (
    blank_to_null,
    dotted_name,
    duration_seconds,
    entity_label,
    environment,
    execution_entity,
    first_non_empty,
    format_bytes,
    format_duration,
    format_metric,
    map_node_status,
    node_entity,
    node_name,
    parse_iso_timestamp,
    round_half_up,
    session_entity,
    surrogate_key,
)

__all__ = [
    "blank_to_null",
    "dotted_name",
    "duration_seconds",
    "entity_label",
    "environment",
    "execution_entity",
    "first_non_empty",
    "format_bytes",
    "format_duration",
    "format_metric",
    "map_node_status",
    "node_entity",
    "node_name",
    "parse_iso_timestamp",
    "round_half_up",
    "session_entity",
    "surrogate_key",
]
