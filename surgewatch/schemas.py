"""Schemas and constants for the data model."""

# Control status values, and the sentinel rule id meaning "no rule".
STATUS_OPEN = "inprgrs"
STATUS_CLOSED = "closed"
UNDEFINED_RULE_ID = "undefined"

# The last millisecond of the year 9999; later event times are treated as corrupt.
MAX_TIME_MS = 253_402_300_799_999

LEVELS_TYPE = "array<struct<level_no:int,event_count:int,duration_ms:int>>"

EVENTS_SCHEMA = "seq_no bigint, eoi_id string, time_ms bigint, arrived_at timestamp_ntz"
BUS_RECORDS_SCHEMA = (
    "record_no bigint, shard_id string, arrived_at timestamp_ntz, payload binary"
)
CONTROLS_SCHEMA = "control_id bigint, rule_id string, breach_start bigint, control_status string, created_at timestamp_ntz"
CONTROL_LEVELS_SCHEMA = "control_id bigint, breach_level int, created_at timestamp_ntz"
CONTROL_RECORDS_SCHEMA = "rule_id string, breach_start bigint, breach_level int"
DOCUMENTS_SCHEMA = "file_id bigint, file_name string, file_text string"
ALERTS_SCHEMA = (
    "breached boolean, rule_id string, episode_no int, level_no int, event_count int, "
    "start_ms bigint, end_ms bigint, span_ms bigint, breach_start bigint, detected_ms bigint"
)

# Alert columns exposed to consumers, for a single breach per rule and for multiple episodes respectively.
ALERT_COLUMNS = (
    "breached",
    "rule_id",
    "level_no",
    "event_count",
    "start_ms",
    "end_ms",
    "span_ms",
)
EPISODE_COLUMNS = ("rule_id", "episode_no", *ALERT_COLUMNS[2:], "breach_start")

TABLE_SCHEMAS = {
    "in_events": EVENTS_SCHEMA,
    "bus_records": BUS_RECORDS_SCHEMA,
    "event_lines": "line_id bigint, file_name string, line_text string",
    "stored_rules": "rule_id string, rule_desc string, created_at timestamp_ntz",
    "stored_mappings": "rule_id string, eoi_id string, created_at timestamp_ntz",
    "stored_levels": (
        "rule_id string, level_no int, event_count smallint, duration_ms int, created_at timestamp_ntz"
    ),
    "stored_controls": CONTROLS_SCHEMA,
    "stored_control_levels": CONTROL_LEVELS_SCHEMA,
    "control_records": f"log_no bigint, {CONTROL_RECORDS_SCHEMA}, emitted_at timestamp_ntz",
    "breach_closures": "closure_id bigint, rule_id string, closed_at timestamp_ntz",
    "definition_files": DOCUMENTS_SCHEMA,
    "control_files": DOCUMENTS_SCHEMA,
}
