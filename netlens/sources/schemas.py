"""Declared schemas of the raw source tables.

Every column is nullable so the data tests can report violations instead of
the reader rejecting rows. Timestamps are zone-less (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
TS, DT = TimestampNTZType(), DateType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


DEVICE_COLUMNS = (
    ("device_id", S),
    ("hostname", S),
    ("fqdn", S),
    ("device_class", S),
    ("vendor", S),
    ("model", S),
    ("site_code", S),
    ("environment", S),
    ("owning_team", S),
    ("lifecycle_state", S),
    ("install_date", DT),
    ("last_modified_ts", TS),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "site": _schema(
        ("site_code", S), ("city", S), ("region", S), ("country", S), ("tier", I), ("timezone", S)
    ),
    "device": _schema(*DEVICE_COLUMNS),
    "device_export": _schema(("export_ts", TS), *DEVICE_COLUMNS),
    "interface": _schema(
        ("interface_id", S),
        ("device_id", S),
        ("if_name", S),
        ("if_description", S),
        ("speed_mbps", L),
        ("is_monitored", B),
        ("circuit_id", S),
    ),
    "interface_metric_5m": _schema(
        ("interface_id", S),
        ("metric_ts", TS),
        ("in_octets", L),
        ("out_octets", L),
        ("in_errors", L),
        ("out_errors", L),
        ("in_discards", L),
        ("out_discards", L),
        ("utilization_pct_in", D),
        ("utilization_pct_out", D),
        ("latency_ms_p50", D),
        ("latency_ms_p95", D),
        ("packet_loss_pct", D),
        ("poll_status", S),
    ),
    "device_health_5m": _schema(
        ("device_id", S),
        ("metric_ts", TS),
        ("cpu_pct", D),
        ("memory_pct", D),
        ("temperature_c", D),
        ("fan_state", S),
        ("uptime_seconds", L),
        ("bgp_peers_established", I),
    ),
    "syslog_event": _schema(
        ("event_id", L),
        ("device_id", S),
        ("event_ts", TS),
        ("facility", S),
        ("severity", I),
        ("mnemonic", S),
        ("raw_message", S),
    ),
    "incident": _schema(
        ("incident_number", S),
        ("opened_ts", TS),
        ("resolved_ts", TS),
        ("closed_ts", TS),
        ("severity", S),
        ("assignment_group", S),
        ("short_description", S),
        ("cmdb_ci", S),
        ("close_code", S),
        ("root_cause_category", S),
        ("linked_change_number", S),
    ),
    "change_request": _schema(
        ("change_number", S),
        ("planned_start_ts", TS),
        ("planned_end_ts", TS),
        ("actual_start_ts", TS),
        ("actual_end_ts", TS),
        ("risk", S),
        ("change_type", S),
        ("implementer_group", S),
        ("outcome", S),
        ("cmdb_ci", S),
    ),
    "jira_issue": _schema(
        ("issue_key", S),
        ("issue_type", S),
        ("summary", S),
        ("status", S),
        ("created_ts", TS),
        ("resolved_ts", TS),
        ("assignee", S),
        ("epic_key", S),
        ("component", S),
        ("linked_incident_number", S),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
