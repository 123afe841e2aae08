"""Staging models: one row out per raw row in, renamed and canonicalised once.

No staging model filters, deduplicates or adds rows. Keys that later joins
compare (hostnames, configuration items) are canonicalised here so that no
downstream job re-implements the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.text import CRITICAL_SYSLOG_SEVERITY, blank_to_null, clean_key
from netlens.functions.timeutil import minutes_crossed


def stage_site(site: DataFrame) -> DataFrame:
    return site.select(
        "site_code",
        "city",
        "region",
        "country",
        F.col("tier").alias("site_tier"),
        F.col("timezone").alias("site_timezone"),
    )


def stage_device(device: DataFrame) -> DataFrame:
    return device.select(
        "device_id",
        clean_key("hostname").alias("hostname"),
        clean_key("fqdn").alias("fqdn"),
        "device_class",
        "vendor",
        "model",
        "site_code",
        "environment",
        "owning_team",
        "lifecycle_state",
        "install_date",
        "last_modified_ts",
    )


def stage_interface(interface: DataFrame) -> DataFrame:
    return interface.select(
        "interface_id",
        "device_id",
        F.col("if_name").alias("interface_name"),
        blank_to_null("if_description").alias("interface_description"),
        "speed_mbps",
        "is_monitored",
        "circuit_id",
    )


def stage_interface_metric(polls: DataFrame) -> DataFrame:
    """Polls that are stored by date keep that column, so filters on it choose what is read."""
    return polls.select(
        "interface_id",
        "metric_ts",
        F.col("metric_date") if "metric_date" in polls.columns else F.col("metric_ts").cast("date").alias("metric_date"),
        "in_octets",
        "out_octets",
        "in_errors",
        "out_errors",
        "in_discards",
        "out_discards",
        "utilization_pct_in",
        "utilization_pct_out",
        "latency_ms_p50",
        "latency_ms_p95",
        "packet_loss_pct",
        "poll_status",
        (F.col("poll_status") == F.lit("ok")).alias("is_successful_poll"),
    )


def stage_device_health(health: DataFrame) -> DataFrame:
    return health.select(
        "device_id",
        "metric_ts",
        F.col("metric_ts").cast("date").alias("metric_date"),
        "cpu_pct",
        "memory_pct",
        "temperature_c",
        "fan_state",
        "uptime_seconds",
        "bgp_peers_established",
    )


def stage_syslog_event(syslog: DataFrame) -> DataFrame:
    return syslog.select(
        "event_id",
        "device_id",
        "event_ts",
        "facility",
        F.col("severity").alias("syslog_severity"),
        (F.col("severity") <= F.lit(CRITICAL_SYSLOG_SEVERITY)).alias("is_critical_event"),
        "mnemonic",
        "raw_message",
    )


def stage_incident(incident: DataFrame) -> DataFrame:
    return incident.select(
        "incident_number",
        "opened_ts",
        "resolved_ts",
        "closed_ts",
        F.col("opened_ts").cast("date").alias("opened_date"),
        minutes_crossed("opened_ts", "resolved_ts").alias("minutes_to_resolve"),
        F.col("resolved_ts").isNull().alias("is_open"),
        F.col("severity").alias("incident_severity"),
        "assignment_group",
        "short_description",
        F.col("cmdb_ci").alias("cmdb_ci_raw"),
        clean_key("cmdb_ci").alias("cmdb_ci_clean"),
        "close_code",
        "root_cause_category",
        "linked_change_number",
    )


def stage_change_request(change: DataFrame) -> DataFrame:
    return change.select(
        "change_number",
        "planned_start_ts",
        "planned_end_ts",
        "actual_start_ts",
        "actual_end_ts",
        F.coalesce("actual_start_ts", "planned_start_ts").alias("effective_start_ts"),
        F.coalesce("actual_end_ts", "planned_end_ts").alias("effective_end_ts"),
        F.col("risk").alias("change_risk"),
        "change_type",
        "implementer_group",
        F.col("outcome").alias("change_outcome"),
        F.col("cmdb_ci").alias("cmdb_ci_raw"),
        clean_key("cmdb_ci").alias("cmdb_ci_clean"),
    )


def stage_jira_issue(issue: DataFrame) -> DataFrame:
    return issue.select(
        "issue_key",
        "issue_type",
        "summary",
        "status",
        "created_ts",
        "resolved_ts",
        "assignee",
        "epic_key",
        "component",
        "linked_incident_number",
    )


# Staging model name -> (raw table, staging function).
STAGING_MODELS = {
    "stage_site": ("site", stage_site),
    "stage_device": ("device", stage_device),
    "stage_interface": ("interface", stage_interface),
    "stage_interface_metric": ("interface_metric_5m", stage_interface_metric),
    "stage_device_health": ("device_health_5m", stage_device_health),
    "stage_syslog_event": ("syslog_event", stage_syslog_event),
    "stage_incident": ("incident", stage_incident),
    "stage_change_request": ("change_request", stage_change_request),
    "stage_jira_issue": ("jira_issue", stage_jira_issue),
}
