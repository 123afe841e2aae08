"""The project's declared data tests and the quality gates.

73 declared tests over the raw sources, the staging views and the marts,
plus the resolution-rate gate, evaluated with the fused quality operators.
Freshness of the telemetry sources is reported separately.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.config import DEFAULTS, FRESHNESS_ERROR_HOURS, FRESHNESS_WARN_HOURS
from netlens.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros
from netlens.operators.quality import Check, run_checks

POLL_STATUSES = ("ok", "timeout", "partial")
INCIDENT_SEVERITIES = ("S1", "S2", "S3", "S4")
CHANGE_OUTCOMES = ("successful", "backed_out", "failed")
RESOLVER_METHODS = ("exact", "fqdn", "asset_tag", "embedded", "description", "unresolved")
MART_METHODS = ("exact", "fqdn", "asset_tag", "embedded", "description")


def _key(relation: str, column: str) -> list[Check]:
    return [Check("unique", relation, (column,)), Check("not_null", relation, (column,))]


def _nn(relation: str, *columns: str) -> list[Check]:
    return [Check("not_null", relation, (c,)) for c in columns]


def _rel(relation: str, column: str, parent: str, parent_column: str) -> Check:
    return Check("relationships", relation, (column,), parent=parent, parent_column=parent_column)


SOURCE_CHECKS: list[Check] = [
    *_key("site", "site_code"),
    *_key("device", "device_id"),
    *_nn("device", "hostname"),
    _rel("device", "site_code", "site", "site_code"),
    *_key("interface", "interface_id"),
    *_nn("interface", "device_id"),
    *_key("incident", "incident_number"),
    *_key("change_request", "change_number"),
    *_key("jira_issue", "issue_key"),
]

STAGING_CHECKS: list[Check] = [
    *_key("stage_site", "site_code"),
    *_key("stage_device", "device_id"),
    *_nn("stage_device", "hostname"),
    _rel("stage_device", "site_code", "stage_site", "site_code"),
    *_key("stage_interface", "interface_id"),
    *_nn("stage_interface", "device_id"),
    _rel("stage_interface", "device_id", "stage_device", "device_id"),
    *_nn("stage_interface", "is_monitored"),
    *_nn("stage_interface_metric", "interface_id", "metric_ts"),
    Check("accepted_range", "stage_interface_metric", ("utilization_pct_out",), min_value=0, max_value=100),
    Check("accepted_values", "stage_interface_metric", ("poll_status",), values=POLL_STATUSES),
    *_nn("stage_device_health", "device_id"),
    *_key("stage_syslog_event", "event_id"),
    Check("accepted_range", "stage_syslog_event", ("syslog_severity",), min_value=0, max_value=7),
    *_key("stage_incident", "incident_number"),
    *_nn("stage_incident", "opened_ts"),
    Check("accepted_values", "stage_incident", ("incident_severity",), values=INCIDENT_SEVERITIES),
    *_key("stage_change_request", "change_number"),
    Check("accepted_values", "stage_change_request", ("change_outcome",), values=CHANGE_OUTCOMES),
    *_key("stage_jira_issue", "issue_key"),
]

INTERMEDIATE_CHECKS: list[Check] = [
    *_key("resolve_incident_cis", "incident_number"),
    _rel("resolve_incident_cis", "device_id", "stage_device", "device_id"),
    Check("accepted_values", "resolve_incident_cis", ("match_method",), values=RESOLVER_METHODS),
    *_nn("build_interface_hourly", "interface_id", "metric_hour"),
    Check("accepted_range", "build_interface_hourly", ("peak_utilization_pct_out",), min_value=0, max_value=100),
    Check("unique_combination", "build_interface_hourly", ("interface_id", "metric_hour")),
]

MART_CHECKS: list[Check] = [
    *_key("build_device_dimension", "device_id"),
    *_key("build_device_dimension", "hostname"),
    *_nn("build_device_dimension", "site_region"),
    Check("accepted_range", "build_device_dimension", ("monitored_interface_count",), min_value=0),
    *_nn("build_interface_performance", "interface_id", "metric_hour"),
    Check("accepted_range", "build_interface_performance", ("peak_utilization_pct_out",), min_value=0, max_value=100),
    _rel("build_interface_performance", "device_id", "build_device_dimension", "device_id"),
    Check("unique_combination", "build_interface_performance", ("interface_id", "metric_hour")),
    *_key("build_incident_correlation", "incident_number"),
    *_nn("build_incident_correlation", "device_id"),
    _rel("build_incident_correlation", "device_id", "build_device_dimension", "device_id"),
    *_nn("build_incident_correlation", "opened_ts"),
    Check("accepted_range", "build_incident_correlation", ("peak_util_out_prior_window",), min_value=0, max_value=100),
    Check("accepted_range", "build_incident_correlation", ("worst_severity_prior_window",), min_value=0, max_value=7),
    Check("accepted_values", "build_incident_correlation", ("match_method",), values=MART_METHODS),
    *_nn("build_incident_correlation", "opened_during_change_window"),
    *_key("build_time_spine", "date_hour"),
]

ALL_DECLARED_CHECKS = SOURCE_CHECKS + STAGING_CHECKS + INTERMEDIATE_CHECKS + MART_CHECKS


def resolution_rate_gate(resolved: DataFrame, minimum: float = DEFAULTS.min_resolution_rate) -> DataFrame:
    """One row (actual, minimum) when matched/total is below ``minimum``, else no rows.

    An empty resolver output scores 0 and fails; exactly the minimum passes.
    """
    total = F.count(F.lit(1))
    rate = F.coalesce(F.try_divide(F.count("device_id").cast("double"), total.cast("double")), F.lit(0.0))
    return (
        resolved.agg(rate.alias("actual_resolution_rate"))
        .where(F.col("actual_resolution_rate") < F.lit(minimum))
        .select("actual_resolution_rate", F.lit(float(minimum)).alias("minimum_resolution_rate"))
    )


class ResolutionRateTooLow(RuntimeError):
    """Raised when the resolver's match rate falls below the configured minimum."""


def enforce_resolution_rate(resolved: DataFrame, minimum: float = DEFAULTS.min_resolution_rate) -> None:
    """Stop the run (raise) before any dependent write when the gate returns a row."""
    failing = resolution_rate_gate(resolved, minimum).collect()
    if failing:
        r = failing[0]
        raise ResolutionRateTooLow(
            f"resolution rate {r['actual_resolution_rate']:.4f} below minimum {r['minimum_resolution_rate']:.2f}"
        )


FRESHNESS_SOURCES = (
    ("interface_metric_5m", "metric_ts"),
    ("device_health_5m", "metric_ts"),
    ("syslog_event", "event_ts"),
)


def freshness(
    tables: dict[str, DataFrame],
    now: dt.datetime,
    warn_hours: int = FRESHNESS_WARN_HOURS,
    error_hours: int = FRESHNESS_ERROR_HOURS,
) -> DataFrame:
    """Age of the newest row of each telemetry source relative to ``now``: pass, warn or error.

    Strictly older than ``error_hours`` is an error, strictly older than
    ``warn_hours`` a warning; a source with no timestamps is an error.
    """
    now_lit = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    parts = []
    for name, col in FRESHNESS_SOURCES:
        parts.append(
            tables[name].agg(F.max(col).alias("max_loaded_at")).select(F.lit(name).alias("source_name"), "max_loaded_at")
        )
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    age_us = epoch_micros(now_lit) - epoch_micros("max_loaded_at")
    whole_seconds = (age_us - F.pmod(age_us, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)
    status = (
        F.when(age_us.isNull(), F.lit("error"))
        .when(age_us > F.lit(error_hours * MICROS_PER_HOUR), F.lit("error"))
        .when(age_us > F.lit(warn_hours * MICROS_PER_HOUR), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return df.select("source_name", "max_loaded_at", whole_seconds.cast("long").alias("age_seconds"), status.alias("status"))


def declared_checks(relations: dict[str, DataFrame]) -> DataFrame:
    """The 73 declared tests over the given relations (sources, staging, marts)."""
    return run_checks(relations, ALL_DECLARED_CHECKS)
