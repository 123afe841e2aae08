"""Incident telemetry correlation: what the network showed before each incident.

For every matched, in-scope incident this answers three questions about its
device, using only data from before the incident opened:

* precursor telemetry: polls of the device's monitored interfaces in the
  half-open lookback window ``[opened_ts - lookback, opened_ts)``;
* precursor syslog: log events of the device in the same window;
* change overlap: change windows on the device (matched by hostname or FQDN)
  whose closed effective window contains ``opened_ts``.

The window and point-in-interval aggregations go through the aligned bucket
operators, so a busy device with many tickets never pairs each ticket with
each poll. The three aggregates are computed separately and left-joined to
the incident rows, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.config import DEFAULTS, Params
from netlens.functions.text import CRITICAL_SYSLOG_SEVERITY
from netlens.functions.timeutil import shift_hours
from netlens.operators.interval_agg import interval_aggregate
from netlens.operators.window_agg import Measure, window_aggregate
from netlens.plans import resolver

INCIDENT_COLUMNS = [
    "incident_number",
    "device_id",
    "match_method",
    "opened_ts",
    "resolved_ts",
    "opened_date",
    "minutes_to_resolve",
    "is_open",
    "incident_severity",
    "assignment_group",
    "short_description",
]
TELEMETRY_COLUMNS = [
    "avg_util_out_prior_window",
    "peak_util_out_prior_window",
    "errors_prior_window",
    "peak_latency_p95_prior_window",
    "peak_loss_prior_window",
    "failed_polls_prior_window",
    "monitored_interfaces_observed",
]
SYSLOG_COLUMNS = ["syslog_events_prior_window", "critical_events_prior_window", "worst_severity_prior_window"]
CHANGE_COLUMNS = ["overlapping_change_number", "overlapping_change_type", "overlapping_change_risk"]
CORRELATION_COLUMNS = (
    INCIDENT_COLUMNS
    + TELEMETRY_COLUMNS
    + SYSLOG_COLUMNS
    + CHANGE_COLUMNS
    + ["opened_during_change_window", "had_elevated_utilization"]
)
#: Types of the mart's columns, to read a stored mart that has no rows and so no files.
CORRELATION_SCHEMA = """
    incident_number string, device_id string, match_method string, opened_ts timestamp_ntz, resolved_ts timestamp_ntz, opened_date date,
    minutes_to_resolve long, is_open boolean, incident_severity string, assignment_group string, short_description string,
    avg_util_out_prior_window double, peak_util_out_prior_window double, errors_prior_window long, peak_latency_p95_prior_window double,
    peak_loss_prior_window double, failed_polls_prior_window long, monitored_interfaces_observed long, syslog_events_prior_window long,
    critical_events_prior_window long, worst_severity_prior_window int, overlapping_change_number string, overlapping_change_type string,
    overlapping_change_risk string, opened_during_change_window boolean, had_elevated_utilization boolean
"""


def in_scope_incidents(
    staged_incidents: DataFrame, staged_devices: DataFrame, severities: tuple[str, ...] = DEFAULTS.severities
) -> DataFrame:
    """Matched incidents whose severity is in ``severities`` (NULL is out).

    The severity filter runs before resolution: an incident's match does not
    depend on other incidents, so out-of-scope tickets are never resolved.
    """
    scoped = staged_incidents.where(F.col("incident_severity").isin(list(severities)))
    keep = tuple(c for c in INCIDENT_COLUMNS if c not in ("incident_number", "device_id", "match_method"))
    resolved = resolver.resolve(scoped, staged_devices, keep=keep)
    return resolved.where(F.col("device_id").isNotNull()).select(*INCIDENT_COLUMNS)


def in_scope_from_resolved(
    resolved: DataFrame, staged_incidents: DataFrame, severities: tuple[str, ...] = DEFAULTS.severities
) -> DataFrame:
    """In-scope incidents from a stored resolver table joined back to staged incidents."""
    matched = resolved.where(F.col("device_id").isNotNull()).select("incident_number", "device_id", "match_method")
    scoped = staged_incidents.where(F.col("incident_severity").isin(list(severities)))
    return matched.join(scoped, "incident_number").select(*INCIDENT_COLUMNS)


def _lookback_windows(incidents: DataFrame, lookbacks: list[int] | None, lookback_hours: int) -> DataFrame:
    if lookbacks is None:
        w = incidents.select("incident_number", "device_id", "opened_ts")
        return w.withColumn("_start", shift_hours("opened_ts", -lookback_hours))
    w = incidents.select(
        F.explode(F.array(*[F.lit(h) for h in lookbacks])).alias("lookback_hours"),
        "incident_number",
        "device_id",
        "opened_ts",
    )
    return w.withColumn("_start", F.timestamp_add("HOUR", -F.col("lookback_hours"), F.col("opened_ts")))


def precursor_telemetry(
    incidents: DataFrame,
    staged_interfaces: DataFrame,
    staged_polls: DataFrame,
    lookback_hours: int = DEFAULTS.lookback_hours,
    lookbacks: list[int] | None = None,
) -> DataFrame:
    """Per incident, aggregates of monitored-interface polls in the lookback window.

    With ``lookbacks`` the windows of several lengths are computed in one pass
    and the output gains a leading ``lookback_hours`` column.
    """
    # Windows are expanded to the device's monitored interfaces, so raw polls
    # are pruned and pre-aggregated per interface without first joining every
    # poll to the interface table (one uplink holds a large share of polls).
    monitored = staged_interfaces.where(F.col("is_monitored")).select("interface_id", "device_id")
    windows = (
        _lookback_windows(incidents, lookbacks, lookback_hours)
        .join(monitored, "device_id")
        .withColumn("_window_interface", F.col("interface_id"))
    )
    polls = staged_polls.select(
        "interface_id",
        "metric_ts",
        "utilization_pct_out",
        "in_errors",
        "out_errors",
        "latency_ms_p95",
        "packet_loss_pct",
        "poll_status",
    )
    measures = [
        Measure("util_sum", "sum", F.col("utilization_pct_out")),
        Measure("util_n", "count", F.col("utilization_pct_out")),
        Measure("util_max", "max", F.col("utilization_pct_out")),
        Measure("err_sum", "sum", F.col("in_errors") + F.col("out_errors")),
        Measure("p95_max", "max", F.col("latency_ms_p95")),
        Measure("loss_max", "max", F.col("packet_loss_pct")),
        Measure("failed", "count", F.when(F.col("poll_status") != F.lit("ok"), F.lit(1))),
    ]
    wid = (["lookback_hours"] if lookbacks is not None else []) + ["incident_number"]
    per_interface = window_aggregate(
        polls,
        windows,
        key=["interface_id"],
        event_ts="metric_ts",
        window_id=[*wid, "_window_interface"],
        window_start="_start",
        window_end="opened_ts",
        measures=measures,
    )
    util_n = F.sum("util_n")
    return per_interface.groupBy(*wid).agg(
        F.when(util_n > 0, F.sum("util_sum") / util_n).alias("avg_util_out_prior_window"),
        F.max("util_max").alias("peak_util_out_prior_window"),
        F.sum("err_sum").alias("errors_prior_window"),
        F.max("p95_max").alias("peak_latency_p95_prior_window"),
        F.max("loss_max").alias("peak_loss_prior_window"),
        F.sum("failed").cast("long").alias("failed_polls_prior_window"),
        F.count(F.lit(1)).alias("monitored_interfaces_observed"),
    )


def precursor_syslog(
    incidents: DataFrame,
    staged_syslog: DataFrame,
    lookback_hours: int = DEFAULTS.lookback_hours,
    lookbacks: list[int] | None = None,
) -> DataFrame:
    """Per incident, syslog event counts and worst severity in the lookback window."""
    measures = [
        Measure("syslog_events_prior_window", "count", F.lit(1)),
        Measure(
            "critical_events_prior_window",
            "count",
            F.when(F.col("syslog_severity") <= F.lit(CRITICAL_SYSLOG_SEVERITY), F.lit(1)),
        ),
        Measure("worst_severity_prior_window", "min", F.col("syslog_severity")),
    ]
    wid = (["lookback_hours"] if lookbacks is not None else []) + ["incident_number"]
    out = window_aggregate(
        staged_syslog.select("device_id", "event_ts", "syslog_severity"),
        _lookback_windows(incidents, lookbacks, lookback_hours),
        key=["device_id"],
        event_ts="event_ts",
        window_id=wid,
        window_start="_start",
        window_end="opened_ts",
        measures=measures,
    )
    return out.select(
        *wid,
        F.col("syslog_events_prior_window").cast("long").alias("syslog_events_prior_window"),
        F.col("critical_events_prior_window").cast("long").alias("critical_events_prior_window"),
        F.col("worst_severity_prior_window").cast("int").alias("worst_severity_prior_window"),
    )


HEALTH_COLUMNS = [
    "health_samples_prior_window",
    "peak_cpu_pct_prior_window",
    "peak_memory_pct_prior_window",
    "peak_temperature_c_prior_window",
    "fan_alert_samples_prior_window",
]

# Fan states that count as a hardware alert.
FAN_ALERT_STATES = ("degraded", "failed")


def precursor_device_health(
    incidents: DataFrame,
    staged_health: DataFrame,
    lookback_hours: int = DEFAULTS.lookback_hours,
) -> DataFrame:
    """Per incident, its device's health samples in the lookback window.

    Sample count, peak CPU, memory and temperature, and samples whose fan was
    degraded or failed; incidents without samples are absent.
    """
    measures = [
        Measure("health_samples_prior_window", "count", F.lit(1)),
        Measure("peak_cpu_pct_prior_window", "max", F.col("cpu_pct")),
        Measure("peak_memory_pct_prior_window", "max", F.col("memory_pct")),
        Measure("peak_temperature_c_prior_window", "max", F.col("temperature_c")),
        Measure(
            "fan_alert_samples_prior_window",
            "count",
            F.when(F.col("fan_state").isin(list(FAN_ALERT_STATES)), F.lit(1)),
        ),
    ]
    out = window_aggregate(
        staged_health.select("device_id", "metric_ts", "cpu_pct", "memory_pct", "temperature_c", "fan_state"),
        _lookback_windows(incidents, None, lookback_hours),
        key=["device_id"],
        event_ts="metric_ts",
        window_id=["incident_number"],
        window_start="_start",
        window_end="opened_ts",
        measures=measures,
    )
    return out.select(
        "incident_number",
        F.col("health_samples_prior_window").cast("long").alias("health_samples_prior_window"),
        "peak_cpu_pct_prior_window",
        "peak_memory_pct_prior_window",
        "peak_temperature_c_prior_window",
        F.col("fan_alert_samples_prior_window").cast("long").alias("fan_alert_samples_prior_window"),
    )


def incident_device_health(incidents: DataFrame, staged_health: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """One row per in-scope incident with its device's health before it opened (NULLs when none).

    ``incidents`` are read twice, so pass a stored table.
    """
    health = precursor_device_health(incidents, staged_health, params.lookback_hours)
    return incidents.select("incident_number", "device_id", "opened_ts").join(health.hint("merge"), "incident_number", "left")


def change_overlap(incidents: DataFrame, staged_devices: DataFrame, staged_changes: DataFrame) -> DataFrame:
    """Per incident, alphabetical maxima of the changes whose window contains its opening.

    Changes match the incident's device by clean hostname or clean FQDN; the
    effective window is closed at both ends. Number, type and risk are
    separate maxima and may come from different changes.
    """
    aliases = staged_devices.select(
        "device_id",
        F.explode(F.array_distinct(F.array_compact(F.array("hostname", "fqdn")))).alias("_alias"),
    )
    points = incidents.select("incident_number", "device_id", "opened_ts").join(aliases.hint("merge"), "device_id")
    intervals = staged_changes.select(
        F.col("cmdb_ci_clean").alias("_alias"),
        "effective_start_ts",
        "effective_end_ts",
        "change_number",
        "change_type",
        "change_risk",
    )
    return interval_aggregate(
        points,
        intervals,
        key=["_alias"],
        point_id=["incident_number"],
        point_ts="opened_ts",
        interval_start="effective_start_ts",
        interval_end="effective_end_ts",
        measures=[
            Measure("overlapping_change_number", "max", F.col("change_number")),
            Measure("overlapping_change_type", "max", F.col("change_type")),
            Measure("overlapping_change_risk", "max", F.col("change_risk")),
        ],
    )


def incident_correlation(
    staged_incidents: DataFrame,
    staged_devices: DataFrame,
    staged_interfaces: DataFrame,
    staged_polls: DataFrame,
    staged_syslog: DataFrame,
    staged_changes: DataFrame,
    params: Params = DEFAULTS,
    incidents: DataFrame | None = None,
) -> DataFrame:
    """The correlation mart: one row per in-scope incident with its context.

    ``incidents`` may pass a precomputed (e.g. incrementally filtered)
    in-scope incident set; by default all in-scope incidents are used.
    """
    inc = incidents if incidents is not None else in_scope_incidents(staged_incidents, staged_devices, params.severities)
    tel = precursor_telemetry(inc, staged_interfaces, staged_polls, params.lookback_hours)
    sys = precursor_syslog(inc, staged_syslog, params.lookback_hours)
    chg = change_overlap(inc, staged_devices, staged_changes)
    # Each side has a row per incident, so none is broadcast.
    out = inc
    for context in (tel, sys, chg):
        out = out.join(context.hint("merge"), "incident_number", "left")
    return out.select(
        *INCIDENT_COLUMNS,
        *TELEMETRY_COLUMNS,
        *SYSLOG_COLUMNS,
        *CHANGE_COLUMNS,
        F.col("overlapping_change_number").isNotNull().alias("opened_during_change_window"),
        (F.col("peak_util_out_prior_window") >= F.lit(params.elevated_utilization_pct)).alias(
            "had_elevated_utilization"
        ),
    )


def lookback_sweep(
    incidents: DataFrame,
    staged_interfaces: DataFrame,
    staged_polls: DataFrame,
    staged_syslog: DataFrame,
    lookbacks: tuple[int, ...] = (1, 2, 4),
    elevated_utilization_pct: float = DEFAULTS.elevated_utilization_pct,
) -> DataFrame:
    """Precursor context for several lookback lengths, computed in one pass.

    One row per (lookback_hours, in-scope incident); context columns are
    NULL, counts included, when the window holds nothing. ``incidents`` are
    read three times, so pass a stored table.
    """
    grid = incidents.select(
        F.explode(F.array(*[F.lit(h) for h in lookbacks])).alias("lookback_hours"), "incident_number"
    )
    tel = precursor_telemetry(incidents, staged_interfaces, staged_polls, lookbacks=list(lookbacks))
    sys = precursor_syslog(incidents, staged_syslog, lookbacks=list(lookbacks))
    key = ["lookback_hours", "incident_number"]
    out = grid.join(tel.hint("merge"), key, "left").join(sys.hint("merge"), key, "left")
    return out.select(
        F.col("lookback_hours").cast("int").alias("lookback_hours"),
        "incident_number",
        *TELEMETRY_COLUMNS,
        *SYSLOG_COLUMNS,
        (F.col("peak_util_out_prior_window") >= F.lit(elevated_utilization_pct)).alias("had_elevated_utilization"),
    )
