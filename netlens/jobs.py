"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

Every job reads the raw source tables under ``base_dir`` (one parquet file
per table, named after the table) and returns a DataFrame. Jobs that store
results write them under a fresh run folder in the lake (see
:mod:`netlens.sources.lake`) and return the stored table.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.config import DEFAULTS, Params
from netlens.operators.quality import Check, run_checks
from netlens.plans import availability, capacity, checks, correlation, cube, incident_risk, incremental, inventory, landing, log_patterns, metrics, reports, resolver, reviews, rollup, staging, suggestions, telemetry_gaps, timelines
from netlens.plans.context import Staged
from netlens.plans.spine import time_spine
from netlens.sources.lake import files_state, new_run_dir, store_temporary, table_exists, temporary_dir, upsert_changes, write_table
from netlens.sources.raw import read_source, source_path
from netlens.sources.schemas import SOURCE_TABLES
from netlens.streaming import hourly as streaming
from netlens.streaming import incidents as incident_stream

log = logging.getLogger(__name__)

RESOLVER_COLUMNS = ["incident_number", "opened_ts", "cmdb_ci_raw", "device_id", "match_method", "is_resolved"]


# ---------------------------------------------------------------- staging ---


def _stage(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return Staged(spark, base_dir).model(name)

    job.__name__ = name
    job.__doc__ = f"Staging view ``{name}`` over its raw table (one row per raw row)."
    return job


stage_site = _stage("stage_site")
stage_device = _stage("stage_device")
stage_interface = _stage("stage_interface")
stage_interface_metric = _stage("stage_interface_metric")
stage_device_health = _stage("stage_device_health")
stage_syslog_event = _stage("stage_syslog_event")
stage_incident = _stage("stage_incident")
stage_change_request = _stage("stage_change_request")
stage_jira_issue = _stage("stage_jira_issue")


def build_staging_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the nine staging views as global temp views and count their rows.

    The views live in the ``global_temp`` namespace (``global_temp.stage_site``
    and so on). The staging tests run over them and are logged; the returned
    table holds (model_name, row_count).
    """
    s = Staged(spark, base_dir)
    counts = []
    relations = {}
    for name in staging.STAGING_MODELS:
        df = s.model(name)
        df.createOrReplaceGlobalTempView(name)
        relations[name] = df
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model_name"), "row_count"))
    results = run_checks(relations, checks.STAGING_CHECKS)
    for r in results.where(F.col("failures") > 0).collect():
        log.warning("staging test %s failed on %s rows", r["test_name"], r["failures"])
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- sources ---


def ingest_raw_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the ten raw tables with declared schemas into the lake and test them.

    Each table is stored unchanged under ``<run>/raw/<table>``; the report
    has one row per table with rows read and failing rows of its source tests.
    """
    run = new_run_dir(spark, "ingest_raw_sources")
    stored = {}
    for name in SOURCE_TABLES:
        path = os.path.join(run, "raw", name)
        read_source(spark, base_dir, name).write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in stored.items()],
    )
    failures = (
        run_checks(stored, checks.SOURCE_CHECKS)
        .groupBy(F.col("relation").alias("table_name"))
        .agg(F.sum("failures").alias("test_failures"))
    )
    return counts.join(failures, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("test_failures", F.lit(0)).cast("long").alias("test_failures")
    )


# --------------------------------------------------------------- resolver ---


def _tier_job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        s = Staged(spark, base_dir)
        return fn(s.incident, s.device)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


match_exact_hostname = _tier_job(resolver.match_exact)
match_fqdn = _tier_job(resolver.match_fqdn)
match_asset_tag = _tier_job(resolver.match_asset_tag)
match_embedded_hostname = _tier_job(resolver.match_embedded)
match_description_hostname = _tier_job(resolver.match_description)


def all_ci_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five candidate tiers stacked, duplicates kept."""
    s = Staged(spark, base_dir)
    return resolver.candidates(s.incident, s.device)


def best_ci_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best candidate per incident: lowest tier, then smallest device_id."""
    s = Staged(spark, base_dir)
    return resolver.best_match(resolver.candidates(s.incident, s.device))


def _resolved(spark: SparkSession, base_dir: str, tiers=resolver.ALL_TIERS) -> DataFrame:
    s = Staged(spark, base_dir)
    return resolver.resolve_incidents(s.incident, s.device, tiers)


def _store_resolved(spark: SparkSession, base_dir: str, run: str) -> DataFrame:
    path = os.path.join(run, "resolved")
    write_table(_resolved(spark, base_dir), path)
    return spark.read.parquet(path).select(*RESOLVER_COLUMNS)


def resolve_incident_cis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve every incident to at most one device, store it, test it and gate the rate.

    Raises :class:`netlens.plans.checks.ResolutionRateTooLow` when fewer than
    80% of incidents resolve, which stops any dependent job.
    """
    run = new_run_dir(spark, "resolve_incident_cis")
    stored = _store_resolved(spark, base_dir, run)
    s = Staged(spark, base_dir)
    results = run_checks({"resolve_incident_cis": stored, "stage_device": s.device}, checks.INTERMEDIATE_CHECKS[:4])
    for r in results.where(F.col("failures") > 0).collect():
        log.warning("resolver test %s failed on %s rows", r["test_name"], r["failures"])
    checks.enforce_resolution_rate(stored)
    return stored


def resolve_incident_cis_four_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resolver without the asset-tag tier (to measure what that rule adds)."""
    return _resolved(spark, base_dir, resolver.FOUR_TIERS)


def resolve_change_cis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change requests resolved to devices with tiers 1-4 of the incident rules."""
    s = Staged(spark, base_dir)
    return resolver.resolve_changes(s.change, s.device)


def check_resolution_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row (actual, minimum) when the resolver matches under 80% of incidents."""
    return checks.resolution_rate_gate(_resolved(spark, base_dir))


def resolution_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.resolution_summary(_resolved(spark, base_dir))


def tier_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tier_breakdown(_resolved(spark, base_dir))


# ------------------------------------------------------------ correlation ---


def in_scope_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched S1/S2 incidents with their staged attributes."""
    s = Staged(spark, base_dir)
    return correlation.in_scope_incidents(s.incident, s.device)


def precursor_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Staged(spark, base_dir)
    inc = correlation.in_scope_incidents(s.incident, s.device)
    return correlation.precursor_telemetry(inc, s.interface, s.polls)


def precursor_syslog(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Staged(spark, base_dir)
    inc = correlation.in_scope_incidents(s.incident, s.device)
    return correlation.precursor_syslog(inc, s.syslog)


def change_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Staged(spark, base_dir)
    inc = correlation.in_scope_incidents(s.incident, s.device)
    return correlation.change_overlap(inc, s.device, s.change)


def _scoped_once(s: Staged, params: Params = DEFAULTS) -> DataFrame:
    """In-scope incidents, matched once and stored for the several plans that read them."""
    return store_temporary(correlation.in_scope_incidents(s.incident, s.device, params.severities), "scoped-incidents")


#: Where this process has stored correlation marts, by the application and the state of the files they come from.
_MARTS: dict[tuple, str] = {}
_MART_SOURCES = ("incident", "device", "interface", "interface_metric_5m", "syslog_event", "change_request")


def correlation_mart(spark: SparkSession, base_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """The correlation mart (no gate) for metrics and reports.

    It is built once and stored until the application ends; further calls read
    it, unless a source table has changed.
    """
    states = tuple(files_state(spark, source_path(base_dir, name)) for name in _MART_SOURCES)
    key = (spark.sparkContext.applicationId, base_dir, params, states)
    if key not in _MARTS:
        s = Staged(spark, base_dir)
        mart = correlation.incident_correlation(s.incident, s.device, s.interface, s.polls, s.syslog, s.change, params, _scoped_once(s, params))
        path = os.path.join(temporary_dir(spark, "correlation-mart"), "mart")
        mart.write.parquet(path)
        _MARTS[key] = path
    return incremental.read_stored(spark, _MARTS[key], correlation.CORRELATION_COLUMNS, correlation.CORRELATION_SCHEMA)


def _tested(name: str, stored: DataFrame, **parents: DataFrame) -> DataFrame:
    """Run the tests declared for the stored table ``name``, log those that fail, return the table."""
    declared = [c for c in checks.INTERMEDIATE_CHECKS + checks.MART_CHECKS if c.relation == name]
    for r in run_checks({name: stored, **parents}, declared).where(F.col("failures") > 0).collect():
        log.warning("test %s failed on %s rows", r["test_name"], r["failures"])
    return stored


def build_incident_correlation(spark: SparkSession, base_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Flagship full rebuild of the incident correlation mart.

    1. resolve every incident and store the resolver table;
    2. gate the match rate (raises before anything dependent is written);
    3. compute the mart for matched in-scope incidents and store it
       partitioned by opened_date;
    4. run the mart's tests (logged) and return the stored mart.
    """
    run = new_run_dir(spark, "build_incident_correlation")
    s = Staged(spark, base_dir)
    resolved = _store_resolved(spark, base_dir, run)
    checks.enforce_resolution_rate(resolved, params.min_resolution_rate)
    scoped = store_temporary(correlation.in_scope_from_resolved(resolved, s.incident, params.severities), "scoped-incidents")
    mart = correlation.incident_correlation(
        s.incident, s.device, s.interface, s.polls, s.syslog, s.change, params, scoped
    )
    path = os.path.join(run, "mart")
    write_table(mart, path, "opened_date", ["opened_ts"])
    stored = incremental.read_stored(spark, path, correlation.CORRELATION_COLUMNS, correlation.CORRELATION_SCHEMA)
    dim = rollup.device_dimension(s.device, s.site, s.interface)
    return _tested("build_incident_correlation", stored, build_device_dimension=dim)


def incident_device_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per in-scope incident, its device's health samples in the hour before it opened."""
    s = Staged(spark, base_dir)
    return correlation.incident_device_health(_scoped_once(s), s.health)


def correlation_lookback_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precursor context for lookbacks of 1, 2 and 4 hours in one pass."""
    s = Staged(spark, base_dir)
    return correlation.lookback_sweep(_scoped_once(s), s.interface, s.polls, s.syslog)


def _latest(spark: SparkSession, df: DataFrame, column: str):
    return df.agg(F.max(column)).first()[0]


def refresh_incident_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two runs against one stored mart: incidents older than a day before the
    newest, then an incremental run over all incidents; returns the stored mart."""
    run = new_run_dir(spark, "refresh_incident_correlation")
    target = os.path.join(run, "mart")
    s = Staged(spark, base_dir)
    resolved = _store_resolved(spark, base_dir, run)
    checks.enforce_resolution_rate(resolved, DEFAULTS.min_resolution_rate)
    scoped = store_temporary(correlation.in_scope_from_resolved(resolved, s.incident), "scoped-incidents")
    t1 = _latest(spark, s.raw.incident, "opened_ts") - dt.timedelta(hours=24)
    early = scoped.where(F.col("opened_ts") < F.lit(t1.isoformat(sep=" ")).cast("timestamp_ntz"))
    args = (s.device, s.interface, s.polls, s.syslog, s.change)
    incremental.refresh_incident_correlation(spark, early, *args, target, os.path.join(run, "work-1"))
    incremental.refresh_incident_correlation(spark, scoped, *args, target, os.path.join(run, "work-2"))
    return incremental.read_stored(spark, target, correlation.CORRELATION_COLUMNS, correlation.CORRELATION_SCHEMA)


def telemetry_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.telemetry_coverage(correlation_mart(spark, base_dir))


def precursor_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.precursor_signal(correlation_mart(spark, base_dir))


# ---------------------------------------------------------------- rollups ---


def interface_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.interface_counts(Staged(spark, base_dir).interface)


def interface_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly rollup as a lazy DataFrame."""
    return rollup.interface_hourly(Staged(spark, base_dir).polls)


def device_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Staged(spark, base_dir)
    return rollup.device_dimension(s.device, s.site, s.interface)


def interface_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Staged(spark, base_dir)
    dim = rollup.device_dimension(s.device, s.site, s.interface)
    return rollup.interface_performance(rollup.interface_hourly(s.polls), s.interface, dim)


def build_interface_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full rebuild of the hourly rollup, stored partitioned by metric_date."""
    run = new_run_dir(spark, "build_interface_hourly")
    path = os.path.join(run, "rollup")
    hourly = interface_hourly(spark, base_dir)
    write_table(hourly, path, "metric_date", ["metric_hour", "interface_id"])
    return _tested("build_interface_hourly", incremental.read_stored(spark, path, rollup.HOURLY_COLUMNS, hourly.schema))


def build_interface_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full rebuild of the enriched hourly performance mart, stored by metric_date."""
    run = new_run_dir(spark, "build_interface_performance")
    path = os.path.join(run, "mart")
    mart = interface_performance(spark, base_dir)
    write_table(mart, path, "metric_date", ["metric_hour", "interface_id"])
    stored = incremental.read_stored(spark, path, rollup.PERFORMANCE_COLUMNS, mart.schema)
    return _tested("build_interface_performance", stored, build_device_dimension=device_dimension(spark, base_dir))


def build_device_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full overwrite of the device dimension."""
    run = new_run_dir(spark, "build_device_dimension")
    path = os.path.join(run, "dim_device")
    write_table(device_dimension(spark, base_dir), path)
    return _tested("build_device_dimension", incremental.read_stored(spark, path, rollup.DIMENSION_COLUMNS))


def _first_day_cut(spark: SparkSession, polls: DataFrame) -> dt.datetime:
    first = _latest(spark, polls.agg(F.min("metric_ts").alias("m")), "m")
    return first.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=24)


def _polls_by_date(s: Staged, run: str) -> DataFrame:
    """The staged polls from a landing table, which the refreshes read by date."""
    path = os.path.join(run, "polls")
    landing.land_polls(s.raw.interface_metric_5m, path, "all")
    return landing.landed_polls(s.spark, path)


def refresh_interface_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two runs against one stored rollup: the first day of polls, then an
    incremental refresh over all polls; returns the stored rollup."""
    run = new_run_dir(spark, "refresh_interface_hourly")
    target = os.path.join(run, "rollup")
    s = Staged(spark, base_dir)
    t1 = _first_day_cut(spark, s.raw.interface_metric_5m)
    polls = _polls_by_date(s, run)
    early = polls.where((F.col("metric_date") <= F.lit(t1.date())) & (F.col("metric_ts") < F.lit(t1.isoformat(sep=" ")).cast("timestamp_ntz")))
    incremental.refresh_interface_hourly(spark, early, target, os.path.join(run, "work-1"))
    incremental.refresh_interface_hourly(spark, polls, target, os.path.join(run, "work-2"))
    return incremental.read_stored(spark, target, rollup.HOURLY_COLUMNS)


def refresh_interface_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two runs against one stored performance mart (first day, then incremental)."""
    run = new_run_dir(spark, "refresh_interface_performance")
    target = os.path.join(run, "mart")
    s = Staged(spark, base_dir)
    dim = rollup.device_dimension(s.device, s.site, s.interface)
    t1 = _first_day_cut(spark, s.raw.interface_metric_5m)
    polls = _polls_by_date(s, run)
    early = polls.where((F.col("metric_date") <= F.lit(t1.date())) & (F.col("metric_ts") < F.lit(t1.isoformat(sep=" ")).cast("timestamp_ntz")))
    incremental.refresh_interface_performance(spark, early, s.interface, dim, target, os.path.join(run, "work-1"))
    incremental.refresh_interface_performance(spark, polls, s.interface, dim, target, os.path.join(run, "work-2"))
    return incremental.read_stored(spark, target, rollup.PERFORMANCE_COLUMNS)


def _poll_anchor(spark: SparkSession, base_dir: str) -> dt.datetime:
    return _latest(spark, Staged(spark, base_dir).raw.interface_metric_5m, "metric_ts")


def build_time_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly spine anchored at the newest poll time, stored in full."""
    run = new_run_dir(spark, "build_time_spine")
    path = os.path.join(run, "spine")
    write_table(time_spine(spark, _poll_anchor(spark, base_dir)), path)
    return _tested("build_time_spine", spark.read.parquet(path))


# -------------------------------------------------------------- streaming ---


def _poll_files(base_dir: str) -> str:
    """The poll table, be it a file or a folder, and poll files that arrive beside it."""
    return os.path.join(base_dir, "interface_metric_5m*.parquet")


def stream_interface_hourly(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Stream the poll table through the hourly rollup into a stored table.

    With ``store``, the table and the progress in that folder go on.
    """
    run = store or new_run_dir(spark, "stream_interface_hourly")
    target = os.path.join(run, "rollup")
    streaming.stream_hourly_rollup(
        spark, _poll_files(base_dir), target, os.path.join(run, "checkpoint"), os.path.join(run, "work")
    )
    return incremental.read_stored(spark, target, rollup.HOURLY_COLUMNS)


def stream_interface_performance(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Stream the poll table into the enriched performance mart; ``store`` as for the rollup."""
    run = store or new_run_dir(spark, "stream_interface_performance")
    target = os.path.join(run, "mart")

    def inventory_now():
        s = Staged(spark, base_dir)
        return s.interface, rollup.device_dimension(s.device, s.site, s.interface)

    streaming.stream_performance_mart(
        spark,
        _poll_files(base_dir),
        inventory_now,
        target,
        os.path.join(run, "checkpoint"),
        os.path.join(run, "work"),
    )
    return incremental.read_stored(spark, target, rollup.PERFORMANCE_COLUMNS)


def stream_incident_correlation(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Stream the incident table into the incident correlation mart; ``store`` as for the rollup."""
    run = store or new_run_dir(spark, "stream_incident_correlation")
    target = os.path.join(run, "mart")
    files = os.path.join(base_dir, "incident*.parquet")
    incident_stream.stream_incident_correlation(spark, files, base_dir, target, os.path.join(run, "checkpoint"), os.path.join(run, "work"))
    return incremental.read_stored(spark, target, correlation.CORRELATION_COLUMNS, correlation.CORRELATION_SCHEMA)


# -------------------------------------------------------------- inventory ---


def _exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return Staged(spark, base_dir).raw.device_export


def snapshot_device_history(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Apply each inventory export in time order to a stored type-2 history.

    With ``store``, the history in that folder goes on from its last export. A
    history that is absent is loaded from all exports at once.
    """
    run = new_run_dir(spark, "snapshot_device_history")
    target = os.path.join(store or run, "history")
    exports = _exports(spark, base_dir)
    if not table_exists(spark, target):
        incremental.load_device_history(exports, target)
        return incremental.device_history(spark, target)
    times = [r[0] for r in exports.select("export_ts").where("export_ts is not null").distinct().orderBy("export_ts").collect()]
    newest = _latest(spark, incremental.device_history(spark, target), "valid_from")
    for i, ts in enumerate(t for t in times if newest is None or t >= newest):
        current = exports.where(F.col("export_ts") == F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz"))
        incremental.refresh_device_history(spark, current, ts, target, os.path.join(run, f"work-{i}"))
    return incremental.device_history(spark, target)


def device_as_of_incident(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each resolved incident with its device's inventory version valid when it opened."""
    resolved = _resolved(spark, base_dir).where(F.col("device_id").isNotNull())
    history = inventory.snapshot_history(_exports(spark, base_dir))
    out = inventory.as_of(resolved.select("incident_number", "device_id", "opened_ts"), history)
    return out.select("incident_number", "device_id", "opened_ts", "owning_team", "lifecycle_state", "site_code", "valid_from")


INVENTORY_COLUMNS = [
    "export_ts",
    "device_id",
    "hostname",
    "fqdn",
    "device_class",
    "vendor",
    "model",
    "site_code",
    "environment",
    "owning_team",
    "lifecycle_state",
    "install_date",
    "last_modified_ts",
]
INVENTORY_BUCKETS = 16


def upsert_device_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed upsert of the latest inventory export onto the earliest one.

    The stored table is bucketed by a hash of device_id so the merge rewrites
    only buckets holding a device that is new or differs; applying the same
    updates again writes nothing.
    """
    run = new_run_dir(spark, "upsert_device_inventory")
    target = os.path.join(run, "inventory")
    exports = _exports(spark, base_dir).select(*INVENTORY_COLUMNS)
    bounds = exports.agg(F.min("export_ts").alias("lo"), F.max("export_ts").alias("hi")).first()

    def export_at(ts):
        rows = exports.where(F.col("export_ts") == F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz"))
        # Rows repeated within one export are copies of each other.
        rows = rows.dropDuplicates(["device_id"])
        return rows.withColumn("_bucket", F.pmod(F.xxhash64("device_id"), F.lit(INVENTORY_BUCKETS)))

    write_table(export_at(bounds["lo"]), target, "_bucket")
    upsert_changes(spark, target, export_at(bounds["hi"]), ["device_id"], "_bucket", key_determines_partition=True)
    return spark.read.parquet(target).select(*INVENTORY_COLUMNS)


# ---------------------------------------------------------------- metrics ---


def _corr_and_dim(spark: SparkSession, base_dir: str):
    return correlation_mart(spark, base_dir), device_dimension(spark, base_dir)


def device_count_by_region_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.query_metrics(device_dimension(spark, base_dir), ["device_count"], ["site_region", "device_class"])


def peak_utilization_by_region_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.query_metrics(interface_performance(spark, base_dir), ["peak_utilization"], ["site_region", "metric_date"])


def total_errors_by_team_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.query_metrics(interface_performance(spark, base_dir), ["total_errors"], ["owning_team", "device_class"])


def incident_count_by_method_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.query_metrics(correlation_mart(spark, base_dir), ["incident_count"], ["match_method", "incident_severity"])


def resolved_incident_count_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.query_metrics(correlation_mart(spark, base_dir), ["resolved_incident_count"], ["assignment_group"])


def total_minutes_to_resolve_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.query_metrics(correlation_mart(spark, base_dir), ["total_minutes_to_resolve"], ["incident_severity"])


def incidents_during_change_window_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.query_metrics(correlation_mart(spark, base_dir), ["incidents_during_change_window"], ["opened_date"])


def mean_time_to_resolve_by_site_region(spark: SparkSession, base_dir: str) -> DataFrame:
    mart, dim = _corr_and_dim(spark, base_dir)
    return metrics.query_metrics(mart, ["mean_time_to_resolve"], ["site_region"], dimension=dim)


def pct_incidents_during_change_window_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = metrics.with_time_grain(correlation_mart(spark, base_dir), "opened_ts", "week", "week_start")
    return metrics.query_metrics(mart, ["pct_incidents_during_change_window"], ["week_start"])


def incident_metrics_by_device_class(spark: SparkSession, base_dir: str) -> DataFrame:
    mart, dim = _corr_and_dim(spark, base_dir)
    names = [
        "incident_count",
        "resolved_incident_count",
        "total_minutes_to_resolve",
        "mean_time_to_resolve",
        "pct_incidents_during_change_window",
    ]
    return metrics.query_metrics(mart, names, ["device_class"], dimension=dim)


def peak_utilization_hourly_gap_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = interface_performance(spark, base_dir)
    spine = time_spine(spark, _poll_anchor(spark, base_dir))
    return metrics.gap_filled_hourly(mart, spine)


def mean_time_to_resolve_prod_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    mart, dim = _corr_and_dim(spark, base_dir)
    return metrics.query_metrics(
        mart, ["incident_count", "mean_time_to_resolve"], ["owning_team"], F.col("environment") == F.lit("prod"), dim, ("environment",)
    )


def build_metric_cube(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """All incident metrics for every combination of their usual slices, stored for later requests.

    The table is ``metric_cube`` in ``store``, or in a new folder;
    :func:`netlens.plans.cube.query_cube` answers requests from it.
    """
    mart, dim = _corr_and_dim(spark, base_dir)
    path = os.path.join(store or new_run_dir(spark, "build_metric_cube"), "metric_cube")
    cube.write_cube(cube.build_cube(mart, dim), path)
    return cube.read_cube(spark, path)


# ---------------------------------------------------------------- reviews ---


def _resolved_once(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Incidents and changes with their devices, each matched once and stored."""
    s = Staged(spark, base_dir)
    incidents = resolver.resolve_incidents(s.incident, s.device).where(F.col("device_id").isNotNull())
    changes = resolver.resolve_changes(s.change, s.device, reviews.CHANGE_ATTRIBUTES)
    return store_temporary(incidents, "matched-incidents"), store_temporary(changes, "matched-changes")


def change_followed_by_incident(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes with the incidents on their device during them and up to four hours later."""
    incidents, changes = _resolved_once(spark, base_dir)
    return reviews.change_followed_by_incident(changes, incidents)


def incident_automation_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope incidents with their linked automation issues."""
    s = Staged(spark, base_dir)
    return reviews.automation_backlog(correlation.in_scope_incidents(s.incident, s.device), s.incident, s.issue)


def find_unplanned_reboots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device reboots, whether a change covers them, and the incidents within an hour."""
    incidents, changes = _resolved_once(spark, base_dir)
    found = store_temporary(reviews.reboots(Staged(spark, base_dir).raw.device_health_5m), "reboots")
    return reviews.unplanned_reboots(found, changes, incidents)


def measure_precursor_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much busier a device's interfaces ran before each incident than normally."""
    s = Staged(spark, base_dir)
    incidents = _scoped_once(s)
    telemetry = correlation.precursor_telemetry(incidents, s.interface, s.polls)
    return reviews.precursor_lift(incidents, telemetry, s.interface, s.polls)


def service_review_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident and interface metrics of production devices per region, month, quarter and year."""
    mart, dim = _corr_and_dim(spark, base_dir)
    return reviews.service_review(mart, interface_performance(spark, base_dir), dim)


def correlate_alarm_storms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of alarms across devices of a site, with the incidents they led to."""
    s = Staged(spark, base_dir)
    matched = resolver.resolve_incidents(s.incident, s.device).where(F.col("device_id").isNotNull())
    return reviews.alarm_storms(s.raw.syslog_event, s.raw.device, store_temporary(matched.select("device_id", "opened_ts"), "matched-incidents"))


def forecast_interface_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend of each monitored interface's busy time and the days until it reaches 80%."""
    s = Staged(spark, base_dir)
    return capacity.forecast(s.polls, s.interface)


def predict_device_incidents(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Learn which devices will have a severe incident in the next hour, and score later hours.

    The model is saved as ``model`` in ``store``, or in a new folder, and read
    back for scoring, as a job for new hours would.
    """
    s = Staged(spark, base_dir)
    incidents = _scoped_once(s)
    examples = store_temporary(incident_risk.device_hours(incidents, s.interface, s.polls, s.syslog, s.health), "device-hours")
    span = incident_risk.trained_until(examples, incidents)
    if span is None:
        return examples.select("device_id", "metric_hour", "had_incident", F.lit(0.0).alias("incident_score")).where(F.lit(False))
    path = os.path.join(store or new_run_dir(spark, "predict_device_incidents"), "model")
    incident_risk.train(examples, span[0]).write().overwrite().save(path)
    since, until = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in span)
    later = examples.where((F.col("metric_hour") >= since) & (F.col("metric_hour") < until))
    return incident_risk.score(PipelineModel.load(path), later)


def explain_missing_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why in-scope incidents have no telemetry in the hour before they opened, with the polls around the gap."""
    s = Staged(spark, base_dir)
    incidents = _scoped_once(s)
    return telemetry_gaps.explain_missing(incidents, correlation.precursor_telemetry(incidents, s.interface, s.polls), s.interface, s.polls)


def measure_device_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and month, how long severe incidents impaired it, and how much of that lay in change windows."""
    s = Staged(spark, base_dir)
    changes = resolver.resolve_changes(s.change, s.device, reviews.CHANGE_ATTRIBUTES)
    first, last = s.raw.incident.agg(F.min("opened_ts"), F.max("opened_ts")).first()
    return availability.device_availability(s.device, correlation.in_scope_incidents(s.incident, s.device), changes, first, last)


def mine_log_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patterns of log messages, and how much more often than usual they come before severe incidents."""
    s = Staged(spark, base_dir)
    return log_patterns.mine_patterns(s.raw.syslog_event, _scoped_once(s))


def build_incident_timelines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each resolved severe incident, what happened on its device from an hour before it opened until it was resolved."""
    s = Staged(spark, base_dir)
    matched = resolver.resolve(s.incident, s.device, keep=("opened_ts", "resolved_ts", "incident_severity")).where("is_resolved")
    incidents = store_temporary(matched, "matched-incidents")
    changes = resolver.resolve_changes(s.change, s.device, reviews.CHANGE_ATTRIBUTES)
    happened = timelines.happenings(s.syslog, s.polls, s.interface, changes, incidents, reviews.reboots(s.raw.device_health_5m))
    return timelines.incident_timelines(incidents.where(F.col("incident_severity").isin(list(DEFAULTS.severities))), happened)


def suggest_incident_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices that unmatched incidents may mean, for a person to confirm: typing errors and former names are allowed for."""
    s = Staged(spark, base_dir)
    unmatched = resolver.resolve(s.incident, s.device, keep=("cmdb_ci_raw", "short_description")).where("not is_resolved")
    names = suggestions.device_names(s.raw.device, s.raw.device_export)
    return suggestions.suggest_devices(store_temporary(unmatched, "unmatched-incidents"), names, s.raw.device)


# ----------------------------------------------------------------- checks ---

SOURCE_TABLE_OF = {
    "stage_site": "site",
    "stage_device": "device",
    "stage_interface": "interface",
    "stage_interface_metric": "interface_metric_5m",
    "stage_device_health": "device_health_5m",
    "stage_syslog_event": "syslog_event",
    "stage_incident": "incident",
    "stage_change_request": "change_request",
    "stage_jira_issue": "jira_issue",
}


def _raw_relations(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    s = Staged(spark, base_dir)
    return {name: getattr(s.raw, name) for name in SOURCE_TABLES}


def not_null_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of every not-null-tested source column (staging shares them)."""
    tested = [
        ("site", "site_code"),
        ("device", "device_id"),
        ("device", "hostname"),
        ("interface", "interface_id"),
        ("interface", "device_id"),
        ("interface", "is_monitored"),
        ("interface_metric_5m", "interface_id"),
        ("interface_metric_5m", "metric_ts"),
        ("device_health_5m", "device_id"),
        ("syslog_event", "event_id"),
        ("incident", "incident_number"),
        ("incident", "opened_ts"),
        ("change_request", "change_number"),
        ("jira_issue", "issue_key"),
    ]
    res = run_checks(_raw_relations(spark, base_dir), [Check("not_null", t, (c,)) for t, c in tested])
    return res.select(F.col("relation").alias("table_name"), "column_name", "failures")


def unique_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated non-NULL values of every uniqueness-tested source column."""
    tested = [
        ("site", "site_code"),
        ("device", "device_id"),
        ("interface", "interface_id"),
        ("syslog_event", "event_id"),
        ("incident", "incident_number"),
        ("change_request", "change_number"),
        ("jira_issue", "issue_key"),
    ]
    res = run_checks(_raw_relations(spark, base_dir), [Check("unique", t, (c,)) for t, c in tested])
    return res.select(F.col("relation").alias("table_name"), "column_name", "failures")


def accepted_values_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    rel = _raw_relations(spark, base_dir)
    rel["resolve_incident_cis"] = _resolved(spark, base_dir)
    tests = [
        Check("accepted_values", "interface_metric_5m", ("poll_status",), values=checks.POLL_STATUSES),
        Check("accepted_values", "incident", ("severity",), values=checks.INCIDENT_SEVERITIES),
        Check("accepted_values", "change_request", ("outcome",), values=checks.CHANGE_OUTCOMES),
        Check("accepted_values", "resolve_incident_cis", ("match_method",), values=checks.RESOLVER_METHODS),
    ]
    return run_checks(rel, tests).select(F.col("relation").alias("table_name"), "column_name", "failures")


def accepted_range_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    rel = _raw_relations(spark, base_dir)
    s = Staged(spark, base_dir)
    hourly = rollup.interface_hourly(s.polls)
    dim = rollup.device_dimension(s.device, s.site, s.interface)
    rel["build_interface_hourly"] = hourly
    rel["build_interface_performance"] = rollup.interface_performance(hourly, s.interface, dim)
    rel["build_device_dimension"] = dim
    tests = [
        Check("accepted_range", "interface_metric_5m", ("utilization_pct_out",), min_value=0, max_value=100),
        Check("accepted_range", "syslog_event", ("severity",), min_value=0, max_value=7),
        Check("accepted_range", "build_interface_hourly", ("peak_utilization_pct_out",), min_value=0, max_value=100),
        Check("accepted_range", "build_interface_performance", ("peak_utilization_pct_out",), min_value=0, max_value=100),
        Check("accepted_range", "build_device_dimension", ("monitored_interface_count",), min_value=0),
    ]
    return run_checks(rel, tests).select(F.col("relation").alias("table_name"), "column_name", "failures")


def relationship_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    rel = _raw_relations(spark, base_dir)
    rel["resolve_incident_cis"] = _resolved(spark, base_dir)
    tests = [
        Check("relationships", "device", ("site_code",), parent="site", parent_column="site_code"),
        Check("relationships", "interface", ("device_id",), parent="device", parent_column="device_id"),
        Check("relationships", "resolve_incident_cis", ("device_id",), parent="device", parent_column="device_id"),
    ]
    parent_of = {t.relation: t.parent for t in tests}
    res = run_checks(rel, tests)
    mapping = F.create_map(*[F.lit(x) for kv in parent_of.items() for x in kv])
    return res.select(
        F.col("relation").alias("child_table"),
        F.col("column_name").alias("child_column"),
        mapping[F.col("relation")].alias("parent_table"),
        "failures",
    )


def unique_combination_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Staged(spark, base_dir)
    hourly = rollup.interface_hourly(s.polls)
    dim = rollup.device_dimension(s.device, s.site, s.interface)
    rel = {
        "build_interface_hourly": hourly,
        "build_interface_performance": rollup.interface_performance(hourly, s.interface, dim),
    }
    tests = [Check("unique_combination", r, ("interface_id", "metric_hour")) for r in rel]
    return run_checks(rel, tests).select(F.col("relation").alias("table_name"), "failures")


def check_all_data_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 73 declared tests plus the resolution-rate gate, with failing rows per test.

    The derived models are built once into the run folder and the tests read
    the stored tables, so no test recomputes the resolver or a mart.
    """
    run = new_run_dir(spark, "check_all_data_tests")
    s = Staged(spark, base_dir)
    rel = _raw_relations(spark, base_dir)
    for name in staging.STAGING_MODELS:
        rel[name] = s.model(name)

    def built(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(run, name)
        write_table(df, path)
        return spark.read.parquet(path)

    resolved = built("resolve_incident_cis", resolver.resolve_incidents(s.incident, s.device))
    hourly = built("build_interface_hourly", rollup.interface_hourly(s.polls))
    dim = built("build_device_dimension", rollup.device_dimension(s.device, s.site, s.interface))
    scoped = correlation.in_scope_from_resolved(resolved, s.incident)
    rel.update(
        {
            "resolve_incident_cis": resolved,
            "build_interface_hourly": hourly,
            "build_device_dimension": dim,
            "build_interface_performance": built(
                "build_interface_performance", rollup.interface_performance(hourly, s.interface, dim)
            ),
            "build_incident_correlation": built(
                "build_incident_correlation",
                correlation.incident_correlation(
                    s.incident, s.device, s.interface, s.polls, s.syslog, s.change, DEFAULTS, scoped
                ),
            ),
            "build_time_spine": built("build_time_spine", time_spine(spark, _poll_anchor(spark, base_dir))),
        }
    )
    declared = checks.declared_checks(rel)
    gate = checks.resolution_rate_gate(resolved).agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit("ci_resolution_rate_at_least_80_pct").alias("test_name"),
        F.lit("resolve_incident_cis").alias("relation"),
        F.lit("device_id").alias("column_name"),
        F.lit("resolution_rate").alias("kind"),
        "failures",
    )
    out = declared.unionByName(gate)
    return out.withColumn("status", F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")))


FRESHNESS_NOW = dt.datetime(2026, 3, 16, 12, 0, 0)


def check_source_freshness(spark: SparkSession, base_dir: str, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    """Staleness of the three telemetry sources relative to ``now``."""
    raw = _raw_relations(spark, base_dir)
    return checks.freshness(raw, now)
