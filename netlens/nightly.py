"""Nightly run: every stored table brought up to date with one inventory export.

The tables live in one folder and outlast the call: the next call applies only
exports that are newer than the last one in the log. A run that was cut off has
no log entry; it is repeated, and every step gives the same rows again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.config import DEFAULTS, Params
from netlens.plans import checks, correlation, incremental, resolver, rollup, staging
from netlens.plans.context import Staged
from netlens.sources.lake import new_run_dir, store_temporary, stored_rows, table_exists, upserted_rows

LOG_SCHEMA = "run_ts timestamp_ntz, table_name string, rows_inserted long, rows_replaced long, rows_stored long"


def _before(column: str, ts: dt.datetime):
    return F.col(column) < F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def _counted(spark: SparkSession, target: str, work_dir: str, refresh: Callable[[str, str], dict] | None) -> tuple[int, int, int]:
    """Run one refresh; rows inserted, replaced and stored afterwards."""
    before = stored_rows(spark, target)
    if refresh is None:
        return 0, 0, before
    done = refresh(target, work_dir)
    after = stored_rows(spark, target)
    if done["mode"] == "full":
        return after, 0, after
    return after - before, upserted_rows(spark, work_dir) - (after - before), after


def run_export(
    spark: SparkSession, sources: Staged, run_ts: dt.datetime, store: str, params: Params = DEFAULTS, full_refresh: bool = False
) -> list[tuple]:
    """Refresh the four tables in ``store`` with the export of ``run_ts``; a log row for each.

    Polls and incidents count if they are older than the export. If too few
    incidents match a device, the incident correlation stays as it is.
    """
    export = sources.raw.device_export.where(F.col("export_ts") == F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz"))
    devices = staging.stage_device(export.drop("export_ts").dropDuplicates(["device_id"]))
    polls = sources.polls.where(_before("metric_ts", run_ts))
    incidents = sources.incident.where(_before("opened_ts", run_ts))
    dimension = rollup.device_dimension(devices, sources.site, sources.interface)
    resolved = store_temporary(resolver.resolve_incidents(incidents, devices), "nightly-resolved")
    matched_enough = resolved_enough(resolved, params)

    def correlate(target: str, work_dir: str) -> dict:
        scoped = store_temporary(correlation.in_scope_from_resolved(resolved, incidents, params.severities), "scoped-incidents")
        return incremental.refresh_incident_correlation(
            spark, scoped, devices, sources.interface, polls, sources.syslog, sources.change, target, work_dir, params, full_refresh
        )

    refreshes: dict[str, Callable[[str, str], dict] | None] = {
        "interface_hourly": lambda target, work: incremental.refresh_interface_hourly(
            spark, polls, target, work, params.reprocess_hours, full_refresh
        ),
        "interface_performance": lambda target, work: incremental.refresh_interface_performance(
            spark, polls, sources.interface, dimension, target, work, params.reprocess_hours, full_refresh
        ),
        "incident_correlation": correlate if matched_enough else None,
        "device_history": lambda target, work: incremental.refresh_device_history(spark, export, run_ts, target, work, full_refresh),
    }
    work = new_run_dir(spark, "nightly-work")
    return [
        (run_ts, name, *_counted(spark, os.path.join(store, name), os.path.join(work, name), refresh))
        for name, refresh in refreshes.items()
    ]


def resolved_enough(resolved: DataFrame, params: Params = DEFAULTS) -> bool:
    """Whether the share of matched incidents reaches the minimum."""
    return checks.resolution_rate_gate(resolved, params.min_resolution_rate).isEmpty()


def nightly_refresh(spark: SparkSession, base_dir: str, store: str | None = None, full_refresh: bool = False) -> DataFrame:
    """Apply all inventory exports that ``store`` hasn't seen, oldest first, and return its log.

    Without ``store`` the tables start absent in a new folder. ``full_refresh``
    builds the tables and the log anew from the first export on. The log has a
    row for each run and table: rows inserted, replaced and stored afterwards;
    for ``device_history`` these are versions opened, closed and stored.
    """
    store = store or new_run_dir(spark, "nightly_refresh")
    log = os.path.join(store, "log")
    sources = Staged(spark, base_dir)
    exports = sources.raw.device_export.select("export_ts").where("export_ts is not null").distinct()
    if not full_refresh and table_exists(spark, log):
        done = spark.read.parquet(log).agg(F.max("run_ts")).first()[0]
        exports = exports.where(~_before("export_ts", done) & (F.col("export_ts") != F.lit(done.isoformat(sep=" ")).cast("timestamp_ntz")))
    for i, run_ts in enumerate(sorted(row[0] for row in exports.collect())):
        anew = full_refresh and i == 0
        rows = run_export(spark, sources, run_ts, store, full_refresh=anew)
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite" if anew else "append").parquet(log)
    return spark.read.schema(LOG_SCHEMA).parquet(log) if table_exists(spark, log) else spark.createDataFrame([], LOG_SCHEMA)
