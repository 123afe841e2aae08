"""Incremental maintenance of the stored marts.

Each refresh reads a high-water mark from its own stored table (one small
aggregate returned to the driver), takes only source rows past the cutoff,
and merges the recomputed rows on the table's key, rewriting only the date partitions
it touches. A missing or empty target is a first run; ``full_refresh``
rebuilds from scratch.

* hourly rollup: cutoff = stored max(metric_hour) - reprocess_hours, hour
  aligned and inclusive, global across interfaces;
* performance mart: the same rule against its own max(metric_hour);
* incident correlation: only incidents opened strictly after the stored
  max(opened_ts); only a revision looks at stored incidents again;
* device history: an inventory export adds the versions that it opens.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netlens.config import DEFAULTS, Params
from netlens.plans import correlation, inventory, rollup
from netlens.sources.lake import table_exists, upsert_changes, upsert_table, write_table

#: Stored versions of devices. ``opened_by`` is the export's time as text, which sorts like the time.
OPENED_SCHEMA = """
    device_id string, hostname string, device_class string, vendor string, site_code string, environment string, owning_team string,
    lifecycle_state string, last_modified_ts timestamp_ntz, valid_from timestamp_ntz, opened_by string
"""


def _ntz(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def stored_max(spark: SparkSession, path: str, column: str, partition_by: str):
    """High-water mark of a stored table, or None when absent or empty.

    ``partition_by`` is the date of ``column``: its newest value comes from the
    folder names, and only that partition is read.
    """
    if not table_exists(spark, path):
        return None
    table = spark.read.parquet(path)
    newest = table.select(partition_by).distinct().agg(F.max(partition_by)).first()[0]
    return table.where(F.col(partition_by) == F.lit(newest)).agg(F.max(column)).first()[0]


def polls_since(staged_polls: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Polls at or after ``cutoff``. If they are stored by date, older dates aren't read."""
    return staged_polls.where((F.col("metric_date") >= F.lit(cutoff.date())) & (F.col("metric_ts") >= _ntz(cutoff)))


def refresh_interface_hourly(
    spark: SparkSession,
    staged_polls: DataFrame,
    target: str,
    work_dir: str,
    reprocess_hours: int = DEFAULTS.reprocess_hours,
    full_refresh: bool = False,
) -> dict:
    """Create or incrementally refresh the hourly rollup stored at ``target``."""
    high = None if full_refresh else stored_max(spark, target, "metric_hour", "metric_date")
    if high is None:
        write_table(rollup.interface_hourly(staged_polls), target, "metric_date", ["metric_hour", "interface_id"])
        return {"mode": "full", "cutoff": None}
    cutoff = high - dt.timedelta(hours=reprocess_hours)
    recent = rollup.interface_hourly(polls_since(staged_polls, cutoff))
    touched = upsert_table(
        spark, target, recent, ["interface_id", "metric_hour"], "metric_date", work_dir, ["metric_hour", "interface_id"],
        key_determines_partition=True,
    )
    return {"mode": "incremental", "cutoff": cutoff, "partitions": touched}


def refresh_interface_performance(
    spark: SparkSession,
    staged_polls: DataFrame,
    staged_interfaces: DataFrame,
    dimension: DataFrame,
    target: str,
    work_dir: str,
    reprocess_hours: int = DEFAULTS.reprocess_hours,
    full_refresh: bool = False,
) -> dict:
    """Create or refresh the performance mart against its own newest stored hour.

    Hours at or after the cutoff are re-enriched with the inventory as it is
    now; older stored rows keep the attributes they were written with.
    """
    high = None if full_refresh else stored_max(spark, target, "metric_hour", "metric_date")
    if high is None:
        mart = rollup.interface_performance(rollup.interface_hourly(staged_polls), staged_interfaces, dimension)
        write_table(mart, target, "metric_date", ["metric_hour", "interface_id"])
        return {"mode": "full", "cutoff": None}
    cutoff = high - dt.timedelta(hours=reprocess_hours)
    # metric_hour >= cutoff is the same as metric_ts >= cutoff (hour aligned),
    # which prunes the poll scan instead of the rolled-up rows.
    hourly = rollup.interface_hourly(polls_since(staged_polls, cutoff))
    recent = rollup.interface_performance(hourly, staged_interfaces, dimension)
    touched = upsert_table(
        spark, target, recent, ["interface_id", "metric_hour"], "metric_date", work_dir, ["metric_hour", "interface_id"],
        key_determines_partition=True,
    )
    return {"mode": "incremental", "cutoff": cutoff, "partitions": touched}


def refresh_incident_correlation(
    spark: SparkSession,
    incidents: DataFrame,
    staged_devices: DataFrame,
    staged_interfaces: DataFrame,
    staged_polls: DataFrame,
    staged_syslog: DataFrame,
    staged_changes: DataFrame,
    target: str,
    work_dir: str,
    params: Params = DEFAULTS,
    full_refresh: bool = False,
) -> dict:
    """Create or extend the correlation mart with incidents newer than its newest one.

    ``incidents`` are those in scope, matched to their devices. They are read
    several times, so pass a stored table.
    """
    high = None if full_refresh else stored_max(spark, target, "opened_ts", "opened_date")
    if high is not None:
        incidents = incidents.where(F.col("opened_ts") > _ntz(high))
        staged_polls = polls_since(staged_polls, high - dt.timedelta(hours=params.lookback_hours))
    mart = correlation.incident_correlation(
        incidents, staged_devices, staged_interfaces, staged_polls, staged_syslog, staged_changes, params, incidents
    )
    if high is None:
        write_table(mart, target, "opened_date", ["opened_ts"])
        return {"mode": "full", "cutoff": None}
    touched = upsert_table(spark, target, mart, ["incident_number"], "opened_date", work_dir, ["opened_ts"])
    return {"mode": "incremental", "cutoff": high, "partitions": touched}


def revise_incident_correlation(spark: SparkSession, mart: DataFrame, target: str) -> DataFrame:
    """Bring the stored correlation mart to ``mart``, writing only new and different rows.

    A refresh never looks at stored incidents again; this does, so they follow
    later resolutions and late telemetry. ``mart`` may hold just the incidents
    in question. Returns a row for each of them: incident_number, ``revision``
    (inserted, updated or unchanged) and ``changed_columns``.
    """
    compared, _ = upsert_changes(spark, target, mart, ["incident_number"], "opened_date", ["opened_ts"])
    changed = F.col("changed_columns")
    revision = F.when(changed.isNull(), "inserted").when(F.size(changed) > 0, "updated").otherwise("unchanged")
    return compared.select("incident_number", revision.alias("revision"), F.coalesce(changed, F.array().cast("array<string>")).alias("changed_columns"))


def _store_opened(versions: DataFrame, target: str, mode: str = "dynamic") -> None:
    """Store opened versions in a folder for each export; one that is there already is replaced."""
    rows = versions.drop("valid_to").withColumn("opened_by", F.col("valid_from").cast("string"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("opened_by").parquet(target)


def device_history(spark: SparkSession, target: str) -> DataFrame:
    """The stored version history."""
    return inventory.stored_versions(spark.read.schema(OPENED_SCHEMA).parquet(target))


def load_device_history(exports: DataFrame, target: str) -> None:
    """Store the history of many exports at once, in place of any other; equal to applying them one by one."""
    _store_opened(inventory.snapshot_history(exports.where("export_ts is not null")), target, "static")


def refresh_device_history(
    spark: SparkSession, current: DataFrame, run_ts: dt.datetime, target: str, work_dir: str, full_refresh: bool = False
) -> dict:
    """Apply one inventory export to the stored version history.

    A version ends where the next one of its device begins, so only versions
    that the export opens are written, in a folder of their own. Nothing that
    is stored is written again. An export older than the newest version has
    been applied already. ``work_dir`` keeps the versions opened and closed.
    """
    known = not full_refresh and table_exists(spark, target)
    history = None
    if known:
        stored = spark.read.schema(OPENED_SCHEMA).parquet(target)
        # An export that was cut off may have left versions, so its own folder doesn't count.
        history = inventory.stored_versions(stored.where(F.col("opened_by") < _ntz(run_ts).cast("string")))
        if not stored.where(F.col("opened_by") > _ntz(run_ts).cast("string")).isEmpty():
            history, current = history.limit(0), current.limit(0)
    updates = os.path.join(work_dir, "updates")
    inventory.snapshot_changes(history, current, run_ts).write.mode("overwrite").parquet(updates)
    _store_opened(spark.read.parquet(updates).where("valid_to is null"), target, "dynamic" if known else "static")
    return {"mode": "incremental", "cutoff": run_ts} if known else {"mode": "full", "cutoff": None}


def read_stored(spark: SparkSession, target: str, columns: list[str], schema: StructType | str | None = None) -> DataFrame:
    """A stored mart with its columns in declared order (partition column included).

    With a ``schema`` a mart without any rows, and so without files, can be read too.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(target).select(*columns)
