"""Why incidents have no telemetry: nothing to poll, an incident outside the recorded time, or lost polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.config import DEFAULTS
from netlens.functions.timeutil import shift_hours, truncate_hour


def explain_missing(incidents: DataFrame, telemetry: DataFrame, staged_interfaces: DataFrame, staged_polls: DataFrame, lookback_hours: int = DEFAULTS.lookback_hours) -> DataFrame:
    """The incidents absent from ``telemetry``, with the reason and the polls around the gap.

    ``telemetry`` is that of the same lookback, at least an hour. As it holds no
    poll, every clock hour of the device lies wholly before or after the gap,
    so first and last polls by hour are all that has to be looked at.
    """
    missing = incidents.join(telemetry, "incident_number", "left_anti").select("incident_number", "device_id", "opened_ts")
    missing = missing.withColumn("from_ts", shift_hours("opened_ts", -lookback_hours))
    monitored = staged_interfaces.where("is_monitored").select("interface_id", "device_id").join(missing.select("device_id"), "device_id", "left_semi")
    by_interface = staged_polls.groupBy("interface_id", truncate_hour("metric_ts").alias("hour")).agg(F.min("metric_ts").alias("first"), F.max("metric_ts").alias("last"))
    hours = by_interface.where("hour is not null").join(monitored, "interface_id").groupBy("device_id", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    rows = hours.withColumn("is_gap", F.lit(False)).unionByName(missing.withColumns({"hour": truncate_hour("from_ts"), "is_gap": F.lit(True)}), allowMissingColumns=True)
    device = Window.partitionBy("device_id")
    rows = rows.withColumns({
        "previous_poll_ts": F.last("last", ignorenulls=True).over(device.orderBy("hour", "is_gap").rowsBetween(Window.unboundedPreceding, 0)),
        "next_poll_ts": F.last("first", ignorenulls=True).over(device.orderBy(F.desc("hour"), F.desc("is_gap")).rowsBetween(Window.unboundedPreceding, 0)),
    }).where("is_gap")

    span = staged_polls.agg(F.min("metric_ts").cast("string").alias("lo"), F.max("metric_ts").cast("string").alias("hi")).first()
    low, high = (F.lit(span[c]).cast("timestamp_ntz") for c in ("lo", "hi"))
    equipped = monitored.select("device_id").distinct().withColumn("has_interface", F.lit(True))
    reason = (
        F.when(F.col("has_interface").isNull(), "no_monitored_interface")
        .when(low.isNull() | (F.col("opened_ts") <= low) | (F.col("from_ts") > high), "outside_telemetry")
        .when(F.col("previous_poll_ts").isNull() & F.col("next_poll_ts").isNull(), "never_polled")
        .otherwise("polls_missing")
    )
    return rows.join(equipped, "device_id", "left").select("incident_number", "device_id", "opened_ts", reason.alias("missing_reason"), "previous_poll_ts", "next_poll_ts")
