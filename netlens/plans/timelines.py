"""Timelines of incidents: everything that happened on a device around each incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, ceil_to, epoch_micros, floor_to, shift_hours
from netlens.operators.window_agg import decompose

#: Spans are cut into whole days and hours, so a span of months has few pieces.
SPAN_WIDTHS = (MICROS_PER_DAY, MICROS_PER_HOUR)
HAPPENING_COLUMNS = ["event_ts", "event_kind", "event_ref", "event_detail"]


def _named(rows: DataFrame, kind: str, ts: str, ref: str, detail: Column | str) -> DataFrame:
    """``rows`` as happenings of one kind."""
    return rows.select(
        "device_id", F.col(ts).alias("event_ts"), F.lit(kind).alias("event_kind"), F.col(ref).cast("string").alias("event_ref"),
        (F.col(detail) if isinstance(detail, str) else detail).cast("string").alias("event_detail"),
    )


def happenings(events: DataFrame, polls: DataFrame, interfaces: DataFrame, changes: DataFrame, incidents: DataFrame, reboots: DataFrame) -> DataFrame:
    """Log events, failed polls, changes, incidents and reboots as rows of device_id and HAPPENING_COLUMNS.

    ``changes`` and ``incidents`` are resolved to devices. Only polls of
    monitored interfaces count; one without a status hasn't failed.
    """
    monitored = interfaces.where("is_monitored").select("interface_id", "device_id")
    failed = polls.where("poll_status != 'ok'").select("interface_id", "metric_ts", "poll_status").join(monitored, "interface_id")
    return (
        _named(events, "log", "event_ts", "event_id", "mnemonic")
        .unionByName(_named(failed, "failed_poll", "metric_ts", "interface_id", "poll_status"))
        .unionByName(_named(changes, "change_start", "effective_start_ts", "change_number", "change_type"))
        .unionByName(_named(changes, "change_end", "effective_end_ts", "change_number", "change_type"))
        .unionByName(_named(incidents, "incident", "opened_ts", "incident_number", "incident_severity"))
        .unionByName(_named(reboots, "reboot", "booted_ts", "device_id", F.lit(None)))
    )


def incident_timelines(incidents: DataFrame, happened: DataFrame, hours_before: int = 1) -> DataFrame:
    """What happened on each resolved incident's device, from hours before it opened until it was resolved.

    Both ends count. An incident isn't part of its own timeline, and equal
    happenings appear once. An incident resolved before it opened ends when it
    opened. Incidents and happenings meet by device and by the day or hour that
    a span covers, so a busy device is spread over its days and hours.
    """
    spans = incidents.where("opened_ts is not null and resolved_ts is not null").select(
        "incident_number", "device_id", "opened_ts", shift_hours("opened_ts", -hours_before).alias("from_ts"), F.greatest("opened_ts", "resolved_ts").alias("until_ts"),
    )
    # All spans lie between two times, which the scans can filter by.
    ends = spans.agg(F.min("from_ts").cast("string").alias("low"), F.max("until_ts").cast("string").alias("high")).first()
    low, high = (F.lit(ends[c]).cast("timestamp_ntz") for c in ("low", "high"))
    near = happened.where((F.col("event_ts") >= low) & (F.col("event_ts") <= high))

    first_hour = floor_to(epoch_micros("from_ts"), MICROS_PER_HOUR)
    past_hour = ceil_to(epoch_micros("until_ts") + F.lit(1), MICROS_PER_HOUR)
    pieces = spans.select("*", F.inline(decompose(first_hour, past_hour, SPAN_WIDTHS)))
    levels = F.array(*(F.struct(F.lit(i).alias("level"), floor_to(epoch_micros("event_ts"), w).alias("bucket")) for i, w in enumerate(SPAN_WIDTHS)))
    pairs = near.select("*", F.inline(levels)).join(pieces, ["device_id", "level", "bucket"])
    itself = (F.col("event_kind") == "incident") & (F.col("event_ref") == F.col("incident_number"))
    inside = (F.col("event_ts") >= F.col("from_ts")) & (F.col("event_ts") <= F.col("until_ts"))
    return pairs.where(inside & ~itself).select("incident_number", "device_id", "opened_ts", *HAPPENING_COLUMNS).distinct()
