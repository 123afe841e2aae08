"""Patterns of device log messages, and which of them come up before severe incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.config import DEFAULTS
from netlens.functions.timeutil import MICROS_PER_HOUR, epoch_micros, floor_to, from_epoch_micros, shift_hours

#: A word with a digit in it. It begins after white space, so long words are read once.
VARIABLE_WORD = r"(?<![^ \t\r\n])[^ \t\r\n0-9]*+[0-9][^ \t\r\n]*+"


def log_pattern(message: Column | str) -> Column:
    """The message with a ``<*>`` for each run of words that hold a digit, and single spaces."""
    spaced = F.trim(F.regexp_replace(F.regexp_replace(message, VARIABLE_WORD, "<*>"), r"[ \t\r\n]++", " "))
    return F.regexp_replace(spaced, r"(?<![^ ])<\*>(?: <\*>(?![^ ]))++", "<*>")


def _before_incidents(incidents: DataFrame, lookback_hours: int) -> DataFrame:
    """By device and clock hour, the times just before an incident: all before ``until_ts`` and all from ``since_ts`` on.

    A lookback lasts at least an hour, so in each clock hour that it touches it
    covers the beginning or the end. However many there are, two times tell.
    """
    windows = incidents.select("device_id", "opened_ts", shift_hours("opened_ts", -lookback_hours).alias("from_ts"))
    hour = lambda us: floor_to(us, MICROS_PER_HOUR)
    hours = F.sequence(hour(epoch_micros("from_ts")), hour(epoch_micros("opened_ts") - 1), F.lit(MICROS_PER_HOUR).cast("long"))
    pieces = windows.select("device_id", F.explode(hours).alias("us"), "from_ts", "opened_ts").withColumn("hour", from_epoch_micros("us"))
    begun = F.col("from_ts") <= F.col("hour")
    return pieces.groupBy("device_id", "hour").agg(F.max(F.when(begun, F.col("opened_ts"))).alias("until_ts"), F.min(F.when(~begun, F.col("from_ts"))).alias("since_ts"))


def mine_patterns(events: DataFrame, incidents: DataFrame, lookback_hours: int = DEFAULTS.lookback_hours) -> DataFrame:
    """Each pattern's events, devices, worst severity, and how often it comes before an incident.

    ``precursor_lift`` compares the share of such events with that of all
    events; it is NULL if no event comes before an incident.
    """
    told = events.where("raw_message is not null").select("device_id", "event_ts", "severity", log_pattern("raw_message").alias("log_pattern"))
    told = told.withColumn("hour", from_epoch_micros(floor_to(epoch_micros("event_ts"), MICROS_PER_HOUR)))
    precedes = (F.col("event_ts") < F.col("until_ts")) | (F.col("event_ts") >= F.col("since_ts"))
    found = told.join(_before_incidents(incidents, lookback_hours), ["device_id", "hour"], "left")
    by_device = found.groupBy("log_pattern", "device_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("severity").alias("worst"), F.count_if(precedes).alias("precursors")
    )
    patterns = by_device.groupBy("log_pattern").agg(
        F.sum("events").alias("event_count"), F.count("device_id").alias("device_count"), F.min("worst").cast("int").alias("worst_severity"), F.sum("precursors").alias("precursor_count"),
    )
    total = patterns.agg(F.sum("event_count").alias("events"), F.sum("precursor_count").alias("precursors")).first()
    usual = (total["precursors"] or 0) / (total["events"] or 1)
    return patterns.withColumn("precursor_lift", F.try_divide(F.col("precursor_count") / F.col("event_count"), F.lit(float(usual))))
