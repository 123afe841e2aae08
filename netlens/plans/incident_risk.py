"""Which devices will have a severe incident in the next hour: features, model and scores.

An example is a device and a clock hour in which one of its monitored interfaces
was polled. Its features describe the device's telemetry, logs, health and
incidents up to the end of that hour, among them how far they are from what is
usual for the device. The answer to learn is whether an incident opens in the
hour that follows. The model is a logistic regression, so a stored model is
small, quick to apply, and its weights can be read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.text import CRITICAL_SYSLOG_SEVERITY
from netlens.functions.timeutil import MICROS_PER_DAY, epoch_micros, shift_hours, truncate_hour
from netlens.plans.correlation import FAN_ALERT_STATES
from netlens.plans.rollup import interface_hourly

#: Share of the time span that is learnt from; later hours show how good the model is.
TRAINED_SHARE = 0.75

FEATURES = [
    "utilization", "peak_utilization", "over_usual_utilization", "rise_of_utilization", "errors", "failed_share", "latency", "loss",
    "events", "critical_events", "over_usual_events", "cpu", "memory", "temperature", "fan_alerts", "past_incidents", "incidents_last_day",
]


def _by_hour(df: DataFrame, ts: str, *measures) -> DataFrame:
    return df.where(F.col(ts).isNotNull() & F.col("device_id").isNotNull()).groupBy("device_id", truncate_hour(ts).alias("metric_hour")).agg(*measures)


def _telemetry(staged_interfaces: DataFrame, staged_polls: DataFrame) -> DataFrame:
    """Telemetry of a device's monitored interfaces per hour, from polls that are rolled up first."""
    monitored = staged_interfaces.where("is_monitored").select("interface_id", "device_id")
    return interface_hourly(staged_polls).join(monitored, "interface_id").groupBy("device_id", "metric_hour").agg(
        F.avg("avg_utilization_pct_out").alias("utilization"),
        F.max("peak_utilization_pct_out").alias("peak_utilization"),
        F.log1p(F.sum("total_errors")).alias("errors"),
        (F.sum("failed_poll_count") / F.sum("poll_count")).alias("failed_share"),
        F.max("peak_latency_ms_p95").alias("latency"),
        F.max("peak_packet_loss_pct").alias("loss"),
    )


def device_hours(incidents: DataFrame, staged_interfaces: DataFrame, staged_polls: DataFrame, staged_syslog: DataFrame, staged_health: DataFrame) -> DataFrame:
    """device_id, metric_hour, had_incident and the FEATURES of every example.

    ``incidents`` are the severe ones with their devices. Readings that are
    missing count as what is usual for the device, or as 0.
    """
    logs = _by_hour(
        staged_syslog, "event_ts", F.log1p(F.count(F.lit(1))).alias("events"),
        F.log1p(F.count_if(F.col("syslog_severity") <= CRITICAL_SYSLOG_SEVERITY)).alias("critical_events"),
    )
    health = _by_hour(
        staged_health, "metric_ts", F.max("cpu_pct").alias("cpu"), F.max("memory_pct").alias("memory"), F.max("temperature_c").alias("temperature"),
        F.log1p(F.count_if(F.col("fan_state").isin(*FAN_ALERT_STATES))).alias("fan_alerts"),
    )
    opened = _by_hour(incidents, "opened_ts", F.count(F.lit(1)).alias("opened"))
    follows = opened.select("device_id", shift_hours("metric_hour", -1).alias("metric_hour"), F.lit(True).alias("had_incident"))
    polled = _telemetry(staged_interfaces, staged_polls).withColumn("polled", F.lit(True))
    key = ["device_id", "metric_hour"]
    # Hours without polls aren't examples, but their incidents count for later ones.
    hours = polled.join(opened, key, "full").join(logs, key, "left").join(health, key, "left").join(follows, key, "left")

    by_time = Window.partitionBy("device_id").orderBy("metric_hour")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    last_day = Window.partitionBy("device_id").orderBy(epoch_micros("metric_hour")).rangeBetween(1 - MICROS_PER_DAY, 0)
    counted = ("events", "critical_events", "fan_alerts", "opened")
    hours = hours.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in counted})
    usual = {c: F.coalesce(F.col(c), F.avg(c).over(before), F.lit(0.0)) for c in ("utilization", "peak_utilization", "errors", "failed_share", "latency", "loss", "cpu", "memory", "temperature")}
    hours = hours.select(
        *key, "polled", F.coalesce("had_incident", F.lit(False)).alias("had_incident"), *[c.alias(name) for name, c in usual.items()], *counted,
        F.coalesce(F.col("utilization") - F.avg("utilization").over(before), F.lit(0.0)).alias("over_usual_utilization"),
        F.coalesce(F.col("utilization") - F.lag("utilization").over(by_time), F.lit(0.0)).alias("rise_of_utilization"),
        F.coalesce(F.col("events") - F.avg("events").over(before), F.lit(0.0)).alias("over_usual_events"),
        F.log1p(F.avg("opened").over(by_time.rowsBetween(Window.unboundedPreceding, 0)) * 100).alias("past_incidents"),
        F.log1p(F.sum("opened").over(last_day)).alias("incidents_last_day"),
    )
    return hours.where("polled").select(*key, "had_incident", *FEATURES)


def trained_until(examples: DataFrame, incidents: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """Up to when to learn, and the hour of the last incident, before which scores can be judged; None without either."""
    first = examples.agg(F.min("metric_hour")).first()[0]
    last = incidents.agg(F.max(truncate_hour("opened_ts"))).first()[0]
    return None if first is None or last is None else (first + TRAINED_SHARE * (last - first), last)


def train(examples: DataFrame, until: dt.datetime) -> PipelineModel:
    """Learn from the examples whose answer was known at ``until``.

    Without any, or if none or all had an incident, every score is the same.
    """
    known = examples.where(shift_hours("metric_hour", 2) <= F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz"))
    if known.isEmpty():
        known = examples.sparkSession.createDataFrame([(False, *[0.0] * len(FEATURES))], ", ".join(["had_incident boolean", *(f"{f} double" for f in FEATURES)]))
    model = LogisticRegression(labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), model]).fit(known.withColumn("label", F.col("had_incident").cast("double")))


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """device_id, metric_hour, had_incident and incident_score, from 0 to 1, of each example."""
    likely = vector_to_array("probability")[1]
    return model.transform(examples).select("device_id", "metric_hour", "had_incident", likely.alias("incident_score"))
