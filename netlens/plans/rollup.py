"""Hourly telemetry rollup, device dimension and the enriched performance mart.

* ``interface_hourly``: five-minute polls to one row per (interface, hour).
  A single hash aggregate with map-side partial aggregation; the hot uplink
  interface collapses to one row per hour before the shuffle.
* ``device_dimension``: every device with site attributes and zero-filled
  interface counts (counts are aggregated before the join, so no fan-out).
* ``interface_performance``: the rollup with interface, device and site
  context (inner joins, rows without known interface or device dropped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.timeutil import truncate_hour

HOURLY_COLUMNS = [
    "interface_id",
    "metric_hour",
    "metric_date",
    "poll_count",
    "failed_poll_count",
    "avg_utilization_pct_in",
    "avg_utilization_pct_out",
    "peak_utilization_pct_out",
    "total_errors",
    "total_discards",
    "avg_latency_ms_p50",
    "peak_latency_ms_p95",
    "peak_packet_loss_pct",
]
HOURLY_MEASURES = HOURLY_COLUMNS[3:]

DIMENSION_COLUMNS = [
    "device_id",
    "hostname",
    "fqdn",
    "device_class",
    "vendor",
    "model",
    "environment",
    "owning_team",
    "lifecycle_state",
    "install_date",
    "site_code",
    "site_city",
    "site_region",
    "site_country",
    "site_tier",
    "site_timezone",
    "interface_count",
    "monitored_interface_count",
    "is_monitored_device",
]

PERFORMANCE_COLUMNS = [
    "interface_id",
    "metric_hour",
    "metric_date",
    "device_id",
    "interface_name",
    "speed_mbps",
    "circuit_id",
    "hostname",
    "device_class",
    "vendor",
    "environment",
    "owning_team",
    "site_code",
    "site_region",
    *HOURLY_MEASURES,
]


def hourly_aggregates() -> list[Column]:
    """Aggregates of one (interface, hour) group of staged polls."""
    return [
        F.count(F.lit(1)).alias("poll_count"),
        F.count(F.when(~F.col("is_successful_poll"), F.lit(1))).alias("failed_poll_count"),
        F.avg("utilization_pct_in").alias("avg_utilization_pct_in"),
        F.avg("utilization_pct_out").alias("avg_utilization_pct_out"),
        F.max("utilization_pct_out").alias("peak_utilization_pct_out"),
        F.sum(F.col("in_errors") + F.col("out_errors")).alias("total_errors"),
        F.sum(F.col("in_discards") + F.col("out_discards")).alias("total_discards"),
        F.avg("latency_ms_p50").alias("avg_latency_ms_p50"),
        F.max("latency_ms_p95").alias("peak_latency_ms_p95"),
        F.max("packet_loss_pct").alias("peak_packet_loss_pct"),
    ]


def interface_hourly(staged_polls: DataFrame) -> DataFrame:
    """One row per (interface_id, metric_hour) holding at least one poll; every row counts."""
    return (
        staged_polls.withColumn("metric_hour", truncate_hour("metric_ts"))
        .groupBy("interface_id", "metric_hour", "metric_date")
        .agg(*hourly_aggregates())
        .select(*HOURLY_COLUMNS)
    )


def interface_counts(staged_interfaces: DataFrame) -> DataFrame:
    """Per device id seen in the interface table: total and monitored interfaces."""
    return staged_interfaces.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("interface_count"),
        F.count(F.when(F.col("is_monitored"), F.lit(1))).alias("monitored_interface_count"),
    )


def device_dimension(staged_devices: DataFrame, staged_sites: DataFrame, staged_interfaces: DataFrame) -> DataFrame:
    """Every device row with site attributes (NULL when unknown) and interface counts (0 when none)."""
    sites = staged_sites.select(
        "site_code",
        F.col("city").alias("site_city"),
        F.col("region").alias("site_region"),
        F.col("country").alias("site_country"),
        "site_tier",
        "site_timezone",
    )
    counts = interface_counts(staged_interfaces)
    monitored = F.coalesce(F.col("monitored_interface_count"), F.lit(0).cast("long"))
    return (
        staged_devices.join(sites, "site_code", "left")
        .join(counts, "device_id", "left")
        .select(
            *DIMENSION_COLUMNS[:16],
            F.coalesce(F.col("interface_count"), F.lit(0).cast("long")).alias("interface_count"),
            monitored.alias("monitored_interface_count"),
            (monitored > 0).alias("is_monitored_device"),
        )
    )


def interface_performance(hourly: DataFrame, staged_interfaces: DataFrame, dimension: DataFrame) -> DataFrame:
    """Rollup rows enriched with interface and device context; unknown interfaces or devices drop out."""
    interfaces = staged_interfaces.select("interface_id", "device_id", "interface_name", "speed_mbps", "circuit_id")
    devices = dimension.select(
        "device_id", "hostname", "device_class", "vendor", "environment", "owning_team", "site_code", "site_region"
    )
    return hourly.join(interfaces, "interface_id").join(devices, "device_id").select(*PERFORMANCE_COLUMNS)
