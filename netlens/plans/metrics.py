"""Semantic metrics over the marts, sliceable by dimension and time grain.

A metric is a named aggregate over one mart. Simple metrics aggregate rows;
ratio metrics divide two simple metrics *after* aggregation (never an average
of row ratios), giving NULL when the denominator is 0. Device attributes are
reached through the ``device`` entity: a left join from the mart to the
device dimension on ``device_id``.

Marts and their metrics:

* device dimension: device_count
* interface performance: peak_utilization, total_errors
* incident correlation: incident_count, resolved_incident_count,
  total_minutes_to_resolve, incidents_during_change_window,
  mean_time_to_resolve, pct_incidents_during_change_window
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.timeutil import MICROS_PER_HOUR, floor_to, epoch_micros, from_epoch_micros, iso_week_start
from netlens.sources.lake import store_temporary

# Simple metrics: name -> builder of its aggregate Column (built on use, so
# importing this module needs no active session).
SIMPLE: dict[str, Callable[[], Column]] = {
    "device_count": lambda: F.count_distinct("device_id"),
    "peak_utilization": lambda: F.max("peak_utilization_pct_out"),
    "total_errors": lambda: F.sum("total_errors"),
    "incident_count": lambda: F.count("incident_number"),
    "resolved_incident_count": lambda: F.count(F.when(~F.col("is_open"), F.col("incident_number"))),
    "total_minutes_to_resolve": lambda: F.sum(F.coalesce(F.col("minutes_to_resolve"), F.lit(0).cast("long"))),
    "incidents_during_change_window": lambda: F.sum(
        F.when(F.col("opened_during_change_window"), 1).otherwise(0)
    ).cast("long"),
}

RATIOS: dict[str, tuple[str, str]] = {
    "mean_time_to_resolve": ("total_minutes_to_resolve", "resolved_incident_count"),
    "pct_incidents_during_change_window": ("incidents_during_change_window", "incident_count"),
}

DEVICE_ATTRIBUTES = ("site_region", "device_class", "vendor", "owning_team", "environment", "site_code")


def needed_simple(metrics: list[str]) -> list[str]:
    need: list[str] = []
    for m in metrics:
        parts = RATIOS.get(m, (m,))
        for p in parts:
            if p not in need:
                need.append(p)
    return need


def with_time_grain(df: DataFrame, time_col: str, grain: str, alias: str) -> DataFrame:
    """Add ``alias`` = ``time_col`` truncated to ``grain`` (hour, day, week, month, quarter or year), zone-less."""
    if grain == "hour":
        col = from_epoch_micros(floor_to(epoch_micros(time_col), MICROS_PER_HOUR))
    elif grain == "day":
        col = F.col(time_col).cast("date")
    elif grain == "week":
        col = iso_week_start(time_col)
    elif grain in ("month", "quarter", "year"):
        col = F.trunc(F.col(time_col).cast("date"), grain)
    else:
        raise ValueError(f"unsupported grain: {grain}")
    return df.withColumn(alias, col)


def with_device_attributes(mart: DataFrame, dimension: DataFrame, attributes: list[str]) -> DataFrame:
    """Left-join device attributes onto the mart through device_id (NULL when absent)."""
    wanted = [a for a in attributes if a not in mart.columns]
    if not wanted:
        return mart
    return mart.join(dimension.select("device_id", *wanted), "device_id", "left")


def query_metrics(
    mart: DataFrame,
    metrics: list[str],
    by: list[str],
    where: Column | None = None,
    dimension: DataFrame | None = None,
    where_attributes: tuple[str, ...] = (),
) -> DataFrame:
    """Group ``mart`` by ``by`` and compute the named metrics.

    Dimensions not on the mart are looked up in ``dimension`` via the device
    entity, and so are ``where_attributes``: device attributes that ``where``
    filters on. NULL grouping values form their own group.
    """
    df = mart
    missing = [c for c in dict.fromkeys([*by, *where_attributes]) if c not in df.columns]
    if missing:
        if dimension is None:
            raise ValueError(f"dimensions {missing} need the device dimension")
        df = with_device_attributes(df, dimension, missing)
    if where is not None:
        df = df.where(where)
    agg = df.groupBy(*by).agg(*[SIMPLE[m]().alias(m) for m in needed_simple(metrics)])
    return with_ratios(agg, metrics, by)


def with_ratios(totals: DataFrame, metrics: list[str], by: list[str]) -> DataFrame:
    """``by`` and the named metrics, from rows that hold the simple ones."""
    out = []
    for m in metrics:
        if m in RATIOS:
            num, den = RATIOS[m]
            out.append(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")).alias(m))
        else:
            out.append(F.col(m))
    return totals.select(*by, *out)


def gap_filled_hourly(mart: DataFrame, spine: DataFrame, metric: str = "peak_utilization") -> DataFrame:
    """Hourly metric over the dense spine between the mart's first and last hour.

    Hours without mart rows appear with a NULL value and ``hour_has_data`` false.
    """
    hourly = mart.groupBy(F.col("metric_hour").alias("date_hour")).agg(
        SIMPLE[metric]().alias(metric), F.lit(True).alias("hour_has_data")
    )
    hourly = store_temporary(hourly, "hourly-metric")  # one row an hour, read for its bounds and its values
    bounds = hourly.agg(F.min("date_hour").alias("_lo"), F.max("date_hour").alias("_hi"))
    hours = spine.join(bounds, (F.col("date_hour") >= F.col("_lo")) & (F.col("date_hour") <= F.col("_hi"))).select(
        "date_hour"
    )
    return hours.join(hourly, "date_hour", "left").select(
        "date_hour", metric, F.coalesce(F.col("hour_has_data"), F.lit(False)).alias("hour_has_data")
    )
