"""Capacity planning: when an interface's busy time reaches a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Usable polls that make a day count: half of those that five-minute polling gives.
FULL_DAY_POLLS = 144
BUSY_PERCENT = 95
TREND_DAYS = 3
#: Growth in points a day below which a trend counts as flat.
LEAST_GROWTH = 0.001


def daily_busy_time(staged_polls: DataFrame) -> DataFrame:
    """(interface_id, day, daily_p95): the utilization that 95% of a full day's polls don't exceed.

    Polls are first counted by value, so an interface with very many polls
    costs no more than its different values.
    """
    day = ["interface_id", "day"]
    usable = staged_polls.where("utilization_pct_out is not null")
    values = usable.groupBy("interface_id", F.col("metric_ts").cast("date").alias("day"), F.col("utilization_pct_out").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.partitionBy(*day).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.select(*day, "value", F.sum("n").over(up_to).alias("below"), F.sum("n").over(Window.partitionBy(*day)).alias("total"))
    busy = ranked.where((F.col("total") >= FULL_DAY_POLLS) & (100 * F.col("below") >= BUSY_PERCENT * F.col("total")))
    return busy.groupBy(*day).agg(F.min("value").alias("daily_p95"))


def forecast(staged_polls: DataFrame, staged_interfaces: DataFrame, limit: float = 80.0) -> DataFrame:
    """Per monitored interface with a full day: its trend and the days until it reaches ``limit``.

    ``growth_per_day`` is the slope of the least-squares line through the full
    days, null with fewer than three. ``days_to_80`` counts from the last full
    day: 0 if the line is there already, null without noticeable growth.
    """
    monitored = staged_interfaces.where("is_monitored").select("interface_id", "device_id")
    days = daily_busy_time(staged_polls).join(monitored, "interface_id").withColumn("at", F.unix_date("day"))
    lines = days.groupBy("interface_id", "device_id").agg(
        F.count(F.lit(1)).alias("full_days"), F.max_by("daily_p95", "day").alias("latest_p95"),
        F.when(F.count(F.lit(1)) >= TREND_DAYS, F.regr_slope("daily_p95", "at")).alias("growth_per_day"),
        F.avg("daily_p95").alias("middle"), (F.max("at") - F.avg("at")).alias("since_middle"),
    )
    level = F.col("middle") + F.col("growth_per_day") * F.col("since_middle")
    left = F.when(level >= limit, F.lit(0.0)).when(F.col("growth_per_day") >= LEAST_GROWTH, (limit - level) / F.col("growth_per_day"))
    return lines.select("interface_id", "device_id", "full_days", "latest_p95", "growth_per_day", left.alias("days_to_80"))
