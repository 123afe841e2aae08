"""Availability of devices by month: how long severe incidents impaired them, and how much of that was planned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.timeutil import MICROS_PER_SECOND, epoch_micros


def device_availability(devices: DataFrame, incidents: DataFrame, changes: DataFrame, first_ts, last_ts) -> DataFrame:
    """A row for each device and month between ``first_ts`` and ``last_ts``.

    ``incidents`` has device_id, opened_ts and resolved_ts, ``changes`` device_id,
    effective_start_ts and effective_end_ts. Beginnings and ends are counted up
    and down in the order of time, so overlapping times count once. Each month
    begins with what the months before left open; so a task orders one device's
    month, not all its tickets.
    """
    if first_ts is None or first_ts == last_ts:
        return devices.where(F.lit(False)).selectExpr("device_id", "date'2000-01-01' month_start", *(f"0D {c}" for c in ("period_seconds", "impaired_seconds", "planned_seconds", "availability")))
    low, high = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (first_ts, last_ts))
    month = lambda ts: F.trunc(F.col(ts).cast("date"), "month")

    def steps(rows: DataFrame, start, end, impaired: int, planned: int) -> DataFrame:
        inside = rows.select("device_id", F.greatest(start, low).alias("a"), F.least(end, high).alias("b")).where("a < b")
        step = lambda ts, sign: F.struct(F.col(ts).alias("ts"), F.lit(sign * impaired).alias("impaired"), F.lit(sign * planned).alias("planned"))
        return inside.select("device_id", F.inline(F.array(step("a", 1), step("b", -1))))

    bounded = changes.where("device_id is not null and effective_start_ts is not null and effective_end_ts is not null")
    moves = steps(incidents, F.col("opened_ts"), F.coalesce("resolved_ts", high), 1, 0).unionByName(steps(bounded, F.col("effective_start_ts"), F.col("effective_end_ts"), 0, 1))
    totals = [F.sum(c).alias(c) for c in ("impaired", "planned")]
    moves = moves.groupBy("device_id", month("ts").alias("month_start"), "ts").agg(*totals)

    months = F.explode(F.sequence(F.trunc(low.cast("date"), "month"), F.trunc(high.cast("date"), "month"), F.expr("interval 1 month")))
    grid = devices.select("device_id", months.alias("month_start")).withColumns({
        "ts": F.greatest(F.col("month_start").cast("timestamp_ntz"), low), "until": F.least(F.add_months("month_start", 1).cast("timestamp_ntz"), high),
    }).where("ts < until")
    earlier = Window.partitionBy("device_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    by_month = grid.join(moves.groupBy("device_id", "month_start").agg(*totals), ["device_id", "month_start"], "left")
    begun = by_month.select("device_id", "month_start", "ts", "until", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("impaired", "planned")))

    in_month = Window.partitionBy("device_id", "month_start").orderBy("ts")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, 0)
    states = begun.unionByName(moves, allowMissingColumns=True).select(
        "device_id", "month_start", "ts", "until", F.lead("ts").over(in_month).alias("next_ts"), *(F.sum(c).over(so_far).alias(c) for c in ("impaired", "planned")),
    )
    ends = grid.select("device_id", "month_start", F.col("ts").alias("begin"), F.col("until").alias("end"))
    lasted = (epoch_micros(F.coalesce("next_ts", "end")) - epoch_micros("ts")) / MICROS_PER_SECOND
    seconds = lambda condition: F.coalesce(F.sum(F.when(condition, lasted)), F.lit(0.0))
    out = states.join(ends, ["device_id", "month_start"]).groupBy("device_id", "month_start").agg(
        F.first((epoch_micros("end") - epoch_micros("begin")) / MICROS_PER_SECOND).alias("period_seconds"),
        seconds(F.col("impaired") > 0).alias("impaired_seconds"), seconds((F.col("impaired") > 0) & (F.col("planned") > 0)).alias("planned_seconds"),
    )
    return out.withColumn("availability", 1 - (F.col("impaired_seconds") - F.col("planned_seconds")) / F.col("period_seconds"))
