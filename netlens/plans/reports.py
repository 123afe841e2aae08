"""Diagnostic reports over the resolver and the correlation mart.

Rounding is half-up (Spark's ``round``), matching how the figures are read
by people: 86.005 becomes 86.01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pct(num, den, digits: int):
    return F.round(F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double")), digits)


def resolution_summary(resolved: DataFrame) -> DataFrame:
    """incidents, resolved, pct (2 decimals, NULL when empty), unresolved."""
    agg = resolved.agg(F.count(F.lit(1)).alias("incidents"), F.count("device_id").alias("resolved"))
    return agg.select(
        "incidents",
        "resolved",
        _pct(F.col("resolved"), F.col("incidents"), 2).alias("pct"),
        (F.col("incidents") - F.col("resolved")).alias("unresolved"),
    )


def tier_breakdown(resolved: DataFrame) -> DataFrame:
    """Rows per match method with its share of all rows, largest first.

    The grand total is a window over the few grouped rows, not over the data.
    """
    counts = resolved.groupBy("match_method").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("match_method", "n", _pct(F.col("n"), total, 2).alias("pct")).orderBy(F.desc("n"))


def telemetry_coverage(correlation: DataFrame) -> DataFrame:
    """rows_total, with_telemetry, pct_with_telemetry (1 decimal)."""
    agg = correlation.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count("peak_util_out_prior_window").alias("with_telemetry"),
    )
    return agg.select("rows_total", "with_telemetry", _pct(F.col("with_telemetry"), F.col("rows_total"), 1).alias("pct_with_telemetry"))


def precursor_signal(correlation: DataFrame) -> DataFrame:
    """Incidents with telemetry, by elevated-utilization flag: count, mean utilization, mean errors."""
    return (
        correlation.where(F.col("peak_util_out_prior_window").isNotNull())
        .groupBy("had_elevated_utilization")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.round(F.avg("avg_util_out_prior_window"), 1).alias("avg_util"),
            F.round(F.avg("errors_prior_window"), 0).alias("avg_errors"),
        )
    )
