"""Dense hourly calendar (time spine) for gap-free hourly metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.timeutil import MICROS_PER_HOUR, from_epoch_micros


def _years_back(t: dt.datetime, years: int) -> dt.datetime:
    try:
        return t.replace(year=t.year - years)
    except ValueError:
        # 29 February in a non-leap target year falls back to the 28th.
        return t.replace(year=t.year - years, day=28)


def time_spine(spark: SparkSession, anchor: dt.datetime, years_back: int = 5, days_ahead: int = 30) -> DataFrame:
    """Every hour from trunc_hour(anchor) - years_back calendar years (inclusive)
    to trunc_hour(anchor) + days_ahead days (exclusive), zone-less, no gaps.

    Rows come from ``spark.range`` so the calendar is generated in parallel
    rather than exploded from a single row.
    """
    h = anchor.replace(minute=0, second=0, microsecond=0)
    start = _years_back(h, years_back)
    end = h + dt.timedelta(days=days_ahead)
    hours = int((end - start) / dt.timedelta(hours=1))
    start_us = int((start - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    return spark.range(hours).select(
        from_epoch_micros(F.lit(start_us) + F.col("id") * F.lit(MICROS_PER_HOUR)).alias("date_hour")
    )
