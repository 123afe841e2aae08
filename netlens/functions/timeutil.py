"""Zone-less time arithmetic.

All bucketing goes through epoch microseconds computed directly on
TIMESTAMP_NTZ values, so results never depend on the session time zone or
daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _c(ts))


def from_epoch_micros(us: Column | str) -> Column:
    """Zone-less timestamp for a count of microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", _c(us), _epoch())


def floor_to(us: Column, width: int) -> Column:
    """Largest multiple of ``width`` not above ``us`` (true floor, also below zero)."""
    w = F.lit(width).cast("long")
    return us - F.pmod(us, w)


def ceil_to(us: Column, width: int) -> Column:
    """Smallest multiple of ``width`` not below ``us``."""
    w = F.lit(width).cast("long")
    return floor_to(us + w - F.lit(1).cast("long"), width)


def truncate_hour(ts: Column | str) -> Column:
    """Zone-less timestamp truncated to the hour."""
    return from_epoch_micros(floor_to(epoch_micros(ts), MICROS_PER_HOUR))


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; 10:00:59 to 10:01:00 is 1.

    Negative when ``end`` precedes ``start``, NULL when either is NULL.
    """
    s = floor_to(epoch_micros(start), MICROS_PER_MINUTE)
    e = floor_to(epoch_micros(end), MICROS_PER_MINUTE)
    return ((e - s) / F.lit(MICROS_PER_MINUTE)).cast("long")


def iso_week_start(ts: Column | str) -> Column:
    """Monday 00:00 of the ISO week holding ``ts``, zone-less."""
    d = _c(ts).cast("date")
    monday = F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))
    return monday.cast("timestamp_ntz")


def shift_hours(ts: Column | str, hours: int) -> Column:
    """Zone-less timestamp moved by a whole number of hours."""
    return F.timestamp_add("HOUR", F.lit(hours), _c(ts))
