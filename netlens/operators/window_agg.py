"""Exact time-window aggregation without per-window scans of raw events.

Problem: for every window ``[start, end)`` on a key (an incident's lookback on
its device), aggregate the events of that key whose time falls inside. The
direct range join pairs each window with every event of its key in a time
bucket; when one key is hot (a core router polled every few seconds) and
also carries many windows, that pairing grows with the product of the two.

Approach (aligned bucket decomposition): fix a ladder of bucket widths, each
dividing the one before (e.g. 1 h, 5 min, 30 s). Events are pre-aggregated
once per (key, level, bucket) into mergeable partials. Every window is split
into the largest aligned buckets that fit inside it, at most a bounded number
per level, plus two sub-finest-width edges. Buckets join the pre-aggregates on
equality (one row per bucket and split group, however dense the key is);
only events in the two edges are compared with the window bounds. All
partials are then merged per window. The result is exact: every event inside
the window is counted once. Events whose coarsest bucket no window touches are
dropped by a semi-join before any of this, so sparse windows over a large
event table shuffle only the events near them.

Measures are *mergeable*: ``count``, ``sum``, ``max`` or ``min`` of a column
expression. Averages and other ratios are formed by the caller from merged
sums and counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.timeutil import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    ceil_to,
    epoch_micros,
    floor_to,
)
from netlens.sources.lake import store_temporary

# Bucket ladder for lookbacks of whole hours: 1 h, 5 min, 30 s.
LOOKBACK_WIDTHS = (MICROS_PER_HOUR, 5 * MICROS_PER_MINUTE, 30 * MICROS_PER_SECOND)

_MERGE = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}
_PARTIAL = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate: ``kind`` of ``expr`` over the events, named ``name``."""

    name: str
    kind: str
    expr: Column

    def __post_init__(self):
        if self.kind not in _MERGE:
            raise ValueError(f"unsupported measure kind: {self.kind}")


def _check_widths(widths: tuple[int, ...]) -> None:
    for wide, narrow in zip(widths, widths[1:]):
        if wide % narrow:
            raise ValueError("each bucket width must divide the previous one")


def _seq(lo: Column, hi_exclusive: Column, width: int) -> Column:
    """Array of lo, lo+width, ... below hi_exclusive (empty when lo >= hi)."""
    w = F.lit(width).cast("long")
    return F.when(lo < hi_exclusive, F.sequence(lo, hi_exclusive - w, w)).otherwise(
        F.array().cast("array<long>")
    )


def _ts_between(ts: Column, data_type, lo_us: int, hi_us: int) -> Column:
    """``lo <= ts < hi`` with both bounds as timestamp literals of the column's type."""
    epoch = dt.datetime(1970, 1, 1)
    lo = (epoch + dt.timedelta(microseconds=lo_us)).isoformat(sep=" ")
    hi = (epoch + dt.timedelta(microseconds=hi_us)).isoformat(sep=" ")
    return (ts >= F.lit(lo).cast(data_type)) & (ts < F.lit(hi).cast(data_type))


def _tag_level(level: int):
    """One-argument lambda for ``transform`` (a second argument would receive the index)."""

    def tag(bucket: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), bucket.alias("bucket"))

    return tag


def decompose(a: Column, b: Column, widths: tuple[int, ...]) -> Column:
    """Aligned buckets covering ``[a, b)`` (epoch micros) level by level.

    Returns an array of ``struct(level, bucket)``. Buckets of level j lie
    inside ``[a, b)`` and outside the region already covered by coarser
    levels, which is ``[ceil(a), floor(b))`` of the level above when that is
    non-empty. Everything outside the finest covered region is left to the
    caller as raw edges.
    """
    parts = []
    prev = None
    for level, w in enumerate(widths):
        c, f = ceil_to(a, w), floor_to(b, w)
        if prev is None:
            buckets = _seq(c, f, w)
        else:
            pc, pf = prev
            buckets = F.when(
                pc < pf, F.concat(_seq(c, pc, w), _seq(pf, f, w))
            ).otherwise(_seq(c, f, w))
        parts.append(F.transform(buckets, _tag_level(level)))
        prev = (c, f)
    return F.flatten(F.array(*parts))


def covered_bounds(a: Column, b: Column, widths: tuple[int, ...]) -> tuple[Column, Column]:
    """The region ``[lo, hi)`` that :func:`decompose` covers with buckets.

    Empty (lo >= hi) when the window holds no whole finest bucket.
    """
    w = widths[-1]
    return ceil_to(a, w), floor_to(b, w)


def window_aggregate(
    events: DataFrame,
    windows: DataFrame,
    *,
    key: list[str],
    event_ts: str,
    window_id: list[str],
    window_start: str,
    window_end: str,
    measures: list[Measure],
    split_by: list[str] = (),
    widths: tuple[int, ...] = LOOKBACK_WIDTHS,
) -> DataFrame:
    """Merge measures of events with equal key and ``start <= ts < end``.

    events: key columns, ``event_ts`` and whatever the measure expressions use.
    windows: ``window_id`` columns, key columns, ``window_start``, ``window_end``.
    split_by: event columns kept apart in the output (one row per window and
    split value that has at least one event).

    Returns ``window_id + split_by + [m.name for m in measures]``, with only
    windows that hold at least one event. Rows with a NULL key or time never
    match.
    """
    _check_widths(widths)
    key, split_by = list(key), list(split_by)
    finest = widths[-1]

    ev = events.select(
        *key,
        *split_by,
        F.col(event_ts).alias("_ts"),
        epoch_micros(event_ts).alias("_us"),
        *[m.expr.alias(f"_m{i}") for i, m in enumerate(measures)],
    ).where(F.col("_us").isNotNull())
    for k in key:
        ev = ev.where(F.col(k).isNotNull())

    win = windows.select(
        *window_id,
        *key,
        epoch_micros(window_start).alias("_a"),
        epoch_micros(window_end).alias("_b"),
    ).where(F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") < F.col("_b")))
    for k in key:
        win = win.where(F.col(k).isNotNull())

    # Only events in a coarsest bucket that some window overlaps can count.
    # A semi-join on (key, coarse bucket) drops all other events before they
    # are exploded and shuffled; the bucket list grows with the windows, not
    # with the events.
    coarse = widths[0]
    # Stored once, the windows are not recomputed for each of their uses.
    win = store_temporary(win, "window-lists")
    touched = win.select(
        *key, F.explode(_seq(floor_to(F.col("_a"), coarse), ceil_to(F.col("_b"), coarse), coarse)).alias("_cb")
    ).distinct()
    span = win.agg(F.min("_a").alias("lo"), F.max("_b").alias("hi")).first()
    if span["lo"] is None:
        ev = ev.where(F.lit(False))
    else:
        ev = ev.where(_ts_between(F.col("_ts"), events.schema[event_ts].dataType, span["lo"], span["hi"]))
    ev = (
        ev.withColumn("_cb", floor_to(F.col("_us"), coarse))
        .join(touched, [*key, "_cb"], "left_semi")
        .drop("_cb", "_ts")
    )
    # Buckets and edges both read these few events; stored, the event table is read once.
    ev = store_temporary(ev, "window-events")

    def partials(prefix: str = "_m") -> list[Column]:
        return [_PARTIAL[m.kind](F.col(f"{prefix}{i}")).alias(f"_p{i}") for i, m in enumerate(measures)]

    # Pre-aggregate every event once per level: map-side partial aggregation
    # collapses dense keys before the shuffle.
    levels = F.array(
        *[F.struct(F.lit(j).alias("level"), floor_to(F.col("_us"), w).alias("bucket")) for j, w in enumerate(widths)]
    )
    pre = (
        ev.select(*key, *split_by, F.inline(levels), *[f"_m{i}" for i in range(len(measures))])
        .groupBy(*key, "level", "bucket", *split_by)
        .agg(*partials())
    )

    # Whole buckets: equality join against the pre-aggregates. Spark takes a
    # list of windows to be as small as its file, however many buckets each
    # window has, and would broadcast them all; the merge hints prevent that.
    win_buckets = win.select(*window_id, *key, F.inline(decompose(F.col("_a"), F.col("_b"), widths)))
    from_buckets = win_buckets.hint("merge").join(pre, [*key, "level", "bucket"]).select(
        *window_id, *split_by, *[f"_p{i}" for i in range(len(measures))]
    )

    # Raw edges: only events in the finest buckets holding a window bound,
    # and outside the covered region, are compared with the bounds.
    lo, hi = covered_bounds(F.col("_a"), F.col("_b"), widths)
    edge_buckets = F.array_distinct(
        F.array(floor_to(F.col("_a"), finest), floor_to(F.col("_b") - F.lit(1), finest))
    )
    win_edges = win.select(
        *window_id, *key, "_a", "_b", lo.alias("_lo"), hi.alias("_hi"), F.explode(edge_buckets).alias("bucket")
    )
    ev_edges = ev.withColumn("bucket", floor_to(F.col("_us"), finest))
    inside = (
        (F.col("_us") >= F.col("_a"))
        & (F.col("_us") < F.col("_b"))
        & ((F.col("_us") < F.col("_lo")) | (F.col("_us") >= F.col("_hi")))
    )
    from_edges = (
        win_edges.hint("merge").join(ev_edges, [*key, "bucket"])
        .where(inside)
        .groupBy(*window_id, *split_by)
        .agg(*partials())
    )

    merged = (
        from_buckets.unionByName(from_edges)
        .groupBy(*window_id, *split_by)
        .agg(*[_MERGE[m.kind](F.col(f"_p{i}")).alias(m.name) for i, m in enumerate(measures)])
    )
    return merged
