"""Exact point-in-interval aggregation (which intervals contain each point).

For each point (an incident's opening time on a key) merge measures of the
intervals on that key (change windows) whose closed range ``[start, end]``
contains it. A direct range join compares each point with every interval of
its key in a bucket; a busy key with many overlapping intervals and many
points turns that into a product.

This uses the aligned bucket decomposition of :mod:`window_agg` in the other
direction: each interval is split into aligned buckets, measures are
pre-aggregated per (key, level, bucket), and each point looks up the one
bucket per level that contains it. Only interval edges narrower than the
finest width are compared with points directly. Each point inside an interval
falls in exactly one of that interval's pieces, so counts stay exact too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.timeutil import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to,
)
from netlens.operators.window_agg import _MERGE, _PARTIAL, Measure, _check_widths, covered_bounds, decompose

# Bucket ladder for change windows that last minutes to days.
INTERVAL_WIDTHS = (MICROS_PER_DAY, MICROS_PER_HOUR, 5 * MICROS_PER_MINUTE, 30 * MICROS_PER_SECOND)


def interval_aggregate(
    points: DataFrame,
    intervals: DataFrame,
    *,
    key: list[str],
    point_id: list[str],
    point_ts: str,
    interval_start: str,
    interval_end: str,
    measures: list[Measure],
    widths: tuple[int, ...] = INTERVAL_WIDTHS,
) -> DataFrame:
    """Merge measures of intervals with equal key and ``start <= ts <= end``.

    points: ``point_id`` columns, key columns and ``point_ts``. A point may
    appear under several keys (aliases); its matches are merged together.
    intervals: key columns, both bounds and the measure inputs. An interval
    with a NULL bound matches nothing.

    Returns ``point_id + [m.name ...]`` for points inside at least one interval.
    """
    _check_widths(widths)
    key = list(key)
    finest = widths[-1]
    names = [f"_m{i}" for i in range(len(measures))]

    iv = intervals.select(
        *key,
        epoch_micros(interval_start).alias("_a"),
        (epoch_micros(interval_end) + F.lit(1)).alias("_b"),
        *[m.expr.alias(n) for m, n in zip(measures, names)],
    ).where(F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") < F.col("_b")))
    pt = points.select(*point_id, *key, epoch_micros(point_ts).alias("_us")).where(F.col("_us").isNotNull())
    for k in key:
        iv = iv.where(F.col(k).isNotNull())
        pt = pt.where(F.col(k).isNotNull())

    # Only the part of an interval between the first and last point can hold
    # one, so an end date far in the future costs no buckets.
    span = pt.agg(F.min("_us").alias("lo"), F.max("_us").alias("hi")).first()
    if span["lo"] is None:
        iv = iv.where(F.lit(False))
    else:
        clipped = {"_a": F.greatest("_a", F.lit(span["lo"])), "_b": F.least("_b", F.lit(span["hi"] + 1))}
        iv = iv.withColumns(clipped).where(F.col("_a") < F.col("_b"))

    def partials() -> list:
        return [_PARTIAL[m.kind](F.col(n)).alias(f"_p{i}") for i, (m, n) in enumerate(zip(measures, names))]

    pre = (
        iv.select(*key, F.inline(decompose(F.col("_a"), F.col("_b"), widths)), *names)
        .groupBy(*key, "level", "bucket")
        .agg(*partials())
    )
    levels = F.array(
        *[F.struct(F.lit(j).alias("level"), floor_to(F.col("_us"), w).alias("bucket")) for j, w in enumerate(widths)]
    )
    # Merge hints, as Spark doesn't see how many rows the buckets make and would broadcast them.
    from_buckets = (
        pt.select(*point_id, *key, F.inline(levels))
        .join(pre.hint("merge"), [*key, "level", "bucket"])
        .select(*point_id, *[f"_p{i}" for i in range(len(measures))])
    )

    lo, hi = covered_bounds(F.col("_a"), F.col("_b"), widths)
    edge_buckets = F.array_distinct(
        F.array(floor_to(F.col("_a"), finest), floor_to(F.col("_b") - F.lit(1), finest))
    )
    iv_edges = iv.select(
        *key, "_a", "_b", lo.alias("_lo"), hi.alias("_hi"), F.explode(edge_buckets).alias("bucket"), *names
    )
    pt_edges = pt.withColumn("bucket", floor_to(F.col("_us"), finest))
    inside = (
        (F.col("_us") >= F.col("_a"))
        & (F.col("_us") < F.col("_b"))
        & ((F.col("_us") < F.col("_lo")) | (F.col("_us") >= F.col("_hi")))
    )
    from_edges = (
        pt_edges.join(iv_edges.hint("merge"), [*key, "bucket"]).where(inside).groupBy(*point_id).agg(*partials())
    )

    return (
        from_buckets.unionByName(from_edges)
        .groupBy(*point_id)
        .agg(*[_MERGE[m.kind](F.col(f"_p{i}")).alias(m.name) for i, m in enumerate(measures)])
    )
