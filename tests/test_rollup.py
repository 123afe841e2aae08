"""Hourly rollup, device dimension, incremental refreshes and the poll stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from frames import assert_rows_equal, rows_of
from pyspark.sql import functions as F

from netlens.plans import correlation, incremental, rollup
from netlens.plans.context import Staged
from netlens.streaming.hourly import stream_hourly_rollup


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="netlens-rollup-")


def _split_at_first_day(spark, s):
    first = s.polls.agg(F.min("metric_ts")).first()[0].replace(minute=0, second=0, microsecond=0)
    cut = first + dt.timedelta(hours=24)
    return s.polls.where(F.col("metric_ts") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))


def test_incremental_hourly_equals_full_rebuild(spark, small_dir):
    s = Staged(spark, small_dir)
    run = _scratch()
    target = os.path.join(run, "rollup")
    first = incremental.refresh_interface_hourly(spark, _split_at_first_day(spark, s), target, os.path.join(run, "w1"))
    second = incremental.refresh_interface_hourly(spark, s.polls, target, os.path.join(run, "w2"))
    assert (first["mode"], second["mode"]) == ("full", "incremental")
    stored = incremental.read_stored(spark, target, rollup.HOURLY_COLUMNS)
    full = rollup.interface_hourly(s.polls)
    assert_rows_equal(rows_of(stored, rollup.HOURLY_COLUMNS), rows_of(full, rollup.HOURLY_COLUMNS))


def test_incremental_hourly_rerun_changes_nothing(spark, small_dir):
    s = Staged(spark, small_dir)
    run = _scratch()
    target = os.path.join(run, "rollup")
    incremental.refresh_interface_hourly(spark, s.polls, target, os.path.join(run, "w1"))
    before = rows_of(incremental.read_stored(spark, target, rollup.HOURLY_COLUMNS))
    incremental.refresh_interface_hourly(spark, s.polls, target, os.path.join(run, "w2"))
    after = rows_of(incremental.read_stored(spark, target, rollup.HOURLY_COLUMNS))
    assert_rows_equal(after, before)


def test_incremental_performance_equals_full_rebuild(spark, small_dir):
    s = Staged(spark, small_dir)
    dim = rollup.device_dimension(s.device, s.site, s.interface)
    run = _scratch()
    target = os.path.join(run, "mart")
    early = _split_at_first_day(spark, s)
    incremental.refresh_interface_performance(spark, early, s.interface, dim, target, os.path.join(run, "w1"))
    incremental.refresh_interface_performance(spark, s.polls, s.interface, dim, target, os.path.join(run, "w2"))
    stored = incremental.read_stored(spark, target, rollup.PERFORMANCE_COLUMNS)
    full = rollup.interface_performance(rollup.interface_hourly(s.polls), s.interface, dim)
    cols = rollup.PERFORMANCE_COLUMNS
    assert_rows_equal(rows_of(stored, cols), rows_of(full, cols))


def test_incremental_correlation_equals_full_rebuild(spark, small_dir):
    s = Staged(spark, small_dir)
    run = _scratch()
    target = os.path.join(run, "mart")
    matched = correlation.in_scope_incidents(s.incident, s.device)
    newest = s.incident.agg(F.max("opened_ts")).first()[0]
    cut = F.lit((newest - dt.timedelta(days=1)).isoformat(sep=" ")).cast("timestamp_ntz")
    args = (s.device, s.interface, s.polls, s.syslog, s.change)
    incremental.refresh_incident_correlation(spark, matched.where(F.col("opened_ts") < cut), *args, target,
                                             os.path.join(run, "w1"))
    incremental.refresh_incident_correlation(spark, matched, *args, target, os.path.join(run, "w2"))
    cols = correlation.CORRELATION_COLUMNS
    stored = incremental.read_stored(spark, target, cols)
    full = correlation.incident_correlation(s.incident, *args)
    assert_rows_equal(rows_of(stored, cols), rows_of(full, cols))


def test_stream_equals_batch_and_drops_too_late_polls(spark, small_dir):
    s = Staged(spark, small_dir)
    run = _scratch()
    source = os.path.join(run, "incoming")
    os.makedirs(source)
    polls = pq.read_table(os.path.join(small_dir, "interface_metric_5m.parquet"))
    ts = polls.column("metric_ts")
    mid = pc.subtract(pc.max(ts), pa.scalar(dt.timedelta(hours=12)))
    # Two arrival files: older polls first, then the newest twelve hours.
    pq.write_table(polls.filter(pc.less(ts, mid)), os.path.join(source, "part-1.parquet"))
    pq.write_table(polls.filter(pc.greater_equal(ts, mid)), os.path.join(source, "part-2.parquet"))
    target = os.path.join(run, "rollup")
    checkpoint = os.path.join(run, "checkpoint")
    kwargs = {"max_files_per_trigger": 1}
    stream_hourly_rollup(spark, source, target, checkpoint, os.path.join(run, "w1"), **kwargs)
    cols = rollup.HOURLY_COLUMNS
    want = rows_of(rollup.interface_hourly(s.polls), cols)
    assert_rows_equal(rows_of(incremental.read_stored(spark, target, cols), cols), want)

    # A poll five hours older than the oldest one arrives after the watermark
    # passed it: the rollup keeps its values. A restart re-reads nothing else.
    oldest = polls.sort_by("metric_ts").slice(0, 1)
    shifted = pc.subtract(oldest.column("metric_ts"), pa.scalar(dt.timedelta(hours=5)))
    late = oldest.set_column(oldest.schema.get_field_index("metric_ts"), "metric_ts", shifted)
    pq.write_table(late, os.path.join(source, "part-3.parquet"))
    stream_hourly_rollup(spark, source, target, checkpoint, os.path.join(run, "w2"), **kwargs)
    assert_rows_equal(rows_of(incremental.read_stored(spark, target, cols), cols), want)
