"""Metric queries: ratios after aggregation, device slicing, time grains, gap filling."""

from __future__ import annotations

import datetime as dt

from frames import rows_of
from pyspark.sql import functions as F

from netlens.plans import metrics
from netlens.plans.spine import time_spine

MART_SCHEMA = (
    "incident_number string, device_id string, incident_severity string, opened_ts timestamp_ntz, "
    "minutes_to_resolve long, is_open boolean, opened_during_change_window boolean"
)
T = dt.datetime(2026, 3, 4, 10, 30)  # a Wednesday


def _mart(spark):
    rows = [
        ("I1", "D1", "S1", T, 30, False, True),
        ("I2", "D1", "S1", T, 90, False, False),
        ("I3", "D2", "S2", T + dt.timedelta(days=5), None, True, False),
        ("I4", "D3", None, T, 10, False, True),
    ]
    return spark.createDataFrame(rows, MART_SCHEMA)


def _dim(spark):
    return spark.createDataFrame([("D1", "EMEA"), ("D2", None)], "device_id string, site_region string")


def test_ratios_are_formed_after_aggregation(spark):
    out = metrics.query_metrics(
        _mart(spark),
        ["incident_count", "resolved_incident_count", "mean_time_to_resolve", "pct_incidents_during_change_window"],
        ["incident_severity"],
    )
    assert rows_of(out) == [
        ("S1", 2, 2, 60.0, 0.5),
        ("S2", 1, 0, None, 0.0),
        (None, 1, 1, 10.0, 1.0),
    ]


def test_device_attributes_come_through_the_device_entity(spark):
    out = metrics.query_metrics(_mart(spark), ["incident_count", "total_minutes_to_resolve"], ["site_region"],
                                dimension=_dim(spark))
    # D2 has no region and D3 is not in the dimension: both fall in the NULL group.
    assert rows_of(out) == [("EMEA", 2, 120), (None, 2, 10)]


def test_week_grain_starts_on_monday(spark):
    mart = metrics.with_time_grain(_mart(spark), "opened_ts", "week", "week_start")
    out = metrics.query_metrics(mart, ["incident_count"], ["week_start"])
    assert rows_of(out) == [(dt.datetime(2026, 3, 2), 3), (dt.datetime(2026, 3, 9), 1)]


def test_gap_filled_hours_have_no_value(spark):
    hours = [dt.datetime(2026, 3, 2, 0), dt.datetime(2026, 3, 2, 3)]
    perf = spark.createDataFrame(
        [(h, 50.0 + i) for i, h in enumerate(hours)], "metric_hour timestamp_ntz, peak_utilization_pct_out double"
    )
    spine = time_spine(spark, dt.datetime(2026, 3, 2, 3))
    out = metrics.gap_filled_hourly(perf, spine).orderBy("date_hour")
    got = [(r["date_hour"].hour, r["peak_utilization"], r["hour_has_data"]) for r in out.collect()]
    assert got == [(0, 50.0, True), (1, None, False), (2, None, False), (3, 51.0, True)]


def test_spine_is_dense_and_hour_aligned(spark):
    spine = time_spine(spark, dt.datetime(2026, 3, 2, 3, 17))
    stats = spine.agg(F.count("*").alias("n"), F.min("date_hour").alias("lo"), F.max("date_hour").alias("hi")).first()
    hours = int((stats["hi"] - stats["lo"]).total_seconds() // 3600) + 1
    assert stats["n"] == hours == spine.distinct().count()
    assert stats["lo"].minute == 0 and stats["hi"].minute == 0


def test_longer_grains_start_on_their_first_day(spark):
    rows = spark.createDataFrame([(dt.datetime(2026, 5, 31, 23),)], "t timestamp_ntz")
    starts = [metrics.with_time_grain(rows, "t", grain, "start").first()["start"] for grain in ("month", "quarter", "year")]
    assert starts == [dt.date(2026, 5, 1), dt.date(2026, 4, 1), dt.date(2026, 1, 1)]


def test_filters_on_device_attributes_that_are_not_grouped_by(spark):
    out = metrics.query_metrics(
        _mart(spark), ["incident_count"], ["incident_severity"], F.col("site_region") == "EMEA", _dim(spark), ("site_region",)
    )
    assert rows_of(out) == [("S1", 2)]
