"""Polls landed by delivery: hours that late polls touch are repaired, and only those.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from frames import rows_of
from test_jobs import TABLES, _poll, _write

from netlens.plans import incremental, landing, rollup
from netlens.plans.context import Staged
from netlens.sources.schemas import SOURCE_SCHEMAS

START = dt.datetime(2026, 3, 3)


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def _frame(spark, polls):
    schema = SOURCE_SCHEMAS["interface_metric_5m"]
    return spark.createDataFrame([tuple(p.get(c) for c in schema.names) for p in polls], schema)


def test_late_polls_repair_exactly_their_hours(spark, tmp_path):
    s = Staged(spark, _write(spark, tmp_path / "net", TABLES))
    dimension, store = rollup.device_dimension(s.device, s.site, s.interface), str(tmp_path / "store")
    first = [_poll("IF-1", _at(h), 10.0 + h) for h in (0, 1, 2.5, 25)] + [_poll("IF-2", _at(1), 1.0), _poll("unknown", _at(1), 2.0)]
    late = [_poll("IF-1", _at(1.5), 90.0), _poll("IF-1", _at(1.5), 90.0), _poll("IF-1", _at(30), 5.0)]  # the first two half a day late, and equal
    for name, polls in (("a", first), ("b", late), ("b", late), ("none", [])):
        landing.apply_delivery(spark, store, name, _frame(spark, polls), s.interface, dimension)
    assert rows_of(landing.applied_deliveries(spark, store)) == [
        ("a", "interface_hourly", 6, 0, 6), ("a", "interface_performance", 5, 0, 5), ("b", "interface_hourly", 1, 1, 7), ("b", "interface_performance", 1, 1, 6),
        ("none", "interface_hourly", 0, 0, 7), ("none", "interface_performance", 0, 0, 6),
    ]
    s.raw._frames["interface_metric_5m"] = _frame(spark, first + late)
    hourly = rollup.interface_hourly(s.polls)
    assert rows_of(spark.read.parquet(f"{store}/interface_hourly"), rollup.HOURLY_COLUMNS) == rows_of(hourly)
    assert rows_of(spark.read.parquet(f"{store}/interface_performance"), rollup.PERFORMANCE_COLUMNS) == rows_of(rollup.interface_performance(hourly, s.interface, dimension))


def test_refreshes_and_repairs_read_only_the_dates_they_need(spark, tmp_path, capsys):
    landing.land_polls(_frame(spark, [_poll("IF-1", _at(h), 1.0) for h in range(0, 96, 5)]), str(tmp_path / "polls"), "a")
    polls = landing.landed_polls(spark, str(tmp_path / "polls"))
    pairs = polls.selectExpr("interface_id", "metric_ts as metric_hour").limit(1)
    for df in (incremental.polls_since(polls, _at(80)), landing.touched_hours(polls, pairs, [_at(0).date()])):
        df.explain("formatted")
        assert any("PartitionFilters" in line and "metric_date" in line for line in capsys.readouterr().out.splitlines())
    assert incremental.polls_since(polls, _at(80)).count() == 4


def test_polls_are_added_up_before_they_meet_the_touched_hours(spark, tmp_path, capsys):
    landing.land_polls(_frame(spark, [_poll("IF-1", _at(h / 4), 1.0) for h in range(12)] + [_poll("IF-2", _at(0), 1.0)]), str(tmp_path / "polls"), "a")
    pairs = spark.createDataFrame([("IF-1", _at(1))], "interface_id string, metric_hour timestamp_ntz")
    hours = landing.touched_hours(landing.landed_polls(spark, str(tmp_path / "polls")), pairs, [_at(0).date()])
    hours.explain()
    plan = capsys.readouterr().out  # from the last step to the first
    assert -1 < plan.index("Join [interface_id") < plan.index("HashAggregate(keys=[interface_id")
    assert [(r["interface_id"], r["metric_hour"], r["poll_count"]) for r in hours.collect()] == [("IF-1", _at(1), 4)]
