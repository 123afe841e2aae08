"""Stored tables that go on from call to call, alarm storms and capacity trends.

All rows are made up for the test; the expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from frames import rows_of
from test_jobs import EXPECTED, HOURLY, HOURS, MART, TABLES, _ago, _device, _poll, _write

from netlens import jobs, nightly
from netlens.plans import capacity
from netlens.sources.schemas import SOURCE_SCHEMAS
from netlens.streaming.incidents import newest_versions

FIRST, SECOND, THIRD = _ago(-60), _ago(-120), _ago(-180)


def _network(spark, folder, exports, extra_incidents=()):
    return _write(spark, folder, TABLES | {"device_export": exports, "incident": [*TABLES["incident"], *extra_incidents]})


def test_nightly_runs_go_on_from_the_stored_tables(spark, tmp_path):
    one = [_device(1, export_ts=FIRST), _device(1, export_ts=FIRST), _device(2, export_ts=FIRST)]
    two = [_device(1, export_ts=SECOND, owning_team="edge"), _device(2, export_ts=SECOND)]
    junk = [{"incident_number": f"INC{i}", "opened_ts": SECOND, "severity": "S1", "cmdb_ci": "junk"} for i in range(3, 9)]
    store = str(tmp_path / "store")
    first = [
        (FIRST, "device_history", 2, 0, 2), (FIRST, "incident_correlation", 1, 0, 1),
        (FIRST, "interface_hourly", 3, 0, 3), (FIRST, "interface_performance", 3, 0, 3),
    ]
    assert rows_of(nightly.nightly_refresh(spark, _network(spark, tmp_path / "a", one), store)) == first
    second = [
        (SECOND, "device_history", 1, 1, 3), (SECOND, "incident_correlation", 0, 0, 1),
        (SECOND, "interface_hourly", 0, 3, 3), (SECOND, "interface_performance", 0, 3, 3),
    ]
    both = _network(spark, tmp_path / "b", one + two)
    for _ in range(2):  # the second call finds nothing new
        assert rows_of(nightly.nightly_refresh(spark, both, store)) == first + second
    # Too few incidents match once the third export is there: the mart stays as it is.
    three = _network(spark, tmp_path / "c", one + two + [_device(1, export_ts=THIRD, owning_team="edge")], junk)
    third = [r for r in rows_of(nightly.nightly_refresh(spark, three, store)) if r[0] == THIRD]
    assert third[:2] == [(THIRD, "device_history", 0, 0, 3), (THIRD, "incident_correlation", 0, 0, 1)]
    assert rows_of(spark.read.parquet(f"{store}/incident_correlation"), MART) == EXPECTED
    assert rows_of(nightly.nightly_refresh(spark, both, store, full_refresh=True)) == first + second
    assert rows_of(spark.read.parquet(f"{store}/interface_hourly"), HOURS) == HOURLY


def test_streams_and_snapshots_go_on_from_a_store(spark, tmp_path):
    folder, store = _write(spark, tmp_path / "net", TABLES), str(tmp_path / "store")
    assert rows_of(jobs.stream_incident_correlation(spark, folder, store), MART) == EXPECTED
    later = {"incident_number": "INC9", "opened_ts": _ago(1440), "severity": "S2", "cmdb_ci": "DEV-000002"}
    schema = SOURCE_SCHEMAS["incident"]
    spark.createDataFrame([tuple(later.get(c) for c in schema.names)], schema).write.parquet(f"{folder}/incident-2.parquet")
    assert [r[0] for r in rows_of(jobs.stream_incident_correlation(spark, folder, store), ["incident_number"])] == ["INC1", "INC9"]
    once = rows_of(jobs.snapshot_device_history(spark, folder, store))
    assert len(once) == 3 and rows_of(jobs.snapshot_device_history(spark, folder, store)) == once


def test_an_incident_that_arrives_twice_is_kept_once(spark):
    schema = SOURCE_SCHEMAS["incident"]
    versions = [{"resolved_ts": None}, {"resolved_ts": _ago(-90), "severity": "S2"}, {"resolved_ts": None, "severity": "S3"}]
    rows = [TABLES["incident"][0] | v for v in versions] + [TABLES["incident"][1]]
    got = newest_versions(spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema))
    assert got.schema.names == schema.names and rows_of(got, ["incident_number", "severity"]) == [("INC1", "S2"), ("INC2", "S4")]


def test_capacity_forecast(spark):
    start = dt.datetime(2026, 3, 1)
    # Busy time is 60, 70 and 80 on three days: 8 of 160 polls may lie above it. A fourth day has too few polls.
    polls = [_poll("IF-1", start + dt.timedelta(days=d, minutes=5 * i), 99.0 if i < 8 else 50.0 + 10 * (d + 1)) for d in range(3) for i in range(160)]
    polls += [_poll("IF-1", start + dt.timedelta(days=3, minutes=i), 10.0) for i in range(143)]
    polls += [_poll("IF-2", start + dt.timedelta(minutes=i), 10.0) for i in range(144)] + [_poll("IF-3", start, None)] * 150
    polls += [_poll("IF-4", start + dt.timedelta(days=d, minutes=i), 20.0 + 10 * d) for d in range(3) for i in range(144)]
    schema = SOURCE_SCHEMAS["interface_metric_5m"]
    table = spark.createDataFrame([tuple(p.get(c) for c in schema.names) for p in polls], schema)
    interfaces = spark.createDataFrame([(f"IF-{i}", "D", True) for i in range(1, 5)], "interface_id string, device_id string, is_monitored boolean")
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows_of(capacity.forecast(table, interfaces))]
    assert got == [("IF-1", "D", 3, 80.0, 10.0, 0.0), ("IF-2", "D", 1, 10.0, None, None), ("IF-4", "D", 3, 40.0, 10.0, 4.0)]
