"""Jobs over a hand-built network: two devices, one of them with an incident.

All rows are made up for the test; the expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from frames import rows_of

from netlens import jobs
from netlens.plans import checks, rollup
from netlens.sources.schemas import SOURCE_SCHEMAS

OPENED = dt.datetime(2026, 3, 3, 10, 30)


def _ago(minutes: float) -> dt.datetime:
    return OPENED - dt.timedelta(minutes=minutes)


def _poll(interface: str, ts: dt.datetime, out: float | None, errors: int = 0, status: str = "ok") -> dict:
    return {"interface_id": interface, "metric_ts": ts, "utilization_pct_out": out, "in_errors": errors, "out_errors": 0,
            "latency_ms_p95": 5.0, "packet_loss_pct": 0.0, "poll_status": status, "in_discards": 0, "out_discards": 0}


def _device(number: int, **more) -> dict:
    return {"device_id": f"DEV-00000{number}", "hostname": f" FRA-RTR-00000{number}", "site_code": "FRA01", "device_class": "router",
            "owning_team": "core", "environment": "prod", "lifecycle_state": "active", "last_modified_ts": _ago(0)} | more


TABLES = {
    "site": [{"site_code": "FRA01", "city": "Frankfurt", "region": "EMEA", "country": "DE", "tier": 1}],
    "device": [_device(1), _device(2, environment="lab")],
    "device_export": [
        _device(1, export_ts=_ago(3000)), _device(2, export_ts=_ago(3000)),
        _device(1, export_ts=_ago(1500), owning_team="edge"), _device(2, export_ts=_ago(1500)),
    ],
    "interface": [
        {"interface_id": "IF-1", "device_id": "DEV-000001", "if_name": "ge-0", "is_monitored": True},
        {"interface_id": "IF-2", "device_id": "DEV-000001", "if_name": "ge-1", "is_monitored": False},
    ],
    "interface_metric_5m": [
        _poll("IF-1", _ago(60), 40.0, 1), _poll("IF-1", _ago(31), 90.0, 2), _poll("IF-1", _ago(5), None, 4, "timeout"),
        _poll("IF-1", _ago(0), 99.0, 8), _poll("IF-1", _ago(61), 98.0, 16), _poll("IF-2", _ago(10), 97.0, 32),
    ],
    "device_health_5m": [{"device_id": "DEV-000001", "metric_ts": _ago(20), "cpu_pct": 70.0, "memory_pct": 50.0, "fan_state": "failed"}],
    "syslog_event": [
        {"event_id": 1, "device_id": "DEV-000001", "event_ts": _ago(1), "severity": 2},
        {"event_id": 2, "device_id": "DEV-000001", "event_ts": _ago(59), "severity": 5},
        {"event_id": 3, "device_id": "DEV-000001", "event_ts": _ago(0), "severity": 0},
    ],
    "incident": [
        {"incident_number": "INC1", "opened_ts": OPENED, "resolved_ts": _ago(-90), "severity": "S1", "cmdb_ci": "fra-rtr-000001"},
        {"incident_number": "INC2", "opened_ts": OPENED, "severity": "S4", "cmdb_ci": "DEV-000002"},
    ],
    # The window ends in the last year that dates can name.
    "change_request": [{"change_number": "CHG1", "planned_start_ts": _ago(10), "planned_end_ts": dt.datetime(9999, 12, 31), "risk": "low", "change_type": "normal", "cmdb_ci": "fra-rtr-000001"}],
    "jira_issue": [{"issue_key": "NETAUTO-1", "summary": "x"}],
}


def _write(spark, folder, tables) -> str:
    for name, rows in tables.items():
        schema = SOURCE_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    return _write(spark, tmp_path_factory.mktemp("network"), TABLES)


MART = [
    "incident_number", "device_id", "match_method", "minutes_to_resolve", "avg_util_out_prior_window", "peak_util_out_prior_window",
    "errors_prior_window", "failed_polls_prior_window", "monitored_interfaces_observed", "syslog_events_prior_window",
    "critical_events_prior_window", "worst_severity_prior_window", "overlapping_change_number", "had_elevated_utilization",
]
EXPECTED = [("INC1", "DEV-000001", "exact", 90, 65.0, 90.0, 7, 1, 1, 2, 1, 2, "CHG1", True)]


def test_incident_correlation(spark, network):
    assert rows_of(jobs.build_incident_correlation(spark, network), MART) == EXPECTED
    assert rows_of(jobs.refresh_incident_correlation(spark, network), MART) == EXPECTED


def test_correlation_needs_enough_matched_incidents(spark, tmp_path):
    junk = [{"incident_number": f"INC{i}", "opened_ts": OPENED, "severity": "S1", "cmdb_ci": "junk"} for i in range(3, 6)]
    folder = _write(spark, tmp_path, TABLES | {"incident": TABLES["incident"] + junk})
    for job in (jobs.build_incident_correlation, jobs.refresh_incident_correlation):
        with pytest.raises(checks.ResolutionRateTooLow):
            job(spark, folder)


def test_correlation_without_any_incident_in_scope_is_empty(spark, tmp_path):
    folder = _write(spark, tmp_path, TABLES | {"incident": TABLES["incident"][1:]})
    assert jobs.build_incident_correlation(spark, folder).count() == 0


HOURS = ["interface_id", "metric_hour", "poll_count", "failed_poll_count", "peak_utilization_pct_out", "total_errors"]
HOURLY = [
    ("IF-1", dt.datetime(2026, 3, 3, 9), 3, 0, 98.0, 19),
    ("IF-1", dt.datetime(2026, 3, 3, 10), 2, 1, 99.0, 12),
    ("IF-2", dt.datetime(2026, 3, 3, 10), 1, 0, 97.0, 32),
]


def test_hourly_rollup_in_batch_and_from_a_stream(spark, network):
    for job in (jobs.build_interface_hourly, jobs.refresh_interface_hourly, jobs.stream_interface_hourly):
        assert rows_of(job(spark, network), HOURS) == HOURLY, job.__name__


def test_performance_mart_in_batch_and_from_a_stream(spark, network):
    for job in (jobs.build_interface_performance, jobs.refresh_interface_performance, jobs.stream_interface_performance):
        got = rows_of(job(spark, network), [*HOURS, "device_id", "hostname", "site_region"])
        assert got == [(*row, "DEV-000001", "fra-rtr-000001", "EMEA") for row in HOURLY], job.__name__


def test_failing_tests_of_a_stored_table_are_logged(spark, tmp_path, caplog):
    polls = [_poll("IF-1", OPENED, 130.0)]
    jobs.build_interface_hourly(spark, _write(spark, tmp_path, {"interface_metric_5m": polls}))
    assert "accepted_range_build_interface_hourly_peak_utilization_pct_out failed on 1 rows" in caplog.text


def test_device_dimension_and_interface_counts(spark, network):
    got = rows_of(jobs.build_device_dimension(spark, network), ["device_id", "site_region", "interface_count", "monitored_interface_count", "is_monitored_device"])
    assert got == [("DEV-000001", "EMEA", 2, 1, True), ("DEV-000002", "EMEA", 0, 0, False)]
    assert rows_of(jobs.interface_counts(spark, network)) == [("DEV-000001", 2, 1)]


def test_device_history_and_inventory(spark, network):
    history = rows_of(jobs.snapshot_device_history(spark, network), ["device_id", "owning_team", "valid_from", "valid_to"])
    assert history == [
        ("DEV-000001", "core", _ago(3000), _ago(1500)), ("DEV-000001", "edge", _ago(1500), None), ("DEV-000002", "core", _ago(3000), None),
    ]
    assert rows_of(jobs.upsert_device_inventory(spark, network), ["device_id", "owning_team"]) == [("DEV-000001", "edge"), ("DEV-000002", "core")]


def test_metrics_by_device_attribute(spark, network):
    assert rows_of(jobs.mean_time_to_resolve_prod_by_team(spark, network), ["owning_team", "mean_time_to_resolve"]) == [("core", 90.0)]
    assert rows_of(jobs.device_count_by_region_class(spark, network), ["site_region", "device_count"]) == [("EMEA", 2)]
    assert rows_of(jobs.telemetry_coverage(spark, network))[0][0] == 1


def test_reports_over_all_sources(spark, network):
    assert {tuple(r)[1] for r in jobs.build_staging_models(spark, network).collect()} == {1, 2, 3, 6}
    assert len(rows_of(jobs.ingest_raw_sources(spark, network))) == 10
    failing = {r["test_name"] for r in jobs.check_all_data_tests(spark, network).where("failures > 0").collect()}
    assert failing == set()
    assert rollup.HOURLY_COLUMNS == jobs.build_interface_hourly(spark, network).columns
