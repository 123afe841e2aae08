"""Reviews over the hand-built network; rows are made up for the test and expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import assert_rows_equal, rows_of
from test_jobs import TABLES, _ago, _write

from netlens import jobs

DAY = dt.datetime(2026, 3, 3)


def _change(number: int, start: float, end: float | None, ci: str = "fra-rtr-000001", risk: str | None = "low") -> dict:
    return {"change_number": f"CHG{number}", "planned_start_ts": _ago(start), "planned_end_ts": None if end is None else _ago(end), "change_type": "normal", "risk": risk, "cmdb_ci": ci}


def _sample(device: int, ts: dt.datetime, uptime: int | None) -> dict:
    return {"device_id": f"DEV-00000{device}", "metric_ts": ts, "uptime_seconds": uptime}


MORE = {
    "change_request": [_change(1, 60, 0), _change(2, 300, 240), _change(3, 300, 241), _change(4, 60, None, "DEV-000002", None), _change(5, 60, 0, "junk")],
    "jira_issue": [
        {"issue_key": "A-1", "linked_incident_number": "INC1", "status": "Done", "created_ts": _ago(10), "resolved_ts": _ago(5)},
        {"issue_key": "A-2", "linked_incident_number": "INC1", "status": "Open", "created_ts": _ago(3)},
        {"issue_key": "A-3", "linked_incident_number": "INC1", "status": "Undated"},
        {"issue_key": "A-4", "linked_incident_number": "INC2", "status": "Out of scope"}, {"issue_key": "A-5", "status": "Unlinked"},
    ],
    "device_health_5m": [
        _sample(1, _ago(20), 60), _sample(1, _ago(30), 100_000), _sample(1, _ago(20), 60), _sample(1, _ago(25), None),
        # A reboot across midnight, then a stray reading.
        _sample(2, DAY - dt.timedelta(minutes=5), 5000), _sample(2, DAY + dt.timedelta(minutes=5), 120),
        _sample(2, DAY + dt.timedelta(hours=12), 43_000), _sample(2, DAY + dt.timedelta(hours=13), 42_000),
    ],
}


@pytest.fixture(scope="module")
def reviewed(spark, tmp_path_factory) -> str:
    return _write(spark, tmp_path_factory.mktemp("reviewed"), TABLES | MORE)


def test_changes_followed_by_incidents(spark, reviewed):
    columns = ["change_number", "device_id", "incidents_during", "incidents_after", "followed_by_incident", "share_followed"]
    assert_rows_equal(rows_of(jobs.change_followed_by_incident(spark, reviewed), columns), [
        ("CHG1", "DEV-000001", 1, 0, True, 2 / 3), ("CHG2", "DEV-000001", 0, 1, True, 2 / 3),
        ("CHG3", "DEV-000001", 0, 0, False, 2 / 3), ("CHG4", "DEV-000002", 0, 0, False, 0.0),
    ])


def test_automation_backlog(spark, reviewed):
    assert rows_of(jobs.incident_automation_backlog(spark, reviewed)) == [("INC1", "DEV-000001", "S1", None, None, 3, 2, "Open")]


def test_reboots(spark, reviewed):
    assert rows_of(jobs.find_unplanned_reboots(spark, reviewed)) == [
        ("DEV-000001", _ago(20), _ago(21), 100_000, "CHG1", False, 1),
        ("DEV-000002", DAY + dt.timedelta(minutes=5), DAY + dt.timedelta(minutes=3), 5000, None, True, 0),
    ]


def test_precursor_lift_leaves_every_window_out_of_the_baseline(spark, tmp_path):
    # A second incident's window overlaps the first one's and takes in the poll at its opening.
    later = TABLES["incident"][0] | {"incident_number": "INC3", "opened_ts": _ago(-30)}
    folder = _write(spark, tmp_path, TABLES | {"incident": [*TABLES["incident"], later]})
    assert_rows_equal(rows_of(jobs.measure_precursor_lift(spark, folder)), [
        ("INC1", "DEV-000001", "S1", 65.0, 98.0, 65 / 98), ("INC3", "DEV-000001", "S1", 99.0, 98.0, 99 / 98),
    ])


def test_service_review(spark, reviewed):
    got = rows_of(jobs.service_review_by_region(spark, reviewed))
    starts = {"month": dt.date(2026, 3, 1), "quarter": dt.date(2026, 1, 1), "year": dt.date(2026, 1, 1)}
    assert got == [(grain, start, "EMEA", 1, 90.0, 1.0, 99.0, 63) for grain, start in starts.items()]
