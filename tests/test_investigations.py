"""Telemetry gaps, availability and log patterns against brute force over the tables, and on made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from frames import assert_rows_equal, rows_of

from netlens import jobs
from netlens.plans import availability, log_patterns
from netlens.plans.context import Staged

HOUR = dt.timedelta(hours=1)


@pytest.fixture
def network(spark, table_dir):
    return table_dir, Staged(spark, table_dir), {r["incident_number"]: r for r in jobs.in_scope_incidents(spark, table_dir).collect()}


def test_missing_telemetry(spark, network):
    folder, s, incidents = network
    monitored = {r["interface_id"]: r["device_id"] for r in s.interface.where("is_monitored").collect()}
    polls, every = defaultdict(list), []
    for interface, ts in s.polls.select("interface_id", "metric_ts").collect():
        every.append(ts)
        polls[monitored.get(interface)].append(ts)
    want = []
    for number, r in incidents.items():
        device, opened = r["device_id"], r["opened_ts"]
        before, after = [t for t in polls[device] if t < opened - HOUR], [t for t in polls[device] if t >= opened]
        if len(before) + len(after) == len(polls[device]):
            outside = opened <= min(every) or opened - HOUR > max(every)
            reason = "no_monitored_interface" if device not in monitored.values() else "outside_telemetry" if outside else "polls_missing" if polls[device] else "never_polled"
            want.append((number, device, opened, reason, max(before, default=None), min(after, default=None)))
    got = rows_of(jobs.explain_missing_telemetry(spark, folder))
    assert got == sorted(want) and len(got) + jobs.precursor_telemetry(spark, folder).count() == len(incidents)


def test_log_patterns(spark, network):
    folder, s, incidents = network
    opened, patterns = defaultdict(list), defaultdict(list)
    for r in incidents.values():
        opened[r["device_id"]].append(r["opened_ts"])
    for r in s.raw.syslog_event.where("raw_message is not null").collect():
        words = ["<*>" if re.search("[0-9]", w) else w for w in re.split("[ \t\r\n]+", r["raw_message"]) if w]
        pattern = " ".join(w for i, w in enumerate(words) if w != "<*>" or i == 0 or words[i - 1] != w)
        patterns[pattern].append((r["device_id"], r["severity"], bool(r["event_ts"]) and any(t - HOUR <= r["event_ts"] < t for t in opened[r["device_id"]])))
    share = sum(e[2] for rows in patterns.values() for e in rows) / sum(map(len, patterns.values()))
    want = []
    for pattern, rows in patterns.items():
        n, before = len(rows), sum(e[2] for e in rows)
        worst = min((e[1] for e in rows if e[1] is not None), default=None)
        want.append((pattern, n, len({e[0] for e in rows} - {None}), worst, before, before / n / share if share else None))
    assert_rows_equal(rows_of(jobs.mine_log_patterns(spark, folder)), sorted(want))


def test_patterns_of_odd_messages(spark):
    messages = {"": "", " \t": "", "a1  b2\nc": "<*> c", "x <*>y 7 8 9": "x <*>y <*>", "long" * 9000: "long" * 9000, "5 " * 9000: "<*>"}
    rows = spark.createDataFrame([(m,) for m in messages], "m string")
    assert {r[0]: r[1] for r in rows.select("m", log_patterns.log_pattern("m")).collect()} == messages


def _brute_availability(devices, incidents, changes, first, last) -> list[tuple]:
    """Second by second, which whole seconds allow."""
    out, months = [], defaultdict(list)
    for i in range(int((last - first).total_seconds())):
        months[(first + dt.timedelta(seconds=i)).date().replace(day=1)].append(first + dt.timedelta(seconds=i))
    for device in devices:
        for month, seconds in months.items():
            inside = lambda rows, t: any(d == device and a is not None and a <= t < (b or last) for d, a, b in rows)
            down = [t for t in seconds if inside(incidents, t)]
            planned = [t for t in down if inside([c for c in changes if c[2]], t)]
            out.append((device, month, float(len(seconds)), float(len(down)), float(len(planned)), 1 - (len(down) - len(planned)) / len(seconds)))
    return out


def test_availability(spark):
    first = dt.datetime(2026, 2, 28, 23, 59, 0)
    at = lambda seconds: None if seconds is None else first + dt.timedelta(seconds=seconds)
    last = at(200)
    incidents = [("A", at(a), at(b)) for a, b in ((10, 90), (20, 30), (50, 130), (150, 140), (160, 160), (180, None))] + [("B", at(0), at(60)), ("B", at(60), at(999))]
    changes = [("A", at(a), at(b)) for a, b in ((-50, 15), (25, 70), (60, 100), (190, None), (None, 195), (150, 20))] + [("B", at(100), at(120)), (None, at(0), at(99))]
    args = [
        spark.createDataFrame([("A",), ("B",), ("C",)], "device_id string"),
        spark.createDataFrame(incidents, "device_id string, opened_ts timestamp_ntz, resolved_ts timestamp_ntz"),
        spark.createDataFrame(changes, "device_id string, effective_start_ts timestamp_ntz, effective_end_ts timestamp_ntz"),
    ]
    assert_rows_equal(rows_of(availability.device_availability(*args, first, last)), _brute_availability("ABC", incidents, changes, first, last))
    assert availability.device_availability(*args, None, None).count() == 0


def test_availability_covers_every_device_and_month(spark, small_dir):
    rows = jobs.measure_device_availability(spark, small_dir).collect()
    assert len({(r["device_id"], r["month_start"]) for r in rows}) == len(rows) >= Staged(spark, small_dir).device.count()
    assert all(0 <= r["planned_seconds"] <= r["impaired_seconds"] <= r["period_seconds"] for r in rows) and any(r["impaired_seconds"] for r in rows)
