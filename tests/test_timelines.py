"""Incident timelines and device suggestions against brute force over the tables, and on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re

from frames import rows_of

from netlens import jobs
from netlens.plans import suggestions, timelines
from netlens.plans.context import Staged

HOUR = dt.timedelta(hours=1)


def test_timelines_of_tables(spark, table_dir):
    s = Staged(spark, table_dir)
    device_of = {r["interface_id"]: r["device_id"] for r in s.interface.where("is_monitored").collect()}
    severity = {r["incident_number"]: r["severity"] for r in s.raw.incident.collect()}
    effective = {r["change_number"]: r for r in s.change.collect()}
    happened = [(r["device_id"], r["event_ts"], "log", str(r["event_id"]), r["mnemonic"]) for r in s.raw.syslog_event.collect()]
    for r in s.raw.interface_metric_5m.where("poll_status in ('timeout', 'partial')").collect():
        happened.append((device_of.get(r["interface_id"]), r["metric_ts"], "failed_poll", r["interface_id"], r["poll_status"]))
    for r in jobs.resolve_change_cis(spark, table_dir).collect():
        change = effective[r["change_number"]]
        happened += [(r["device_id"], change[f"effective_{end}_ts"], f"change_{end}", r["change_number"], change["change_type"]) for end in ("start", "end")]
    happened += [(r["device_id"], r["opened_ts"], "incident", r["incident_number"], severity[r["incident_number"]]) for r in jobs.best_ci_match(spark, table_dir).join(s.incident, "incident_number").collect()]
    happened += [(r["device_id"], r["booted_ts"], "reboot", r["device_id"], None) for r in jobs.find_unplanned_reboots(spark, table_dir).collect()]
    want = set()
    for i in jobs.in_scope_incidents(spark, table_dir).where("resolved_ts is not null").collect():
        for device, ts, kind, ref, detail in happened:
            if device == i["device_id"] and ts and i["opened_ts"] - HOUR <= ts <= max(i["opened_ts"], i["resolved_ts"]) and ref != i["incident_number"]:
                want.add((i["incident_number"], device, i["opened_ts"], ts, kind, ref, detail))
    got = [tuple(r) for r in jobs.build_incident_timelines(spark, table_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_ends_of_timelines(spark):
    opened = dt.datetime(2026, 3, 1, 10)
    at = lambda hours, micros=0: opened + dt.timedelta(hours=hours, microseconds=micros)
    incidents = spark.createDataFrame(
        [("long", "A", opened, at(24 * 70)), ("back", "A", opened, at(-5)), ("open", "A", opened, None), ("other", "B", opened, at(1))],
        "incident_number string, device_id string, opened_ts timestamp_ntz, resolved_ts timestamp_ntz",
    )
    times = [at(-1, -1), at(-1), opened, at(0, 1), at(24 * 30), at(24 * 70), at(24 * 70, 1), None]
    rows = [("A", t, "log", str(i), None) for i, t in enumerate(times)] * 2 + [("A", opened, "incident", "long", "S1"), (None, opened, "log", "x", None)]
    happened = spark.createDataFrame(rows, "device_id string, event_ts timestamp_ntz, event_kind string, event_ref string, event_detail string")
    got = rows_of(timelines.incident_timelines(incidents, happened), ["incident_number", "event_ref"])
    assert got == [("back", "1"), ("back", "2"), ("back", "long"), *(("long", str(i)) for i in range(1, 6))]
    assert timelines.incident_timelines(incidents.limit(0), happened).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _suggested(tickets, names, known) -> list[tuple]:
    """Every word beside every name."""
    distances, out = {}, []
    for number, *texts in tickets:
        words = {w for t in texts if t for w in re.split("[ \t\r\n]+", t.lower()) if w}
        best = {}
        for device, name in names:
            for word in words:
                if abs(len(word) - len(name)) <= 3:
                    if (word, name) not in distances:
                        distances[word, name] = _edits(word, name)
                    best[device] = min(best.get(device, 9), distances[word, name])
        nearest = sorted((n, device) for device, n in best.items() if n <= 3)[:3]
        out += [(number, rank, device, n, device in known) for rank, (n, device) in enumerate(nearest, 1)]
    return sorted(out)


def test_suggestions_from_tables(spark, table_dir):
    s = Staged(spark, table_dir)
    open_numbers = {r["incident_number"] for r in s.incident.collect()} - {r["incident_number"] for r in jobs.best_ci_match(spark, table_dir).collect()}
    tickets = [(r["incident_number"], r["cmdb_ci"], r["short_description"]) for r in s.raw.incident.collect() if r["incident_number"] in open_numbers]
    devices = {r["device_id"] for r in s.raw.device.collect()}
    names = {(r["device_id"], r["hostname"].strip(" ").lower()) for t in (s.raw.device, s.raw.device_export) for r in t.collect() if r["hostname"]}
    assert rows_of(jobs.suggest_incident_devices(spark, table_dir)) == _suggested(tickets, {n for n in names if n[1]}, devices)


def test_suggestions_for_random_words(spark):
    rng = random.Random(5)
    text = lambda low, high: "".join(rng.choices("ab1é", k=rng.randint(low, high)))
    names = [(f"D{i:03}", text(1, 12)) for i in range(150)] + [(f"E{i}", "shared-name") for i in range(9)]
    # Made-up tickets: random words, names with a few characters changed, no text, and a very long word.
    tickets = [(f"T{i:03}", text(1, 14), f"{text(7, 12)}\n {text(9, 15)}\t") for i in range(150)]
    tickets += [("U1", "SHARD-nme", None), ("U2", None, None), ("U3", " ", "b" * 50_000), ("U4", "shared-name", "shared-name"), ("U4", "shared-name", None)]
    rows = spark.createDataFrame(tickets, "incident_number string, cmdb_ci_raw string, short_description string")
    named = spark.createDataFrame(names, "device_id string, name string")
    found = suggestions.suggest_devices(rows, named, spark.createDataFrame([("D001",), ("E0",), ("E0",)], "device_id string"))
    assert rows_of(found) == _suggested(tickets[:-1], names, {"D001", "E0"})
    assert suggestions.suggest_devices(rows, named.limit(0), named.select("device_id")).count() == 0
