"""Forecast of device incidents: what examples know, and how well later hours are ranked."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from frames import rows_of
from pyspark.ml import PipelineModel
from test_jobs import TABLES, _poll, _write

from netlens import jobs
from netlens.plans import incident_risk
from netlens.plans.context import Staged

START = dt.datetime(2026, 3, 3)
SPAN = "incident_number string, device_id string, opened_ts timestamp_ntz"


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def _examples(spark, folder, polls, opened, logs=()):
    s = Staged(spark, _write(spark, folder, TABLES | {"interface_metric_5m": polls, "syslog_event": list(logs), "device_health_5m": []}))
    incidents = spark.createDataFrame([(str(i), "DEV-000001", t) for i, t in enumerate(opened)], SPAN)
    return incident_risk.device_hours(incidents, s.interface, s.polls, s.syslog, s.health)


def test_examples_know_their_hour_and_what_follows(spark, tmp_path):
    polls = [_poll("IF-1", _at(h + 0.5), 10.0 * (h + 1)) for h in (0, 1, 2, 4)] + [_poll("IF-2", _at(9), 1.0)]  # IF-2 isn't monitored
    opened = [_at(2), _at(2.999), _at(4), _at(6)]
    got = rows_of(_examples(spark, tmp_path / "a", polls, opened), ["metric_hour", "had_incident", "utilization", "over_usual_utilization", "rise_of_utilization"])
    assert got == [(_at(0), False, 10.0, 0.0, 0.0), (_at(1), True, 20.0, 10.0, 10.0), (_at(2), False, 30.0, 15.0, 10.0), (_at(4), False, 50.0, 30.0, 20.0)]
    # Nothing from after an hour changes its features.
    logs = [{"event_id": 1, "device_id": "DEV-000001", "event_ts": _at(3), "severity": 0}]
    later = _examples(spark, tmp_path / "b", [*polls, _poll("IF-1", _at(3), 99.0)], [*opened, _at(3)], logs)
    early = ["metric_hour", *incident_risk.FEATURES]
    assert rows_of(later.where("hour(metric_hour) < 3"), early) == rows_of(_examples(spark, tmp_path / "c", polls[:3], opened[:2]), early)


def test_nothing_to_learn_from_gives_equal_scores(spark, tmp_path):
    examples = _examples(spark, tmp_path, [_poll("IF-1", _at(h), 5.0) for h in range(4)], [])
    scores = rows_of(incident_risk.score(incident_risk.train(examples, _at(0)), examples), ["incident_score"])
    assert len(scores) == 4 and len(set(scores)) == 1 and 0 <= scores[0][0] <= 1


def test_later_hours_with_incidents_rank_higher(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(folder):
        pytest.skip("sf0.1 tables not present")
    rows = jobs.predict_device_incidents(spark, folder, str(tmp_path)).collect()
    true, false = ([r["incident_score"] for r in rows if r["had_incident"] is kind] for kind in (True, False))
    above = sum((a > b) + 0.5 * (a == b) for a in true for b in false) / (len(true) * len(false))
    print("pairs ranked right", above, len(true), len(false))
    assert len(true) >= 50 and above >= 0.7
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 2
