"""The incident correlation mart over real tables."""

from __future__ import annotations

from netlens.plans import correlation
from netlens.plans.context import Staged


def test_one_row_per_in_scope_incident(spark, table_dir):
    s = Staged(spark, table_dir)
    scoped = correlation.in_scope_incidents(s.incident, s.device)
    mart = correlation.incident_correlation(s.incident, s.device, s.interface, s.polls, s.syslog, s.change)
    assert mart.count() == scoped.count() == mart.select("incident_number").distinct().count()


def test_incidents_are_not_broadcast(spark, small_dir, capsys):
    s = Staged(spark, small_dir)
    correlation.incident_correlation(s.incident, s.device, s.interface, s.polls, s.syslog, s.change).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [incident_number" in plan and "BroadcastHashJoin [incident_number" not in plan
