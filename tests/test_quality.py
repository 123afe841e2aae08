"""Data tests, the resolution gate and freshness against direct counts."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import duck

from netlens.operators.quality import Check, run_checks
from netlens.plans import checks, resolver
from netlens.plans.context import Staged


def _failures(results) -> dict[str, int]:
    return {r["test_name"]: r["failures"] for r in results.collect()}


def test_row_level_and_key_tests_match_sql(spark, table_dir):
    s = Staged(spark, table_dir)
    con = duck(table_dir)
    rel = {"interface_metric_5m": s.raw.interface_metric_5m, "incident": s.raw.incident, "device": s.raw.device,
           "site": s.raw.site, "interface": s.raw.interface}
    tests = [
        Check("not_null", "interface_metric_5m", ("poll_status",)),
        Check("accepted_values", "interface_metric_5m", ("poll_status",), values=checks.POLL_STATUSES),
        Check("accepted_range", "interface_metric_5m", ("utilization_pct_out",), min_value=0, max_value=100),
        Check("unique", "interface", ("interface_id",)),
        Check("unique_combination", "interface_metric_5m", ("interface_id", "metric_ts")),
        Check("relationships", "device", ("site_code",), parent="site", parent_column="site_code"),
        Check("accepted_values", "incident", ("severity",), values=checks.INCIDENT_SEVERITIES),
    ]
    got = _failures(run_checks(rel, tests))

    def q(sql: str) -> int:
        return con.sql(sql).fetchall()[0][0]

    want = {
        tests[0].test_name: q("select count(*) from interface_metric_5m where poll_status is null"),
        tests[1].test_name: q(
            "select count(*) from interface_metric_5m where poll_status not in ('ok', 'timeout', 'partial')"
        ),
        tests[2].test_name: q(
            "select count(*) from interface_metric_5m where utilization_pct_out < 0 or utilization_pct_out > 100"
        ),
        tests[3].test_name: q(
            "select count(*) from (select interface_id from interface where interface_id is not null "
            "group by 1 having count(*) > 1)"
        ),
        tests[4].test_name: q(
            "select count(*) from (select interface_id, metric_ts from interface_metric_5m "
            "group by all having count(*) > 1)"
        ),
        tests[5].test_name: q(
            "select count(*) from device d where site_code is not null "
            "and not exists (select 1 from site s where s.site_code = d.site_code)"
        ),
        tests[6].test_name: q("select count(*) from incident where severity not in ('S1', 'S2', 'S3', 'S4')"),
    }
    assert got == want


def test_every_declared_test_is_evaluated_once(spark, small_dir):
    names = [c.test_name for c in checks.ALL_DECLARED_CHECKS]
    assert len(names) == len(set(names)) == 73


def test_resolution_gate(spark):
    rows = [("INC1", "DEV-1"), ("INC2", "DEV-2"), ("INC3", "DEV-3"), ("INC4", "DEV-4"), ("INC5", None)]
    df = spark.createDataFrame(rows, "incident_number string, device_id string")
    assert checks.resolution_rate_gate(df).count() == 0  # exactly 0.80 passes
    failing = checks.resolution_rate_gate(df.where("incident_number <> 'INC1'")).collect()
    assert [round(r["actual_resolution_rate"], 2) for r in failing] == [0.75]
    assert checks.resolution_rate_gate(df.where("false")).count() == 1
    with pytest.raises(checks.ResolutionRateTooLow):
        checks.enforce_resolution_rate(df.where("incident_number <> 'INC1'"))


def test_four_rule_resolver_rate_is_below_five_rule(spark, small_dir):
    s = Staged(spark, small_dir)
    five = resolver.resolve_incidents(s.incident, s.device).where("is_resolved").count()
    four = resolver.resolve_incidents(s.incident, s.device, resolver.FOUR_TIERS).where("is_resolved").count()
    assert four <= five


def test_freshness_thresholds(spark):
    t = dt.datetime(2026, 3, 16, 12, 0, 0)
    schema_m = "metric_ts timestamp_ntz"
    tables = {
        "interface_metric_5m": spark.createDataFrame([(t - dt.timedelta(hours=12),)], schema_m),
        "device_health_5m": spark.createDataFrame([(t - dt.timedelta(hours=12, seconds=1),)], schema_m),
        "syslog_event": spark.createDataFrame([(None,)], "event_ts timestamp_ntz"),
    }
    got = {r["source_name"]: (r["age_seconds"], r["status"]) for r in checks.freshness(tables, t).collect()}
    assert got == {
        "interface_metric_5m": (43200, "pass"),
        "device_health_5m": (43201, "warn"),
        "syslog_event": (None, "error"),
    }
