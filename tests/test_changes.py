"""Upserts and revisions that write only what is new or differs. All rows are made up for the test."""

from __future__ import annotations

import os

from frames import rows_of
from pyspark.sql import functions as F
from test_jobs import EXPECTED, MART, TABLES, _ago, _poll, _write

from netlens.plans import correlation, incremental
from netlens.plans.context import Staged
from netlens.sources.lake import upsert_changes, write_table


def _files(path) -> set[str]:
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_upsert_rewrites_only_buckets_with_a_difference(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(40).select(F.col("id").alias("k"), (F.col("id") / 3).alias("v"), F.lit(None).cast("string").alias("t"), (F.col("id") % 8).alias("bucket"))
    write_table(rows, path, "bucket")
    before = _files(path)
    _, touched = upsert_changes(spark, path, rows.withColumn("v", F.col("v") * (1 + 1e-12)), ["k"], "bucket", key_determines_partition=True)
    assert touched == [] and _files(path) == before
    one = rows.withColumn("t", F.when(F.col("k") == 11, "new"))
    compared, touched = upsert_changes(spark, path, one.union(one.limit(1).selectExpr("99L", "0.5D", "t", "3L")), ["k"], "bucket", key_determines_partition=True)
    assert touched == [3] and {f for f in before if "bucket=3" not in f} == {f for f in _files(path) if "bucket=3" not in f}
    assert rows_of(compared.where("changed_columns is null or size(changed_columns) > 0"), ["k", "changed_columns"]) == [(11, ["t"]), (99, None)]
    assert spark.read.parquet(path).count() == 41 and spark.read.parquet(path).where("t = 'new'").first()["k"] == 11


def _mart(spark, folder, **tables):
    s = Staged(spark, _write(spark, folder, TABLES | tables))
    return correlation.incident_correlation(s.incident, s.device, s.interface, s.polls, s.syslog, s.change)


def test_revision_follows_late_telemetry_and_resolutions(spark, tmp_path):
    store, polls = str(tmp_path / "mart"), TABLES["interface_metric_5m"]
    opened = [TABLES["incident"][0] | {"resolved_ts": None}]
    late = [{"incident_number": "INC7", "opened_ts": _ago(2000), "severity": "S2", "cmdb_ci": "DEV-000002"}]
    log = incremental.revise_incident_correlation(spark, _mart(spark, tmp_path / "a", incident=opened, interface_metric_5m=polls[:1]), store)
    assert rows_of(log) == [("INC1", "inserted", [])]
    everything = _mart(spark, tmp_path / "b", incident=TABLES["incident"] + late)
    changed = ["resolved_ts", "minutes_to_resolve", "is_open", "avg_util_out_prior_window", "peak_util_out_prior_window", "errors_prior_window", "failed_polls_prior_window", "had_elevated_utilization"]
    assert rows_of(incremental.revise_incident_correlation(spark, everything, store)) == [("INC1", "updated", changed), ("INC7", "inserted", [])]
    assert rows_of(spark.read.parquet(store).where("incident_number = 'INC1'"), MART) == EXPECTED
    before = _files(store)
    assert rows_of(incremental.revise_incident_correlation(spark, everything, store)) == [("INC1", "unchanged", []), ("INC7", "unchanged", [])]
    more = _mart(spark, tmp_path / "c", incident=TABLES["incident"] + late, interface_metric_5m=[*polls, _poll("IF-1", _ago(3), 95.0)])
    assert [r[1] for r in rows_of(incremental.revise_incident_correlation(spark, more, store))] == ["updated", "unchanged"]
    assert len(before & _files(store)) == 1  # only the day of INC1 was written again
