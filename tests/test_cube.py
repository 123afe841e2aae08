"""The stored metric cube against metrics computed from the mart itself."""

from __future__ import annotations

from itertools import combinations

import pytest
from frames import assert_rows_equal, rows_of
from pyspark.sql import functions as F

from netlens import jobs
from netlens.plans import correlation, cube, metrics

REQUESTS = [["incident_severity"], ["site_region", "opened_date"], ["device_class"], [], list(cube.SLICES)]


def test_cube_answers_requests_like_the_mart_and_is_built_once(spark, table_dir, tmp_path, monkeypatch, capsys):
    builds, build = [], correlation.incident_correlation
    monkeypatch.setattr(correlation, "incident_correlation", lambda *a: builds.append(a) or build(*a))
    stored = jobs.build_metric_cube(spark, table_dir, str(tmp_path))
    mart, dim = jobs.correlation_mart(spark, table_dir), jobs.device_dimension(spark, table_dir)
    for by in REQUESTS:
        want = metrics.query_metrics(mart, list(cube.METRICS), by, dimension=dim)
        want = want.where("incident_count > 0")  # without incidents there is no total
        assert_rows_equal(rows_of(cube.query_cube(stored, list(cube.METRICS), by).where("incident_count > 0")), rows_of(want))
    chosen = F.col("incident_severity") == "S1"
    want = metrics.query_metrics(mart, ["mean_time_to_resolve"], ["owning_team"], chosen, dim)
    request = cube.query_cube(stored, ["mean_time_to_resolve"], ["owning_team"], chosen, ("incident_severity",))
    assert_rows_equal(rows_of(request), rows_of(want))
    request.explain("formatted")
    assert any("PartitionFilters" in line and "incident_severity,owning_team" in line for line in capsys.readouterr().out.splitlines())
    assert len(builds) <= 1
    counts = {r[0]: tuple(r[1:]) for r in stored.groupBy("slices").agg(*[F.sum(m) for m in cube.SUMS]).collect()}
    names = {cube.level(some) for n in range(7) for some in combinations(cube.SLICES, n)}
    assert (counts.keys() == names and len(set(counts.values())) == 1) or not counts
    assert stored.groupBy("slices", *cube.SLICES).count().where("count > 1").isEmpty()


def test_unknown_slices_are_refused():
    assert cube.level(["owning_team", "opened_date"]) == "opened_date,owning_team"
    with pytest.raises(ValueError):
        cube.level(["vendor"])
