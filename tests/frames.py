"""Helpers shared by the tests: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import os

import duckdb

SOURCE_TABLES = (
    "site",
    "device",
    "device_export",
    "interface",
    "interface_metric_5m",
    "device_health_5m",
    "syslog_event",
    "incident",
    "change_request",
    "jira_issue",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table registered as a view."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def rows_of(df, columns=None) -> list[tuple]:
    """Sorted tuples of a Spark DataFrame (NULLs sort first)."""
    cols = columns or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=_sort_key)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return sorted((tuple(r[i] for i in idx) for r in rel.fetchall()), key=_sort_key)


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, e)
                else:
                    assert abs(float(x) - float(y)) <= rel * max(1.0, abs(float(y))), (a, e)
            else:
                assert x == y, (a, e)
