"""The custom operators against brute-force evaluation on small built rows."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from netlens.operators.containment import containment_join
from netlens.operators.interval_agg import interval_aggregate
from netlens.operators.window_agg import Measure, window_aggregate


def _like_contains(text: str, needle: str) -> bool:
    body = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in needle)
    return re.search(body, text, re.DOTALL) is not None


def test_containment_join_equals_like(spark):
    rng = random.Random(7)
    alphabet = "ab-_%\\ "
    texts = [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    texts += [(100, None), (101, "")]
    needles = [(j, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 4)))) for j in range(40)]
    needles += [(200, None), (201, ""), (202, "%"), (203, "_"), (204, "a")]
    t = spark.createDataFrame(texts, "tid int, text string")
    n = spark.createDataFrame(needles, "nid int, needle string")
    got = sorted(tuple(r) for r in containment_join(t, ["tid"], "text", n, ["nid"], "needle").collect())
    want = sorted(
        (i, j)
        for i, text in texts
        for j, needle in needles
        if text is not None and needle is not None and _like_contains(text, needle)
    )
    assert got == want


def test_containment_join_keeps_repeated_ids(spark):
    t = spark.createDataFrame([(1, "x-host-1 y"), (1, "x-host-1 y")], "tid int, text string")
    n = spark.createDataFrame([("h", "host-1"), ("h2", "host-1")], "nid string, needle string")
    assert containment_join(t, ["tid"], "text", n, ["nid"], "needle").count() == 4


T0 = dt.datetime(2026, 3, 2, 0, 0)


def _events(rng, keys, n):
    rows = []
    for _ in range(n):
        k = rng.choice(keys)
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 6 * 3600), microseconds=rng.choice([0, 1, 999_999]))
        rows.append((k, ts, rng.choice([None, 1.0, 2.5, 7.0, 100.0])))
    rows.append((None, T0, 1.0))
    rows.append(("k1", None, 1.0))
    return rows


def test_window_aggregate_equals_direct_filter(spark):
    rng = random.Random(3)
    # "k1" is hot: most events and most windows land on it.
    keys = ["k1"] * 8 + ["k2", "k3"]
    events = _events(rng, keys, 3000)
    windows = []
    for w in range(80):
        k = rng.choice(keys + ["k4"])
        end = T0 + dt.timedelta(seconds=rng.randint(0, 7 * 3600), microseconds=rng.choice([0, 5]))
        start = end - dt.timedelta(seconds=rng.choice([1, 29, 30, 299, 3600, 7200, 3 * 3600 + 17]))
        windows.append((w, k, start, end))
    windows.append((900, "k1", T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2)))
    ev = spark.createDataFrame(events, "k string, ts timestamp_ntz, v double")
    wi = spark.createDataFrame(windows, "wid int, k string, ws timestamp_ntz, we timestamp_ntz")
    measures = [
        Measure("n", "count", F.lit(1)),
        Measure("nv", "count", F.col("v")),
        Measure("s", "sum", F.col("v")),
        Measure("mx", "max", F.col("v")),
        Measure("mn", "min", F.col("v")),
    ]
    out = window_aggregate(
        ev, wi, key=["k"], event_ts="ts", window_id=["wid"], window_start="ws", window_end="we", measures=measures
    )
    got = {r["wid"]: (r["n"], r["nv"], r["s"], r["mx"], r["mn"]) for r in out.collect()}
    want = {}
    for wid, k, ws, we in windows:
        inside = [v for kk, ts, v in events if kk == k and ts is not None and ws <= ts < we]
        if not inside:
            continue
        vals = [v for v in inside if v is not None]
        want[wid] = (
            len(inside),
            len(vals),
            sum(vals) if vals else None,
            max(vals) if vals else None,
            min(vals) if vals else None,
        )
    assert got.keys() == want.keys()
    for wid, row in want.items():
        g = got[wid]
        assert g[:2] == row[:2]
        assert (g[2] is None and row[2] is None) or abs(g[2] - row[2]) < 1e-9
        assert g[3:] == row[3:]


def test_interval_aggregate_equals_direct_filter(spark):
    rng = random.Random(11)
    keys = ["d1"] * 6 + ["d2", "d3"]
    intervals = []
    for c in range(120):
        k = rng.choice(keys)
        start = T0 + dt.timedelta(seconds=rng.randint(0, 3 * 86400))
        length = dt.timedelta(seconds=rng.choice([0, 1, 59, 1800, 3600 * 5 + 3, 86400 * 2 + 11]))
        end = start + length
        intervals.append((k, f"CHG{c:04d}", start, end if rng.random() > 0.05 else None))
    points = []
    for p in range(300):
        k = rng.choice(keys + ["d9"])
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 4 * 86400))
        points.append((p, k, ts))
    # Points exactly on interval bounds (both bounds are inclusive).
    for i, (k, _, start, end) in enumerate(intervals[:10]):
        points.append((1000 + i, k, start))
        if end is not None:
            points.append((2000 + i, k, end))
    iv = spark.createDataFrame(intervals, "k string, cid string, a timestamp_ntz, b timestamp_ntz")
    pt = spark.createDataFrame(points, "pid int, k string, ts timestamp_ntz")
    out = interval_aggregate(
        pt,
        iv,
        key=["k"],
        point_id=["pid"],
        point_ts="ts",
        interval_start="a",
        interval_end="b",
        measures=[Measure("n", "count", F.lit(1)), Measure("last", "max", F.col("cid"))],
    )
    got = {r["pid"]: (r["n"], r["last"]) for r in out.collect()}
    want = {}
    for pid, k, ts in points:
        hit = [cid for kk, cid, a, b in intervals if kk == k and b is not None and a <= ts <= b]
        if hit:
            want[pid] = (len(hit), max(hit))
    assert got == want


def test_buckets_of_windows_and_intervals_are_not_broadcast(spark, capsys):
    rows = spark.createDataFrame([("k", T0, T0 + dt.timedelta(hours=4))], "k string, a timestamp_ntz, b timestamp_ntz")
    count = [Measure("n", "count", F.lit(1))]
    windows = rows.select(F.lit(1).alias("w"), "k", "a", "b")
    window_aggregate(rows.select("k", "a"), windows, key=["k"], event_ts="a", window_id=["w"], window_start="a", window_end="b", measures=count).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
    points = rows.select(F.lit(1).alias("p"), "k", "a")
    interval_aggregate(points, rows, key=["k"], point_id=["p"], point_ts="a", interval_start="a", interval_end="b", measures=count).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
