"""Device history, as-of lookup and the keyed upsert against brute force."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from frames import rows_of
from pyspark.sql import functions as F

from netlens.plans import incremental, inventory
from netlens.plans.context import Staged
from netlens.sources.lake import merge_rows, upsert_table, write_table


def _brute_history(exports):
    """Versions by walking each device's exports in time order."""
    by_device = {}
    for r in sorted(exports, key=lambda r: (r["device_id"], r["export_ts"])):
        by_device.setdefault(r["device_id"], []).append(r)
    out = set()
    for dev, rows in by_device.items():
        opens = []
        last = None
        for r in rows:
            tracked = tuple(r[c] for c in inventory.TRACKED)
            if last is None or tracked != last:
                opens.append(r["export_ts"])
            last = tracked
        for i, ts in enumerate(opens):
            out.add((dev, ts, opens[i + 1] if i + 1 < len(opens) else None))
    return out


def test_history_all_at_once_equals_brute_force(spark, table_dir):
    exports = Staged(spark, table_dir).raw.device_export.dropDuplicates(["device_id", "export_ts"])
    got = {tuple(r) for r in inventory.snapshot_history(exports).select("device_id", "valid_from", "valid_to").collect()}
    assert got == _brute_history(exports.collect())


def test_run_by_run_snapshots_equal_all_at_once(spark, small_dir):
    exports = Staged(spark, small_dir).raw.device_export
    times = [r[0] for r in exports.select("export_ts").distinct().orderBy("export_ts").collect()]
    history = None
    folder = tempfile.mkdtemp(prefix="netlens-history-")
    for i, ts in enumerate(times):
        current = exports.where(F.col("export_ts") == F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz"))
        path = os.path.join(folder, str(i))
        write_table(inventory.apply_snapshot(history, current, ts), path)
        history = spark.read.parquet(path)
    cols = inventory.HISTORY_COLUMNS
    assert rows_of(history, cols) == rows_of(inventory.snapshot_history(exports), cols)
    # Applying any export again changes nothing.
    for ts in times:
        current = exports.where(F.col("export_ts") == F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz"))
        assert rows_of(inventory.apply_snapshot(history, current, ts), cols) == rows_of(history, cols)


def test_stored_history_only_grows(spark, small_dir, tmp_path):
    exports, target = Staged(spark, small_dir).raw.device_export, str(tmp_path / "history")
    times = [r[0] for r in exports.select("export_ts").distinct().orderBy("export_ts").collect()]

    def apply(ts):
        current = exports.where(F.col("export_ts") == F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz"))
        incremental.refresh_device_history(spark, current, ts, target, str(tmp_path / "work"))

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "history").rglob("*.parquet")}

    for ts in times:
        before = files()
        apply(ts)
        assert before.items() <= files().items()
    want = rows_of(inventory.snapshot_history(exports))
    assert rows_of(incremental.device_history(spark, target)) == want
    for ts in (times[0], times[-1]):  # applied already
        apply(ts)
        assert rows_of(incremental.device_history(spark, target)) == want
    incremental.load_device_history(exports, target)
    assert rows_of(incremental.device_history(spark, target)) == want


def test_as_of_picks_the_version_valid_at_opening(spark):
    t = dt.datetime(2026, 3, 1)
    history = spark.createDataFrame(
        [
            ("D1", "team-a", "active", "S1", t, t + dt.timedelta(days=2)),
            ("D1", "team-b", "active", "S1", t + dt.timedelta(days=2), None),
        ],
        "device_id string, owning_team string, lifecycle_state string, site_code string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    incidents = spark.createDataFrame(
        [
            ("I1", "D1", t - dt.timedelta(hours=1)),
            ("I2", "D1", t),
            ("I3", "D1", t + dt.timedelta(days=2) - dt.timedelta(microseconds=1)),
            ("I4", "D1", t + dt.timedelta(days=2)),
            ("I5", "D9", t + dt.timedelta(days=3)),
        ],
        "incident_number string, device_id string, opened_ts timestamp_ntz",
    )
    got = {r["incident_number"]: r["owning_team"] for r in inventory.as_of(incidents, history).collect()}
    assert got == {"I1": None, "I2": "team-a", "I3": "team-a", "I4": "team-b", "I5": None}


def test_upsert_replaces_inserts_and_keeps(spark):
    folder = tempfile.mkdtemp(prefix="netlens-upsert-")
    target = os.path.join(folder, "t")
    schema = "k string, v int, p int"
    write_table(spark.createDataFrame([("a", 1, 0), ("b", 2, 0), ("c", 3, 1)], schema), target, "p")
    updates = spark.createDataFrame([("b", 20, 1), ("d", 4, 2)], schema)
    touched = upsert_table(spark, target, updates, ["k"], "p", os.path.join(folder, "w1"))
    assert sorted(touched) == [0, 1, 2]
    want = [("a", 1, 0), ("b", 20, 1), ("c", 3, 1), ("d", 4, 2)]
    assert rows_of(spark.read.parquet(target), ["k", "v", "p"]) == want
    upsert_table(spark, target, updates, ["k"], "p", os.path.join(folder, "w2"))
    assert rows_of(spark.read.parquet(target), ["k", "v", "p"]) == want


def test_merge_rows_deletes_nothing(spark):
    existing = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 3)], "k string, v int")
    assert rows_of(merge_rows(existing, updates, ["k"])) == [("a", 1), ("b", 3)]


def test_upsert_moves_the_only_row_of_a_partition(spark):
    folder = tempfile.mkdtemp(prefix="netlens-upsert-")
    target = os.path.join(folder, "t")
    schema = "k string, v int, p date"
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    write_table(spark.createDataFrame([("a", 1, first), ("b", 2, second)], schema), target, "p")
    upsert_table(spark, target, spark.createDataFrame([("a", 3, second)], schema), ["k"], "p", os.path.join(folder, "w"))
    assert rows_of(spark.read.parquet(target), ["k", "v", "p"]) == [("a", 3, second), ("b", 2, second)]
