"""Device inventory history: type-2 snapshots, as-of lookup, keyed upsert.

The snapshot versions a device when a tracked column (lifecycle state,
owning team, site) changes between inventory exports. Two equivalent forms:

* ``apply_snapshot``: one run against the stored history and the current
  export, as a scheduled job does after each export;
* ``snapshot_history``: all exports at once with window functions per device
  (each device's partition holds one row per export, so it stays small).

Comparisons are NULL-safe, changes to untracked columns are ignored, and
devices missing from a later export keep their open version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.sources.lake import merge_rows

TRACKED = ("lifecycle_state", "owning_team", "site_code")
SNAPSHOT_COLUMNS = [
    "device_id",
    "hostname",
    "device_class",
    "vendor",
    "site_code",
    "environment",
    "owning_team",
    "lifecycle_state",
    "last_modified_ts",
]
HISTORY_COLUMNS = SNAPSHOT_COLUMNS + ["valid_from", "valid_to"]


def _same_tracked(left: str, right: str):
    return reduce(
        lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in TRACKED]
    )


def snapshot_changes(history: DataFrame | None, current: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The versions that one snapshot run of ``current`` taken at ``run_ts`` opens or closes.

    New devices open a version; a tracked change closes the open version at
    ``run_ts`` and opens a new one. An export from before the newest change in
    the history has been applied already and changes nothing.
    """
    ts = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    still_open = F.lit(None).cast("timestamp_ntz")
    # Rows repeated within one export are copies; keep one per device.
    cur = current.select(*SNAPSHOT_COLUMNS).dropDuplicates(["device_id"])
    if history is None:
        return cur.select(*SNAPSHOT_COLUMNS, ts.alias("valid_from"), still_open.alias("valid_to"))
    newest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if newest is not None and run_ts < newest:
        return history.select(*HISTORY_COLUMNS).where(F.lit(False))
    open_v = history.where(F.col("valid_to").isNull())
    joined = cur.alias("c").join(open_v.alias("o"), F.col("o.device_id") == F.col("c.device_id"), "left")
    known = F.col("o.device_id").isNotNull()
    moved = joined.where(~known | ~_same_tracked("o", "c"))
    closed = moved.where(known).select(*[F.col(f"o.{c}").alias(c) for c in SNAPSHOT_COLUMNS], "o.valid_from", ts.alias("valid_to"))
    opened = moved.select(*[F.col(f"c.{c}").alias(c) for c in SNAPSHOT_COLUMNS], ts.alias("valid_from"), still_open.alias("valid_to"))
    return closed.unionByName(opened)


def apply_snapshot(history: DataFrame | None, current: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The whole history after one snapshot run; versions that it doesn't change are kept."""
    changes = snapshot_changes(history, current, run_ts)
    return changes if history is None else merge_rows(history.select(*HISTORY_COLUMNS), changes, ["device_id", "valid_from"])


def snapshot_history(exports: DataFrame, ts_col: str = "export_ts") -> DataFrame:
    """All snapshot runs at once: one row per version across the ordered exports.

    A version opens at a device's first appearance and whenever a tracked
    column differs from the device's previous appearance (which equals its
    open version, since every change opened a version). ``valid_to`` is the
    next version's ``valid_from``.
    """
    w = Window.partitionBy("device_id").orderBy(ts_col)
    prev = [F.lag(c).over(w) for c in TRACKED]
    first = F.lag(ts_col).over(w).isNull()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(p) for c, p in zip(TRACKED, prev)])
    rows = exports.select(*SNAPSHOT_COLUMNS, ts_col).dropDuplicates(["device_id", ts_col])
    starts = rows.withColumn("_open", first | ~same).where("_open")
    w2 = Window.partitionBy("device_id").orderBy(ts_col)
    return starts.select(
        *SNAPSHOT_COLUMNS,
        F.col(ts_col).alias("valid_from"),
        F.lead(ts_col).over(w2).alias("valid_to"),
    )


def stored_versions(opened: DataFrame) -> DataFrame:
    """The history from the versions that were opened: each is valid until the next one of its device."""
    until = F.lead("valid_from").over(Window.partitionBy("device_id").orderBy("valid_from"))
    return opened.select(*SNAPSHOT_COLUMNS, "valid_from", until.alias("valid_to"))


def as_of(incidents: DataFrame, history: DataFrame, ts_col: str = "opened_ts") -> DataFrame:
    """Each incident with the version of its device valid at ``ts_col`` (NULLs when none).

    Versions of a device do not overlap, so at most one qualifies; the join is
    an equi-join on device_id with the validity range as a residual.
    """
    v = history.select(
        "device_id",
        F.col("valid_from").alias("_vf"),
        F.col("valid_to").alias("_vt"),
        "owning_team",
        "lifecycle_state",
        "site_code",
    )
    cond = (
        (F.col("i.device_id") == F.col("v.device_id"))
        & (F.col("v._vf") <= F.col(f"i.{ts_col}"))
        & (F.col("v._vt").isNull() | (F.col(f"i.{ts_col}") < F.col("v._vt")))
    )
    return incidents.alias("i").join(v.alias("v"), cond, "left").select(
        "i.*", "v.owning_team", "v.lifecycle_state", "v.site_code", F.col("v._vf").alias("valid_from")
    )
