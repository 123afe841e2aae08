"""Stored tables: full overwrites, keyed upserts and the lake location.

Tables are parquet folders, optionally partitioned by a date column. A keyed
upsert rewrites only the partitions it touches, through Spark's dynamic
partition overwrite: merged rows are materialised to a staging folder first,
because a table cannot be overwritten while the same job still reads it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

LAKE_FOLDER = "netlens-lake"
#: Doubles that differ by less of their value are the same measurement.
RELATIVE_ERROR = 1e-9


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Only a local-mode session without one
    gets a fresh folder of its own, as tests do.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
        root = tempfile.mkdtemp(prefix="netlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the lake root."""
    return os.path.join(checkpoint_root(spark), LAKE_FOLDER, job, uuid.uuid4().hex)


def temporary_dir(spark: SparkSession, name: str) -> str:
    """A new folder in the shared folder, removed when the application ends."""
    path = new_run_dir(spark, name)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(where)
    files.deleteOnExit(where)
    return path


def store_temporary(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once for the rest of the application and return the written table."""
    path = os.path.join(temporary_dir(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_state(spark: SparkSession, path: str) -> tuple:
    """Size, number and last change of the files at ``path``; it differs once they have changed."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    content = files.getContentSummary(where)
    return content.getLength(), content.getFileCount(), files.getFileStatus(where).getModificationTime()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet table with files has been written at ``path``.

    Any other reason why it can't be read is an error, never an absent table.
    """
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_within: list[str] | None = None,
    mode: str = "overwrite",
    replace_touched_only: bool = False,
) -> None:
    """Write ``df`` as parquet, clustered by ``partition_by`` and sorted within files.

    Partitioning by a date column lets later reads and upserts prune to the
    touched days; sorting within partitions tightens parquet min/max stats.
    Rows are clustered with a rebalance hint rather than a plain repartition:
    adaptive execution splits a large date over several tasks (several files)
    and merges small ones, so one busy day never lands in a single task.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", partition_by)
    if sort_within:
        # The partition column comes first, else Spark sorts once more by it alone.
        out = out.sortWithinPartitions(*([partition_by] if partition_by else []), *sort_within)
    writer = out.write.mode(mode)
    if partition_by and replace_touched_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def merge_rows(existing: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed upsert as a DataFrame: updates replace matching keys, the rest is kept.

    Nothing is deleted: keys only in ``existing`` survive unchanged.
    """
    kept = existing.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*existing.columns))


def _same(kind: str, left: Column, right: Column) -> Column:
    """Equal, NULL to NULL, and sums of doubles also if they were added up in another order."""
    if kind != "double":
        return left.eqNullSafe(right)
    return left.eqNullSafe(right) | F.coalesce(F.abs(left - right) <= RELATIVE_ERROR * F.greatest(F.abs(left), F.abs(right)), F.lit(False))


def compare_rows(existing: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``updates`` with ``changed_columns``: those that differ from the existing row of the key, NULL if there is none."""
    others = [f for f in updates.schema.fields if f.name not in keys]
    old = existing.select(*keys, F.struct(*[f.name for f in others]).alias("_old"))
    differ = [F.when(~_same(f.dataType.simpleString(), F.col(f.name), F.col(f"_old.`{f.name}`")), F.lit(f.name)) for f in others]
    changed = F.when(F.col("_old").isNotNull(), F.array_compact(F.array(*differ)))
    return updates.join(old, keys, "left").select(*updates.columns, changed.alias("changed_columns"))


def upsert_changes(
    spark: SparkSession, path: str, updates: DataFrame, keys: list[str], partition_by: str, sort_within: list[str] | None = None, key_determines_partition: bool = False
) -> tuple[DataFrame, list]:
    """Keyed upsert that leaves rows alone which are stored already.

    Returns the comparison of all updates with the table as it was (see
    :func:`compare_rows`), and the partitions that were rewritten: those with a
    new or different row. Equal updates write nothing.
    """
    existing = spark.read.parquet(path) if table_exists(spark, path) else updates.limit(0)
    compared = store_temporary(compare_rows(existing, updates, keys), "compared-rows")
    changes = compared.where("changed_columns is null or size(changed_columns) > 0").drop("changed_columns")
    if changes.isEmpty():
        return compared, []
    return compared, upsert_table(spark, path, changes, keys, partition_by, temporary_dir(spark, "upsert-work"), sort_within, key_determines_partition)


def upsert_table(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: list[str],
    partition_by: str,
    staging_dir: str,
    sort_within: list[str] | None = None,
    key_determines_partition: bool = False,
) -> list:
    """Merge ``updates`` into the partitioned table at ``path`` on ``keys``.

    Only partitions holding an update, or holding an existing row whose key
    is updated (a key that moved to another date), are rewritten. Returns the
    list of rewritten partition values. An absent table is created.

    ``key_determines_partition``: the partition value is a function of the
    key (an hour key in a date partition, a hash bucket of the key), so no
    key can move and the existing table is read only in the touched
    partitions instead of being searched for moved keys.
    """
    staged_updates = os.path.join(staging_dir, "updates")
    updates.write.mode("overwrite").parquet(staged_updates)
    upd = spark.read.parquet(staged_updates)

    if not table_exists(spark, path):
        write_table(upd, path, partition_by, sort_within)
        return [r[0] for r in upd.select(partition_by).distinct().collect()]

    existing = spark.read.parquet(path)
    touched_rows = upd.select(partition_by)
    if not key_determines_partition:
        touched_rows = touched_rows.union(existing.join(upd.select(*keys), keys, "left_semi").select(partition_by))
    touched = [r[0] for r in touched_rows.distinct().collect()]
    if not touched:
        return []
    in_touched = existing.where(F.col(partition_by).isin(touched))
    merged = merge_rows(in_touched, upd, keys)

    staged_merge = os.path.join(staging_dir, "merged")
    merged.write.mode("overwrite").parquet(staged_merge)
    rows = spark.read.parquet(staged_merge)

    write_table(rows, path, partition_by, sort_within, replace_touched_only=True)
    if not key_determines_partition:
        # A partition whose only keys moved away has no rows to overwrite it with.
        filled = {r[0] for r in rows.select(partition_by).distinct().collect()}
        nothing = rows.drop(partition_by).where(F.lit(False))
        for value in set(touched) - filled:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            nothing.write.mode("overwrite").parquet(os.path.join(path, f"{partition_by}={folder}"))
    where = spark._jvm.org.apache.hadoop.fs.Path(staged_merge)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
    return touched


def upserted_rows(spark: SparkSession, staging_dir: str) -> int:
    """How many rows the upsert that used ``staging_dir`` wrote: inserted and replaced ones."""
    return spark.read.parquet(os.path.join(staging_dir, "updates")).count()


def stored_rows(spark: SparkSession, path: str) -> int:
    """Rows of a stored table; 0 if it is absent."""
    return spark.read.parquet(path).count() if table_exists(spark, path) else 0
