"""One stored summary that answers many requests for incident metrics.

Incidents are summed once per combination of all slices. Every subset of the
slices is a level of the cube, made from those sums and stored in a folder of
its own. A request reads the level of the slices it groups and filters by. Only
sums are added up further; ratios are formed last, so they are never averages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.plans.metrics import SIMPLE, needed_simple, with_device_attributes, with_ratios

SLICES = ("opened_date", "incident_severity", "assignment_group", "site_region", "device_class", "owning_team")
SUMS = ("incident_count", "resolved_incident_count", "total_minutes_to_resolve", "incidents_during_change_window")
METRICS = (*SUMS[:3], "mean_time_to_resolve", "pct_incidents_during_change_window", SUMS[3])
TOTAL = "total"
CUBE_SCHEMA = f"""
    opened_date date, {", ".join(f"{c} string" for c in SLICES[1:])},
    {", ".join(f"{m} {'long' if m in SUMS else 'double'}" for m in METRICS)}, slices string
"""


def level(slices: list[str] | tuple[str, ...]) -> str:
    """The name of a subset of the slices: in their order, joined by commas."""
    unknown = set(slices) - set(SLICES)
    if unknown:
        raise ValueError(f"the cube has no slices {sorted(unknown)}")
    return ",".join(s for s in SLICES if s in slices) or TOTAL


def build_cube(mart: DataFrame, dimension: DataFrame) -> DataFrame:
    """All METRICS of the incident mart for every subset of SLICES and each combination of its values.

    ``slices`` names the subset. Slices outside it are NULL; inside it NULL is a
    value like any other.
    """
    finest = with_device_attributes(mart, dimension, list(SLICES)).groupBy(*SLICES).agg(*[SIMPLE[m]().alias(m) for m in SUMS])
    levels = finest.cube(*SLICES).agg(F.grouping_id().alias("_absent"), *[F.sum(m).alias(m) for m in SUMS])
    present = [F.when(F.col("_absent").bitwiseAND(1 << i) == 0, F.lit(s)) for i, s in enumerate(reversed(SLICES))]
    name = F.array_join(F.array(*reversed(present)), ",")
    levels = levels.withColumn("slices", F.when(name == "", F.lit(TOTAL)).otherwise(name))
    return with_ratios(levels, list(METRICS), ["slices", *SLICES])


def write_cube(cube: DataFrame, path: str) -> None:
    """Store a cube by level, in place of any before."""
    cube.hint("rebalance", "slices").write.mode("overwrite").partitionBy("slices").parquet(path)


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """A stored cube; filters on ``slices`` choose the folders that are read."""
    return spark.read.schema(CUBE_SCHEMA).parquet(path).select("slices", *SLICES, *METRICS)


def query_cube(cube: DataFrame, metrics: list[str], by: list[str], where: Column | None = None, where_slices: tuple[str, ...] = ()) -> DataFrame:
    """Group by slices and compute metrics, as ``query_metrics`` does from the mart.

    ``where`` filters on ``where_slices``; the level that has these too is read
    and summed up.
    """
    rows = cube.where(F.col("slices") == level([*by, *where_slices]))
    if where is not None:
        rows = rows.where(where)
    return with_ratios(rows.groupBy(*by).agg(*[F.sum(m).alias(m) for m in needed_simple(metrics)]), metrics, by)
