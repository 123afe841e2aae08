"""Interface polls stored as they are delivered, and hourly tables that follow however late polls come.

Polls lie in folders by the date they were taken and the delivery that brought
them, so a job reads only the dates it needs and a repeated delivery replaces
its own files. A delivery names the hours to repair: the (interface, hour) pairs
of its polls are computed again over all polls stored for them, and no other
stored hour changes. This needs no limit on lateness, unlike a refresh that
always computes the newest hours again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from netlens.functions.timeutil import truncate_hour
from netlens.plans import rollup, staging
from netlens.sources.lake import store_temporary, stored_rows, table_exists, temporary_dir, upsert_table, upserted_rows
from netlens.sources.schemas import SOURCE_SCHEMAS

POLLS = "interface_metric_5m"
TABLES = ("interface_hourly", "interface_performance")
LANDED_SCHEMA = StructType([*SOURCE_SCHEMAS[POLLS].fields, StructField("metric_date", DateType()), StructField("delivery", StringType())])
LOG_SCHEMA = "delivery string, table_name string, hours_inserted long, hours_repaired long, hours_stored long"


def land_polls(raw_polls: DataFrame, path: str, delivery: str) -> None:
    """Add the polls of one delivery to the landing table at ``path``, repeated rows included.

    Landing it again replaces its rows. Every poll needs a time.
    """
    rows = raw_polls.select(*SOURCE_SCHEMAS[POLLS].names, F.col("metric_ts").cast("date").alias("metric_date"), F.lit(delivery).alias("delivery"))
    rows = rows.hint("rebalance", "metric_date").sortWithinPartitions("metric_date", "delivery", "metric_ts")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("metric_date", "delivery").parquet(path)


def landed_polls(spark: SparkSession, path: str) -> DataFrame:
    """Staged polls of the landing table; filters on ``metric_date`` choose the folders that are read."""
    return staging.stage_interface_metric(spark.read.schema(LANDED_SCHEMA).parquet(path))


def _touched(spark: SparkSession, path: str, delivery: str) -> tuple[DataFrame, list]:
    """The (interface_id, metric_hour) pairs of a landed delivery and the dates they lie on."""
    own = spark.read.schema(LANDED_SCHEMA).parquet(path).where(F.col("delivery") == delivery)
    pairs = store_temporary(own.select("interface_id", truncate_hour("metric_ts").alias("metric_hour")).distinct(), "touched-pairs")
    return pairs, [row[0] for row in pairs.select(F.col("metric_hour").cast("date")).distinct().collect()]


def touched_hours(polls: DataFrame, pairs: DataFrame, dates: list) -> DataFrame:
    """The hourly rollup of ``pairs``, which are distinct, over landed polls, of which only ``dates`` are read.

    Polls of hours that no pair has are dropped first. The others are added up
    before they meet the pairs, so hours are shuffled and not single polls.
    """
    hours = F.broadcast(pairs.select("metric_hour").distinct())
    own = polls.where(F.col("metric_date").isin(dates)).withColumn("metric_hour", truncate_hour("metric_ts")).join(hours, "metric_hour", "left_semi")
    return rollup.interface_hourly(own).join(pairs, ["interface_id", "metric_hour"]).select(*rollup.HOURLY_COLUMNS)


def applied_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """What each applied delivery changed, a row for each hourly table."""
    log = os.path.join(store, "deliveries")
    return spark.read.schema(LOG_SCHEMA).parquet(log) if table_exists(spark, log) else spark.createDataFrame([], LOG_SCHEMA)


def apply_delivery(spark: SparkSession, store: str, delivery: str, raw_polls: DataFrame, staged_interfaces: DataFrame, dimension: DataFrame) -> None:
    """Land one delivery and bring the hourly tables in ``store`` up to date with it.

    A delivery that the log lists is left alone. One that was cut off has no log
    entry yet; applied again it gives the same tables, but hours that it had
    stored before count as repaired.
    """
    if not applied_deliveries(spark, store).where(F.col("delivery") == delivery).isEmpty():
        return
    landed = os.path.join(store, "polls")
    land_polls(raw_polls, landed, delivery)
    pairs, dates = _touched(spark, landed, delivery)
    hourly = store_temporary(touched_hours(landed_polls(spark, landed), pairs, dates), "touched-hours")
    updates = {TABLES[0]: hourly, TABLES[1]: rollup.interface_performance(hourly, staged_interfaces, dimension)}
    rows = []
    for name, changed in updates.items():
        target, work = os.path.join(store, name), temporary_dir(spark, "delivery-work")
        before = stored_rows(spark, target)
        upsert_table(spark, target, changed, ["interface_id", "metric_hour"], "metric_date", work, ["metric_hour", "interface_id"], key_determines_partition=True)
        after, n = stored_rows(spark, target), upserted_rows(spark, work)
        rows.append((delivery, name, after - before, n - (after - before), after))
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(store, "deliveries"))
