"""Streaming hourly rollup and performance mart from polls arriving as files.

Polls are read with Structured Streaming (declared schema, file source),
grouped into one-hour tumbling event-time windows per interface with the
batch rollup's aggregates, and emitted in update mode. Each micro-batch's
changed windows are upserted into the stored table on (interface_id,
metric_hour) by ``foreachBatch``; the upsert replaces by key, so a batch
re-run after a failure leaves the same result (exactly-once by idempotency).
Progress lives in the checkpoint folder, so a restart resumes where it left
off without counting a poll twice.

Lateness: the watermark trails the newest event time seen by four hours
(plus one millisecond, so a poll exactly four hours older than the newest
still counts). A window is only dropped once the stream has seen a poll more
than four hours newer than the window's end.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.timeutil import epoch_micros, from_epoch_micros
from netlens.plans import rollup, staging
from netlens.sources.lake import upsert_table
from netlens.sources.schemas import SOURCE_SCHEMAS

LATENESS = "4 hours 1 millisecond"


def read_poll_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw polls from ``source``: a folder that files are added to, or a pattern of files and folders."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["interface_metric_5m"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def hourly_windows(raw_polls: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming hourly aggregates per interface, with the batch rollup's columns."""
    polls = staging.stage_interface_metric(raw_polls).withColumn(
        "_event_time", F.timestamp_micros(epoch_micros("metric_ts"))
    )
    agg = (
        polls.withWatermark("_event_time", lateness)
        .groupBy("interface_id", F.window("_event_time", "1 hour").alias("_w"))
        .agg(*rollup.hourly_aggregates())
    )
    hour = from_epoch_micros(F.unix_micros(F.col("_w.start")))
    return agg.select(
        "interface_id",
        hour.alias("metric_hour"),
        hour.cast("date").alias("metric_date"),
        *rollup.HOURLY_MEASURES,
    )


def run_available(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    timeout_seconds: int | None = None,
) -> None:
    """Send what the stream has now to ``sink`` batch by batch, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def stream_hourly_rollup(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    timeout_seconds: int | None = None,
) -> None:
    """Process every poll file available now into the stored hourly rollup, then stop."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_table(
            spark,
            target,
            batch,
            ["interface_id", "metric_hour"],
            "metric_date",
            os.path.join(work_dir, f"batch-{batch_id}"),
            ["metric_hour", "interface_id"],
            key_determines_partition=True,
        )

    stream = hourly_windows(read_poll_stream(spark, source, max_files_per_trigger))
    run_available(stream, sink, checkpoint, timeout_seconds)


def stream_performance_mart(
    spark: SparkSession,
    source: str,
    inventory: Callable[[], tuple[DataFrame, DataFrame]],
    target: str,
    checkpoint: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    timeout_seconds: int | None = None,
) -> None:
    """Process available poll files into the enriched performance mart.

    ``inventory()`` returns (staged interfaces, device dimension) as static
    tables; it is called per micro-batch so each batch joins the inventory as
    it is when the batch runs. Windows with unknown interface or device drop out.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        interfaces, dimension = inventory()
        enriched = rollup.interface_performance(batch, interfaces, dimension)
        upsert_table(
            spark,
            target,
            enriched,
            ["interface_id", "metric_hour"],
            "metric_date",
            os.path.join(work_dir, f"batch-{batch_id}"),
            ["metric_hour", "interface_id"],
            key_determines_partition=True,
        )

    stream = hourly_windows(read_poll_stream(spark, source, max_files_per_trigger))
    run_available(stream, sink, checkpoint, timeout_seconds)
