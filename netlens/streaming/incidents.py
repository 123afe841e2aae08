"""Incident correlation kept current from incidents that arrive as files.

Every incident that arrives is matched to a device and gets its context from
the tables as they are stored when its micro-batch runs, then replaces any row
of its number in the mart. Repeating a batch after a failure gives the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.config import DEFAULTS, Params
from netlens.plans import correlation, staging
from netlens.plans.context import Staged
from netlens.sources.lake import store_temporary, upsert_table
from netlens.sources.schemas import SOURCE_SCHEMAS
from netlens.streaming.hourly import run_available


def newest_versions(incidents: DataFrame) -> DataFrame:
    """One row per incident number: of several the one that was closed, resolved or opened last."""
    row = F.struct(*incidents.columns)
    newest = incidents.groupBy("incident_number").agg(F.max_by(row, F.struct("closed_ts", "resolved_ts", "opened_ts")).alias("_newest"))
    return newest.select("_newest.*")


def stream_incident_correlation(
    spark: SparkSession,
    source: str,
    base_dir: str,
    target: str,
    checkpoint: str,
    work_dir: str,
    params: Params = DEFAULTS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process the incident files in ``source`` that are new into the mart at ``target``, then stop.

    The other tables are read from ``base_dir``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = Staged(spark, base_dir)
        arrived = store_temporary(newest_versions(batch), "arrived-incidents")
        scoped = store_temporary(correlation.in_scope_incidents(staging.stage_incident(arrived), s.device, params.severities), "scoped-incidents")
        mart = correlation.incident_correlation(scoped, s.device, s.interface, s.polls, s.syslog, s.change, params, scoped)
        upsert_table(spark, target, mart, ["incident_number"], "opened_date", os.path.join(work_dir, f"batch-{batch_id}"), ["opened_ts"])

    reader = spark.readStream.schema(SOURCE_SCHEMAS["incident"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(source), sink, checkpoint)
