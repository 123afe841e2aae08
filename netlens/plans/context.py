"""Lazy staged views over one folder of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from netlens.plans import staging
from netlens.sources.raw import Sources


class Staged:
    """Raw and staged DataFrames of one source folder, built on first use.

    Nothing is read until a DataFrame is used; every attribute is a lazy plan,
    so Catalyst still prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.raw = Sources(spark, base_dir, fmt)

    @cached_property
    def site(self) -> DataFrame:
        return staging.stage_site(self.raw.site)

    @cached_property
    def device(self) -> DataFrame:
        return staging.stage_device(self.raw.device)

    @cached_property
    def interface(self) -> DataFrame:
        return staging.stage_interface(self.raw.interface)

    @cached_property
    def polls(self) -> DataFrame:
        return staging.stage_interface_metric(self.raw.interface_metric_5m)

    @cached_property
    def health(self) -> DataFrame:
        return staging.stage_device_health(self.raw.device_health_5m)

    @cached_property
    def syslog(self) -> DataFrame:
        return staging.stage_syslog_event(self.raw.syslog_event)

    @cached_property
    def incident(self) -> DataFrame:
        return staging.stage_incident(self.raw.incident)

    @cached_property
    def change(self) -> DataFrame:
        return staging.stage_change_request(self.raw.change_request)

    @cached_property
    def issue(self) -> DataFrame:
        return staging.stage_jira_issue(self.raw.jira_issue)

    def model(self, name: str) -> DataFrame:
        """A staging model by its name, e.g. ``stage_incident``."""
        table, fn = staging.STAGING_MODELS[name]
        return fn(getattr(self.raw, table))
