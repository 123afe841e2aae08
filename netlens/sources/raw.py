"""Scans of the raw source tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.sources import deliveries
from netlens.sources.schemas import SOURCE_SCHEMAS


def source_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw table: ``<base_dir>/<name>.<fmt>``."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_source(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema (no inference).

    ``fmt`` is ``parquet`` or ``csv`` (see :mod:`netlens.sources.deliveries`; a
    record that doesn't fit the schema ends the query with an error). Parquet
    scans keep column pruning and filter pushdown because the schema is
    declared up front and matches the files.
    """
    schema = SOURCE_SCHEMAS[name]
    path = source_path(base_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        records = deliveries.typed_records(deliveries.read_fields(spark, path, schema), schema)
        wrong = F.concat(F.lit(f"{path}: a record doesn't fit: "), F.to_json("raw_fields"))
        return records.where(F.when(F.col("bad_columns").isNull(), F.lit(True)).otherwise(F.raise_error(wrong).cast("boolean"))).select(*schema.names)
    raise ValueError(f"unsupported source format: {fmt}")


class Sources:
    """Lazy accessor for the raw tables under one folder.

    ``Sources(spark, base_dir).incident`` reads ``incident`` on first use and
    caches the DataFrame handle (not the data) for reuse inside one plan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.base_dir, name, self.fmt)
        return self._frames[name]
