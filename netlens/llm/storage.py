"""Intermediate data in the folder that all executors share.

Steps that are read more than once, or that feed a loop, are written as
Parquet under ``spark.checkpoint.dir``. A lost executor then costs a re-read
and not a re-run. The folders are removed when the application ends.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from netlens.sources.lake import store_temporary as stored
from netlens.sources.lake import temporary_dir as scratch_dir

__all__ = ["scratch_dir", "stored", "write_shared_file"]


def write_shared_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Write one small file to the shared folder and return its path."""
    path = os.path.join(scratch_dir(spark, "files"), name)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = where.getFileSystem(spark._jsc.hadoopConfiguration()).create(where, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return path
