"""Column profiles: rows, NULLs and exact distinct values of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

#: Longer values are told apart by their hash, so texts aren't shuffled whole.
LONGEST = 64


def _comparable(field: StructField) -> Column:
    """A column's value as text; different values have different texts."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value = value + F.lit(0.0)  # -0.0 equals 0.0
    text = value.cast("string")
    return F.when(F.length(text) > LONGEST, F.sha2(text, 256)).otherwise(text)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, row_count, null_count and distinct_count (non-NULL, exact) of every column.

    Values are counted for all columns of a table in one pass and merged before
    the shuffle, so a value that fills half a column is one row per task. Tables
    of columns with nested types aren't supported.
    """
    counts = []
    for name, df in tables.items():
        values = df.select(F.posexplode(F.array(*map(_comparable, df.schema.fields))).alias("column", "value"))
        each = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        own = each.groupBy("column").agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"))
        names = F.array(*[F.lit(c) for c in df.columns])
        counts.append(own.select(F.lit(name).alias("table_name"), names[F.col("column")].alias("column_name"), "row_count", "null_count", "distinct_count"))
    spark = next(iter(tables.values())).sparkSession
    declared = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string")
    out = declared.join(reduce(DataFrame.union, counts), ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")])
