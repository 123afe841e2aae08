"""CSV deliveries of the source tables, loaded without altering a value.

A delivery is a folder of UTF-8 files with a header line for each table. An
empty field is NULL and a quoted empty field an empty string; quotes inside a
quoted field are doubled, and it may span lines. Each file is read by one task,
as a line break says nothing before the quotes around it are counted, so large
tables should come as many files.

Fields are read as text and then converted. A record with a value that doesn't
fit its declared type, or with too many or too few fields, isn't loaded but kept
as it came, in a partition of its own beside the loaded rows.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructField, StructType

from netlens.sources.schemas import SOURCE_SCHEMAS

#: Tables that a delivery holds.
DELIVERED_TABLES = tuple(name for name in SOURCE_SCHEMAS if name != "device_export")
#: Stands for an empty field while a file is parsed. Unicode keeps this character out of texts.
_EMPTY_FIELD = "\uffff"
_RECORD = "_record"
#: What a field of each type looks like; conversion alone would also take "1" for true or "2026" for a date.
_FORMS = {
    "int": r"[+-]?\d+", "bigint": r"[+-]?\d+", "boolean": r"(?i)true|false", "date": r"[+-]?\d{4,6}-\d\d-\d\d",
    "double": r"(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?", "timestamp_ntz": r"[+-]?\d{4,6}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?",
}


class HeaderMismatch(ValueError):
    """A file's header isn't the declared columns in their order."""


def read_fields(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of the CSV files at ``path`` as text, with ``_record`` filled where the number of fields is wrong.

    A header that differs from the columns of ``schema`` (upper and lower case
    are one) ends the first job that reads the file with an error.
    """
    fields = StructType([StructField(f.name, StringType()) for f in schema.fields] + [StructField(_RECORD, StringType())])
    reader = spark.read.schema(fields).option("header", True).option("enforceSchema", False).option("columnNameOfCorruptRecord", _RECORD)
    reader = reader.option("multiLine", True).option("quote", '"').option("escape", '"').option("nullValue", _EMPTY_FIELD).option("emptyValue", "")
    return reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def _converted(name: str, kind: DataType) -> Column:
    """A text column as ``kind``, NULL where it doesn't fit."""
    field = F.col(name)
    if isinstance(kind, StringType):
        return field
    return F.when(field.rlike(rf"\A(?:{_FORMS[kind.simpleString()]})\z"), field.try_cast(kind))


def typed_records(fields: DataFrame, schema: StructType) -> DataFrame:
    """Convert text columns; ``bad_columns`` names those whose value doesn't fit, or is NULL for a good record.

    A record with a wrong number of fields has an empty list. ``raw_fields``
    holds the text of all columns of bad records.
    """
    misfits = F.array_compact(F.array(*[F.when(F.col(f.name).isNotNull() & _converted(f.name, f.dataType).isNull(), F.lit(f.name)) for f in schema.fields]))
    bad = F.when(F.col(_RECORD).isNotNull(), misfits).when(F.size(misfits) > 0, misfits)
    raw = F.when(bad.isNotNull(), F.struct(*schema.names))
    return fields.select(*[_converted(f.name, f.dataType).alias(f.name) for f in schema.fields], bad.alias("bad_columns"), raw.alias("raw_fields"), F.col(_RECORD).alias("raw_record"))


def load_table(spark: SparkSession, source: str, schema: StructType, target: str) -> None:
    """Load the CSV files at ``source`` into a new table at ``target`` in one pass."""
    records = typed_records(read_fields(spark, source, schema), schema).withColumn("loaded", F.col("bad_columns").isNull())
    try:
        records.write.partitionBy("loaded").parquet(target)
    except Py4JJavaError as error:  # Spark names the file and the header only in the cause
        if "CSV header" not in str(error):
            raise
        raise HeaderMismatch(f"{source}: a file's header isn't {','.join(schema.names)}") from error


def loaded_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The loaded rows of a table."""
    return _stored(spark, target, schema).where("loaded").select(*schema.names)


def rejected_records(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The records that weren't loaded: bad_columns, raw_fields (their text) and raw_record (if the number of fields is wrong)."""
    return _stored(spark, target, schema).where("not loaded").select("bad_columns", "raw_fields", "raw_record")


def _stored(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    raw = StructType([StructField(name, StringType()) for name in schema.names])
    more = {"bad_columns": ArrayType(StringType()), "raw_fields": raw, "raw_record": StringType(), "loaded": BooleanType()}
    return spark.read.schema(StructType([*schema.fields, *(StructField(name, kind) for name, kind in more.items())])).parquet(target)


def load_deliveries(spark: SparkSession, folder: str, lake: str, tables: tuple[str, ...] = DELIVERED_TABLES) -> dict[str, DataFrame]:
    """Load ``<folder>/<table>.csv`` of each table into ``<lake>/<table>``; the loaded tables by name.

    The first wrong header stops the load. Use :func:`rejected_records` for what
    didn't fit.
    """
    for name in tables:
        load_table(spark, os.path.join(folder, f"{name}.csv"), SOURCE_SCHEMAS[name], os.path.join(lake, name))
    return {name: loaded_table(spark, os.path.join(lake, name), SOURCE_SCHEMAS[name]) for name in tables}
