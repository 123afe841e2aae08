"""Raw sources: declared schemas and the CSV form of the tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from frames import rows_of
from pyspark.errors import PySparkException

from netlens.sources.raw import read_source
from netlens.sources.schemas import SOURCE_SCHEMAS


def test_every_source_reads_with_its_declared_schema(spark, table_dir):
    for name, schema in SOURCE_SCHEMAS.items():
        df = read_source(spark, table_dir, name)
        assert df.schema == schema, name


def test_csv_round_trip_keeps_every_row(spark, table_dir):
    folder = tempfile.mkdtemp(prefix="netlens-csv-")
    for name in ("incident", "interface_metric_5m", "interface"):
        parquet = read_source(spark, table_dir, name)
        (
            parquet.write.option("header", True)
            .option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(folder, f"{name}.csv"))
        )
        csv = read_source(spark, folder, name, fmt="csv")
        assert csv.schema == parquet.schema
        assert rows_of(csv) == rows_of(parquet), name


def test_csv_record_that_does_not_fit_is_an_error(spark, tmp_path):
    (tmp_path / "site.csv").write_text("site_code,city,region,country,tier,timezone\nFRA01,Frankfurt,EMEA,DE,one,\n")
    with pytest.raises(PySparkException, match="FRA01"):
        read_source(spark, str(tmp_path), "site", fmt="csv").collect()


def test_csv_quotes_doubled_inside_a_field(spark, tmp_path):
    (tmp_path / "site.csv").write_text('site_code,city,region,country,tier,timezone\nFRA01,"St. ""X"", North",EMEA,DE,1,\n')
    row = read_source(spark, str(tmp_path), "site", fmt="csv").first()
    assert (row["city"], row["region"], row["tier"]) == ('St. "X", North', "EMEA", 1)

