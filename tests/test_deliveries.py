"""CSV deliveries: every value comes back, wrong headers stop the load, bad records are kept apart."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import rows_of

from netlens.operators.profile import profile_columns
from netlens.sources import deliveries
from netlens.sources.schemas import SOURCE_SCHEMAS

SITE = SOURCE_SCHEMAS["site"]
HEADER = "site_code,city,region,country,tier,timezone\n"


def _load(spark, folder, name: str, text: str):
    (folder / f"{name}.csv").write_bytes(text.encode())
    deliveries.load_table(spark, str(folder / f"{name}.csv"), SOURCE_SCHEMAS[name], str(folder / "lake" / name))
    return deliveries.loaded_table(spark, str(folder / "lake" / name), SOURCE_SCHEMAS[name])


def test_null_empty_text_and_odd_characters_come_back(spark, tmp_path):
    # Made-up records.
    text = HEADER + '"",,"a,""b""\r\nc\n","  x\t\\ ",-7,#\n"","",\\N,null,,"\u00e9\u2028 "\n"","",\\N,null,,"\u00e9\u2028 "\n'
    got = [tuple(r) for r in _load(spark, tmp_path, "site", text).collect()]
    twice = ("", "", "\\N", "null", None, "\u00e9\u2028 ")
    assert sorted(got, key=str) == sorted([("", None, 'a,"b"\r\nc\n', "  x\t\\ ", -7, "#"), twice, twice], key=str)


def test_all_types_and_their_limits(spark, tmp_path):
    names = SOURCE_SCHEMAS["interface_metric_5m"].names
    text = ",".join(names) + "\nIF-1,2026-03-02T00:00:05.000001,9223372036854775807,-1,,0,0,0,1.0E-5,NaN,0.1,-0.0,1e300,\"\"\n"
    row = _load(spark, tmp_path, "interface_metric_5m", text).first()
    assert (row["metric_ts"], row["in_octets"], row["in_errors"], row["utilization_pct_in"]) == (dt.datetime(2026, 3, 2, 0, 0, 5, 1), 2**63 - 1, None, 1e-5)
    assert (row["packet_loss_pct"], row["poll_status"]) == (1e300, "") and row["utilization_pct_out"] != row["utilization_pct_out"]


@pytest.mark.parametrize("header", ["site_code,city,country,region,tier,timezone\n", "site_code,city,region,country,tier\n", HEADER.replace("tier", "level")])
def test_a_wrong_header_stops_the_load(spark, tmp_path, header):
    with pytest.raises(deliveries.HeaderMismatch, match="site_code,city,region"):
        _load(spark, tmp_path, "site", header + "FRA01,Frankfurt,EMEA,DE,1,\n")


def test_bad_records_are_reported_with_all_their_text(spark, tmp_path):
    text = HEADER + "A,a,EMEA,DE,1,\nB,b,EMEA,DE,one,\nC,c,EMEA,DE,1.5,\nD,d,EMEA\nE,e,EMEA,DE,99999999999,x\nF,f,EMEA,DE,2,x,more\n"
    assert [r["site_code"] for r in _load(spark, tmp_path, "site", text).collect()] == ["A"]
    bad = {r["raw_fields"]["site_code"]: r for r in deliveries.rejected_records(spark, str(tmp_path / "lake/site"), SITE).collect()}
    assert {k: r["bad_columns"] for k, r in bad.items()} == {"B": ["tier"], "C": ["tier"], "D": [], "E": ["tier"], "F": []}
    assert bad["B"]["raw_fields"]["tier"] == "one" and bad["F"]["raw_record"].strip() == "F,f,EMEA,DE,2,x,more"


def test_columns_are_profiled_exactly(spark):
    rows = [("a", 0.0), ("A", -0.0), ("a ", None), (None, 1.5), ("x" * 100, 1.5), ("x" * 100, 1.5), ("x" * 101, 2.0)]
    full = spark.createDataFrame(rows, "name string, value double")
    got = profile_columns({"full": full, "none": full.limit(0)})
    assert rows_of(got) == [("full", "name", 7, 1, 5), ("full", "value", 7, 1, 3), ("none", "name", 0, 0, 0), ("none", "value", 0, 0, 0)]
