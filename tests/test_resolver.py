"""The configuration-item resolver on hand-built tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from netlens.plans import resolver
from netlens.plans.context import Staged
from netlens.plans.staging import stage_device, stage_incident



def test_one_row_per_incident_row(spark, table_dir):
    s = Staged(spark, table_dir)
    assert resolver.resolve_incidents(s.incident, s.device).count() == s.raw.incident.count()


def test_candidates_stack_every_tier(spark, small_dir):
    s = Staged(spark, small_dir)
    stacked = resolver.candidates(s.incident, s.device)
    tiers = [
        resolver.match_exact(s.incident, s.device),
        resolver.match_fqdn(s.incident, s.device),
        resolver.match_asset_tag(s.incident, s.device),
        resolver.match_embedded(s.incident, s.device),
        resolver.match_description(s.incident, s.device),
    ]
    assert stacked.count() == sum(t.count() for t in tiers)


def _devices(spark, rows):
    schema = "device_id string, hostname string, fqdn string"
    return stage_device_like(spark.createDataFrame(rows, schema))


def stage_device_like(df):
    return df.select(
        "device_id",
        F.lower(F.trim("hostname")).alias("hostname"),
        F.lower(F.trim("fqdn")).alias("fqdn"),
    )


def _incidents(spark, rows):
    schema = (
        "incident_number string, opened_ts timestamp_ntz, resolved_ts timestamp_ntz, closed_ts timestamp_ntz, "
        "severity string, assignment_group string, short_description string, cmdb_ci string, close_code string, "
        "root_cause_category string, linked_change_number string"
    )
    t = dt.datetime(2026, 3, 2, 10, 0)
    full = [(n, t, None, None, "S1", "noc", d, ci, None, None, None) for n, ci, d in rows]
    return stage_incident(spark.createDataFrame(full, schema))


def test_rule_precedence_and_dirty_text(spark):
    devices = _devices(
        spark,
        [
            ("DEV-000001", "fra-rtr-000001", "fra-rtr-000001.mgmt.example.net"),
            ("DEV-000002", "fra-sw-000002", "fra-sw-000002.mgmt.example.net"),
            ("DEV-000003", "fra-sw-00000", None),
            ("DEV-000004", "ams_sw_000004", None),
        ],
    )
    incidents = _incidents(
        spark,
        [
            # exact, after lower-casing and trimming spaces
            ("INC1", "  FRA-RTR-000001 ", None),
            # a trailing no-break space is not trimmed: the hostname is embedded
            ("INC2", "fra-sw-000002 ", None),
            ("INC3", "fra-sw-000002.mgmt.example.net", None),
            # asset tag wins over an embedded hostname; the site prefix is ignored
            ("INC4", "XYZ99 / dev-000002 fra-rtr-000001", None),
            # two hostnames embedded: the smaller device id wins
            ("INC5", "fra-sw-000002\tfra-rtr-000001", None),
            # blank item: the description is searched
            ("INC6", "   ", "Link flap on FRA-SW-000002 port 3"),
            # non-blank junk item: the description is not searched
            ("INC7", "junk", "Link flap on fra-sw-000002"),
            ("INC8", None, "nothing here"),
            # an underscore in a hostname is a LIKE wildcard
            ("INC9", "amsXswX000004:ge-0/0/1", None),
            # a prefix hostname is contained in a longer one
            ("INC10", "fra-sw-000009", None),
        ],
    )
    got = {
        r["incident_number"]: (r["device_id"], r["match_method"])
        for r in resolver.resolve_incidents(incidents, devices).collect()
    }
    assert got == {
        "INC1": ("DEV-000001", "exact"),
        "INC2": ("DEV-000002", "embedded"),
        "INC3": ("DEV-000002", "fqdn"),
        "INC4": ("DEV-000002", "asset_tag"),
        "INC5": ("DEV-000001", "embedded"),
        "INC6": ("DEV-000002", "description"),
        "INC7": (None, "unresolved"),
        "INC8": (None, "unresolved"),
        "INC9": ("DEV-000004", "embedded"),
        "INC10": ("DEV-000003", "embedded"),
    }


def test_change_requests_use_four_rules(spark, small_dir):
    s = Staged(spark, small_dir)
    out = resolver.resolve_changes(s.change, s.device)
    assert out.count() == s.raw.change_request.count()
    methods = {r[0] for r in out.select("match_method").distinct().collect()}
    assert methods <= {"exact", "fqdn", "asset_tag", "embedded", "unresolved"}


def test_stage_device_is_canonical(spark):
    raw = spark.createDataFrame(
        [("DEV-000001", "  FRA-RTR-000001 ", "FRA-RTR-000001.X ", "router", "v", "m", "FRA01", "prod", "t", "active",
          None, None)],
        "device_id string, hostname string, fqdn string, device_class string, vendor string, model string, "
        "site_code string, environment string, owning_team string, lifecycle_state string, install_date date, "
        "last_modified_ts timestamp_ntz",
    )
    row = stage_device(raw).first()
    assert (row["hostname"], row["fqdn"]) == ("fra-rtr-000001", "fra-rtr-000001.x")
