"""Configuration-item resolution: which device a ticket's dirty CI text names.

Five ranked rules produce candidate (ticket, device) pairs; the lowest tier
wins, then the smallest device id in binary string order:

1. exact       clean(ci) equals the device's clean hostname
2. fqdn        clean(ci) equals the device's clean fully qualified name
3. asset_tag   the first DEV-number in the upper-cased raw ci equals device_id
4. embedded    clean(ci) contains the hostname (LIKE semantics, no word boundary)
5. description ci is blank and the lower-cased description contains the hostname

Each tier is its own equi-join (tiers 4 and 5 go through the containment
join), the tiers are stacked with UNION ALL, and the best candidate per
ticket is a grouped ``min`` over (tier, device_id), which aggregates
map-side instead of sorting every candidate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.text import first_asset_tag
from netlens.operators.containment import containment_join

TIERS = {"exact": 1, "fqdn": 2, "asset_tag": 3, "embedded": 4, "description": 5}
ALL_TIERS = tuple(TIERS)
FOUR_TIERS = ("exact", "fqdn", "embedded", "description")
UNRESOLVED = "unresolved"

CANDIDATE_COLUMNS = ["incident_number", "device_id", "match_method", "tier"]


def _tag(df: DataFrame, method: str, id_col: str) -> DataFrame:
    return df.select(
        F.col(id_col).alias("incident_number") if id_col != "incident_number" else "incident_number",
        "device_id",
        F.lit(method).alias("match_method"),
        F.lit(TIERS[method]).cast("int").alias("tier"),
    )


def _equal_tier(tickets: DataFrame, devices: DataFrame, id_col: str, device_col: str, method: str) -> DataFrame:
    t = tickets.select(id_col, F.col("cmdb_ci_clean").alias("_k")).where(F.col("_k").isNotNull())
    d = devices.select("device_id", F.col(device_col).alias("_k")).where(F.col("_k").isNotNull())
    return _tag(t.join(d, "_k"), method, id_col)


def match_exact(tickets: DataFrame, devices: DataFrame, id_col: str = "incident_number") -> DataFrame:
    """Tier 1: cleaned CI equals a cleaned hostname (staged inputs)."""
    return _equal_tier(tickets, devices, id_col, "hostname", "exact")


def match_fqdn(tickets: DataFrame, devices: DataFrame, id_col: str = "incident_number") -> DataFrame:
    """Tier 2: cleaned CI equals a cleaned FQDN (staged inputs)."""
    return _equal_tier(tickets, devices, id_col, "fqdn", "fqdn")


def match_asset_tag(tickets: DataFrame, devices: DataFrame, id_col: str = "incident_number") -> DataFrame:
    """Tier 3: the first DEV-number tag of the raw CI equals device_id as stored."""
    t = tickets.select(id_col, first_asset_tag("cmdb_ci_raw").alias("_k")).where(F.col("_k").isNotNull())
    d = devices.select("device_id", F.col("device_id").alias("_k"))
    return _tag(t.join(d, "_k"), "asset_tag", id_col)


def _containment_tiers(
    tickets: DataFrame, devices: DataFrame, id_col: str, embedded: bool, description: bool
) -> list[DataFrame]:
    """Tiers 4 and 5 in one containment join (one pass over the hostnames)."""
    texts = []
    if embedded:
        texts.append(
            tickets.select(id_col, F.lit(TIERS["embedded"]).alias("_tier"), F.col("cmdb_ci_clean").alias("_text"))
        )
    if description:
        blank = F.col("cmdb_ci_clean").isNull() | (F.col("cmdb_ci_clean") == F.lit(""))
        texts.append(
            tickets.where(blank).select(
                id_col, F.lit(TIERS["description"]).alias("_tier"), F.lower("short_description").alias("_text")
            )
        )
    if not texts:
        return []
    pairs = containment_join(
        reduce(DataFrame.unionByName, texts),
        [id_col, "_tier"],
        "_text",
        devices.select("device_id", "hostname"),
        ["device_id"],
        "hostname",
    )
    method = F.when(F.col("_tier") == F.lit(TIERS["embedded"]), F.lit("embedded")).otherwise(F.lit("description"))
    return [
        pairs.select(
            F.col(id_col).alias("incident_number"),
            "device_id",
            method.alias("match_method"),
            F.col("_tier").cast("int").alias("tier"),
        )
    ]


def match_embedded(tickets: DataFrame, devices: DataFrame, id_col: str = "incident_number") -> DataFrame:
    """Tier 4: the cleaned CI contains the hostname as a LIKE pattern."""
    return _containment_tiers(tickets, devices, id_col, True, False)[0]


def match_description(tickets: DataFrame, devices: DataFrame, id_col: str = "incident_number") -> DataFrame:
    """Tier 5: blank CI, lower-cased description contains the hostname."""
    return _containment_tiers(tickets, devices, id_col, False, True)[0]


def candidates(
    tickets: DataFrame, devices: DataFrame, tiers: tuple[str, ...] = ALL_TIERS, id_col: str = "incident_number"
) -> DataFrame:
    """All candidate pairs of the chosen tiers, duplicates kept (UNION ALL).

    ``tickets`` carries ``id_col``, ``cmdb_ci_raw``, ``cmdb_ci_clean`` and,
    for tier 5, ``short_description``; ``devices`` is the staged device table.
    The output column ``incident_number`` holds the ticket id.
    """
    parts = []
    if "exact" in tiers:
        parts.append(match_exact(tickets, devices, id_col))
    if "fqdn" in tiers:
        parts.append(match_fqdn(tickets, devices, id_col))
    if "asset_tag" in tiers:
        parts.append(match_asset_tag(tickets, devices, id_col))
    parts += _containment_tiers(tickets, devices, id_col, "embedded" in tiers, "description" in tiers)
    return reduce(DataFrame.unionByName, parts)


def best_match(cands: DataFrame) -> DataFrame:
    """One row per ticket: lowest tier, then smallest device_id."""
    best = F.min(F.struct("tier", "device_id", "match_method"))
    return (
        cands.groupBy("incident_number")
        .agg(best.alias("_b"))
        .select("incident_number", F.col("_b.device_id").alias("device_id"), F.col("_b.match_method").alias("match_method"))
    )


def resolve(
    tickets: DataFrame,
    devices: DataFrame,
    tiers: tuple[str, ...] = ALL_TIERS,
    id_col: str = "incident_number",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Left-join each ticket to its best candidate.

    Returns ``id_col, *keep, device_id, match_method, is_resolved`` with one
    row per ticket row; ``match_method`` is 'unresolved' when nothing matched.
    """
    best = best_match(candidates(tickets, devices, tiers, id_col)).withColumnRenamed("incident_number", id_col)
    # Both sides grow with the tickets. Spark judges them by their compressed
    # files and would broadcast far more than it expects; the merge hint prevents that.
    return (
        tickets.select(id_col, *keep)
        .join(best.hint("merge"), id_col, "left")
        .select(
            id_col,
            *keep,
            "device_id",
            F.coalesce("match_method", F.lit(UNRESOLVED)).alias("match_method"),
            F.col("device_id").isNotNull().alias("is_resolved"),
        )
    )


def resolve_incidents(
    staged_incidents: DataFrame, staged_devices: DataFrame, tiers: tuple[str, ...] = ALL_TIERS
) -> DataFrame:
    """Resolver output: incident_number, opened_ts, cmdb_ci_raw, device_id, match_method, is_resolved."""
    return resolve(staged_incidents, staged_devices, tiers, keep=("opened_ts", "cmdb_ci_raw"))


def resolve_changes(staged_changes: DataFrame, staged_devices: DataFrame, keep: tuple[str, ...] = ("cmdb_ci_raw",)) -> DataFrame:
    """Change requests through tiers 1-4 (changes carry no description), with the columns ``keep``."""
    return resolve(
        staged_changes,
        staged_devices,
        ("exact", "fqdn", "asset_tag", "embedded"),
        id_col="change_number",
        keep=keep,
    )
