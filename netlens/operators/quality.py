"""Data-quality tests as DataFrames of violation counts.

Each test kind follows the usual warehouse test semantics:

* not_null          rows where the column is NULL
* unique            distinct non-NULL values that occur in more than one row
* accepted_values   rows whose non-NULL value is outside the list (NULL passes)
* accepted_range    rows whose non-NULL value is outside the bounds (NULL passes)
* relationships     child rows whose non-NULL key has no parent row
* unique_combination distinct key combinations occurring in more than one row

Row-level tests of one relation (not_null, accepted_values, accepted_range)
are fused into a single aggregate, so each relation is scanned once for all
of them. Uniqueness and relationships need a shuffle each; they aggregate
map-side (count per key) or use a left-anti join, never a collect.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["test_name", "relation", "column_name", "kind", "failures"]


@dataclass(frozen=True)
class Check:
    """One declared test on a relation."""

    kind: str
    relation: str
    columns: tuple[str, ...]
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    parent: str | None = None
    parent_column: str | None = None
    name: str = field(default="")

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    @property
    def test_name(self) -> str:
        if self.name:
            return self.name
        if self.kind == "relationships":
            return f"relationships_{self.relation}_{self.column}__{self.parent}_{self.parent_column}"
        return f"{self.kind}_{self.relation}_{self.column.replace(',', '__')}"


def violation_flag(check: Check) -> Column:
    """Row-level violation predicate of a fusable check (never NULL)."""
    c = F.col(check.columns[0])
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.kind == "accepted_range":
        bad = F.lit(False)
        if check.min_value is not None:
            bad = bad | (c < F.lit(check.min_value))
        if check.max_value is not None:
            bad = bad | (c > F.lit(check.max_value))
        return c.isNotNull() & bad
    raise ValueError(f"not a row-level check: {check.kind}")


ROW_LEVEL = ("not_null", "accepted_values", "accepted_range")


def row_level_failures(df: DataFrame, checks: list[Check]) -> DataFrame:
    """All row-level checks of one relation in one aggregate; one row per check."""
    aggs = [F.count(F.when(violation_flag(ch), F.lit(1))).alias(f"_f{i}") for i, ch in enumerate(checks)]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(ch.test_name).alias("test_name"),
                F.lit(ch.relation).alias("relation"),
                F.lit(ch.column).alias("column_name"),
                F.lit(ch.kind).alias("kind"),
                F.col(f"_f{i}").cast("long").alias("failures"),
            )
            for i, ch in enumerate(checks)
        ]
    )
    return wide.select(F.inline(rows))


def duplicate_keys(df: DataFrame, columns: list[str], drop_nulls: bool = True) -> DataFrame:
    """Distinct key values that occur in more than one row."""
    keys = df.select(*columns)
    if drop_nulls:
        keys = keys.dropna(subset=columns)
    return keys.groupBy(*columns).count().where(F.col("count") > 1)


def unique_failures(df: DataFrame, check: Check) -> DataFrame:
    """Distinct non-NULL values repeated (unique) or repeated combinations (unique_combination)."""
    dup = duplicate_keys(df, list(check.columns), drop_nulls=check.kind == "unique")
    return dup.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(check.test_name).alias("test_name"),
        F.lit(check.relation).alias("relation"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("kind"),
        "failures",
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (exact comparison)."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def relationship_failures(child: DataFrame, parent: DataFrame, check: Check) -> DataFrame:
    orphans = orphan_rows(child, check.columns[0], parent, check.parent_column)
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(check.test_name).alias("test_name"),
        F.lit(check.relation).alias("relation"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("kind"),
        "failures",
    )


def run_checks(relations: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` over named relations; one result row per check.

    Result columns: test_name, relation, column_name, kind, failures. The
    result is a handful of rows; all counting happens in Spark.
    """
    parts: list[DataFrame] = []
    by_relation: dict[str, list[Check]] = {}
    for ch in checks:
        if ch.kind in ROW_LEVEL:
            by_relation.setdefault(ch.relation, []).append(ch)
        elif ch.kind in ("unique", "unique_combination"):
            parts.append(unique_failures(relations[ch.relation], ch))
        elif ch.kind == "relationships":
            parts.append(relationship_failures(relations[ch.relation], relations[ch.parent], ch))
        else:
            raise ValueError(f"unknown check kind: {ch.kind}")
    for rel, group in by_relation.items():
        parts.append(row_level_failures(relations[rel], group))
    return reduce(DataFrame.unionByName, parts)


