"""Mixing sources to target weights by capped water-filling.

Each source should supply its weight's share of the mix, but no more than a
set number of passes over its documents. Sources beyond that are clamped, and
what they can't supply is dealt to the others by weight until none is above.
A target of 1.4 passes takes every document once and two fifths of the words
again: the documents whose seeded hash lies below the source's threshold.

The decision is a plan of one row per source. Applying it needs no shuffle of
texts: how often a document is taken depends on its own columns and that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
SEED = 20
#: The words that the first overshooting document leaves open go to shorter ones, so many times.
ROUNDS = 4
#: Hashes are first summed by their highest 12 bits, so no task orders a whole source.
BUCKET_SHIFT = 52


def document_size() -> Column:
    """Words in ``text``; 0 if it is null."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def _ticket() -> Column:
    """A document's fixed place in the draw. Repeated rows share it and are taken alike."""
    return F.xxhash64(F.lit(SEED), F.col("doc_id"), F.col("size"))


def fill(sources: DataFrame, share: float = SHARE, max_passes: float = MAX_PASSES, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table of one row per source with its ``source_size``.

    Weights repeat over the sources in code point order, null last. Sorted by
    how soon they reach their limit, a source is clamped if the level that the
    remaining ones would share lies above it; that is where repeated clamping
    and redistribution ends.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    out = sources.select("*", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights)).cast("double").alias("weight"))
    out = out.select("*", (max_passes * F.col("source_size")).cast("double").alias("limit"))
    everything = Window.partitionBy(F.lit(0))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    out = out.select(
        "*", (share * F.sum("source_size").over(everything)).alias("_total"), F.coalesce(F.sum("limit").over(before), F.lit(0.0)).alias("_given"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("_weights"),
    )
    out = out.select("*", (F.col("limit") / F.col("weight") <= (F.col("_total") - F.col("_given")) / F.col("_weights")).alias("_clamped"))
    given = F.coalesce(F.sum(F.when(F.col("_clamped"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weights = F.sum(F.when(~F.col("_clamped"), F.col("weight"))).over(everything)
    level = F.col("weight") * (F.col("_total") - given) / open_weights
    return out.select(*sources.columns, F.when(F.col("_clamped"), F.col("limit")).otherwise(F.least(level, F.col("limit"))).alias("target"))


def _chosen(rounds: int) -> Column:
    """Whether a document is drawn in any of the first ``rounds`` rounds of its source's plan."""
    out = F.lit(False)
    for k in range(rounds):
        below = F.coalesce(F.col("ticket") < F.col(f"below_{k}"), F.lit(True))
        out = out | ((F.col("size") <= F.col(f"gap_{k}")) & below)
    return out


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def plan_mix(sizes: DataFrame) -> DataFrame:
    """One row per source: size, target, whole passes and the draw for the rest.

    ``sizes`` has doc_id, source and size. Each round goes through the documents
    not drawn yet that fit into the open words, in ticket order, up to the first
    that would overshoot. Last, one more document is drawn if the words taken
    then come nearer to the target.
    """
    sizes = stored(sizes.select("source", "size", _ticket().alias("ticket")), "mix-sizes")
    plan = fill(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = plan.select("*", passes.alias("passes"))
    plan = plan.select("*", F.floor(F.col("target") - F.col("passes") * F.col("source_size")).cast("long").alias("gap_0"))
    for k in range(ROUNDS):
        plan = stored(plan, "mix-plan")
        gap = F.col(f"gap_{k}")
        pool = _with_plan(sizes, plan).where(~_chosen(k) & (F.col("size") <= gap)).select("source", "size", "ticket", gap.alias("gap"), F.shiftright("ticket", BUCKET_SHIFT).alias("bucket"))
        by_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        buckets = pool.groupBy("source", "gap", "bucket").agg(F.sum("size").alias("words")).select("*", F.sum("words").over(by_bucket).alias("reach"))
        full = F.col("reach") <= F.col("gap")
        edges = buckets.groupBy("source").agg(
            F.coalesce(F.sum(F.when(full, F.col("words"))), F.lit(0)).alias("filled"), F.min(F.when(~full, F.col("bucket"))).alias("edge"),
        )
        edges = edges.select(F.col("source").alias("_source"), "filled", "edge")
        at_edge = pool.join(edges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("edge"))).groupBy("source", "gap", "filled", "ticket").agg(F.sum("size").alias("words"))
        by_ticket = Window.partitionBy("source").orderBy("ticket").rowsBetween(Window.unboundedPreceding, 0)
        at_edge = at_edge.select("*", (F.col("filled") + F.sum("words").over(by_ticket)).alias("reach"))
        full = F.col("reach") <= F.col("gap")
        cut = at_edge.groupBy(F.col("source").alias("_s")).agg(F.min(F.when(~full, F.col("ticket"))).alias(f"below_{k}"), F.coalesce(F.sum(F.when(full, F.col("words"))), F.lit(0)).alias("more"))
        plan = plan.join(edges, F.col("source").eqNullSafe(F.col("_source")), "left").join(cut, F.col("source").eqNullSafe(F.col("_s")), "left")
        left = gap - F.coalesce("filled", F.lit(0)) - F.coalesce("more", F.lit(0))
        plan = plan.select("*", left.alias(f"gap_{k + 1}")).drop("_source", "_s", "filled", "edge", "more")
    plan, gap = stored(plan, "mix-plan"), F.col(f"gap_{ROUNDS}")
    rest = _with_plan(sizes, plan).where(~_chosen(ROUNDS) & (F.col("size") > 0) & (F.col("size") < 2 * gap))
    rest = rest.groupBy("source", "ticket").agg(F.sum("size").alias("words"), F.first(gap).alias("gap"))
    nearest = rest.where("words < 2 * gap").groupBy(F.col("source").alias("_source")).agg(F.min(F.struct(F.abs(F.col("words") - F.col("gap")), "ticket"))["ticket"].alias("last"))
    return stored(plan.join(nearest, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "mix-plan")


def _drawn() -> Column:
    """Whether a document supplies words beyond the whole passes."""
    return (_chosen(ROUNDS) | F.coalesce(F.col("ticket") == F.col("last"), F.lit(False))) & (F.col("size") > 0)


def copies() -> Column:
    """How often the mix takes a row that carries its size, ticket and source's plan."""
    return F.col("passes") + F.when(_drawn(), 1).otherwise(0)


def mix_sizes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies, taken.

    Null and empty texts have size 0 and are taken as often as their source's
    whole passes. Documents without a source form a source of their own.
    """
    sizes = stored(docs.select("doc_id", "source", document_size().alias("size")), "mix-documents")
    rows = _with_plan(sizes.select("*", _ticket().alias("ticket")), plan_mix(sizes)).select("*", copies().alias("copies"))
    return rows.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once or several times."""
    plan = plan_mix(docs.select("doc_id", "source", document_size().alias("size")))
    # A row of the plan for each whole pass, and pass 0 for the words beyond.
    passes = plan.withColumnRenamed("source", "_source").select("*", F.explode(F.sequence(F.lit(0), "passes")).alias("pass"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    rows = docs.select(row, "doc_id", "source", document_size().alias("size")).select("_row", "source", "size", _ticket().alias("ticket"))
    taken = (F.col("pass") > 0) | _drawn()
    return rows.join(passes, F.col("source").eqNullSafe(F.col("_source")) & taken).select("_row.*")
