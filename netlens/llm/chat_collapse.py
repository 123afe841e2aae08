"""Collapse of cumulative conversation snapshots, then rendering.

Loggers often save a conversation again after every turn. A snapshot is the
beginning of a longer one, so it only repeats text. Each turn gets a hash of
its place, role and text; combined from the first turn on, they identify every
beginning of every conversation. An anti-join drops the conversations that are
the beginning of a longer one, and of equal conversations one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.storage import stored

#: Turns whose text is joined into one row of the result.
PART_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"


def _ranked(turns: DataFrame) -> DataFrame:
    """Number the distinct turns of each conversation from 0.

    A conversation is numbered in stretches of turn values, so a very long one
    is spread over tasks: places within a stretch, then how many come before it.
    """
    turns = turns.select("*", F.floor(F.coalesce("turn", F.lit(-1)) / PART_TURNS).alias("stretch"))
    sizes = turns.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col("conv_id").alias("_c"), F.col("stretch").alias("_s"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn", "h1", "h2")
    placed = turns.select("*", F.row_number().over(inside).alias("place"))
    joined = placed.join(sizes, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("stretch") == F.col("_s")))
    return joined.select("conv_id", "turn", "h1", "h2", "stretch", (F.col("before") + F.col("place") - 1).alias("rank"))


def _beginnings(ranked: DataFrame) -> DataFrame:
    """(conv_id, length, p1, p2, last): the combined hash after every turn."""
    hashed = ranked.select("conv_id", "rank", "stretch", F.xxhash64("rank", "h1").alias("g1"), F.xxhash64("rank", "h2", "h1").alias("g2"))
    whole = hashed.groupBy("conv_id", "stretch").agg(F.bit_xor("g1").alias("w1"), F.bit_xor("g2").alias("w2"))
    by_stretch = Window.partitionBy("conv_id").orderBy("stretch")
    earlier = by_stretch.rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select(
        F.col("conv_id").alias("_c"), F.col("stretch").alias("_s"), F.lead("stretch").over(by_stretch).isNull().alias("final"),
        *(F.coalesce(F.bit_xor(w).over(earlier), F.lit(0)).alias(f"e{w}") for w in ("w1", "w2")),
    )
    in_order = Window.partitionBy("conv_id", "stretch").orderBy("rank")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rolled = hashed.select("conv_id", "rank", "stretch", F.lead("rank").over(in_order).isNull().alias("end"), *(F.bit_xor(g).over(so_far).alias(g) for g in ("g1", "g2")))
    joined = rolled.join(whole, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("stretch") == F.col("_s")))
    return joined.select(
        "conv_id", (F.col("rank") + 1).alias("length"), F.col("g1").bitwiseXOR(F.col("ew1")).alias("p1"),
        F.col("g2").bitwiseXOR(F.col("ew2")).alias("p2"), (F.col("end") & F.col("final")).alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies): conversations that no longer one begins with.

    Of conversations with equal turns the smallest conv_id stays, with their
    number. Exactly repeated rows count once. Null roles and texts are values
    of their own; null turns come first; rows without a conv_id are one
    conversation.
    """
    return _maximal(stored(_ranked(_hashed(turns)), "chat-turns"))


def _hashed(turns: DataFrame) -> DataFrame:
    content = ["role", "text", F.col("role").isNull(), F.col("text").isNull()]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit("second"), *content).alias("h2")).distinct()


def _maximal(ranked: DataFrame) -> DataFrame:
    ends = stored(_beginnings(ranked), "chat-beginnings")
    shorter = ends.where("not last").select("length", "p1", "p2").distinct()
    # A minimum of structs keeps a null id that stands alone.
    whole = ends.where("last").groupBy("length", "p1", "p2").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    return whole.join(shorter, ["length", "p1", "p2"], "left_anti").select("conv_id", F.col("length").alias("n_turns"), "n_copies")


def render(turns: DataFrame) -> DataFrame:
    """Chat text of the maximal conversations: conv_id, part, n_turns, n_copies, text.

    Turns appear in order, each between markers with its role. A row holds the
    turns of up to ``PART_TURNS`` places; longer conversations go on in further
    parts. A null role is written ``unknown``, a null text as nothing.
    """
    hashed = _hashed(turns)
    ranked = stored(_ranked(hashed), "chat-turns")
    kept = _maximal(ranked).withColumnRenamed("conv_id", "_kept")
    places = ranked.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept"))).select(
        F.col("conv_id").alias("_c"), F.col("turn").alias("_t"), F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), "rank", "n_turns", "n_copies"
    )
    content = ["role", "text", F.col("role").isNull(), F.col("text").isNull()]
    line = F.concat(F.lit(START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(END))
    said = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), line.alias("line"), F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit("second"), *content).alias("h2"))
    same = F.col("conv_id").eqNullSafe(F.col("_c")) & F.col("turn").eqNullSafe(F.col("_t")) & (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2"))
    rows = said.join(places, same).select("conv_id", F.floor(F.col("rank") / PART_TURNS).alias("part"), "n_turns", "n_copies", "rank", "line")
    # Repeated rows are equal, so a set keeps one of each.
    parts = rows.groupBy("conv_id", "part", "n_turns", "n_copies").agg(F.sort_array(F.collect_set(F.struct("rank", "line"))).alias("lines"))
    return parts.select("conv_id", "part", "n_turns", "n_copies", F.array_join(F.col("lines.line"), "\n").alias("text"))
