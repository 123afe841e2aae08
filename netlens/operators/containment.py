"""Containment join: pair each text with every needle it contains, LIKE-style.

``text LIKE '%' || needle || '%'`` is a theta join that Spark can only plan
as a nested loop (texts x needles). This operator turns it into equi-joins:

* Each needle gets an *anchor*: its longest run of literal characters (no
  ``%`` or ``_``). For ordinary hostnames the anchor is the whole needle.
* Each text is exploded into its distinct substrings of the distinct anchor
  lengths, and joined to the anchors on equality. A text of length n yields
  at most n rows per distinct anchor length, so the work is linear in text
  size and no pair is formed unless the anchor really occurs in the text.
* Needles with wildcards are verified with the exact LIKE on their (few)
  candidates, so ``_`` and ``%`` keep their SQL meaning.
* Needles with no literal character at all (empty, or only wildcards) match
  on length alone, and every such match is a row of the result.

The result equals the direct LIKE join row for row (one row per matching
text/needle pair).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netlens.functions.text import contains_like


def _anchor(needle: F.Column) -> F.Column:
    """Longest wildcard-free run of the needle ('' when there is none)."""
    segments = F.split(needle, "[%_]")
    ranked = F.transform(segments, lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))
    return F.array_max(ranked).getField("s")


def _substring_of_length(k: int):
    """Lambda for ``transform``: the length-k substring starting at a position."""

    def at(pos):
        return F.substring(F.col("_text"), pos, F.lit(k))

    return at


def containment_join(
    texts: DataFrame,
    text_id: list[str],
    text_col: str,
    needles: DataFrame,
    needle_id: list[str],
    needle_col: str,
) -> DataFrame:
    """Rows (text_id..., needle_id...) where ``text LIKE '%' || needle || '%'``.

    NULL texts and NULL needles match nothing. Both id lists must identify
    their rows; duplicated ids give duplicated output rows, as a join would.
    """
    t = texts.select(*text_id, F.col(text_col).alias("_text")).where(F.col("_text").isNotNull())
    n = (
        needles.select(*needle_id, F.col(needle_col).alias("_needle"))
        .where(F.col("_needle").isNotNull())
        .withColumn("_anchor", _anchor(F.col("_needle")))
        .withColumn("_wild", F.col("_needle").rlike("[%_]"))
        .withColumn("_alen", F.length("_anchor"))
    )

    anchored = n.where(F.col("_alen") > 0)
    # One small job: the distinct anchor lengths (bounded by the longest
    # needle) and how many needles have no literal anchor at all.
    by_length = {r[0]: r[1] for r in n.groupBy("_alen").count().collect()}
    lengths = sorted(k for k in by_length if k > 0)
    free_count = by_length.get(0, 0)

    pieces = []
    if lengths:
        tlen = F.length("_text")
        subs = [
            F.when(
                tlen >= F.lit(k),
                F.transform(F.sequence(F.lit(1), tlen - F.lit(k - 1)), _substring_of_length(k)),
            ).otherwise(F.array().cast("array<string>"))
            for k in lengths
        ]
        grams = t.select(
            *text_id, F.explode(F.array_distinct(F.flatten(F.array(*subs)))).alias("_anchor")
        )
        cand = grams.join(anchored.select(*needle_id, "_anchor", "_wild", "_needle"), "_anchor")
        literal = cand.where(~F.col("_wild")).select(*text_id, *needle_id)
        wild = (
            cand.where(F.col("_wild"))
            .select(*text_id, *needle_id, "_needle")
            .join(t.hint("merge"), text_id)  # texts are too many to broadcast, however small their files
            .where(contains_like(F.col("_text"), F.col("_needle")))
            .select(*text_id, *needle_id)
        )
        pieces += [literal, wild]

    free = n.where(F.col("_alen") == 0).select(*needle_id, "_needle")
    if free_count:
        pieces.append(t.join(free, contains_like(F.col("_text"), F.col("_needle"))).select(*text_id, *needle_id))

    if not pieces:
        fields = [t.schema[c] for c in text_id] + [n.schema[c] for c in needle_id]
        return texts.sparkSession.createDataFrame([], StructType(fields))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out
