"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint takes the majority of its shingles' hash bits.
Two documents are linked if their fingerprints differ in at most two bits, and
linked documents form components.

A covering family of bit masks finds the links: each bit has a short non-zero
code, each mask keeps the bits whose code has an odd overlap with the mask's
number. Whatever two bits differ, some mask drops both, so no pair is missed.
Inside a crowded bucket pairs aren't listed. Each fingerprint names the points
one bit away instead: two fingerprints share such a point exactly if they lie
within two bits, and at most 65 fingerprints surround a point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.llm.components import components
from netlens.llm.storage import stored

SHINGLE = 3
SEED = 42
BITS = 64
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15
#: Bit distance that the masks cover.
RADIUS = 2


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles; 0 without words. A shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(starts), BLOCK):
        block = np.array([hashed(joined[s:e], SEED) for s, e in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])], dtype="<u8")
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series(np.array([fingerprint(t) for t in batch], dtype=np.uint64).view(np.int64))


def masks(radius: int = RADIUS) -> list[int]:
    """2^(radius+1) - 1 masks; any ``radius`` bits are all dropped by at least one."""
    codes = range(1, 2 ** (radius + 1))
    return [sum(1 << bit for bit in range(BITS) if (codes[bit % len(codes)] & number).bit_count() % 2) for number in codes]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(prints: DataFrame) -> DataFrame:
    """(a, b): links that join all fingerprints within two bits, from distinct ``fp`` values."""
    tables = masks()
    keys = F.array(*(F.struct(F.lit(t).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(tables)))
    placed = prints.select("fp", F.inline(keys))
    crowded = placed.groupBy("table", "key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low != high").select("table", "key")
    free = [F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << b)) for b in range(BITS) if not m >> b & 1)) for m in tables]
    near = placed.join(crowded, ["table", "key"]).select("fp", F.explode(F.get(F.array(*free), F.col("table"))).alias("flip"))
    around = near.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point")).agg(F.collect_set("fp").alias("members"))
    return around.where(F.size("members") > 1).select(F.explode("members").alias("a"), F.array_min("members").alias("b"))


def _grouped(docs: DataFrame, keep: list[str], first: Column) -> DataFrame:
    """``keep``, fp and component_id of every document: the smallest ``first`` that links lead to."""
    simhash = F.pandas_udf(_fingerprints, T.LongType())
    rows = stored(docs.select(*keep, simhash("text").alias("fp")), "simhash-prints")
    prints = stored(rows.groupBy("fp").agg(F.min(first).alias("first_id")), "simhash-distinct")
    roots = components(links(prints.select("fp")))
    placed = prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "root").select(F.col("fp").alias("_fp"), "component_id")
    return rows.join(named, F.col("fp") == F.col("_fp")).select(*keep, "fp", "component_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, fingerprint (hex), component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. Documents without words have fingerprint zero and are linked
    like others. Null ids count for nothing in a component; one of null ids
    alone has a null component_id.
    """
    grouped = _grouped(docs, ["doc_id"], F.col("doc_id"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component: that of its smallest doc_id.

    Rows are told apart by id and a hash of the text, so different texts that
    share an id are judged each by its own component. Of repeated rows one
    stays. Documents without an id stay. Further columns may have any name.
    """
    content = "_content"
    while content in (c.lower() for c in docs.columns):
        content += "_"
    docs = docs.withColumn(content, F.xxhash64("text"))
    first = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "_content"))
    grouped = _grouped(docs.select("doc_id", "text", F.col(content).alias("_content")), ["doc_id", "_content"], first)
    others = grouped.where("doc_id != component_id.doc_id or doc_id is not null and _content != component_id._content")
    dropped = stored(others.select("doc_id", "_content").distinct(), "simhash-dropped")
    kept = docs.join(dropped, (docs["doc_id"] == dropped["doc_id"]) & (docs[content] == dropped["_content"]), "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", content]).union(kept.where("doc_id is null")).drop(content)
