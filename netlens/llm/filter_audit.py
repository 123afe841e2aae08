"""How document filters interact: what each removes, in any order, and what it removes for nothing.

Every document gets a 32-bit survival word with a bit for each subset of the five
filters, set if the document passes all filters of that subset. Added up bit by
bit, the words say how many documents every subset leaves, and the differences
between subsets are what a filter removes after any others. So one pass over the
texts answers for all 120 orders.

A document fails a filter if it

* A: has fewer than 200 words,
* B: has fewer different words than half its words (case counts),
* C: has capital letters A-Z for more than 2% of its characters,
* D: holds any of the symbols ``#$%&*|``,
* E: has the same text as a document with a smaller doc_id.

Words are separated by ASCII white space. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.storage import stored

FILTERS = "ABCDE"
MIN_WORDS = 200
SYMBOLS = b"#$%&*|"
_CAPITALS, _FOLLOWING_BYTES = bytes(range(65, 91)), bytes(range(128, 192))
_SUBSETS = np.arange(1 << len(FILTERS))
#: The survival word for each set of failed filters: the subsets that hold none of them.
_WORDS = ((_SUBSETS[:, None] & _SUBSETS == 0).astype(np.uint32) << _SUBSETS.astype(np.uint32)).sum(axis=1, dtype=np.uint32)

#: Each step of each order: its filter, and the subsets applied before and after it.
_ORDERS = ["".join(order) for order in permutations(FILTERS)]
_FILTER = np.array([[FILTERS.index(f) for f in order] for order in _ORDERS])
_AFTER = np.cumsum(1 << _FILTER, axis=1)
_BEFORE = _AFTER - (1 << _FILTER)
_REPORT = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32())] + [
    (name, pa.int64()) for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
])


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text in UTF-8 fails, as bits from the lowest."""
    words = text.split()  # bytes are split at ASCII white space only
    characters = len(text.translate(None, _FOLLOWING_BYTES))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (len(words) < MIN_WORDS, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * characters, any(s in text for s in SYMBOLS))
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, by carry-save addition.

    Three words are added bit by bit into a sum and a carry that counts twice.
    Sums are added on until two are left; then it is the carries' turn.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate((either ^ c, words[3 * n :]))
        for word in words:
            counts += weight * (int(word) >> np.arange(32) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents left by each subset, for each part of a batch: all, good and toxic ones."""
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        part, failed, good, toxic = (np.asarray(a) for a in (parts.indices, batch["failed"], batch["good"].cast(pa.int8()), batch["toxic"].cast(pa.int8())))
        order = np.argsort(part, kind="stable")
        words, good, toxic = _WORDS[failed[order]], good[order] == 1, toxic[order] == 1
        for i, rows in enumerate(np.split(np.arange(len(order)), np.searchsorted(part[order], np.arange(1, len(parts.dictionary))))):
            counts = [positional_popcounts(words[rows][chosen]) for chosen in (slice(None), good[rows], toxic[rows])]
            yield pa.record_batch([pa.array([parts.dictionary[i].as_py()] * 32), pa.array(_SUBSETS, pa.int32()), *counts], names=["part", "subset", "n", "good", "toxic"])


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every step of every order, from the documents that each subset leaves."""
    for batch in batches:
        for part, left in zip(batch["part"].to_pylist(), batch["left"].to_pylist()):
            n, good, toxic = (np.array([subset[name] for subset in left]) for name in ("n", "good", "toxic"))
            removed = n[_BEFORE] - n[_AFTER]
            alone = 1 << np.arange(len(FILTERS))
            shapley = np.array([removed[_FILTER == f].sum() for f in range(len(FILTERS))])
            columns = [n[_AFTER], removed, (n[0] - n[alone])[_FILTER] - removed, (n[_SUBSETS[-1] - alone] - n[-1])[_FILTER], good[_BEFORE] - good[_AFTER], toxic[_BEFORE] - toxic[_AFTER], shapley[_FILTER]]
            steps = len(FILTERS)
            names = [pa.array([part] * removed.size), pa.array(np.repeat(_ORDERS, steps)), pa.array(np.tile(np.arange(1, steps + 1), len(_ORDERS)), pa.int32())]
            yield pa.record_batch([*names, *(pa.array(c.ravel()) for c in columns)], schema=_REPORT)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each source of ``docs``.

    One row per ``part`` (the source; null and empty are one part), ``filter_order``
    and ``step``. Counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but were removed before), ``unique_fails`` (fail
    no other filter), ``good_lost`` and ``toxic_lost`` (removed, and labelled
    quality 1 or toxic 1), and ``shapley``, what the filter removes in all 120
    orders together.

    Texts of any length are read whole. Rows that share a doc_id and text count
    each; none is the other's copy. A null doc_id is no copy either, and has no
    label. If labels of one doc_id differ, 1 counts. No documents give no rows.
    """

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([failed_filters(text) for text in batch], dtype="int32")

    text = F.coalesce("text", F.lit("")).cast("binary")
    checked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), F.pandas_udf(run, "int")(text).alias("failed"))
    checked = stored(checked, "filter-audit")
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    marks = labels.groupBy("doc_id").agg(*[F.max(F.col(c) == 1).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    copy = F.when(F.col("doc_id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    judged = checked.join(first, "digest", "left").join(marks, "doc_id", "left").select("part", (F.col("failed") + copy).alias("failed"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    left = judged.mapInArrow(_survivors, "part string, subset int, n long, good long, toxic long")
    left = left.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    left = left.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("left"))
    return left.mapInArrow(_report, "part string, filter_order string, step int, " + ", ".join(f"{f.name} long" for f in list(_REPORT)[3:]))
