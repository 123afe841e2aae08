"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters has a hash. Of each ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost if several are equal, together with
its position. Two texts that share a passage of ``GRAM + WINDOW - 1`` characters
therefore always share a fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.storage import stored

#: Both are powers of two, so that hashes and minima build up by doubling.
GRAM = 8
WINDOW = 16
#: Characters hashed at once; stretches overlap, so results don't depend on it.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15


def _gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Rolling polynomial hash of every ``GRAM`` characters, mixed so that minima are spread evenly."""
    out, power, length = codes.astype(np.uint64) + np.uint64(1), BASE, 1
    while length < GRAM:
        out = out[:-length] * np.uint64(power) + out[length:]
        power, length = power * power % 2**64, length * 2
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _minima(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash of every window, rightmost if equal, each once."""
    value, at, length = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while length < WINDOW:
        right = value[length:] <= value[:-length]
        at = np.where(right, at[length:], at[:-length])
        value = np.minimum(value[length:], value[:-length])
        length *= 2
    return at[np.concatenate(([True], at[1:] != at[:-1]))]


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of a text's fingerprint, in order of position.

    A text shorter than a gram is one gram; one with fewer grams than a window
    is one window. An empty text has no hash.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    if len(codes) < GRAM:
        codes = np.concatenate((codes, np.zeros(GRAM - len(codes), dtype="<u4"))) if len(codes) else codes
    hashes, positions = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start in range(0, max(1, len(codes) - GRAM - WINDOW + 2) if len(codes) else 0, BLOCK):
        grams = _gram_hashes(codes[start : start + BLOCK + GRAM + WINDOW - 2])
        if len(grams) >= WINDOW:
            at = _minima(grams)
        else:
            at = np.array([len(grams) - 1 - int(np.argmin(grams[::-1]))])
        fresh = at[positions[-1][-1] < at + start] if len(positions[-1]) else at
        hashes.append(grams[fresh])
        positions.append(fresh.astype(np.int64) + start)
    return np.concatenate(hashes), np.concatenate(positions)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common hashes among all of both; 1 for two empty fingerprints."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def digest(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Short name of a whole fingerprint."""
    return hashlib.sha256(hashes.astype("<u8").tobytes() + positions.astype("<i8").tobytes()).hexdigest()[:32]


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and the fingerprint of each text: arrays ``hashes`` and ``positions``.

    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            found = [winnow(t) for t in texts]
            yield pa.record_batch([
                batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array([h.view(np.int64) for h, _ in found], pa.list_(pa.int64())),
                pa.array([p for _, p in found], pa.list_(pa.int64())),
            ], ["doc_id", "n_chars", "hashes", "positions"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_chars long, hashes array<long>, positions array<long>")


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(doc_id: int | None, text: str, own: np.ndarray, name: str, following: str, following_hashes: np.ndarray) -> tuple:
    """A row of COMPARED for a text and the one that follows it."""
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    hashes, positions = winnow(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), name, digest(hashes, positions), likeness(own, hashes), likeness(own, following_hashes))


def _batch(rows: list[tuple], like: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in like]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, like)], schema=like)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sorted documents of a partition; its first and last text go on in one more row."""
    like = _schema(COMPARED + ", part int, first_text string, last_text string")
    first = last = None
    for batch in batches:
        out = []
        for doc_id, text, part in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part"))):
            text = text or ""
            hashes, positions = winnow(text)
            if last is None:
                first = (doc_id, text, part)
            else:
                out.append((*_compare(doc_id, text, hashes, digest(hashes, positions), *last), None, None, None))
            last = text, hashes
        yield _batch(out, like)
    if first:
        doc_id, text, part = first
        yield _batch([(doc_id, *[None] * 6, part, text, last[0])], like)


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, following in zip(*(batch[c].to_pylist() for c in ("doc_id", "first_text", "last_text"))):
            hashes, positions = winnow(text)
            out.append(_compare(doc_id, text, hashes, digest(hashes, positions), following, winnow(following)[0]))
        yield _batch(out, _schema(COMPARED))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit of half the text.

    The last half of each text is replaced by the beginning of the next
    document's, in descending doc_id order; after the last comes the first.
    Per document: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next one).
    Null texts are empty. Equal doc_ids follow each other in text order, null
    ones come last. An only document follows itself.

    Documents are sorted by ranges of doc_id, so neighbours mostly meet in one
    task. Where two ranges meet, one text of each is brought together afterwards.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").select("*", F.spark_partition_id().alias("part")).sortWithinPartitions("doc_id", "text")
    compared = stored(in_order.mapInArrow(_within, COMPARED + ", part int, first_text string, last_text string"), "winnowing")
    edges = compared.where("part is not null")
    order = Window.orderBy("part")  # one row for each partition
    pairs = edges.select("part", F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy(F.lit(0)))).alias("earlier"))
    ends = edges.select(F.col("part").alias("earlier"), "last_text")
    meeting = edges.select("part", "doc_id", "first_text").join(pairs, "part").join(ends, "earlier").select("doc_id", "first_text", "last_text")
    names = [c.split()[0] for c in COMPARED.split(", ")]
    return compared.where("part is null").select(names).union(meeting.mapInArrow(_between, COMPARED))
