"""Token ids in shards that answer queries: a wavelet matrix for each.

A wavelet matrix keeps one bit of every token per plane, highest bit first; each
plane is ordered by the bits before it. Counts of ones at regular steps make it
possible to read any token, count a token's occurrences before a place, and
find its n-th occurrence, without unpacking the rest.

Shards are rows of a Parquet table, which Spark writes to any store, once, even
if tasks are repeated. Documents lie in ascending doc_id order, each closed by
an end token.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.llm.storage import scratch_dir
from netlens.llm.words import PLAIN, Memo, byte_characters

END = 2
#: A shard is closed after so many tokens; its last document may reach beyond.
SHARD_TOKENS = 1 << 20
#: Words that a task remembers the ids of, about 200 MB; forgetting frequent ones costs more than the space.
KNOWN_WORDS = 1_000_000
#: Bits between two stored counts of ones.
STEP = 512
SHARDS = "part int, shard int, doc_ids array<long>, lengths array<long>, n_tokens long, planes array<binary>, ones array<binary>"
_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary())),
])


class WaveletMatrix:
    """A sequence of ids as bit planes with counts of ones."""

    def __init__(self, n: int, planes: list[bytes], ones: list[bytes]):
        self.n, self.planes, self.ones = n, planes, ones
        self.counts = [np.frombuffer(o, "<u4") for o in ones]
        self.zeros = [n - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Planes for as many bits as the largest id has, at least one."""
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, ones = [], []
        for bit in reversed(range(bits)):
            plane = (ids & ids.dtype.type(1 << bit)).astype(bool)
            packed = np.packbits(plane, bitorder="little")
            padded = np.pad(packed, (0, -len(packed) % (STEP // 8))).reshape(-1, STEP // 8)
            counts = np.bitwise_count(padded).sum(axis=1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ones.append(np.concatenate(([0], np.cumsum(counts))).astype("<u4").tobytes())
            ids = np.concatenate((ids.take(np.flatnonzero(~plane)), ids.take(np.flatnonzero(plane))))
        return cls(len(ids), planes, ones)

    def _rank(self, plane: int, i: int) -> int:
        """Ones before place ``i`` of a plane."""
        block = i // STEP
        rest = int.from_bytes(self.planes[plane][block * STEP // 8 : (i + 7) // 8], "little") & ((1 << (i - block * STEP)) - 1)
        return int(self.counts[plane][block]) + rest.bit_count()

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Place of the ``k``-th (from 0) of a plane's ones or zeros."""
        low, high = 0, self.n
        while low < high:
            mid = (low + high) // 2
            before = self._rank(plane, mid + 1)
            low, high = (low, mid) if (before if bit else mid + 1 - before) > k else (mid + 1, high)
        return low

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        out = 0
        for plane, zeros in enumerate(self.zeros):
            bit = self.planes[plane][i // 8] >> (i % 8) & 1
            ones = self._rank(plane, i)
            i, out = (zeros + ones if bit else i - ones), out * 2 + bit
        return out

    def _interval(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._rank(plane, start), self._rank(plane, end)
            start, end = (zeros + a, zeros + b) if token >> (len(self.planes) - 1 - plane) & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before place ``end``."""
        start, end = self._interval(token, self.n if end is None else end)
        return end - start

    def find(self, token: int, k: int) -> int | None:
        """Place of the ``k``-th occurrence (from 0), or None."""
        start, end = self._interval(token, self.n)
        if k >= end - start:
            return None
        i = start + k
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            i = self._select(plane, bit, i - self.zeros[plane] if bit else i)
        return i

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n, bitorder="little").view(bool)
            at, last = np.flatnonzero(~ones), out
            out = np.empty_like(last)
            out[at] = last[: len(at)]
            out[np.flatnonzero(ones)] = last[len(at) :] | last.dtype.type(1 << bit)
        return out.astype("<u4")


@lru_cache(maxsize=1)
def _memo(path: str) -> Memo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    characters = {b: c for c, b in byte_characters().items()}
    written = {c: "".join(characters[b] for b in chr(c).encode()) for c in (32, *range(128, 0x250))}

    def encode(pieces: list[str]) -> list[bytes]:
        """Plain words need no splitting, so they go to the library's model as its vocabulary writes them."""
        plain = [p for p in pieces if PLAIN.fullmatch(p)]
        ids = {p: array("I", [t.id for t in tokenize(w)]).tobytes() for p, w in zip(plain, "\n".join(plain).translate(written).split("\n"))}
        others = [p for p in pieces if p not in ids]
        ids |= {p: array("I", e.ids).tobytes() for p, e in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False))}
        return [ids[p] for p in pieces]

    return Memo(encode, limit=KNOWN_WORDS)


def _shard(part: int, number: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), "<u4"))
    row = (part, number, doc_ids, [len(t) // 4 for t in texts], matrix.n, matrix.planes, matrix.ones)
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _ARROW)], schema=_ARROW)


def write_shards(docs: DataFrame, tokenizer: str, path: str, end: int = END, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text and write the shards to ``path``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library. Null texts
    are empty and consist of their end token. Null doc_ids come first; equal
    ones follow each other in text order.
    """
    close = array("I", [end]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, number, ids, texts, size, part = _memo(tokenizer), 0, [], [], 0, 0
        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), memo.texts(t.as_py() for t in batch["text"])):
                ids.append(doc_id)
                texts.append(packed + close)
                size += len(packed) // 4 + 1
                if size >= shard_tokens:
                    yield _shard(part, number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield _shard(part, number, ids, texts)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").select("*", F.spark_partition_id().alias("part"))
    in_order.sortWithinPartitions("doc_id", "text").mapInArrow(run, SHARDS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back: doc_id, start, n_tokens, ids_crc32 of every document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end token, ``ids_crc32`` is over the ids as little-endian 32-bit integers.
    """
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, shard, doc_ids, lengths, n, planes, ones = (column[i].as_py() for column in batch.columns)
                data = memoryview(WaveletMatrix(n, planes, ones).ids()).cast("B")
                starts = [0, *np.cumsum(lengths).tolist()]
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, starts[1:])]
                yield pa.record_batch([[part] * len(crc), [shard] * len(crc), doc_ids, starts[:-1], lengths, crc], schema=schema)

    shards = spark.read.schema(SHARDS).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before().orderBy("part")), F.lit(0)).alias("first"))
    starts = sizes.join(parts, "part").select("part", "shard", (F.col("first") + F.coalesce(F.sum("n_tokens").over(before("part").orderBy("shard")), F.lit(0))).alias("first"))
    rows = shards.mapInArrow(run, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "shard"]).select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def shard_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as shards in the shared folder and read them back."""
    path = os.path.join(scratch_dir(docs.sparkSession, "token-shards"), "shards")
    write_shards(docs, tokenizer, path)
    return read_documents(docs.sparkSession, path)
