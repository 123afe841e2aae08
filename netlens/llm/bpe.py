"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

Words that make up a noticeable share of the corpus are encoded once and
compiled into a transducer file (:mod:`netlens.llm.lexicon`) that executors
memory-map. Any other word is merged pair by pair, as the vocabulary says, so
the ids are always exact; the lexicon only saves work.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.lexicon import Lexicon, compile_lexicon
from netlens.llm.storage import write_shared_file
from netlens.llm.words import PLAIN, SPACE, Memo, byte_characters

#: Share of all texts' characters that a word of the lexicon accounts for: at most 1 / SHARE words do.
SHARE = 1e-5
#: Bytes of the longest words that are merged together with others, and how many words are: few enough to stay in a processor's cache.
WIDEST, TOGETHER = 40, 4096
#: Ids that are handed on at once, about.
BATCH_IDS = 1 << 18
_TOKENS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class Vocabulary:
    """Merges and tokens of a byte-level BPE in the tokenizers library's JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids, to_byte = data["model"]["vocab"], byte_characters()
        self.bytes = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        self.single = [0] * 256
        for i, token in self.bytes.items():
            if len(token) == 1:
                self.single[token[0]] = i
        pairs = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        merges = np.array([(a * len(ids) + b, rank, new) for (a, b), (rank, new) in self.merges.items()], np.int64).reshape(-1, 3)
        self.pairs, self.ranks, _ = merges[np.argsort(merges[:, 0])].T.copy()
        self.ranks = self.ranks.astype(np.int32)
        self.merged = np.zeros(len(merges), np.int32)
        self.merged[merges[:, 1]] = merges[:, 2]
        self.size, self.first = len(ids), np.array(self.single, np.int32)
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.bytes |= {i: content.encode() for content, i in self.special.items()}
        self.cut_special = regex.compile("|".join(f"({regex.escape(s)})" for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the earliest merge first, the leftmost if it occurs twice."""
        ids = [self.single[b] for b in word]
        merges, after, before = self.merges, list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(m[0], i, pair, m[1]) for i, pair in enumerate(zip(ids, ids[1:])) if (m := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, i, pair, new = heapq.heappop(queue)
            j = after[i]
            if ids[i] != pair[0] or j >= len(ids) or ids[j] != pair[1]:
                continue  # a neighbouring merge has changed this pair
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
                if m := merges.get((new, ids[after[j]])):
                    heapq.heappush(queue, (m[0], i, (new, ids[after[j]]), m[1]))
            if before[i] >= 0 and (m := merges.get((ids[before[i]], new))):
                heapq.heappush(queue, (m[0], before[i], (ids[before[i]], new), m[1]))
        return [i for i in ids if i >= 0]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs, and the number of merges for those that don't merge."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.ranks[at], np.int32(len(self.pairs)))

    def merge_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What ``merge`` gives for many words: all their ids in a row, and how many each has.

        ``data`` holds the words' bytes. Each step does one merge in every word
        that has any left, so words lose one id a step until they are done.
        """
        sizes = ends - starts
        out = np.full((len(starts), int(sizes.max(initial=1))), -1, np.int32)
        filled = np.arange(out.shape[1]) < sizes[:, None]
        out[filled] = self.first[data[_ranges(starts, sizes)]]
        word, ids = np.arange(len(out)), out.copy()
        ranks = self._rank(ids[:, :-1], ids[:, 1:]) if len(self.pairs) else ids[:, :0]
        while ranks.shape[1] and len(word):
            at = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(at)), at]
            more = rank < len(self.pairs)
            if not more.all():
                out[word[~more]] = -1
                out[word[~more], : ids.shape[1]] = ids[~more]
                word, ids, ranks, at, rank = (a[more] for a in (word, ids, ranks, at, rank))
            row, column = np.arange(len(at)), np.arange(ids.shape[1] - 1)
            after = column + (column > at[:, None])
            ids = np.take_along_axis(ids, after, axis=1)
            ids[row, at] = self.merged[rank]
            ranks = np.take_along_axis(ranks, after[:, :-1], axis=1)
            for left in (at - 1, at):  # the pairs that hold the new id
                near = (left >= 0) & (left < ranks.shape[1])
                i, left = row[near], left[near]
                ranks[i, left] = self._rank(ids[i, left], ids[i, left + 1])
        out[word] = -1
        out[word, : ids.shape[1]] = ids
        return out[out >= 0], (out >= 0).sum(axis=1)

    def decode(self, ids: array) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i]`` to ``starts[i] + sizes[i]`` for all i in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Encoder:
    """Whole texts to ids. Special tokens are recognised in the text."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.memo = Memo(self._pieces)

    def _with_special(self, piece: str) -> bytes:
        out, special = array("I"), self.vocabulary.special
        for part in self.vocabulary.cut_special.splititer(piece):
            if part in special:
                out.append(special[part])
            else:
                for token in _TOKENS.findall(part or ""):
                    out.extend(self.vocabulary.merge(token.encode()))
        return out.tobytes()

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The packed ids of each piece of text."""
        special, apart = self.vocabulary.special, {}
        words, n_words = [], []
        for i, piece in enumerate(pieces):
            if PLAIN.fullmatch(piece):
                own = [piece]
            elif any(s in piece for s in special):
                apart[i], own = self._with_special(piece), []
            else:
                own = _TOKENS.findall(piece)
            words += own
            n_words.append(len(own))
        packed, ends = self._words([w.encode() for w in words])
        ends = np.concatenate(([0], ends))[np.cumsum([0, *n_words])] * 4
        out = [packed[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        for i, ids in apart.items():
            out[i] = ids
        return out

    def _words(self, words: list[bytes]) -> tuple[bytes, np.ndarray]:
        """The packed ids of all words, and where each word's ids end."""
        data, sizes = np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        number = self.lexicon.find(data, ends - sizes, ends) if self.lexicon else np.full(len(words), -1)
        known = np.flatnonzero(number >= 0)
        short, long = np.flatnonzero((number < 0) & (sizes <= WIDEST)), np.flatnonzero((number < 0) & (sizes > WIDEST))
        n_ids, parts = np.zeros(len(words), np.int64), []
        if len(known):
            at = self.lexicon.at.astype(np.int64)
            first, n_ids[known] = at[number[known]], at[number[known] + 1] - at[number[known]]
            parts.append((known, self.lexicon.ids[_ranges(first, n_ids[known])]))
        short = short[np.argsort(sizes[short], kind="stable")]
        for some in (short[i : i + TOGETHER] for i in range(0, len(short), TOGETHER)):
            ids, n_ids[some] = self.vocabulary.merge_all(data, ends[some] - sizes[some], ends[some])
            parts.append((some, ids))
        for i in long.tolist():
            ids = self.vocabulary.merge(words[i])
            n_ids[i] = len(ids)
            parts.append((np.array([i]), ids))
        stops = np.cumsum(n_ids)
        out = np.empty(int(n_ids.sum()), "<u4")
        for which, ids in parts:
            out[_ranges(stops[which] - n_ids[which], n_ids[which])] = ids
        return out.tobytes(), stops

    def texts(self, texts) -> Iterator[bytes]:
        """The packed ids of each text."""
        return self.memo.texts(texts)


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, lexicon: str) -> Encoder:
    return Encoder(_vocabulary(vocabulary), Lexicon(SparkFiles.get(lexicon)))


def frequent_words(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """(word, n): runs of letters that make up at least ``share`` of the characters of all texts."""
    texts = docs.select("text")
    total = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r" ?\p{L}+"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * F.length("word") >= share * total)


def share_lexicon(docs: DataFrame, vocabulary: str) -> str:
    """Compile the frequent words of ``docs`` and hand the file to all executors; its name."""
    spark: SparkSession = docs.sparkSession
    merge = Vocabulary(vocabulary).merge
    words = [row.word.encode() for row in frequent_words(docs).select("word").collect()]  # at most 1 / SHARE
    data = compile_lexicon({word: merge(word) for word in words})
    name = f"lexicon-{uuid.uuid4().hex}"  # Spark hands out one file of each name
    spark.sparkContext.addFile(write_shared_file(spark, name, data))
    return name


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text.

    A null text is empty. Texts of any length are encoded whole, and each of
    several rows that repeat gets its own ids.
    """
    lexicon = share_lexicon(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, lexicon)
        for batch in batches:
            first, held, size = 0, [], 0
            for i, packed in enumerate(encoder.texts(t.as_py() for t in batch["text"]), 1):
                held.append(packed)
                size += len(packed) // 4
                if size >= BATCH_IDS or i == len(batch):
                    ends = np.cumsum([0, *map(len, held)]) // 4
                    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(held), "<i4")))
                    yield pa.record_batch([batch["doc_id"].slice(first, len(held)), ids], names=["doc_id", "ids"])
                    first, held, size = i, [], 0
        encoder.memo.known.clear()  # the process lives on and other stages need its memory

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``ids``."""

    def run(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _vocabulary(vocabulary)
        for batch in ids:
            yield pd.Series([words.decode(row) for row in batch], dtype=object)

    return encoded.select("doc_id", F.pandas_udf(run, "string")("ids").alias("text"))


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The hashes are those of the ids as little-endian 32-bit integers and of the
    decoded text in UTF-8. A null text is empty.
    """
    lexicon = share_lexicon(docs, vocabulary)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary, lexicon)
        for batch in texts:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.vocabulary.decode(array("I", ids)).encode()).hexdigest()) for ids in encoder.texts(batch)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digests = F.pandas_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digests("text").alias("_d")).select("doc_id", "_d.*")
