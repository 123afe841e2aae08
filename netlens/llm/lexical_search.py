"""Exact ranked search: for every query the documents whose terms match it best.

Documents are searched in shards. A shard sorts its documents by similarity and
cuts each term's posting list into blocks of documents that are alike. A block
keeps the largest value that any of its documents has for every term that
queries ask together with this one. That summary bounds the score of all
documents in the block, so a block is skipped only if none of them can reach
the best ones found so far, and the result is that of scoring every document.

Terms are runs of digits, letters and characters beyond ASCII; only A-Z are
lower-cased. A term's weight falls with the number of documents that hold it,
and its value in a document rises with its occurrences and falls with the
document's length. All but the logarithm is integer arithmetic, so scores don't
depend on the order in which they are added up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.storage import stored

#: Different terms in a block of queries, which costs one pass over the documents; one longer query is a block, too.
BLOCK_TERMS = 8192
#: Documents in a shard: with BLOCK_TERMS terms they take 128 MB.
SHARD_DOCUMENTS = 4096
#: Documents that a shard's others are compared with to sort them.
PIVOTS = 32
#: Documents in a block of a posting list, at most.
BLOCK_DOCUMENTS = 64
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

Query = tuple[np.ndarray, np.ndarray]  # its terms and their weights, repeats included


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(_TERM_BYTES).split()


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """item_ids and terms of the queries, in blocks."""
    ids, found, known = [], [], set()
    for row in queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator():
        own = Counter(terms(bytes(row["text"] or b"")))
        if found and len(known | own.keys()) > BLOCK_TERMS:
            yield ids, found
            ids, found, known = [], [], set()
        ids.append(row["item_id"])
        found.append(own)
        known |= own.keys()
    if found:
        yield ids, found


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, number of terms, and which terms of ``vocabulary`` occur how often; only documents with a term."""
    schema = pa.schema([("doc_id", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if found := terms(text.as_py() or b""):
                    counts = Counter(map(vocabulary.get, found))
                    counts.pop(None, None)
                    rows.append((doc_id, len(found), list(counts), list(counts.values())))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


class Best:
    """The ``k`` highest scores of a query so far; of equal ones those with the smallest doc_ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        best = np.lexsort((ids, -scores))[: self.k]
        best = best[scores[best] > 0]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.k:
            self.least = int(self.scores[-1])  # a document needs as much to get in


class Shard:
    """Posting lists in blocks over ``values``: one row per document, one column per term."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, together: list[np.ndarray]):
        pivots = values[:: max(1, len(values) // PIVOTS)][:PIVOTS].astype(np.float32)
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True) + 1
        nearest = np.argmax(values.astype(np.float32) @ pivots.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        self.ids, self.values, self.nearest = ids[order], values[order], nearest[order]
        self.together, self.highest = together, values.max(axis=0).astype(np.int64)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with ``term``, the sizes of their blocks, and the blocks' summaries."""
        if term not in self.lists:
            docs = np.flatnonzero(self.values[:, term])
            block = self.nearest[docs] * len(self.ids) + np.arange(len(docs)) // BLOCK_DOCUMENTS
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            summaries = np.maximum.reduceat(self.values[np.ix_(docs, self.together[term])], starts)
            self.lists[term] = docs, np.diff(starts, append=len(docs)), summaries
        return self.lists[term]

    def search(self, query: Query, best: Best) -> None:
        """Add the documents that belong to the query's best ones."""
        asked, weights = query
        most = self.highest[asked] * weights
        order = np.argsort(-most, kind="stable")
        rest = np.cumsum(most[order][::-1])[::-1]  # what documents without the terms before can reach
        seen = np.zeros(len(self.ids), bool)
        for term, reach in zip(asked[order].tolist(), rest.tolist()):
            if reach < best.least:
                return
            docs, sizes, summaries = self.blocks(term)
            bounds = summaries[:, np.searchsorted(self.together[term], asked)] @ weights
            docs = docs[np.repeat(bounds >= best.least, sizes)]
            docs = docs[~seen[docs]]
            if len(docs):
                seen[docs] = True
                best.add(self.values[np.ix_(docs, asked)] @ weights, self.ids[docs])


def _search(postings: DataFrame, queries: list[Query], n_terms: int, n_docs: int, n_all: int, k: int) -> DataFrame:
    """(query, doc_id, score) of the best documents that each task finds."""
    together: list[set] = [set() for _ in range(n_terms)]
    for asked, _ in queries:
        for term in asked.tolist():
            together[term].update(asked.tolist())
    asked_together = [np.array(sorted(t), np.int32) for t in together]

    def shard(batch: pa.RecordBatch) -> Shard:
        length, counts, asked = (np.asarray(a).astype(np.int64) for a in (batch["length"], batch["counts"].flatten(), batch["terms"].flatten()))
        row = np.repeat(np.arange(len(batch)), np.asarray(batch["terms"].value_lengths()))
        norm = 100 - 75 + 75 * length * n_docs // n_all
        values = np.zeros((len(batch), n_terms), np.int32)
        values[row, asked] = 1_000_000_000 * counts // (1000 * counts + 8 * norm[row])
        return Shard(np.asarray(batch["doc_id"]), values, asked_together)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for part in _regrouped(batches):
            documents = shard(part)
            for query, found in zip(queries, best):
                documents.search(query, found)
        for i, found in enumerate(best):
            yield pa.record_batch([pa.array([i] * len(found.ids), pa.int32()), found.ids, found.scores], names=["query", "doc_id", "score"])

    return postings.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "query int, doc_id long, score long")


def _regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of SHARD_DOCUMENTS."""
    held, n = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, SHARD_DOCUMENTS - n)
            held.append(part)
            n += len(part)
            batch = batch.slice(len(part))
            if n == SHARD_DOCUMENTS:
                yield pa.concat_batches(held)
                held, n = [], 0
    if held:
        yield pa.concat_batches(held)


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank, doc_id, score.

    Ranks start at 1, the highest score first, and equal scores by doc_id.
    Documents that share no term of any weight with a query aren't ranked for
    it, so a query can have fewer rows or none, as null and empty ones do.

    Texts of any length are read whole. Documents without a doc_id count in the
    statistics but aren't listed. Of documents that share a doc_id each is
    ranked. Queries that repeat in id and text are one; those that only share
    the id are ranked each by itself.
    """
    spark, parts = docs.sparkSession, []
    for item_ids, found in _query_blocks(queries):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*found)))}
        postings = stored(_postings(docs, vocabulary), "postings")
        n_docs, n_all = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = dict(map(tuple, postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))  # at most one row a term
        weight = {i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in vocabulary.values()}
        asked = [[(vocabulary[t], n * weight[vocabulary[t]]) for t, n in own.items() if vocabulary[t] in holding] for own in found]
        rows = _search(postings, [tuple(np.array(sorted(a), np.int64).reshape(-1, 2).T) for a in asked], len(vocabulary), n_docs, max(1, n_all), k)
        in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = rows.select("*", F.row_number().over(in_order).alias("rank")).where(F.col("rank") <= k)
        items = spark.createDataFrame(list(enumerate(item_ids)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        parts.append(stored(ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    if not parts:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where(F.lit(False))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
