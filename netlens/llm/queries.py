"""Corpus jobs over a folder of tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds ``documents``, ``pages``, ``conversations``, ``labels`` and
``benchmark`` as Parquet. Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from netlens.llm import (
    bpe, chat_collapse, filter_audit, html_text, lexical_search, mixing, pii, quality_classifier, quality_rules, simhash_dedup, token_shards, warc, winnowing,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level BPE file that texts are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return pii.personal_data(_table(spark, base_dir, "documents"))


def token_shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents into wavelet-matrix shards and list what the shards hold."""
    return token_shards.shard_documents(_table(spark, base_dir, "documents"), vocabulary())


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, base_dir, "pages"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat text of every conversation that isn't the beginning of a longer one."""
    return chat_collapse.render(_table(spark, base_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_dedup.near_duplicates(_table(spark, base_dir, "documents"))


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(_table(spark, base_dir, "documents"), vocabulary())


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learnt quality score of every document."""
    return quality_classifier.score(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sizes(_table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winnowing fingerprints of every document, before and after an edit."""
    return winnowing.compare_with_edits(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return quality_rules.document_quality(_table(spark, base_dir, "documents")).select(columns)


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all web pages as WARC files and list the records they hold."""
    return warc.archived_pages(_table(spark, base_dir, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five document filters removes, per source and for every order of the filters."""
    return filter_audit.audit(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def benchmark_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
