"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

Every stage is a function of (spark, docs, base_dir). Its result is written as
Parquet and read again as the next one's ``docs``, so a lost executor costs at
most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.llm import bpe, mixing, pii, quality_rules, simhash_dedup
from netlens.llm.queries import vocabulary
from netlens.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.keep_first(docs)


def redact(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, vocabulary())


STAGES = [("quality", quality), ("deduplicate", deduplicate), ("redact", redact), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
