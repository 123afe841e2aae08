"""The corpus pipeline from end to end on small made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netlens.llm import quality_rules, simhash_dedup

draw = random.Random(17)
WORDS = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text() -> str:
    return " ".join(draw.choices(WORDS, k=draw.randint(60, 120))) + "."


def test_pipeline_filters_deduplicates_redacts_mixes_and_encodes(spark, tmp_path):
    texts = [_text() for _ in range(120)]
    # The address is made up. The last four are an exact copy, a short text, a repeating one, and nothing.
    texts[7] += " Write to jane.doe@mail.example.com."
    texts += [texts[3], "too short", "again and " * 60, None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = {r["doc_id"]: library.decode(r["ids"], skip_special_tokens=False) for r in got}
    assert decoded.keys() <= set(range(120)) and len(decoded) > 50
    assert all(text == texts[i] for i, text in decoded.items() if i != 7)
    assert not any("jane.doe" in text for text in decoded.values())


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_filters_keep_further_columns_of_any_name(spark):
    texts = [_text() for _ in range(60)]
    texts += [texts[3], "too short", None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    names = ["_content", "_Content_", "_doc_id", "_dropped_id", "content", "kept", "fp", "component_id", "n_words", "distance"]
    more = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names))
    for keep in (quality_rules.keep_good, simhash_dedup.keep_first):
        rows = keep(more).collect()
        assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in keep(docs).collect()} and 30 < len(rows) < len(texts)
        assert all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names) and keep(more).columns == more.columns
