"""Web archives, the filter audit and ranked search on small made-up texts, against round trips and brute force."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from netlens.llm import filter_audit, lexical_search, warc

draw = random.Random(11)
WORDS = ["".join(draw.choices("etaoinshrdé", k=draw.randint(1, 6))) for _ in range(150)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _prose(n: int, words=WORDS) -> str:
    return " ".join(draw.choices(words, k=n))


TEXTS = [
    None, "", " \n", "A", "x" * 2000, _prose(250), _prose(250) + " 5 %", "a b " * 150, "Ab Cd " * 150, "\x85\xa0 " * 250, "Ünïcode-Ärger, 漢字! 1st_2nd",
    *[_prose(draw.randint(150, 260), WORDS if i % 3 else WORDS[:60]) + draw.choice(["", " #", " AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA"]) for i in range(60)],
]
TEXTS += [TEXTS[i] for i in (5, 5, 6, 8, 1, 0, 20, 21, 21)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % len(TEXTS) if len(TEXTS) % 3 else i, t, [None, "", "a", "b"][i % 4], "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(5)


def test_survival_words_add_up_bit_by_bit():
    for n in (0, 1, 2, 3, 1000):
        words = np.array([draw.getrandbits(32) for _ in range(n)], np.uint32)
        assert filter_audit.positional_popcounts(words).tolist() == [sum(int(w) >> i & 1 for w in words) for i in range(32)]


def test_filter_audit_equals_filtering_in_every_order(spark, docs):
    rows = docs.collect()
    marks = {r["doc_id"]: (draw.randint(0, 1), draw.randint(0, 1)) for r in rows if draw.random() < 0.6}
    labels = spark.createDataFrame([(i, q, t, "z") for i, (q, t) in marks.items()], "doc_id long, quality int, toxic int, source string")
    first: dict[str, int] = {}
    for r in rows:
        first[r["text"] or ""] = min(r["doc_id"], first.get(r["text"] or "", r["doc_id"]))
    failed = {}
    for r in rows:
        text = r["text"] or ""
        words = WORD.findall(text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), r["doc_id"] > first[text])
        failed[r["doc_id"]] = {f for f, fails in zip("ABCDE", tests) if fails}
    want = {}
    for part in ("", "a", "b"):
        ids = [r["doc_id"] for r in rows if (r["source"] or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone, kept = [i for i in left if f in failed[i]], [i for i in left if f not in failed[i]]
                failing = [i for i in ids if f in failed[i]]
                lost = [sum(marks.get(i, (0, 0))[k] for i in gone) for k in (0, 1)]
                want[part, order, step] = [len(kept), len(gone), len(failing) - len(gone), sum(failed[i] == {f} for i in failing), *lost]
                shapley[f] += len(gone)
                left = kept
        for (p, order, step), row in want.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    got = filter_audit.audit(docs, labels)
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got.collect()} == want
    assert filter_audit.audit(docs.where("false"), labels).count() == 0
    assert filter_audit.audit(docs, labels.where("false")).agg(F.sum("good_lost")).first()[0] == 0


def _ranking(rows, query: str | None) -> list[tuple[int, int]]:
    """Scores of all documents by the formula, the best ten."""
    found = {r["doc_id"]: Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(r["text"] or "")) for r in rows}
    found = {i: c for i, c in found.items() if c}
    n_all = sum(c.total() for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    out = []
    for i, counts in found.items():
        m, score = 25 + 75 * counts.total() * len(found) // n_all, 0
        for t in (re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(query or "")):
            if counts[t]:
                score += math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
        out.append((i, score))
    return sorted([x for x in out if x[1] > 0], key=lambda x: (-x[1], x[0]))[:10]


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)  # several blocks of queries
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 3)
    texts = [None, "", "!?", "nowhere", "Ünïcode ärger Ärger 漢字", "the A a", *[_prose(draw.randint(1, 40)) for _ in range(12)], TEXTS[20][:300], TEXTS[5]]
    queries = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "item_id int, text string, score int")
    got = lexical_search.search(docs, queries.union(queries.limit(8))).collect()
    rows = docs.collect()
    for i, text in enumerate(texts):
        own = sorted((r["rank"], r["doc_id"], r["score"]) for r in got if r["item_id"] == i)
        assert own == [(rank, *found) for rank, found in enumerate(_ranking(rows, text), 1)], text
    assert lexical_search.search(docs.where("false"), queries).count() == 0
    assert lexical_search.search(docs, queries.where("false")).count() == 0


def test_blocks_skip_documents_but_never_a_best_one():
    values = np.zeros((600, 40), np.int32)
    rng = np.random.default_rng(3)
    for row in values:
        row[rng.integers(0, 40, 6)] = rng.integers(1, 1000, 6)
    shard = lexical_search.Shard(np.arange(600), values, [np.arange(40, dtype=np.int32)] * 40)
    for _ in range(50):
        asked, weights = np.sort(rng.permutation(40)[:5]), rng.integers(0, 50, 5)
        best = lexical_search.Best(10)
        shard.search((asked, weights), best)
        scores = values[:, asked].astype(np.int64) @ weights
        assert list(zip(best.scores, best.ids)) == [(scores[i], i) for i in np.lexsort((np.arange(600), -scores))[:10] if scores[i]]


def _archived(spark, pages, path, **options):
    warc.write_archive(pages, path, **options)
    return {(r["page_id"], r["url"]): r for r in warc.read_archive(spark, path).collect()}


def test_archive_gives_every_page_back(spark, tmp_path):
    html = [None, "", "<p>é漢</p>", "\r\n\r\nWARC/1.1\r\n", "<p>same</p>", "<p>same</p>", "x" * 300_000, *[f"<p>{_prose(80)}</p>" for _ in range(80)], "<p>same</p>", ""]
    rows = [(i, f"http://host.example/{i}", t, 7) for i, t in enumerate(html)] + [(None, None, "<p>same</p>", 7), (200, "http://host.example/a b\nc", "<b>", 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(7)
    got = _archived(spark, pages, str(tmp_path / "a"), ranges=5, file_bytes=5000)
    last = {(t or ""): i for i, _, t, _ in rows if i is not None}
    for i, url, text, _ in rows:
        row, data = got[i, url and url.replace(" ", "%20").replace("\n", "%0A")], (text or "").encode()
        first = i is None or last[text or ""] == i
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first else ("revisit", last[text or ""]))
        assert row["payload"] == (data if first else None)
    assert len(got) == len(rows)
    # Another run over differently dealt pages gives the same files.
    _archived(spark, pages.repartition(3), str(tmp_path / "b"), ranges=5, file_bytes=5000)
    files = {k: sorted(os.listdir(tmp_path / k / "files")) for k in "ab"}
    files = {k: [f for f in v if not f.endswith(".crc")] for k, v in files.items()}
    assert files["a"] == files["b"] and len(files["a"]) > 8 and not any(f.endswith(".open") for f in files["a"])
    assert all((tmp_path / "a/files" / f).read_bytes() == (tmp_path / "b/files" / f).read_bytes() for f in files["a"])


def test_archive_of_nothing_and_small_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (2, "u", "ab"), (3, "v", "abc"), (4, "v", "abc")], "page_id long, url string, html string")
    assert _archived(spark, pages.where("false"), str(tmp_path / "none")) == {}
    got = _archived(spark, pages, str(tmp_path / "small"), least_revisit=3)
    assert {k[0]: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)}
    assert warc.read_archive(spark, str(tmp_path / "small"), payloads=False).count() == 5


def test_damaged_payloads_are_found(tmp_path):
    import gzip
    import io

    record = gzip.decompress(warc.page_record(1, "u", b"payload", None, warc.UNKNOWN_DATE))
    assert next(warc.read_records(io.BytesIO(record)))[-1] == b"payload"
    with pytest.raises(ValueError):
        next(warc.read_records(io.BytesIO(record.replace(b"payload\r", b"paYload\r"))))
