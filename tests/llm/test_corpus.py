"""Corpus jobs on small made-up texts, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netlens.llm import bpe, chat_collapse, html_text, mixing, pii, quality_classifier, quality_rules, simhash_dedup, token_shards, winnowing
from netlens.llm.lexicon import Lexicon, compile_lexicon
from netlens.llm.words import cut

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
draw = random.Random(5)
WORDS = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(300)]


def _prose(n: int) -> str:
    return " ".join(draw.choices(WORDS, k=n))


def _odd_texts() -> list[str | None]:
    """Nulls, empty and long texts, repeats, odd white space and characters. The e-mail address and numbers are made up."""
    base = _prose(60)
    return [
        None, "", " ", "word", "two  words \n\n here ", base, base, base + " more", "x" * 3000, _prose(4000), "tab\tand nbsp  end \n",
        "mail me: ann.b@mail.example.com, +1 (017) 555-7713", "é́ ʼn 漢字 🙂 don't 123abc <|endoftext|> x<|endoftext|>", "a​ b\x1c c\x85 d 　e",
    ]


ODD_TEXTS = _odd_texts()


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a"][i % 2], 0) for i, t in enumerate(ODD_TEXTS)]
    # Clashing names come along as further columns.
    return spark.createDataFrame(rows, SCHEMA).withColumns({"size": F.lit("s"), "kept": F.lit(1), "fp": F.lit(2), "distance": F.lit(3)})


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.where(F.lit(False))


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_bpe_equals_the_library_and_decodes_exactly(odd, nothing):
    library = Tokenizer.from_file(vocabulary())
    got, texts = _by_id(bpe.round_trip(odd, vocabulary())), ODD_TEXTS
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text
        assert got[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    decoded = _by_id(bpe.decode(bpe.encode(odd, vocabulary()), vocabulary()))
    assert [decoded[i]["text"] for i in range(len(texts))] == [t or "" for t in texts]
    assert bpe.round_trip(nothing, vocabulary()).count() == 0


def test_texts_without_new_words_are_encoded():
    encoder = bpe.Encoder(bpe.Vocabulary(vocabulary()))
    first = list(encoder.texts(["the quiet harbour"]))
    assert list(encoder.texts(["the quiet harbour"])) == first and list(encoder.texts([])) == []


def test_texts_that_fill_a_block_are_encoded(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("harbour "), 1 << 17).alias("text"))
    assert bpe.decode(bpe.encode(docs, vocabulary()), vocabulary()).first()["text"] == "harbour " * (1 << 17)


def test_frequent_words_are_counted_in_all_texts(spark):
    texts = spark.range(30_000).select(F.concat(F.lit("harbour "), F.col("id").cast("string")).alias("text"))
    assert [tuple(row) for row in bpe.frequent_words(texts).collect()] == [("harbour", 30_000)]


def test_lexicon_finds_exactly_its_words(tmp_path):
    entries = {w.encode(): [i, i + 1][: 1 + i % 2] for i, w in enumerate(sorted(set(WORDS)))}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    others = {w[:-1] for w in entries} | {w + b"q" for w in entries} | {b"", b"\xff"}
    words = [*entries, *(others - set(entries))]
    ends = np.cumsum([len(w) for w in words])
    found = lexicon.find(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    ids = [lexicon.ids[lexicon.at[n] : lexicon.at[n + 1]].tolist() if n >= 0 else None for n in found]
    assert ids == [entries.get(w) for w in words]


def test_words_merged_together_are_those_merged_alone():
    words = [w.encode() for w in ("", "a", "aaaaaaa", " theatre", "漢字漢字", "\x00\x00", "ʼn🙂", *WORDS, *(_prose(3) for _ in range(20)))]
    vocab, ends = bpe.Vocabulary(vocabulary()), np.cumsum([len(w) for w in words])
    ids, sizes = vocab.merge_all(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [vocab.merge(w) for w in words]


def test_words_put_together_are_the_text():
    for text in filter(None, ODD_TEXTS):
        assert "".join(cut(text)) == text


def test_pieces_have_the_ids_of_the_whole_text():
    atoms = ["a", "Foo", "é", "e\u0301", "ß", "α", "дом", "日本", "1", "²", "_", "'", "'s", "t'", ".", "#", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\u2028", "\x1c", "😀", "ª", "×", "ʰ", "<|endoftext|>"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(atoms, k=draw.randint(0, 12))) for _ in range(20_000)]
    expected = [e.ids for e in Tokenizer.from_file(vocabulary()).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in token_shards._memo(vocabulary()).texts(texts)] == expected
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.Encoder(bpe.Vocabulary(vocabulary())).texts(texts)] == expected


def test_token_shards_give_back_every_document(odd, nothing):
    library, start = Tokenizer.from_file(vocabulary()), 0
    got = _by_id(token_shards.shard_documents(odd, vocabulary()))
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_shards.END], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_shards.shard_documents(nothing, vocabulary()).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 37, 3000)
    matrix = token_shards.WaveletMatrix.build(ids)
    assert matrix.ids().tolist() == ids.tolist()
    for i in range(0, 3000, 111):
        assert matrix.access(i) == ids[i]
        assert matrix.count(5, i) == (ids[:i] == 5).sum()
    places = np.flatnonzero(ids == 5).tolist()
    assert [matrix.find(5, k) for k in range(len(places) + 1)] == [*places, None]
    assert matrix.count(64) == 0


def test_any_two_bits_escape_some_mask():
    masks = simhash_dedup.masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a))


def test_links_join_exactly_what_lies_within_two_bits(spark):
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints):  # chains and stars around each
        prints |= {p ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(3)} | {p ^ (7 << draw.randrange(60))}
    prints = sorted(simhash_dedup._signed(p) for p in prints)
    root = {p: p for p in prints}
    for _ in prints:  # spread the smallest until nothing changes
        new = {p: min(root[q] for q in prints if ((p ^ q) & (2**64 - 1)).bit_count() <= 2) for p in prints}
        if new == root:
            break
        root = new
    links = simhash_dedup.links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    found = {r["node"]: r["root"] for r in simhash_dedup.components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == root


def test_near_duplicates_keep_one_of_each_group(odd, nothing):
    got = _by_id(simhash_dedup.near_duplicates(odd))
    assert [got[i]["component_id"] for i in (0, 1, 2, 5, 6)] == [0, 0, 0, 5, 5]
    assert got[1]["fingerprint"] == "0" * 16
    kept = simhash_dedup.keep_first(odd.union(odd))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in got.values()})
    assert kept.columns == odd.columns and simhash_dedup.keep_first(nothing).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    a, b, c, d = (_prose(60) for _ in range(4))
    rows = [(0, a), (1, a), (1, b), (2, c), (2, d), (2, d), (3, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash_dedup.keep_first(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(0, a), (1, b), (2, c), (2, d), (None, a)], key=str)


def test_exact_spans_match_plain_patterns():
    text = "Und.34@mail7.example.com a@b c%d@e.f.g@h.i 1.2.3.4.5 300.1.1.1 card 4111 1111-1111 1111, not 4111111111111112, +1 (017) 555-7713. +12 3"
    spans = [(kind, text[a:b]) for kind, a, b in pii.exact_spans(text)]
    emails = [m[0] for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [s for kind, s in spans if kind == "email"] == emails
    assert [s for s in spans if s[0] != "email"] == [("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (017) 555-7713")]


def test_secrets_are_learnt_and_redacted(spark, odd, nothing):
    # Made-up secrets and commit-like words.
    secret = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    rows = [(i, f'{_prose(5)} token = "{secret()}" {_prose(5)}' if i % 2 else f"{_prose(9)} version 4.0", "en", "a", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert all(("secret:" in r["spans"]) == bool(i % 2) for i, r in _by_id(pii.personal_data(docs)).items())
    clean = _by_id(pii.redact(docs))
    assert all('"[SECRET]"' in r["text"] if i % 2 else r["text"] == rows[i][1] for i, r in clean.items())
    assert clean[1]["n_chars"] == len(clean[1]["text"])
    odd_clean = _by_id(pii.redact(odd))
    assert odd_clean[0]["text"] is None and odd_clean[11]["text"] == "mail me: [EMAIL], [PHONE]"
    assert pii.personal_data(nothing).count() == 0


def _redacted(spark, secret: str) -> str:
    """What is left of a line with ``secret`` among others with made-up secrets."""
    made = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    rows = [(i, f'{_prose(5)} token = "{made() if i else secret}" end', "en", "a", 0) for i in range(40)]
    return _by_id(pii.redact(spark.createDataFrame(rows, SCHEMA)))[0]["text"].split(" token ")[1]


def test_secrets_with_a_card_number_inside_are_redacted_whole(spark):
    # A made-up secret around a card number for tests.
    secret = "9f3ab27c04de4111111111111111b6e85ad0c71f"
    assert [k for k, _, _ in pii.exact_spans(secret)] == ["card"]
    assert _redacted(spark, secret) == '= "[SECRET]" end'
    for text in ("-4111111111111111-", "number=4111111111111111", "mail=ann_b_1234567890@mail.example.com"):
        assert not list(pii.suspects(text, pii.exact_spans(text)))


def test_suspects_are_looked_up_in_lists():
    # All values are made up, or printed in manuals.
    looked_up = {
        ("secret", "ghp_a8f3k2j4h5g6d7s8a9"): 1, ("secret", "your_token_goes_here_42"): -1, ("secret", "9f3ab27c04de6e85ad0c71f"): 0,
        ("account", "DE44 5001 0517 5407 3249 31"): 1, ("account", "DE44 5001 0517 5407"): -1, ("account", "QQ44 5001 0517 5407"): -1,
        ("card", "4111 1111 1111 1112"): 0, ("card", "9111 1111 1111 1112"): -1, ("id", "078-05-1120"): -1, ("id", "512-44-1120"): 0,
        ("phone", "(212) 555-0142"): -1, ("phone", "212 664 7665"): 0, ("email", "ann [at] mail [dot] org"): 1, ("email", "ann [at] example.com"): -1,
    }
    assert {case: pii._known(*case) for case in looked_up} == looked_up


def test_exact_spans_equal_the_patterns(spark):
    # Brute force: each pattern as written, over made-up strings of the characters that matter.
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return {
            "email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in found.split(".")),
            "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15,
        }[kind]

    texts = ["".join(draw.choices("0123456789" * 2 + "+-.. @a(", k=draw.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(draw.choices("0123456789 ", weights=[9] * 10 + [5], k=40)) for _ in range(2000)]
    want = [[(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if right(kind, m[0])] for text in texts]
    assert [pii.exact_spans(text) for text in texts] == want and {kind for spans in want for kind, *_ in spans} == set(patterns)
    rows = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in enumerate(texts[:300])], SCHEMA)
    got = _by_id(pii.personal_data(rows))
    for i, spans in enumerate(want[:300]):
        assert [got[i][f"n_{kind}"] for kind in patterns] == [sum(k == kind for k, *_ in spans) for kind in patterns]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_long_keys_are_redacted_whole(spark):
    # A made-up key of 4096 bits.
    assert _redacted(spark, "".join(draw.choices("0123456789abcdef", k=1024))) == '= "[SECRET]" end'


def test_mix_meets_its_targets(spark, odd, nothing):
    rows = [(i, _prose(draw.randint(0, 80)), "en", "abcd"[min(3, draw.randrange(8))], 0) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sizes(docs).collect()
    assert sorted(got) == sorted(mixing.mix_sizes(docs.repartition(5)).collect())
    total = sum(len(r[1].split()) for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in got}
    # Brute force: clamp and deal out again until no source is above its limit.
    weights, left, want = dict(zip("abcd", (5, 2, 1, 5))), 1.5 * total, {}
    while any(left * w / sum(weights.values()) > 2 * targets[s][1] for s, w in weights.items()):
        over = [s for s, w in weights.items() if left * w / sum(weights.values()) > 2 * targets[s][1]]
        for s in over:
            want[s] = 2 * targets[s][1]
        left -= sum(want[s] for s in over)
        weights = {s: w for s, w in weights.items() if s not in over}
    want |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    assert {s: pytest.approx(t) for s, t in want.items()} == {s: t for s, (t, _) in targets.items()}
    for s, target in want.items():
        assert abs(sum(r["taken"] for r in got if r["source"] == s) - target) <= 10
    copies = {r["doc_id"]: r["copies"] for r in got if r["copies"]}
    assert {r[0]: r[1] for r in mixing.mix(docs).groupBy("doc_id").count().collect()} == copies
    assert mixing.mix(odd).columns == odd.columns and mixing.mix(nothing).count() == mixing.mix_sizes(nothing).count() == 0


def test_small_sources_come_near_their_targets(spark):
    # One document of ten words each, and targets of 20, 16.7 and 8.3 words.
    docs = spark.createDataFrame([(i, "w " * 10, "en", s, 0) for i, s in enumerate("abc")], SCHEMA)
    got = {r["source"]: (r["target"], r["taken"]) for r in mixing.mix_sizes(docs).collect()}
    assert all(abs(taken - target) <= 5 for target, taken in got.values()), got


def test_winnowing_catches_every_long_enough_passage(odd, nothing):
    shared = _prose(9)[: winnowing.GRAM + winnowing.WINDOW - 1]
    for _ in range(50):
        a, b = (winnowing.winnow(f"{_prose(draw.randint(0, 20))}{shared}{_prose(draw.randint(0, 20))}")[0] for _ in range(2))
        assert set(a) & set(b)
    hashes, positions = winnowing.winnow(text := _prose(50))
    grams = winnowing._gram_hashes(np.frombuffer(text.encode("utf-32-le"), "<u4")).tolist()
    w = winnowing.WINDOW
    plain = sorted({max(j for j in range(i, i + w) if grams[j] == min(grams[i : i + w])) for i in range(len(grams) - w + 1)})
    assert positions.tolist() == plain and hashes.tolist() == [grams[i] for i in plain]
    texts = [t or "" for t in ODD_TEXTS]
    got = _by_id(winnowing.compare_with_edits(odd))
    for i, text in enumerate(texts):
        edited = text[: len(text) - len(text) // 2] + texts[i - 1][: len(text) // 2]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[5]["fingerprint"] == got[6]["fingerprint"] and got[6]["near_next"] == 1
    assert winnowing.compare_with_edits(nothing).count() == 0


def test_winnowing_does_not_depend_on_blocks(monkeypatch):
    text = _prose(400)
    whole = winnowing.winnow(text)
    monkeypatch.setattr(winnowing, "BLOCK", 100)
    assert [a.tolist() for a in winnowing.winnow(text)] == [a.tolist() for a in whole]


def test_text_statistics_equal_brute_force(odd):
    got = _by_id(quality_rules.text_statistics(odd.union(odd.limit(0)), ["doc_id"]))
    for i, text in enumerate(ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        covered = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered)), text


def test_quality_rules_reject_outliers_only(spark, odd, nothing):
    junk = lambda: " ".join(w + "###" for w in _prose(60).split())
    rows = [(i, junk() if i % 10 == 0 else _prose(draw.randint(12, 300)), "en", "ab"[i % 3 == 0], 0) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert all(r["kept"] == bool(i % 10) for i, r in _by_id(quality_rules.document_quality(docs)).items())
    assert quality_rules.keep_good(docs).count() == 270
    assert quality_rules.keep_good(odd).columns == odd.columns and quality_rules.document_quality(nothing).count() == 0


def test_quality_scores_on_held_out_documents(spark, odd, nothing):
    rows = [(i, _prose(50) if i % 4 else " | ".join(_prose(40).split()), "en", "a", 0) for i in range(1000)]
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1000)], "doc_id long, quality int")
    got = _by_id(quality_classifier.score(docs, labels))
    held_out = [(r["predicted"], int(i % 4 > 0)) for i, r in got.items() if r["held_out"]]
    assert {i for i, r in got.items() if r["held_out"]} == {i for i in range(1000) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([a == b for a, b in held_out]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score(odd, labels).collect())
    assert quality_classifier.score(nothing, labels).count() == 0


PAGE = """<html><head><title>T</title></head><body><header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div id=content>{open}<h1>A &amp; B</h1><p>First  <b>bold</b>\n text {long}<p>Short.</p>
<form><p>Subscribe</p></form><script>var a = "</p>";</script>{close}<section class="comments"><p>Nice read, {long}</p></section></div>
<aside>Related {long}</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    long = _prose(40)
    want = f"A & B\n\nFirst bold text {long}\n\nShort."
    pages = [PAGE.format(open="<article>", close="</article>", long=long), PAGE.format(open="", close="", long=long), None, "", "<p"]
    df = html_text.extract(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("url", F.lit("u")))
    assert [r["text"] for r in df.orderBy("page_id").collect()] == [want, want, "", "", ""]


def test_names_made_from_headings_keep_their_text():
    long = _prose(80)
    kept = (
        '<h2 id="related-work">Related work</h2><section id="related-work"><h3>Prior art</h3><p>{}</p></section><h2 id="navigation-menu" class="menu">Menu</h2>'
        '<section id="navigation-menu"><p>The <span class="widget">word</span> stays.</p></section><div id="share-prices" class="has-comments no-sidebar"><p>{}</p></div>'
    ).format(long, long)
    gone = f'<div id="comments"><p>{long}</p></div><div class="post Sidebar"><p>x {long}</p></div><div class="replies"><article class="comment"><p>{long}</p></article></div><div class="ad">Buy</div>'
    want = ["Related work", "Prior art", long, "Menu", "The word stays.", long]
    for region in ("article", "main"):
        assert html_text.main_text(f"<body><nav>Home</nav><{region}><p>{long}</p>{kept}{gone}</{region}></body>").split("\n\n") == [long, *want]
    assert html_text.main_text(f"<body><nav>Home</nav><div><p>{long}</p>{kept.replace(' id=', ' data-id=')}</div></body>").split("\n\n")[:3] == [long, *want[:2]]


def test_empty_table_and_long_pages(spark):
    pages = spark.createDataFrame([(1, "u", f"<article><p>{'word ' * 200_000}</p></article>")] * 2, "page_id long, url string, html string")
    assert [r["n_chars"] for r in html_text.extract(pages).collect()] == [999_999] * 2
    assert html_text.extract(pages.where("false")).count() == 0


def test_main_text_inside_elements_that_are_mostly_left_out():
    long = _prose(40)
    article, want = f"<h1>A</h1><p>{long}</p><p>Short.</p>", f"A\n\n{long}\n\nShort."
    beside = f"<aside>Related {long}</aside><div class=comments><p>{long}</p><p>{long}</p></div>"
    for wrapper in ("form", "div class=content-sidebar-wrap", "div class=no-sidebar"):
        for region in ("article", "main", "div"):
            page = f"<body><nav><a href=/>Home</a></nav><{wrapper}><{region}>{article}</{region}>{beside}</{wrapper.split()[0]}><footer>us</footer>"
            assert html_text.main_text(page) == want, (wrapper, region)
    assert html_text.main_text("<nav><a href=/>Home</a></nav><footer>us</footer>") == ""


def test_main_text_is_whole_around_its_longest_part():
    long, some = _prose(300), _prose(20)
    menu, end = "<div><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></div>", "<div>us</div>"
    pages = {
        f"<div><h1>Title</h1><p>Lead</p><div class=entry>{long}</div></div>": ["Title", "Lead", long],
        f"<body>{menu}<div><h1>Title</h1><p>Lead</p><div><p>{long}<p>{some}</div></div>{end}": ["Title", "Lead", long, some],
        f"<body>{menu}<div><p>{some}</p><pre>{long * 9}</pre><p>{some}</p><p>End.</p></div>{end}": [some, long * 9, some, "End."],
        f"<body>{menu}<article><h2>A</h2><p>{long}</p></article><article><h2>B</h2><p>{some}</p></article>{end}": ["A", long, "B", some],
        f"<body><h1>Title</h1><p>{long}</p><p>Short.</p><p>And.</p><p>So.</p><p>On.</p>{end}": ["Title", long, "Short.", "And.", "So.", "On."],
    }
    for page, want in pages.items():
        assert html_text.main_text(page).split("\n\n") == want


def test_chats_keep_only_the_longest_snapshots(spark):
    # Made-up chats: 2 continues 1, 4 repeats 3, 5 differs from 2 in its last turn; 6 is longer than one part.
    said = {1: "ab", 2: "abcd", 3: "xy", 4: "xy", 5: "abce", 6: "z" * 600, 7: "z" * 300}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", text) for c, turns in said.items() for i, text in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0], (8, None, None, None)], "conv_id long, turn long, role string, text string")
    got = chat_collapse.render(turns).orderBy("conv_id", "part").collect()
    assert [(r["conv_id"], r["part"], r["n_turns"], r["n_copies"]) for r in got] == [(2, 0, 4, 1), (3, 0, 2, 2), (5, 0, 4, 1), (6, 0, 600, 1), (6, 1, 600, 1), (6, 2, 600, 1), (8, 0, 1, 1)]
    assert got[1]["text"] == "<|im_start|>user\nx<|im_end|>\n<|im_start|>assistant\ny<|im_end|>"
    assert sum(r["text"].count("\nz") for r in got) == 600
    assert chat_collapse.render(turns.where(F.lit(False))).count() == 0
