"""Text jobs against brute force on small tables that hold odd rows.

All texts, URLs and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trestle.llm import (
    bpe, chat, components, contamination, exact_dedup, quality, simhash, substrings, token_files, toxicity, url_rules,
)
from trestle.sources import new_target

SCHEMA = "doc_id long, text string, lang string, DOC_ID2 string, part string, score string"


def words(rng, n, vocabulary=40):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, empty, NULL, blank and long texts."""
    rng = random.Random(3)
    long, passage = words(rng, 9000, 5000), words(rng, 30, 5000)
    found = [None, "", " ", " \t\n ", "one", "One  two", "one two", "x" * 9000, "x" * 9000 + "y", long, long.replace(" ", "\n", 3), long + " end"]
    found += [words(rng, 20) + " " + passage + " " + words(rng, 20) for _ in range(12)] + ["a b c", "a b c"]
    return {7 * i % 101: text for i, text in enumerate(found)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None, "x", "y", "z") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("block,bits", [(4096, 64), (5, 64), (64, 2)])
def test_exact_names(docs, texts, block, bits):
    names = exact_dedup.document_names(docs, block, bits).collect()
    by_name, by_text = {}, {}
    for row in names:
        by_name.setdefault((row.blocks, row.code, row.place), set()).add(row.doc_id)
    for i, text in texts.items():
        by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), set()).add(i)
    assert sorted(map(sorted, by_name.values())) == sorted(map(sorted, by_text.values()))


def test_exact_duplicates_with_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(5, "a  b"), (5, "a b"), (5, "c"), (None, "a b"), (2, "a b"), (9, None)], "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(rows)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(2, "a b"), (5, "c"), (9, None)]


def test_exact_duplicates_give_a_row_for_each_row(spark):
    rows = [(None, "a b"), (None, "a  b"), (None, "a b"), (4, "c"), (4, "c"), (None, "c"), (1, None)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block_chars=2).collect()
    got = sorted((r.group_size, r.keep_id or 0, r.doc_id or 0, r.kept) for r in found)
    assert [row[:3] for row in got] == [(1, 1, 1), (3, 0, 0), (3, 0, 0), (3, 0, 0), (3, 4, 0), (3, 4, 4), (3, 4, 4)]
    assert [row[:2] for row in got if row[3]] == [(1, 1), (3, 0), (3, 4)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert contamination.contaminated(docs, items).count() == 0
    labels = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} == {0.5}
    assert toxicity.toxicity_scores(docs, labels).count() == docs.count()
    rules = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in url_rules.judge_urls(pages, rules).collect()} == {"allow"}


def test_near_duplicates_match_all_pairs(docs):
    found = simhash.near_duplicates(docs).collect()
    marks = {r.doc_id: int(r.fingerprint, 16) for r in found}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in found} == group


def test_filters_judge_each_row_of_missing_and_repeated_ids(spark):
    rng = random.Random(4)
    a, b, c, d, e, item = (words(rng, 60, 9000) for _ in range(6))
    bad = "grubbelt grubbelor " * 20

    def kept(job, rows, *more):
        found = job(spark.createDataFrame(rows, "text string, doc_id long").repartition(3), *more)
        assert found.columns == ["text", "doc_id"]
        return sorted(map(tuple, found.collect()), key=str)

    big = 2**60 + 1
    rows = [(a, big), (a, None), (b, None), (c, 5), (c, 5), (c.upper(), 5), (d, 5), (d, 3), (e, None), (e, None), (e, None)]
    assert kept(simhash.drop_near_duplicates, [*rows, (b + " ", 5)]) in (
        sorted([(a, big), (b + " ", 5), (text, 5), (d, 3), (e, None)], key=str) for text in (c, c.upper())
    )
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    half = len(item) // 2
    clean = [(a, None), (b, 7), (item[:half], 8), (item[half:], 8), (None, None)]
    dirty = [(f"{c} {item}", None), (item, 7), (item, 7)]
    assert kept(contamination.drop_contaminated, clean + dirty, items) == sorted(clean, key=str)
    pairs = contamination.contaminated(spark.createDataFrame(clean + dirty, "text string, doc_id long"), items).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in pairs) == [(0, 1), (7, 1), (7, 1)]
    learned = [(words(rng, 60) if i % 2 else bad + words(rng, 20), 100 + i) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2 == 1) for _, i in learned], "doc_id long, good boolean")
    good = [(words(rng, 60), i) for i in (None, None, 7)]
    left = kept(quality.drop_low_quality, learned + good + [(bad, None), (bad, 7)], labels)
    assert left == sorted([*learned[1::2], *good], key=str)


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    rng = random.Random(1)
    marks = {sum(1 << b for b in rng.sample(range(20), rng.randrange(6))) for _ in range(150)}
    links = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in marks], "mark long"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    group = {m: m for m in marks}
    while True:
        new = {a: min(group[b] for b in marks if (a ^ b).bit_count() <= 3) for a in marks}
        if new == group:
            break
        group = new
    assert {m: got.get(m, m) for m in marks} == group


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (3, 3)], "u long, v long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


@pytest.mark.parametrize("length,part_bytes", [(3, 1 << 25), (13, 1 << 25), (13, 999), (30, 999)])
def test_repeated_passages(docs, texts, monkeypatch, length, part_bytes):
    monkeypatch.setattr(substrings, "PART_BYTES", part_bytes)
    held = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    first = {}
    for i in sorted(held):
        for at in range(len(held[i]) - length + 1):
            first.setdefault(tuple(held[i][at : at + length]), i)
    for row in substrings.remove_repeats(docs, length).collect():
        own = held[row.doc_id]
        cut = {at + k for at in range(len(own) - length + 1) if first[tuple(own[at : at + length])] < row.doc_id for k in range(length)}
        assert row.kept == " ".join(word for at, word in enumerate(own) if at not in cut)
        assert (row.n_words, row.n_removed) == (len(own), len(cut))


def test_windows_of_equal_code_are_told_apart(spark, monkeypatch):
    """With only 8 different codes nearly all windows clash, and only true repeats may go."""
    mixed = substrings.window_codes
    monkeypatch.setattr(substrings, "window_codes", lambda codes, length: mixed(codes, length) & np.uint64(7))
    monkeypatch.setattr(substrings, "window_checks", lambda codes, length: mixed(codes, length))
    codes = [np.arange(start, start + 40, dtype=np.uint64) for start in (0, 100, 110, 0)]
    held = [substrings._distinct(own, 13, None, True) for own in codes[:1] * 2]
    asked = substrings._ask([1, 2], held, True, 4)
    assert set(np.frombuffer(b"".join(asked[asked["settled"]]["owners"]), np.int64)) == {2}
    apart = [substrings._distinct(own, 13, None, True) for own in codes[:2]]
    assert not substrings._ask([1, 2], apart, True, 4)["settled"].any()


def test_document_parts_are_even_for_any_ids():
    for step in (1, 64, 97):
        ids = np.arange(-5000, 5000) * step
        assert np.bincount(substrings.document_part(ids, 64), minlength=64).max() < 250


def test_contamination_finds_items_in_long_documents(spark):
    rng = random.Random(2)
    item = words(rng, 40, 9000)
    near = " ".join(item.split()[:36])
    half = " ".join(item.split()[:20])
    around = words(rng, 3000, 9000)
    rows = [(1, f"{around} {item.upper()}, {around}"), (2, f"{around} {near} {around}"), (3, f"{half} {around}"), (4, None), (None, item)]
    items = spark.createDataFrame([(10, item), (11, None), (12, "w1 w2")], "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 10), (None, 10)}


def test_short_items_are_found_in_longer_documents(spark):
    rows = [(1, "He said: to be, or not! And left the room at once."), (2, "to be or maybe not to be"), (3, "我说今天天气很好啊,真的"), (4, "今天很好"), (5, "Eureka"), (6, "and then: eureka, he said to all")]
    items = spark.createDataFrame([(10, "To be or not"), (11, "今天天气很好"), (12, "eureka"), (13, "天气")], "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (3, 11), (3, 13), (5, 12), (6, 12)}


def test_url_rules(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/es/ok", "allow"), ("Example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"), ("org0/", "block")]
    urls = ["http://a.example.org/es/x?u=/en/1", "HTTP://EXAMPLE.ORG/en/12", "http://example.org/es/okay", "http://x.com/fr", "http://x.com/fr/", "http://com/de/#://", "http://example.org", "nothing", None, "://org/", "http://notexample.org/es/", "http://org0/a", "http://..org/", "http://x.org/" + "a/" * 3000]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    for row in url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"), "allow").collect():
        url = urls[row.page_id] or ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if "://" in url else ("", "")
        host = host.lower()
        fits = []
        for rule, verdict in rules:
            own, _, rest = rule.lower().partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith("/" + rest):
                fits.append((len(rule), rule, verdict))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_chats_round_trip(spark):
    turns = [("user", "<|end|> <~ <"), ("assistant", "|end|><|turn|>"), (None, None), ("assistant", "<<~\n"), ("a<|text|>", "")]
    rows = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    made = chat.format_chats(rows.withColumn("parts", chat.text_part(F.col("text"))))
    read = made.select(chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).head()
    assert [tuple(turn) for turn in read.turns] == [(role or "", text or "") for role, text in turns]
    assert read.learned == turns[1][1] + turns[3][1]


def test_chat_attachments(spark):
    part = "array<struct<type:string,text:string,ref:string,tokens:bigint>>"
    parts = [("text", "see <", None, None), ("image", None, "a.png", None), ("text", "|and", None, None), ("audio", None, "b.wav", 12)]
    row = chat.format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {part}")).head()
    assert row.formatted == "<|turn|>user<|text|>see <~<|part:image|>|and<|part:audio|><|end|>"
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 576), ("audio", "b.wav", 12)]
    assert row.attachment_tokens == 588


def tokenizer(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


ODD = ["", "ΣΑΣ İ é ½x² 日本 <|endoftext|> it's", "a" * 3000, "the" * 900, "\x1c\x85 　  x \n\n y", "!?" * 400 + "🤖" * 99]


def test_word_bpe_equals_the_library(spark, texts):
    source = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(source)
    given = dict(enumerate([*ODD, *texts.values()]))
    docs = spark.createDataFrame(list(given.items()), "doc_id long, text string")
    for row in bpe.encode_documents(docs, source, as_symbols=True).collect():
        ids = library.encode(given[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_word_bpe_cuts_every_character_as_the_library():
    source = tokenizer("word_bpe_49k.json")
    word_bpe, library = bpe.WordBpe(source), Tokenizer.from_str(source)
    for start in range(0, 0x30000, 0x400):
        # Surrogates are no characters.
        text = " ".join(f"a{chr(code)}b" for code in range(start, start + 0x400) if not 0xD800 <= code < 0xE000)
        assert [i for run in word_bpe.encode(text) for i in run] == library.encode(text, add_special_tokens=False).ids, hex(start)


def test_tokens_stream_before_a_word_ends():
    word_bpe = bpe.WordBpe(tokenizer("word_bpe_49k.json"))
    rng = random.Random(6)
    merges = word_bpe.merges
    for _ in range(30):
        word = "".join(rng.choices(["the", "an", "in", "s", "q", "ing", "aaaa"], k=rng.randrange(1, 900))).encode()
        read = 0

        def symbols():
            nonlocal read
            for byte in word:
                read += 1
                yield word_bpe.inner[byte]

        tokens, written = [], 0
        for token in merges.stream(symbols()):
            assert read - written <= 4 * merges.lookahead
            tokens.append(token)
            written += merges.lengths[token]
        assert tokens == merges.merge([word_bpe.inner[byte] for byte in word])


def test_decoder_keeps_unfinished_characters():
    word_bpe = bpe.WordBpe(tokenizer("word_bpe_49k.json"))
    ids = [i for run in word_bpe.encode("日本 <|endoftext|> Été") for i in run]
    decoder = word_bpe.decoder()
    assert "".join(decoder.push([i]) for i in ids) + decoder.finish() == "日本 <|endoftext|>été "


def test_token_files(spark, texts):
    source = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(source)
    given = dict(enumerate([*ODD, *texts.values()]))
    path = new_target(spark, "packed")
    token_files.write_token_files(spark.createDataFrame(list(given.items()), "doc_id long, text string"), path, source, 2)
    start = 0
    for row in token_files.token_file_index(spark, path).orderBy("doc_id").collect():
        ids = [*library.encode(given[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_words_are_forgotten_and_learned_again(texts, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(token_files, "REMEMBERED_PIECES", 2)
    source = tokenizer("byte_bpe_50k.json")
    encoder, library = token_files.WordEncoder(source), Tokenizer.from_str(source)
    for text in [text or "" for text in texts.values()] * 2:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder) <= 3 and len(encoder.older) <= 3 and len(encoder.pieces) <= 2


def test_words_are_cut_as_by_the_library_around_any_blanks():
    source = tokenizer("byte_bpe_50k.json")
    encoder, library = token_files.WordEncoder(source), Tokenizer.from_str(source)
    rng = random.Random(1)
    pieces = [" ", " ", "  ", "\n", "\t", "a", "b", "'s", "1", "½", ".", "é", "\xa0", "\x1c", "<|endoftext|>"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 77, np.uint64).astype(np.uint32)
    data = token_files.pack(ids, bits)
    assert len(data) == -(-77 * bits // 8)
    assert all((token_files.unpack(data, bits, a, b) == ids[a:b]).all() for a, b in ((0, 77), (5, 6), (70, 77), (3, 3)))


@pytest.mark.parametrize("job,name,least", [(quality.quality_scores, "good", 0.95), (toxicity.toxicity_scores, "toxic", 0.95)])
def test_classifiers_on_held_out_texts(spark, job, name, least):
    rng = random.Random(8)
    rows = []
    for i in range(500):
        marked = i % 3 == 0
        text = words(rng, 60) + (" grubbelt grubbelor " + words(rng, 9) if marked else "")
        rows.append((i, text, marked))
    docs = spark.createDataFrame([row[:2] for row in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, m) for i, _, m in rows if i < 300] + [(3, None)], f"doc_id long, {name} boolean")
    scores = {r.doc_id: r.score for r in job(docs, labels).collect()}
    assert len(scores) == 501 and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[i] >= 0.5) == m for i, _, m in rows if i >= 300]) >= least
