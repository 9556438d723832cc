"""Phrase mining and its automata against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from trestle.llm import phrases
from trestle.llm.transducers import CountTransducer


def _brute(rows, least, longest, inside_percent, top):
    totals, counts = Counter(), Counter()
    for text, lang in rows:
        plain = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[at : at + size])] += 1
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    result = defaultdict(list)
    for (lang, words), a in found.items():
        holders = [
            other for (own, longer), other in found.items()
            if own == lang and len(longer) > len(words)
            and any(longer[at : at + len(words)] == words for at in range(len(longer)))
        ]
        if any(100 * other >= inside_percent * a for other in holders):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * totals[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        result[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, own in result.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    # A full stop inside a word, control characters, other scripts and other blanks.
    words = ["a", "B", "c", "dé", "É", "x.y", "\x00", "\x1c", "\xa0", "日本", "f\tg", "h"]
    made = []
    for _ in range(160):
        text = " ".join(rng.choices(words, weights=range(12, 0, -1), k=rng.randrange(40)))
        made.append((text + rng.choice(["", " new york city", "\nNew  York city,", "; k k k k k k"]), rng.choice(["en", None, "fr", "und"])))
    return [*made, (None, "en"), ("", None), ("only rare words here", "xx")] + made[:9]


@pytest.mark.parametrize("least,percent,top", [(5, 100, 2000), (3, 60, 7)])
def test_phrases_equal_plain_counting(spark, monkeypatch, rows, least, percent, top):
    monkeypatch.setattr(phrases, "MERGED", 2)
    monkeypatch.setattr(phrases, "RANGE_ITEMS", 20)
    monkeypatch.setattr(phrases, "HELD_RUNS", 50)
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "text string, lang string, TEXT2 string, words string")
    found = phrases.mine_phrases(docs.repartition(7), least, 5, percent, top).collect()
    assert sorted(map(tuple, found)) == sorted(_brute(rows, least, 5, percent, top))


def test_automata_stay_small_however_many_runs_there_are(spark, monkeypatch, rows):
    class Small(CountTransducer):
        @classmethod
        def build(cls, entries):
            entries = list(entries)
            assert len(entries) < 200
            return super().build(entries)

    monkeypatch.setattr(phrases, "CountTransducer", Small)
    monkeypatch.setattr(phrases, "HELD_RUNS", 100)
    monkeypatch.setattr(phrases, "RANGE_ITEMS", 50)
    found = phrases.mine_phrases(spark.createDataFrame(rows, "text string, lang string"), 5).collect()
    assert sorted(map(tuple, found)) == sorted(_brute(rows, 5, 5, 100, 2000))


def test_no_frequent_phrases(spark):
    docs = spark.createDataFrame([("a b", "en"), (None, None)], "text string, lang string")
    assert phrases.mine_phrases(docs).count() == 0
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_automata_count_and_share_endings():
    rng = random.Random(1)
    shards = [Counter(tuple(bytes([x]) for x in rng.choices(b"abc", k=rng.randrange(1, 6))) for _ in range(200)) for _ in range(3)]
    union = CountTransducer.union(CountTransducer.build(sorted(shard.items())) for shard in shards)
    together = sum(shards, Counter())
    assert dict(union.entries()) == together
    starts = Counter()
    for labels, count in together.items():
        for size in range(len(labels) + 1):
            starts[labels[:size]] += count
    assert dict(union.beginnings(7)) == {labels: count for labels, count in starts.items() if count >= 7}
    asked = sorted([*starts, (b"z", b"a")])
    assert dict(union.compose(CountTransducer.build((labels, 1) for labels in asked))) == {labels: starts[labels] for labels in asked}
    same = CountTransducer.build([((a, b, b"x"), 2) for a in (b"a", b"b") for b in (b"c", b"d")])
    assert len(same.states) == 4
