"""Phrases whose words come together more often than by chance, in each language.

Counting every run of words would shuffle many times the text, nearly all of it
runs that occur once. So words and pairs of neighbours are counted first, by hash.
Both counts become bit sets of limited size that let every frequent word or pair
pass, and a few others. Runs of words that pass are counted exactly and put in
order. A run is counted from each of its words on, up to the longest phrase, so
its beginnings count the shorter phrases: automata of some runs at a time, each
following on the one before, add them up in memory that does not grow with the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.llm.columns import pick
from trestle.llm.transducers import CountTransducer, Labels
from trestle.sources import new_target, write_new_table

#: Bytes of text looked at together.
CHUNK_BYTES = 1 << 23
#: A bit set has this many bits for each frequent item, and at most 2 ** MOST_BITS.
BITS_EACH, MOST_BITS = 32, 26
#: Frequent phrases looked up together, different runs whose beginnings a task counts
#: at once, and automata merged for that at most.
RANGE_ITEMS, HELD_RUNS, MERGED = 1 << 13, 1 << 17, 64

#: A-Z in lower case, and a full stop for everything that ends a piece: . , ; : ! ? and U+000A to U+000D.
_ENDS = b".,;:!?\n\v\f\r"
_PLAIN = bytes(0x2E if byte in _ENDS else byte + 32 if 0x41 <= byte <= 0x5A else byte for byte in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of one language in order: ``ids`` number the ``distinct`` ones; id 0 ends a piece."""

    lang: str
    distinct: list[bytes]
    ids: np.ndarray

    def codes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word and the language."""
        seed = zlib.crc32(self.lang.encode())
        return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in self.distinct), np.uint64, len(self.distinct))


def _words(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch of documents, some megabytes at a time."""
    by_lang: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        by_lang.setdefault(lang, []).append(text)
    for lang, held in by_lang.items():
        data = b"\n".join(held).translate(_PLAIN)
        start = 0
        while start < len(data):
            end = data.find(b".", start + CHUNK_BYTES)
            end = len(data) if end < 0 else end
            words = data[start:end].replace(b".", b" . ").split()
            number = {word: at for at, word in enumerate(dict.fromkeys([b".", *words]))}
            yield Words(lang, list(number), np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
            start = end


@dataclass
class BitSet:
    """A set of 64-bit hashes that may hold some more, never fewer."""

    slots: np.ndarray
    bits: int

    @classmethod
    def of(cls, codes: DataFrame, count: int) -> BitSet:
        """The set of column ``code``; its size follows ``count``, up to 2 ** MOST_BITS bits."""
        bits = min(max((BITS_EACH * count).bit_length(), 10), MOST_BITS)
        place = F.shiftrightunsigned("code", 64 - bits)
        slots = np.zeros(1 << (bits - 6), np.int64)
        marked = codes.groupBy(F.shiftright(place, 6).alias("slot")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - bits}) & 63 as int))")).alias("marks")
        )
        found = marked.toArrow()
        slots[found.column("slot").to_numpy()] = found.column("marks").to_numpy()
        return cls(slots.view(np.uint64), bits)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> np.uint64(64 - self.bits)
        return (self.slots[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _pair_codes(codes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return codes[first] * _ODD + codes[second]


def _counted(codes: np.ndarray, counts: np.ndarray, lang: str | None = None) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "code", "count"])


def _word_counts(docs: DataFrame) -> DataFrame:
    """lang, code, count: all words of each language (code 0), and of each word's hash (no lang)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _words(batch):
                counts = np.bincount(words.ids, minlength=len(words.distinct))
                yield _counted(np.zeros(1, np.uint64), counts[1:].sum(keepdims=True), words.lang)
                yield _counted(words.codes()[1:], counts[1:])

    return docs.mapInArrow(each, "lang string, code bigint, count bigint").groupBy("lang", "code").agg(F.sum("count").alias("count"))


def _pair_counts(docs: DataFrame, frequent: BitSet) -> DataFrame:
    """code, count: neighbours in one piece, both frequent, by the hash of the pair."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _words(batch):
                codes = words.codes()
                passes = frequent.holds(codes)
                passes[0] = False
                at = np.flatnonzero(passes[words.ids[:-1]] & passes[words.ids[1:]])
                yield _counted(*np.unique(_pair_codes(codes, words.ids[at], words.ids[at + 1]), return_counts=True))

    counted = docs.mapInArrow(each, "lang string, code bigint, count bigint")
    return counted.groupBy("code").agg(F.sum("count").alias("count"))


def _runs(words: Words, frequent: BitSet, pairs: BitSet, longest: int) -> pa.RecordBatch:
    """lang, words, count: the runs that start at each frequent word, up to ``longest`` words.

    A word alone ends with an empty one, so that it is no beginning of longer runs.
    """
    ids, codes = words.ids, words.codes()
    passes = frequent.holds(codes)
    passes[0] = False
    single = np.bincount(ids, minlength=len(codes))
    alone = np.flatnonzero(passes & (single > 0))
    linked = np.zeros(len(ids) + longest, bool)
    at = np.flatnonzero(passes[ids[:-1]] & passes[ids[1:]])
    linked[at] = pairs.holds(_pair_codes(codes, ids[at], ids[at + 1]))
    starts = np.flatnonzero(linked)
    # Name equal beginnings by the same integer, one word longer in each step.
    name, length = ids[starts], np.ones(len(starts), np.int64)
    first, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = np.concatenate([ids, np.zeros(longest, np.int64)])
    for more in range(1, longest):
        goes_on = (length == more) & linked[starts + more - 1]
        length += goes_on
        following = np.where(goes_on, padded[starts + more], 0)
        _, first, name, counts = np.unique(name << 32 | following, return_index=True, return_inverse=True, return_counts=True)
    starts, length = starts[first], length[first]
    ends = np.cumsum(length)
    places = np.arange(length.sum()) + np.repeat(starts - ends + length, length)
    empty = np.full(len(alone), len(codes))
    spelled = pa.array([*words.distinct, b""], pa.binary()).cast(pa.string())
    labels = spelled.take(pa.array(np.concatenate([np.stack([alone, empty], 1).ravel(), ids[places]])))
    offsets = np.concatenate([np.arange(len(alone) + 1) * 2, 2 * len(alone) + ends]).astype(np.int32)
    columns = [
        pa.array([words.lang] * (len(offsets) - 1), pa.string()),
        pa.ListArray.from_arrays(pa.array(offsets), labels),
        pa.array(np.concatenate([single[alone], counts]), pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "count"])


def _run_counts(docs: DataFrame, frequent: BitSet, pairs: BitSet, longest: int) -> DataFrame:
    """lang, words, count: every different run once, in ascending order over all partitions."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _words(batch):
                yield _runs(words, frequent, pairs, longest)

    counted = docs.mapInArrow(each, "lang string, words array<string>, count bigint")
    different = counted.groupBy("lang", "words").agg(F.sum("count").alias("count"))
    return different.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")


def _beginnings(runs: CountTransducer, first: Labels, last: Labels, least: int) -> Iterator[tuple[Labels, int]]:
    """What ``least`` of these runs begin with, and all that ``first`` and ``last`` begin with.

    Runs come in order, so only beginnings of the first and the last one can go on
    in another automaton. Their counts are added up later.
    """
    yield from runs.beginnings(least)
    shared = sorted({labels[:size] for labels in (first, last) for size in range(3, len(labels) + 1)})
    yield from ((labels, count) for labels, count in runs.compose(CountTransducer.build((one, 1) for one in shared)) if count < least)


def _frequent_phrases(runs: DataFrame, least: int) -> DataFrame:
    """lang, words, a: every word and phrase that occurs ``least`` times.

    ``runs`` are in order. A task holds automata of HELD_RUNS runs or so at a time.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata: list[CountTransducer] = []
        held, first, last = 0, (), ()

        def passed_on() -> pa.RecordBatch:
            found = [(labels, a) for labels, a in _beginnings(CountTransducer.union(automata), first, last, least) if len(labels) > 2]
            automata.clear()
            # A word alone is the run of that word and an empty one.
            rows = [(labels[0].decode(), [word.decode() for word in labels[1:] if word], a) for labels, a in found]
            types = [pa.string(), pa.list_(pa.string()), pa.int64()]
            columns = list(zip(*rows)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "words", "a"])

        for batch in batches:
            for start in range(0, len(batch), HELD_RUNS):
                part = batch.slice(start, HELD_RUNS)
                langs = part.column("lang").cast(pa.binary()).to_pylist()
                words = part.column("words").cast(pa.list_(pa.binary())).to_pylist()
                labels = [(lang, *run) for lang, run in zip(langs, words)]
                automata.append(CountTransducer.build(zip(labels, part.column("count").to_pylist())))
                held, first, last = held + len(labels), first or labels[0], labels[-1]
                if held >= HELD_RUNS or len(automata) >= MERGED:
                    yield passed_on()
                    held, first = 0, ()
        if automata:
            yield passed_on()

    found = runs.mapInArrow(each, "lang string, words array<string>, a bigint")
    return found.groupBy("lang", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _part_counts(parts: DataFrame, phrases: DataFrame, ranges: int) -> DataFrame:
    """lang, part, times: how often each distinct ``part`` (words joined by blanks) occurs.

    A part occurs as often as its phrase or more, so it is itself among ``phrases``.
    """

    def automaton(rows: pa.Table, counts: list[int]) -> CountTransducer:
        pairs = zip(rows.column("lang").to_pylist(), rows.column("part").to_pylist())
        # The empty label ends a phrase, so that longer ones do not count for it.
        labels = ((lang.encode(), *part.encode().split(b" "), b"") for lang, part in pairs)
        return CountTransducer.build(sorted(zip(labels, counts)))

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        counts = automaton(held, held.column("a").to_pylist())
        found = list(counts.compose(automaton(asked, [1] * len(asked))))
        return pa.table(
            {
                "lang": pa.array([labels[0].decode() for labels, _ in found], pa.string()),
                "part": pa.array([b" ".join(labels[1:-1]).decode() for labels, _ in found], pa.string()),
                "times": pa.array([times for _, times in found], pa.int64()),
            }
        )

    def ranged(rows: DataFrame) -> DataFrame:
        return rows.withColumn("range", F.shiftright(F.crc32(F.concat_ws(" ", "lang", "part")) * ranges, 32)).groupBy("range")

    known = phrases.select("lang", _joined(F.col("words")).alias("part"), "a")
    return ranged(parts).cogroup(ranged(known)).applyInArrow(look_up, "lang string, part string, times bigint")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, inside_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, those first whose words least go together by chance.

    A-Z count in lower case. A phrase is two to ``longest`` words without a sign that
    ends a piece between them, which occurs ``a`` >= ``least`` times. Cut in two
    parts that occur ``l`` and ``r`` times, it scores floor(1000 * a * n / (l * r)),
    n being all words of the language; its lowest-scoring cut counts, the earliest of
    equals. A phrase is left out where a longer one that holds it occurs at least
    ``inside_percent`` of its times.

    A NULL text is empty, a NULL lang is ``und``. Every row counts, repeated ones
    too. Tables without frequent phrases give no rows.

    Columns: lang, rank (by score, then a, both descending, then phrase), phrase, a,
    l, r, n, score.
    """
    spark = docs.sparkSession
    given = pick(docs, "text", "lang").select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang")
    )
    # A hash that stands for several words only lets more pass.
    counted = write_new_table(
        _word_counts(given).where((F.col("count") >= least) | F.col("lang").isNotNull()), new_target(spark, "word-counts")
    )
    total = counted.where("lang IS NOT NULL").select("lang", F.col("count").alias("n"))
    frequent_words = counted.where("lang IS NULL")
    n_words = frequent_words.count()
    frequent = BitSet.of(frequent_words, n_words)
    frequent_pairs = write_new_table(_pair_counts(given, frequent).where(F.col("count") >= least), new_target(spark, "pair-counts"))
    n_pairs = frequent_pairs.count()
    pairs = BitSet.of(frequent_pairs, n_pairs)

    frequent_runs = write_new_table(
        _frequent_phrases(_run_counts(given, frequent, pairs, longest), least), new_target(spark, "frequent-phrases")
    )
    ranges = -(-frequent_runs.count() // RANGE_ITEMS) or 1
    phrases = frequent_runs.where(F.size("words") > 1)

    # A phrase in a longer one is also in one that is a single word longer and occurs as often or more.
    size = F.size("words")
    shorter = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    around = phrases.where(size > 2).select("lang", "a", shorter.alias("words")).groupBy("lang", "words").agg(F.max("a").alias("around"))
    alone = phrases.join(around, ["lang", "words"], "left").where(
        F.coalesce(F.col("around"), F.lit(0)) * 100 < F.col("a") * inside_percent
    )
    cuts = alone.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang",
        _joined(F.col("words")).alias("phrase"),
        "a",
        "k",
        _joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        _joined(F.slice("words", F.col("k") + 1, size)).alias("rest"),
    )
    cuts = write_new_table(cuts, new_target(spark, "phrase-cuts"))
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("part")).distinct()
    times = write_new_table(_part_counts(parts, frequent_runs, ranges), new_target(spark, "part-counts"))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(17,0)")

    scored = (
        cuts.join(times.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
        .join(times.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
        .join(total, "lang")
        .withColumns({"over": exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"), "under": exact("l") * exact("r")})
        .withColumn("score", F.expr("over div under"))
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (
        lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
