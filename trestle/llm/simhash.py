"""Near duplicates by SimHash fingerprints, compared through pivot distance tables.

A fingerprint has one bit for each bit of the shingle hashes, set where more than
half of the hashes have it set. Similar texts differ in few bits.

Fingerprints within d bits of each other agree in full on some of the blocks that
their bits are cut into, so only those that share such blocks meet. For those, the
distances to a fixed set of pivots are computed once per fingerprint. The distance
of two fingerprints is at least the difference of their distances to any pivot, so
a pair whose largest difference is over d is discarded, and the rest are verified
bit by bit. No pair within d bits is ever lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.llm.columns import keyed, text_key, texts
from trestle.llm.components import connected_components
from trestle.llm.hot_groups import join_groups
from trestle.sources import new_target, write_new_table

HASH_SEED = 42
PIVOTS = 24
#: Blocks that stay equal between linked fingerprints beside those that may differ.
EQUAL_BLOCKS = 2
#: Fingerprints compared with one another in one task at a time.
GROUP_ROWS = 4096
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Words are runs of non-blank characters with A-Z in lower case. A text of
    fewer words than a shingle is one shingle.
    """
    # Of bytes, lower() changes A-Z alone and split() cuts at ASCII blanks alone.
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(len(words) - shingle_words + 1, 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _HASHES_AT_ONCE):
        span = zip(first[at : at + _HASHES_AT_ONCE], last[at : at + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in span], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of every row; NULL text is empty."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.array([fingerprint(text, shingle_words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "mark": marks.view(np.int64)})

    return texts(docs).mapInPandas(each, "doc_id bigint, mark bigint")


def _block_masks(max_bits: int) -> list[int]:
    """Masks such that two fingerprints within ``max_bits`` bits agree under at least one."""
    count = max_bits + EQUAL_BLOCKS
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, EQUAL_BLOCKS)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _pivot_table(marks: np.ndarray) -> np.ndarray:
    """Hamming distances of fingerprints to the pivots, one row each."""
    pivots = np.random.default_rng(HASH_SEED).integers(0, 2**64, PIVOTS, np.uint64, endpoint=False)
    return np.bitwise_count(marks[:, None] ^ pivots).astype(np.int8)


def link_sorted(groups: np.ndarray, marks: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a group that are within ``max_bits`` of a chain.

    ``groups`` numbers the group of each row, equal ones side by side. Rows are
    compared with those 1, 2, 3 ... places on. Pairs already joined through others
    are skipped, so a group gives fewer links than it has rows.
    """
    table = _pivot_table(marks)
    joined = np.arange(len(marks))
    links = []
    for shift in range(1, len(marks)):
        at = np.flatnonzero(groups[:-shift] == groups[shift:])
        if not len(at):
            break
        at = at[joined[at] != joined[at + shift]]
        at = at[np.abs(table[at] - table[at + shift]).max(axis=1, initial=0) <= max_bits]
        at = at[np.bitwise_count(marks[at] ^ marks[at + shift]) <= max_bits]
        for one in at.tolist():
            a, b = joined[one], joined[one + shift]
            if a != b:
                low, high = np.searchsorted(groups, groups[one]), np.searchsorted(groups, groups[one], "right")
                own = joined[low:high]
                own[own == b] = a
                links.append((one, one + shift))
    return links


def fingerprint_links(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints within ``max_bits`` bits.

    Of fingerprints that are joined through others already, not every pair is
    returned, but each is connected to all it should be.
    """
    spark = marks.sparkSession
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("mark").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_block_masks(max_bits))])
    shared = marks.select("mark").distinct().select("mark", F.inline(masks))
    # A group too large for one task is dealt into parts, and every two parts meet.
    large = write_new_table(
        shared.groupBy("mask", "bits").count().where(F.col("count") > GROUP_ROWS),
        new_target(spark, "large-groups"),
    )
    parts = F.coalesce(F.ceil(F.col("count") / GROUP_ROWS), F.lit(1)).cast("int")
    dealt = (
        shared.join(large, ["mask", "bits"], "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("mark"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("mask", "bits", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "mark")
    )
    group = ["mask", "bits", "a", "b"]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            numbers = rows.groupby(group, sort=False).ngroup().to_numpy()
            values = rows["mark"].to_numpy()
            found = np.array(link_sorted(numbers, values.view(np.uint64), max_bits), np.int64).reshape(-1, 2)
            return pd.DataFrame({"u": values[found[:, 0]], "v": values[found[:, 1]]})

        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            # The last group may go on in the next batch.
            open_group = (rows[group] == rows[group].iloc[-1]).all(axis=1).to_numpy() if len(rows) else np.zeros(0, bool)
            waiting = rows[open_group]
            yield linked(rows[~open_group])
        if waiting is not None:
            yield linked(waiting)

    return dealt.repartition(*group).sortWithinPartitions(*group, "mark").mapInPandas(each, "u bigint, v bigint")


def _with_first(marks: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """Add to each row of ``marks`` the smallest ``order`` in the whole group of its fingerprint (first)."""
    spark = marks.sparkSession
    links = write_new_table(fingerprint_links(marks, max_bits), new_target(spark, "fingerprint-links"))
    roots = connected_components(links).select(F.col("node").alias("mark"), "component")
    rooted = write_new_table(
        marks.groupBy("mark")
        .agg(F.min(order).alias("lowest"), F.count("*").alias("mark_rows"))
        .join(roots, "mark", "left")
        .withColumn("component", F.coalesce("component", "mark")),
        new_target(spark, "fingerprint-groups"),
    )
    groups = write_new_table(
        rooted.groupBy("component").agg(F.min("lowest").alias("first"), F.count("*").alias("group_marks")),
        new_target(spark, "fingerprint-groups"),
    )
    named = write_new_table(
        join_groups(rooted, groups, ["component"], "group_marks").select("mark", "first", "mark_rows"),
        new_target(spark, "fingerprint-groups"),
    )
    return join_groups(marks, named, ["mark"], "mark_rows").drop("mark_rows")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of near duplicates of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, and a group holds all that links connect. Texts without words have the
    fingerprint 0 and are linked like others. One row per row of ``docs``; rows
    without doc_id take part and get a group too.

    Columns: doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id of the group; NULL if none has one).
    """
    spark = docs.sparkSession
    marks = write_new_table(fingerprints(docs, shingle_words), new_target(spark, "fingerprints"))
    return _with_first(marks, F.col("doc_id"), max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest doc_id.

    A row without doc_id stays only where no row of its group has one. Where several
    rows of a group share the smallest doc_id, or none has one, one of them stays.
    """
    spark = docs.sparkSession

    @F.pandas_udf("bigint")
    def mark(batch: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in batch], np.uint64).view(np.int64))

    marks = write_new_table(
        texts(docs).select("doc_id", text_key(F.col("text")).alias("text_key"), mark("text").alias("mark")),
        new_target(spark, "fingerprints"),
    )
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    # All that go, and those that stay but come several times, of which one is put back.
    found = write_new_table(
        _with_first(marks, order, max_bits)
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), stays.alias("stays"))
        .count()
        .where("NOT stays OR count > 1"),
        new_target(spark, "near-duplicates"),
    )
    rows = keyed(docs)
    same = F.col("own_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    one_each = rows.join(found.where("stays"), same, "left_semi").dropDuplicates(["own_id", "text_key"])
    return rows.join(found, same, "left_anti").unionAll(one_each).drop("own_id", "text_key").toDF(*docs.columns)
