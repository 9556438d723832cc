"""Benchmark items inside training documents, found by size-partitioned MinHash.

A test item is short and a document long, so their overall similarity is tiny
even when the item is copied in full. What counts is containment: the share of
the item's shingles that the document holds. Items are partitioned by their
number of shingles, and each keeps as many of its smallest shingle hashes as its
partition needs so that no item contained far enough can miss: if at most a
fifth of n shingles may be absent, one of any n/5 + 1 of them is present.
Documents that hold a kept hash are candidates and are verified on the shingles
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.llm.columns import keyed, pick, text_key, texts
from trestle.sources import new_target, write_new_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Scripts written without blanks between words: Thai to Myanmar, Khmer, Kana and Han.
#: Ranges, as a look-up of each letter's script takes far longer.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case, so case and punctuation don't hide a copy.

    In scripts that put no blanks between words, each letter is a word.
    """
    apart = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.filter(F.split(F.lower(apart), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _over_shingles(of: Column, size: int, each) -> Column:
    """``each`` applied to every run of ``size`` words; a shorter text is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(of) - (size - 1), F.lit(1)))
    return F.when(F.size(of) == 0, F.array()).otherwise(
        F.transform(starts, lambda start: each(F.slice(of, start, size)))
    )


def _over_all_sizes(of: Column, sizes: list[int], each) -> Column:
    return F.concat(*[_over_shingles(of, size, each) for size in sizes])


def _joined(run: Column) -> Column:
    return F.array_join(run, " ")


def _contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Pairs of a text, as its ``text_key``, and a benchmark item that it contains."""
    spark = docs.sparkSession
    item_words = pick(benchmark, "item_id", "text").select("item_id", words(F.coalesce("text", F.lit(""))).alias("words"))
    # An item shorter than a shingle is looked for in runs of its own number of words.
    short = item_words.select(F.size("words").alias("n")).where(F.col("n").between(1, shingle_words - 1)).distinct()
    sizes = [*sorted(row.n for row in short.collect()), shingle_words]
    items = (
        item_words.select("item_id", F.explode(_over_shingles(F.col("words"), shingle_words, _joined)).alias("shingle"))
        .distinct()
        .withColumn("hash", F.xxhash64("shingle"))
    )
    # Size partition p holds the items of up to 2**p shingles.
    sized = items.groupBy("item_id").agg(
        F.count("*").alias("item_shingles"), F.array_sort(F.collect_set("hash")).alias("hashes")
    )
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("item_shingles")))
    may_miss = F.floor(largest * (1 - min_containment) + 1e-6).cast("int")
    sketches = sized.select("item_id", "item_shingles", F.slice("hashes", F.lit(1), may_miss + 1).alias("kept"))
    # Stored, so that Spark knows the size and broadcasts it only if it is small.
    kept = write_new_table(
        sketches.select(F.explode("kept").alias("hash")).distinct(), new_target(spark, "item-sketches")
    )
    item_rows = write_new_table(
        items.join(sketches.select("item_id", "item_shingles"), "item_id").select(
            "item_id", "item_shingles", "shingle"
        ),
        new_target(spark, "item-shingles"),
    )

    # Documents are looked up by a hash of their text; the key is made for those found.
    read = texts(docs).select("text", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    hashes = _over_all_sizes(F.col("words"), sizes, lambda run: F.xxhash64(_joined(run)))
    candidates = write_new_table(
        read.select("text_hash", F.explode(hashes).alias("hash"))
        .join(kept, "hash", "left_semi")
        .select("text_hash")
        .distinct(),
        new_target(spark, "contamination-candidates"),
    )
    held = (
        read.join(candidates, "text_hash", "left_semi")
        .select(text_key(F.col("text")).alias("text_key"), "words")
        .select("text_key", F.explode(_over_all_sizes(F.col("words"), sizes, _joined)).alias("shingle"))
        .join(item_rows, "shingle")
    )
    found = (
        held.groupBy("text_key", "item_id", "item_shingles")
        .agg(F.count_distinct("shingle").alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= min_containment)
    )
    return write_new_table(found, new_target(spark, "contaminated-texts"))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    A document contains an item when it holds at least ``min_containment`` of
    the item's distinct shingles. An item of fewer words than a shingle is one
    shingle of all its words, found wherever a document has them in a row. Items and documents without words are never paired. Each row of
    ``docs`` is a document of its own, whether or not its doc_id is missing or
    repeated; rows that repeat an item_id are one item with all their shingles.

    Columns: doc_id, item_id, item_shingles, shared_shingles, containment.
    """
    found = _contaminated_texts(docs, benchmark, shingle_words, min_containment)
    own = texts(docs).select("doc_id", text_key(F.col("text")).alias("text_key"))
    return own.join(found, "text_key").drop("text_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item, all columns unchanged."""
    found = _contaminated_texts(docs, benchmark, SHINGLE_WORDS, MIN_CONTAINMENT)
    rows = keyed(docs)
    return rows.join(found, "text_key", "left_anti").drop("own_id", "text_key").toDF(*docs.columns)
