"""From raw documents to token ids: the steps that make a training corpus.

Each stage takes the documents that the one before kept, and its result is
written as Parquet before the next stage reads it, so a lost executor costs at
most the stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trestle.llm import bpe, contamination, exact_dedup, quality, simhash
from trestle.llm.queries import tokenizer_file, training_labels
from trestle.sources import new_target, table_path, write_new_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labels in ``sf_dir``, rejects."""
    return quality.drop_low_quality(docs, training_labels(spark, sf_dir, "quality", "good"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark in ``sf_dir``."""
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("drop_low_quality", drop_low_quality),
    ("drop_exact_duplicates", drop_exact_duplicates),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; return the encoded corpus."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_new_table(stage(spark, docs, sf_dir), new_target(spark, f"corpus-{name}"))
    return docs
