"""The text jobs over a folder of raw tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm import (
    bpe, contamination, exact_dedup, packing, phrases, quality, simhash, substrings, token_files, toxicity, url_rules,
    vector_codes,
)
from trestle.llm.columns import pick
from trestle.sources import new_target, table_path

#: Id that ends each document in token files.
END_ID = 2

#: Id that ends each document in packed sequences, and the tokens that a sequence holds.
PACKED_END_ID, SEQUENCE_TOKENS = 0, 2048

#: Host and path prefixes of pages to take or leave.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which document of the same text stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contamination.contaminated(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule that decides about each page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(_table(spark, sf_dir, "pages"), rules)


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def packed_token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token files and index what the files hold."""
    path = new_target(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.token_file_index(spark, path)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences; where each piece of a document lies."""
    pieces = packing.pack_documents(
        _table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), PACKED_END_ID, SEQUENCE_TOKENS
    )
    return pieces.drop("ids")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, with checksums of the ids and of the decoded text."""
    encoded = bpe.encode_documents(_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), as_symbols=True)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out() -> Column:
    """A third of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, sf_dir: str, name: str, alias: str) -> DataFrame:
    """Labels of the documents that may be learned from."""
    found = pick(_table(spark, sf_dir, "labels"), "doc_id", name)
    return found.where(~_held_out()).select("doc_id", (F.col(name) == 1).alias(alias))


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    labels = training_labels(spark, sf_dir, "quality", "good")
    return _judged(quality.quality_scores(_table(spark, sf_dir, "documents"), labels), 0.5)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    labels = training_labels(spark, sf_dir, "toxic", "toxic")
    return _judged(toxicity.toxicity_scores(_table(spark, sf_dir, "documents"), labels), 0.7)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=3)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, as counts and a checksum."""
    cut = substrings.remove_repeats(_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings of the same label."""
    codes, codebooks = vector_codes.compress_vectors(_table(spark, sf_dir, "embeddings"), carry=["label"])
    by_label = codes.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("own_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def collocated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, sf_dir, "documents"))
