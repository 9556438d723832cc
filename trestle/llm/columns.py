"""Picking and filtering columns of tables that may carry any further columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"
#: All characters with the Unicode property White_Space, for a character class.
WHITE_SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def positional(df: DataFrame) -> DataFrame:
    """``df`` with its columns renamed c0, c1, ... so that no names can clash."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The named columns alone, matched by exact spelling.

    Further columns whose names differ only in case, or equal those a job uses
    inside, do not get in the way.
    """
    plain = positional(df)
    return plain.select(*[plain[f"c{df.columns.index(name)}"].alias(name) for name in names])


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row; a NULL text counts as empty."""
    return pick(docs, "doc_id", "text").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``positional``, with the own_id and the text_key of each row.

    Rows that lack or share a doc_id are still told apart by their texts.
    """
    plain = positional(docs)
    own_id, text = (plain[f"c{docs.columns.index(name)}"] for name in ("doc_id", "text"))
    return plain.select("*", own_id.cast("bigint").alias("own_id"), text_key(text).alias("text_key"))


def text_key(text: Column) -> Column:
    """Half of the SHA-256 of a text, enough to tell all texts apart; a NULL text counts as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id occurs in ``ids``; NULL matches NULL."""
    return _by_id(docs, ids, "left_semi")


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id does not occur in ``ids``; NULL matches NULL."""
    return _by_id(docs, ids, "left_anti")


def _by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    plain = positional(docs)
    found = ids.select(F.col("doc_id").alias("found_id"))
    own: Column = plain[f"c{docs.columns.index('doc_id')}"]
    return plain.join(found, own.eqNullSafe(found["found_id"]), how).toDF(*docs.columns)
