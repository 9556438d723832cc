"""Exact duplicates by naming blocks of text with integers.

Every text is cut into blocks of a fixed size and every distinct block gets an
integer name. Adjacent names are then named as pairs, level by level, until one
name is left per document. Equal names mean equal texts: a name is a 64-bit hash
together with the block's place in the sort order of all different blocks that
share the hash, so two texts never fall together by a hash collision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trestle.llm.columns import BLANKS, drop_ids, keep_ids, texts
from trestle.llm.hot_groups import join_groups
from trestle.sources import new_target, write_new_table

#: Characters per block. Most documents are one to a few blocks.
BLOCK_CHARS = 4096


def _named(rows: DataFrame, parts: list[str], hash_bits: int) -> DataFrame:
    """Store ``rows`` with the name (``code``, ``place``) of the values in ``parts`` instead of those.

    ``place`` is 0 unless different values share the hash ``code``; those are
    sorted and numbered. A SHA-256 of the values tells whether there are any, so
    the values themselves are only moved where their hash is shared.
    """
    spark = rows.sparkSession
    code = F.xxhash64(*parts)
    if hash_bits < 64:
        code = F.pmod(code, F.lit(1 << hash_bits))
    content = F.concat_ws(",", *[F.col(part).cast("string") for part in parts])
    coded = rows.withColumns({"code": code, "mark": F.unhex(F.sha2(content, 256))})
    stored = write_new_table(coded.drop(*parts), new_target(spark, "block-names"))
    marks = stored.select("code", "mark").distinct()
    shared = write_new_table(
        marks.groupBy("code").count().where("count > 1").select("code"), new_target(spark, "shared-codes")
    )
    if shared.isEmpty():
        return stored.drop("mark").withColumn("place", F.lit(0))
    by_content = Window.partitionBy("code").orderBy(*parts)
    clashing = coded.join(shared, "code", "left_semi").select("code", "mark", *parts).distinct()
    placed = clashing.withColumn("place", F.row_number().over(by_content) - 1).drop(*parts)
    named = stored.join(placed, ["code", "mark"], "left").withColumn("place", F.coalesce("place", F.lit(0)))
    return write_new_table(named.drop("mark"), new_target(spark, "block-names"))


def document_names(
    docs: DataFrame, block_chars: int = BLOCK_CHARS, hash_bits: int = 64
) -> DataFrame:
    """One row per row of ``docs`` with the collision-free name of its text.

    Runs of blanks count as one space. Columns: row_key (a number of the row's
    own), doc_id, digest (SHA-256 of that text, binary), and the name: blocks,
    code, place. ``hash_bits`` shortens the hash, which makes the numbering of
    shared hashes do more of the work.
    """
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    whole = (
        texts(docs)
        .withColumn("row_key", F.monotonically_increasing_id())
        .withColumn("text", F.regexp_replace("text", BLANKS, " "))
        .withColumn("cut", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut))
    )
    blocks = whole.select(
        "row_key",
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.size("cut").cast("bigint").alias("blocks"),
        F.posexplode("cut").alias("at", "block"),
    )
    level = _named(blocks, ["block"], hash_bits).withColumn("left", F.col("blocks"))
    finished = []
    while True:
        finished.append(level.where("left = 1").select("row_key", "doc_id", "digest", "blocks", "code", "place"))
        rest = level.where("left > 1")
        if rest.isEmpty():
            break
        first, second = F.col("at") % 2 == 0, F.col("at") % 2 == 1
        pairs = rest.groupBy(
            "row_key", "doc_id", "digest", "blocks", "left", F.floor(F.col("at") / 2).alias("pair")
        ).agg(
            F.min(F.when(first, F.col("code"))).alias("code_1"),
            F.min(F.when(first, F.col("place"))).alias("place_1"),
            F.coalesce(F.min(F.when(second, F.col("code"))), F.lit(0)).alias("code_2"),
            F.coalesce(F.min(F.when(second, F.col("place"))), F.lit(-1)).alias("place_2"),
        )
        level = _named(pairs, ["code_1", "place_1", "code_2", "place_2"], hash_bits).select(
            "row_key",
            "doc_id",
            "digest",
            "blocks",
            F.col("pair").alias("at"),
            "code",
            "place",
            F.ceil(F.col("left") / 2).alias("left"),
        )
    names = finished[0]
    for more in finished[1:]:
        names = names.unionByName(more)
    return names


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Which document stays for every document, texts compared whole.

    Texts are equal when they are identical after replacing each run of blanks
    by one space; a NULL text is empty, and empty texts equal each other. The
    smallest doc_id of equal texts stays, and a NULL doc_id loses to any other.
    Where several rows of equal texts share that doc_id, or none has one, one of
    them stays.

    Columns: doc_id, keep_id, group_size (in rows), kept, text_sha256; one row per
    row of ``docs``.
    """
    names = document_names(docs, block_chars)
    name = ["blocks", "code", "place"]
    repeated = write_new_table(
        names.groupBy(*name)
        .agg(
            F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias("first"),
            F.count("*").alias("group_size"),
        )
        .where("group_size > 1"),
        new_target(docs.sparkSession, "repeated-texts"),
    )
    single = F.isnull("group_size")
    return join_groups(names, repeated, name, "group_size").select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (single | (F.col("row_key") == F.col("first.row_key"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    The row with the smallest doc_id stays. Where a doc_id comes several times,
    one row of it stays for each text that is kept.
    """
    verdicts = write_new_table(
        exact_duplicates(docs, block_chars), new_target(docs.sparkSession, "exact-verdicts")
    )
    repeated = write_new_table(
        texts(docs).groupBy("doc_id").count().where("count > 1").select("doc_id"),
        new_target(docs.sparkSession, "repeated-ids"),
    )
    single = drop_ids(keep_ids(docs, verdicts.where("kept")), repeated)
    several = keep_ids(docs, repeated)
    names = several.columns
    plain = several.toDF(*[f"c{i}" for i in range(len(names))])
    own_id, own_text = (plain[f"c{names.index(name)}"] for name in ("doc_id", "text"))
    digest = F.sha2(F.regexp_replace(F.coalesce(own_text, F.lit("")), BLANKS, " "), 256)
    kept = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    one_each = (
        plain.withColumn("digest", digest)
        .dropDuplicates([f"c{names.index('doc_id')}", "digest"])
        .join(
            kept,
            own_id.eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("text_sha256")),
            "left_semi",
        )
        .drop("digest")
    )
    return single.unionAll(one_each.toDF(*names))
