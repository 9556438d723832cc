"""Packing token sequences of many lengths into rows of a fixed length.

Training reads rows of ``capacity`` tokens. Documents are packed into them whole;
only those longer than a row are cut. The packing is hierarchical: each task packs
the pieces of its own documents by best fit and sets aside the rows that are nearly
full. The others are items of the next round, in which fewer, merged groups are
packed again, until one group is left or merging no longer helps. So no task ever
holds more than GROUP_ROWS unfinished rows, whatever the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.columns import texts
from trestle.llm.token_files import word_encoder
from trestle.sources import new_target, write_new_table

#: Unfinished rows, or pieces of documents, that one task packs at a time.
GROUP_ROWS = 1 << 18
#: A row with no more than this share left free is finished.
FREE_SHARE = 1 / 256
#: A round that saves less than this share of the unfinished rows is the last.
LEAST_SAVING = 0.01

PIECES = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, "
    "sequence_id bigint, offset bigint, used bigint"
)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items, longest first, each into the fullest row that still has room for it.

    Returns for each item the number of its row and its place in it. Rows are
    numbered from 0 in the order in which they were opened.
    """
    rows = np.empty(len(lengths), np.int64)
    places = np.empty(len(lengths), np.int64)
    # Open rows by the tokens they have left; bit n of ``left`` is set where there is one with n.
    open_rows: list[list[int]] = [[] for _ in range(capacity + 1)]
    left, opened = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = left >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            row = open_rows[free].pop()
            if not open_rows[free]:
                left ^= 1 << free
        else:
            free, row, opened = capacity, opened, opened + 1
        rows[item], places[item] = row, capacity - free
        free -= length
        if free:
            open_rows[free].append(row)
            left |= 1 << free
    return rows, places


def cut_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: full rows, before them what is left over."""
    full, rest = divmod(n_tokens, capacity)
    return [rest] * (rest > 0) + [capacity] * full


def _first_round(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Encode and cut all documents and pack the pieces of each task among themselves."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        wide = max(encoder.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        # Row numbers of different tasks never meet.
        opened = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def packed() -> pa.RecordBatch:
            nonlocal opened, rows
            lengths = np.array([row[3] for row in rows], np.int64)
            row_of, places = best_fit(lengths, capacity)
            used = np.bincount(row_of, lengths).astype(np.int64)[row_of]
            columns = [*zip(*rows), row_of + opened, places, used]
            opened += int(row_of.max()) + 1
            rows = []
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 3]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset", "used"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id))
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                    own = ids[start : start + length]
                    data = (own if wide else own.astype("<u2")).tobytes()
                    rows.append((doc_id, piece, start, length, zlib.crc32(own.astype("<u4", copy=False)), data))
                    start += length
                held += len(ids)
                if len(rows) >= GROUP_ROWS or held >= 64 * GROUP_ROWS:
                    yield packed()
                    held = 0
        if rows:
            yield packed()

    return texts(docs).mapInArrow(each, PIECES)


def _next_round(unfinished: DataFrame, groups: int, round_number: int, capacity: int) -> DataFrame:
    """Pack unfinished rows again, each as one item, within ``groups`` groups dealt at random.

    ``unfinished`` has one row per sequence: sequence_id and used. The result says
    where each goes: sequence_id, into_id, shift, used (of the row it is in now).
    """

    def each(group: pa.Table) -> pa.Table:
        group = group.sort_by([("used", "descending"), ("sequence_id", "ascending")])
        ids, used = (group.column(name).to_numpy() for name in ("sequence_id", "used"))
        row_of, places = best_fit(used, capacity)
        # A merged row keeps the number of the first that went into it.
        into = np.empty(len(ids), np.int64)
        into[row_of[places == 0]] = ids[places == 0]
        total = np.bincount(row_of, used).astype(np.int64)
        return pa.table({"sequence_id": ids, "into_id": into[row_of], "shift": places, "used": total[row_of]})

    dealt = F.pmod(F.xxhash64("sequence_id", F.lit(round_number)), F.lit(groups))
    return unfinished.groupBy(dealt.alias("dealt")).applyInArrow(each, "sequence_id bigint, into_id bigint, shift bigint, used bigint")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every text, add ``end_id``, and pack all into sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the content of a byte-level BPE file. Only documents
    longer than ``capacity`` are cut, into full pieces; the first may be shorter.
    A NULL text is empty: it gives ``end_id`` alone. Each row of ``docs`` is packed,
    also where its doc_id is missing or repeated; an empty table gives no rows.

    One row per piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers),
    ids (packed in 2 bytes each, or 4 for vocabularies over 65,536), sequence_id and
    offset, where it begins there. Sequences have no gaps.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    pieces = write_new_table(_first_round(docs, tokenizer_json, end_id, capacity), new_target(spark, "packed-pieces"))
    full = capacity - int(capacity * FREE_SHARE)
    # Each sequence has one piece at offset 0.
    unfinished = pieces.where((F.col("offset") == 0) & (F.col("used") < full)).select("sequence_id", "used")
    moves: DataFrame | None = None
    count, round_number = unfinished.count(), 0
    while count > 1:
        round_number += 1
        groups = -(-count // GROUP_ROWS)
        moved = write_new_table(_next_round(unfinished, groups, round_number, capacity), new_target(spark, "packed-round"))
        if moves is None:
            moves = moved
        else:
            again = moved.select(
                F.col("sequence_id").alias("into_id"), F.col("into_id").alias("last_id"), F.col("shift").alias("more")
            )
            moves = moves.join(again, "into_id", "left").select(
                "sequence_id",
                F.coalesce("last_id", "into_id").alias("into_id"),
                (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"),
            )
        left = moved.where("shift = 0")
        rows = left.count()
        unfinished = left.where(F.col("used") < full).select(F.col("into_id").alias("sequence_id"), "used")
        if groups == 1 or count - rows < LEAST_SAVING * count:
            break
        count = unfinished.count()
    kept = pieces.drop("used")
    if moves is None:
        return kept
    return kept.join(moves.select("sequence_id", "into_id", "shift"), "sequence_id", "left").select(
        *[name for name in kept.columns if name not in ("sequence_id", "offset")],
        F.coalesce("into_id", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence that ``pack_documents`` made, ready to write.

    Columns: sequence_id, ids (as in the pieces, one after the other), and starts:
    where each document piece begins, for attention masks and position ids.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
            F.transform("parts", lambda part: part["offset"]).alias("starts"),
        )
    )
