"""Token ids as bit-packed files.

Each id takes the fewest bits that hold the vocabulary, lowest bit first. A table
of such files is sorted by doc_id. One row is a block of whole documents: its
``data`` holds the ids of the documents in ``doc_ids`` one after the other, and
``offsets`` says where each begins, so any document can be unpacked alone with
numpy. Blocks hold about BLOCK_IDS ids, or one document if that is longer.
"""

from __future__ import annotations

import re
import sys
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.llm.bpe import byte_alphabet
from trestle.llm.columns import WHITE_SPACE, texts

BLOCK_IDS = 1 << 16
#: Words (twice as many at most) and pieces between blanks of which the ids are
#: remembered in each worker, and their length.
REMEMBERED_WORDS, REMEMBERED_PIECES, REMEMBERED_CHARS = 400_000, 800_000, 64
BLOCKS = (
    "file int, first_position bigint, bits int, n_ids bigint, "
    "doc_ids array<bigint>, offsets array<bigint>, data binary"
)


def bits_needed(vocabulary_size: int) -> int:
    """Bits that hold every id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-bit integers, lowest bit first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids at positions ``start`` to ``end`` of packed data, read without the others."""
    first = start * bits // 8
    octets = np.frombuffer(data, np.uint8, (end * bits + 7) // 8 - first, first)
    if bits % 8 == 0:
        ids = np.zeros((end - start, 4), np.uint8)
        ids[:, : bits // 8] = octets.reshape(-1, bits // 8)
        return ids.view("<u4").ravel()
    own = np.unpackbits(octets, bitorder="little")[start * bits - 8 * first :][: (end - start) * bits]
    ids = np.zeros((end - start, 32), np.uint8)
    ids[:, :bits] = own.reshape(-1, bits)
    return np.packbits(ids, axis=1, bitorder="little").view("<u4").ravel()


#: Numbers in the sense of Unicode that are not digits, such as fractions.
OTHER_NUMBERS = "".join(chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("No", "Nl"))


def _words(letters: str, numbers: str) -> re.Pattern:
    """How a byte-level tokenizer cuts text before merging."""
    space = WHITE_SPACE
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letters}+| ?{numbers}+| ?(?:[^\w{space}]|_)+|[{space}]+(?![^{space}])|[{space}]+"
    )


class WordEncoder(dict):
    """Ids of texts from a byte-level ``tokenizers`` file.

    As a dictionary it remembers the packed ids of words, since they repeat. Each
    new word is merged by the library. ``pieces`` does the same for all that
    stands between two blanks, so that most text is never cut into words.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.alphabet = dict(enumerate(byte_alphabet()))
        self.special = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # ``re`` has no class for letters: \\w also holds the underscore and all numbers.
        self.words = _words(r"[^\W\d_]", r"\d")
        self.rare = frozenset(OTHER_NUMBERS)
        self.words_beside_rare = _words(rf"(?:(?![\d_{OTHER_NUMBERS}])\w)", rf"[\d{OTHER_NUMBERS}]")

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            spelled = word.encode("utf-8", "replace").decode("latin-1").translate(self.alphabet)
            found = array("I", [token.id for token in self.merge(spelled)]).tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                # What is in use moves on from the older half; the rest is forgotten.
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        # A special token ends the text before it, so blanks in front of it are cut as at an end.
        parts = self.cut.split(text) if self.cut else [text]
        packed = [
            array("I", [self.special[part]]).tobytes() if at % 2 else self._by_pieces(part)
            for at, part in enumerate(parts)
        ]
        return np.frombuffer(b"".join(packed), np.uint32)

    def _by_pieces(self, text: str) -> bytes:
        """Packed ids of a text without special tokens, looked up by what stands between its blanks."""
        pieces = text.split(" ")
        found = list(map(self.pieces.get, pieces))
        # The first has no blank before it, which makes other words of it.
        found[0] = self._by_words(pieces[0])
        for at in [at for at, ids in enumerate(found) if ids is None]:
            piece = pieces[at]
            if not piece or piece[0].isspace():
                # A blank beside other white space belongs to that, not to the word after it.
                return self._by_words(text)
            found[at] = ids = self._by_words(" " + piece)
            if len(piece) <= REMEMBERED_CHARS:
                if len(self.pieces) >= REMEMBERED_PIECES:
                    self.pieces.clear()
                self.pieces[piece] = ids
        return b"".join(found)

    def _by_words(self, text: str) -> bytes:
        plain = text.isascii() or self.rare.isdisjoint(text)
        words = self.words if plain else self.words_beside_rare
        return b"".join(map(self.__getitem__, words.findall(text)))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a worker, kept from one task to the next with the words it knows."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text, add ``end_id`` to each, and write the ids packed under ``path``.

    ``tokenizer_json`` is the content of a byte-level BPE file. Documents are in
    ascending order of doc_id over all files, those without doc_id first and rows
    of the same doc_id by text. A NULL text is empty: it gives ``end_id`` alone.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        bits = bits_needed(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        file, position = TaskContext.get().partitionId(), 0
        schema = pa.schema(
            [("file", pa.int32()), ("first_position", pa.int64()), ("bits", pa.int32()), ("n_ids", pa.int64())]
            + [("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("data", pa.binary())]
        )
        doc_ids, offsets, runs, count = [], [], [], 0

        def block() -> pa.RecordBatch:
            row = [file, position, bits, count, doc_ids, offsets, pack(np.concatenate(runs), bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id))
                if count and count + len(ids) > BLOCK_IDS:
                    yield block()
                    position += count
                    doc_ids, offsets, runs, count = [], [], [], 0
                doc_ids.append(doc_id.as_py())
                offsets.append(count)
                runs.append(ids)
                count += len(ids)
        if count:
            yield block()

    (
        texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(each, BLOCKS)
        .write.mode("errorifexists")
        .option("compression", "none")
        .parquet(path)
    )


def _file_starts(blocks: DataFrame) -> DataFrame:
    """One row per file: ``file_start``, the number of ids in all files before it."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.groupBy("file")
        .agg(F.sum("n_ids").alias("length"))
        .select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("file_start"))
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks under ``path``, each with ``start``: the number of ids in all blocks before it."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    return blocks.join(_file_starts(blocks), "file").withColumn("start", F.col("file_start") + F.col("first_position"))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files under ``path`` hold for each document, with a checksum of its ids.

    One row per row of the documents that were written, also where a doc_id is
    missing or repeated; no rows for files of an empty table.

    Columns: doc_id, start (number of ids in all documents before), n_tokens,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["data"], row["bits"], 0, row["n_ids"])
                begins = np.array(row["offsets"], np.int64)
                ends = np.append(begins[1:], row["n_ids"])
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                files = np.full(len(begins), row["file"])
                columns = [row["doc_ids"], row["first_position"] + begins, ends - begins, checks, files]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in columns],
                    names=["doc_id", "place", "n_tokens", "ids_crc32", "file"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(path)
    held = blocks.mapInArrow(each, "doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint, file bigint")
    return held.join(_file_starts(blocks), "file").select(
        "doc_id", (F.col("file_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
