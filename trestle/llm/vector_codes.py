"""Compressing vectors to short codes, one index for each part of a vector.

Vectors become integers and are cut into equal parts. Each part position has a
codebook of a few entries, fitted in a fixed number of rounds; a code names the
nearest entry of each part. All distances and averages are integers, so the same
table gives the same codes however its rows are spread.

The nearest entry is found with a geometric near-neighbour access tree: some
entries are split points, the others hang under the nearest of them, and each node
stores how far the entries of every subtree are from every split point. By the
triangle inequality a vector's distances to the split points then rule out whole
subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.columns import pick
from trestle.sources import new_target, write_new_table

#: Split points in each node of a tree.
SPLITS = 4
#: Components below this keep every squared distance, summed over a vector, within 64 bits.
LARGEST = 1 << 27
#: Square roots and sums of distances are off by less than this share.
ROUNDING = 1e-12
#: Vectors searched together.
BLOCK = 1 << 14


def _squared(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


class _Node:
    """Split points, and the subtrees of the entries nearest to each of them."""

    def __init__(self, entries: np.ndarray, held: np.ndarray):
        # Split points far from each other: each next one has the largest distance to those before.
        self.splits = [int(held[0])]
        nearest = _squared(entries[held], entries[held[0]])
        under = np.zeros(len(held), np.int64)
        while len(self.splits) < min(SPLITS, len(held)) and nearest.max() > 0:
            self.splits.append(int(held[nearest.argmax()]))
            apart = _squared(entries[held], entries[self.splits[-1]])
            under[apart < nearest] = len(self.splits) - 1
            nearest = np.minimum(nearest, apart)
        hanging = ~np.isin(held, self.splits)
        self.children, ranges = [], []
        for split in range(len(self.splits)):
            below = held[hanging & (under == split)]
            if len(below):
                far = [np.sqrt(_squared(entries[below], entries[own]).astype(float)) for own in self.splits]
                ranges.append([(away.min(), away.max()) for away in far])
                self.children.append(_Node(entries, below))
        #: Smallest and largest distance from each split point (column) to each subtree (row).
        self.least, self.most = np.array(ranges).reshape(-1, len(self.splits), 2).transpose(2, 0, 1)


class SplitTree:
    """Finds the entry of a codebook nearest to each of many integer vectors."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = _Node(entries, np.arange(len(entries)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry, of several the lowest, and the squared distance to it."""
        index = np.full(len(points), len(self.entries))
        distance = np.full(len(points), np.iinfo(np.int64).max)
        self._search(self.root, points, np.arange(len(points)), index, distance)
        return index, distance

    def _search(self, node: _Node, points: np.ndarray, rows: np.ndarray, index: np.ndarray, distance: np.ndarray) -> None:
        own = points[rows]
        away = np.empty((len(rows), len(node.splits)))
        for column, split in enumerate(node.splits):
            squared = _squared(own, self.entries[split])
            closer = (squared < distance[rows]) | ((squared == distance[rows]) & (split < index[rows]))
            index[rows[closer]], distance[rows[closer]] = split, squared[closer]
            away[:, column] = np.sqrt(squared.astype(float))
        for child, least, most in zip(node.children, node.least, node.most):
            # Ruled out only where every entry below is surely farther than the best one so far.
            reach = np.sqrt(distance[rows].astype(float))[:, None]
            beyond = away * (1 - ROUNDING) > (most + reach) * (1 + ROUNDING)
            inside = least * (1 - ROUNDING) > (away + reach) * (1 + ROUNDING)
            left = ~(beyond | inside).any(axis=1)
            if left.any():
                self._search(child, points, rows[left], index, distance)


@dataclass
class Codebooks:
    """One codebook for each part position: integer entries, by part, entry and component."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """The vector that a code stands for."""
        return np.concatenate([part[index] for part, index in zip(self.entries, code)]) / self.scale


def integer_vectors(vectors: DataFrame, scale: int, carry: Sequence[str] = ()) -> DataFrame:
    """``vec_id`` and the ``carry`` columns of ``vectors`` with the floors of ``scale`` times each component.

    Rows whose embedding is NULL or holds a NULL, infinite or undefined component
    are left out. Column ``components`` is an array of integers.
    """
    given = pick(vectors, "vec_id", "embedding", *carry)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("embedding").is_valid())
            held = batch.column("embedding")
            flat = held.flatten().to_numpy(zero_copy_only=False).astype(float) * scale
            ends = np.cumsum(held.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])[np.concatenate([[0], ends])]
            kept = np.diff(bad) == 0
            whole = np.floor(flat[np.repeat(kept, np.diff(ends, prepend=0))])
            if whole.size and np.abs(whole).max() >= LARGEST:
                raise ValueError(f"components must be below {LARGEST / scale:g}")
            lengths = np.diff(ends, prepend=0)[kept]
            starts = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            columns = [pa.ListArray.from_arrays(starts, pa.array(whole.astype(np.int32)))]
            columns += [batch.column(name).filter(pa.array(kept)) for name in ("vec_id", *carry)]
            yield pa.RecordBatch.from_arrays(columns, names=["components", "vec_id", *carry])

    types = {field.name: field.dataType.simpleString() for field in given.schema}
    kept = ", ".join(f"`{name}` {types[name]}" for name in ("vec_id", *carry))
    return given.mapInArrow(each, f"components array<int>, {kept}")


def _parts(held: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors by row, part and component."""
    lengths = set(held.value_lengths().unique().to_pylist())
    if len(lengths) > 1 or any(length % parts for length in lengths):
        raise ValueError(f"vectors must have one common length, a multiple of {parts}; found {sorted(lengths)}")
    flat = held.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(held), parts, max(lengths, default=0) // parts)


def _nearest(trees: list[SplitTree], cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (row by part) and squared distances summed over the parts."""
    found = [tree.nearest(np.ascontiguousarray(cut[:, part])) for part, tree in enumerate(trees)]
    return np.stack([index for index, _ in found], axis=1), sum(distance for _, distance in found)


def _sums(integers: DataFrame, entries: np.ndarray) -> DataFrame:
    """Per part, entry and component: the sum over the parts nearest to that entry, and their number."""
    parts, size, width = entries.shape

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(part) for part in entries if len(part)]
        # One more column counts the parts.
        totals = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                cut = _parts(batch.column("components").slice(start, BLOCK), parts)
                codes, _ = _nearest(trees, cut)
                for part in range(parts):
                    np.add.at(totals[part, :, :width], codes[:, part], cut[:, part])
                    totals[part, :, width] += np.bincount(codes[:, part], minlength=size)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], names=["at", "total"])

    return integers.select("components").mapInArrow(each, "at bigint, total bigint")


def fit_codebooks(integers: DataFrame, parts: int, size: int, rounds: int, scale: int) -> Codebooks:
    """Codebooks of ``size`` entries for vectors made by ``integer_vectors``.

    They start as the parts of the vectors with the smallest vec_ids (rows without
    one come last, rows of one vec_id by their components), fewer where there are
    fewer vectors. In each round every entry becomes the floor of the average of the
    parts nearest to it; entries nearest to none stay.
    """
    first = integers.orderBy(F.asc_nulls_last("vec_id"), "components").limit(size).select("components").toArrow()
    entries = _parts(first.column("components").combine_chunks(), parts).transpose(1, 0, 2)
    for _ in range(rounds if entries.size else 0):
        # As many rows as the codebooks have numbers. Exact beyond 64 bits.
        summed = _sums(integers, entries).groupBy("at").agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total"))
        totals = np.zeros((*entries.shape[:2], entries.shape[2] + 1), object)
        for row in summed.collect():
            totals.flat[row["at"]] = int(row["total"])
        used = totals[..., -1] > 0
        entries = entries.copy()
        entries[used] = (totals[used][:, :-1] // totals[used][:, -1:]).astype(np.int64)
    return Codebooks(entries, scale)


def encode_vectors(integers: DataFrame, codebooks: Codebooks) -> DataFrame:
    """The code of each vector: one byte per part, the index of the nearest entry, and the squared error."""
    entries = codebooks.entries
    carry = [field for field in integers.schema if field.name != "components"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(part) for part in entries if len(part)]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                some = batch.slice(start, BLOCK)
                codes, errors = _nearest(trees, _parts(some.column("components"), len(entries)))
                packed = [bytes(code) for code in codes.astype(np.uint8)]
                columns = [some.column(field.name) for field in carry] + [pa.array(packed, pa.binary()), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, names=[*[field.name for field in carry], "code", "error"])

    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in carry)
    return integers.mapInArrow(each, f"{kept}, code binary, error bigint")


def compress_vectors(
    vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096, carry: Sequence[str] = ()
) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks to all ``vectors`` and encode each.

    ``vectors`` has vec_id and embedding; the columns named in ``carry`` come along.
    Unusable rows are left out as in ``integer_vectors``, all others give one row,
    repeated ones too. All must have the same length, a multiple of ``parts``. An
    empty table gives no rows and empty codebooks.

    Returns the codes (vec_id, the carried columns, code, error) and the codebooks.
    """
    if not 1 <= size <= 256:
        raise ValueError("a codebook has 1 to 256 entries, so that an index fits a byte")
    spark = vectors.sparkSession
    integers = write_new_table(integer_vectors(vectors, scale, carry), new_target(spark, "integer-vectors"))
    codebooks = fit_codebooks(integers, parts, size, rounds, scale)
    return write_new_table(encode_vectors(integers, codebooks), new_target(spark, "vector-codes")), codebooks
