"""Vector codes against a plain search over all entries."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from trestle.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, CODE string, components string"


def _brute(vectors, parts, size, rounds, scale):
    """Codes, errors and codebooks in plain Python integers."""
    whole = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in vectors]
    width = len(whole[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in whole]
    order = sorted(range(len(whole)), key=lambda at: whole[at])
    books = [[cut[at][p] for at in order[:size]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for row in cut:
                groups.setdefault(nearest(p, row[p])[1], []).append(row[p])
            for i, rows in groups.items():
                books[p][i] = [sum(column) // len(rows) for column in zip(*rows)]
    found = [[nearest(p, row[p]) for p in range(parts)] for row in cut]
    return [(i, bytes(k for _, k in row), sum(d for d, _ in row)) for (i, _), row in zip(whole, found)], books


@pytest.mark.parametrize("count,levels", [(90, 3), (60, 1000), (5, 2)])
def test_codes_equal_a_plain_search(spark, count, levels):
    rng = random.Random(count)
    vectors = [(i, [rng.randrange(-levels, levels) / 7 for _ in range(6)]) for i in rng.sample(range(999), count)]
    odd = [(1000, None), (-1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (-2, [math.nan] * 6), (-3, [math.inf] + [0.0] * 5)]
    rows = [(i, v, i % 2 or None, "x", "y") for i, v in vectors + odd]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 3, 9, 4, 64, ["label"])
    want, entries = _brute(vectors, 3, 9, 4, 64)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == sorted(want)
    assert books.entries.tolist() == entries


def test_tree_finds_the_lowest_of_equal_entries():
    rng = np.random.default_rng(2)
    entries = rng.integers(-6, 6, (200, 3))
    points = rng.integers(-9, 9, (3000, 3))
    index, distance = vector_codes.SplitTree(entries).nearest(points)
    all_distances = ((points[:, None] - entries[None]) ** 2).sum(-1)
    assert (index == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def test_repeated_rows_no_ids_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0]), (4, [1.0, 2.0])], "vec_id long, embedding array<double>")
    codes, books = vector_codes.compress_vectors(rows, 2)
    assert sorted((r.vec_id or 0, bytes(r.code), r.error) for r in codes.collect()) == [(0, b"\0\0", 0), (0, b"\0\0", 0), (4, b"\0\0", 0)]
    assert books.decode(b"\0\1").tolist() == [1.0, 2.0]
    codes, books = vector_codes.compress_vectors(rows.limit(0), 2)
    assert codes.count() == 0 and books.entries.size == 0
