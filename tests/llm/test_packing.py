"""Packing documents into sequences, on small made-up texts."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from trestle.llm import packing

SOURCE = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")


def _check(docs, given, capacity):
    """Every id of every document stands once in some sequence, and sequences have no gaps."""
    library = Tokenizer.from_str(SOURCE)
    pieces = packing.pack_documents(docs, SOURCE, 0, capacity)
    found: dict = {}
    for row in pieces.collect():
        found.setdefault(row.doc_id, []).append(row)
    assert found.keys() == given.keys()
    taken: dict = {}
    for doc_id, text in given.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(found[doc_id], key=lambda row: row.piece)
        assert [row.piece for row in own] == list(range(len(own)))
        assert [row.start for row in own] == np.cumsum([0, *[row.length for row in own[:-1]]]).tolist()
        assert len(own) == -(-len(ids) // capacity) and all(row.length == capacity for row in own[1:])
        for row in own:
            part = ids[row.start : row.start + row.length]
            assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            taken.setdefault(row.sequence_id, []).append((row.offset, part))
    for parts in taken.values():
        parts.sort()
        assert [at for at, _ in parts] == np.cumsum([0, *[len(part) for _, part in parts[:-1]]]).tolist()
        assert sum(len(part) for _, part in parts) <= capacity
    for row in packing.packed_sequences(pieces).collect():
        assert np.frombuffer(row.ids, "<u2").tolist() == [i for _, part in taken[row.sequence_id] for i in part]
        assert row.starts == [at for at, _ in taken[row.sequence_id]]
    return len(taken), sum(len(part) for parts in taken.values() for _, part in parts)


@pytest.mark.parametrize("group_rows", [1 << 18, 7])
def test_documents_are_packed_whole(spark, monkeypatch, group_rows):
    monkeypatch.setattr(packing, "GROUP_ROWS", group_rows)
    rng = random.Random(5)
    texts = [None, "", "one", "x" * 9000] + [" ".join(rng.choices("abcdef", k=rng.randrange(90))) for _ in range(150)]
    rows = [(i, text, "clash", "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, DOC_ID2 string").repartition(5)
    sequences, tokens = _check(docs, dict(enumerate(texts)), 64)
    assert sequences <= (1.05 if group_rows > 7 else 1.3) * tokens / 64 + 1


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "c"), (3, "c")], "doc_id long, text string")
    rows = packing.pack_documents(docs, SOURCE, 0, 8).collect()
    assert sorted((row.doc_id or 0, row.length) for row in rows) == [(0, 3), (0, 3), (3, 2), (3, 2)]
    assert len({(row.sequence_id, row.offset) for row in rows}) == 4
    assert packing.pack_documents(docs.limit(0), SOURCE, 0, 8).count() == 0


def test_best_fit_takes_the_fullest_row_with_room():
    rows, places = packing.best_fit(np.array([3, 6, 4, 7, 1, 10]), 10)
    assert rows.tolist() == [1, 2, 2, 1, 3, 0]
    assert places.tolist() == [7, 0, 6, 0, 0, 0]
