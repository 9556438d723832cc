"""Passages that repeat across documents, found by doubling the window length.

A run of words can only repeat if its parts do. So windows of about half the
wanted length are looked up first, and only what repeats is extended to twice
that length, until the full length is reached (7, then 13 words). At the first
length it is enough to look up one window inside each longer one: the one with
the smallest hash, which is the same wherever the longer one occurs.

Windows travel as hashes, packed by ranges of the hash. Each batch of documents
asks about a window once, however many of its documents hold it. What it can answer
itself goes straight to the documents, so a passage that very many documents share
does not gather in one place. At the full length two hashes of 64 bits tell windows
apart, since among trillions of windows some always share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.columns import texts

WINDOW_WORDS = 13
#: Windows shorter than this repeat by chance too often to be worth looking up.
SHORTEST = 6
#: Bytes of text in one part of the documents. There are as many parts of documents,
#: and of hashes, as that takes, and at least one per shuffle partition.
PART_BYTES = 1 << 25
ASKED = "part int, owners binary, codes binary, checks binary, settled boolean"


def lengths(window_words: int) -> list[int]:
    """Window lengths to look up, each at most twice the one before."""
    found = [window_words]
    while found[0] > 1 and -(-found[0] // 2) >= SHORTEST:
        found.insert(0, -(-found[0] // 2))
    return found


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    code = left * np.uint64(0x9E3779B97F4A7C15) ^ (right + np.uint64(0x632BE59BD9B4E019))
    code = (code ^ (code >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return code ^ (code >> np.uint64(29))


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """One code for the words of every window, made from those of two shorter ones."""
    if len(codes) < length:
        return codes[:0]
    size = 1
    while size < length:
        step = min(size, length - size)
        codes, size = _mixed(codes[:-step], codes[step:]), size + step
    return codes


def window_checks(codes: np.ndarray, length: int) -> np.ndarray:
    """A second code for every window, independent of the first."""
    return window_codes(codes * np.uint64(0xD6E8FEB86659FD93), length)


def _distinct(codes: np.ndarray, length: int, chance: np.ndarray | None, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a document's windows, and their second codes at the last length; ``chance`` chooses windows."""
    windows = window_codes(codes, length)
    chosen = np.arange(len(windows)) if chance is None else np.arange(len(windows))[chance]
    found, at = np.unique(windows[chosen], return_index=True)
    return found, window_checks(codes, length)[chosen[at]] if last else np.zeros(len(found), np.uint64)


def _scrambled(doc_ids):
    """Ids spread evenly below 2 ** 31, also where they are consecutive or multiples; for arrays and columns alike."""
    return doc_ids % 2147483647 * 1327217884 % 2147483647


def document_part(doc_ids: np.ndarray, parts: int) -> np.ndarray:
    """The part of the documents that each doc_id belongs to."""
    return _scrambled(doc_ids) * parts >> 31


def _same_windows(owner: np.ndarray, code: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal windows together, smallest owner first; where each begins; which one each row is."""
    order = np.lexsort((owner, check, code))
    code, check = code[order], check[order]
    new = np.append(True, (code[1:] != code[:-1]) | (check[1:] != check[:-1]))[: len(code)]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _scouts(codes: np.ndarray, length: int, longer: int) -> np.ndarray:
    """For every window of ``longer`` words, where in it the shorter one of smallest code starts."""
    short = window_codes(codes, length)
    room = longer - length + 1
    if len(short) < room:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(short, room).argmin(axis=1) + np.arange(len(short) - room + 1)


def _packed(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """One row per part: its number and the bytes of its values."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)]), len(part))
    for start, end in zip(edges[:-1], edges[1:]):
        yield part[start], *(column[order[start:end]].tobytes() for column in columns)


def _ask(owners: list[int], held: list[tuple[np.ndarray, np.ndarray]], last: bool, parts: int) -> pd.DataFrame:
    """Questions of a batch of documents about the windows that they hold.

    What the batch can settle by itself is returned as settled, for the part of the
    document: a window that two of its documents hold repeats, and at the last
    length all but the smallest document lose it. About each window one question is
    left, in the name of the smallest document, for the part of the hash.
    """
    owner = np.repeat(np.array(owners, np.int64), [len(codes) for codes, _ in held])
    code, check = (np.concatenate([*kind, np.zeros(0, np.uint64)]) for kind in (zip(*held) if held else ((), ())))
    order, first, group = _same_windows(owner, code, check)
    owner, code, check = owner[order], code[order], check[order]
    beyond = owner != owner[first][group]
    settled = beyond if last else np.bincount(group, beyond, len(first)).astype(bool)[group]
    part = (code[first] >> np.uint64(32)).astype(np.int64) * parts >> 32
    checks = check[first] if last else np.zeros((len(first), 0), np.uint64)
    rows = [(*row, False) for row in _packed(part, owner[first], code[first], checks)]
    owner, code = owner[settled], code[settled]
    rows += [(at, own, codes, b"", True) for at, own, codes in _packed(document_part(owner, parts), owner, code)]
    return pd.DataFrame(rows, columns=["part", "owners", "codes", "checks", "settled"])


def _joined(blobs, kind) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def _answers(asked: DataFrame, last: bool, parts: int) -> DataFrame:
    """The windows that repeat, each with a document that holds it, packed by document part."""

    def each(rows: pd.DataFrame) -> pd.DataFrame:
        open_rows, done = rows[~rows["settled"]], rows[rows["settled"]]
        owner, code = _joined(open_rows["owners"], np.int64), _joined(open_rows["codes"], np.uint64)
        check = _joined(open_rows["checks"], np.uint64) if last else np.zeros(len(code), np.uint64)
        order, first, group = _same_windows(owner, code, check)
        owner, code = owner[order], code[order]
        beyond = owner != owner[first][group]
        hit = beyond if last else np.bincount(group, beyond, len(first)).astype(bool)[group]
        owner, code = owner[hit], code[hit]
        answers = pd.DataFrame(_packed(document_part(owner, parts), owner, code), columns=["part", "owners", "codes"])
        return pd.concat([answers, done[["part", "owners", "codes"]]])

    return asked.groupBy("part").applyInPandas(each, "part int, owners binary, codes binary")


class _Repeated:
    """Codes of repeated windows by document, from the answers for one part of the documents."""

    def __init__(self, answers: pd.DataFrame):
        owner, code = _joined(answers["owners"], np.int64), _joined(answers["codes"], np.uint64)
        order = np.argsort(owner, kind="stable")
        self.owner, self.code = owner[order], code[order]

    def starts(self, doc_id: int | None, codes: np.ndarray, length: int) -> np.ndarray:
        """For every window of the document, whether it repeats."""
        windows = window_codes(codes, length)
        if pd.isna(doc_id):
            return np.zeros(len(windows), bool)
        low, high = np.searchsorted(self.owner, [doc_id, doc_id + 1])
        return np.isin(windows, self.code[low:high])


def _extension(shorter: int, length: int, scouted: bool, last: bool, parts: int) -> Callable:
    """Asks about windows of ``length`` words whose shorter parts repeat.

    After the first look-up (``scouted``) that part is the one window chosen
    inside each; later it is the two windows that together cover it.
    """

    def extend(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known, held = _Repeated(answers), []
        own = own[own["doc_id"].notna()]
        for doc_id, text in zip(own["doc_id"], own["text"]):
            codes = word_codes(text.encode("utf-8", "replace").split())
            repeats, room = known.starts(doc_id, codes, shorter), max(len(codes) - length + 1, 0)
            if scouted:
                chance = repeats[_scouts(codes, shorter, length)]
            else:
                chance = repeats[:room] & repeats[length - shorter :][:room]
            held.append(_distinct(codes, length, chance, last))
        return _ask(own["doc_id"].astype("int64").tolist(), held, last, parts)

    return extend


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Cut passages from each document that a document of smaller doc_id holds too.

    A word goes if it is in a run of ``window_words`` words that also occurs in a
    document of smaller doc_id, as both were given. Words are runs of non-blank
    characters, compared as written; a NULL text has none. Texts shorter than the
    window stay whole. Rows of the same doc_id take nothing from each other, and
    rows without doc_id neither lose words nor make others lose any.

    Columns: doc_id, n_words, n_removed, kept (the words left, joined by one
    space); one row per row of ``docs``, none for an empty table.
    """
    spark = docs.sparkSession
    steps = lengths(window_words)
    given = texts(docs)
    size = given.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    parts = max(-(-size // PART_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions", None) or 200))
    # Rows without doc_id meet no others, so any part will do.
    own = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(2147483647))
    dealt = given.withColumn("part", F.shiftright(_scrambled(own) * parts, 31).cast("int"))

    def scout(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["doc_id"].notna()]
            held = []
            for text in batch["text"]:
                codes = word_codes(text.encode("utf-8", "replace").split())
                chance = None if len(steps) == 1 else _scouts(codes, steps[0], steps[1])
                held.append(_distinct(codes, steps[0], chance, len(steps) == 1))
            yield _ask(batch["doc_id"].astype("int64").tolist(), held, len(steps) == 1, parts)

    repeated = _answers(dealt.select("doc_id", "text").mapInPandas(scout, ASKED), len(steps) == 1, parts)

    for index in range(1, len(steps)):
        last = index == len(steps) - 1
        extend = _extension(steps[index - 1], steps[index], index == 1, last, parts)
        asked = dealt.groupBy("part").cogroup(repeated.groupBy("part")).applyInPandas(extend, ASKED)
        repeated = _answers(asked, last, parts)

    def cut(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known, rows = _Repeated(answers), []
        for doc_id, text in zip(own["doc_id"], own["text"]):
            words = text.encode("utf-8", "replace").split()
            starts = np.flatnonzero(known.starts(doc_id, word_codes(words), window_words))
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window_words, -1)
            stays = np.cumsum(change[:-1]) == 0
            kept = b" ".join([word for word, stay in zip(words, stays.tolist()) if stay]).decode()
            rows.append((doc_id, len(words), int(len(words) - stays.sum()), kept))
        out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])
        return out.astype({"doc_id": "Int64"})

    return (
        dealt.groupBy("part")
        .cogroup(repeated.groupBy("part"))
        .applyInPandas(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
    )
