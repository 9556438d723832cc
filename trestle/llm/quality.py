"""A quality classifier: Naive Bayes features in a linear support vector machine.

Each text is the set of its byte n-grams and of the n-grams of its repeats: where a
word is the same as the one before it. An n-gram counts with the log ratio of
its frequencies in good and bad texts (the Naive Bayes part), and a linear model
with hinge loss is fitted on these features by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.columns import keep_ids, positional, texts

#: n-grams of these lengths, each length hashed into a table of its own.
LENGTHS, TABLE_BITS = (2, 3, 4), 15
#: Repeats are looked at over so many words.
REPEAT_WORDS = 4
FEATURES = (len(LENGTHS) << TABLE_BITS) + (1 << REPEAT_WORDS)
#: Labelled documents that the model is fitted on at most: those of smallest id hash.
MAX_TRAINING = 6000
_BYTES_AT_ONCE = 1 << 20


def ngram_flags(text: str) -> np.ndarray:
    """Which n-grams occur in the whole text, as one flag per feature."""
    flags = np.zeros(FEATURES, bool)
    encoded = text.encode("utf-8", "replace")
    words = encoded.split()
    same = np.fromiter(map(eq, words, words[1:]), np.int64, max(len(words) - 1, 0))
    if len(same) >= REPEAT_WORDS:
        runs = np.lib.stride_tricks.sliding_window_view(same, REPEAT_WORDS)
        flags[FEATURES - (1 << REPEAT_WORDS) + runs @ (1 << np.arange(REPEAT_WORDS))] = True
    data = np.frombuffer(b"\n" + encoded + b"\n", np.uint8)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        part = data[start : start + _BYTES_AT_ONCE + max(LENGTHS) - 1].astype(np.uint32)
        code = part
        for n in range(2, max(LENGTHS) + 1):
            if len(part) < n:
                break
            code = (code[:-1] << np.uint32(8)) | part[n - 1 :]
            if n in LENGTHS:
                place = (code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)
                flags[place + np.uint32(LENGTHS.index(n) << TABLE_BITS)] = True
    return flags


@dataclass
class LinearModel:
    """Weights per feature, and the line that turns margins into log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's share of good to its share of bad documents."""
    counts = np.ones((2, FEATURES))
    for row, is_good in zip(rows, good):
        counts[int(is_good), row] += 1
    shares = counts / np.array([[2.0 + np.sum(~good)], [2.0 + np.sum(good)]])
    return np.log(shares[1] / shares[0])


def hinge_fit(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent.

    Each step changes the multiplier of one document to its best value with the
    others fixed. Rows have length 1. The rarer class costs more, so that both
    weigh the same.
    """
    values = [ratios[row] / max(np.sqrt(np.sum(ratios[row] ** 2)), 1e-12) for row in rows]
    signs = np.where(good, 1.0, -1.0)
    upper = cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    multipliers, weights = np.zeros(len(rows)), np.zeros(FEATURES)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i])
            changed = min(max(multipliers[i] + slack, 0.0), upper[i])
            if changed != multipliers[i]:
                weights[rows[i]] += (changed - multipliers[i]) * signs[i] * values[i]
                multipliers[i] = changed
    return weights


def log_odds_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression of the class on the margin."""
    slope, offset = 1.0, 0.0
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        spread = chance * (1 - chance) + 1e-9
        error = good - chance
        hessian = np.array([[spread @ margins**2 + 1e-2, spread @ margins], [spread @ margins, spread.sum() + 1e-2]])
        step = np.linalg.solve(hessian, [error @ margins - 1e-2 * slope, error.sum() - 1e-2 * offset])
        slope, offset = slope + step[0], offset + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(slope), float(offset)


def fit(rows: list[np.ndarray], good: np.ndarray) -> LinearModel:
    """Fit on the features set in each document and its class.

    The margins that set the line of log odds come from documents that the
    weights used for them were not fitted on. With one class alone, or without
    documents, every score is the share of good documents, a half if there are none.
    """
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        share = min(max(good.mean(), 0.001), 0.999) if len(good) else 0.5
        return LinearModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))

    def trained(chosen: np.ndarray) -> LinearModel:
        part = [rows[i] for i in np.flatnonzero(chosen)]
        ratios = log_count_ratios(part, good[chosen])
        return LinearModel(ratios, hinge_fit(part, good[chosen], ratios), 1.0, 0.0)

    fold = np.arange(len(rows)) % 3
    margins = np.zeros(len(rows))
    for k in range(3):
        model = trained(fold != k)
        for i in np.flatnonzero(fold == k):
            size = np.sqrt(np.sum(model.ratios[rows[i]] ** 2))
            margins[i] = model.weights[rows[i]] @ model.ratios[rows[i]] / max(size, 1e-12)
    model = trained(np.ones(len(rows), bool))
    model.slope, model.offset = log_odds_line(margins, good)
    return model


def _training_rows(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and classes of the labelled documents to learn from."""
    known = labels.where("good IS NOT NULL").groupBy("doc_id").agg(F.max("good").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.flatnonzero(ngram_flags(text)).astype(np.int32).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": found})

    features = keep_ids(texts(docs), chosen).where("doc_id IS NOT NULL").mapInPandas(each, "doc_id bigint, features binary")
    found = features.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(most).collect()
    return [np.frombuffer(row.features, np.int32) for row in found], np.array([row.good for row in found], bool)


def _scorer(model: LinearModel) -> Callable[[pd.Series], np.ndarray]:
    """A function that scores texts."""
    weights, squares = (model.weights * model.ratios).astype(np.float32), (model.ratios**2).astype(np.float32)

    def scores(texts: pd.Series) -> np.ndarray:
        margins = np.zeros(len(texts))
        for i, text in enumerate(texts):
            present = np.flatnonzero(ngram_flags(text))
            size = float(squares[present].sum()) ** 0.5
            margins[i] = weights[present].sum() / size if size else 0.0
        return model.score(margins)

    return scores


def quality_scores(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """How likely each document is a good one, from its text alone.

    ``labels`` has doc_id and good (boolean) for some documents. At most
    ``max_training`` of them are learned from; every text is scored whole. A NULL
    text is scored as an empty one. Without labels all scores are 0.5, and with
    labels of one class alone they are near that class.

    Columns: doc_id, score (0 to 1); one row per row of ``docs``.
    """
    model = fit(*_training_rows(docs, labels, max_training))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _scorer(model)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores(batch["text"])})

    return texts(docs).mapInPandas(each, "doc_id bigint, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5, max_training: int = MAX_TRAINING) -> DataFrame:
    """``docs`` without those that score under ``least``, all columns unchanged.

    Each row is judged by its own text, whether or not its doc_id is missing or
    repeated.
    """
    model = fit(*_training_rows(docs, labels, max_training))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = _scorer(model)
        for batch in batches:
            yield pd.Series(scores(batch))

    plain = positional(docs)
    text = F.coalesce(plain[f"c{docs.columns.index('text')}"], F.lit(""))
    return plain.where(score(text) >= least).toDF(*docs.columns)
