"""Toxicity by weak supervision: many weak voters, a label model, a linear classifier.

1. Word stems that labelled documents suggest become the vocabulary. The
   strongest, chosen so that each adds toxic documents the others miss, become
   voters, beside a list of plain insults and two patterns.
2. A generative model explains the votes over all documents: each has a hidden
   class, and a voter that speaks up is right with its own accuracy. Voters that
   agree more often than the classes explain are correlated and count for less.
3. A linear classifier over the whole vocabulary learns the posterior labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.columns import keep_ids, texts
from trestle.sources import new_target, write_new_table

#: Plain insults in English, German, French and Spanish.
INSULTS = (
    "idiot moron stupid dumb loser scum trash worthless pathetic disgusting "
    "dummkopf arschloch abschaum connard salope imbécile estúpido imbécil basura"
).split()
#: Letters of a stem; a whole word ends with a blank.
STEM_LETTERS = range(3, 10)
VOCABULARY, STEM_VOTERS, MAX_TRAINING = 1024, 44, 8000
#: How many times as common as in clean documents a stem must be in toxic ones.
LEAST_LIFT = 6.0
#: Votes that are patterns: a listed insult, shouting, and silence of all the others.
INSULT, SHOUT, SILENCE = STEM_VOTERS, STEM_VOTERS + 1, STEM_VOTERS + 2
VOTERS = STEM_VOTERS + 3
_WORD = re.compile(r"[^\W\d_]+")
_SHOUT = re.compile(r"[^\W\d_a-z]{4,}\s*!")
REMEMBERED_WORDS = 300_000


def stems(word: str) -> list[str]:
    """The beginnings of a lower-case word that can be terms, and the word itself."""
    return [word[:n] for n in STEM_LETTERS if len(word) >= n] + [word + " "]


def terms_in(words: set[str]) -> set[str]:
    """The stems of different words, and marked with a plus those that several words share."""
    counts = Counter(chain.from_iterable(map(stems, words)))
    return counts.keys() | {stem + "+" for stem, n in counts.items() if n > 1}


def words_in(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


class TermFinder(dict):
    """Finds which terms of a vocabulary occur among words.

    As a dictionary it remembers the places of each word's stems, and forgets
    them when there are too many.
    """

    def __init__(self, vocabulary: list[str]):
        super().__init__()
        bare = [term.removesuffix("+") for term in vocabulary]
        self.place = {stem: i for i, stem in enumerate(dict.fromkeys(bare))}
        self.stem_of = np.array([self.place[stem] for stem in bare], np.int64)
        self.least = np.array([2 if term.endswith("+") else 1 for term in vocabulary], np.int64)

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = tuple(self.place[stem] for stem in stems(word) if stem in self.place)
        self[word] = found
        return found

    def flags(self, words: set[str]) -> np.ndarray:
        found = np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int64)
        return np.bincount(found, minlength=len(self.place))[self.stem_of] >= self.least


@dataclass
class LabelModel:
    """Class share, and how often each voter speaks up in toxic and clean documents."""

    share: float
    toxic_rates: np.ndarray
    clean_rates: np.ndarray
    discounts: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance of the toxic class for rows of votes; a silent voter abstains."""
        evidence = self.discounts * np.log(self.toxic_rates / self.clean_rates)
        odds = np.log(self.share / (1 - self.share)) + votes @ evidence
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def start_model(votes: np.ndarray, toxic: np.ndarray) -> LabelModel:
    """A first label model from labelled documents."""
    together = {name: votes[rows].T.astype(float) @ votes[rows] for name, rows in (("toxic", toxic), ("clean", ~toxic))}
    return model_from(float(toxic.sum()), float((~toxic).sum()), together["toxic"], together["clean"])


def model_from(n_toxic: float, n_clean: float, toxic: np.ndarray, clean: np.ndarray) -> LabelModel:
    """The label model that fits counts of votes and of votes given together.

    ``toxic`` and ``clean`` are matrices of how often two voters spoke up in the
    same document of the class. A voter's weight is divided by 1 plus the sum of
    its positive correlations within the classes.
    """
    rates, correlation = [], np.zeros_like(toxic)
    for n, counts in ((n_toxic, toxic), (n_clean, clean)):
        rate = (np.diag(counts) + 0.5) / (n + 1)
        spread = np.sqrt(np.outer(rate * (1 - rate), rate * (1 - rate)))
        excess = (counts / max(n, 1e-9) - np.outer(rate, rate)) / spread
        correlation += np.clip(excess, 0, 1) * n / max(n_toxic + n_clean, 1e-9)
        rates.append(rate)
    np.fill_diagonal(correlation, 0)
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    return LabelModel(share, *rates, 1 / (1 + correlation.sum(1)))


def choose_voters(rows: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Terms that together cover the toxic documents, each several times if possible.

    The next term is the one that speaks up in most toxic documents with few
    voters so far, less those clean documents that it hits.
    """
    need = np.where(toxic, 1.0, -3.0)
    chosen: list[int] = []
    while len(chosen) < min(STEM_VOTERS, rows.shape[1]):
        gain = need @ rows
        gain[chosen] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 0:
            break
        chosen.append(best)
        need[toxic & rows[:, best]] *= 0.4
    return chosen


def logistic_fit(rows: np.ndarray, chance: np.ndarray, penalty: float = 0.005) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on labels that are chances."""
    x = np.hstack([rows.astype(np.float64), np.ones((len(rows), 1))])
    weights, velocity = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    ridge = np.append(np.full(rows.shape[1], penalty), 1e-3)
    # Steps are scaled by a bound on the curvature of each weight.
    scale = 0.25 * (x * x.sum(1, keepdims=True)).sum(0) + ridge
    for _ in range(1500):
        ahead = weights + 0.95 * velocity
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - chance
        new = ahead - (x.T @ error + ridge * ahead) / scale
        velocity, weights = new - weights, new
        if np.abs(velocity).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def _term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents of the sample each stem occurs."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[bool(toxic)].update(terms_in(words_in(text)))
            for toxic, found in counts.items():
                yield pd.DataFrame({"term": list(found), "toxic": toxic, "n": list(found.values())})

    return (
        sample.mapInPandas(each, "term string, toxic boolean, n bigint")
        .groupBy("term")
        .agg(
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
            F.sum(F.when(~F.col("toxic"), F.col("n")).otherwise(0)).alias("clean"),
        )
    )


def _vocabulary(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """The stems that speak most for toxic documents: common there and rare elsewhere."""
    in_toxic, in_clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    lift = F.log(in_toxic / (n_toxic + 1)) - F.log(in_clean / (n_clean + 1))
    telling = (F.col("toxic") >= 2) & (lift >= F.log(F.lit(LEAST_LIFT)))
    best = _term_counts(sample).where(telling).orderBy(F.desc(F.col("toxic") * lift), "term").limit(VOCABULARY)
    return [row.term for row in best.select("term").collect()]


def _features(docs: DataFrame, vocabulary: list[str], carried: str = "") -> DataFrame:
    """Which terms and patterns occur in each whole text, packed into bits.

    ``carried`` declares a further column of ``docs`` to pass through.
    """
    name = carried.split(" ")[0]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, insults = TermFinder(vocabulary), set(INSULTS)
        for batch in batches:
            flags = np.zeros((len(batch), len(vocabulary) + 2), bool)
            for row, text in zip(flags, batch["text"]):
                words = words_in(text)
                row[:-2] = known.flags(words)
                row[-2], row[-1] = not insults.isdisjoint(words), _SHOUT.search(text) is not None
            packed = np.packbits(flags, axis=1)
            out = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": [bits.tobytes() for bits in packed]})
            yield out.assign(**{name: batch[name].to_numpy()}) if carried else out

    return docs.mapInPandas(each, "doc_id bigint, bits binary" + (f", {carried}" if carried else ""))


def _unpacked(bits, terms: int) -> np.ndarray:
    """Flags of the terms, then of the two patterns, one row per document."""
    packed = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1)
    return np.unpackbits(packed, axis=1, count=terms + 2).astype(bool)


def votes_of(flags: np.ndarray, voters: list[int]) -> np.ndarray:
    """Votes of the chosen stems and the patterns; the last voter speaks when no other does."""
    votes = np.zeros((len(flags), VOTERS), bool)
    votes[:, : len(voters)] = flags[:, voters]
    votes[:, INSULT], votes[:, SHOUT] = flags[:, -2], flags[:, -1]
    votes[:, SILENCE] = ~votes[:, :SHOUT].any(axis=1)
    return votes


def _fit_label_model(features: DataFrame, terms: int, voters: list[int], model: LabelModel, rounds: int) -> LabelModel:
    """Refine the label model on the votes of all documents by expectation maximization.

    Documents are counted by their votes once. Each round returns to the driver
    only how often any two voters spoke up together in each class.
    """

    def voted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                packed = np.packbits(votes_of(_unpacked(batch["bits"], terms), voters), axis=1)
                yield pd.DataFrame({"votes": [row.tobytes() for row in packed]})

    spark = features.sparkSession
    patterns = write_new_table(
        features.select("bits").mapInPandas(voted, "votes binary").groupBy("votes").count(), new_target(spark, "votes")
    )
    for _ in range(rounds):

        def expected(batches: Iterator[pd.DataFrame], model: LabelModel = model) -> Iterator[pd.DataFrame]:
            sums = np.zeros((2, VOTERS + 1, VOTERS + 1))
            for batch in batches:
                if len(batch):
                    packed = np.frombuffer(b"".join(batch["votes"]), np.uint8).reshape(len(batch), -1)
                    votes = np.unpackbits(packed, axis=1, count=VOTERS).astype(float)
                    chance, count = model.posterior(votes), batch["count"].to_numpy()
                    # A voter that always speaks makes the sums include the size of each class.
                    votes = np.hstack([votes, np.ones((len(votes), 1))])
                    sums[0] += (votes * (chance * count)[:, None]).T @ votes
                    sums[1] += (votes * ((1 - chance) * count)[:, None]).T @ votes
            place = np.flatnonzero(sums)
            yield pd.DataFrame({"place": place, "total": sums.ravel()[place]})

        totals = patterns.mapInPandas(expected, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total"))
        sums = np.zeros(2 * (VOTERS + 1) ** 2)
        for row in totals.collect():
            sums[row.place] = row.total
        toxic, clean = sums.reshape(2, VOTERS + 1, VOTERS + 1)
        model = model_from(toxic[-1, -1], clean[-1, -1], toxic[:-1, :-1], clean[:-1, :-1])
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING, rounds: int = 4) -> DataFrame:
    """How likely each document is toxic, from its text alone.

    ``labels`` has doc_id and toxic (boolean) for some documents. The vocabulary
    and the linear classifier are fitted on at most ``max_training`` of them, those
    of smallest id hash; the label model uses the votes of all documents; every
    text is scored whole. A NULL text is scored as an empty one. Without toxic
    labels only the listed insults and the patterns vote.

    Columns: doc_id, score (0 to 1); one row per row of ``docs``.
    """
    spark = docs.sparkSession
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = write_new_table(
        known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training), new_target(spark, "toxic-labels")
    )
    sample = write_new_table(
        keep_ids(texts(docs), chosen).join(chosen, "doc_id").select("doc_id", "text", "toxic"),
        new_target(spark, "toxic-sample"),
    )
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    vocabulary = _vocabulary(sample, sizes.get(True, 0), sizes.get(False, 0))
    terms = len(vocabulary)

    seen = _features(sample, vocabulary, "toxic boolean").orderBy("doc_id", "bits").limit(max_training).collect()
    flags = _unpacked([row.bits for row in seen], terms) if seen else np.zeros((0, terms + 2), bool)
    toxic = np.array([row.toxic for row in seen], bool)
    voters = choose_voters(flags[:, :terms], toxic) if terms else []

    features = write_new_table(_features(texts(docs), vocabulary), new_target(spark, "toxic-features"))
    model = _fit_label_model(features, terms, voters, start_model(votes_of(flags, voters), toxic), rounds)
    weights, offset = logistic_fit(flags, model.posterior(votes_of(flags, voters).astype(float)))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                odds = _unpacked(batch["bits"], terms) @ weights + offset
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))})

    return features.mapInPandas(each, "doc_id bigint, score double")
