"""A quality classifier that learns without labels, from heuristics that vote and often disagree.

Each heuristic labels a text good or bad, or abstains. Expectation maximisation estimates how often
each is right from how they agree over all documents; only the counts of the distinct vote patterns
are needed for that. The posterior of a text's votes then serves as the label from which a linear
scorer over hashed word shapes learns, so that it also judges what no heuristic covers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkpi.llm.repetition import SYMBOLS
from netkpi.llm.tables import add_columns
from netkpi.llm.words import Words, blocks, find_words, mixed, per_row, text_bytes

BAD, GOOD, ABSTAIN = 0, 1, 2
#: How many heuristics vote.
HEURISTICS = 7
#: The largest share of good texts that a heuristic is believed to vote against.
FALSE_ALARMS = 0.002
#: Buckets of the hashed features; the last is the constant.
FEATURES = 1024
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
UPPER = np.isin(np.arange(256), range(65, 91))
STOPS = np.isin(np.arange(256), list(b".?"))
#: What a byte looks like: capitals, small letters and the like, digits; other signs are themselves.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[65:91], SHAPES[97:123], SHAPES[128:], SHAPES[48:58] = 65, 97, 97, 48


def vote(value: np.ndarray, bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(value), ABSTAIN, np.where(bad, BAD, np.where(good, GOOD, ABSTAIN)))


def votes(data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
    """A row of votes for each text, a column for each heuristic; all but the first abstain on texts of under 10 words."""
    n = words.counts.astype(float)
    some = np.where(n >= 10, n, np.nan)
    distinct = np.bincount(np.unique(words.hashes ^ mixed(words.row_of.astype(np.uint64)), return_index=True)[1], minlength=len(words.hashes))
    symbols = per_row(SYMBOLS[data], bounds) / some
    capitals = per_row(UPPER[data], bounds) / np.maximum(per_row(LETTERS[data], bounds), 1) + 0 * some
    shouts = per_row(data == 0x21, bounds) / some
    length = np.diff(bounds) / some
    variety = per_row(distinct, words.rows) / np.sqrt(some)
    stops = per_row(STOPS[data], bounds) / some
    return np.stack(
        [
            vote(n, n < 5, n >= 50),
            vote(symbols, symbols > 0.2, symbols < 0.02),
            vote(capitals, capitals > 0.5, capitals < 0.2),
            vote(shouts, shouts > 0.2, shouts < 0.02),
            vote(length, (length < 3) | (length > 20), (length > 4) & (length < 12)),
            vote(variety, variety < 2, variety > 3),
            vote(stops, stops < 0.005, stops > 0.02),
        ],
        axis=1,
    )


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a text with each vote pattern is good, by expectation maximisation over all texts' votes."""
    cast = patterns != ABSTAIN
    # Bad texts are bad in different ways, so that at first any vote against a text counts more than those for it.
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        prior = np.clip((good * counts).sum() / max(counts.sum(), 1), 0.01, 0.99)
        odds = np.full(len(patterns), np.log(prior / (1 - prior)))
        for k in range(patterns.shape[1]):
            for side in (GOOD, BAD):
                own = patterns[:, k] == side
                # How often the heuristic votes so on good and on bad texts; it is taken to be right more often than not.
                on_good = ((good * counts)[own].sum() + 1) / ((good * counts)[cast[:, k]].sum() + 2)
                on_bad = (((1 - good) * counts)[own].sum() + 1) / (((1 - good) * counts)[cast[:, k]].sum() + 2)
                gain = np.log((min(on_good, FALSE_ALARMS) if side == BAD else on_good) / on_bad)
                odds[own] += max(gain, 0) if side == GOOD else min(gain, 0)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def features(data: np.ndarray, bounds: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and weight of each feature: the shape of each word, and whether the same word stands before it."""
    shapes = find_words(SHAPES[data], bounds).hashes
    again = np.zeros(len(shapes), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    bucket = (mixed(shapes + again) % np.uint64(FEATURES - 1)).astype(np.int64)
    row = words.row_of
    return row, bucket, 1 / np.sqrt(np.maximum(words.counts, 1))[row]


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray

    def score(self, data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
        row, bucket, weight = features(data, bounds, words)
        size = len(bounds) - 1
        total = np.bincount(row, self.weights[bucket] * weight**2, minlength=size) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(inputs: np.ndarray, target: np.ndarray, rounds: int = 200) -> Scorer:
    """Logistic regression on soft labels; a row of inputs has each bucket's share of the text's words, and a one."""
    weights, momentum, squares = (np.zeros(inputs.shape[1], np.float32) for _ in range(3))
    for k in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30))) - target
        slope = inputs.T @ error / max(1, len(inputs)) + 1e-5 * weights
        momentum, squares = 0.9 * momentum + 0.1 * slope, 0.99 * squares + 0.01 * slope**2
        weights = weights - 0.1 * (momentum / (1 - 0.9**k)) / (np.sqrt(squares / (1 - 0.99**k)) + 1e-6)
    return Scorer(weights)


def fit(documents: DataFrame, sample: int = 4000) -> Scorer:
    """Estimate the heuristics' accuracies on all documents, then train the scorer on about `sample` of them, at most twice as many."""

    def describe(texts: pa.Array) -> dict[str, list]:
        data, bounds = text_bytes(texts)
        return {"votes": [bytes(row.astype(np.uint8)) for row in votes(data, bounds, find_words(data, bounds))]}

    texts = documents.select("text")
    # At most 3 to the power of the number of heuristics.
    found = add_columns(texts, "votes binary", describe).groupBy("votes").count().collect()
    patterns = np.array([list(row["votes"]) for row in found], np.int64).reshape(len(found), HEURISTICS)
    counts = np.array([row["count"] for row in found], np.float64)
    label = dict(zip((bytes(row["votes"]) for row in found), estimate(patterns, counts) if len(found) else [], strict=True))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, bounds = text_bytes(block.column("text"))
            words = find_words(data, bounds)
            row, bucket, weight = features(data, bounds, words)
            sums = np.bincount(row * FEATURES + bucket, weight**2, minlength=block.num_rows * FEATURES)
            sums = sums.reshape(-1, FEATURES).astype(np.float32)
            sums[:, -1] = 1
            target = [float(label[bytes(x.astype(np.uint8))]) for x in votes(data, bounds, words)]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in sums], pa.binary()), pa.array(target)], names=["inputs", "target"])

    share = min(1.0, sample / max(1.0, counts.sum()))
    chosen = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * sample)
    rows = chosen.mapInArrow(vectors, "inputs binary, target double").collect()
    inputs = np.frombuffer(b"".join(row["inputs"] for row in rows), np.float32).reshape(len(rows), FEATURES)
    return train(inputs, np.array([row["target"] for row in rows], np.float32))


def quality(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, score (the probability that it is good text) and kept, whether that reaches `threshold`.

    A null text counts as empty; texts without words have only the constant to go by and are not kept.
    """
    scorer = documents.sparkSession.sparkContext.broadcast(fit(documents))

    def judge(texts: pa.Array) -> dict[str, np.ndarray]:
        data, bounds = text_bytes(texts)
        words = find_words(data, bounds)
        score = np.where(words.counts > 0, scorer.value.score(data, bounds, words), 0.0)
        return {"score": score, "kept": score >= threshold}

    return add_columns(documents.select("doc_id", "text"), "score double, kept boolean", judge).drop("text")
