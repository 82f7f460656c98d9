"""Toxicity by multiple-instance learning: documents carry the labels, sentences carry the toxicity.

Each sentence gets a logistic score from its words; a document is toxic if any of its sentences is,
so its score is their noisy-or, 1 - product(1 - p). The weights are trained through that product
from document labels alone, and then tell which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkpi.llm.tables import add_columns
from netkpi.llm.words import ALPHANUMERIC, Words, blocks, find_words, mixed, text_bytes

#: Bytes that end a sentence: . ! ? and the line feed.
STOPS = np.isin(np.arange(256), list(b".!?\n"))
#: Lengths in bytes of the word beginnings that count as features besides the words.
STEMS = (4, 6)
#: A sentence scored at least this much is reported as offending.
OFFENDING = 0.5


@dataclass(frozen=True)
class Model:
    """Hashes of telling features in order, their weights, and the score of a sentence without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def sentences(data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
    """The number of each word's sentence; sentences are numbered through all texts, and none spans two."""
    stops = np.concatenate([[0], np.cumsum(STOPS[data])])[words.starts]
    new = np.ones(len(stops), bool)
    new[1:] = stops[1:] != stops[:-1]
    new[words.rows[:-1][words.counts > 0]] = True
    return np.cumsum(new) - 1


def noisy_or(scores: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """One minus the product of (1 - sigmoid(score)) over the sentences of each owner; 0 without sentences."""
    return -np.expm1(-np.bincount(owner, np.logaddexp(0, scores), minlength=size))


def features(data: np.ndarray, words: Words) -> np.ndarray:
    """A row for each word: its hash, then hashes of its first 4 and 6 bytes, which inflected forms share."""
    out = [words.hashes]
    for size in STEMS:
        stem = np.full(len(words.hashes), size, np.uint64)
        for k in range(size):
            at = words.starts + k
            value = np.where(at < words.ends, ALPHANUMERIC[data[np.minimum(at, len(data) - 1)]], 0) if len(data) else 0
            stem = stem * np.uint64(257) + value.astype(np.uint64)
        out.append(mixed(stem))
    return np.stack(out, axis=1)


def train(documents: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, rounds: int = 1000) -> Model:
    """Fit weights from documents, each given as feature hashes and the sentence numbers of these features.

    Only features of at least 3 toxic documents and one in 200, and of a far larger share of them than of the
    others, get a weight; weights don't fall below zero, as a harmless sentence can't make up for an offending one.
    """
    sizes = np.array([len(hashes) for hashes, _ in documents], np.int64)
    hashes = np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in documents)])
    inner = np.concatenate([np.zeros(0, np.int64), *(numbers for _, numbers in documents)])
    doc = np.repeat(np.arange(len(documents)), sizes)
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    vocabulary, word = np.unique(hashes, return_inverse=True)
    of_word, of_doc = np.divmod(np.unique(word * max(1, len(documents)) + doc), max(1, len(documents)))
    in_toxic = np.bincount(of_word, toxic[of_doc], minlength=len(vocabulary))
    in_clean = np.bincount(of_word, minlength=len(vocabulary)) - in_toxic
    telling = (in_toxic >= max(3, n_toxic / 200)) & (in_toxic / n_toxic > 5 * (in_clean + 1) / n_clean)
    number = np.cumsum(telling) - 1

    # Sentences without a telling feature all have the same score; each document needs only their number.
    _, sentence = np.unique(doc * (1 + inner.max(initial=0)) + inner, return_inverse=True)
    n_sentences = np.bincount(doc[np.unique(sentence, return_index=True)[1]], minlength=len(documents))
    kept = np.flatnonzero(telling[word])
    feature = number[word[kept]]
    _, first, sentence = np.unique(sentence[kept], return_index=True, return_inverse=True)
    owner = doc[kept][first]
    plain = n_sentences - np.bincount(owner, minlength=len(documents))

    values = np.append(np.ones(int(telling.sum())), -7.0)
    momentum, squares = np.zeros(len(values)), np.zeros(len(values))
    for k in range(1, rounds + 1):
        bias = values[-1]
        scores = bias + np.bincount(sentence, values[feature], minlength=len(owner))
        harmless = np.bincount(owner, np.logaddexp(0, scores), minlength=len(documents)) + plain * np.logaddexp(0, bias)
        score = np.clip(-np.expm1(-harmless), 1e-9, 1)
        pull = np.where(toxic == 1, -(1 - score) / score, 1.0)
        of_sentence = pull[owner] / (1 + np.exp(-scores))
        slope = np.append(
            np.bincount(feature, of_sentence[sentence], minlength=len(values) - 1) + 0.02,
            of_sentence.sum() + (pull * plain).sum() / (1 + np.exp(-bias)),
        )
        momentum = 0.9 * momentum + 0.1 * slope
        squares = 0.99 * squares + 0.01 * slope**2
        values = values - 0.1 * (momentum / (1 - 0.9**k)) / (np.sqrt(squares / (1 - 0.99**k)) + 1e-3)
        values = np.append(np.maximum(values[:-1], 0), min(values[-1], -5.0))
    used = values[:-1] > 0
    return Model(vocabulary[telling][used], values[:-1][used], float(values[-1]))


def score(texts: pa.Array, model: Model) -> dict[str, np.ndarray | list]:
    """The score of each text, and its offending sentences: start and length in characters, and score."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds, ALPHANUMERIC)
    number = sentences(data, bounds, words)
    size = int(number[-1]) + 1 if len(number) else 0
    scores = np.full(size, model.bias)
    if len(model.words) and size:
        for hashes in features(data, words).T:
            at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
            known = np.flatnonzero(model.words[at] == hashes)
            _, once = np.unique(np.stack([number[known], at[known]]), axis=1, return_index=True)
            scores += np.bincount(number[known[once]], model.weights[at[known[once]]], minlength=size)
    first = np.flatnonzero(np.diff(number, prepend=-1))
    owner = words.row_of[first]
    share = 1 / (1 + np.exp(-scores))
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for k in np.flatnonzero(share >= OFFENDING):
        start, end = words.starts[first[k]], words.ends[first[k + 1] - 1 if k + 1 < size else -1]
        before = data[bounds[owner[k]] : start]
        spans[owner[k]].append(
            {
                "start": int(((before & 0xC0) != 0x80).sum()),
                "length": int(((data[start:end] & 0xC0) != 0x80).sum()),
                "score": float(share[k]),
            }
        )
    return {"score": noisy_or(scores, owner, len(texts)), "sentences": spans}


def training_rows(documents: DataFrame, labels: DataFrame, held_out: Column, sample: int) -> DataFrame:
    """At most `sample` toxic and `sample` other labelled documents, chosen by a hash of their ids: doc_id, toxic, text.

    An id with several labels counts as toxic if any of them says so; rows without id or label are left out.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    # At most 2 * sample pairs of numbers.
    return documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")


def fit(documents: DataFrame, labels: DataFrame, held_out: Column, sample: int = 4000) -> Model:
    """Train on a bounded sample of the labelled documents that `held_out`, a condition on doc_id, leaves for training."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Each block with its features' rows, sentences and hashes, ordered, each feature once a sentence."""
        for block in blocks(batches, "text"):
            data, bounds = text_bytes(block.column("text"))
            words = find_words(data, bounds, ALPHANUMERIC)
            hashes = features(data, words)
            width = hashes.shape[1]
            yield block, np.repeat(words.row_of, width), np.repeat(sentences(data, bounds, words), width), hashes.ravel()

    def present(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row, _, hashes in each(batches):
            pairs = np.unique(np.stack([row.astype(np.uint64), hashes]), axis=1)
            toxic = block.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)[pairs[0].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1].view(np.int64)), pa.array(toxic)], names=["feature", "toxic"])

    chosen = training_rows(documents, labels, held_out, sample)
    sizes = {int(row["toxic"]): row["count"] for row in chosen.groupBy("toxic").count().collect()}
    n_clean, n_toxic = max(1, sizes.get(0, 0)), max(1, sizes.get(1, 0))
    counts = chosen.mapInArrow(present, "feature long, toxic long").groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    # The same test as in `train`, made where the words are, so that only telling features reach it.
    telling = counts.filter((F.col("bad") >= max(3, n_toxic / 200)) & (F.col("bad") / n_toxic > 5 * (F.col("n") - F.col("bad") + 1) / n_clean))
    known = np.array([row["feature"] for row in telling.select("feature").collect()], np.int64).view(np.uint64)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row, number, hashes in each(batches):
            # Every sentence counts, so that each keeps one feature: 0, which all texts have.
            hashes = np.where(np.isin(hashes, known), hashes, np.uint64(0))
            pairs = np.unique(np.stack([number.astype(np.uint64), hashes]), axis=1)
            rows = np.zeros(int(number[-1]) + 1 if len(number) else 0, np.int64)
            rows[number] = row
            ends = np.searchsorted(rows[pairs[0].astype(np.int64)], np.arange(1, block.num_rows))
            found = [np.split(part, ends) for part in (pairs[1], pairs[0].astype(np.int32))]
            blobs = [pa.array([x.tobytes() for x in part], pa.binary()) for part in found]
            yield pa.RecordBatch.from_arrays([block.column("toxic").cast(pa.int32()), *blobs], names=["toxic", "hashes", "numbers"])

    rows = chosen.mapInArrow(described, "toxic int, hashes binary, numbers binary").collect()
    found = [(np.frombuffer(r.hashes, np.uint64), np.frombuffer(r.numbers, np.int32).astype(np.int64)) for r in rows]
    return train(found, np.array([r.toxic for r in rows], np.int64))


def toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and its offending sentences. Null and empty texts score 0."""
    fields = "score double, sentences array<struct<start: long, length: long, score: double>>"
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents.select("doc_id", "text"), fields, lambda texts: score(texts, shared.value)).drop("text")


def held_out_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score all documents by a model that learns from two thirds of the ids only.

    Returns doc_id, held_out (whether the id was kept from training), score, predicted (1 from `threshold` on) and
    the offending sentences.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = toxicity(documents, fit(documents, labels, held_out))
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "sentences")
