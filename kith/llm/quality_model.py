"""A quality classifier: logistic regression on hashed word n-grams.

The weights are learned online by follow-the-regularised-leader updates (FTRL-proximal), which keep
rare features at zero. A text's score is the logistic function of a sparse dot product: the weights
of its n-grams, each counted by its share of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.columns import append_columns, slices, text_buffers
from kith.llm.words import WORDS_AND_MARKS, find_words, hash_ngrams, hash_words

#: Weights are indexed by this many bits of an n-gram's hash.
HASH_BITS = 18

#: Word n-grams of these lengths are features. Runs of punctuation count as words.
NGRAMS = (1, 2)

#: Stands for any word that equals the word before it, so that repetition is a feature of its own.
REPEATED = np.uint64(1)

#: Labelled texts that training uses at most, chosen by a hash of their id.
TRAINING_TEXTS = 8000
EPOCHS = 2

#: FTRL-proximal: step size, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.001, 0.001

#: Scale of the features: an n-gram that makes up a tenth of a text has the value 1.
SCALE = 10.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight indices of all n-grams of all texts, text by text, and where each text's begin."""
    data, offsets = text_buffers(texts)
    words = find_words(data, offsets, WORDS_AND_MARKS)
    hashes = hash_words(data, words)
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    hashes[np.setdiff1d(again, words.bounds)] = REPEATED
    found = [hash_ngrams(hashes, words.bounds, n, whole=False) for n in NGRAMS]
    counts = sum(np.diff(bounds) for _, bounds in found)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    index = np.empty(bounds[-1], np.int64)
    start = bounds[:-1].copy()
    for windows, own in found:
        size = np.diff(own)
        at = np.arange(len(windows)) + np.repeat(start - own[:-1], size)
        index[at] = (windows >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        start += size
    return index, bounds


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


class Ftrl:
    """Logistic regression under FTRL-proximal updates, one example at a time."""

    def __init__(self, size: int):
        self._z = np.zeros(size)
        self._n = np.zeros(size)
        self._bias = np.zeros(2)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * L1 - z
        return np.where(np.abs(z) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, index: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the weights of one example's features."""
        z, n = self._z[index], self._n[index]
        weights = self._weights(z, n)
        bias = -self._bias[0] / ((BETA + np.sqrt(self._bias[1])) / ALPHA)
        error = _logistic(values @ weights + bias) - label
        gradient = error * values
        grown = n + gradient**2
        self._z[index] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * weights
        self._n[index] = grown
        more = self._bias[1] + error**2
        self._bias += error - (np.sqrt(more) - np.sqrt(self._bias[1])) / ALPHA * bias, error**2

    def weights(self) -> np.ndarray:
        """All weights, the bias last."""
        bias = -self._bias[0] / ((BETA + np.sqrt(self._bias[1])) / ALPHA)
        return np.append(self._weights(self._z, self._n), bias).astype(np.float32)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality"
) -> np.ndarray:
    """Learn from the texts of ``docs`` that ``labels`` marks 1 (good) or 0.

    Training is a single task over at most ``TRAINING_TEXTS`` texts; only the weights come back.
    Rows with a null key, text or label teach nothing, and of rows that share a key only the least
    text does. Without any, all weights are 0.
    """
    marks = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    marks = marks.where("_key is not null and _label in (0, 1)").groupBy("_key").agg(F.max("_label").alias("_label"))
    marks = marks.orderBy(F.xxhash64("_key"), "_key").limit(TRAINING_TEXTS)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    rows = rows.where("_text is not null").join(marks, "_key")
    rows = rows.groupBy("_key", "_label").agg(F.min("_text").alias("_text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for part in slices(batch, "_text"):
                index, bounds = _features(part.column("_text"))
                keys, wanted = part.column("_key").to_pylist(), part.column("_label").to_pylist()
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    own, counts = np.unique(index[a:b], return_counts=True)
                    values = (counts * (SCALE / max(b - a, 1))).astype(np.float32)
                    examples.append((keys[i], wanted[i], own.astype(np.int32), values))
        examples.sort(key=lambda x: (hash_order(x[0]), x[1], len(x[2])))
        model = Ftrl(1 << HASH_BITS)
        for _ in range(EPOCHS):
            for _, wanted_label, own, values in examples:
                model.learn(own, values, wanted_label)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().tobytes()])], names=["weights"])

    learned = rows.repartition(1).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(learned[0].weights, np.float32) if learned else Ftrl(1 << HASH_BITS).weights()


def hash_order(key: object) -> int:
    """A fixed shuffle of the training examples, whatever order they arrive in."""
    return int.from_bytes(hashlib.blake2b(str(key).encode(), digest_size=8).digest(), "big")


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``score double`` (0 to 1, higher: better) and ``predicted int`` for every whole text.

    Null counts as empty; an empty text gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compute(texts: pa.Array) -> list:
        index, bounds = _features(texts)
        sums = np.concatenate([[0.0], np.cumsum(shared.value[index], dtype=np.float64)])
        size = np.maximum(np.diff(bounds), 1)
        score = _logistic((sums[bounds[1:]] - sums[bounds[:-1]]) * SCALE / size + float(shared.value[-1]))
        return [score, (score >= 0.5).astype(np.int32)]

    return append_columns(docs, "score double, predicted int", compute, text, keep)
