"""Toxicity scores by logistic regression on hashed words, word pairs and skipped pairs.

The weights are learned by FTRL-proximal: every coordinate has its own learning rate, which falls
with the gradients it has seen, and an L1 penalty keeps the weights of all but the telling features
at exactly zero.  What is left is small enough to send to every executor.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.labelled import labelled_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 20
# A-Z in lower case; other ASCII signs part words, bytes of other scripts are kept.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def features(text: bytes) -> np.ndarray:
    """Buckets of the text's words, neighbouring pairs, and pairs with one word between them.

    A word also counts by its first four bytes, as many languages inflect the rest.
    """
    parts = text.translate(_PLAIN).split()
    words = np.array([zlib.crc32(w) for w in parts], np.uint64)
    stems = np.array([zlib.crc32(w[:4], 1) for w in parts], np.uint64)
    mixed = words * _MIX
    pairs = (mixed[:-1] ^ (mixed[:-1] >> np.uint64(31))) + words[1:]
    skips = (mixed[:-2] ^ (mixed[:-2] >> np.uint64(29))) - words[2:]
    return (np.concatenate((words, stems, pairs, skips)) * _MIX >> np.uint64(44)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Sparse weights by bucket, and the weight that every text has."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        dense = np.zeros(BUCKETS)
        dense[self.buckets] = self.weights

        def score(text: bytes) -> float:
            at = features(text)
            at = np.unique(at[dense[at] != 0])
            return float(1 / (1 + np.exp(-np.clip(self.bias + dense[at].sum(), -35, 35))))

        return score


def learn(known: list[np.ndarray], labels: list[int], alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.1,
          passes: int = 6) -> Model:
    """FTRL-proximal over texts, given by their distinct features, in the order given."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    penalty = np.full(BUCKETS + 1, l1)
    penalty[BUCKETS] = 0  # the bias

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for at, label in zip(known, labels):
            at = np.append(at, BUCKETS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient ** 2
    every = weights(np.arange(BUCKETS + 1))
    buckets = np.flatnonzero(every[:-1])
    return Model(buckets, every[buckets], float(every[-1]))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 12_000,
          id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learns from at most ``rows`` labelled documents.

    As each step of FTRL builds on the one before, one task learns from all of them, in the order of a hash
    of the id.  Only the weights that are not zero reach the driver.  Without labelled rows every text
    scores one half.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, labels = [], []
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                known.append(np.unique(features(text)).astype(np.int32))
                labels.append(label)
        model = learn(known, labels)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(model.buckets, BUCKETS)), pa.array(np.append(model.weights, model.bias))], ["bucket", "weight"])

    sample = labelled_texts(docs, labels, label, rows, id_col, text_col)
    in_order = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = (in_order.select(F.col("text").cast("binary"), "label").mapInArrow(fit, "bucket long, weight double")
             .toPandas().sort_values("bucket"))
    if found.empty:  # without labelled rows Spark may start no task
        return learn([], [])
    return Model(found["bucket"].to_numpy()[:-1], found["weight"].to_numpy()[:-1], float(found["weight"].iloc[-1]))


def score(model: Model, text: Column) -> Column:
    """The probability (double) that a text is toxic; a null text counts as empty."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = model.scorer()
        for texts in batches:
            yield pa.array([of(t or b"") for t in texts.to_pylist()], pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(text.cast("binary"))
