"""Document quality by attention over passages.

Labels exist for whole documents, but junk may fill only part of one.  Every passage is encoded,
gated attention decides how much each one counts, and the weighted mean of the encodings is scored.
Encoder, attention and score are learned together from the documents' labels.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.labelled import labelled_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSAGE_WORDS = 100
#: The share of each ASCII sign, the share of other bytes, word length, distinct words, and passage length.
INPUTS = 132


def passages(text: bytes) -> np.ndarray:
    """A row of inputs for each 100 words; a text without words has one row of zeros."""
    words = text.split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), INPUTS), np.float32)
    for row, at in zip(out, range(0, len(words), PASSAGE_WORDS)):
        part = words[at:at + PASSAGE_WORDS]
        joined = b" ".join(part)
        seen = np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
        row[:128] = np.sqrt(seen[:128] / len(joined))
        row[128:] = (seen[128:].sum() / len(joined), min(len(joined) / len(part), 20) / 10, len(set(part)) / len(part), len(part) / PASSAGE_WORDS)
    return out


def _forward(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> tuple:
    """Scores of documents whose passages are the rows of x from ``first`` on, and what led there."""
    size = np.diff(np.append(first, len(x)))
    code = np.tanh(x @ p["encode"] + p["encode0"])
    signal, gate = np.tanh(code @ p["signal"]), 1 / (1 + np.exp(-(code @ p["gate"])))
    raw = (signal * gate) @ p["attend"]
    weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), size))
    weight /= np.repeat(np.add.reduceat(weight, first), size)
    whole = np.add.reduceat(weight[:, None] * code, first)
    score = 1 / (1 + np.exp(-np.clip(whole @ p["score"] + p["score0"], -35, 35)))
    return score, size, code, signal, gate, weight, whole


def _gradients(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy."""
    score, size, code, signal, gate, weight, whole = _forward(p, x, first)
    error = (score - label) / len(label)
    by_code = np.repeat(error, size)[:, None] * p["score"]
    by_weight = (by_code * code).sum(1)
    by_raw = weight * (by_weight - np.repeat(np.add.reduceat(weight * by_weight, first), size))
    by_signal = by_raw[:, None] * p["attend"] * gate * (1 - signal ** 2)
    by_gate = by_raw[:, None] * p["attend"] * signal * gate * (1 - gate)
    by_code = (weight[:, None] * by_code + by_signal @ p["signal"].T + by_gate @ p["gate"].T) * (1 - code ** 2)
    return {"encode": x.T @ by_code, "encode0": by_code.sum(0), "signal": code.T @ by_signal, "gate": code.T @ by_gate,
            "attend": (signal * gate).T @ by_raw, "score": whole.T @ error, "score0": error.sum()}


def learn(docs: list[np.ndarray], label: np.ndarray, width: int = 24, attention: int = 12, passes: int = 30,
          batch: int = 128, rate: float = 0.005, decay: float = 1e-4) -> dict[str, np.ndarray]:
    """Adam over the passages of labelled documents, in a fixed random order."""
    rnd = np.random.default_rng(0)
    shapes = {"encode": (INPUTS, width), "encode0": (width,), "signal": (width, attention), "gate": (width, attention),
              "attend": (attention,), "score": (width,), "score0": ()}
    p = {k: rnd.normal(0, s[0] ** -0.5, s) if len(s) and k != "encode0" else np.zeros(s) for k, s in shapes.items()}
    mean, spread = {k: np.zeros(s) for k, s in shapes.items()}, {k: np.zeros(s) for k, s in shapes.items()}
    step = 0
    for _ in range(passes if len(docs) else 0):
        order = rnd.permutation(len(docs))
        for at in range(0, len(order), batch):
            part, step = order[at:at + batch], step + 1
            first = np.cumsum([0] + [len(docs[i]) for i in part[:-1]])
            for k, g in _gradients(p, np.concatenate([docs[i] for i in part]).astype(np.float32), first, label[part]).items():
                g = g + decay * p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.999 * spread[k] + 0.001 * g * g
                p[k] = p[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
    return p


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 6_000,
          id_col: str = "doc_id", text_col: str = "text") -> dict[str, np.ndarray]:
    """Learns from all passages of at most ``rows`` labelled documents.

    Their inputs (not texts) come to the driver, 264 bytes for each 100 words.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [passages(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.astype(np.float16).tobytes() for x in rows], pa.binary()), batch.column(2)],
                                             ["doc_id", "inputs", "label"])

    sample = labelled_texts(docs, labels, label, rows, id_col, text_col)
    found = (sample.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "label")
             .mapInArrow(encode, "doc_id long, inputs binary, label int").toPandas().sort_values("doc_id"))
    inputs = [np.frombuffer(x, np.float16).reshape(-1, INPUTS) for x in found["inputs"]]
    return learn(inputs, found["label"].to_numpy(float))


def score(model: dict[str, np.ndarray], text: Column) -> Column:
    """The probability (double) that a text is of good quality, from all its passages.

    A null text counts as empty.
    """
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 256):
            rows = [passages(t or b"") for t in texts[at:at + 256].to_pylist()]
            out.append(_forward(model, np.concatenate(rows), np.cumsum([0] + [len(x) for x in rows[:-1]]))[0])
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(text.cast("binary"))
