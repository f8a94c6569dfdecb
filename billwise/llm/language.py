"""The language of a text by error-correcting output codes.

Every language has a codeword of bits.  For each bit a linear classifier over hashed character
n-grams learns to tell the languages that have it set from the others.  A text gets the language
whose codeword is nearest to the predicted bits, where a bit counts by how sure its classifier is and
by how often it was right about that language.  So one bit may be wrong without harm, and a text that
lies between two codewords is recognised as ambiguous.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
INPUTS = 1 << 12
# ASCII letters and bytes of other scripts are kept; other signs part words.
_LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_BLOCK = 1 << 20


def features(text: str) -> np.ndarray:
    """Square roots of the shares of the text's hashed 3- and 4-byte pieces; the vector has length 1."""
    plain = b" %s " % b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())
    counts = np.zeros(INPUTS)
    for start in range(0, max(1, len(plain) - 3), _BLOCK):
        c = np.frombuffer(plain[start:start + _BLOCK + 3], np.uint8).astype(np.uint32)
        three = (c[:-2] << np.uint32(16)) | (c[1:-1] << np.uint32(8)) | c[2:]
        four = (three[:-1] << np.uint32(8)) | c[3:]
        for grams, factor in ((three[:_BLOCK], 2654435761), (four, 2246822519)):
            counts += np.bincount((grams * np.uint32(factor)) >> np.uint32(20), minlength=INPUTS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """A matrix of -1 and 1 with a row for each of ``n`` languages.

    Up to six languages every way to part them gives a bit.  Beyond that the best of some random codes
    is taken: that whose nearest two rows are farthest apart.
    """
    if n <= 6:
        parts = np.arange(1, 1 << max(0, n - 1))
        return np.where(parts[None, :] >> np.arange(n)[:, None] & 1, 1, -1).astype(np.float32)
    rnd, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(n)))
    codes = [rnd.choice(np.array([-1, 1], np.float32), (n, bits)) for _ in range(50)]
    return min(codes, key=lambda c: np.max(c @ c.T - 2 * bits * np.eye(n)) + bits * np.any(np.abs(c.sum(axis=0)) == n))


@dataclass(frozen=True)
class Model:
    """Classifiers (a column for each bit), codewords and how far each bit is trusted for a language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    codes: np.ndarray
    trust: np.ndarray

    def distances(self, inputs: np.ndarray) -> np.ndarray:
        """How far the predicted bits are from the codeword of each language, as a weighted logistic loss."""
        return (self.trust * np.logaddexp(0, -self.codes * (inputs @ self.weights + self.bias))).sum(axis=1)


def learn(inputs: np.ndarray, language: np.ndarray, languages: list[str], steps: int = 300, decay: float = 1e-5) -> Model:
    """Logistic regression for all bits at once; every language counts the same, however many texts it has."""
    codes = codewords(len(languages))
    target, share = codes[language], (1 / np.bincount(language, minlength=len(languages))[language] / len(languages))[:, None].astype(np.float32)
    weights = ahead = np.zeros((inputs.shape[1] + 1, codes.shape[1]), np.float32)
    x = np.hstack([inputs, np.ones((len(inputs), 1), np.float32)])
    for step in range(steps):  # accelerated descent; 2 is the bound for inputs of length 1 and a bias
        pull = target * share / (1 + np.exp(np.clip(target * (x @ ahead), -30, 30)))
        after = ahead + 2 * (x.T @ pull - decay * ahead)
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    right = (x @ weights) * target > 0
    trust = np.array([right[language == k].mean(axis=0) for k in range(len(languages))]).reshape(codes.shape) + 1e-6
    return Model(languages, weights[:-1], weights[-1], codes, trust / trust.mean(axis=1, keepdims=True) if codes.size else trust)


def train(docs: DataFrame, rows: int = 2_000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learns from at most ``rows`` documents whose language is known, the same number of each language.

    They are chosen by a hash of the id.  Each counts twice: as a whole, and by a piece of it, as short
    texts look different.  Only the fixed-size vectors of the chosen texts and the names of the languages
    reach the driver.  Without a known language there is nothing to predict, and every text is ``und``.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return Model([], np.zeros((INPUTS, 0)), np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(1, rows // len(languages)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                start = len(text) // 3
                vectors = [features(t).astype(np.float16).tobytes() for t in (text, text[start:start + 100])]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * 2), pa.array(vectors, pa.binary())], ["lang", "vector"])

    found = known.join(F.broadcast(chosen.select("doc_id")), "doc_id").select("lang", "text").mapInArrow(describe, "lang string, vector binary").collect()
    found.sort(key=lambda r: (r.lang, bytes(r.vector)))
    inputs = np.frombuffer(b"".join(r.vector for r in found), np.float16).reshape(-1, INPUTS).astype(np.float32)
    return learn(inputs, np.array([languages.index(r.lang) for r in found]), languages)


def predict(model: Model, text: Column, unclear: float = 4.0) -> Column:
    """``lang, score, ambiguous`` of a text.

    ``score`` is the likelihood of the nearest codeword as a share of that of all.  A text is ambiguous if
    the second codeword is less than ``unclear`` times as far as the nearest.  A null text or one without letters is ``und``,
    with score 0, and not ambiguous.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    def judge(text: str | None) -> dict:
        if not model.languages or not any(map(str.isalpha, text or "")):
            return {"lang": UNKNOWN, "score": 0.0, "ambiguous": False}
        far = model.distances(features(text))
        best = int(np.argmin(far))
        return {"lang": model.languages[best], "score": float(1 / np.exp(far[best] - far).sum()),
                "ambiguous": bool(np.delete(far, best).min(initial=np.inf) < unclear * far[best])}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([judge(t) for t in texts.to_pylist()], kind)

    return F.arrow_udf(run, "struct<lang:string,score:double,ambiguous:boolean>").asNondeterministic()(text)
