"""Removal of long passages that an earlier document already has.

A window is a fixed number of consecutive words.  Every window has a minimiser: the smallest hash of
the short word groups in it.  Equal windows have equal minimisers, and neighbouring windows mostly
share theirs, so a document is cut into runs of windows with one minimiser.  Only runs that could
hold a repeated window move, each as one packed string, to the bucket of its minimiser; there the
windows are sorted, and equal ones end up side by side.

What moves is kept small in three steps: hashes of runs show which minimisers occur in several
documents; a run that another document has as a whole is settled by its hash; only different runs
of one minimiser need their words compared.  A minimiser whose different runs have very many windows would
fill a task, so the windows of those runs travel one by one as digests, which Spark aggregates and joins.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.columns import unused
from billwise.llm.stored import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 50
GROUP = 8
_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in words]), np.uint64)


def runs(hashes: np.ndarray, window: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, end and minimiser of each run of windows that share a minimiser."""
    group = min(group, window)
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = np.zeros(len(hashes) - group + 1, np.uint64)
    for i in range(group):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    width, low = 1, mixed
    while 2 * width <= window - group + 1:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = window - group + 1 - width
    low = np.minimum(low[:len(low) - rest], low[rest:])
    first = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1))
    return first, np.append(first[1:], n), low[first].view(np.int64)


def _run_table(docs: DataFrame, window: int, group: int) -> DataFrame:
    """``doc_id, key, run, first, until``: each run's minimiser, the hash of its words, its windows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, prints = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes = word_hashes((text or b"").split())
                first, until, keys = runs(hashes, window, group)
                raw = hashes.tobytes()
                ids.append(np.full(len(keys), doc_id, np.int64))
                parts.append(np.stack((keys, first, until)))
                prints += [xxhash.xxh64_digest(raw[8 * a:8 * (b + window - 1)]) for a, b in zip(first.tolist(), until.tolist())]
            if ids:
                keys, first, until = np.concatenate(parts, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    np.concatenate(ids), keys, np.frombuffer(b"".join(prints), np.int64), first.astype(np.int32), until.astype(np.int32))],
                    ["doc_id", "key", "run", "first", "until"])

    return docs.mapInArrow(cut, "doc_id long, key long, run long, first int, until int")


def _pack(texts: DataFrame, window: int, group: int) -> DataFrame:
    """The runs of each document whose minimiser is in its ``keys``, packed as strings."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words, wanted = text.split(), set(wanted)
                for a, b, key in zip(*(x.tolist() for x in runs(word_hashes(words), window, group))):
                    if key in wanted:
                        out.append((key, doc_id, a, b" ".join(words[a:b + window - 1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["key", "doc_id", "first", "words"])

    return texts.mapInArrow(pack, "key long, doc_id long, first int, words binary")


def repeated_windows(rows: list[tuple[int, int, bytes]], window: int) -> Iterator[tuple[int, int]]:
    """Document and position of each window in a bucket that a smaller document also has."""
    windows = []
    for doc_id, first, packed in rows:
        words = packed.split(b" ")
        windows += [(b" ".join(words[i:i + window]), doc_id, first + i) for i in range(len(words) - window + 1)]
    windows.sort()
    owner, last = None, None
    for content, doc_id, at in windows:
        if content != last:
            owner, last = doc_id, content
        elif doc_id != owner:
            yield doc_id, at


def _compare(packed: DataFrame, window: int) -> DataFrame:
    """Sorts the windows of each bucket; ``doc_id, first, until`` of those a smaller document has."""
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list) -> pa.RecordBatch:
            at = np.array([x for group in rows for x in repeated_windows(group, window)], np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays(
                [pa.array(at[:, 0]), pa.array(at[:, 1].astype(np.int32)), pa.array(at[:, 1].astype(np.int32) + 1)],
                ["doc_id", "first", "until"])

        key, group = None, []
        for batch in batches:
            done = []
            for k, *row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if k != key:
                    done.append(group)
                    key, group = k, []
                group.append(tuple(row))
            yield found(done)
        yield found([group])

    return (packed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(sift, "doc_id long, first int, until int"))


def _digests(texts: DataFrame, window: int, group: int) -> DataFrame:
    """``doc_id, first, high, low``: a 128-bit digest of every window under the wanted minimisers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words, wanted = text.split(), set(wanted)
                at = [i for a, b, key in zip(*(x.tolist() for x in runs(word_hashes(words), window, group))) if key in wanted for i in range(a, b)]
                both = np.frombuffer(b"".join([xxhash.xxh3_128_digest(b" ".join(words[i:i + window])) for i in at]), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc_id, np.int64)), pa.array(at, pa.int32()), pa.array(both[:, 0]), pa.array(both[:, 1])],
                    ["doc_id", "first", "high", "low"])

    return texts.mapInArrow(digest, "doc_id long, first int, high long, low long")


def _repeats(texts: DataFrame, window: int, group: int, crowd: int) -> DataFrame:
    """``doc_id, first, until``: windows, as ranges, that also start in a smaller document."""
    pieces = stored(_run_table(texts, window, group), "runs")
    owners = stored(pieces.groupBy("key", "run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"),
                                                      F.max(F.col("until") - F.col("first")).alias("windows")), "owners")
    whole = (pieces.join(owners.where("owner < last").select("key", "run", "owner"), ["key", "run"]).where("owner < doc_id")
             .select("doc_id", "first", "until"))

    mixed = (owners.groupBy("key").agg(F.sum("windows").alias("windows"), F.min("owner").alias("low"), F.max("owner").alias("high"))
             .where("low < high").select("key", (F.col("windows") > crowd).alias("crowded")))
    asked = (owners.join(mixed, "key").groupBy(F.col("owner").alias("doc_id"), "crowded")
             .agg(F.collect_set("key").alias("keys")))
    asked = stored(asked, "asked")

    def with_words(crowded: bool) -> DataFrame:
        return texts.join(asked.where(F.col("crowded") == crowded).select("doc_id", "keys"), "doc_id").select("doc_id", "text", "keys")

    found = whole.unionByName(_compare(_pack(with_words(False), window, group), window))
    if not asked.where("crowded").isEmpty():
        single = _digests(with_words(True), window, group)
        lowest = single.groupBy("high", "low").agg(F.min("doc_id").alias("owner"))
        found = found.unionByName(single.join(lowest, ["high", "low"]).where("owner < doc_id")
                                  .select("doc_id", "first", (F.col("first") + 1).alias("until")))
    return found


def cut_words(text: bytes, first: list[int], until: list[int], window: int) -> tuple[int, bytes]:
    """Removes the words of all windows in the ranges, each with the white space after it."""
    spans = [m.span() for m in _WORD.finditer(text)]
    drop = np.zeros(len(spans) + 1, np.int64)
    np.add.at(drop, first, 1)
    np.add.at(drop, np.asarray(until) + window - 1, -1)
    gone = np.cumsum(drop)[:-1] > 0
    kept = [text[:spans[0][0]]] + [text[a:b] for (a, b), out in zip(spans, gone.tolist()) if not out]
    return int(gone.sum()), b"".join(kept)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   group: int = GROUP, crowd: int = 100_000) -> DataFrame:
    """``docs`` with every word removed from the text that lies in a window of ``window`` words which
    also starts in a document with a smaller id.

    Words are runs of anything but ASCII white space and are compared unchanged; windows are judged
    on the input.  White space before the first word and after kept words stays.  All columns are
    kept, and ``n_removed`` (long) is added, in place of any column of that name.  Texts that lose
    nothing, null texts and documents without an id come back unchanged.  Ids must be
    unique: rows that share one also share their cuts.  ``crowd`` is the number of windows in the
    different runs of one minimiser beyond which they are compared by digests.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    ranges = (_repeats(texts, window, group, crowd).groupBy("doc_id")
              .agg(F.collect_list("first").alias("first"), F.collect_list("until").alias("until")))

    def cut(text: pa.Array, first: pa.Array, until: pa.Array) -> pa.Array:
        out = [(0, None) if a is None else cut_words(t, a, b, window)
               for t, a, b in zip(text.to_pylist(), first.to_pylist(), until.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in out], pa.int64()), pa.array([t for _, t in out], pa.binary())], ["n", "text"])

    cut_udf = F.arrow_udf(cut, "n long, text binary")
    docs = docs.drop("n_removed")
    key, change = unused(docs, "_id"), unused(docs, "_cut")
    marked = docs.join(ranges.select(F.col("doc_id").alias(key), F.struct("first", "until").alias(change)),
                       F.col(id_col) == F.col(key), "left")
    result = marked.withColumn(change, cut_udf(F.col(text_col).cast("binary"), f"{change}.first", f"{change}.until"))
    return result.select(*(F.coalesce(F.col(f"{change}.text").cast("string"), F.col(c)).alias(c) if c == text_col else F.col(c)
                           for c in docs.columns), F.col(f"{change}.n").alias("n_removed"))
