"""Training sequences of several permitted lengths, filled with whole documents where possible.

Longest first, a document goes to the open sequence that it leaves least room in.  If none has room,
a new one is opened, of the size that costs least for each byte it can be expected to hold: what the
longest documents still waiting would fill is looked up for each size.  At the end every sequence is
cut down to the smallest permitted length that holds its content.

A task packs the documents of its own input, a bounded block at a time, so no text is shuffled.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZES = (2048, 4096, 8192, 16384, 32768)


def cost(size: int, balance: int = 24_576) -> float:
    """The work of a training step on a sequence: one part grows with its length, attention with the
    square; they are equal at ``balance``."""
    return size * (1 + size / balance)


def _fill(room: int, waiting: np.ndarray, steps: int = 12) -> int:
    """How much of the room the waiting lengths (longest first) would fill greedily."""
    at, left = 0, room
    for _ in range(steps):
        at += int(np.searchsorted(-waiting[at:], -left))
        if at >= len(waiting) or not waiting[at]:
            break
        left -= int(waiting[at])
        at += 1
    return room - left


def best_fit(lengths: Sequence[int], sizes: Sequence[int] = SIZES) -> list[tuple[int, list[int]]]:
    """Size and items of each sequence; no length may exceed the largest size."""
    sizes = sorted(sizes)
    order = np.argsort(-np.asarray(lengths, np.int64), kind="stable")
    waiting = np.asarray(lengths, np.int64)[order]
    room: list[tuple[int, int]] = []  # of each open sequence, in order
    size_of, items = [], []
    for at, item in enumerate(order.tolist()):
        length = int(waiting[at])
        fit = bisect_left(room, (length, -1))
        if fit < len(room):
            left, chosen = room.pop(fit)
        else:
            left = min((s for s in sizes if s >= length),
                       key=lambda s: (cost(s) / max(1, length + _fill(s - length, waiting[at + 1:])), s))
            chosen = len(items)
            size_of.append(left)
            items.append([])
        items[chosen].append(item)
        insort(room, (left - length, chosen))
    used = [sum(lengths[i] for i in x) for x in items]
    return [(sizes[bisect_left(sizes, n)], x) for n, x in zip(used, items)]


def pack_documents(docs: DataFrame, sizes: Sequence[int] = SIZES, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = 32 << 20) -> DataFrame:
    """One row per sequence: ``size, used, doc_ids, starts, lengths, content``.

    Lengths are in UTF-8 bytes, the tokens of a byte-level model.  ``content`` holds the pieces one
    after the other; piece i is ``lengths[i]`` bytes of document ``doc_ids[i]`` from ``starts[i]`` on.
    A text longer than the largest size fills whole sequences, and only its rest is packed with
    others.  Every document is in the result: a null or empty text has one piece of no bytes.
    """
    largest = max(sizes)

    def pack(block: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        pieces = [(i, at, text[at:at + largest]) for i, text in block for at in range(0, max(1, len(text)), largest)]
        rows = [(size, [pieces[i] for i in items]) for size, items in best_fit([len(p[2]) for p in pieces], sizes)]
        columns = [([size for size, _ in rows], pa.int32()), ([sum(len(p[2]) for p in x) for _, x in rows], pa.int32()),
                   ([[p[0] for p in x] for _, x in rows], pa.list_(pa.int64())), ([[p[1] for p in x] for _, x in rows], pa.list_(pa.int64())),
                   ([[len(p[2]) for p in x] for _, x in rows], pa.list_(pa.int32())), ([b"".join(p[2] for p in x) for _, x in rows], pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(*c) for c in columns], ["size", "used", "doc_ids", "starts", "lengths", "content"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                block.append((doc_id, text or b""))
                held += len(block[-1][1])
                if held >= block_bytes:
                    yield pack(block)
                    block, held = [], 0
        if block:
            yield pack(block)

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
            .mapInArrow(run, "size int, used int, doc_ids array<long>, starts array<long>, lengths array<int>, content binary"))
