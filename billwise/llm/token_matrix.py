"""Token ids of documents, packed into rows of one length for training.

Best fit decreasing: the longest piece first, each into the row that it leaves least room in.  The
row is found in a segment tree over the amounts of free room, in as many steps as the tree is high.
A task packs the documents of its own input, a bounded block at a time, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.bpe import SPLIT, read_ranks

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Rooms:
    """Rows by their free room; a node of the tree knows how many rows are below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.below[node] += change
            node >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Room and number of the tightest row with room for the length, which leaves the tree."""
        node = self.leaves + length
        while not self.below[node]:
            while node & 1:  # nothing with more room under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.below[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """The items of each row; no length may exceed the capacity."""
    rooms, rows = Rooms(capacity), []
    for item in np.argsort(-np.asarray(lengths, np.int64), kind="stable").tolist():
        room, row = rooms.take(lengths[item]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        rooms.add(room - lengths[item], row)
    return rows


def token_matrix(docs: DataFrame, ranks_path: str, capacity: int = 2048, pad: int = 0, split: str = SPLIT,
                 id_col: str = "doc_id", text_col: str = "text", block_tokens: int = 8 << 20) -> DataFrame:
    """One row of the id matrix per row: ``ids, positions, ends, doc_ids, starts``.

    ``ids`` has ``capacity`` token ids and ``positions`` their places in their segments, which begin
    at 0 again with each segment, both as little-endian numbers of 2 bytes (4 if the vocabulary or
    the capacity needs them).  ``ends`` are the cumulative segment lengths, from 0 on; what follows
    the last is ``pad``.  Segment i continues document ``doc_ids[i]`` from its token ``starts[i]`` on,
    so longer documents are split without loss.  Every document is in the result: one without tokens
    has a segment of length 0.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=known, special_tokens={})
        kind = "<u2" if max(max(known.values()), capacity, pad) < 1 << 16 else "<u4"
        count = np.arange(capacity)

        def pack(block: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
            pieces = [(i, at, ids[at:at + capacity]) for i, ids in block for at in range(0, max(1, len(ids)), capacity)]
            out = []
            for row in best_fit_decreasing([len(p[2]) for p in pieces], capacity):
                parts = [pieces[i] for i in row]
                ends = np.cumsum([0] + [len(p[2]) for p in parts])
                ids, positions = np.full(capacity, pad, kind), np.zeros(capacity, kind)
                ids[:ends[-1]] = np.concatenate([p[2] for p in parts])
                positions[:ends[-1]] = count[:ends[-1]] - np.repeat(ends[:-1], np.diff(ends))
                out.append((ids.tobytes(), positions.tobytes(), ends, [p[0] for p in parts], [p[1] for p in parts]))
            kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], ["ids", "positions", "ends", "doc_ids", "starts"])

        block, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                block.append((doc_id, coder.encode_to_numpy(text or "", disallowed_special=()).astype(kind)))
                held += len(block[-1][1])
                if held >= block_tokens:
                    yield pack(block)
                    block, held = [], 0
        if block:
            yield pack(block)

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col))
            .mapInArrow(run, "ids binary, positions binary, ends array<int>, doc_ids array<long>, starts array<long>"))
