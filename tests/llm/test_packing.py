"""Packed sequences: exact round trips, limits, and fill against simpler packings."""

import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from billwise.llm.bpe import SPLIT, Transducer, read_ranks
from billwise.llm.packing import best_fit, cost, pack_documents
from billwise.llm.token_matrix import best_fit_decreasing, token_matrix


def lengths(seed, n, most):
    rnd = random.Random(seed)
    return [min(most, int(rnd.lognormvariate(5, 1.2))) for _ in range(n)]


def slow_best_fit(items, capacity):
    free = []
    for x in sorted(items, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= x]
        i = min(fits, key=lambda i: free[i]) if fits else len(free)
        if i == len(free):
            free.append(capacity)
        free[i] -= x
    return len(free)


@pytest.mark.parametrize("seed", range(5))
def test_segment_tree_gives_best_fit(seed):
    items = lengths(seed, 700, 1000) + [0, 0, 1000, 1000]
    rows = best_fit_decreasing(items, 1000)
    assert sorted(i for r in rows for i in r) == list(range(len(items)))
    assert all(sum(items[i] for i in r) <= 1000 for r in rows)
    assert len(rows) == slow_best_fit(items, 1000)


@pytest.mark.parametrize("seed", range(5))
def test_several_sizes_cost_no_more_than_any_one(seed):
    items, sizes = lengths(seed, 2000, 4096) + [0, 4096], (512, 1024, 2048, 4096)
    rows = best_fit(items, sizes)
    assert sorted(i for _, r in rows for i in r) == list(range(len(items)))
    used = [(size, sum(items[i] for i in r)) for size, r in rows]
    assert all(n <= size and not any(n <= s < size for s in sizes) for size, n in used)
    assert sum(cost(size) for size, _ in used) <= slow_best_fit(items, 4096) * cost(4096)
    assert sum(n for _, n in used) / sum(size for size, _ in used) > 0.9


ROWS = [(1, None), (2, ""), (3, "short é"), (4, "wörter und mehr " * 900), (5, "short é"), (None, "no id"), *((i, "x y " * i) for i in range(6, 90))]


def test_documents_come_back_whole(spark, documents):
    docs = documents(ROWS).withColumns({"size": F.lit("s"), "content": F.lit(1)})
    got = pack_documents(docs, (256, 1024, 4096), block_bytes=3000).collect()
    back = defaultdict(dict)
    for r in got:
        ends = np.cumsum([0, *r.lengths])
        assert r.used == ends[-1] == len(r.content) <= r["size"]
        for i, at, a, b in zip(r.doc_ids, r.starts, ends, ends[1:]):
            back[i][at] = bytes(r.content[a:b])
    assert {i: b"".join(p[k] for k in sorted(p)).decode() for i, p in back.items()} == {i: t or "" for i, t in ROWS}
    assert pack_documents(documents([])).count() == 0


def test_token_rows_come_back_whole(spark, documents, vocabulary):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=Transducer(read_ranks(vocabulary)).rank, special_tokens={})
    back = defaultdict(dict)
    for r in token_matrix(documents(ROWS).withColumn("ids", F.lit(1)), vocabulary, capacity=128, block_tokens=2000).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == len(positions) == 128 and r.ends[0] == 0
        assert not ids[r.ends[-1]:].any()
        for i, at, a, b in zip(r.doc_ids, r.starts, r.ends, r.ends[1:]):
            back[i][at] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in back.items()} == {i: library.encode_ordinary(t or "") for i, t in ROWS}
    assert token_matrix(documents([]), vocabulary).count() == 0
