"""Nearest neighbours by inner product, from one navigable graph per shard.

Vectors are dealt over shards by a hash of their id.  A shard's index is a hierarchical navigable
small-world graph in flat arrays: for each level the rows on it, and a matrix with their neighbours'
row numbers.  Equal vectors are one row of the graph, which has the ids of all of them.  Every query walks every shard's graph, the nearest rows found are measured in double
precision, and the shards' results are merged.

Python would be slow at one hop at a time, so searches run side by side: a step expands the best
open candidate of all searches at once.  Rows are also inserted in batches, whose members are
compared with each other directly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INDEX = "dim int, shard int, ids binary, first binary, vectors binary, levels array<binary>, links array<binary>"


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest rows that greedy best-first searches reach, nearest first, and their scores.

    ``start`` has the first rows of each search; -1 is no row.
    """
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column is for -1
    found = np.full((n, width), -1)
    near = np.full((n, width), -np.inf, np.float32)
    is_open = np.zeros((n, width), bool)
    fresh, active = start, rows
    while len(active):
        new = ~seen[active[:, None], fresh] & (fresh >= 0)
        seen[active[:, None], fresh] = True
        score = np.where(new, np.einsum("qmd,qd->qm", vectors[fresh], queries[active]), -np.inf).astype(np.float32)
        both = np.concatenate((near[active], score), 1)
        keep = np.argsort(-both, axis=1, kind="stable")[:, :width]
        near[active] = np.take_along_axis(both, keep, 1)
        found[active] = np.take_along_axis(np.concatenate((found[active], fresh), 1), keep, 1)
        is_open[active] = np.take_along_axis(np.concatenate((is_open[active], new), 1), keep, 1) & np.isfinite(near[active])
        active = active[is_open[active].any(1)]
        best = is_open[active].argmax(1)
        is_open[active, best] = False
        fresh = links[found[active, best]]
    return np.where(np.isfinite(near), found, -1), near


def _spread(vectors: np.ndarray, candidates: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Of candidates in order, those nearer to the row than to any taken before; then the nearest rest."""
    taken: list[int] = []
    between = vectors[candidates] @ vectors[candidates].T
    for i in range(len(candidates)):
        if len(taken) == most:
            break
        if not taken or score[i] >= between[i, taken].max():
            taken.append(i)
    rest = [i for i in range(len(candidates)) if i not in taken][:most - len(taken)]
    return candidates[taken + rest]


def _graph(vectors: np.ndarray, degree: int, width: int, batch: int = 256) -> np.ndarray:
    """Neighbours of every row, -1 where it has fewer; row 0 is the way in."""
    links = np.full((len(vectors), degree), -1, np.int32)
    for at in range(0, len(vectors), batch):
        new = np.arange(at, min(at + batch, len(vectors)))
        near, score = np.zeros((len(new), 0), int), np.zeros((len(new), 0), np.float32)
        if at:
            near, score = _walk(vectors[:at], links[:at], vectors[new], np.zeros((len(new), 1), int), width)
        peers = vectors[new] @ vectors[new].T
        np.fill_diagonal(peers, -np.inf)
        near = np.concatenate((near, np.broadcast_to(new, peers.shape)), 1)
        score = np.concatenate((np.where(near[:, :score.shape[1]] < 0, -np.inf, score), peers), 1)
        order = np.argsort(-score, axis=1, kind="stable")[:, :3 * degree]
        back: dict[int, list[int]] = {}
        for i, row in enumerate(new):
            good = order[i][np.isfinite(score[i, order[i]])]
            chosen = _spread(vectors, near[i, good], score[i, good], degree // 2)
            links[row, :len(chosen)] = chosen
            for other in chosen.tolist():
                back.setdefault(other, []).append(row)
        for row, more in back.items():
            all_of = np.unique(np.concatenate((links[row][links[row] >= 0], more)))
            if len(all_of) > degree:
                score_of = vectors[all_of] @ vectors[row]
                by = np.argsort(-score_of, kind="stable")
                all_of = _spread(vectors, all_of[by], score_of[by], degree)
            links[row] = -1
            links[row, :len(all_of)] = all_of
    return links


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more component, whose inner products order rows as those of the originals do."""
    scaled = vectors / max(longest, 1e-30)
    return np.hstack((scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1)))[:, None])).astype(np.float32)


def build(vectors: np.ndarray, degree: int = 32, width: int = 64, shrink: int = 16) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The rows on each level, lowest first, and their neighbours; a level has 1/16 of the one below."""
    lifted = _lift(vectors, float(np.linalg.norm(vectors, axis=1).max()))
    levels = [np.arange(len(vectors), dtype=np.int32)]
    while len(levels[-1]) > 4 * shrink:
        levels.append(levels[-1][::shrink].copy())
    return levels, [_graph(lifted[rows], degree, width) for rows in levels]


def search(lifted: np.ndarray, levels: list[np.ndarray], links: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Rows near each query, from the top level down; -1 where there are fewer than ``width``."""
    queries = np.hstack((queries, np.zeros((len(queries), 1)))).astype(np.float32)
    start = np.zeros((len(queries), 1), int)
    for rows, graph in zip(reversed(levels), reversed(links)):
        if len(start[0]) > 1 or len(rows) != len(levels[-1]):
            start = np.where(start >= 0, np.searchsorted(rows, start), -1)
        near, _ = _walk(lifted[rows], graph, queries, start, width if len(rows) == len(lifted) else 8)
        start = np.where(near >= 0, rows[near], -1)
    return start


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return table.where(F.col(id_col).isNotNull() & good).select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))


def index(table: DataFrame, shards: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per shard with its graph.  Vectors of different lengths are never in one shard."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(batches)
        ids = whole["vec_id"].to_numpy()
        vectors, row = np.unique(whole["vector"].combine_chunks().values.to_numpy().reshape(len(ids), -1), axis=0, return_inverse=True)
        mixed = np.random.default_rng(0).permutation(len(vectors))  # sorted rows would make poor levels
        vectors, row = vectors[mixed], np.argsort(mixed)[row.ravel()]
        order = np.lexsort((ids, row))
        first = np.searchsorted(row[order], np.arange(len(vectors) + 1))
        levels, links = build(vectors)
        yield pa.RecordBatch.from_pylist([{
            "dim": vectors.shape[1], "shard": whole["shard"][0].as_py(), "ids": ids[order].tobytes(), "first": first.astype(np.int64).tobytes(), "vectors": vectors.tobytes(),
            "levels": [x.astype(np.int32).tobytes() for x in levels], "links": [x.tobytes() for x in links]}],
            pa.schema([("dim", pa.int32()), ("shard", pa.int32()), ("ids", pa.binary()), ("first", pa.binary()), ("vectors", pa.binary()),
                       ("levels", pa.list_(pa.binary())), ("links", pa.list_(pa.binary()))]))

    dealt = _usable(table, id_col, vector_col).select(
        F.size("vector").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "vector")
    return dealt.repartition(4 * shards, "dim", "shard").groupBy("dim", "shard").applyInArrow(fit, _INDEX)


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            width: int = 96, block: int = 512, shard_rows: int = 50_000, least_shards: int = 8) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``table`` with the largest inner product.

    Rows with the query's own id are left out, ties go to the smaller id, and scores are exact.  Null
    and zero vectors, and those with a null or non-finite component, take no part on either side;
    vectors of another length than the query's are no candidates.  ``width`` (at least ``k`` + 1) is
    the number of candidates a search keeps: more find more of the true neighbours.
    """
    spark = table.sparkSession
    shared_dir(spark)
    shards = max(least_shards, -(-table.count() // shard_rows))
    graphs = index(table, shards, id_col, vector_col).checkpoint()
    asked = _usable(queries, id_col, vector_col).select(
        F.size("vector").alias("dim"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vec_id", "vector")

    def load(row: dict) -> tuple:
        ids, first = (np.frombuffer(row[c], np.int64) for c in ("ids", "first"))
        vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(first) - 1, -1)
        levels = [np.frombuffer(x, np.int32) for x in row["levels"]]
        links = [np.frombuffer(x, np.int32).reshape(len(r), -1) for x, r in zip(row["links"], levels)]
        return ids, first, vectors, _lift(vectors, float(np.linalg.norm(vectors, axis=1).max())), levels, links

    def near_in(graph: tuple, wanted: np.ndarray, probe: np.ndarray) -> pa.RecordBatch:
        ids, first, vectors, lifted, levels, links = graph
        near = search(lifted, levels, links, probe, width)
        query, place = np.nonzero(near >= 0)
        score = np.einsum("qwd,qd->qw", vectors[near], probe)[query, place]
        rows = near[query, place]
        same = np.minimum(first[rows + 1] - first[rows], k + 1)  # equal vectors: the smallest ids win
        query, score = np.repeat(query, same), np.repeat(score, same)
        found = ids[np.repeat(first[rows], same) + np.arange(len(query)) - np.repeat(np.cumsum(same) - same, same)]
        order = np.lexsort((found, -score, query))
        order = order[found[order] != wanted[query[order]]]
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[rank < k]
        return pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (wanted[query], found, score)], ["query_id", "vec_id", "score"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, graph = None, None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("dim", "shard")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for at, end in zip([0, *cuts], [*cuts, len(keys)]):
                if batch["ids"][at].is_valid:
                    held, graph = tuple(keys[at]), load(batch.slice(at, 1).to_pylist()[0])
                    at += 1
                if held != tuple(keys[end - 1]):
                    continue  # no vector of this length in the shard
                for start in range(at, end, block):
                    part = batch.slice(start, min(block, end - start))
                    yield near_in(graph, part["vec_id"].to_numpy(), part["vector"].flatten().to_numpy().reshape(len(part), -1))

    # A shard's graph comes first and its queries stream past it, so a task holds one graph at a time.
    found = (graphs.unionByName(asked, allowMissingColumns=True).repartition(4 * shards, "dim", "shard")
             .sortWithinPartitions("dim", "shard", F.col("vec_id").asc_nulls_first())
             .mapInArrow(find, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
