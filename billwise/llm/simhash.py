"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Two 64-bit fingerprints that differ in at most two bits have a half (32 bits) that differs in at
most one.  Leaving out one bit of that half in turn gives 32 variants of it, one of which the two
fingerprints share.  So every distinct fingerprint is indexed under its 64 one-wildcard half
variants, an equality join on the variants finds the candidates, and the bit distance decides.

A variant shared by very many fingerprints would make too many pairs.  Its members are linked
through their one-bit neighbours instead: two fingerprints differ in at most two bits exactly if
some 64-bit value lies within one bit of both, so members that meet at such a value are linked to
the smallest one there.  That takes 65 rows a member, and no link is lost.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.columns import unused
from billwise.llm.components import connected_components
from billwise.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
HALF = 32
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no words."""
    words = text.lower().split()  # of bytes: A-Z only, and white space is ASCII's
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _BLOCK):
        part = words[at:at + _BLOCK + shingle_words - 1]
        shingles = [b" ".join(part)] if n == 1 else map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        digests = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), np.uint8)
        ones += np.unpackbits(digests.reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (long) of every document.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A bit is set if it is
    set in over half of the hashes of the document's shingles, repeats included.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x or b"", shingle_words) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def _variants(nodes: DataFrame) -> DataFrame:
    """Each fingerprint under 64 keys: which bit is left out, and the rest of the half that held it."""
    halves = (F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", HALF))
    keys = [half.bitwiseAND(0xFFFFFFFF ^ (1 << bit)).bitwiseOR(F.lit((side * HALF + bit) << HALF))
            for side, half in enumerate(halves) for bit in range(HALF)]
    return nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))


def _neighbour_links(nodes: DataFrame) -> DataFrame:
    """Links of fingerprints that meet at a value within one bit of both; at most 65 can meet at one."""
    flips = [F.lit(0), *(F.lit(1 << bit if bit < BITS - 1 else -(1 << bit)) for bit in range(BITS))]
    near = nodes.select("node", F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(x.cast("long")) for x in flips))).alias("at"))
    meets = near.groupBy("at").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    return (meets.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
            .where("a < b").distinct())


def near_links(nodes: DataFrame, crowd: int = 32) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints which differ in at most two bits.

    ``nodes`` holds ``node, fingerprint``, every fingerprint once.  Variants that more than
    ``crowd`` fingerprints share give links by way of one-bit neighbours, so that two fingerprints
    within reach are always connected, but not always by a link of their own.
    """
    shared_dir(nodes.sparkSession)
    variants = _variants(nodes)
    shared = variants.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    found = variants.join(shared, "key").checkpoint()
    few = found.where(F.col("members") <= crowd)
    pairs = (few.alias("x").join(few.alias("y"), F.expr(
        "x.key = y.key AND x.node < y.node AND bit_count(x.fingerprint ^ y.fingerprint) <= 2"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    crowded = found.where(F.col("members") > crowd).select("node", "fingerprint").distinct()
    return pairs.unionByName(_neighbour_links(crowded)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, crowd: int = 32) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id that can be reached over links of at most two differing
    bits, the document's own included.  Equal fingerprints are linked; so are all texts without
    words.  A document with a null id has no component (null).
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    nodes = (prints.where(F.col("doc_id").isNotNull())
             .groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint())
    joined = connected_components(near_links(nodes, crowd))
    classes = (nodes.join(joined, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(classes, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns.

    Documents without an id are kept.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words)
    key = unused(docs, "_surplus")
    surplus = found.where("component_id < doc_id").select(F.col("doc_id").alias(key))
    return docs.join(surplus, F.col(id_col) == F.col(key), "left_anti")
