"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.session import shared_dir


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``low``, the smallest neighbour of u.

    An aggregate and a join rather than a window: the aggregate combines before its shuffle, and
    Spark can split the join of a node that has very many neighbours.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u")


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("u > v").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node id that each node of ``edges`` can reach.

    Alternates the large-star and small-star steps: every node hands its larger, then its smaller
    neighbours to its smallest one, until each component is a star around its smallest node.  The
    number of rounds grows with the logarithm of the longest chain.

    Returns ``node, component`` (long) for every node that is not itself the smallest of its
    component; nodes that are missing stand for themselves.  Null ends and loops are ignored, an
    empty input gives an empty result.
    """
    shared_dir(edges.sparkSession)
    links = _downward(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))).checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _downward(_with_smallest(both).where("v > u")
                          .select(F.col("v").alias("u"), F.least("u", "low").alias("v")))
        small = _with_smallest(large).select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")).select("e.*")
        links = _downward(small).checkpoint()
