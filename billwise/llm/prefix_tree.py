"""The prefix tree of conversations: which openings they share, and what sharing them would save.

A node stands for a sequence of first turns; all conversations that begin with it are its members.
Turns are replaced by digests as they are read, so no text is shuffled or held.

Totals over subtrees come from parallel tree contraction.  In every round, each node that has no
children left hands its total to its parent (rake), and in unary chains every second node is taken
out, its value going to its parent (compress).  So the number of rounds grows with the logarithm of
the number of nodes, not with the length of the longest conversation.  Afterwards the nodes taken out
are put back, last round first, and get their totals from the node below them.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.stored import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PREFIX = ["depth", "high", "low"]
_IDS_A_PIECE = 10_000


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation once for each of its prefixes, the empty one included.

    ``high`` and ``low`` identify a prefix among those of its depth: they are the XOR of two hashes of
    each turn and its place.  ``above_high`` and ``above_low`` are those of the prefix one turn shorter.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.md5(F.concat_ws(" ", F.length(role), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    placed = hashed.select("conv_id", "turn", "digest", "words", F.row_number().over(order).alias("depth"))
    keys = [F.bit_xor(F.xxhash64(F.lit(salt), "depth", "digest")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
            for salt, name in enumerate(("high", "low"))]
    prefixes = placed.select("conv_id", "turn", "digest", "words", "depth", *keys).select(
        "conv_id", *_PREFIX, "words", *(F.lag(k, 1, 0).over(order).alias(f"above_{k}") for k in ("high", "low")),
        F.lead("depth").over(order).isNull().alias("ends"))
    lengths = prefixes.groupBy("conv_id").agg(F.lit(False).alias("ends"))
    if conversations is not None:
        known = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("ends"))
        lengths = lengths.unionByName(known).groupBy("conv_id").agg(F.min("ends").alias("ends"))
    none = F.lit(0).cast("long")
    return prefixes.unionByName(lengths.select(
        "conv_id", F.lit(0).alias("depth"), none.alias("high"), none.alias("low"), none.alias("words"),
        none.alias("above_high"), none.alias("above_low"), "ends"))


def _digests_of_ends(prefixes: DataFrame) -> DataFrame:
    """For each prefix with which conversations end: the SHA-256 of their ids in order, joined by commas.

    Ids are first joined to pieces, in parallel; the pieces of a prefix then stream through one hash,
    so that a conversation repeated any number of times takes no memory.
    """
    pieces = (prefixes.where("ends").groupBy(*_PREFIX, F.floor(F.col("conv_id") / _IDS_A_PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, so_far, done = None, None, []
        for batch in batches:
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current:
                    if current is not None:
                        done.append((*current, so_far.hexdigest()))
                    current, so_far = key, hashlib.sha256(ids.encode())
                else:
                    so_far.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_PREFIX, "ends_sha256"])
                done = []
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*current, so_far.hexdigest())], [*_PREFIX, "ends_sha256"])

    return (pieces.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "piece").select(*_PREFIX, "ids")
            .mapInArrow(digest, "depth long, high long, low long, ends_sha256 string"))


def _precedence(name: str) -> Column:
    """Orders neighbours in a chain such that every second one comes before both of its own."""
    depth, conv = F.col(f"{name}depth"), F.col(f"{name}conv_id")
    return F.struct(F.bit_count(depth.bitwiseAND(-depth) - 1), F.xxhash64(depth, conv))


def _told(rows: DataFrame, fields: list[str], *messages: tuple[Column, dict]) -> DataFrame:
    """``fields`` of every row and what it tells other nodes: (condition, fields) each, null if not given."""
    def message(given: dict) -> Column:
        return F.struct(*(F.lit(given.get(f)).cast(rows.schema[f].dataType).alias(f) for f in fields))

    every = [message({f: F.col(f) for f in fields}), *(F.when(where, message(given)) for where, given in messages)]
    return rows.select(F.explode(F.array_compact(F.array(*every))).alias("m")).select("m.*")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``depth, conv_id`` of every node and the sum of each of ``values`` over it and all below it.

    ``tree`` holds the two, ``up_depth`` and ``up_conv_id`` of the parent (null for a root), ``leaf`` and
    the values (long).
    """
    key, up, child = (["".join((p, k)) for k in ("depth", "conv_id")] for p in ("", "up_", "child_"))
    blank = {"child_depth": F.lit(None).cast("int"), "child_conv_id": F.lit(None).cast("long"), "children": F.lit(0).cast("long")}
    spark, rounds, live = tree.sparkSession, [], tree.select(*key, *up, "leaf", *values)
    while True:
        leaf, has_parent = F.col("leaf"), F.col("up_depth").isNotNull()
        to_parent = dict(zip(key, map(F.col, up)))
        told = _told(live.withColumns(blank), [*key, *up, "leaf", *values, *blank],
                     (has_parent & leaf, {**to_parent, **{v: F.col(v) for v in values}}),
                     (has_parent & ~leaf, {**to_parent, "children": 1, **dict(zip(child, map(F.col, key)))}))
        after = told.groupBy(*key).agg(*(F.max(c).alias(c) for c in (*up, *child)), F.max("leaf").alias("done"),
                                       F.sum("children").alias("children"), *(F.sum(v).alias(v) for v in values))
        first = (_precedence("") < _precedence("child_")) & (_precedence("") < _precedence("up_"))
        out = ~F.col("done") & (F.col("children") == 1) & has_parent & first
        state = stored(after.withColumn("out", F.coalesce(out, F.lit(False))), "subtree_sums")
        n_live, n_out = state.agg(F.count(F.when(~F.col("done"), 1)), F.count(F.when(F.col("out"), 1))).first()
        rounds.append((state, n_out))
        if not n_live:
            break
        live = state.where("NOT done").withColumns({"leaf": F.col("children") == 0, "new_depth": F.lit(None).cast("int"), "new_conv_id": F.lit(None).cast("long")})
        if n_out:  # the nodes above and below one that is taken out become neighbours
            gone, fields = F.col("out"), [*key, *up, "leaf", *values, "new_depth", "new_conv_id", "out"]
            told = _told(live, fields, (gone, {**dict(zip(key, map(F.col, child))), "new_depth": F.col("up_depth"), "new_conv_id": F.col("up_conv_id")}),
                         (gone, {**to_parent, **{v: F.col(v) for v in values}}))
            live = (told.groupBy(*key).agg(*(F.coalesce(F.max(f"new_{k}"), F.max(f"up_{k}")).alias(f"up_{k}") for k in key),
                                           F.max("leaf").alias("leaf"), F.max("out").alias("out"), *(F.sum(v).alias(v) for v in values))
                    .where("NOT out"))
    totals, tasks = None, int(spark.conf.get("spark.sql.shuffle.partitions"))
    for state, n_out in reversed(rounds):
        found = state.where("done").select(*key, *values)
        if n_out:  # the child was still there after this round, so its total is already known
            below = totals.select(*(F.col(k).alias(c) for k, c in zip(key, child)), *(F.col(v).alias(f"below_{v}") for v in values))
            back = state.where("out").join(below, child).select(*key, *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
            found = found.unionByName(stored(back, "subtree_sums"))
        totals = (found if totals is None else totals.unionByName(found)).coalesce(tasks)
    return totals


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (``conv_id, turn, role, text``).

    Turns are taken in the order of ``turn``, null first; those with equal numbers in the order of a hash
    of what they say.  Two turns are equal if role and text are; null counts as empty.  Rows without a
    ``conv_id`` are left out.  ``conversations`` can name ids (``conv_id``) that have no turns: they are
    members of the root only.  Without any conversation there is no node.

    Returns ``conv_id`` (the smallest member, which together with ``depth`` identifies a node), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (words that the subtree need not process again, if each turn shared by
    members is processed once) and ``ends_sha256`` (digest of the ids of the members that end here).
    """
    prefixes = stored(_prefixes(turns, conversations), "prefixes")
    found = prefixes.groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("above_high").alias("above_high"), F.max("above_low").alias("above_low"))
    found = stored(found.join(_digests_of_ends(prefixes), _PREFIX, "left"), "prefixes")
    # The root may have any number of children, so its id is not found by a join.
    root = found.where("depth = 0").select("conv_id").first()
    above = found.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("high").alias("above_high"), F.col("low").alias("above_low"),
                                            F.col("conv_id").alias("parent_conv_id"))
    first = found.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root and root.conv_id)).cast("long"))
    linked = first.unionByName(found.where("depth > 1").join(above, ["depth", "above_high", "above_low"]), allowMissingColumns=True)
    children = linked.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(F.count("*").alias("n_children"))
    nodes = stored(linked.join(children, ["depth", "conv_id"], "left").select(
        "depth", "conv_id", F.when(F.col("depth") > 0, F.col("depth") - 1).alias("up_depth"), F.col("parent_conv_id").alias("up_conv_id"),
        F.col("n_children").isNull().alias("leaf"), F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_convs", "ends_sha256",
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "prefixes")
    totals = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    return nodes.drop("n_leaves", "saved_tokens").join(totals, ["depth", "conv_id"]).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("up_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
