"""Prefix trees against a plain recursive count, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

from billwise.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(rows, ids=()):
    """All nodes by their definition: every prefix, its members, and sums over all prefixes below it."""
    talks = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    talks = {c: tuple((r, t) for _, r, t in sorted(ts)) for c, ts in talks.items()}
    members = defaultdict(list)
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(conv)
    children = defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if talks[c] == p).encode()).hexdigest())
                  for p, m in members.items())


def found(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_equals_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(rnd.choice([1, 2, 3, 5, 9])):
            rows.append((conv, turn or None, rnd.choice(["user", None]) if turn == 1 else "user", rnd.choice(["a b", "c", None, " d  e f"])))
    for conv in (70, 90_000, 71):  # long chains, two of them equal
        rows += [(conv, t, "user", f"word {t}") for t in range(45)]
    rows += [(72, t, "user", f"word {t}") for t in range(30)] + [(72, 30 + t, "user", "other") for t in range(9)]
    ids = [3, 1000, 1001]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation")], TURNS)
    got = prefix_tree(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert found(got) == brute_force(rows, ids)


def test_odd_tables(spark):
    assert found(prefix_tree(spark.createDataFrame([], TURNS))) == []
    rows = [(5, 1, "user", "ab"), (6, 1, "userab", ""), (7, None, None, None)]  # no two turns are equal
    assert found(prefix_tree(spark.createDataFrame(rows, TURNS))) == brute_force(rows)
    rows = [(i, 1, "user", "the same") for i in range(25_000, 0, -1)]  # ids of more than one piece
    assert found(prefix_tree(spark.createDataFrame(rows, TURNS))) == brute_force(rows)


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 1, "user", "again"), (1, 1, "user", "again"), (2, 1, "user", "again")]
    assert found(prefix_tree(spark.createDataFrame(rows, TURNS))) == brute_force(rows)
