"""Fingerprints and components against plain Python over all pairs."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from billwise.llm.components import connected_components
from billwise.llm.simhash import drop_near_duplicates, near_duplicates, near_links


def slow_fingerprint(text, k=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    """{id: fingerprint} -> {id: smallest id within reach}."""
    out = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and out[j] < out[i]:
                    out[i], changed = out[j], True
    return out


def test_documents_match_brute_force(spark, documents):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "STRASSE", "ß"]
    base = [rnd.choice(words) for _ in range(600)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "a b c"), (7, "x " * 5000)]
    for i in range(8, 70):
        near = list(base)
        for _ in range(rnd.randrange(4)):
            near[rnd.randrange(len(near))] = rnd.choice(words)
        rows.append((i, " ".join(near if i % 2 else rnd.choices(words, k=rnd.randrange(1, 40)))))
    want = {i: slow_fingerprint(t) for i, t in rows}
    groups = slow_components(want)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(documents(rows)).collect()}
    assert got == {i: (want[i], groups[i]) for i in want}
    assert len(set(groups.values())) > 5
    kept = drop_near_duplicates(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


@pytest.mark.parametrize("crowd", [1, 3, 1000])
def test_links_connect_whatever_is_within_two_bits(spark, crowd):
    rnd = random.Random(crowd)
    centres = [rnd.getrandbits(64) for _ in range(4)]
    prints = list({c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(5))) for c in centres for _ in range(60)})
    rows = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)]
    links = near_links(spark.createDataFrame(rows, "node long, fingerprint long"), crowd)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 2 for r in links.collect())
    got = dict(connected_components(links).collect())
    assert {i: got.get(i, i) for i in range(len(prints))} == slow_components(dict(enumerate(prints)))


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 400)]
    edges = spark.createDataFrame(chain + hub + [(5, 5), (None, 3)], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 400)}


def test_empty_table_and_null_id(spark, documents):
    assert near_duplicates(documents([])).count() == 0
    odd = documents([(1, "a b c")]).select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert near_duplicates(odd).first().component_id is None
    assert drop_near_duplicates(odd).count() == 1
