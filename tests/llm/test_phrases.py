"""Phrase counts and collocations against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from billwise.llm import phrases
from billwise.llm.phrases import collocations, grouped, phrase_counts

DOCS = "doc_id long, text string, lang string"


def plain_counts(rows):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return f, n


def brute_force(rows, least, share, top):
    found = []
    counts, n = plain_counts(rows)
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and 100 * b >= share * a for q, b in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    words = ["The", "of", "Éa", "éa", "x", "new", "york", "city", "a\xa0b", "\x1c", "|"]
    rows = [(i, "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\x0b"]) for _ in range(rnd.randrange(60))) + "New York City",
             rnd.choice(["en", "en", "fr", None])) for i in range(150)]
    return rows + [(900, None, "en"), (901, "", None), (902, " .,\n", "de"), (903, "the the " * 3000, "en")]


@pytest.mark.parametrize("budget,cells", [(2_000_000, 1 << 14), (500, 64), (20, 3)])
def test_equals_brute_force(spark, rows, budget, cells):
    docs = spark.createDataFrame(rows, DOCS)
    for least, share, top in ((10, 50, 2000), (3, 80, 7))[:1 if budget < 100 else 2]:
        got = collocations(docs, least, share, top, budget=budget, cells=cells)
        assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, least, share, top)


def test_many_different_words(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_BITS", 3)  # a block has more words than fit its numbers
    rows = [(i, " ".join(f"w{(i * k) % 50}" for k in range(40)), "en") for i in range(30)]
    counts, total = phrase_counts(spark.createDataFrame(rows, DOCS), least=2)
    f, n = plain_counts(rows)
    assert {tuple(r.phrase.split(" ")): r.f for r in counts.collect()} == {p: c for p, c in f["en"].items() if c >= 2} and total == n


def test_groups_keep_to_the_budget():
    rnd = np.random.default_rng(1)
    words, pairs = rnd.integers(0, 40, 200), rnd.integers(0, 40, 200)
    words[3], pairs[7] = 900, 350
    groups = grouped(words, pairs, 100)
    sizes = np.bincount(groups.by_word[groups.by_word >= 0], words[groups.by_word >= 0])
    assert sizes.max() <= 100 and groups.by_word[3] == -1 and groups.spread[7] == 4 and groups.by_pair[7] >= groups.thirds > groups.pairs


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_blocks_of_text_are_small():
    """A task holds the words of one block, which take many times the memory of its text."""
    texts = pa.record_batch({"lang": ["en"] * 40, "text": pa.array([b"word " * 50_000] * 40, pa.binary())})
    sizes = [sum(len(w) + 1 for w in words) for _, words in phrases._blocks([texts])]
    assert sum(sizes) == 40 * (5 * 50_000 + 2) and max(sizes) < 5 << 20
