"""Removed words against a plain search over all windows of all documents."""

import random
import re

import pytest
from pyspark.sql import functions as F

from billwise.llm.substrings import remove_repeats


def slow(rows, window):
    first = {}
    texts = {i: re.findall("[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(texts):
        for a in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][a:a + window]), i)
    out = {}
    for i, words in texts.items():
        gone = {a + k for a in range(len(words) - window + 1) if first[tuple(words[a:a + window])] < i for k in range(window)}
        out[i] = (len(gone), [w for k, w in enumerate(words) if k not in gone])
    return out


def corpus():
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(80)] + ["é", "Wörter"]
    passage = rnd.choices(words, k=90)
    long = rnd.choices(words, k=400)
    rows = [(0, None), (1, ""), (2, " \n "), (3, "same " * 120), (4, "same  " * 120), (5, "\n" + "same " * 49)]
    for i in range(6, 40):
        kind = i % 4
        text = rnd.choices(words, k=rnd.randrange(1, 150))
        if kind == 0:
            text = text + passage[rnd.randrange(20):rnd.randrange(60, 90)] + text[:30]
        elif kind == 1:
            text = list(long)
            text[rnd.randrange(400)] = "edited"
        rows.append((i, rnd.choice([" ", "\n", "\t "]).join(text)))
    return rows + [(90, rows[20][1]), (91, rows[20][1])]


@pytest.mark.parametrize("window,group,crowd", [(50, 8, 20_000), (50, 8, 1), (10, 3, 20_000), (5, 5, 2)])
def test_matches_brute_force(spark, documents, window, group, crowd):
    rows = corpus()
    want = slow(rows, window)
    got = remove_repeats(documents(rows), window=window, group=group, crowd=crowd).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_removed, (r.text or "").split()) == want[r.doc_id], r.doc_id
    before = dict(rows)
    assert all(r.text == before[r.doc_id] for r in got if not r.n_removed)
    assert sum(r.n_removed > 0 for r in got) > 10


def test_layout_of_kept_words_stays(spark, documents):
    passage = " ".join(f"p{i}" for i in range(60))
    got = remove_repeats(documents([(1, passage), (2, f" a\n\nb  {passage}\nc\t d")])).orderBy("doc_id").collect()
    assert [r.text for r in got] == [passage, " a\n\nb  c\t d"]


def test_clashing_columns_and_empty_table(spark, documents):
    docs = documents([(1, "a " * 60), (2, "a " * 60)]).withColumns({c: F.lit(7) for c in ("n_removed", "first", "key", "run", "keys", "until")})
    got = remove_repeats(docs)
    assert sorted(got.columns) == sorted(docs.columns)
    assert [r.n_removed for r in got.orderBy("doc_id").collect()] == [0, 60]
    assert remove_repeats(documents([])).count() == 0


def test_many_texts_of_one_word(spark, documents):
    rows = [(i, "word " * (60 + 7 * i % 500)) for i in range(60)]
    want = slow(rows, 50)
    got = remove_repeats(documents(rows), crowd=2_000).collect()
    assert {r.doc_id: (r.n_removed, r.text.split()) for r in got} == want
