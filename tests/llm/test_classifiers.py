"""Learned quality rules, toxicity and quality scores, on made-up texts with known labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from billwise.llm import quality_model, quality_rules, toxicity
from billwise.llm.quality_rules import SYMBOLS, count, judge, keep_good, learn_rules, repeated_words, train_rules


def corpus(n=700):
    """Texts, of which some hold insults (toxic) and some are full of signs (bad)."""
    rnd = random.Random(9)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randrange(2, 9))) for _ in range(800)]
    rows, quality, toxic = [], [], []
    for i in range(n):
        text = rnd.choices(words, k=rnd.randrange(30, 300))
        toxic.append(int(i % 5 == 0))
        quality.append(int(i % 4 != 0))
        if toxic[-1]:
            for _ in range(4):
                text[rnd.randrange(len(text))] = rnd.choice(["nincompoop", "Blockhead!", "numskulls"])
        if not quality[-1]:
            half = rnd.randrange(len(text) // 2)
            text[half:] = [w + "$$$" for w in text[half:]]
        rows.append((i, " ".join(text)))
    return rows, quality, toxic


ODD = [(9001, None), (9002, ""), (9003, "\n \t"), (9004, "word " * 50_000)]


@pytest.fixture(scope="module")
def tables(spark):
    rows, quality, toxic = corpus()
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string").withColumns({"label": F.lit("x"), "verdict": F.lit(1)})
    labels = spark.createDataFrame([(i, q, t) for (i, _), q, t in zip(rows, quality, toxic)] + [(9001, None, None), (9999, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels, np.array(quality), np.array(toxic)


def test_counts_match_brute_force():
    rnd = random.Random(2)
    for _ in range(500):
        words = rnd.choices(["a", "b", "é#"], k=rnd.randrange(60))
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert repeated_words([w.encode() for w in words]) == len(inside)
    got = dict(zip(quality_rules.COUNTS, count("Né #1\nx\n\n \n \nx |\nx\nx ")))
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"]) == (6, 10, 2, 1)
    assert all(count(s)[2] == 1 for s in SYMBOLS)


def test_rules_reject_bad_documents(spark, tables):
    docs, labels, quality, _ = tables
    seen = labels.where("doc_id % 3 != 0")
    rules = train_rules(docs, seen)
    assert 1 <= len(rules) <= 5
    got = {r.doc_id: r.verdict for r in judge(docs, rules).select("doc_id", "verdict").collect()}
    assert np.mean([got[i].kept == bool(quality[i]) for i in range(0, 700, 3)]) > 0.97
    assert all(got[i].base_failed and not got[i].kept for i, _ in ODD)
    kept = keep_good(docs, rules)
    assert kept.columns == docs.columns and kept.count() == sum(v.kept for v in got.values())
    assert judge(docs, []).where("verdict.kept").count() == 700
    assert keep_good(docs.limit(0), rules).count() == 0


def test_nothing_to_learn_gives_no_rule(spark, tables):
    docs, labels, *_ = tables
    assert learn_rules({"x": np.zeros(0)}, np.zeros(0, bool)) == []
    assert learn_rules({"x": np.arange(90.0)}, np.arange(90) % 2 == 0) == []
    assert train_rules(docs, labels.limit(0)) == []


def test_few_labels_give_a_rule():
    rnd = np.random.default_rng(7)
    bad = np.arange(240) % 13 == 0  # 19 rows
    table = {"signs": np.where(bad, rnd.uniform(0.2, 1, 240), rnd.uniform(0, 0.1, 240)), "noise": rnd.uniform(0, 1, 240)}
    rule, = learn_rules(table, bad)
    assert (rule.covers(table) == bad).all()
    assert learn_rules({"noise": table["noise"]}, bad) == []


def test_limits_leave_nothing_to_learn(spark):
    docs = spark.createDataFrame([(i, "word " * (5 if i % 3 == 0 else 3 + i)) for i in range(90)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(90)], "doc_id long, quality int")
    assert train_rules(docs, labels) == []  # all bad ones fail the fixed limits


def test_weights_equal_plain_ftrl():
    """The update by its definition, one coordinate at a time."""
    rnd = random.Random(4)
    texts = [sorted(rnd.sample(range(12), 4)) for _ in range(40)]
    labels = [int(3 in t) for t in texts]
    alpha, beta, l1, l2 = 0.5, 1.0, 1.5, 0.1
    z, n, bias = Counter(), Counter(), "bias"

    def weight(i):
        penalty = 0 if i == bias else l1
        return 0.0 if abs(z[i]) <= penalty else -(z[i] - np.sign(z[i]) * penalty) / ((beta + n[i] ** 0.5) / alpha + l2)

    for _ in range(3):
        for at, label in zip(texts, labels):
            w = {i: weight(i) for i in [*at, bias]}
            g = 1 / (1 + np.exp(-sum(w.values()))) - label
            for i in w:
                z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / alpha * w[i]
                n[i] += g * g
    model = toxicity.learn([np.array(t) for t in texts], labels, alpha, beta, l1, l2, passes=3)
    assert dict(zip(model.buckets.tolist(), model.weights)) == pytest.approx({i: weight(i) for i in range(12) if weight(i)})
    assert model.bias == pytest.approx(weight(bias)) and len(model.buckets) < 12


@pytest.mark.parametrize("module,label", [(toxicity, 3), (quality_model, 2)])
def test_scores_tell_held_out_documents_apart(spark, tables, module, label):
    docs, labels, truth = tables[0], tables[1], tables[label]
    model = module.train(docs, labels.where("doc_id % 3 != 0"))
    got = dict(docs.select("doc_id", module.score(model, F.col("text"))).collect())
    assert len(got) == 704 and all(0 <= s <= 1 for s in got.values())
    held = range(0, 700, 3)
    assert np.mean([(got[i] >= 0.5) == truth[i] for i in held]) > 0.95
    nothing = module.train(docs, labels.limit(0))
    assert docs.select(module.score(nothing, F.col("text")).alias("s")).where("s BETWEEN 0 AND 1").count() == 704


def test_quality_is_learned_from_every_passage(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "word " * 20_000), (2, "short text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")
    monkeypatch.setattr(quality_model, "learn", lambda inputs, label: [len(x) for x in inputs])
    assert quality_model.train(docs, labels) == [200, 1]


def test_gradients_match_differences():
    rnd = np.random.default_rng(3)
    docs = [rnd.normal(size=(k, quality_model.INPUTS)) for k in (1, 3, 2)]
    x, first, label = np.concatenate(docs), np.array([0, 1, 4]), np.array([1.0, 0.0, 1.0])
    p = {k: v + 0.1 * rnd.normal(size=v.shape) for k, v in quality_model.learn([], label, width=5, attention=4).items()}

    def loss():
        s = quality_model._forward(p, x, first)[0]
        return -np.mean(label * np.log(s) + (1 - label) * np.log(1 - s))

    for name, g in quality_model._gradients(p, x, first, label).items():
        at = tuple(rnd.integers(0, n) for n in p[name].shape)
        old, losses = p[name], []
        for change in (1e-5, -1e-5):
            p[name] = np.array(old)
            p[name][at] += change
            losses.append(loss())
        p[name] = old
        assert np.isclose((losses[0] - losses[1]) / 2e-5, np.asarray(g)[at], rtol=1e-3, atol=1e-7), name
