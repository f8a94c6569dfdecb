"""Identifiers against the plain patterns, and disguised ones in their source positions.

All names, numbers and addresses here are made up for the tests.
"""

import random
import re

from pyspark.sql import functions as F

from billwise.llm.pii import KINDS, disguised, find, find_personal_data, luhn, mask, mask_personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def slow(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else None,
                    13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_plain_identifiers_match_the_patterns():
    rnd = random.Random(4)
    parts = ["a", "b.c", "@", "x@y.z", ".", "-", " ", "+", "1", "25", "255", "256", "4111 1111 1111 1111", "378282246310005",
             "+49 (0)30 1234567", "1.2.3.4", "_", "%", "é", "\n", "(", ")", "٣"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(1, 14)))
        assert find(text) == slow(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_long_runs_take_linear_time():
    for unit in ("a", "1", "@", "1.", "+1", "a@", "1 ", "one ", " at ", "(at)", "a.", "+1("):
        text = unit * 100_000
        find(text), disguised(text)


def test_disguises_are_mapped_to_their_source():
    cases = {
        "write to jane dot doe at example dot com today": ("email", "jane dot doe at example dot com"),
        "é ｊane@example.com!": ("email", "ｊane@example.com"),
        "jаne.doe (at) example.org, or": ("email", "jаne.doe (at) example.org"),
        "call +1 five five five 010 nine nine nine now": ("phone", "+1 five five five 010 nine nine nine"),
        "host 10 dot 0 dot 0 dot 1 is up": ("ip", "10 dot 0 dot 0 dot 1"),
        "pay 4111 1111 1111 one one one one.": ("card", "4111 1111 1111 one one one one"),
    }
    for text, (kind, source) in cases.items():
        assert [(KINDS[k], text[a:b]) for k, a, b in disguised(text)] == [(kind, source)], text
        assert mask(text) == text.replace(source, f"<{kind.upper()}>")
    for text in ("look at example.com", "we met at noon, at 5.30", "one of two", "the dot at the end", "jane@example.com 1.2.3.4", "", "Привет, как дела"):
        assert disguised(text) == []


def test_table(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "a@b.cc a@b.cc 1.2.3.4"), (4, "x" * 200_000 + " é a@b.cc")]).withColumn("spans", F.lit(1))
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [tuple(s) for s in got[3].spans] == [("email", 0, 6), ("email", 7, 13), ("ip", 14, 21)] and got[3].plain == got[3].spans
    assert got[1].spans == got[2].spans == [] and got[4].spans[0].start == 200_003
    masked = [r[0] for r in docs.orderBy("doc_id").select(mask_personal_data(F.col("text"))).limit(3).collect()]
    assert masked == [None, "", "<EMAIL> <EMAIL> <IP>"]
    assert find_personal_data(documents([])).count() == 0
