"""Quality rules: fixed limits, then a decision list learned from labelled documents.

The list is learned by sequential covering.  A rule is a conjunction of thresholds on statistics of
the text.  It grows, one threshold at a time, by the information it gains about rejected documents,
is pruned on rows it did not grow on, and is kept if it is precise there; then the rows it covers are
set aside and the next one is grown.  The rules become one ordered Spark expression.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.columns import unused
from billwise.llm.labelled import labelled_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = "#*$%&|<>"
SPACE = "\x20\t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_marks")
_UPPER_OUT = bytes(range(65, 91))
_MARKS = b"!\"'(),-./:;?[]_"

#: What thresholds are set on, by the column ``{s}`` that holds the statistics of a text.
FEATURES = {
    "symbols_per_word": "{s}.n_symbols / greatest({s}.n_words, 1)",
    "marks_per_word": "{s}.n_marks / greatest({s}.n_words, 1)",
    "upper_share": "{s}.n_upper / greatest({s}.word_chars, 1)",
    "distinct_share": "{s}.n_distinct_words / greatest({s}.n_words, 1)",
    "repeat_share": "{s}.n_repeat_words / greatest({s}.n_words, 1)",
    "mean_word_chars": "{s}.word_chars / greatest({s}.n_words, 1)",
    "dup_lines": "cast({s}.n_dup_lines as double)",
    "words": "cast({s}.n_words as double)",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an 8-word window which the text holds twice or more.

    Exact: windows of 1, 2, 4 and 8 words are numbered in turn, each by the numbers of its halves.
    """
    if len(words) < 9:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    for half in (1, 2, 4):
        codes = np.unique(codes[:-half] * len(words) + codes[half:], return_inverse=True)[1]
    twice = np.bincount(codes)[codes] > 1
    inside = np.zeros(len(words) + 1, np.int64)
    inside[:len(twice)] += twice
    inside[8:] -= twice
    return int((np.cumsum(inside) > 0).sum())


def count(text: str) -> tuple[int, ...]:
    """The statistics named in ``COUNTS``."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), len(raw) - len(raw.translate(None, _UPPER_OUT)), len(raw) - len(raw.translate(None, _MARKS)))


def statistics(text: Column) -> Column:
    """A struct of the counts in ``COUNTS`` (long); a null text has no words.

    Marked as not deterministic so that Spark computes it once, not again in each filter on it.
    """
    def run(texts: pa.Array) -> pa.Array:
        rows = np.array([count(t or "") for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)

    return F.arrow_udf(run, ", ".join(f"{c} long" for c in COUNTS)).asNondeterministic()(text)


#: The fixed limits: fewest words, and the highest percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
FAILED = "{s}.n_words < {least_words} OR 100 * {s}.n_repeat_words > {most_repeated} * {s}.n_words"


@dataclass(frozen=True)
class Rule:
    """Documents for which every condition (feature, above or not, threshold) holds are rejected."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(table.values()))), bool)
        for name, above, limit in self.conditions:
            out &= (table[name] > limit) == above
        return out

    def expression(self, stats: str) -> str:
        return " AND ".join(f"{FEATURES[name].format(s=stats)} {'>' if above else '<='} {limit!r}D" for name, above, limit in self.conditions)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    rule, inside = Rule(()), np.ones(len(bad), bool)
    while len(rule.conditions) < most and bad[inside].sum() and not bad[inside].all():
        p, n = bad[inside].sum(), inside.sum()
        best = (1e-9, None)
        for name, values in table.items():
            for limit in np.unique(np.quantile(values[inside], np.linspace(0, 1, 41))):
                for above in (True, False):
                    got = inside & ((values > limit) == above)
                    if hit := bad[got].sum():
                        gain = hit * (np.log2(hit / got.sum()) - np.log2(p / n))
                        best = max(best, (gain, (name, above, float(limit))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule = Rule((*rule.conditions, best[1]))
        inside = rule.covers(table)
    return rule


def _precision(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> float:
    got = rule.covers(table)
    return (bad[got].sum() + 1) / (got.sum() + 2)


def _by_chance(covered: int, hits: int, share: float) -> float:
    """The probability of at least ``hits`` bad rows among those covered, if a rule took rows at random."""
    return sum(comb(covered, k) * share ** k * (1 - share) ** (covered - k) for k in range(hits, min(covered, hits + 200) + 1))


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, most_rules: int = 12,
                most_conditions: int = 4, chance: float = 0.001) -> list[Rule]:
    """An ordered decision list that rejects ``bad`` rows; empty if no precise rule is found.

    A rule is grown on two thirds of the rows and pruned on the others.  There the share of bad rows among
    those that it covers must be ``precision``, and so many of them must be bad that a random choice would
    do as well with a probability of at most ``chance``.  So a few rows are enough where bad ones are rare.
    """
    rules: list[Rule] = []
    if not len(bad):
        return rules
    held = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)

    def part(mask: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        return {k: v[mask] for k, v in table.items()}, bad[mask]

    while len(rules) < most_rules:
        grow, prune = part(left & ~held), part(left & held)
        if not grow[1].any() or not prune[1].any():
            break
        rule = _grow(*grow, most_conditions)
        shorter = [Rule(rule.conditions[:i]) for i in range(1, len(rule.conditions) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: (_precision(r, *prune), -len(r.conditions)))
        covered = rule.covers(prune[0])
        n, hits = int(covered.sum()), int(prune[1][covered].sum())
        if not n or hits < precision * n or _by_chance(min(n, 100), min(n, 100) * hits // n, float(prune[1].mean())) > chance:
            break
        rules.append(rule)
        left &= ~rule.covers(table)
    return rules


def train_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000,
                id_col: str = "doc_id", text_col: str = "text", **limits) -> list[Rule]:
    """Learns from the statistics of at most ``rows`` labelled documents; label 0 is to be rejected.

    Those that fail the fixed limits are left out, as no rule has to find them.
    """
    sample = labelled_texts(docs, labels, label, rows, id_col, text_col)
    counted = sample.select("doc_id", "label", statistics(F.col("text")).alias("s"))
    found = (counted.where(f"NOT ({FAILED.format(s='s', least_words=LEAST_WORDS, most_repeated=MOST_REPEATED)})").selectExpr("doc_id", "label", *(f"{e.format(s='s')} AS {name}" for name, e in FEATURES.items()))
             .toPandas().sort_values("doc_id"))
    return learn_rules({name: found[name].to_numpy(float) for name in FEATURES}, found["label"].to_numpy() == 0, **limits)


def decision(rules: list[Rule], stats: str) -> Column:
    """False where one of the rules covers a row, tried in order, else true."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(F.expr(rule.expression(stats)), F.lit(False))
    return out.otherwise(F.lit(True))


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text", least_words: int = LEAST_WORDS,
          most_repeated: int = MOST_REPEATED) -> DataFrame:
    """``docs`` with a struct ``verdict``: the counts in ``COUNTS``, ``base_failed`` and ``kept``.

    A document fails the fixed limits if it has fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them lie in repeated 8-word windows.  It is kept if it passes them
    and no rule covers it.  An input column named ``verdict`` is replaced; null texts fail.
    """
    docs = docs.drop("verdict")
    stats = unused(docs, "_stats")
    failed = F.expr(FAILED.format(s=stats, least_words=least_words, most_repeated=most_repeated))
    return (docs.withColumn(stats, statistics(F.col(text_col)))
            .select(*docs.columns, F.struct(f"{stats}.*", failed.alias("base_failed"), (~failed & decision(rules, stats)).alias("kept")).alias("verdict")))


def keep_good(docs: DataFrame, rules: list[Rule], text_col: str = "text", **limits) -> DataFrame:
    """The documents that are kept, with the columns of ``docs``."""
    judged = judge(docs, rules, text_col, **limits)
    return judged.where("verdict.kept").select(*docs.columns)
