"""Word sequences that occur together far more often than their parts would lead one to expect.

Counts come from suffix trees that are cut off below the longest phrase and never exist as a whole.
A first pass measures how many suffixes start with the words of each hash cell.  Cells are then
grouped so that the suffixes of a group fit into a memory budget; a cell that exceeds it alone is parted
by the second word, and by the third if need be.  The second pass sends every suffix to its group,
already counted within a block of text, and each group builds its subtree independently.  The count of a
phrase is the sum of the leaves below it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.stored import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
WORDS = 3
_END = b"\xff"  # the end of a piece; no byte of UTF-8
_PLAIN = bytes(255 if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
_BITS = 21
_BLOCK = 4 << 20  # bytes of text; its words take many times as much of a task's memory
_MOST_TASKS = 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of blocks of text of some megabytes; pieces of text are parted by ``_END``."""
    def words(texts: list[bytes]) -> list[bytes]:
        return _END.join([*texts, b""]).translate(_PLAIN).replace(_END, b" \xff ").split()

    waiting: dict[str, list] = {}
    size = dict.fromkeys(waiting, 0)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            waiting.setdefault(lang, []).append(text.as_py())
            size[lang] = size.get(lang, 0) + len(waiting[lang][-1])
            if size[lang] >= _BLOCK:
                yield lang, words(waiting.pop(lang))
                size[lang] = 0
    for lang, texts in waiting.items():
        yield lang, words(texts)


def _coded(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes as a matrix of word numbers (0: none), the words by number, and their hashes."""
    codes, known = pd.factorize(np.array([_END, *words, _END, _END], object))
    suffixes = np.stack([codes[1 + i:len(codes) - 2 + i] for i in range(WORDS)])
    suffixes = suffixes[:, suffixes[0] > 0]
    suffixes[2, suffixes[1] == 0] = 0
    salt = xxhash.xxh64_intdigest(lang.encode())
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(w, salt) for w in known]), np.uint64)
    return suffixes, known, hashes


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    both = (first * _MIX ^ (first >> np.uint64(31))) + second
    return (both ^ (both >> np.uint64(29))) * _MIX


def _cell(hashes: np.ndarray, cells: int) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint64(32)).astype(np.int64) % cells


@dataclass(frozen=True)
class Groups:
    """The group of each cell of first words (-1: parted) and of first pairs, and over how many groups
    the third words of a pair cell are spread.  Groups from ``pairs`` on hold parts of first words, those
    from ``thirds`` on also parts of pairs; there are ``total``."""

    by_word: np.ndarray
    by_pair: np.ndarray
    spread: np.ndarray
    pairs: int
    thirds: int
    total: int

    def of(self, suffixes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        first, second, third = (hashes[s] for s in suffixes)
        group = self.by_word[_cell(first, len(self.by_word))]
        parted = np.flatnonzero(group < 0)
        pair = _mixed(first[parted], second[parted])
        cell = _cell(pair, len(self.by_pair))
        group[parted] = self.by_pair[cell] + _cell(_mixed(pair, third[parted]), 1 << 31) % self.spread[cell]
        return group


def grouped(words: np.ndarray, pairs: np.ndarray, budget: int) -> Groups:
    """Fills groups with cells, given the number of suffixes in each, up to ``budget`` suffixes."""
    def fill(sizes: np.ndarray, first: int) -> tuple[np.ndarray, int]:
        found, group, filled = np.full(len(sizes), -1), first, 0
        for cell in np.flatnonzero(sizes <= budget).tolist():
            if filled + sizes[cell] > budget:
                group, filled = group + 1, 0
            found[cell] = group
            filled += sizes[cell]
        return found, group + 1

    by_word, n_words = fill(words, 0)
    by_pair, n_pairs = fill(pairs, n_words)
    spread = np.maximum(1, -(-pairs // budget))
    large = by_pair < 0
    by_pair[large] = n_pairs + np.cumsum(spread[large]) - spread[large]
    return Groups(by_word, by_pair, spread, n_words, n_pairs, n_pairs + int(spread[large].sum()))


def _sizes(texts: DataFrame, cells: int) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Words by language, and suffixes in each cell of first words and of first pairs."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sizes = {}, np.zeros(2 * cells, np.int64)
        for lang, words in _blocks(batches):
            suffixes, _, hashes = _coded(lang, words)
            total[lang] = total.get(lang, 0) + suffixes.shape[1]
            first, second = hashes[suffixes[0]], hashes[suffixes[1]]
            sizes += np.bincount(np.concatenate([_cell(first, cells), _cell(_mixed(first, second), cells) + cells]), minlength=2 * cells)
        full = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array([None] * len(full) + list(total), pa.string()), pa.array(full.tolist() + [None] * len(total), pa.int64()),
                                          pa.array(sizes[full].tolist() + list(total.values()), pa.int64())], ["lang", "cell", "n"])

    found = texts.mapInArrow(measure, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).collect()
    sizes = np.zeros(2 * cells, np.int64)
    for r in found:
        if r.cell is not None:
            sizes[r.cell] = r.n
    return {r.lang: r.n for r in found if r.cell is None}, sizes[:cells], sizes[cells:]


_PARTS = {"group": pa.int64(), "lang": pa.string(), "words": pa.binary(), "suffixes": pa.binary(), "counts": pa.binary()}


def _dealt(texts: DataFrame, groups: Groups) -> DataFrame:
    """The counted suffixes of each block of text, packed for each group."""
    def parts(lang: str, suffixes: np.ndarray, known: np.ndarray, hashes: np.ndarray) -> Iterator[tuple]:
        if len(known) > 1 << _BITS and suffixes.shape[1] > 1:  # too many words for one number a suffix
            half = suffixes.shape[1] // 2
            for part in (suffixes[:, :half], suffixes[:, half:]):
                used = np.union1d(0, part)
                yield from parts(lang, np.searchsorted(used, part), known[used], hashes[used])
            return
        keys, counts = np.unique((suffixes[0] << 2 * _BITS) | (suffixes[1] << _BITS) | suffixes[2], return_counts=True)
        distinct = np.stack([keys >> 2 * _BITS, keys >> _BITS & (1 << _BITS) - 1, keys & (1 << _BITS) - 1])
        group = groups.of(distinct, hashes)
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        for at in np.split(order, starts[1:]) if len(order) else []:
            used = np.union1d(0, distinct[:, at])
            yield (int(group[at[0]]), lang, b"\n".join(known[used[1:]]), np.searchsorted(used, distinct[:, at]).astype(np.int32).tobytes(),
                   counts[at].astype(np.int32).tobytes())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _blocks(batches):
            found = list(parts(lang, *_coded(lang, words)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _PARTS.values())], list(_PARTS))

    return texts.mapInArrow(deal, "group long, lang string, words binary, suffixes binary, counts binary")


def subtree_counts(parts: list[tuple[bytes, bytes, bytes]], least: tuple[int, int, int]) -> Iterator[tuple[bytes, int, int]]:
    """Phrase, number of words and count of each node of a subtree that has ``least`` suffixes for its depth."""
    lists = [words.split(b"\n") for words, *_ in parts]
    codes, known = pd.factorize(np.array([w for words in lists for w in words], object))
    ends = np.cumsum([len(words) for words in lists])
    suffixes = np.concatenate([np.concatenate(([0], codes[end - len(words):end] + 1))[np.frombuffer(s, np.int32).reshape(WORDS, -1)]
                               for (_, s, _), words, end in zip(parts, lists, ends)], axis=1)
    counts = np.concatenate([np.frombuffer(c, np.int32) for *_, c in parts]).astype(np.int64)
    width = len(known) + 1
    pairs, pair = np.unique(suffixes[0] * width + suffixes[1], return_inverse=True)
    keys = pair * width + suffixes[2]
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    leaves, leaf = np.add.reduceat(counts[order], first), keys[order][first]
    by_pair = np.bincount(leaf // width, leaves, len(pairs)).astype(np.int64)
    by_word = np.bincount(pairs // width, by_pair, width).astype(np.int64)
    for at in np.flatnonzero(by_word >= max(1, least[0])).tolist():
        yield known[at - 1], 1, int(by_word[at])
    for at in np.flatnonzero((by_pair >= least[1]) & (pairs % width > 0)).tolist():
        yield b" ".join((known[pairs[at] // width - 1], known[pairs[at] % width - 1])), 2, int(by_pair[at])
    for at in np.flatnonzero((leaves >= least[2]) & (leaf % width > 0)).tolist():
        two = pairs[leaf[at] // width]
        yield b" ".join((known[two // width - 1], known[two % width - 1], known[leaf[at] % width - 1])), 3, int(leaves[at])


def _counted(dealt: DataFrame, groups: Groups, least: int) -> DataFrame:
    """``lang, phrase, words, f`` of all phrases with at least ``least`` occurrences."""
    pairs, thirds = groups.pairs, groups.thirds

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tree(key: tuple, parts: list) -> pa.RecordBatch:
            # Counts of what lies in several groups are summed later, so even small ones matter.
            group, lang = key
            found = list(subtree_counts(parts, (1 if group >= pairs else least, 1 if group >= thirds else least, least)))
            phrase, words, f = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(phrase, pa.binary()), pa.array(words, pa.int32()),
                                               pa.array(f, pa.int64())], ["lang", "phrase", "words", "f"])

        current, parts = None, []
        for batch in batches:
            for group, lang, *part in zip(*(c.to_pylist() for c in batch.columns)):
                if (group, lang) != current and parts:
                    yield tree(current, parts)
                    parts = []
                current = group, lang
                parts.append(tuple(part))
        if parts:
            yield tree(current, parts)

    # About one group a task, so that memory holds one whatever the size of the corpus.
    tasks = min(_MOST_TASKS, max(groups.total, int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    trees = dealt.repartition(tasks, "group").sortWithinPartitions("group", "lang").mapInArrow(build, "lang string, phrase binary, words int, f long")
    return (trees.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def phrase_counts(docs: DataFrame, least: int = 10, budget: int = 2_000_000, cells: int = 1 << 14,
                  text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, dict[str, int]]:
    """``lang, phrase, words, f`` of all phrases of one to three words that occur ``least`` times or more in
    a language, and the number of words of each language.

    A-Z count as lower case.  Phrases do not reach over ``. , ; : ! ?`` or line ends; words are parted by
    spaces and tabs.  A null text is empty, a null language ``und``.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    total, words, pairs = _sizes(texts, cells)
    groups = grouped(words, pairs, budget)
    return stored(_counted(_dealt(texts, groups), groups, least), "phrases"), total


def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2_000, **options) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by how much their words belong together.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a`` times, its parts before and
    after a cut ``l`` and ``r`` times, and the language has ``n`` words.  The score is a million times
    a * a / (l * r), rounded down, for the cut where it is lowest, the first on a tie.  A phrase is left
    out if a longer one that contains it has at least ``share`` percent of its occurrences.  Equal scores
    are ranked by ``a``, then by the phrase.
    """
    counts, total = phrase_counts(docs, least, **options)
    long = counts.where("words > 1")
    word = F.split("phrase", " ")

    def part(start: int, n) -> F.Column:
        return F.array_join(F.slice(word, start, n), " ")

    cuts = long.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("head"), F.array_join(F.slice(word, F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("tail"))
    heads, tails = (counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f)) for name, f in (("head", "l"), ("tail", "r")))
    exact = F.expr("CAST(1000000 * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) AS DECIMAL(38,0)) div CAST(CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)) AS DECIMAL(38,0))")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("best")))
    inner = long.where("words > 2").select("lang", "f", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"))
    inside = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    sizes = docs.sparkSession.createDataFrame(list(total.items()), "lang string, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
