"""Personal data in texts, also where it is disguised.

Plain e-mail addresses, IPv4 addresses, card numbers and phone numbers are found in the text as it
is.  Then transducers rewrite disguises (letters and digits of other scripts that look like ASCII,
spelled digits, "at" and "dot" written out) and keep, for every piece they replace, where it stood.
What the same patterns find in the rewritten text is mapped back to the source, and added if a
disguise was part of it.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that starts inside a run of digits would have started with the run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters by the ASCII letters that they look like.
LOOKALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o", "р": "p", "ԛ": "q",
    "ѕ": "s", "ԝ": "w", "х": "x", "у": "y", "ο": "o", "ν": "v", "ι": "i", "α": "a", "ρ": "p", "А": "A", "В": "B",
    "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Υ": "Y", "Χ": "X",
}
#: Full-width forms of the ASCII signs from "!" to "~" follow each other in ASCII's order.
_LOOKALIKE = str.maketrans(LOOKALIKES | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)})
_FOREIGN = re.compile("[" + "".join(LOOKALIKES) + "\uFF01-\uFF5E]")

DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGITS) + ")"
_ANY_DIGIT = rf"(?:\b{_DIGIT}\b|[0-9])"
_ROW = re.compile(rf"{_ANY_DIGIT}(?:[\x20-]{{0,2}}{_ANY_DIGIT})++", re.I)
# A single spelled digit is an ordinary word, and plain digits are no disguise.
_LETTER = re.compile("[a-z]", re.I)
_SPELLED = re.compile(rf"\b{_DIGIT}\b")
_ONE_DIGIT = re.compile(rf"[\x20-]*({_DIGIT}|[0-9])", re.I)
# "at" alone is an ordinary word too, unless the word after it is followed by "dot".
_SIGN = re.compile(r"\x20?[(\[{]\x20?(at|dot)\x20?[)\]}]\x20?|\x20(dot)\x20|\x20(at)\x20(?=[A-Za-z0-9-]{1,63}(?:\x20dot\x20|\x20?[(\[{]\x20?dot\b))", re.I)
_CLOSED_AT = re.compile(r"at\x20?[)\]}]")
_SIGNS = {"at": "@", "dot": "."}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others: every second one from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of plain identifiers by kind (its place in ``KINDS``) and start."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without its disguises, and its pieces: start there, start and end in the source, and
    whether the piece is a replacement.  Other pieces have the same length in both."""
    foreign = not text.isascii() and _FOREIGN.search(text)
    plain = text.translate(_LOOKALIKE) if foreign else text  # one character for one
    small, found = plain.lower(), []
    if _SPELLED.search(small):
        found += [(m.start(), m.end(), DIGITS.get(m[1].lower(), m[1]))
                  for run in _ROW.finditer(plain) if _LETTER.search(run[0])
                  for m in _ONE_DIGIT.finditer(plain, *run.span())]
    if "dot" in small or _CLOSED_AT.search(small):
        found += [(m.start(), m.end(), _SIGNS[m[m.lastindex].lower()]) for m in _SIGN.finditer(plain)]
    parts, pieces, length, done = [], [], 0, 0
    for start, end, new in [*sorted(found), (len(plain), len(plain), "")]:
        for part, a, b, changed in ((plain[done:start], done, start, False), (new, start, end, True)):
            if part:
                parts.append(part)
                pieces.append((length, a, b, changed))
                length += len(part)
        done = end
    return "".join(parts), pieces


def disguised(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` in the source of identifiers that have a disguise in them."""
    undone, pieces = rewrite(text)
    if undone == text:
        return []
    starts, out = [p[0] for p in pieces], []
    for kind, a, b in find(undone):
        first, last = bisect_right(starts, a) - 1, bisect_right(starts, b - 1) - 1
        at, start, _, changed = pieces[first]
        start += 0 if changed else a - at
        at, end, until, changed = pieces[last]
        end = until if changed else end + b - at
        if text[start:end] != undone[a:b]:
            out.append((kind, start, end))
    return out


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, plain, spans`` of every document.

    Both are arrays of ``kind, start, end`` in characters, end exclusive, ordered by kind (email, ip,
    card, phone) and start.  ``plain`` has the undisguised identifiers, which do not overlap within
    a kind; ``spans`` has those and the disguised ones.  Null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, every = [], []
            for text in batch.column(1).to_pylist():
                base = find(text or "")
                plain.append(base)
                every.append(sorted({*base, *disguised(text or "")}))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(
                [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found] for found in side], _SPANS) for side in (plain, every))],
                ["doc_id", "plain", "spans"])

    spans = "array<struct<kind string, start int, end int>>"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, plain {spans}, spans {spans}")


def mask(text: str) -> str:
    """The text with each identifier replaced by its kind; overlapping ones become one."""
    parts, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in {*find(text), *disguised(text)}):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def mask_personal_data(text: Column) -> Column:
    """A text column with personal data replaced by ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``.

    Null stays null.
    """
    return F.arrow_udf(lambda texts: pa.array([t and mask(t) for t in texts.to_pylist()], pa.string()), "string")(text)
