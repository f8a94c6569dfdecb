"""Byte-level BPE as a finite-state transducer, and its inverse.

A text is encoded piece by piece, as a split pattern cuts it.  Within a piece, every prefix has one
encoding, and a sequence of tokens is an encoding exactly if each two neighbours are: merging the
bytes of both gives the two tokens again.  So the encoding of a prefix is the encoding of a shorter
prefix and one token that may follow it.

A state of the transducer holds the prefixes that a token could still continue from: the last token
of each, and the bytes read since.  A transition says which token ends at the byte.  A token is
written as soon as the encodings of all these prefixes agree on it; they differ only in the last
bytes.  States and transitions are made when a text first needs them and kept for the rest of the
task.  Short pieces step side by side through arrays of the known transitions.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import sys
import types
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Contractions, then letters, digits and other signs with a space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START = -1
_NEVER = 1 << 40
_LOW = (1 << 32) - 1  # two numbers are kept as one: high << 32 | low


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line with a token in base64 and its rank, for each token."""
    with open(path, "rb") as lines:
        return lines.read()


def tokens(ranks: bytes) -> dict[int, bytes]:
    """The bytes of each token by its rank."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


class Transducer:
    """Encodes pieces of bytes by the ranks of a vocabulary that holds every single byte.

    At most ``most`` states are kept; beyond that they start anew.
    """

    def __init__(self, ranks: bytes, most: int = 250_000):
        self.token = tokens(ranks)
        self.rank = {token: rank for rank, token in self.token.items()}
        self.size = np.zeros(max(self.token) + 1, np.int64)
        self.size[list(self.token)] = list(map(len, self.token.values()))
        self.child: dict[int, int] = {}  # the tree of all tokens, by node and byte
        self.ends, self.depth, self.inner = [-1], [0], {0}  # the token that ends at a node, its length, and nodes with children
        for rank, token in self.token.items():
            node = 0
            for byte in token:
                self.inner.add(node)
                below = self.child.setdefault(node << 8 | byte, len(self.ends))
                if below == len(self.ends):
                    self.ends.append(-1)
                    self.depth.append(self.depth[node] + 1)
                node = below
            self.ends[node] = rank
        self.most = most
        self.left: dict[int, list] = {}
        self.right: dict[int, list] = {}
        self.fits: dict[int, bool] = {}  # by two tokens
        self._forget()

    def _forget(self) -> None:
        self.fits.clear()
        self.states = [(START << 32,)]  # of each prefix: its last token, and the node of the bytes since
        self.number = {self.states[0]: 0}
        self.moves: dict[int, int] = {}  # by state and byte: the next state, and the token that ends here
        self.known = self.known_moves = np.zeros(0, np.int64)

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes the token: what lower-ranked merges leave of it."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.rank.get(parts[i] + parts[i + 1], _NEVER))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that touch one edge of a token while it is merged, and the merge that ends each."""
        known = (self.left, self.right)[side]
        if rank not in known:
            part, ends, out = self.token[rank], _NEVER, []
            while True:
                out.append((part, ends))
                if len(part) == 1:
                    break
                ends = self.rank[part]
                part = self._halves(part)[side]
            known[rank] = out
        return known[rank]

    def follows(self, a: int, b: int) -> bool:
        """Whether token b may come right after a: no merge across the seam comes before their own.

        Of equal merges the leftmost is first, so the one inside a wins and the one inside b loses.
        """
        rank, starts = self.rank, self._edge(b, 0)
        for x, x_ends in self._edge(a, 1) if a != START else ():
            for y, y_ends in starts:
                seam = rank.get(x + y)
                if seam is not None and seam < x_ends and seam <= y_ends:
                    return False
        return True

    def _step(self, key: int) -> int:
        """Makes the transition for a state and a byte."""
        after, whole, byte = [], -1, key & 255
        for prefix in self.states[key >> 8]:
            node = self.child.get((prefix & _LOW) << 8 | byte)
            if node is None:
                continue
            rank = self.ends[node]
            if whole < 0 <= rank:
                pair = prefix & ~_LOW | rank
                fits = self.fits.get(pair)
                if fits is None:
                    fits = self.fits[pair] = self.follows(prefix >> 32, rank)
                if fits:
                    whole = rank
            if node in self.inner:
                after.append(prefix & ~_LOW | node)
        state = (*after, whole << 32)
        number = self.number.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self.moves[key] = made = number << 32 | whole
        return made

    def encode(self, piece: bytes, block: int = 4096) -> Iterator[int]:
        """The tokens of one piece, however long; what is certain is written after each block."""
        if len(self.states) > self.most:
            self._forget()
        state, last, moves = 0, [], self.moves
        for start in range(0, len(piece), block):
            for byte in piece[start:start + block]:
                move = moves.get(state << 8 | byte) or self._step(state << 8 | byte)
                state = move >> 32
                last.append(move & _LOW)
            ends = {len(last)}
            if start + block < len(piece):
                ends |= {len(last) - self.depth[prefix & _LOW] for prefix in self.states[state]}
            while len(ends) > 1:  # back to where all encodings agree
                ends.remove(end := max(ends))
                ends.add(end - len(self.token[last[end - 1]]))
            sure, out = ends.pop(), []
            at = sure
            while at:
                out.append(last[at - 1])
                at -= len(self.token[out[-1]])
            yield from reversed(out)
            del last[:sure]

    def _next(self, keys: np.ndarray) -> np.ndarray:
        """The transitions for states and bytes."""
        at = np.searchsorted(self.known, keys)
        at[at == len(self.known)] = 0
        found = self.known[at] == keys if len(self.known) else np.zeros(len(keys), bool)
        moves = self.known_moves[at] if len(self.known) else np.zeros(len(keys), np.int64)
        new = np.flatnonzero(~found)
        moves[new] = [self.moves.get(key) or self._step(key) for key in keys[new].tolist()]
        return moves

    def encode_all(self, pieces: list[bytes], short: int = 64) -> list[bytes]:
        """The tokens of many pieces as 32-bit numbers; those of at most ``short`` bytes go side by side."""
        if len(self.states) > self.most:
            self._forget()
        if len(self.moves) > 1.1 * len(self.known):
            known, moves = (np.fromiter(x, np.int64, len(self.moves)) for x in (self.moves.keys(), self.moves.values()))
            order = np.argsort(known)
            self.known, self.known_moves = known[order], moves[order]
        few = [piece for piece in pieces if len(piece) <= short]
        text = np.frombuffer(b"".join(few), np.uint8)
        size = np.fromiter(map(len, few), np.int64, len(few))
        ends = np.cumsum(size)
        longest = np.argsort(-size, kind="stable")
        start, left = (ends - size)[longest], np.searchsorted(-size[longest], -np.arange(short))
        state, last = np.zeros(len(few), np.int64), np.zeros(len(text), np.int64)
        for i, n in enumerate(left.tolist()):  # n pieces have more than i bytes
            at = start[:n] + i
            moves = self._next(state[:n] << 8 | text[at])
            state[:n], last[at] = moves >> 32, moves & _LOW
        written, at, start = np.zeros(len(text) + 1, np.int64), ends, ends - size
        while len(at):  # back from the end, a token at a time
            more = at > start
            at, start = at[more], start[more]
            written[at] = 1
            at = at - self.size[last[at - 1]]
        ids, to = last[written[1:] > 0].astype(np.int32).tobytes(), (4 * np.cumsum(written))[np.append(0, ends)].tolist()
        side_by_side = map(ids.__getitem__, map(slice, to, to[1:]))
        return [next(side_by_side) if len(piece) <= short else array("i", self.encode(piece)).tobytes() for piece in pieces]


class _Pieces:
    """Encoded pieces as 32-bit ids, about ``most`` at a time."""

    def __init__(self, coder: Transducer, most: int = 200_000):
        self.coder, self.most = coder, most
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are cut into pieces."""
        if len(self.known) > self.most:
            self.known.clear()
        new = list(set().union(*texts).difference(self.known))
        self.known.update(zip(new, self.coder.encode_all([piece.encode() for piece in new])))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]


def kept_pieces(ranks: bytes) -> _Pieces:
    """The encoded pieces of this process for a vocabulary.

    Python workers run many tasks; what one has learned serves the next.  The functions of this
    module travel by value, anew for each task, so the pieces are kept in a module of their own.
    """
    kept = vars(sys.modules.setdefault("_billwise_bpe", types.ModuleType("_billwise_bpe")))
    name = hashlib.sha256(ranks).hexdigest()
    if name not in kept:
        kept[name] = _Pieces(Transducer(ranks))
    return kept[name]


def encoder(ranks: bytes, split: str = SPLIT, most: int = 1_000_000):
    """A function from texts to their token ids, as 32-bit numbers.

    Texts are cut and encoded together up to ``most`` characters; a longer text is alone.
    """
    pieces, cut = kept_pieces(ranks), regex.compile(split)

    def encode(texts: Iterable[str]) -> list[bytes]:
        out, some, size = [], [], 0
        for text in texts:
            if some and size + len(text) > most:
                out += pieces.encode(some)
                some, size = [], 0
            some.append(cut.findall(text))
            size += len(text)
        return out + pieces.encode(some)

    return encode


def stream_decode(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of bytes that may break off inside a character.

    The decoder's state holds the character's bytes so far; bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(chunk)
    yield machine.decode(b"", True)


def in_parts(make, column: pa.Array, rows: int = 500) -> pa.Array:
    """``make`` of a column, some rows at a time: Python objects take far more memory than Arrow."""
    return pa.concat_arrays([make(column[i:i + rows]) for i in range(0, max(1, len(column)), rows)])


def lists_of_ids(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(x) // 4 for x in encoded])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "i4")))


def _coder(ranks: bytes, split: str):
    """A function from an Arrow column of texts to one of id lists."""
    code = encoder(ranks, split)
    return lambda texts: in_parts(lambda part: lists_of_ids(code(t or "" for t in part.to_pylist())), texts)


def _decoder(token: dict[int, bytes], chunk: int):
    """A function from an Arrow column of id lists to one of texts."""
    def texts(lists: pa.Array) -> pa.Array:
        flat, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
        return pa.array(["".join(stream_decode(b"".join(map(token.__getitem__, flat[i:min(i + chunk, b)].tolist())) for i in range(a, b, chunk)))
                         for a, b in zip(ends, ends[1:])], pa.string())

    return lambda lists: in_parts(texts, lists)


def _without_gc(make, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The collector would search the transducer's tables again and again; they hold no cycles."""
    gc.disable()
    try:
        yield from map(make, batches)
    finally:
        gc.enable()


def encode(spark: SparkSession, text: Column, ranks_path: str, split: str = SPLIT) -> Column:
    """The token ids (``array<int>``) of a text column, without special tokens; a null text has none.

    The rank file is read here and sent to the executors once; its size is that of the vocabulary.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _without_gc(_coder(ranks.value, split), batches)

    return F.arrow_udf(run, "array<int>")(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str, chunk: int = 1 << 16) -> Column:
    """The text of an ``array<int>`` column of token ids, decoded ``chunk`` tokens at a time.

    Null or empty gives an empty text; ids that the vocabulary lacks are an error.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_decoder(tokens(ranks.value), chunk), batches)

    return F.arrow_udf(run, "string")(ids)


def round_trip(spark: SparkSession, text: Column, ranks_path: str, split: str = SPLIT, chunk: int = 1 << 16) -> Column:
    """A struct of the token ids of a text and the text that these ids decode to (``ids, text``).

    The same as ``encode`` and then ``decode``, in one Python process a task instead of two.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code, back = _coder(ranks.value, split), _decoder(kept_pieces(ranks.value).coder.token, chunk)

        def both(texts: pa.Array) -> pa.Array:
            ids = code(texts)
            return pa.StructArray.from_arrays([ids, back(ids)], ["ids", "text"])

        yield from _without_gc(both, batches)

    return F.arrow_udf(run, "ids array<int>, text string").asNondeterministic()(text)
