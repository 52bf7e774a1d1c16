"""Byte-level BPE encoding and decoding of a text column.

Texts are cut into pieces as this split pattern does, but without a regular
expression engine:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point gets a class from a lookup array. A class acts on the state of
a small automaton as a function from states to states. Composing functions is
associative, so the states of all positions come from one prefix scan that runs
over many blocks of the text at once. A piece is then merged pair by pair by
the ranks of the vocabulary, once for each distinct piece of a cache.

Edge cases: a null text counts as empty and has no tokens; an unbroken run of
any length is one piece and takes time in proportion to n log n; repeated rows
are encoded alike and kept; columns with the names of output columns are
replaced.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from attrhouse.llm.batches import add_columns, binary, ranges, utf8

#: Distinct pieces whose tokens a task remembers; beyond that it starts anew.
CACHED_PIECES = 300_000
#: Longer pieces (bytes) are merged but not remembered.
CACHED_LENGTH = 64

# Classes of code points; the last five depend on what follows in the same text.
LETTER, NUMBER, OTHER, SPACE, JOINING_SPACE, LAST_SPACE, SUFFIX_2, SUFFIX_3 = range(8)
# States after a code point: what may continue the piece it belongs to.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)

_RUN = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}
_BLOCK = 256


def _step(state: int, kind: int) -> tuple[int, bool]:
    """State after a code point of a class, and whether a piece starts at it."""
    if state in (TWO_LEFT, ONE_LEFT):  # inside 're, 's and so on
        return (ONE_LEFT if state == TWO_LEFT else FREE), False
    if kind == SPACE:  # another white space or the end follows
        return IN_SPACES, state != IN_SPACES
    if kind == JOINING_SPACE:  # a blank that belongs to the piece after it
        return AFTER_SPACE, True
    if kind == LAST_SPACE:
        return FREE, True
    if kind in (SUFFIX_2, SUFFIX_3):
        if state not in (IN_OTHERS, AFTER_SPACE):
            return (ONE_LEFT if kind == SUFFIX_2 else TWO_LEFT), True
        kind = OTHER
    return _RUN[kind], state not in (_RUN[kind], AFTER_SPACE)


def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All state functions that sequences of classes can act as: the function of
    each class, the same for the first code point of a text, the composition
    table and the states each function maps to."""
    of_class = [tuple(_step(s, k)[0] for s in range(8)) for k in range(8)]
    first = [(f[FREE],) * 8 for f in of_class]
    known = {tuple(range(8)): 0}
    for f in of_class + first:
        known.setdefault(f, len(known))
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in of_class + first:
            for h in (tuple(g[s] for s in f), tuple(f[s] for s in g)):
                if h not in known:
                    known[h] = len(known)
                    todo.append(h)
    table = np.array([[known[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    return (np.array([known[f] for f in of_class], np.uint16), np.array([known[f] for f in first], np.uint16),
            table, np.array(list(known), np.uint8))


_OF_CLASS, _FIRST, _COMPOSED, _STATES = _functions()
_STARTS = np.array([[_step(s, k)[1] for k in range(8)] for s in range(8)])


def _scan(functions: np.ndarray) -> np.ndarray:
    """Composition of each prefix of a sequence of functions."""
    if len(functions) <= 1:
        return functions
    rows = -(-len(functions) // _BLOCK)
    blocks = np.zeros(rows * _BLOCK, np.uint16)
    blocks[:len(functions)] = functions
    blocks = blocks.reshape(rows, _BLOCK).T.copy()
    flat, size = _COMPOSED.ravel(), len(_COMPOSED)
    for k in range(1, _BLOCK):
        blocks[k] = flat[blocks[k - 1].astype(np.int32) * size + blocks[k]]
    if rows > 1:
        before = _scan(blocks[-1, :-1].copy())
        blocks[:, 1:] = flat[before.astype(np.int32) * size + blocks[:, 1:]]
    return blocks.T.reshape(-1)[:len(functions)]


class Tokenizer:
    """Vocabulary of byte strings by rank, with the code point classes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        one_byte = {bytes([b]): b for b in range(256)}
        points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.classes = np.full(0x110000, OTHER, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
            # the library's own Unicode tables decide, so that new letters agree with it
            matches = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=one_byte, special_tokens={})
            found = bytes(matches.encode_ordinary(points)).decode()
            self.classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Reads lines of a base64 byte string and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})

    def __getstate__(self):
        return {"ranks": self.ranks, "classes": self.classes}

    @cached_property
    def vocabulary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all tokens, and where each id's bytes start and how many they are."""
        starts, lengths = np.zeros((2, max(self.ranks.values()) + 1), np.int64)
        at = 0
        for piece, rank in self.ranks.items():
            starts[rank], lengths[rank] = at, len(piece)
            at += len(piece)
        return np.frombuffer(b"".join(self.ranks), np.uint8), starts, lengths

    def piece_starts(self, points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Positions at which pieces start, in code points of texts laid end to
        end; ``text_starts`` has the first position of each nonempty text."""
        kinds = self.classes[points]
        ends = np.append(text_starts[1:], len(points)) - 1
        space = kinds == SPACE
        follows = np.append(~space[1:], False)  # text other than white space follows
        follows[ends] = False
        kinds[space & follows] = LAST_SPACE
        kinds[follows & (points == 0x20)] = JOINING_SPACE
        quotes = np.flatnonzero(points == 0x27)
        if len(quotes):
            text_end = ends[np.searchsorted(text_starts, quotes, "right") - 1]
            one, two = (np.where(quotes + k <= text_end, points[np.minimum(quotes + k, len(points) - 1)], 0)
                        for k in (1, 2))
            kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SUFFIX_2
            pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
            kinds[quotes[np.logical_or.reduce(pairs)]] = SUFFIX_3
        functions = _OF_CLASS[kinds]
        functions[text_starts] = _FIRST[kinds[text_starts]]
        after = _STATES[_scan(functions), FREE]
        before = np.append(np.uint8(FREE), after[:-1])
        before[text_starts] = FREE
        return np.flatnonzero(_STARTS[before, kinds])

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the adjacent pair of lowest rank is joined,
        the leftmost first, until no pair is in the vocabulary."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        size = len(piece)
        end = list(range(1, size + 1))  # of the part that starts here
        before = list(range(-1, size - 1))
        heap = [(r, k, k + 2) for k in range(size - 1) if (r := ranks.get(piece[k:k + 2])) is not None]
        heapq.heapify(heap)
        alive = bytearray(b"\1") * size
        while heap:
            _, k, stop = heapq.heappop(heap)
            middle = end[k]
            if not alive[k] or middle >= size or end[middle] != stop:
                continue
            alive[middle], end[k] = 0, stop
            if stop < size:
                before[stop] = k
                if (r := ranks.get(piece[k:end[stop]])) is not None:
                    heapq.heappush(heap, (r, k, end[stop]))
            if (left := before[k]) >= 0 and (r := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(heap, (r, left, stop))
        out, k = [], 0
        while k < size:
            out.append(ranks[piece[k:end[k]]])
            k = end[k]
        return out

    @cached_property
    def cache(self) -> PieceCache:
        return PieceCache(self)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as UTF-8 bytes with row bounds, and each row's bounds in them."""
        text = data.tobytes().decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        leading = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte
        rows = leading[bounds]
        cuts = self.piece_starts(points, np.unique(rows[:-1][np.diff(rows) > 0]))
        at = cuts.tolist()
        ids, lengths = self.cache.lookup([text[a:b] for a, b in zip(at, [*at[1:], len(text)])])
        return ids, np.append(0, np.cumsum(lengths))[np.searchsorted(cuts, rows)]


class PieceCache(dict):
    """Pieces seen by a task, each with its place among the remembered tokens."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.tokens, self.bounds = array("I"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        data = piece.encode()
        self.tokens.extend(self.tokenizer.merge(data))
        self.bounds.append(len(self.tokens))
        place = len(self.bounds) - 2
        if len(data) <= CACHED_LENGTH:
            self[piece] = place
        return place

    def lookup(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces, and how many each has."""
        if len(self.bounds) > CACHED_PIECES:
            self.clear()
            self.tokens, self.bounds = array("I"), array("q", [0])
        places = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        bounds = np.array(self.bounds, np.int64)
        lengths = np.diff(bounds)[places]
        return np.array(self.tokens, np.uint32)[ranges(bounds[places], lengths)], lengths


def share(df: DataFrame, tokenizer: Tokenizer):
    """The tokenizer (a few MB, fixed by its vocabulary) on all executors."""
    return df.sparkSession.sparkContext.broadcast(tokenizer)


def encode(df: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit integers)
    and ``token_ends`` (in the same form, the end of each token in the text's UTF-8 bytes)."""
    shared = share(df, tokenizer)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        known = shared.value
        ids, bounds = known.encode(*utf8(part.column(part.schema.get_field_index(text))))
        ends = np.append(0, np.cumsum(known.vocabulary[2][ids]))
        ends = (ends[1:] - np.repeat(ends[bounds[:-1]], np.diff(bounds))).astype("<u4")
        return [pa.array(np.diff(bounds)), binary(ids.astype("<u4"), bounds * 4), binary(ends, bounds * 4)]

    return add_columns(df, text, StructType([
        StructField("n_tokens", LongType()), StructField("token_ids", BinaryType()),
        StructField("token_ends", BinaryType())]), compute)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Adds ``decoded``, the bytes that the columns of ``encode`` stand for."""
    shared = share(df, tokenizer)

    def column(part: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8(part.column(part.schema.get_field_index(name)))
        return data.view("<u4"), bounds // 4

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        data, starts, lengths = shared.value.vocabulary
        (ids, bounds), (ends, _) = column(part, "token_ids"), column(part, "token_ends")
        rows = np.zeros(len(bounds), np.int64)  # bytes of each text: the end of its last token
        filled = np.diff(bounds) > 0
        rows[1:][filled] = ends[bounds[1:][filled] - 1]
        return [binary(data[ranges(starts[ids], lengths[ids])], np.cumsum(rows))]

    return add_columns(df, "token_ids", StructType([StructField("decoded", BinaryType())]), compute)


def round_trip_digests(df: DataFrame, tokenizer: Tokenizer, keys: Iterable[str]) -> DataFrame:
    """Digests of the ids of every text and of the bytes that they decode to."""
    return decode(encode(df, tokenizer), tokenizer).select(
        *keys, "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
