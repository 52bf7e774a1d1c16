"""Token counts that follow edits without encoding the whole text again.

Each document keeps a segment tree. A leaf stands for a run of pieces of the
text that no split rule joins with its neighbours: it starts at a blank after a
visible ASCII character. Inner nodes hold the sums of characters and tokens
below them. An edit is located by the character sums; only the leaves that it
touches, with the neighbour whose boundary it disturbs, are encoded again, and
their new counts are added up along the paths to the root.

Edge cases: a null text counts as empty; edits beyond the end of the text are
cut off there, an edit with a null start or end is skipped and a null
replacement is empty; later edits of a list refer to the text that the earlier
ones left; a text without a blank is a single leaf.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from attrhouse.llm.batches import add_columns, utf8
from attrhouse.llm.byte_bpe import Tokenizer, share

#: Bytes of text that a leaf spans before the next one may start.
LEAF_BYTES = 512

_TREES = [StructField("char_tree", BinaryType()), StructField("token_tree", BinaryType())]


class SumTree:
    """Sums over a fixed number of leaves, in an array where node k has the
    children 2k and 2k + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.size = nodes, len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> SumTree:
        size = 1 << max(0, int(len(leaves) - 1).bit_length())
        nodes = np.zeros(2 * size, np.int64)
        nodes[size:size + len(leaves)] = leaves
        while size > 1:
            nodes[size // 2:size] = nodes[size:2 * size].reshape(-1, 2).sum(1)
            size //= 2
        return cls(nodes)

    @property
    def total(self) -> int:
        return int(self.nodes[1])

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a position, and the position inside it."""
        k, nodes = 1, self.nodes
        while k < self.size:
            k *= 2
            if at >= nodes[k]:
                at -= int(nodes[k])
                k += 1
        return k - self.size, at

    def put(self, leaf: int, value: int) -> None:
        k = leaf + self.size
        change = value - int(self.nodes[k])
        while k and change:
            self.nodes[k] += change
            k //= 2


def _leaf_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte bounds of all leaves of texts laid end to end, those of the rows among them."""
    safe = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)) + 1
    row = np.searchsorted(bounds, safe, "right") - 1
    slot = (safe - bounds[row]) // LEAF_BYTES
    first = np.append(True, (np.diff(slot) != 0) | (np.diff(row) != 0))[:len(safe)]
    return np.unique(np.concatenate([safe[first & (slot > 0)], bounds]))


def build_trees(df: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Adds ``n_tokens`` and the trees ``char_tree`` and ``token_tree`` of every text."""
    shared = share(df, tokenizer)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        data, bounds = utf8(part.column(part.schema.get_field_index(text)))
        leaves = _leaf_bounds(data, bounds)
        tokens = np.diff(shared.value.encode(data, leaves)[1])
        chars = np.diff(np.append(0, np.cumsum((data & 0xC0) != 0x80))[leaves])
        rows = np.searchsorted(leaves, bounds)
        trees = [[SumTree.over(x[a:b]) for a, b in zip(rows, rows[1:])] for x in (chars, tokens)]
        return [pa.array([t.total for t in trees[1]], pa.int64()),
                *(pa.array([t.nodes.tobytes() for t in x], pa.binary()) for x in trees)]

    return add_columns(df, text, StructType([StructField("n_tokens", LongType()), *_TREES]), compute)


def _edit(text: str, chars: SumTree, edits: list[dict]) -> tuple[str, set[int]]:
    """The edited text, and the leaves whose tokens must be counted anew."""
    stale: set[int] = set()
    for e in edits:
        if e is None or e["start"] is None or e["end"] is None:
            continue
        start = min(max(0, e["start"]), len(text))
        end = min(max(start, e["end"]), len(text))
        new = e["text"] or ""
        first, _ = chars.find(max(0, start - 1))  # the character before decides about the leaf's boundary
        last, _ = chars.find(min(end, max(0, len(text) - 1)))
        total = sum(int(chars.nodes[chars.size + k]) for k in range(first, last + 1)) + len(new) - (end - start)
        for k in range(first, last + 1):
            chars.put(k, total if k == first else 0)
        stale.update(range(first, last + 1))
        text = text[:start] + new + text[end:]
    return text, stale


def apply_edits(df: DataFrame, tokenizer: Tokenizer, text: str = "text", edits: str = "edits") -> DataFrame:
    """Applies a column of edit lists (start, end, text; in characters) to texts
    that have trees.  Text, trees and ``n_tokens`` are brought up to date;
    ``encoded_chars`` says how much text had to be encoded for it."""
    shared = share(df, tokenizer)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        column = lambda name: part.column(part.schema.get_field_index(name)).to_pylist()
        texts, trees, regions, places = [], [], [], []
        for row, (t, c, n, e) in enumerate(zip(column(text), column("char_tree"), column("token_tree"), column(edits))):
            chars, tokens = (SumTree(np.frombuffer(x, np.int64).copy()) for x in (c, n))
            new, stale = _edit(t or "", chars, e or [])
            for leaf in sorted(stale):
                size = int(chars.nodes[chars.size + leaf])
                if leaf - 1 not in stale:  # stale neighbours are one region, counted in its first leaf
                    start = _start(chars, leaf)
                    regions.append([start, start + size])
                    places.append((row, leaf))
                else:
                    regions[-1][1] += size
                    tokens.put(leaf, 0)
            texts.append(new)
            trees.append((chars, tokens))
        parts = [texts[row][a:b] for (row, _), (a, b) in zip(places, regions)]
        counts = np.diff(shared.value.encode(*utf8(pa.array(parts, pa.large_string())))[1]) if parts else []
        encoded = np.zeros(len(texts), np.int64)
        for (row, leaf), n, x in zip(places, counts, parts):
            trees[row][1].put(leaf, int(n))
            encoded[row] += len(x)
        return [pa.array(texts, pa.string()), pa.array([t.total for _, t in trees], pa.int64()),
                *(pa.array([t[k].nodes.tobytes() for t in trees], pa.binary()) for k in (0, 1)), pa.array(encoded)]

    return add_columns(df, text, StructType([
        StructField(text, StringType()), StructField("n_tokens", LongType()), *_TREES,
        StructField("encoded_chars", LongType())]), compute)


def _start(chars: SumTree, leaf: int) -> int:
    """Characters before a leaf, from the sums left of its path to the root."""
    k, before = leaf + chars.size, 0
    while k > 1:
        if k % 2:
            before += int(chars.nodes[k - 1])
        k //= 2
    return before
