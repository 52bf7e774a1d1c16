"""Arrow batches of text as numpy arrays, and the frame function that adds
columns computed from them.

Operators that need numpy work on bounded runs of rows: ``text_chunks`` cuts a
batch so that a run holds at most ``CHUNK_BYTES`` of text, or one single longer
row, which keeps a task's memory independent of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 2_000_000


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all values of a string or binary column and the row offsets into
    them; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(ends: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """First row and end of runs of rows with at most ``limit`` bytes, or one
    longer row; ``ends`` has the offset of each row and the total."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last
        first = last


def text_chunks(batch: pa.RecordBatch, name: str) -> Iterator[pa.RecordBatch]:
    """The batch in bounded runs of rows by the bytes of one column."""
    for first, last in runs(utf8(batch.column(batch.schema.get_field_index(name)))[1]):
        yield batch.slice(first, last - first)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices ``start .. start + length - 1`` of each pair, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Column of byte strings cut from one array at the given row bounds."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))]).cast(pa.binary())


def add_columns(df: DataFrame, text: str, fields: StructType,
                compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with new columns that ``compute`` returns for each run of rows.

    Columns of ``df`` whose names clash with new ones (without regard to case)
    are replaced; all others are passed through."""
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, text):
                out = [part.column(part.schema.get_field_index(c)) for c in kept] + compute(part)
                yield pa.RecordBatch.from_arrays(out, names=kept + fields.names)

    return df.mapInArrow(run, StructType([df.schema[c] for c in kept] + list(fields)))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of texts laid end to end, and the first
    word of each row with the total; words lie between ASCII white space."""
    blank = (data == 0x20) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True  # a word never goes on in the next row
    after = np.append(True, blank) | edge
    starts = np.flatnonzero(after[:-1] & ~blank)
    ends = np.flatnonzero((np.append(blank, True) | edge)[1:] & ~blank) + 1
    return starts, ends, np.searchsorted(starts, bounds)


_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same in every process."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` neighbouring words of a row, the number of
    its first word, and the first window of each row with the total."""
    count = np.maximum(0, np.diff(rows) - size + 1)
    first = ranges(rows[:-1], count)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[first + k]
    return mix(out), first, np.append(0, np.cumsum(count))
