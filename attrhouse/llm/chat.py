"""Conversations as training text with a loss mask over what the assistant says.

A turn is written as ``<turn>role<text>what was said</turn>`` and a line end.
Inside roles and texts every ``<`` and every backslash gets a backslash before
it, so no text can pass for a mark and ``read_turns`` restores it exactly.

The text is put together by columns: numpy computes the length of every
segment of all conversations, their offsets and the place of each byte, and
copies marks and contents into one buffer.

Edge cases: null roles and texts count as empty; rows with equal turn numbers
are ordered by role and text, and repeated rows are kept; rows with a null
conversation id form one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.llm.batches import binary, ranges, runs, utf8

TURN, TEXT, END = b"<turn>", b"<text>", b"</turn>\n"
LEARNED_ROLE = "assistant"
_ESCAPE, _MARK = ord("\\"), ord("<")


def _assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted texts, and the spans (in bytes) of what the assistant says."""
    rows = turns.offsets.to_numpy() - turns.offsets[0].as_py()
    said = turns.flatten()
    (roles, role_ends), (texts, text_ends) = utf8(said.field("role")), utf8(said.field("text"))
    marks = np.frombuffer(TURN + TEXT + END, np.uint8)
    source = np.concatenate([marks, roles, texts])
    starts, lengths = np.zeros((2, len(said), 5), np.int64)
    for k, (start, length) in enumerate((
            (0, len(TURN)), (len(marks) + role_ends[:-1], np.diff(role_ends)), (len(TURN), len(TEXT)),
            (len(marks) + len(roles) + text_ends[:-1], np.diff(text_ends)), (len(TURN + TEXT), len(END)))):
        starts[:, k], lengths[:, k] = start, length
    taken = ranges(starts.ravel(), lengths.ravel())
    plain = source[taken]
    escaped = (taken >= len(marks)) & ((plain == _ESCAPE) | (plain == _MARK))
    place = np.arange(len(plain)) + np.cumsum(escaped)
    out = np.full(len(plain) + int(escaped.sum()), _ESCAPE, np.uint8)
    out[place] = plain
    before = np.append(0, np.cumsum(escaped)) + np.arange(len(plain) + 1)  # output bytes before each plain byte
    bounds = before[np.append(0, np.cumsum(lengths))]  # of all segments
    row_bounds = bounds[rows * 5]
    learned = np.flatnonzero(np.array(said.field("role").to_pylist(), object) == LEARNED_ROLE)
    row_of = np.searchsorted(rows, learned, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(bounds[learned * 5 + 3 + k] - row_bounds[row_of]) for k in (0, 1)],
                                       names=["start", "end"])
    return (binary(out, row_bounds).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, rows), pa.int32()), spans))


def format_conversations(df: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of rows (conv_id, turn, role, text): ``formatted``
    and ``loss_spans``, the byte spans of it that a model should learn."""
    turns = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column(1)
            sizes = utf8(turns.flatten().field("text"))[1][turns.offsets.to_numpy() - turns.offsets[0].as_py()]
            for first, last in runs(sizes):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     *_assemble(pa.concat_arrays([turns.slice(first, last - first)]))],
                    names=["conv_id", "formatted", "loss_spans"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(run, f"conv_id {kind}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")


def _escapes(data: np.ndarray) -> np.ndarray:
    """Which bytes are backslashes that escape the byte after them: every other
    one of a run, from its first."""
    slash = data == _ESCAPE
    at = np.arange(len(data))
    run = np.maximum.accumulate(np.where(slash & ~np.append(False, slash[:-1]), at, 0))
    return slash & ((at - run) % 2 == 0)


def _parse(formatted: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    data, bounds = utf8(formatted)
    escapes = _escapes(data)
    marks = np.flatnonzero((data == _MARK) & ~np.append(False, escapes[:-1])).reshape(-1, 3)
    # each turn is read as role and text, both followed by a line end taken from the end mark
    line_end = np.full(len(marks), len(data))
    starts = np.stack([marks[:, 0] + len(TURN), line_end, marks[:, 1] + len(TEXT), line_end], 1)
    lengths = np.stack([marks[:, 1] - starts[:, 0], np.ones_like(line_end), marks[:, 2] - starts[:, 2],
                        np.ones_like(line_end)], 1)
    source, kept = np.append(data, np.uint8(10)), np.append(~escapes, True)

    def read(starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> pa.Array:
        taken = ranges(starts.ravel(), lengths.ravel())
        left = np.append(0, np.cumsum(kept[taken]))
        return binary(source[taken][kept[taken]], left[np.append(0, np.cumsum(lengths))[rows]])

    turns = np.searchsorted(marks[:, 0], bounds)
    learned = spans.flatten()
    rows = spans.offsets.to_numpy() - spans.offsets[0].as_py()
    first, end = (learned.field(k).to_numpy(zero_copy_only=False) for k in ("start", "end"))
    return [pa.array(np.diff(turns)), read(starts, lengths, turns * 4),
            read(first + np.repeat(bounds[:-1], np.diff(rows)), end - first, rows)]


def read_turns(df: DataFrame) -> DataFrame:
    """Reads formatted conversations back: ``n_turns``; ``turns``, role and text
    of each turn, each followed by a line end; and ``loss_text``, all text under the loss mask."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in runs(utf8(batch.column(1))[1]):
                part = [pa.concat_arrays([c.slice(first, last - first)]) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*part[:2], *_parse(part[1], part[2])],
                                                 names=["conv_id", "formatted", "n_turns", "turns", "loss_text"])

    kind = df.schema["conv_id"].dataType.simpleString()
    return df.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, f"conv_id {kind}, formatted string, n_turns bigint, turns binary, loss_text binary")


def round_trip_digests(df: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted text."""
    return read_turns(format_conversations(df)).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length(F.col("loss_text").cast("string")).cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
