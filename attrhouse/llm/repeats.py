"""Removal of long passages that occur more than once in a corpus.

Every byte goes that lies in a string of ``LENGTH`` bytes which also starts
somewhere else, in the same or another document.

Fingerprints come first: of every ``LENGTH`` bytes the 50-byte substring with the
smallest hash is an anchor, so equal strings have an equal anchor at the same
place.  The surroundings of each anchor are told apart by a hash, and equal ones are put
together.  Only if an anchor has different ones, one text of each kind is read again; they
are indexed by their Burrows-Wheeler transform.  The length of the longest match of a position
with its lexicographic neighbour has to be found only where a run of the transform
begins: inside a run it is that of the position before, less one.  Both
neighbours with a match of ``LENGTH`` bytes or more are marked.  An anchor with more
than ``INDEX_BYTES`` of different surroundings, as a passage quoted everywhere has,
is not indexed: hashes of all strings of ``LENGTH`` bytes around it are counted, which
spreads over all tasks.

Edge cases: null, empty and shorter texts have nothing to remove; repeated rows
with different ids repeat each other, and so do rows that share id and text; rows with a
null ``doc_id`` have nothing to remove; extra columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from attrhouse.llm.batches import add_columns, binary, mix, ranges, span_hashes, text_chunks, utf8

LENGTH, ANCHOR = 400, 50
#: Bytes of surroundings that are indexed at once; strings around anchors with more are counted.
INDEX_BYTES = 1_000_000
_REACH = LENGTH - ANCHOR
#: Bytes by which suffixes are ordered at first.
_WORD = 4

_FOUND = "_repeated_spans"
_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def _anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of all anchors of texts laid end to end."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(data, at, at + ANCHOR)
    # the place breaks ties of the upper bits, so the minimum tells where it is
    keys = (hashes & ~np.uint64((1 << 32) - 1)) | at.astype(np.uint64)
    size = _REACH + 1
    padded = np.append(keys, np.full(-len(keys) % size, np.iinfo(np.uint64).max)).reshape(-1, size)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    starts = ranges(bounds[:-1], np.maximum(0, np.diff(bounds) - LENGTH + 1))
    lowest = np.minimum(behind[starts], ahead[starts + _REACH])
    places = np.unique(lowest & np.uint64((1 << 32) - 1)).astype(np.int64)
    return places, hashes[places].view(np.int64)


def _list(rows: np.ndarray, *columns: tuple[str, np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(c) for _, c in columns], names=[n for n, _ in columns]))


def _find_regions(part: pa.RecordBatch) -> list[pa.Array]:
    """Surroundings of the anchors of each text; those of one anchor that overlap are one region."""
    data, bounds = utf8(part.column(part.schema.get_field_index("text")))
    places, hashes = _anchors(data, bounds)
    row = np.searchsorted(bounds, places, "right") - 1
    order = np.lexsort((places, hashes, row))
    places, hashes, row = places[order], hashes[order], row[order]
    apart = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]) | (np.diff(places) > _REACH + LENGTH)
    first = np.flatnonzero(np.append(True, apart)[:len(places)])
    last = np.append(first[1:], len(places))[:len(first)] - 1
    row, anchor = row[first], hashes[first]
    start, end = np.maximum(bounds[row], places[first] - _REACH), np.minimum(bounds[row + 1], places[last] + LENGTH)
    content = mix(span_hashes(data, start, end) + (end - start).astype(np.uint64)).view(np.int64)
    return [_list(np.searchsorted(row, np.arange(part.num_rows + 1)), ("anchor", anchor), ("start", start - bounds[row]), ("size", end - start),
                  ("content", content), ("periodic", last > first))]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the wanted regions of each text."""
    for part in (part for batch in batches for part in text_chunks(batch, "text")):
        data, bounds = utf8(part.column(0))
        lists = part.column(1)
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        wanted = lists.flatten()
        size = wanted.field("size").to_numpy()
        region = data[ranges(bounds[row] + wanted.field("start").to_numpy(), size)]
        yield pa.RecordBatch.from_arrays([wanted.field("anchor"), wanted.field("content"), binary(region, np.append(0, np.cumsum(size))),
                                          wanted.field("large")], names=["anchor", "content", "region", "large"])


def _repeated(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether the string of LENGTH bytes at each position starts elsewhere in a
    region of the same group as well."""
    size = len(data)
    region = np.repeat(np.arange(len(group)), np.diff(bounds))
    left = bounds[1:][region] - np.arange(size)  # bytes up to the end of the region
    padded = np.append(data, np.zeros(_WORD, np.uint8)).astype(np.int64)
    begin = sum(np.where(left > k, padded[k:size + k], 0) << 8 * (_WORD - 1 - k) for k in range(_WORD))
    _, rank, count = np.unique(begin + (group[region] << 8 * _WORD), return_inverse=True, return_counts=True)
    # the rank of a suffix is the number of smaller ones, so it stays once no other has the same
    rank = (np.cumsum(count) - count)[rank]
    ranks, step = [rank], _WORD
    while step < left.max(initial=0):  # order by twice as many bytes in each round
        tied = np.flatnonzero(np.bincount(rank, minlength=size)[rank] > 1)
        after = np.where(left[tied] > step, rank[np.minimum(tied + step, size - 1)] + len(group), len(group) - 1 - region[tied])
        key = rank[tied] * (size + len(group) + 1) + after
        order = np.argsort(key, kind="stable")
        tied, key, old = tied[order], key[order], rank[tied[order]]
        at = np.arange(len(tied))
        first = lambda x: np.maximum.accumulate(np.where(np.append(True, x[1:] != x[:-1])[:len(x)], at, 0))
        rank = rank.copy()
        rank[tied] = old + first(key) - first(old)
        ranks.append(rank)
        step *= 2
    suffixes = np.argsort(rank, kind="stable")
    before = np.where(suffixes == bounds[:-1][region[suffixes]], -1 - region[suffixes], group[region[suffixes]] * 256 + data[suffixes - 1])
    heads = np.flatnonzero(before[1:] != before[:-1]) + 1  # rows where a run of the transform begins
    i, j = suffixes[heads], suffixes[heads - 1]
    match = np.zeros(len(heads), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        length = _WORD << level
        inside = match + length <= np.minimum(left[i], left[j])
        match += length * (inside & (ranks[level][np.minimum(i + match, size - 1)] == ranks[level][np.minimum(j + match, size - 1)]))
    for _ in range(_WORD - 1):  # what is left is shorter than the words that were ranked first
        match += (match < np.minimum(left[i], left[j])) & (data[np.minimum(i + match, size - 1)] == data[np.minimum(j + match, size - 1)])
    sampled, value = np.full(size, -1), np.zeros(size, np.int64)
    sampled[i], value[i] = i, match
    sampled[suffixes[0]] = suffixes[0]
    last = np.maximum.accumulate(sampled)
    longest = value[last] - (np.arange(size) - last)
    long = longest[suffixes[1:]] >= LENGTH
    marked = np.zeros(size, bool)
    marked[suffixes[1:][long]] = marked[suffixes[:-1][long]] = True
    return marked


def _spans(marked: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Covered bytes of each region, from the marked starts of repeated strings."""
    at = np.flatnonzero(marked)
    region = np.searchsorted(bounds, at, "right") - 1
    new = np.append(True, (np.diff(at) > LENGTH) | (np.diff(region) > 0))[:len(at)]
    first = np.flatnonzero(new)
    starts, ends = at[first], at[np.append(first[1:], len(at)) - 1] + LENGTH if len(at) else at
    rows = np.searchsorted(starts, bounds)
    offset = np.repeat(bounds[:-1], np.diff(rows))
    return _list(rows, ("start", starts - offset), ("end", ends - offset))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered spans of regions that come sorted by anchor."""
    held: list[pa.RecordBatch] = []

    def search(table: pa.Table) -> pa.RecordBatch:
        data, bounds = utf8(table.column("region").combine_chunks())
        _, group = np.unique(table.column("anchor").to_numpy(), return_inverse=True)
        return pa.RecordBatch.from_arrays([table.column("anchor").combine_chunks(), table.column("content").combine_chunks(),
                                           _spans(_repeated(data, bounds, group), bounds)], names=["anchor", "content", "spans"])

    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            held.append(batch.slice(first, 500))
            if sum(x.column(2).nbytes for x in held) >= INDEX_BYTES:
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
                if whole:
                    yield search(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
    if held:
        yield search(pa.Table.from_batches(held))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each string of LENGTH bytes in regions, together with their anchor."""
    for part in (part for batch in batches for part in text_chunks(batch, "region")):
        data, bounds = utf8(part.column(2))
        count = np.maximum(0, np.diff(bounds) - LENGTH + 1)
        starts, row = ranges(bounds[:-1], count), np.repeat(np.arange(len(count)), count)
        anchor = part.column(0).to_numpy()[row]
        hashes = mix(span_hashes(data, starts, starts + LENGTH) + mix(anchor.view(np.uint64)))
        yield pa.RecordBatch.from_arrays([pa.array(anchor), part.column(1).take(pa.array(row)), pa.array(starts - bounds[:-1][row]),
                                          pa.array(hashes.view(np.int64))], names=["anchor", "content", "at", "string"])


def _counted(regions: DataFrame) -> DataFrame:
    """Covered spans of regions (anchor, content, region), as ``_index`` finds them, without holding an anchor's in one task."""
    strings = regions.mapInArrow(_strings, "anchor bigint, content bigint, at bigint, string bigint")
    repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    # strings that start less than LENGTH bytes apart cover all between them
    return strings.join(repeated, "string", "left_semi").groupBy("anchor", "content", F.floor(F.col("at") / LENGTH)).agg(
        F.struct(F.min("at").alias("start"), (F.max("at") + LENGTH).alias("end")).alias("span")).groupBy("anchor", "content").agg(
        F.collect_list("span").alias("spans"))


def repeated_spans(df: DataFrame) -> DataFrame:
    """Rows (doc_id, spans) of the documents with repeated passages: start and end
    of covered bytes, which may overlap.

    The plan holds ``doc_id`` and ``text`` of the rows with an id dealt out by ``doc_id``; a join
    of the same rows with the result uses that shuffle again.
    """
    field = lambda name, kind=LongType(): StructField(name, kind)
    found = add_columns(df.where("doc_id IS NOT NULL").select("doc_id", "text"), "text", StructType([StructField("regions", ArrayType(StructType(
        [field("anchor"), field("start"), field("size"), field("content"), field("periodic", BooleanType())])))]), _find_regions).select(
        "doc_id", F.explode("regions").alias("r")).select("doc_id", "r.*").checkpoint()
    contents = found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.max("periodic").alias("periodic"), F.max("size").alias("size"),
                                                      F.min(F.struct("doc_id", "start")).alias("one"))
    several = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("periodic").alias("periodic"), F.sum("size").alias(
        "size")).where("kinds > 1 OR periodic").select("anchor", (F.col("size") > INDEX_BYTES).alias("large")).checkpoint()
    wanted = contents.join(several, "anchor").groupBy(F.col("one.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(
        "anchor", "content", F.col("one.start").alias("start"), "size", "large")).alias("wanted"))
    different = df.where("doc_id IS NOT NULL").select("doc_id", "text").join(wanted, "doc_id").select("text", "wanted").mapInArrow(
        _cut, "anchor bigint, content bigint, region binary, large boolean")
    indexed = (different.where("NOT large").select("anchor", "content", "region").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_index, StructType([StructField("anchor", LongType()), StructField("content", LongType()),
                                               StructField("spans", _SPANS)])))
    if not several.where("large").isEmpty():
        indexed = indexed.unionByName(_counted(different.where("large").select("anchor", "content", "region")))
    whole = contents.where((F.col("n") > 1) & (F.col("size") >= LENGTH)).select(
        "anchor", "content", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))).alias("spans"))
    repeated = whole.unionByName(indexed.where(F.size("spans") > 0))
    return found.join(repeated, ["anchor", "content"]).select("doc_id", "start", F.explode("spans").alias("s")).groupBy("doc_id").agg(
        F.collect_set(F.struct((F.col("start") + F.col("s.start")).alias("start"), (F.col("start") + F.col("s.end")).alias("end"))).alias("spans"))


def remove_repeats(df: DataFrame) -> DataFrame:
    """``df`` (doc_id, text) with ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the bytes that are left of each text."""
    def cut(part: pa.RecordBatch) -> list[pa.Array]:
        data, bounds = utf8(part.column(part.schema.get_field_index("text")))
        lists = part.column(part.schema.get_field_index(_FOUND)).to_pylist()
        change = np.zeros(len(data) + 1, np.int64)
        for row, spans in zip(bounds, lists):
            for s in spans or ():
                change[row + s["start"]] += 1
                change[row + s["end"]] -= 1
        removed = np.cumsum(change[:-1]) > 0
        starts = removed & ~np.append(False, removed[:-1])
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        starts[inner] = removed[inner]  # a run ends with its text
        count = lambda marks: np.append(0, np.cumsum(marks))[bounds]
        return [pa.array(np.diff(bounds)), *(pa.array(np.diff(count(m))) for m in (removed, starts)),
                binary(data[~removed], count(~removed))]

    spans = repeated_spans(df).withColumnRenamed("spans", _FOUND)
    found = df.where("doc_id IS NOT NULL").join(spans, "doc_id", "left").unionByName(
        df.where("doc_id IS NULL").withColumn(_FOUND, F.lit(None).cast(_SPANS)))
    return add_columns(found, "text", StructType(
        [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())]), cut).drop(_FOUND)
