"""Groups of copies and near copies of documents.

A document is a set of five-word shingles weighted by how often they occur.
ProbMinHash lets every shingle send points at the times of a Poisson process
whose rate is its weight; each point falls on one of ``REGISTERS`` registers,
which keeps the shingle of its earliest point.  A shingle stops as soon as its
next point comes later than all registers hold.  Two documents agree in a
register with the probability Jaccard similarity of their weighted sets.

Exact copies are put together first and one of them stands for all.  Registers
are joined into bands, and documents with an equal band are candidates.  A band's
bucket is not expanded into pairs.  All its documents are compared with the one
that meets most others in its buckets: among copies of one original, which can be
less alike than ``MIN_SIMILARITY`` among themselves, that is the original.  Only
pairs that agree in ``MIN_AGREEING`` of all registers are compared here.

Weights part texts of which one repeats a passage many times from those that have it
once.  Links are defined on distinct shingles, so a second set of registers and bands
gives every shingle the weight 1, and the comparison of registers uses that set.

Buckets whose documents are then still in different groups are searched exactly.
Two sets of which a given part is shared have a shingle in common among the rarest
few of both, so documents meet by their rare shingles, and a passage or form that
many unlike documents share brings none of them together.  All pairs that meet
and are in different groups are compared, so none is lost there.

A pair is linked if the shared part of the shingles of both is ``MIN_SIMILARITY``
or more.

Edge cases: texts of one to four words have one shingle; null texts and texts
without words are in no group; rows with a null ``doc_id`` are passed over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from attrhouse.llm.batches import _BASE, add_columns, binary, mix, span_hashes, text_chunks, utf8, windows, words

SHINGLE, MIN_SIMILARITY = 5, 0.8
BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS
MIN_AGREEING = 0.6
#: Documents (8 bytes each) whose ids are sent to all executors; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Counters of how common shingles are; those that share one only pass for more common.
SLOTS = 1 << 20


def _shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of each distinct shingle, sorted by row and hash."""
    starts, ends, rows = words(data, bounds)
    hashes = span_hashes(data, starts, ends)
    shingle, _, shingle_rows = windows(hashes, rows, SHINGLE)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(shingle_rows))
    short = np.flatnonzero((np.diff(rows) > 0) & (np.diff(rows) < SHINGLE))
    whole = np.array([mix(hashes[rows[k]:rows[k + 1]] * np.arange(1, rows[k + 1] - rows[k] + 1, dtype=np.uint64)).sum()
                      for k in short], np.uint64)
    shingle, row = np.append(shingle, whole), np.append(row, short)
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    first = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1]))[:len(row)])
    return row[first], shingle[first], np.diff(np.append(first, len(row)))


def _signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_rows: int) -> np.ndarray:
    """The shingle that holds each register of each row."""
    earliest = np.full(n_rows * REGISTERS, np.inf)
    holder = np.zeros(n_rows * REGISTERS, np.uint64)
    time, step = np.zeros(len(row)), 0
    while len(row):
        step += 1
        random = mix(shingle + np.uint64((step * _BASE) % (1 << 64)))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        register = row * REGISTERS + (mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        holder[register[won]] = shingle[won]
        going = time < earliest.reshape(n_rows, REGISTERS).max(1)[row]
        row, shingle, weight, time = row[going], shingle[going], weight[going], time[going]
    return holder.reshape(n_rows, REGISTERS)


def signatures(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``bands``, one hash for each band of registers, which is null for texts
    without words, and ``registers``, one byte of each register."""
    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        row, shingle, weight = _shingles(*utf8(part.column(part.schema.get_field_index(text))))
        weighted, holders = (_signatures(row, shingle, w, part.num_rows) for w in (weight, np.ones_like(weight)))
        held = np.concatenate([weighted, holders], 1).reshape(-1, 2 * BANDS, BAND_REGISTERS)
        bands = np.broadcast_to(np.arange(2 * BANDS, dtype=np.uint64), held.shape[:2])
        for k in range(BAND_REGISTERS):
            bands = mix(bands * np.uint64(_BASE) + held[:, :, k])
        empty = np.bincount(row, minlength=part.num_rows) == 0
        offsets = pa.array(np.arange(part.num_rows + 1) * 2 * BANDS, pa.int32(), mask=np.append(empty, False))
        return [pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())),
                binary(holders.astype(np.uint8).ravel(), np.arange(part.num_rows + 1) * REGISTERS)]

    return add_columns(df, text, StructType([StructField("bands", ArrayType(LongType())), StructField("registers", BinaryType())]), compute)


def _shingle_sets(df: DataFrame) -> DataFrame:
    """Adds ``shingles``, the distinct shingles of each text as sorted 32-bit hashes."""
    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        row, shingle, _ = _shingles(*utf8(part.column(part.schema.get_field_index("text"))))
        return [binary((shingle >> np.uint64(32)).astype(np.uint32), 4 * np.searchsorted(row, np.arange(part.num_rows + 1)))]

    return add_columns(df, "text", StructType([StructField("shingles", BinaryType())]), compute)


def _agree(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether enough registers hold the same shingle."""
    return np.count_nonzero(x == y) >= MIN_AGREEING * REGISTERS


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted shingle sets are similar enough."""
    x, y = x.view(np.uint32), y.view(np.uint32)
    if min(len(x), len(y)) < MIN_SIMILARITY * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared >= MIN_SIMILARITY * (len(both) - shared)


def _pairs_where(test: Callable[[np.ndarray, np.ndarray], bool], pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs (a, b) whose binary values in ``values`` (doc_id, value) pass the test."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8))
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sides = [values.toDF(k, f"of_{k}") for k in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "of_a", "of_b").mapInArrow(check, pairs.select("a", "b").schema)


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for edges (a, b): the smallest node of each connected component.

    In each round every node hands the smallest node it knows to its larger and
    then to its smaller neighbours, which turns components into stars in a
    number of rounds that grows with the logarithm of their size."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a <> b").distinct().checkpoint()
        last, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _rarity(sets: DataFrame) -> np.ndarray:
    """How many of the shingles in ``sets`` fall on each of ``SLOTS`` slots."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(utf8(batch.column(0))[0].view(np.uint32) % SLOTS, minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    rows = sets.select("shingles").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    return often


def _rarest(sets: DataFrame) -> DataFrame:
    """Rows (shingle, doc_id, root, size, at, short) of the rarest shingles of each set,
    with their place in the order of rarity.  Similar sets share one that is ``short`` in the smaller set."""
    often = sets.sparkSession.sparkContext.broadcast(_rarity(sets))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_chunks(batch, "shingles")):
            data, bounds = utf8(part.column(2))
            shingle, bounds = data.view(np.uint32), bounds // 4
            size = np.diff(bounds)
            row = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((shingle, often.value[shingle % SLOTS], row))
            at = np.arange(len(row)) - bounds[:-1][row]
            # a shared part s of both leaves 2s / (1 + s) of the smaller and s of the larger set in common
            least, most = (size - np.ceil(size * share - 1e-9).astype(np.int64) for share in (2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY), MIN_SIMILARITY))
            kept = np.flatnonzero(at <= most[row])
            row, at = row[kept], at[kept]
            yield pa.RecordBatch.from_arrays([
                pa.array(shingle[order][kept].astype(np.int64)), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)),
                pa.array(size[row]), pa.array(at), pa.array(at <= least[row])], names=["shingle", "doc_id", "root", "size", "at", "short"])

    ids = sets.schema["doc_id"].dataType.simpleString()
    return sets.select("doc_id", "root", "shingles").mapInArrow(
        cut, f"shingle bigint, doc_id {ids}, root {ids}, size bigint, at bigint, short boolean")


def _unlinked_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``sets`` (doc_id, root, shingles) with different roots, among them
    all that are similar enough."""
    rarest = _rarest(sets).checkpoint()
    shared = rarest.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.max("short").alias("short")).where("x <> y AND short")
    rarest = rarest.join(shared.select("shingle"), "shingle", "left_semi")
    sides = [rarest.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in rarest.columns[1:])) for k in ("a", "b")]
    # the rarest shared shingle is followed by all others that are shared
    common = "least(size_a - at_a, size_b - at_b)"
    return sides[0].where("short_a").join(sides[1], "shingle").where(
        f"root_a <> root_b AND (size_a < size_b OR size_a = size_b AND doc_id_a < doc_id_b) AND size_a >= {MIN_SIMILARITY} * size_b"
        f" AND ({common}) * {1 + MIN_SIMILARITY} >= {MIN_SIMILARITY} * (size_a + size_b)").select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicate_groups(df: DataFrame) -> DataFrame:
    """One row (doc_id, class_id) per document of ``df`` (doc_id, text): the
    smallest ``doc_id`` of its group of copies and near copies, its own if it has none."""
    known = df.where("doc_id IS NOT NULL").select("doc_id", "text")
    signed = signatures(known.withColumn("content", F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")))).select(
        "doc_id", "content", "bands", "registers").checkpoint()
    kept = signed.where("bands IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("first"))
    firsts = signed.join(kept.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = buckets.join(sizes, "bucket").checkpoint()
    ids = members.groupBy("doc_id").agg(F.sum("size").alias("reach")).checkpoint()
    side = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    registers = signed.join(side, "doc_id").select("doc_id", "registers").distinct().checkpoint()
    sets = _shingle_sets(known.join(side, "doc_id")).select("doc_id", "shingles").distinct().checkpoint()
    hubs = members.join(side, "doc_id").groupBy("bucket").agg(F.max(F.struct("reach", "doc_id")).alias("hub"))
    pairs = members.join(hubs, "bucket").select("doc_id", F.col("hub.doc_id").alias("hub")).where("doc_id <> hub").select(
        F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
    links = _pairs_where(_similar, _pairs_where(_agree, pairs, registers), sets).checkpoint()
    roots = ids.join(components(links), F.col("doc_id") == F.col("node"), "left").select("doc_id", F.coalesce("root", "doc_id").alias("root")).checkpoint()
    parted = members.join(roots, "doc_id").groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
    left = members.join(parted, "bucket", "left_semi").select("doc_id").distinct()
    found = _pairs_where(_similar, _unlinked_pairs(sets.join(roots, "doc_id").join(left, "doc_id", "left_semi")), sets)
    groups = kept.join(components(links.unionByName(found)), F.col("first") == F.col("node"), "left").select(
        "content", F.coalesce("root", "first").alias("class_id"))
    return signed.join(groups, "content", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
