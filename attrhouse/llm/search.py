"""Ranked lexical search over all documents with a length-stratified index.

A document's score for a query is the sum, over the query's terms, of the term's
weight (rare terms weigh more) times an impact that grows with the term's count
``tf`` in the document and falls with its length.  Length enters as a whole number
``m`` only, so documents of equal ``m`` form a stratum in which the impact follows
from ``tf`` alone and is computed once for each ``tf``.

``write_index`` cuts the documents into segments.  Each row of the index is a stratum
of one segment: its documents and, by term and ``tf``, which of them hold the term.
``search`` sends the queries to the strata.  The largest ``tf`` of each term bounds
what a stratum can score; strata are visited from the highest bound down until none
can reach the best documents found so far.  No document is left out otherwise, so the
result is exact.  All documents of a stratum are in one segment, no postings are
shuffled, and a task holds one segment, however common a term is.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in
lower case; they are told apart by a 64-bit hash.

Edge cases: null texts and texts without terms are not counted and never found; rows
with a null ``doc_id`` are passed over; repeated rows are ranked each; queries without
terms find nothing; rows of queries with the same id are one query; equal scores are
ranked by ``doc_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrhouse.llm.batches import binary, ranges, runs, span_hashes, text_chunks, utf8, words

TOP = 50
#: Bytes of text that are indexed at once.
SEGMENT_BYTES = 16_000_000
#: Queries that are sent to all executors at once; more are searched for in further blocks.
QUERY_BLOCK = 1_000
#: Lists of best documents that are merged for each query before the last merge.
MERGES = 64
# bytes outside terms become blanks, capitals small letters
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_INDEX = "m bigint, docs binary, terms binary, counts binary, sizes binary, places binary"


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of texts laid end to end, and the first one of each row with the total."""
    data, bounds = utf8(column)
    data = _PLAIN[data]
    starts, ends, rows = words(data, bounds)
    return span_hashes(data, starts, ends), rows


def count_terms(df: DataFrame) -> tuple[int, int]:
    """Texts of ``df`` (text) with at least one term, and the terms of all texts with repeats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = terms = 0
        for part in (part for batch in batches for part in text_chunks(batch, "text")):
            data, bounds = utf8(part.column(0))
            n = np.diff(words(_PLAIN[data], bounds)[2])
            docs, terms = docs + np.count_nonzero(n), terms + int(n.sum())
        yield pa.RecordBatch.from_arrays([pa.array([docs]), pa.array([terms])], names=["docs", "terms"])

    total = df.select("text").mapInArrow(count, "docs bigint, terms bigint").agg(F.sum("docs"), F.sum("terms")).first()
    return total[0] or 0, total[1] or 0


def _packed(values: np.ndarray, bounds: np.ndarray, kind: type) -> pa.Array:
    return binary(values.astype(kind), bounds * np.dtype(kind).itemsize)


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = utf8(column)
    return data.view(kind), bounds // np.dtype(kind).itemsize


def _strata(doc: np.ndarray, m: np.ndarray, row: np.ndarray, term: np.ndarray, tf: np.ndarray) -> pa.RecordBatch:
    """One row for each ``m`` of a segment: documents with their postings (row, term, tf)."""
    kinds, stratum = np.unique(m, return_inverse=True)
    by_m = np.argsort(stratum, kind="stable")
    doc_bounds = np.searchsorted(stratum[by_m], np.arange(len(kinds) + 1))
    place = np.empty(len(doc), np.int64)
    place[by_m] = np.arange(len(doc)) - doc_bounds[stratum[by_m]]
    order = np.lexsort((tf, term, stratum[row]))
    row, term, tf = row[order], term[order], tf[order]
    at = stratum[row]
    new = np.append(True, (term[1:] != term[:-1]) | (tf[1:] != tf[:-1]) | (at[1:] != at[:-1]))[:len(row)]
    first = np.flatnonzero(new)
    lists = np.searchsorted(at[first], np.arange(len(kinds) + 1))
    return pa.RecordBatch.from_arrays([
        pa.array(kinds), _packed(doc[by_m], doc_bounds, np.int64), _packed(term[first], lists, np.uint64),
        _packed(tf[first], lists, np.int32), _packed(np.diff(np.append(first, len(row))), lists, np.int32),
        _packed(place[row], np.searchsorted(at, np.arange(len(kinds) + 1)), np.int32)],
        names=["m", "docs", "terms", "counts", "sizes", "places"])


def write_index(df: DataFrame, path: str) -> DataFrame:
    """Indexes all texts of ``df`` (doc_id, text) and writes the index to ``path``, a
    new folder that all executors can reach; returns it."""
    spark = df.sparkSession
    known = df.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    n_docs, n_terms = count_terms(known)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size, rows = 0, 0
        for part in (part for batch in batches for part in text_chunks(batch, "text")):
            hashes, bounds = _terms(part.column(1))
            n = np.diff(bounds)
            row = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((hashes, row))
            hashes, row = hashes[order], row[order]
            first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(row)])
            used = n > 0
            held.append((part.column(0).to_numpy()[used], 50 + 50 * n[used] * n_docs // n_terms,
                         rows + (np.cumsum(used) - 1)[row[first]], hashes[first], np.diff(np.append(first, len(row)))))
            size, rows = size + part.column(1).nbytes, rows + int(used.sum())
            if size >= SEGMENT_BYTES:
                yield _strata(*map(np.concatenate, zip(*held)))
                held, size, rows = [], 0, 0
        if rows:
            yield _strata(*map(np.concatenate, zip(*held)))

    known.mapInArrow(index, _INDEX).write.parquet(path)
    return spark.read.schema(_INDEX).parquet(path)


@dataclass
class Queries:
    """Distinct terms of a block of queries in the order of their hashes, their
    weights, and the places of each query's terms among them."""

    ids: pa.Array
    terms: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def read(cls, items: pa.Table) -> Queries:
        """Queries (id, text); rows with the same id are one query."""
        of: dict[object, list[np.ndarray]] = {}
        for batch in items.to_batches():
            hashes, bounds = _terms(batch.column(1))
            for key, a, b in zip(batch.column(0).to_pylist(), bounds, bounds[1:]):
                of.setdefault(key, []).append(hashes[a:b])
        own = [np.unique(np.concatenate(x)) for x in of.values()]
        vocabulary = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]))
        return cls(pa.array(of.keys(), items.schema.field(0).type), [np.searchsorted(vocabulary, x) for x in own],
                   vocabulary, np.zeros(len(vocabulary), np.int64))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given hashes belong to a query, and their places in the vocabulary."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        found = np.flatnonzero(self.vocabulary[at] == terms)
        return found, at[found]


def _weigh(index: DataFrame, queries: Queries) -> None:
    """Sets the weights of the terms from the number of documents that hold them."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value.vocabulary), np.int64)
        docs = 0
        for batch in batches:
            docs += len(utf8(batch.column(0))[0]) // 8
            found, at = shared.value.find(_unpacked(batch.column(1), np.uint64)[0])
            np.add.at(held, at, _unpacked(batch.column(2), np.int32)[0][found])
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(held[used], docs))], names=["term", "n"])

    sums = index.select("docs", "terms", "sizes").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = dict(zip(sums.column(0).to_pylist(), sums.column(1).to_pylist()))
    for term in range(len(queries.vocabulary)):
        queries.weights[term] = math.floor(1000 * math.log((2 * n.get(-1, 0) + 2) / (2 * n.get(term, 0) + 1)))


def _visit(strata: pa.RecordBatch, queries: Queries, top: int, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Merges the documents of some strata into the best ones (scores, ids) of each query."""
    m = strata.column(0).to_numpy()
    docs, doc_bounds = _unpacked(strata.column(1), np.int64)
    terms, bounds = _unpacked(strata.column(2), np.uint64)
    sizes, places = (_unpacked(strata.column(k), np.int32)[0].astype(np.int64) for k in (4, 5))
    found, at = queries.find(terms)
    stratum = np.repeat(np.arange(len(m)), np.diff(bounds))[found]
    tf = _unpacked(strata.column(3), np.int32)[0][found].astype(np.int64)
    impact = 1_000_000_000 * tf // (1000 * tf + 20 * m[stratum])
    first, size = (np.cumsum(sizes) - sizes)[found], sizes[found]
    cell = stratum * len(queries.vocabulary) + at  # ascending, as terms are sorted within a stratum
    most = np.zeros((len(m), len(queries.vocabulary)), np.int64)
    np.maximum.at(most, (stratum, at), impact)
    for k, own in enumerate(queries.terms):
        bound = most[:, own] @ queries.weights[own]
        order = np.argsort(-bound, kind="stable")
        scores, ids = best[k]
        done, wave = 0, 1
        while done < len(order):
            least = scores[-1] if len(scores) == top else 1
            visit = order[done:done + wave]
            visit = visit[bound[visit] >= least]
            if not len(visit):
                break
            done, wave = done + wave, 2 * wave
            cells = (visit[:, None] * len(queries.vocabulary) + own).ravel()
            start = np.searchsorted(cell, cells)
            lists = ranges(start, np.searchsorted(cell, cells, "right") - start)
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, np.repeat(doc_bounds[stratum[lists]], size[lists]) + places[ranges(first[lists], size[lists])],
                      np.repeat(impact[lists] * queries.weights[at[lists]], size[lists]))
            new = np.flatnonzero(total >= least)
            scores, ids = np.append(scores, total[new]), np.append(ids, docs[new])
            kept = np.lexsort((ids, -scores))[:top]
            scores, ids = scores[kept], ids[kept]
        best[k] = scores, ids


def search(index: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of the index for each row of ``items`` (item_id, text):
    item_id, rank from 1, doc_id, score."""
    spark = index.sparkSession
    items = items.select("item_id", "text")
    blocks = max(1, -(-items.count() // QUERY_BLOCK))
    parts = [_search_block(spark, index, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k), top) for k in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # each task has a list for each query; they are merged in two steps
    best_first = [F.desc("score"), F.asc("doc_id")]
    merged = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(MERGES))).orderBy(*best_first)
    found = found.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= top)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best_first))).where(
        F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _search_block(spark: SparkSession, index: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Each task's best documents (item_id, doc_id, score) for a block of queries."""
    queries = Queries.read(items.toArrow())
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
    if not len(queries.vocabulary):
        return spark.createDataFrame([], schema)
    _weigh(index, queries)
    shared = spark.sparkContext.broadcast(queries)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(q.terms)
        for batch in batches:
            for a, b in runs(utf8(batch.column(2))[1], SEGMENT_BYTES):
                _visit(batch.slice(a, b - a), q, top, best)
        item = np.repeat(np.arange(len(best)), [len(ids) for _, ids in best])
        yield pa.RecordBatch.from_arrays([q.ids.take(pa.array(item)), pa.array(np.concatenate([ids for _, ids in best])),
                                          pa.array(np.concatenate([scores for scores, _ in best]))], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(look, schema)
