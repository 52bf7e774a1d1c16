"""A quality classifier for documents: naive Bayes features in a support vector machine.

A text is the set of its n-grams: strings of one to three bytes, and whether a word
stands next to itself.  Each n-gram is an indicator scaled by the logarithm of how much
more often it occurs in good texts than in bad ones, as naive Bayes would weigh it.  A
linear model with hinge loss is fitted to the scaled indicators by dual coordinate
descent, and a logistic curve turns its margin into a probability.

N-grams are hashed to ``SLOTS`` slots, so the model has the same size for any corpus.

Edge cases: null and empty texts get the score of a text without n-grams; without
labelled rows of both kinds every score is 0; repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from attrhouse.llm.batches import add_columns, binary, mix, span_hashes, text_chunks, utf8, words
from attrhouse.llm.toxicity import logistic

#: Labelled texts that the model is fitted to, at most.
LABELLED_ROWS = 6_000
SLOTS = 1 << 18
#: Bound on the weight of a single text, and passes over all of them.
COST, PASSES = 1.0, 20
_LONGEST = 3


def _ngrams(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct slots of the n-grams of each text."""
    data, bounds = utf8(column)
    grams = np.empty((_LONGEST, len(data)), np.int32)
    value = np.zeros(len(data), np.uint64)
    for k in range(_LONGEST):  # the string of k + 1 bytes that ends at each place
        value = (value << np.uint64(8)) | np.append(np.zeros(k, np.uint8), data[:len(data) - k]).astype(np.uint64)
        grams[k] = mix(value + np.uint64(k << 40)) % np.uint64(SLOTS)
    starts, ends, rows = words(data, bounds)
    word = span_hashes(data, starts, ends)
    again = np.append(0, np.cumsum(np.append(False, word[1:] == word[:-1])[:len(word)]))
    seen, order = np.zeros(SLOTS, np.int32), np.arange(_LONGEST * int(np.diff(bounds).max(initial=0)) + 1, dtype=np.int32)
    for a, b, first, end in zip(bounds, bounds[1:], rows, rows[1:]):
        # strings that begin in the text before are left out
        own = np.concatenate([grams[k, min(a + k, b):b] for k in range(_LONGEST)])
        if end - first > 1 and again[end] > again[first + 1]:
            own = np.append(own, 0)
        seen[own] = order[:len(own)]
        yield own[seen[own] == order[:len(own)]]


@dataclass
class Model:
    """What each slot adds to the margin (``weights``, for indicators scaled by ``ratios``), and the curve."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 0.0
    offset: float = -50.0

    def margin(self, slots: np.ndarray) -> float:
        """Distance from the boundary of a text whose scaled indicators have length 1."""
        scaled = self.ratios[slots]
        return float(scaled @ self.weights[slots]) / (float(np.sqrt(scaled @ scaled)) or 1.0)

    def score(self, slots: np.ndarray) -> float:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(slots) + self.offset, -50, 50)))


def _log_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Logarithm of each slot's share in good texts over that in bad ones."""
    counts = np.ones((2, SLOTS))
    for slots, label in zip(texts, good):
        counts[int(label), slots] += 1
    counts /= counts.sum(1, keepdims=True)
    return np.log(counts[1] / counts[0])


def _descend(texts: list[np.ndarray], ratios: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of least hinge loss.  Each step moves the dual variable of one text to its
    optimum, with all others as they are."""
    sign = np.where(good, 1.0, -1.0)
    scaled = [ratios[slots] / (np.linalg.norm(ratios[slots]) or 1.0) for slots in texts]
    weights, dual = np.zeros(SLOTS), np.zeros(len(texts))
    random = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in random.permutation(len(texts)):
            slots, x = texts[k], scaled[k]
            moved = min(max(dual[k] + 1 - sign[k] * float(weights[slots] @ x), 0.0), COST)
            if moved != dual[k]:
                weights[slots] += (moved - dual[k]) * sign[k] * x
                dual[k] = moved
    return weights


def fit(df: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Model:
    """Learns from at most ``rows`` texts of ``df`` (doc_id, text) with labels (doc_id, quality),
    chosen by a hash of their ids.  A fifth of them is kept for the curve."""
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    known = df.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id").select(
        "doc_id", "text", "quality")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_chunks(batch, "text")):
            texts = list(_ngrams(part.column(1)))
            slots = binary(np.concatenate(texts).astype(np.int32), 4 * np.append(0, np.cumsum([len(t) for t in texts])))
            yield pa.RecordBatch.from_arrays([part.column(0), slots, part.column(2)], names=["doc_id", "slots", "quality"])

    ids = df.schema["doc_id"].dataType.simpleString()
    sample = known.mapInArrow(read, f"doc_id {ids}, slots binary, quality int").orderBy("doc_id", "slots").toArrow()
    good = sample.column("quality").to_numpy() > 0
    texts = [np.frombuffer(x.as_buffer(), np.int32) for x in sample.column("slots")]
    held = np.arange(len(texts)) % 5 == 0
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        return Model(np.zeros(SLOTS), np.zeros(SLOTS))
    fitted = [t for t, h in zip(texts, held) if not h]
    ratios = _log_ratios(fitted, good[~held])
    model = Model(ratios, _descend(fitted, ratios, good[~held]))
    model.slope, model.offset = logistic(np.array([model.margin(t) for t, h in zip(texts, held) if h]), good[held])
    return model


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds ``score``, the probability that a text is good."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return add_columns(df, text, StructType([StructField("score", DoubleType())]), lambda part: [
        pa.array([shared.value.score(slots) for slots in _ngrams(part.column(part.schema.get_field_index(text)))], pa.float64())])
