"""Toxicity scores that see through disguised spelling.

A disguised word is read as the output of a noisy channel: each character may
stand for itself, for a letter it resembles (``1`` for i or l, ``@`` for a), for
a repetition of the letter before it, or for nothing (``i.d.i.o.t``).  The
Viterbi algorithm finds the reading that is likeliest under a character language
model, whose counts come from all texts.  Restored words are then scored with
the evidence of words and word beginnings in labelled texts.

Edge cases: null and empty texts get the score of a text without evidence;
without labelled rows of both kinds every score is 0; repeated rows score alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from attrhouse.llm.batches import add_columns

#: Labelled texts that the evidence is learned from, at most.
LABELLED_ROWS = 20_000
#: Characters that are used in place of letters.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Characters put between the letters of a word.
FILLERS = ".-_*~'`^,:;/\\#%&="
_EDGE = ".,;:!?\"'()[]{}*-_#%&$|"
# single characters with a blank or filler between them, as in "i d i o t"
_SPACED = re.compile(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)")
_REPEATED = re.compile(r"(.)\1\1")
_CACHED_WORDS = 300_000


def _plain(word: str) -> bool:
    return word.isalpha() and not _REPEATED.search(word)


@dataclass
class CharacterModel:
    """Log probabilities of a character after the two before it."""

    after: dict[str, dict[str, float]]
    unseen: float = -12.0

    @classmethod
    def from_counts(cls, counts: dict[str, int]) -> CharacterModel:
        groups: dict[str, dict[str, int]] = defaultdict(dict)
        for trigram, n in counts.items():
            groups[trigram[:2]][trigram[2]] = n
        return cls({k: {c: math.log(n / sum(g.values())) for c, n in g.items()} for k, g in groups.items()})

    def restore(self, word: str) -> str:
        """Likeliest reading of a lower-case word, by dynamic programming over
        the last two letters of a reading."""
        # a reading is its last letter and the reading before it
        best: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
        for c in word:
            new: dict[str, tuple[float, tuple]] = {}
            for last, (score, text) in best.items():
                readings = [(letter, -1.0) for letter in LOOKS_LIKE.get(c, "")]
                if c.isalpha():
                    readings.append((c, 0.0))
                for letter, cost in readings:
                    value = score + cost + self.after.get(last, {}).get(letter, self.unseen)
                    if (state := last[1] + letter) not in new or value > new[state][0]:
                        new[state] = value, (letter, text)
                if not c.isalpha() or c == last[1]:  # a filler, or the same letter once more
                    value = score - (1.5 if c in FILLERS or c == last[1] else 6.0)
                    if last not in new or value > new[last][0]:
                        new[last] = value, text
            best = new or best
        text = max(best.items(), key=lambda x: x[1][0] + self.after.get(x[0], {}).get(" ", self.unseen))[1][1]
        letters = []
        while text:
            letter, text = text
            letters.append(letter)
        return "".join(reversed(letters))


@dataclass
class Scorer:
    """Evidence by word or word beginning, and the line that turns it into a probability."""

    model: CharacterModel
    evidence: dict[str, float] = field(default_factory=dict)
    slope: float = 0.0
    offset: float = -50.0
    cache: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def read(self, word: str) -> str:
        """A word as meant: lower case, bare of punctuation, disguises undone."""
        word = word.lower()
        bare = word.strip(_EDGE)
        return bare if _plain(bare) or not any(map(str.isalpha, word)) else self.model.restore(word)

    def clues(self, word: str) -> tuple[str, ...]:
        """The restored word and its beginnings, as far as they are evidence."""
        if (found := self.cache.get(word)) is None:
            if len(self.cache) > _CACHED_WORDS:
                self.cache.clear()
            found = features(self.read(word))
            found = self.cache[word] = tuple(x for x in found if x in self.evidence) if self.evidence else found
        return found

    def clues_of(self, text: str) -> set[str]:
        seen = set(text.split())
        seen.update("".join(x.split()) for x in _SPACED.findall(text))
        return {clue for word in seen for clue in self.clues(word)}

    def weigh(self, text: str) -> float:
        """Evidence of all distinct clues; of a word's clues inside each other the strongest counts."""
        return sum(sorted((self.evidence[x] for x in self.clues_of(text)), reverse=True)[:3])

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.slope * self.weigh(text) + self.offset))))


def features(word: str) -> tuple[str, ...]:
    return (word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) > n)) if len(word) > 2 else ()


def _texts(part: pa.RecordBatch, name: str) -> list[str]:
    return [t or "" for t in part.column(part.schema.get_field_index(name)).to_pylist()]


def character_model(df: DataFrame, text: str = "text") -> CharacterModel:
    """Trigram counts of the plain words of all texts; their number is bounded by
    the letters in use, not by the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            words: Counter[str] = Counter()
            for t in _texts(batch, text):
                words.update(t.lower().split())
            for word, n in words.items():
                if word.isalpha() and len(word) < 40:
                    padded = f"  {word} "
                    for k in range(len(word) + 1):
                        total[padded[k:k + 3]] += n
        yield pa.RecordBatch.from_pydict({"trigram": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

    counted = df.select(text).mapInArrow(count, "trigram string, n bigint").groupBy("trigram").agg(F.sum("n").alias("n"))
    return CharacterModel.from_counts({r.trigram: r.n for r in counted.where("n > 2").collect()})


def fit(df: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Scorer:
    """Learns from at most ``rows`` labelled texts, chosen by a hash of their ids:
    four fifths give the evidence, the others turn it into a probability."""
    scorer = Scorer(character_model(df))
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5))
    known = df.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").select(
        "text", "toxic", (part == 0).alias("held"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        for batch in batches:
            for t, toxic in zip(_texts(batch, "text"), batch.column(1).to_pylist()):
                found[toxic].update({*scorer.clues_of(t), ""})
        keys = list(found[0] | found[1])
        yield pa.RecordBatch.from_pydict({"clue": pa.array(keys, pa.string()), **{
            n: pa.array([f[k] for k in keys], pa.int64()) for n, f in zip(("clean", "toxic"), found)}})

    sums = known.where("NOT held").select("text", "toxic").mapInArrow(count, "clue string, clean bigint, toxic bigint").groupBy(
        "clue").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = sums.where("clue = ''").first()
    if totals is None or not totals.clean or not totals.toxic:
        return scorer
    weight = F.log((F.col("toxic") + 0.1) / totals.toxic) - F.log((F.col("clean") + 0.1) / totals.clean)
    strong = sums.where("clue <> '' AND toxic >= 4").withColumn("weight", weight).where("weight > 2")
    scorer.evidence = {r.clue: r.weight for r in strong.collect()}  # as many as the labelled texts hold
    scorer.cache = {}

    weighed = _weights(known.where("held").select("text", "toxic"), scorer).toPandas().sort_values(["weight", "toxic"])
    scorer.slope, scorer.offset = logistic(weighed.weight.to_numpy(), weighed.toxic.to_numpy())
    return scorer


def _weights(df: DataFrame, scorer: Scorer) -> DataFrame:
    return add_columns(df, "text", StructType([StructField("weight", DoubleType())]), lambda part: [
        pa.array([scorer.weigh(t) for t in _texts(part, "text")], pa.float64())]).select("toxic", "weight")


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak pull to zero."""
    at, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ beta, -50, 50)))
        beta = beta + np.linalg.solve(at.T @ (at * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), at.T @ (y - p) - 0.01 * beta)
    return float(max(0.0, beta[0])), float(beta[1])


def score(df: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Adds ``score``, the probability that a text is toxic."""
    shared = df.sparkSession.sparkContext.broadcast(scorer)
    return add_columns(df, text, StructType([StructField("score", DoubleType())]), lambda part: [
        pa.array([shared.value.score(t) for t in _texts(part, text)], pa.float64())])
