"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  The shorter word of a pair (either, if they are of equal length) contributes
its two halves as disjoint chunks, the other one its positional grams of that size.
One edit leaves a chunk as it was and moves it by one place at most, so near words
meet in an equality join of chunks and grams within a shift of one.  Of all grams only
those are written out that can stand within a shift of one of a chunk.

A half is too common a key for short words: thousands begin with the same three
letters.  The edit also leaves half of the damaged chunk as it was, so that part joins
the key, which names the piece of the word that may differ.  Words that meet are
verified by their edit distance.

A word's form is the near word that occurs most, if it occurs ``FORM_SHARE`` times as
often as the word or more; following forms to the last leads to the root.

Edge cases: null and empty texts have no words; of near words that are equally common
the first in code-point order is the form; extra columns are not looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of letters of western European languages.
WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT, FORM_SHARE = 5, 3, 2
_PIECES = 4
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def small_letters(word: Column) -> Column:
    """The word with A-Z in lower case and all other characters as they are."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _CAPITALS, _CAPITALS.lower()))


def count_words(df: DataFrame, text: str = "text") -> DataFrame:
    """Rows (word, n): all words of the texts and how often they occur."""
    found = df.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    written = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return written.groupBy(small_letters(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))


def _keys(words: DataFrame, longer: int) -> DataFrame:
    """Hashed chunks of each word, or grams that meet the chunks of words with
    ``longer`` characters less: what is left of the word without one of its pieces."""
    n = f"(length(word) - {longer})"
    key = (f"xxhash64(i, {n}, substring(word, 1, cast({n} * i / {_PIECES} as int)), "
           f"substring(word, cast({n} * (i + 1) / {_PIECES} as int) + {longer} + 1))")
    return words.select("word", "n", F.explode(F.expr(f"transform(sequence(0, {_PIECES - 1}), i -> {key})")).alias("key"))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs (a, n_a, b, n_b) of near words of ``words`` (word, n), each once."""
    chunks = _keys(words, 0).toDF("a", "n_a", "key")
    grams = _keys(words, 0).unionByName(_keys(words, 1)).toDF("b", "n_b", "key")
    met = chunks.join(grams, "key").where("length(a) < length(b) OR length(a) = length(b) AND a < b")
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """Rows (word, root) for forms (word, form): the end of each chain of at most
    ``longest`` forms.  Each round doubles how far a word has followed its chain."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, longest - 1).bit_length()):
        further = roots.toDF("root", "next")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def variant_groups(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """For each row of ``words`` (word, n) that is long and common enough: ``n_near``, the
    number of near words, ``form`` with its count ``form_n``, and ``root``."""
    words = words.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n").checkpoint()
    pairs = near_pairs(words).checkpoint()
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= FORM_SHARE * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n")).checkpoint()
    most = words.agg(F.max("n")).first()[0] or 1
    # counts double at least from form to form
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"), int(math.log(most, FORM_SHARE)) + 1)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
