"""Removal of repeated and nearly repeated lines across all documents.

Two lines are near copies if one word replaced, added or left out turns one into
the other.  Each line then has a variant with one word deleted that equals a
variant of the other line (or the other line itself), so near copies meet in an
equality join of hashed variants instead of a comparison of all pairs.  Met pairs
are verified word by word.  A line stays if it is the earliest, by ``doc_id`` and
then line number, of its copies and near copies.  Near copies can form a chain in which
only neighbours are near; it counts as one group, and its earliest line stays for all.

Writing out the variants of every line would multiply the data, so lines without
any possible partner are left out first: a single edit leaves the first or the
last half of a line as it was, and lines that share neither half with another
line can have no near copy.

Edge cases: exact copies of every line are found, except of blank ones; lines with
fewer than ``MIN_WORDS`` words carry too little evidence for near copies; null
texts, empty texts and null ids are passed over; the same line twice in one
document counts as repeated; extra columns are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines of fewer words (separated by single blanks) have no near copies, only exact ones.
MIN_WORDS = 5


def _lines(df: DataFrame) -> DataFrame:
    """Rows (doc_id, line_no, line, line_hash, n_words) of all lines that are not blank."""
    blanks = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    # most lines begin with a visible ASCII character; only the others are searched for one
    visible = (F.col("line") >= "!") & (F.col("line") < "\x7f") | F.col("line").rlike(r"[^\s\p{Z}]")
    return (df.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(visible).withColumn("n_words", blanks + 1)
            .withColumn("line_hash", F.xxhash64("line")))


def _halves(lines: DataFrame) -> DataFrame:
    """Hashes of the first and last half of each line, as its partners of equal
    length or one word more or less would cut them."""
    def cut(words: str, sign: int) -> Column:
        return F.expr(f"substring_index(line, ' ', cast({sign} * ({words}) as int))")

    def ends(words: str) -> list[Column]:
        return [F.struct(F.xxhash64(cut(words, sign), F.expr(words), F.lit(sign)).alias("half"), F.lit(sign == 1).alias("is_head"))
                for sign in (1, -1)]

    shorter = ends("(n_words - 1) div 2")
    # an odd number of words is cut at the same place for all partners
    parts = F.when(F.col("n_words") % 2 == 1, F.array(*shorter)).otherwise(F.array(*shorter, *ends("n_words div 2")))
    return lines.select("line_hash", F.explode(parts).alias("part")).select("line_hash", "part.*")


def _variants(lines: DataFrame) -> DataFrame:
    """Hashed keys of the lines with one word deleted, where an edit can be.

    The signature of a line is the sum of hashes of its neighbouring word pairs,
    so that of a variant follows from it in one step.  Replaced words meet in
    equal variants with the same place deleted (``replaced``); an added word
    meets the shorter line as a whole (``added``)."""
    pair = "(xxhash64(get(words, {}), get(words, {})) & 1099511627775L)"
    first = "if(shares_tail, 0, cast(floor((n_words - 1) / 2) as int))"
    last = "if(shares_head, n_words - 1, cast(floor(n_words / 2) as int) + 1)"
    signature = f"aggregate(sequence(0, n_words), 0L, (sum, i) -> sum + {pair.format('i - 1', 'i')})"
    deleted = (f"transform(sequence({first}, {last}), i -> struct(i, signature - {pair.format('i - 1', 'i')}"
               f" - {pair.format('i', 'i + 1')} + {pair.format('i - 1', 'i + 1')} as rest))")
    keys = ("concat(array(struct(xxhash64('added', n_words, signature) as key, true as whole)), "
            "flatten(transform(deleted, v -> array("
            "struct(xxhash64('added', n_words - 1, v.rest) as key, false as whole), "
            "struct(xxhash64('replaced', n_words, v.rest, v.i) as key, true as whole)))))")
    return (lines.withColumn("words", F.split("line", " ")).withColumn("signature", F.expr(signature))
            .withColumn("deleted", F.expr(deleted)).select("line_hash", F.explode(F.expr(keys)).alias("v"))
            .select("line_hash", "v.key", "v.whole"))


def _within_one_word(a: str, b: str) -> Column:
    """Whether one edit at most turns word array ``a`` into ``b``."""
    differs = f"array_position(zip_with({a}, {b}, (x, y) -> not (x <=> y)), true)"
    rest = "slice({0}, cast({1} as int) + {2}, size({0}))"
    same = " OR ".join(f"{rest.format(a, differs, i)} = {rest.format(b, differs, j)}" for i, j in ((1, 1), (1, 0), (0, 1)))
    return F.expr(f"{differs} = 0 OR {same}")


def _near_copies(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """For each distinct line with an earlier near copy, the place of its group's earliest line."""
    halves = _halves(lines)
    shared = halves.groupBy("half").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a <> b")
    sides = halves.join(shared.select("half"), "half").groupBy("line_hash").agg(
        F.max("is_head").alias("shares_head"), F.max(~F.col("is_head")).alias("shares_tail"))
    places = distinct.join(sides, "line_hash").select("line_hash", "place", "shares_head", "shares_tail")
    candidates = lines.join(places, "line_hash").where(
        (F.col("doc_id") == F.col("place.doc_id")) & (F.col("line_no") == F.col("place.line_no"))).select(
        "line_hash", "place", "line", "n_words", "shares_head", "shares_tail").checkpoint()
    variants = _variants(candidates)
    met = variants.groupBy("key").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b"), F.max("whole").alias(
        "any_whole")).where("a <> b AND any_whole").select("key")
    members = variants.join(met, "key").join(candidates.select("line_hash", "place"), "line_hash").checkpoint()
    # under an 'added' key only the shorter line, present as a whole, is near to the others
    earliest = members.groupBy("key").agg(F.min("place").alias("any"), F.min(F.when(F.col("whole"), F.col("place"))).alias("of_whole"))
    pairs = members.join(earliest, "key").select("line_hash", "place", F.when(
        F.col("whole"), F.col("any")).otherwise(F.col("of_whole")).alias("kept")).where("kept < place").distinct()
    texts = candidates.select("place", F.split("line", " ").alias("words"))
    near = (pairs.join(texts, "place").join(texts.select(F.col("place").alias("kept"), F.col("words").alias("others")), "kept")
            .where(_within_one_word("words", "others")).groupBy("line_hash", "place").agg(F.min("kept").alias("near"))).checkpoint()
    while True:  # each round doubles how far a line has followed its chain
        further = near.select(F.col("place").alias("near"), F.col("near").alias("next"))
        near = near.join(further, "near", "left").select("line_hash", "place", F.coalesce("next", "near").alias("near"), "next").checkpoint()
        if near.where("next IS NOT NULL").isEmpty():
            return near.select("line_hash", "near")
        near = near.drop("next")


def repeated_lines(df: DataFrame) -> DataFrame:
    """Lines of ``df`` (doc_id, text) to remove: ``doc_id``, ``line_no`` from 0,
    the place of the earlier line that stands for it, and whether it is a near
    copy (``edited``) or an exact one."""
    lines = _lines(df)
    distinct = lines.groupBy("line_hash").agg(F.min(F.struct("doc_id", "line_no")).alias("place"),
                                              F.count(F.lit(1)).alias("copies")).checkpoint()
    near = _near_copies(lines.where(F.col("n_words") >= MIN_WORDS), distinct)
    marks = distinct.join(near, "line_hash", "left").where("copies > 1 OR near IS NOT NULL").select(
        "line_hash", F.coalesce("near", "place").alias("kept"), F.col("near").isNotNull().alias("edited"))
    return lines.select("line_hash", "doc_id", "line_no").join(marks, "line_hash").where(
        F.struct("doc_id", "line_no") != F.col("kept")).select(
        "doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"), "edited")


def remove_lines(df: DataFrame, lines: DataFrame) -> DataFrame:
    """``df`` without the given lines (doc_id, line_no).  A document of which no
    text is left is dropped; one without any removed line is passed through."""
    removed = lines.groupBy("doc_id").agg(F.collect_list("line_no").alias("_removed"))
    kept = F.expr("array_join(transform(array_except(sequence(0, size(_lines) - 1), _removed), i -> _lines[i]), '\n')")
    columns = df.columns
    return (df.join(removed, "doc_id", "left").withColumn("_lines", F.split("text", "\n")).withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept))
            .where("_removed IS NULL OR trim(text) <> ''").select(columns))
