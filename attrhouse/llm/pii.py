"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and
further spans that a boosted-tree model takes for secrets or personal numbers.

The four kinds with a fixed format are found by pattern and check digits.  Broad
patterns then propose every long number, every long mixed token and whatever is assigned
to a word such as ``password``.  Gradient
boosted trees judge them by their format and the text around them.  They learn
from proposals that a check confirms, or that follow a telling word such as
``password``; those words and checks are not among the features, so the model
also finds spans without them.  They are fitted on the proposals of four fifths of all
texts; the limit on the probability is the lowest one that is right for ``PRECISION``
of the proposals in the other fifth.

Edge cases: null and empty texts have no spans; a proposal that overlaps a span
of fixed format is not reported again; when the proposals do not allow learning,
only the fixed formats are reported.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 0.95

# A search that starts only at the beginning of a run of its characters, or where
# the last match ended, finds the same matches without trying every character.
_FROM = r"(?:\G|(?<![{0}]))"
PATTERNS = {
    "email": _FROM.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _FROM.format("0-9") + r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "number": r"[0-9](?:[\x20./()-]?[0-9]){6}(?:[\x20./()-]?[0-9])*+",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
}
_ASSIGNED = r"(?i)(?:passw(?:or)?d|pwd|secret|token|key)[\"']?"
# the value may follow after a blank, an equals sign or colon, and a quote
PROPOSED["assigned"] = rf"(?<={_ASSIGNED}[ ]?[=:][ ]?[\"']?)(?<![^\s=:\"'])[^\s\"'=:]{{4,}}+"
_TELLING = r"(?i)(?:token|key|secret|passw|pwd|iban|ssn|account|konto|passport|phone|tel)\w*[\s\"'=:#]*$"
FEATURES = ["length", "digits", "capitals", "marks", "is_secret", "quoted", "assigned", "after_letter", "line_start", "before_letter"]


#: Matches whose places are added up at once; appending to a longer array would copy it each time.
_BLOCK = 200


def _spans() -> Column:
    """Start, end and text of all matches of the blocks, in characters, from the pieces between them."""
    return F.expr("""flatten(zip_with(blocks, slice(offsets, 1, size(blocks)), (b, offset) -> aggregate(b,
        named_struct('at', offset, 'out', cast(array() as array<struct<start: int, end: int, value: string, before: string, after: string>>)),
        (sum, x) -> named_struct('at', sum.at + length(x.pieces) + coalesce(length(x.found), 0), 'out', if(x.found is null, sum.out,
            array_append(sum.out, named_struct('start', sum.at + length(x.pieces), 'end', sum.at + length(x.pieces) + length(x.found),
                                               'value', x.found,
                                               'before', right(x.pieces, 24), 'after', left(x.next, 1))))), sum -> sum.out)))""")


def _matches(df: DataFrame, name: str, pattern: str, needed: str) -> DataFrame:
    """Adds the spans of a pattern; texts without a character it needs are not searched."""
    text = F.when(F.col("text").rlike(needed), F.col("text")).otherwise("")
    return (df.withColumn("found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
            .withColumn("pieces", F.split(text, pattern, -1))
            .withColumn("pieces", F.arrays_zip("found", "pieces", F.expr("slice(pieces, 2, size(pieces))").alias("next")))
            .withColumn("blocks", F.expr(f"transform(sequence(0, size(pieces) - 1, {_BLOCK}), k -> slice(pieces, k + 1, {_BLOCK}))"))
            .withColumn("offsets", F.expr("aggregate(blocks, array(0), (sums, b) -> array_append(sums, element_at(sums, -1) + "
                                          "aggregate(b, 0, (n, x) -> n + length(x.pieces) + coalesce(length(x.found), 0))))"))
            .withColumn(name, _spans()).drop("found", "pieces", "blocks", "offsets"))


_DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
_VALID = {
    "email": "true",
    "ip": "forall(split(s.value, '[.]'), p -> length(ltrim('0', p)) <= 3 AND coalesce(try_cast(ltrim('0', p) as int), 0) <= 255)",
    "card": f"""length({_DIGITS}) BETWEEN 16 AND 19 AND aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum + if(i % 2 = 1,
        cast(substring(reverse({_DIGITS}), i, 1) as int), cast(substring('0246813579', cast(substring(reverse({_DIGITS}), i, 1) as int) + 1, 1)
        as int))) % 10 = 0""",
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
}


def find_spans(df: DataFrame) -> DataFrame:
    """Rows (doc_id, content, email, ip, card, phone, proposed) for texts (doc_id, text)."""
    df = df.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    for kind, pattern in PATTERNS.items():
        df = _matches(df, kind, pattern, {"email": "@", "phone": r"\+"}.get(kind, "[0-9]"))
        df = df.withColumn(kind, F.expr(f"filter({kind}, s -> {_VALID[kind]})"))
    for kind, pattern in PROPOSED.items():
        df = _matches(df, kind, pattern, _ASSIGNED if kind == "assigned" else "[0-9]")
    around = "transform({0}, s -> struct('{0}' as kind, s.start as start, s.end as end, s.value as value, s.before as before, s.after as after))"
    return df.withColumn("proposed", F.expr(f"concat({', '.join(around.format(k) for k in PROPOSED)})")).select(
        "doc_id", "content", *PATTERNS, "proposed")


def _described(found: DataFrame) -> DataFrame:
    """One row per proposal with its features and whether a check or telling word confirms it."""
    checked = ", ".join(f"transform({k}, s -> struct('' as kind, s.start as start, s.end as end, s.value as value, '' as before, '' as after))"
                        for k in PATTERNS)
    spans = found.select("doc_id", "content", F.explode(F.expr(f"concat(proposed, {checked})")).alias("p")).select("doc_id", "content", "p.*")
    # a checked span overlaps if it ends after the start of the proposal, or is the next one and starts before its end
    place = Window.partitionBy("doc_id", "content").orderBy("start", "kind")
    ended = F.max(F.when(F.col("kind") == "", F.col("end"))).over(place.rowsBetween(Window.unboundedPreceding, 0))
    back = Window.partitionBy("doc_id", "content").orderBy(F.desc("start"), F.desc("kind"))
    begun = F.last(F.when(F.col("kind") == "", F.col("start")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    rows = spans.withColumn("known", F.coalesce(ended > F.col("start"), F.lit(False)) | F.coalesce(begun < F.col("end"), F.lit(False))).where("kind <> ''")
    share = lambda kept: F.length(F.regexp_replace("value", f"[^{kept}]", "")) / F.length("value")
    features = {"length": F.length("value"), "digits": share("0-9"), "capitals": share("A-Z"), "marks": share(r" ./()+_-"),
                "is_secret": F.col("kind") == "secret", "quoted": F.col("before").rlike("[\"'`]$"),
                "assigned": F.col("before").rlike("[=:][\\s\"']*$"), "after_letter": F.col("before").rlike(r"\p{L} ?$"),
                "line_start": F.col("before").rlike("(^|\n)$"), "before_letter": F.col("after").rlike(r"\p{L}")}
    return rows.withColumns({k: v.cast("double") for k, v in features.items()}).withColumn(
        "confirmed", (F.col("known") | F.col("before").rlike(_TELLING)).cast("double"))


def added_spans(found: DataFrame) -> DataFrame:
    """Proposals that the trees accept: rows (doc_id, content, kind, start, end)."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_described(found)).withColumn(
        "held", F.xxhash64("doc_id", F.lit("held")) % 5 == 0).checkpoint()
    kinds = {(r.held, r.confirmed) for r in rows.select("held", "confirmed").distinct().collect()}
    if len(kinds) < 4:
        return rows.select("doc_id", "content", "kind", "start", "end").limit(0)
    model = GBTClassifier(labelCol="confirmed", maxIter=10, maxDepth=4, seed=7).fit(rows.where("NOT held"))
    judged = lambda df: model.transform(df).withColumn("p", F.round(vector_to_array("probability")[1], 3))
    # precision of accepting everything from each probability upwards; at most 1,001 values
    steps = judged(rows.where("held")).groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.sum("confirmed").alias("right")).orderBy(
        F.desc("p")).collect()
    limit, n, right = 2.0, 0, 0.0
    for step in steps:
        n, right = n + step.n, right + step.right
        if right >= PRECISION * n:
            limit = step.p
    return judged(rows.where("NOT known")).where(F.col("p") >= limit).select("doc_id", "content", "kind", "start", "end")


def personal_spans(df: DataFrame) -> DataFrame:
    """For each row of ``df`` (doc_id, text): the checked spans by kind, and
    ``added``, the further ones (kind, start, end)."""
    found = find_spans(df).checkpoint()
    added = added_spans(found).groupBy("doc_id", "content").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("added"))
    return found.drop("proposed").join(added, ["doc_id", "content"], "left")


def span_report(df: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the checked spans, and all spans as text."""
    listed = lambda kind: f"transform({kind}, s -> concat('{kind}:', s.start, ':', s.end))"
    base = f"concat({', '.join(listed(k) for k in PATTERNS)})"
    added = "transform(coalesce(added, array()), s -> concat(s.kind, ':', s.start, ':', s.end))"
    return personal_spans(df).select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(F.expr(f"array_join({base}, ',')"), 256).alias("base_sha256"),
        F.expr(f"array_join(concat({base}, {added}), ',')").alias("spans"))
