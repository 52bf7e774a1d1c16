"""Documents that contain benchmark items, also with other numbers and names in them.

Numbers, units after a number and names are replaced by typed placeholders, which
turns a question into its template.  Windows of five template words of documents
and items meet in a hash join.  Where a window begins with a placeholder, the
value behind it is kept: in a re-parameterised copy each value of the item is
replaced by one and the same new value wherever it stands, so a passage counts
only if its values are consistent in that sense.  A window of nothing but placeholders
says nothing about its question, so there the values themselves must be equal.  A document is contaminated by
an item if at least ``MIN_SHARE`` of the item's windows are found in it.

Edge cases: null and empty texts contain nothing; items of fewer than five words
have no window and are never found; repeated items are reported each; only the
columns named here are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: Share of an item's windows that a document must contain.
MIN_SHARE = 0.8
#: Benchmark windows (about 50 bytes each) that are sent to all executors; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000

_NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
_UNIT = (r"(?<=#num#[ ]?)(?:km|cm|mm|m|kg|mg|g|t|l|ml|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?"
         r"|miles?|meters?|metres?|feet|inch(?:es)?|pounds?|dollars?|euros?|cents?|percent|%|€|\$|°[CF]?)(?![\p{L}\p{N}])")
# a capital after another word of the same sentence
_NAME = r"(?<=[\p{L}\p{N},;] )\p{Lu}\p{Ll}+"


def _template(text: Column) -> Column:
    """The text with placeholders; white space, and so the number of words, stays."""
    numbers = F.regexp_replace(F.regexp_replace(text, _NUMBER, "#num#"), _UNIT, "#unit#")
    text = F.when(text.rlike("[0-9]"), numbers).otherwise(text)
    return F.lower(F.regexp_replace(text, _NAME, "#name#"))


def _windows(df: DataFrame, key: str) -> DataFrame:
    """Rows (key, at, window, slot) of all template windows; ``slot`` is the value
    behind a placeholder that the window begins with."""
    words = lambda text: F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")
    hashes = "transform(template, w -> xxhash64(w))"
    window = ", ".join(f"hashes[i + {k}]" for k in range(WINDOW))
    values = ", ".join(f"words[i + {k}]" for k in range(WINDOW))
    only_values = " AND ".join(f"contains(template[i + {k}], '#')" for k in range(WINDOW))
    return (df.where("text IS NOT NULL").select(key, words(F.col("text")).alias("words"), words(_template(F.col("text"))).alias("template"))
            .where(F.size("template") >= WINDOW).withColumn("hashes", F.expr(hashes))
            .select(key, F.explode(F.expr(
                f"transform(sequence(0, size(hashes) - {WINDOW}), i -> struct(i as at, if({only_values}, xxhash64({values}), xxhash64({window})) as window, "
                "if(contains(template[i], '#'), words[i], null) as slot))")).alias("w")).select(key, "w.*"))


def contaminated(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, share) of the documents that contain an item, with
    the share of its windows found."""
    items = _windows(benchmark, "item_id").withColumnRenamed("at", "item_at").withColumnRenamed("slot", "item_slot").checkpoint()
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"))
    side = F.broadcast(items) if items.count() <= BROADCAST_WINDOWS else items
    met = _windows(df, "doc_id").join(side, "window")
    slots = F.when(F.col("item_slot").isNotNull(), F.struct("item_slot", "slot"))
    passages = met.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("offset")).agg(
        F.collect_set("item_at").alias("found"), F.collect_set(slots).alias("values"))
    consistent = F.expr("size(array_distinct(values.item_slot)) = size(values)")
    return (passages.where(consistent).select("doc_id", "item_id", F.explode("found").alias("at"))
            .groupBy("doc_id", "item_id").agg(F.countDistinct("at").alias("n")).join(sizes, "item_id")
            .withColumn("share", F.col("n") / F.col("n_windows")).where(F.col("share") >= MIN_SHARE)
            .select("doc_id", "item_id", "share"))
