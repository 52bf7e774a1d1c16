"""Dated histories whose intervals overlap, as disjoint segments, and joins on them.

A delivered history has one row per entity and start day, and rows can overlap.  On each
day the covering row with the greatest start is valid.  ``disjoint_segments`` finds where
the valid row changes from the ends of the intervals alone, without listing days.  An
entity has one interval per start day at most, so its intervals fit in one row however
many source rows it had.

Days are ``yyyy-MM-dd`` text, both ends of an interval are inclusive, and 9999-12-31 is
the open end.  Rows with invalid dates or an end before their start are never valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions import parse_date
from attrhouse.model import OPEN_END

#: Rows of one entity that are merged in one task; entities with more are dealt to several.
GROUP_ROWS = 1_000_000


def day_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def disjoint_segments(df: DataFrame, values: list[str], entity: str = "id", start: str = "row_actual_from",
                      end: str = "row_actual_to") -> DataFrame:
    """Rows (entity, valid_from, valid_to, start, values) of the longest periods in which one
    row of ``df`` is valid.  ``df`` has one row per entity and start."""
    dated = df.where(parse_date(F.col(start)).isNotNull() & parse_date(F.col(end)).isNotNull() & (F.col(start) <= F.col(end)))
    rows = dated.groupBy(entity).agg(F.sort_array(F.collect_list(F.struct(
        F.col(start).alias("_start"), F.col(end).alias("_end"), *values)), asc=False).alias("rows"))
    after = f"date_format(date_add(cast(r._end as date), 1), 'yyyy-MM-dd')"
    cuts = (f"array_sort(array_distinct(concat(transform(rows, r -> r._start), "
            f"transform(filter(rows, r -> r._end < '{OPEN_END}'), r -> {after}))))")
    # rows are sorted by descending start, so the first that covers a day is the valid one
    periods = ("transform(cuts, (cut, i) -> struct(cut as valid_from, get(cuts, i + 1) as next, "
               "get(filter(rows, r -> r._start <= cut AND r._end >= cut), 0) as valid))")
    found = rows.withColumn("cuts", F.expr(cuts)).select(entity, F.explode(F.expr(periods)).alias("p")).where("p.valid IS NOT NULL")
    return found.select(entity, "p.valid_from", F.coalesce(day_text(F.date_sub(F.to_date("p.next"), 1)), F.lit(OPEN_END)).alias(
        "valid_to"), F.col("p.valid._start").alias(start), *(F.col(f"p.valid.{c}").alias(c) for c in values))


def as_of_join(events: DataFrame, day: Column, segments: DataFrame, entity: str = "id", group_rows: int = GROUP_ROWS) -> DataFrame:
    """Every row of ``events`` with the columns of the segment that covers its ``day``, NULL if none does.

    Events and segments of an entity are merged in date order, and each event takes the last
    segment that began before it.  Nothing is copied per day or month.  Entities with more
    than ``group_rows`` events are dealt to several tasks, each with all segments of the entity.
    """
    values = [c for c in segments.columns if c != entity]
    rows = events.withColumn("_day", day)
    # at most one entity for each group_rows events
    hot = F.broadcast(rows.where(F.col(entity).isNotNull()).groupBy(entity).count().where(F.col("count") > group_rows).select(
        F.col(entity).alias("_hot"), F.ceil(F.col("count") / group_rows).cast("int").alias("_parts")))
    dealt = lambda df: df.join(hot, F.col(entity) == F.col("_hot"), "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    left = dealt(rows.where(F.col(entity).isNotNull())).select(
        F.col(entity).alias("_entity"), F.pmod(F.xxhash64(*events.columns), F.col("_parts")).cast("int").alias("_part"), "_day",
        F.struct(*events.columns).alias("_event"), F.lit(None).cast(segments.select(F.struct(*values)).schema[0].dataType).alias("_segment"))
    right = dealt(segments).select(
        F.col(entity).alias("_entity"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col("valid_from").alias("_day"),
        F.lit(None).cast(left.schema["_event"].dataType).alias("_event"), F.struct(*values).alias("_segment"))
    order = Window.partitionBy("_entity", "_part").orderBy("_day", F.col("_event").isNotNull())
    last = F.last("_segment", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    met = left.unionByName(right).withColumn("_segment", last).where("_event IS NOT NULL").select(
        "_event.*", F.when(F.col("_segment.valid_to") >= F.col("_day"), F.col("_segment")).alias("_segment"))
    without = events.where(F.col(entity).isNull()).withColumn("_segment", F.lit(None).cast(met.schema["_segment"].dataType))
    return met.unionByName(without).select(*events.columns, "_segment.*")


def split_by_month(df: DataFrame, first: str, last: str, since: str, until: str) -> DataFrame:
    """The periods ``first`` to ``last`` cut at month ends, with ``month``, the first day of
    each.  What lies before ``since`` or after ``until`` is left out, so open ends stay short."""
    begin, end = F.greatest(F.col(first), F.lit(since)), F.least(F.col(last), F.lit(until))
    months = F.when(begin <= end, F.sequence(F.trunc(F.to_date(begin), "month"), F.to_date(end), F.expr("INTERVAL 1 MONTH")))
    cut = df.withColumns({first: begin, last: end}).withColumn("month", F.explode(months))
    return cut.withColumns({first: F.greatest(first, day_text(F.col("month"))), last: F.least(last, day_text(F.last_day("month")))})


def merge_histories(histories: list[DataFrame], entity: str = "id") -> DataFrame:
    """One history of all columns of several disjoint ones (entity, valid_from, valid_to, values):
    the longest periods in which no value changes, without days that none covers."""
    values = [[c for c in h.columns if c not in (entity, "valid_from", "valid_to")] for h in histories]
    marks = []
    for k, (history, own) in enumerate(zip(histories, values)):
        state = F.struct(F.lit(True).alias("_present"), *own)
        kind = history.select(state).schema[0].dataType
        gone = F.struct(F.lit(False).alias("_present"), *(F.lit(None).cast(history.schema[c].dataType).alias(c) for c in own))
        for day, s, rows in ((F.col("valid_from"), state, history),
                             (day_text(F.date_add(F.to_date("valid_to"), 1)), gone, history.where(F.col("valid_to") < OPEN_END))):
            marks.append(rows.select(F.col(entity), day.alias("_day"), (s["_present"]).alias("_starts"), s.cast(kind).alias(f"_s{k}")))
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), marks)
    # a history that ends and goes on at the same day goes on
    order = Window.partitionBy(entity).orderBy("_day", "_starts")
    states = [F.last(f"_s{k}", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_s{k}") for k in range(len(histories))]
    known = changes.select(entity, "_day", F.lead("_day").over(order).alias("_next"), *states).where("_next IS NULL OR _next > _day")
    present = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"_s{k}._present"), F.lit(False)) for k in range(len(histories))])
    periods = known.where(present).select(
        entity, F.col("_day").alias("valid_from"), F.coalesce(day_text(F.date_sub(F.to_date("_next"), 1)), F.lit(OPEN_END)).alias("valid_to"),
        F.struct(*(F.col(f"_s{k}.{c}").alias(c) for k, own in enumerate(values) for c in own)).alias("_values"))
    by_day = Window.partitionBy(entity).orderBy("valid_from")
    # the open end is never added to: nothing follows it
    follows = F.date_sub(F.to_date("valid_from"), 1) == F.to_date(F.lag("valid_to").over(by_day))
    new = ~F.coalesce(follows & F.col("_values").eqNullSafe(F.lag("_values").over(by_day)), F.lit(False))
    runs = periods.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(by_day))
    return runs.groupBy(entity, "_run").agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
                                            F.min_by("_values", "valid_from").alias("_values")).select(
        entity, "valid_from", "valid_to", "_values.*")
