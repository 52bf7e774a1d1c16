"""Value histories of slowly changing attributes, computed on wide rows.

All attributes of a source change with its wide rows, so versions, runs and
month-over-month changes of every attribute are found in one window per client,
and only the rows that matter are unpivoted.  The windows hold one client's
short history each.  Dates are kept as ``yyyy-MM-dd`` text, whose text order is
date order; arithmetic is done on parsed dates, and the open end 9999-12-31 is
never used in arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions import parse_date, value_text

OPEN_END = "9999-12-31"


def scd2_versions_wide(wide: DataFrame, entity: str, start: str, attributes: dict[str, int],
                       value_types: dict) -> DataFrame:
    """Versions of each attribute's value from wide rows, one per entity and start.

    A row opens a version of an attribute when it is the entity's first or its
    value differs from the row before (NULL equal to NULL).  A version ends the day
    before the next one starts, the last one at 9999-12-31.  Rows whose start is not
    a valid date are left out, and delivered end dates play no part.

    Each attribute's cells follow the entity's wide rows in the same start
    order, so the change detection of every attribute runs in one window
    partitioned by the entity alone: a per-attribute ``lag`` marks the
    openers, and a backwards running ``last`` (a growing frame, linear per
    entity) finds each attribute's next opener.  Only the openers are
    unpivoted at the end, so the shuffle moves wide rows, not one row per
    attribute.  ``attributes`` maps column name to attribute id.
    """
    valid = wide.where(parse_date(F.col(start)).isNotNull())
    names = list(attributes)
    text = valid.select(F.col(entity), F.col(start),
                        *[value_text(F.col(c), value_types[c]).alias(f"_v{i}") for i, c in enumerate(names)])
    fwd = Window.partitionBy(entity).orderBy(start)
    first = F.row_number().over(fwd) == 1
    opened = text.select(
        entity, start, *[f"_v{i}" for i in range(len(names))],
        *[(first | ~F.col(f"_v{i}").eqNullSafe(F.lag(f"_v{i}").over(fwd))).alias(f"_o{i}") for i in range(len(names))])
    back = Window.partitionBy(entity).orderBy(F.col(start).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ends = opened.select(
        entity, start, *[f"_v{i}" for i in range(len(names))], *[f"_o{i}" for i in range(len(names))],
        *[F.last(F.when(F.col(f"_o{i}"), F.col(start)), ignorenulls=True).over(back).alias(f"_n{i}")
          for i in range(len(names))])
    cells = F.inline(F.array(*[
        F.struct(F.lit(attributes[c]).cast("int").alias("attribute_id"), F.col(f"_v{i}").alias("attribute_value"),
                 F.col(f"_o{i}").alias("_open"), F.col(f"_n{i}").alias("_next"))
        for i, c in enumerate(names)]))
    long = ends.select(F.col(entity).alias("client_id"), F.col(start).alias("row_actual_from"), cells)
    return long.where(F.col("_open")).select(
        "client_id", "attribute_id", "attribute_value", "row_actual_from",
        F.coalesce(F.date_format(F.date_sub(F.to_date("_next"), 1), "yyyy-MM-dd"), F.lit(OPEN_END))
        .alias("row_actual_to"))


def month_over_month_wide(wide: DataFrame, entity: str, attributes: dict[str, int], value_types: dict) -> DataFrame:
    """Cells that have a value at the previous month end, with that value.

    Computed on one monthly source's wide rows: one window per entity over
    its report months, which looks at all rows of the month before, so rows
    within a month do not hide its end; only the compared cells are unpivoted.  Returns (client_id,
    attribute_id, report_dt, previous_value, attribute_value).
    """
    names = list(attributes)
    d = parse_date(F.col("report_dt"))
    text = wide.select(F.col(entity), "report_dt", *_packed_values(names, value_types)).withColumn(
        "_month", F.year(d) * 12 + F.month(d))
    # all rows of the month before; one of them at most is at its end
    w = Window.partitionBy(entity).orderBy("_month").rangeBetween(-1, -1)
    values = [f"_v{i}" for i in range(len(names))]
    before = F.max(F.when(d == F.last_day(d), F.struct(*values))).over(w)
    marked = text.select(entity, "report_dt", *values, before.alias("_before")).select(
        entity, "report_dt", *values, F.col("_before").isNotNull().alias("_follows"),
        *[F.col(f"_before._v{i}").alias(f"_p{i}") for i in range(len(names))])
    cells = F.inline(F.array(*[
        F.struct(F.lit(attributes[c]).cast("int").alias("attribute_id"), F.col(f"_p{i}").alias("previous_value"),
                 F.col(f"_v{i}").alias("attribute_value"))
        for i, c in enumerate(names)]))
    return marked.where(F.col("_follows")).select(F.col(entity).alias("client_id"), "report_dt", cells).select(
        "client_id", "attribute_id", "report_dt", "previous_value", "attribute_value")


def monthly_changes_wide(wide: DataFrame, entity: str, attributes: dict[str, int], value_types: dict) -> DataFrame:
    """Cells whose value differs from the one at the previous month end."""
    compared = month_over_month_wide(wide, entity, attributes, value_types)
    return compared.where(~F.col("attribute_value").eqNullSafe(F.col("previous_value")))


def _packed_values(names: list[str], value_types: dict) -> list[Column]:
    return [value_text(F.col(c), value_types[c]).alias(f"_v{i}") for i, c in enumerate(names)]


def _cells_of(struct_col: str, names: list[str], attributes: dict[str, int], value_name: str) -> Column:
    """Unpivot the value fields of a packed struct into (attribute_id, value) rows."""
    return F.inline(F.array(*[
        F.struct(F.lit(attributes[c]).cast("int").alias("attribute_id"),
                 F.col(f"{struct_col}._v{i}").alias(value_name))
        for i, c in enumerate(names)]))


def latest_wide(wide: DataFrame, entity: str, order_col: str, attributes: dict[str, int],
                value_types: dict) -> DataFrame:
    """Per entity, the values of its wide row with the greatest ``order_col``.

    Every attribute of a source is present in each of its wide rows, so the
    latest cell of each attribute comes from the entity's latest wide row:
    one aggregation per entity (partial before the shuffle), then an unpivot
    of that row.  Returns (client_id, attribute_id, attribute_value, order_col).
    """
    names = list(attributes)
    packed = F.struct(F.col(order_col).alias("_at"), *_packed_values(names, value_types))
    top = wide.groupBy(entity).agg(F.max(packed).alias("_t"))
    return top.select(F.col(entity).alias("client_id"), F.col("_t._at").alias(order_col),
                      _cells_of("_t", names, attributes, "attribute_value"))


def values_on_two_dates(wide: DataFrame, entity: str, attributes: dict[str, int], value_types: dict,
                        a: str, b: str) -> DataFrame:
    """Per entity and attribute, the covering values on dates ``a`` and ``b``.

    For each date the entity's covering wide row with the greatest start is
    found by one aggregation per entity; both are unpivoted side by side.
    Returns (client_id, attribute_id, value_at_a, value_at_b, present_at_a,
    present_at_b) for entities covered on at least one date.
    """
    names = list(attributes)
    vals = _packed_values(names, value_types)
    covers = {d: (F.col("row_actual_from") <= F.lit(d)) & (F.lit(d) <= F.col("row_actual_to")) for d in (a, b)}
    cand = wide.where(covers[a] | covers[b])
    both = cand.groupBy(entity).agg(
        F.max(F.when(covers[a], F.struct(F.col("row_actual_from").alias("_at"), *vals))).alias("_a"),
        F.max(F.when(covers[b], F.struct(F.col("row_actual_from").alias("_at"), *vals))).alias("_b"))
    cells = F.inline(F.array(*[
        F.struct(F.lit(attributes[c]).cast("int").alias("attribute_id"),
                 F.col(f"_a._v{i}").alias("value_at_a"), F.col(f"_b._v{i}").alias("value_at_b"))
        for i, c in enumerate(names)]))
    return both.select(F.col(entity).alias("client_id"), F.col("_a").isNotNull().alias("present_at_a"),
                       F.col("_b").isNotNull().alias("present_at_b"), cells).select(
        "client_id", "attribute_id", "value_at_a", "value_at_b", "present_at_a", "present_at_b")


def runs_wide(wide: DataFrame, entity: str, start_col: str, end_col: str, adjacent, attributes: dict[str, int],
              value_types: dict) -> DataFrame:
    """Runs of rows with one value per attribute, computed on wide rows.

    ``adjacent(window)`` is a column saying whether a row continues straight
    from the previous row of its entity (the same for every attribute); a
    row joins the previous row's run of an attribute when it is adjacent and
    the attribute's value is equal (NULL equal to NULL).  Each run gives one
    row: (client_id, attribute_id, attribute_value, start, end of its last
    row, rows in the run).  Run ends come from a backwards running ``last``
    over the next run start, so everything stays in one window partitioned
    by the entity.
    """
    names = list(attributes)
    n = len(names)
    fwd = Window.partitionBy(entity).orderBy(start_col)
    text = wide.select(F.col(entity), start_col, end_col, *_packed_values(names, value_types))
    marked = text.select(
        entity, start_col, end_col, *[f"_v{i}" for i in range(n)],
        F.row_number().over(fwd).alias("_rn"),
        F.lag(end_col).over(fwd).alias("_prev_end"),
        F.coalesce(adjacent(fwd), F.lit(False)).alias("_adj"),
        *[F.lag(f"_v{i}").over(fwd).alias(f"_p{i}") for i in range(n)])
    starts = marked.select(
        entity, start_col, end_col, "_rn", "_prev_end", *[f"_v{i}" for i in range(n)],
        *[(~(F.col("_adj") & F.col(f"_v{i}").eqNullSafe(F.col(f"_p{i}")))).alias(f"_s{i}") for i in range(n)])
    back = Window.partitionBy(entity).orderBy(F.col(start_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(entity)
    ends = starts.select(
        entity, start_col, "_rn", *[f"_v{i}" for i in range(n)], *[f"_s{i}" for i in range(n)],
        F.count(F.lit(1)).over(whole).alias("_total"),
        F.max_by(end_col, start_col).over(whole).alias("_last_end"),
        *[F.last(F.when(F.col(f"_s{i}"), F.struct("_rn", "_prev_end")), ignorenulls=True).over(back).alias(f"_x{i}")
          for i in range(n)])
    cells = F.inline(F.array(*[
        F.struct(F.lit(attributes[c]).cast("int").alias("attribute_id"), F.col(f"_v{i}").alias("attribute_value"),
                 F.col(f"_s{i}").alias("_start"),
                 F.coalesce(F.col(f"_x{i}._prev_end"), F.col("_last_end")).alias("_end"),
                 (F.coalesce(F.col(f"_x{i}._rn"), F.col("_total") + 1) - F.col("_rn")).cast("int").alias("_rows"))
        for i, c in enumerate(names)]))
    long = ends.select(F.col(entity).alias("client_id"), F.col(start_col).alias("_first"), cells)
    return long.where(F.col("_start")).select("client_id", "attribute_id", "attribute_value", "_first", "_end",
                                              "_rows")
