"""Questions answered from the fact tables: as-of reads, value runs and
changes, point-in-time enrichment, interval checks and attribute profiles."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrhouse.functions import data_type_label, parse_date
from attrhouse.model import MONTHLY_SCHEMA, conform
from attrhouse.operators import catalog, eav, scd
from attrhouse.plans.common import (
    Inputs, client_keys, daily_facts, daily_winners, keyed_winners, load_inputs, monthly_facts, monthly_winners,
)
from attrhouse.plans.warehouse import upsert_monthly, write_monthly
from attrhouse.sources import read_table
from attrhouse.sources.sinks import read_stored, work_root

# Values that a frequent-items sketch follows at once.
SKETCH_ITEMS = 10_000


def _facts(spark: SparkSession, data_dir: str) -> tuple[Inputs, DataFrame, DataFrame]:
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    return inputs, monthly_facts(inputs, k), daily_facts(inputs, k)


def _attribute_types(inputs: Inputs) -> DataFrame:
    """(attribute_id, attribute_name, data_type); registry-sized, so broadcast."""
    cat = catalog.attribute_catalog(inputs.registry_df)
    return F.broadcast(cat.select("attribute_id", "attribute_name",
                                  data_type_label(F.col("attribute_name")).alias("data_type")))


def pivot_eav_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per client and month, one text column per monthly attribute.

    The pivot values are given, so Spark does not run a job to find them;
    the pivot is a single aggregation keyed by (client, month).  Facts are dealt
    out by client and month first, as an aggregation on both sides of the shuffle would
    also sort all facts of the tasks that make them.
    """
    inputs, monthly, _ = _facts(spark, data_dir)
    attrs = [(aid, name, spec) for aid, name, spec in inputs.registry.attribute_rows() if spec.is_monthly]
    wide = monthly.repartition("client_id", "report_dt").groupBy("client_id", "report_dt").pivot("attribute_id", [aid for aid, _, _ in attrs]) \
        .agg(F.first("attribute_value"))
    return wide.select("client_id", "report_dt", *[F.col(str(aid)).alias(name) for aid, name, _ in attrs])


def _keyed_winners(inputs: Inputs, k: DataFrame, spec, winners):
    """Winning wide rows of a source with an int ``client_id``, its value types and attribute ids."""
    src = inputs.source(spec)
    won = keyed_winners(src, k, winners).withColumn("client_id", F.col("client_id").cast("int"))
    types = {f.name: f.dataType for f in src.schema.fields}
    return won, types, {c: inputs.attribute_ids[c] for c in spec.attribute_columns}


def monthly_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's monthly attribute value from its latest report month.

    Per monthly source, one aggregation per client picks the latest wide row
    (:func:`scd.latest_wide`); its values are then unpivoted.
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    parts = []
    for spec in inputs.registry.monthly:
        won, types, attrs = _keyed_winners(inputs, k, spec, monthly_winners)
        parts.append(scd.latest_wide(won, "client_id", "report_dt", attrs, types))
    return reduce(DataFrame.unionByName, parts).select("client_id", "attribute_id", "report_dt", "attribute_value")


def client_snapshot_as_of(spark: SparkSession, data_dir: str, day: str = "2025-04-15") -> DataFrame:
    """Every client's value of every attribute as known on ``day``.

    Daily attributes: the covering interval with the greatest start.
    Monthly attributes: the latest report month on or before ``day``.
    Rows are filtered before the aggregation, and the aggregation runs per
    client over wide rows (:func:`scd.latest_wide`), so only candidate wide
    rows shuffle.
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    d = F.lit(day)
    parts = []
    for spec in inputs.registry.daily:
        won, types, attrs = _keyed_winners(inputs, k, spec, daily_winners)
        cover = won.where((F.col("row_actual_from") <= d) & (d <= F.col("row_actual_to")))
        parts.append(scd.latest_wide(cover, "client_id", "row_actual_from", attrs, types)
                     .withColumnRenamed("row_actual_from", "value_date"))
    for spec in inputs.registry.monthly:
        won, types, attrs = _keyed_winners(inputs, k, spec, monthly_winners)
        parts.append(scd.latest_wide(won.where(F.col("report_dt") <= d), "client_id", "report_dt", attrs, types)
                     .withColumnRenamed("report_dt", "value_date"))
    return reduce(DataFrame.unionByName, parts).select("client_id", "attribute_id", "attribute_value", "value_date")


def eav_as_of(spark: SparkSession, data_dir: str, day: str = "2025-03-15") -> DataFrame:
    """All daily SCD2 rows whose interval covers ``day``.

    The covering test runs on the winning wide rows, before they are keyed
    and unpivoted, so only covering intervals reach the join.
    """
    inputs = load_inputs(spark, data_dir)
    d = F.lit(day)
    return daily_facts(inputs, client_keys(inputs),
                       winners_where=(F.col("row_actual_from") <= d) & (d <= F.col("row_actual_to")))


def snapshot_diff_between_dates(spark: SparkSession, data_dir: str,
                                a: str = "2025-03-01", b: str = "2025-06-01") -> DataFrame:
    """Daily values that differ between two dates (absent differs from NULL).

    One aggregation per client over the wide rows covering either date
    (:func:`scd.values_on_two_dates`) finds both values of every attribute.
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    parts = []
    for spec in inputs.registry.daily:
        won, types, attrs = _keyed_winners(inputs, k, spec, daily_winners)
        parts.append(scd.values_on_two_dates(won, "client_id", attrs, types, a, b))
    both = reduce(DataFrame.unionByName, parts)
    differ = (F.col("present_at_a") != F.col("present_at_b")) | ~F.col("value_at_a").eqNullSafe(F.col("value_at_b"))
    return both.where(differ)


def scd2_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value versions by change detection over the daily cells.

    Computed on the winning wide rows (:func:`scd.scd2_versions_wide`), which
    hold exactly the daily cells, so the window shuffle moves wide rows.
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    parts = []
    for spec in inputs.registry.daily:
        won, types, attrs = _keyed_winners(inputs, k, spec, daily_winners)
        parts.append(scd.scd2_versions_wide(won, "client_id", "row_actual_from", attrs, types))
    return reduce(DataFrame.unionByName, parts)


def scd2_compact_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent daily intervals with equal values merged.

    A row continues the previous one when both have valid, non-reversed
    dates and it starts the day after the previous one ends; runs are found
    per client on wide rows (:func:`scd.runs_wide`).
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)

    def adjacent(w):
        start, end = parse_date(F.col("row_actual_from")), parse_date(F.col("row_actual_to"))
        ok = start.isNotNull() & end.isNotNull() & (end >= start)
        return ok & F.lag(ok).over(w) & (start == F.date_add(F.lag(end).over(w), 1))

    parts = []
    for spec in inputs.registry.daily:
        won, types, attrs = _keyed_winners(inputs, k, spec, daily_winners)
        parts.append(scd.runs_wide(won, "client_id", "row_actual_from", "row_actual_to", adjacent, attrs, types))
    return reduce(DataFrame.unionByName, parts).select(
        "client_id", "attribute_id", "attribute_value", F.col("_first").alias("row_actual_from"),
        F.col("_end").alias("row_actual_to"), F.col("_rows").alias("merged_rows"))


def monthly_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly values that differ from the previous month end's value.

    Computed per monthly source on its winning wide rows
    (:func:`scd.monthly_changes_wide`): one window per client, so the
    shuffle moves wide rows rather than one row per attribute.
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    parts = []
    for spec in inputs.registry.monthly:
        won, types, attrs = _keyed_winners(inputs, k, spec, monthly_winners)
        parts.append(scd.monthly_changes_wide(won, "client_id", attrs, types))
    return reduce(DataFrame.unionByName, parts)


def monthly_to_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive month ends with one value, found per client on wide rows."""
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)

    def adjacent(w):
        d = parse_date(F.col("report_dt"))
        return d == F.last_day(F.add_months(F.lag(d).over(w), 1))

    parts = []
    for spec in inputs.registry.monthly:
        won, types, attrs = _keyed_winners(inputs, k, spec, monthly_winners)
        parts.append(scd.runs_wide(won, "client_id", "report_dt", "report_dt", adjacent, attrs, types))
    return reduce(DataFrame.unionByName, parts).select(
        "client_id", "attribute_id", "attribute_value", F.col("_first").alias("first_report_dt"),
        F.col("_end").alias("last_report_dt"), F.col("_rows").alias("months"))


def attribute_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly attribute and report month: clients with a value one month
    earlier, how many of them changed value, and the changed share.

    A source whose share jumps in one month has usually changed what it
    sends, not its clients.  Built on the month-over-month comparison of
    wide rows (:func:`scd.month_over_month_wide`).
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    parts = []
    for spec in inputs.registry.monthly:
        won, types, attrs = _keyed_winners(inputs, k, spec, monthly_winners)
        parts.append(scd.month_over_month_wide(won, "client_id", attrs, types))
    changed = ~F.col("attribute_value").eqNullSafe(F.col("previous_value"))
    return reduce(DataFrame.unionByName, parts).groupBy("attribute_id", "report_dt").agg(
        F.count(F.lit(1)).alias("compared_clients"),
        F.count_if(changed).alias("changed_clients"),
    ).withColumn("changed_share", F.col("changed_clients") / F.col("compared_clients"))


def attribute_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intervals starting per attribute and calendar month, and their clients.

    Every winning daily wide row starts one interval of each of its source's
    attributes, so the counts are taken once per start month on wide rows
    and repeated for each attribute of the source.
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    parts = []
    for spec in inputs.registry.daily:
        won, _, attrs = _keyed_winners(inputs, k, spec, daily_winners)
        per_month = won.groupBy(F.substring("row_actual_from", 1, 7).alias("start_month")).agg(
            F.count(F.lit(1)).alias("interval_count"), F.countDistinct("client_id").alias("client_count"))
        ids = F.explode(F.array(*[F.lit(a).cast("int") for a in attrs.values()])).alias("attribute_id")
        parts.append(per_month.select(ids, "start_month", "interval_count", "client_count"))
    return reduce(DataFrame.unionByName, parts)


def _cells(inputs: Inputs, with_period: bool = False) -> DataFrame:
    """(attribute_id, attribute_value[, report_dt]) of every monthly and daily SCD cell.

    The cells of the fact tables are the unpivoted winning wide rows; the
    profiles need no client key, so the key map is neither built nor joined.
    """
    ids = inputs.attribute_ids
    parts = []
    for spec in inputs.registry.sources:
        if with_period and not spec.is_monthly:
            continue
        winners = monthly_winners if spec.is_monthly else daily_winners
        keep = ["report_dt"] if with_period else []
        parts.append(eav.unpivot_to_ids(winners(inputs.source(spec)), keep, spec, ids))
    return reduce(DataFrame.unionByName, parts)


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile per attribute: cells, NULLs, distinct values, numeric range.

    Two aggregations: first per (attribute, value), where the partial
    aggregate collapses repeated values inside each task, then per attribute
    over the distinct values only.  The value text is read as a number once
    per distinct value, not once per cell.
    """
    inputs = load_inputs(spark, data_dir)
    per_value = _cells(inputs).groupBy("attribute_id", "attribute_value").agg(
        F.count(F.lit(1)).alias("_n"))
    typed = per_value.join(_attribute_types(inputs), "attribute_id")
    numeric = F.when(F.col("data_type").isin("DECIMAL", "INT"), F.col("attribute_value").try_cast("decimal(18,2)"))
    return typed.groupBy("attribute_id").agg(
        F.sum("_n").cast("long").alias("cells"),
        F.coalesce(F.sum(F.when(F.col("attribute_value").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_cells"),
        F.count("attribute_value").cast("long").alias("distinct_values"),
        F.min(numeric).alias("min_value"),
        F.max(numeric).alias("max_value"),
    )


def attribute_profile_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Cell and NULL counts with a HyperLogLog++ distinct estimate (relative error ``rsd``).

    Unlike the exact profile, the estimate needs no shuffle of distinct
    values: each task keeps one small sketch per attribute.
    """
    return _cells(load_inputs(spark, data_dir)).groupBy("attribute_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("attribute_value").isNull()).alias("null_cells"),
        F.approx_count_distinct("attribute_value", rsd).alias("approx_distinct_values"),
    )


def value_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of each monthly amount attribute per month.

    ``percentile_approx`` keeps a bounded summary per group (rank error
    below 1/accuracy of the group size) instead of sorting the values.
    """
    inputs = load_inputs(spark, data_dir)
    amounts = [aid for aid, name, spec in inputs.registry.attribute_rows() if spec.is_monthly and name.endswith("_amt")]
    v = F.col("attribute_value").try_cast("decimal(18,2)")
    vals = _cells(inputs, with_period=True).where(F.col("attribute_id").isin(amounts) & F.col("attribute_value").isNotNull()).select(
        "attribute_id", "report_dt", v.alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("attribute_id", "report_dt").agg(F.count("v").alias("value_count"), q.alias("_q")).select(
        "attribute_id", "report_dt", "value_count",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"))


def frequent_values_approx(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    """Values holding at least ``share`` of an attribute's non-NULL cells, with estimated counts.

    One aggregation keeps a frequent-items sketch of ``SKETCH_ITEMS`` values per attribute,
    whose counts are off by far less than a thousandth of the cells.  The cut lies a
    twentieth below ``share``, so no value is lost to the estimate.
    """
    cells = _cells(load_inputs(spark, data_dir)).where(F.col("attribute_value").isNotNull())
    found = cells.groupBy("attribute_id").agg(
        F.count(F.lit(1)).alias("cells"), F.expr(f"approx_top_k(attribute_value, {int(1 / share) + 1}, {SKETCH_ITEMS})").alias("top"))
    return found.select("attribute_id", "cells", F.inline("top")).where(F.col("count") >= F.col("cells") * (0.95 * share)).select(
        "attribute_id", F.col("item").alias("attribute_value"), F.col("count").alias("approx_count"))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each winning credit-card snapshot with the daily stop-list value valid on its report date.

    Range join by month buckets: each daily interval is expanded into the
    months it spans inside the report dates' range, then joined to the
    snapshots on (id, month) and filtered to the covering intervals.  An
    interval meets only the snapshots of the months it spans, never all
    snapshots of its client.
    """
    credit = read_table(spark, data_dir, "credit_cards_info")
    daily = read_table(spark, data_dir, "client_cards_daily")
    left = monthly_winners(credit).select("id", "report_dt", "client_income_amt",
                                          F.trunc(parse_date(F.col("report_dt")), "month").alias("_m"))
    bounds = left.agg(F.min("_m"), F.max("_m")).first()
    right = daily_winners(daily).select("id", "row_actual_from", "row_actual_to", "cc_stoplist")
    if bounds[0] is None:
        return left.select("id", "report_dt", "client_income_amt", F.lit(None).cast("string").alias("cc_stoplist"),
                           F.lit(None).cast("string").alias("stoplist_from"))
    lo, hi = F.lit(bounds[0]), F.lit(bounds[1])
    start = F.greatest(F.trunc(parse_date(F.col("row_actual_from")), "month"), lo)
    stop = F.least(F.trunc(parse_date(F.col("row_actual_to")), "month"), hi)
    months = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")))
    spans = right.select("*", F.explode(months).alias("_m"))
    joined = left.join(
        spans.withColumnRenamed("id", "_rid").withColumnRenamed("_m", "_rm"),
        (F.col("id") == F.col("_rid")) & (F.col("_m") == F.col("_rm"))
        & (F.col("row_actual_from") <= F.col("report_dt")) & (F.col("report_dt") <= F.col("row_actual_to")),
        "left")
    best = joined.groupBy("id", "report_dt").agg(
        F.first("client_income_amt").alias("client_income_amt"),
        F.max(F.when(F.col("row_actual_from").isNotNull(),
                     F.struct("row_actual_from", "cc_stoplist"))).alias("_hit"))
    return best.select("id", "report_dt", "client_income_amt", F.col("_hit.cc_stoplist").alias("cc_stoplist"),
                       F.col("_hit.row_actual_from").alias("stoplist_from"))


def interval_gap_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, overlaps and reversed intervals in each client's delivered daily history."""
    won = daily_winners(read_table(spark, data_dir, "client_cards_daily"))
    f, t = parse_date(F.col("row_actual_from")), parse_date(F.col("row_actual_to"))
    dated = won.where(f.isNotNull() & t.isNotNull()).select(
        F.col("id").alias("raw_client_id"), "row_actual_from", "row_actual_to", f.alias("_f"), t.alias("_t"))
    reversed_ = dated.where(F.col("_t") < F.col("_f")).select(
        "raw_client_id", "row_actual_from", "row_actual_to",
        F.lit(None).cast("string").alias("next_actual_from"), F.lit("reversed").alias("issue"))
    w = Window.partitionBy("raw_client_id").orderBy("row_actual_from")
    paired = dated.where(F.col("_t") >= F.col("_f")).withColumn("next_actual_from", F.lead("row_actual_from").over(w))
    nxt = parse_date(F.col("next_actual_from"))
    issue = (F.when(nxt <= F.col("_t"), F.lit("overlap"))
             .when(nxt > F.date_add(F.col("_t"), 1), F.lit("gap")))
    pairs = paired.select("raw_client_id", "row_actual_from", "row_actual_to", "next_actual_from",
                          issue.alias("issue")).where(F.col("issue").isNotNull())
    return pairs.unionByName(reversed_)


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent credit-card rows upserted into an SCD1 table built from first sends.

    The target is written partitioned by report month; the upsert rewrites
    only the months the re-sends touch.
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    spec = inputs.registry.source("credit_cards_info")
    first_send = F.col("loading_id") % 100 == 1
    only_credit = inputs.narrowed([spec])
    target = monthly_facts(only_credit, k, where=first_send)
    updates = monthly_facts(only_credit, k, where=~first_send)
    path = os.path.join(work_root(spark, "scd1_upsert"), "client_monthly_attrs_scd1")
    write_monthly(target, path)
    upsert_monthly(spark, path, conform(updates, MONTHLY_SCHEMA))
    return read_stored(spark, path, MONTHLY_SCHEMA)
