"""What was valid for a client on a day, in a month or between decisions: events with the
attributes of their day, risk profiles, timelines, roll rates and restated values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrhouse.functions import parse_date, value_text
from attrhouse.operators import dedup
from attrhouse.operators.segments import as_of_join, day_text, disjoint_segments, merge_histories, split_by_month
from attrhouse.plans.common import daily_winners, load_inputs, monthly_winners
from attrhouse.sources import read_registry, read_table

OVERDUE = "lne_tot_debt_ovrd_rub_amt"
#: Last day that the daily source covers.
LAST_DAY = "2025-06-30"


def _attributes(spark: SparkSession, data_dir: str, source: str) -> list[str]:
    return list(read_registry(spark, data_dir).source(source).attribute_columns)


def _daily_segments(spark: SparkSession, data_dir: str, values: list[str]) -> DataFrame:
    won = daily_winners(read_table(spark, data_dir, "client_cards_daily"))
    return disjoint_segments(won, values)


def events_as_of_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client event with the daily attributes valid on the day it happened."""
    events = read_table(spark, data_dir, "client_events").select("event_id", "id", "event_dtime", "event_type", "event_amt")
    values = _attributes(spark, data_dir, "client_cards_daily")
    joined = as_of_join(events, day_text(F.col("event_dtime")), _daily_segments(spark, data_dir, values))
    return joined.select(*events.columns, *values, "row_actual_from")


def _side_by_side(left: DataFrame, right: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows of two tables with the same key in one row, NULL where a table has none."""
    both = left.unionByName(right, allowMissingColumns=True)
    own = [[c for c in df.columns if c not in key] for df in (left, right)]
    packed = [F.max(F.when(F.col("_of") == k, F.struct(*(c for c in cols if c != "_of")))).alias(f"_{k}") for k, cols in enumerate(own)]
    return both.groupBy(*key).agg(*packed).select(*key, "_0.*", "_1.*")


def _monthly_rows(spark: SparkSession, data_dir: str, credit: list[str], debit: list[str], known: Column | None = None) -> DataFrame:
    """One row per client and report date with columns of the winning credit and debit rows."""
    parts = []
    for k, (name, columns) in enumerate((("credit_cards_info", credit), ("deb_cards_info", debit))):
        rows = read_table(spark, data_dir, name).where(parse_date(F.col("report_dt")).isNotNull())
        won = monthly_winners(rows if known is None else rows.where(known))
        parts.append(won.select("id", "report_dt", F.lit(k).alias("_of"), *columns))
    return _side_by_side(*parts, ("id", "report_dt"))


def _days_in(windows: DataFrame, segments: DataFrame) -> DataFrame:
    """Pairs of windows (id, report_dt, first, last) and the segments that share days with
    them, with the number of ``days`` shared; cut by month, so long histories meet few windows."""
    span = windows.agg(F.min("first"), F.max("last")).first()
    if span[0] is None:
        span = (LAST_DAY, LAST_DAY)
    left = split_by_month(windows.select("id", "report_dt", "first", "last"), "first", "last", *span)
    right = split_by_month(segments, "valid_from", "valid_to", *span)
    days = F.datediff(F.to_date(F.least("last", "valid_to")), F.to_date(F.greatest("first", "valid_from"))) + 1
    return left.join(right, ["id", "month"]).withColumn("days", days).where("days > 0")


def client_month_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and balance of each client and month, with the days covered and overdue in it."""
    months = _monthly_rows(spark, data_dir, ["client_income_amt"], ["lst_balance_amt"]).checkpoint()
    windows = months.select("id", "report_dt", day_text(F.trunc(F.to_date("report_dt"), "month")).alias("first"), F.col("report_dt").alias("last"))
    overdue = F.col(OVERDUE) > 0
    sums = _days_in(windows, _daily_segments(spark, data_dir, [OVERDUE])).groupBy("id", "report_dt").agg(
        F.sum("days").alias("covered"), F.sum(F.when(overdue, F.col("days"))).alias("overdue"), F.max(F.when(overdue, F.col(OVERDUE))).alias("most"))
    return months.join(sums, ["id", "report_dt"], "left").select(
        "id", "report_dt", "client_income_amt", "lst_balance_amt", F.coalesce("covered", F.lit(0)).cast("int").alias("covered_days"),
        F.coalesce("overdue", F.lit(0)).cast("int").alias("overdue_days"), F.col("most").alias("max_overdue_amt"))


def decision_day_profiles(spark: SparkSession, data_dir: str, decision_day: int = 11, days: int = 30) -> DataFrame:
    """Monthly attributes as known on the decision day of the next month, and whether the
    client was overdue in the ``days`` from then on."""
    decided = F.date_add(F.last_day(parse_date(F.col("report_dt"))), decision_day)
    rows = _monthly_rows(spark, data_dir, *(_attributes(spark, data_dir, s) for s in ("credit_cards_info", "deb_cards_info")),
                         known=F.col("row_update_dtime") < decided.cast("timestamp_ntz")).checkpoint()
    windows = rows.select("id", "report_dt", day_text(decided).alias("first"), day_text(F.date_add(decided, days - 1)).alias("last"))
    seen = _days_in(windows.where(F.col("last") <= LAST_DAY), _daily_segments(spark, data_dir, [OVERDUE]))
    outcome = seen.groupBy("id", "report_dt").agg(F.max((F.coalesce(F.col(OVERDUE), F.lit(0)) > 0).cast("int")).alias("was_overdue"))
    return rows.join(outcome, ["id", "report_dt"], "left")


def client_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of each client in which no daily or monthly attribute changed."""
    inputs = load_inputs(spark, data_dir)
    histories = []
    for spec in inputs.registry.sources:
        src = inputs.source(spec)
        if spec.is_daily:
            dated = src.where(parse_date(F.col("row_actual_from")).isNotNull() & parse_date(F.col("row_actual_to")).isNotNull())
            histories.append(disjoint_segments(daily_winners(dated), list(spec.attribute_columns)).drop("row_actual_from"))
        else:
            day = parse_date(F.col("report_dt"))
            won = monthly_winners(src.where(day == F.last_day(day)))
            histories.append(won.select("id", day_text(F.trunc(day, "month")).alias("valid_from"), F.col("report_dt").alias("valid_to"),
                                        *spec.attribute_columns))
    return merge_histories(histories)


def _band(days: Column) -> Column:
    return F.when(days == 0, "0").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("91+")


def overdue_roll_rates(spark: SparkSession, data_dir: str, first: str = "2025-01-31", last: str = LAST_DAY) -> DataFrame:
    """How clients move between bands of days past due from one month end to the next."""
    daily = read_table(spark, data_dir, "client_cards_daily")
    dated = daily.where(parse_date(F.col("row_actual_from")).isNotNull() & parse_date(F.col("row_actual_to")).isNotNull())
    won = dedup.keep_last(dated.select("id", "row_actual_from", *dedup.DAILY_WINNER, OVERDUE), dedup.DAILY_KEY, (*dedup.DAILY_WINNER, OVERDUE))
    overdue = F.coalesce(F.col(OVERDUE) > 0, F.lit(False))
    by_day = Window.partitionBy("id").orderBy("valid_from")
    follows = F.lag("overdue").over(by_day) & (F.date_sub(F.to_date("valid_from"), 1) == F.to_date(F.lag("valid_to").over(by_day)))
    runs = disjoint_segments(won, [OVERDUE]).withColumn("overdue", overdue).withColumn(
        "begins", F.when(~F.coalesce(follows, F.lit(False)), F.col("valid_from"))).withColumn(
        "since", F.last("begins", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    ends = F.transform(F.sequence(F.trunc(F.lit(first).cast("date"), "month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    covered = runs.select("id", "overdue", "since", F.explode(F.filter(ends, lambda d: (day_text(d) >= F.col("valid_from")) & (day_text(d) <= F.col("valid_to")))).alias("day"))
    past_due = F.when(F.col("overdue"), F.datediff("day", F.to_date("since")) + 1).otherwise(0)
    bands = covered.select("id", "day", _band(past_due).alias("band"))
    following = Window.partitionBy("id").orderBy("day")
    moves = bands.select("day", F.col("band").alias("from_band"), F.lead("band").over(following).alias("to_band"), F.lead("day").over(following).alias("next")).where(
        F.col("next") == F.last_day(F.date_add("day", 1)))
    counts = moves.groupBy(day_text(F.col("day")).alias("report_dt"), "from_band", "to_band").agg(F.count(F.lit(1)).alias("clients"))
    # a few bands for each month
    return counts.withColumn("share", F.col("clients") / F.sum("clients").over(Window.partitionBy("report_dt", "from_band")))


def restated_monthly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly attribute values that re-sent rows changed after they were first reported.

    One aggregation per client and month finds its first and its final row."""
    inputs = load_inputs(spark, data_dir)
    order = list(dedup.MONTHLY_WINNER)
    parts = []
    for spec in inputs.registry.monthly:
        src = inputs.source(spec)
        types = {f.name: f.dataType for f in src.schema.fields}
        row = F.struct(F.struct(*order).alias("order"), *(value_text(F.col(c), types[c]).alias(c) for c in spec.attribute_columns))
        ends = src.groupBy("id", "report_dt").agg(F.min(row).alias("first"), F.max(row).alias("final")).where(
            ~F.col("first.order").eqNullSafe(F.col("final.order")))
        values = F.inline(F.array(*(F.struct(F.lit(c).alias("attribute_name"), F.col(f"first.{c}").alias("first_value"), F.col(f"final.{c}").alias(
            "final_value")) for c in spec.attribute_columns)))
        parts.append(ends.select(
            F.lit(spec.source_id).cast("int").alias("source_id"), F.col("id").cast("string").alias("raw_client_id"), "report_dt",
            F.col("first.order.row_update_dtime").alias("first_dtime"), F.col("final.order.row_update_dtime").alias("final_dtime"), values))
    return reduce(DataFrame.unionByName, parts).where(~F.col("first_value").eqNullSafe(F.col("final_value"))).select(
        "source_id", "raw_client_id", "report_dt", "attribute_name", "first_value", "final_value", "first_dtime", "final_dtime")
