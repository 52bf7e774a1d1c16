"""Data-quality and operations reports over the raw tables and the warehouse."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrhouse.functions import parse_date
from attrhouse.model import OPEN_END, PRIMARY_KEYS
from attrhouse.operators import audit
from attrhouse.operators.keys import surrogate_keys
from attrhouse.plans.common import WIDE_SOURCES, Inputs, daily_facts, load_inputs, monthly_facts, slice_rows
from attrhouse.plans.warehouse import build_tables, read_warehouse, write_daily, write_monthly
from attrhouse.sources import read_registry, read_table
from attrhouse.sources.sinks import overwrite_table, read_stored, work_root

# Slice column of each wide source.
SLICE_COLUMN = {"client_cards_daily": "row_actual_to", "credit_cards_info": "report_dt", "deb_cards_info": "report_dt"}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, for every declared or load key of the inputs."""
    keys = [
        ("client_cards_daily", ["id", "row_actual_from"]),
        ("credit_cards_info", ["id", "report_dt"]),
        ("deb_cards_info", ["id", "report_dt"]),
        ("client_key_map", ["raw_client_id"]),
        ("client_key_map", ["client_id"]),
        ("source_registry", ["source_id"]),
        ("attribute_changes", ["change_id"]),
        ("load_journal", ["load_id"]),
    ]
    return audit.union_all([audit.repeated_keys(read_table(spark, data_dir, t), t, cols) for t, cols in keys])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown sources in the change feed and journal; raw ids without a stored key."""
    reg = read_table(spark, data_dir, "source_registry")
    km = read_table(spark, data_dir, "client_key_map")
    out = [
        audit.orphans(read_table(spark, data_dir, "attribute_changes"), "source_id", reg, "source_id",
                      "attribute_changes.source_id", "source_registry.source_id"),
        audit.orphans(read_table(spark, data_dir, "load_journal"), "source_id", reg, "source_id",
                      "load_journal.source_id", "source_registry.source_id"),
    ]
    for t in WIDE_SOURCES:
        out.append(audit.orphans(read_table(spark, data_dir, t), "id", km, "raw_client_id",
                                 f"{t}.id", "client_key_map.raw_client_id", as_text=True))
    return audit.union_all(out)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the three wide sources."""
    return audit.union_all([audit.null_counts(read_table(spark, data_dir, t), t) for t in WIDE_SOURCES])


def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registry problem; empty when a load may start."""
    registry = read_registry(spark, data_dir)
    columns = {}
    for s in registry.sources:
        try:
            columns[s.source_name] = read_table(spark, data_dir, s.source_name).columns
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            columns[s.source_name] = []
    rows = registry.problems(columns)
    return spark.createDataFrame(rows, "source_id int, problem string, detail string")


def row_problems(name: str) -> list:
    """Problem-code columns of a wide source's rows (NULL where the check passes)."""
    daily = name == "client_cards_daily"
    frm = F.col("row_actual_from") if daily else F.col("report_dt")
    fd = parse_date(frm)
    checks = [F.when(F.col("id").isNull(), F.lit("null_id"))]
    if daily:
        td = parse_date(F.col("row_actual_to"))
        checks.append(F.when(fd.isNull() | td.isNull(), F.lit("bad_date")))
        checks.append(F.when(fd.isNotNull() & td.isNotNull() & (td < fd), F.lit("reversed_interval")))
    else:
        checks.append(F.when(fd.isNull(), F.lit("bad_date")))
        checks.append(F.when(fd.isNotNull() & (fd != F.last_day(fd)), F.lit("not_month_end")))
    return checks


def usable_rows(df: DataFrame, name: str) -> DataFrame:
    """The rows of a wide source that pass every row check."""
    ok = None
    for c in row_problems(name):
        cond = c.isNull()
        ok = cond if ok is None else ok & cond
    return df.where(ok)


def source_row_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per wide-source row and problem with its period columns."""
    out = []
    for name in WIDE_SOURCES:
        df = read_table(spark, data_dir, name)
        daily = name == "client_cards_daily"
        frm = F.col("row_actual_from") if daily else F.col("report_dt")
        to = F.col("row_actual_to") if daily else F.lit(None).cast("string")
        found = df.select(
            F.lit(name).alias("source_name"), F.col("id").cast("string").alias("id"),
            frm.alias("period_from"), to.alias("period_to"), "row_update_dtime", "loading_id",
            F.explode(F.filter(F.array(*row_problems(name)), lambda c: c.isNotNull())).alias("problem"))
        out.append(found)
    return audit.union_all(out)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("period_from", T.StringType()), T.StructField("period_to", T.StringType()),
    T.StructField("row_update_dtime", T.TimestampNTZType()), T.StructField("loading_id", T.LongType()),
    T.StructField("problem", T.StringType()),
])


def validate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine wide-source rows with unusable period columns or ids, then load the rest.

    The problems are written to a ``quarantine`` table and the rows themselves, with
    all their columns, to ``quarantined_rows``, from where they can be loaded once
    they are repaired; the fact tables are
    then built from the rows that pass every check (the same predicates, so
    no join against the quarantine is needed).  Returns the quarantine.
    """
    root = work_root(spark, "validate_source_rows")
    path = os.path.join(root, "quarantine")
    overwrite_table(source_row_problems(spark, data_dir), path, QUARANTINE_SCHEMA)
    inputs = load_inputs(spark, data_dir)
    for name, df in inputs.wide.items():
        df.where(reduce(lambda a, b: a | b, [c.isNotNull() for c in row_problems(name)])).write.parquet(
            os.path.join(root, "quarantined_rows", f"{name}.parquet"))
    clean = {name: usable_rows(df, name) for name, df in inputs.wide.items()}
    cleaned = Inputs(spark, data_dir, inputs.registry, inputs.registry_df, clean, inputs.attribute_ids)
    keys = surrogate_keys(list(clean.values()))
    write_monthly(monthly_facts(cleaned, keys), os.path.join(root, "client_monthly_attrs_scd1"))
    write_daily(daily_facts(cleaned, keys), os.path.join(root, "client_daily_attrs_scd2"))
    return read_stored(spark, path, QUARANTINE_SCHEMA)


def reconcile_load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded row counts of successfully loaded slices against the rows the slices hold now."""
    inputs = load_inputs(spark, data_dir)
    journal = read_table(spark, data_dir, "load_journal")
    registered = [s.source_id for s in inputs.registry.sources]
    ok = journal.where((F.col("load_status") == "success") & F.col("source_id").isin(registered))
    last = ok.groupBy("source_id", "source_report_dt").agg(
        F.max_by("rows_loaded", "load_id").alias("journal_rows"))
    now = slice_rows(inputs).withColumnRenamed("rows_loaded", "current_rows")
    j = last.join(now, ["source_id", "source_report_dt"], "left")
    current = F.coalesce(F.col("current_rows"), F.lit(0)).cast("long")
    return j.select("source_id", "source_report_dt", F.col("journal_rows").cast("long"), current.alias("current_rows"),
                    (current - F.col("journal_rows")).cast("long").alias("difference"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest data slice, newest successfully loaded slice and waiting slices per source."""
    inputs = load_inputs(spark, data_dir)
    journal = read_table(spark, data_dir, "load_journal")
    data = slice_rows(inputs).select("source_id", "source_report_dt")
    done = (journal.where(F.col("load_status") == "success")
            .select(F.col("source_id").cast("int").alias("source_id"), "source_report_dt").distinct())
    latest_data = data.where(F.col("source_report_dt") != OPEN_END).groupBy("source_id").agg(
        F.max("source_report_dt").alias("latest_data_slice"))
    latest_loaded = done.where(F.col("source_report_dt") != OPEN_END).groupBy("source_id").agg(
        F.max("source_report_dt").alias("latest_loaded_slice"))
    pending = data.join(done, ["source_id", "source_report_dt"], "left_anti").groupBy("source_id").agg(
        F.count(F.lit(1)).alias("pending_slices"))
    names = inputs.registry_df.select(F.col("source_id").cast("int").alias("source_id"), "source_name")
    return (names.join(latest_data, "source_id", "left").join(latest_loaded, "source_id", "left")
            .join(pending, "source_id", "left")
            .select("source_id", "source_name", "latest_data_slice", "latest_loaded_slice",
                    F.coalesce(F.col("pending_slices"), F.lit(0)).cast("long").alias("pending_slices")))


def late_rows_report(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per slice: rows with a valid period date, rows later than ``days``, longest delay."""
    out = []
    for name, slice_col in SLICE_COLUMN.items():
        df = read_table(spark, data_dir, name)
        if name == "client_cards_daily":
            period = F.when(F.col("row_actual_to") == OPEN_END, F.col("row_actual_from")).otherwise(F.col("row_actual_to"))
        else:
            period = F.col("report_dt")
        pd_ = parse_date(period)
        delay = F.datediff(F.to_date(F.col("row_update_dtime")), pd_)
        rows = df.where(pd_.isNotNull()).select(F.col(slice_col).alias("slice_date"), delay.alias("_d"))
        out.append(rows.groupBy("slice_date").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_d") > days).alias("late_rows"),
            F.max("_d").cast("int").alias("max_delay_days")).select(F.lit(name).alias("source_name"), "*"))
    return audit.union_all(out)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows equal in every column, per wide source."""
    out = []
    for name in WIDE_SOURCES:
        df = read_table(spark, data_dir, name)
        period = "row_actual_from" if name == "client_cards_daily" else "report_dt"
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        out.append(groups.select(F.lit(name).alias("source_name"), "id", F.col(period).alias("period"),
                                 "row_update_dtime", "loading_id", "copies"))
    return audit.union_all(out)


def top_clients_by_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` raw ids with the most rows over the three wide sources.

    A partial + final count per id, then a top-n (each task keeps n rows).
    """
    ids = reduce(DataFrame.unionByName,
                 [read_table(spark, data_dir, t).select(F.col("id").cast("string").alias("raw_client_id"))
                  for t in WIDE_SOURCES])
    counts = ids.groupBy("raw_client_id").agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("raw_client_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "raw_client_id", "row_count")


def null_rate_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share of every registered attribute in every slice of its source."""
    inputs = load_inputs(spark, data_dir)
    out = []
    for spec in inputs.registry.sources:
        df = inputs.source(spec)
        aggs = [F.count(F.lit(1)).alias("row_count")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(spec.attribute_columns)]
        per_slice = df.groupBy(F.col(spec.slice_col).alias("slice_date")).agg(*aggs)
        stacked = F.inline(F.array(*[
            F.struct(F.lit(c).alias("attribute_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(spec.attribute_columns)]))
        out.append(per_slice.select(F.lit(spec.source_name).alias("source_name"), "slice_date", "row_count", stacked)
                   .select("source_name", "slice_date", "attribute_name", "row_count", "null_count",
                           (F.col("null_count") / F.col("row_count")).alias("null_share")))
    return audit.union_all(out)


def loaded_batches(inputs: Inputs, log: DataFrame) -> DataFrame:
    """``row_loading_id`` of every source row in the slices that the load log lists."""
    parts = [inputs.source(s).select(F.lit(s.source_id).alias("source_id"), F.col(s.slice_col).alias("source_report_dt"),
                                     F.col("loading_id").cast("bigint").alias("row_loading_id")).distinct() for s in inputs.registry.sources]
    return audit.union_all(parts).join(log, ["source_id", "source_report_dt"], "left_semi").select("row_loading_id")


def warehouse_constraint_checks(tables: dict[str, DataFrame], batches: DataFrame) -> DataFrame:
    """Violating row counts of the declared keys, parent links and required columns.

    ``batches`` (row_loading_id) are the parents of the fact tables' batch ids."""
    checks = []
    for table, key in PRIMARY_KEYS.items():
        df = tables[table]
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        checks.append(dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violating_rows")).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("check_name"),
            F.lit(",".join(key)).alias("columns"), "violating_rows"))
    links = [
        ("dim_attributes", "source_id", "dim_sources", "source_id"),
        ("load_log", "source_id", "dim_sources", "source_id"),
        ("client_monthly_attrs_scd1", "source_id", "dim_sources", "source_id"),
        ("client_daily_attrs_scd2", "source_id", "dim_sources", "source_id"),
        ("client_monthly_attrs_scd1", "attribute_id", "dim_attributes", "attribute_id"),
        ("client_daily_attrs_scd2", "attribute_id", "dim_attributes", "attribute_id"),
        ("client_monthly_attrs_scd1", "row_loading_id", "load_log", "row_loading_id"),
        ("client_daily_attrs_scd2", "row_loading_id", "load_log", "row_loading_id"),
    ]
    for child, col, parent, pcol in links:
        per_value = tables[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(
            F.count(F.lit(1)).alias("_n"))
        parents = (batches if pcol == "row_loading_id" else tables[parent]).select(F.col(pcol).alias("_v")).distinct()
        miss = per_value.join(parents, "_v", "left_anti")
        checks.append(miss.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violating_rows")).select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("check_name"),
            F.lit(f"{col}->{parent}.{pcol}").alias("columns"), "violating_rows"))
    required = [(t, c) for t, key in PRIMARY_KEYS.items() for c in key]
    required += [("dim_sources", "source_name"), ("dim_attributes", "attribute_name")]
    for table in dict.fromkeys(t for t, _ in required):
        cols = [c for t, c in required if t == table]
        one = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"),
                     F.lit(c).alias("columns"), F.col(c).cast("long").alias("violating_rows")) for c in cols]))
        checks.append(one.select(stacked))
    return audit.union_all(checks)


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then check the written tables' keys, links and required columns."""
    paths = build_tables(spark, data_dir, work_root(spark, "check_warehouse_constraints"))
    tables = read_warehouse(spark, paths)
    return warehouse_constraint_checks(tables, loaded_batches(load_inputs(spark, data_dir), tables["load_log"]))
