"""Incremental loads: restarting pending slices, loading new months with a
stored key map, replaying daily slices one by one, and following a change
of a source's attribute set."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrhouse.functions import data_type_label
from attrhouse.model import (
    DAILY_SCHEMA, DAILY_TARGET, DIM_ATTRIBUTES_SCHEMA, HISTORY_SCHEMA, JOURNAL_SCHEMA, KEY_MAP_SCHEMA, LOAD_LOG_SCHEMA,
    MONTHLY_SCHEMA, MONTHLY_SCHEMA_LONG_KEY, MONTHLY_TARGET, Registry, SourceSpec, conform,
)
from attrhouse.operators import catalog, dedup, eav, history, keys
from attrhouse.plans.common import (
    RUN_TIME, Inputs, client_keys, daily_facts, daily_winners, keyed_winners, load_inputs, monthly_facts,
    monthly_winners, slice_rows,
)
from attrhouse.plans.warehouse import (
    MONTHLY_PARTITION, load_log_rows, read_daily, stored_keys, upsert_daily, upsert_monthly, with_start_month,
    write_daily, write_monthly,
)
from attrhouse.sources import read_table
from attrhouse.sources.sinks import append_table, overwrite_table, read_stored, table_exists, work_root

def _collect_slices(df: DataFrame, *cols: str) -> list[tuple]:
    """Distinct slices (one value per source and day), for partition filters."""
    return sorted(tuple(r) for r in df.select(*cols).distinct().collect())


# ------------------------------------------------------------ restart


def restart_load(spark: SparkSession, data_dir: str, root: str, run_time: str = RUN_TIME) -> DataFrame:
    """Load the slices without a successful journal entry and append their journal rows.

    ``root`` holds the fact tables and ``load_journal``.  A slice is done
    when the journal has a 'success' row for its source and date; failed
    and stopped ('running') attempts are reloaded.  Journal rows of
    unregistered sources are ignored.  Earlier journal rows are never
    rewritten.  Clients keep their stored keys, and a slice that arrives late
    changes only what it would change in a full load.  Returns the appended
    rows; a second run returns none.
    """
    inputs = load_inputs(spark, data_dir)
    journal_path = os.path.join(root, "load_journal")
    journal = read_stored(spark, journal_path, JOURNAL_SCHEMA)
    registered = [s.source_id for s in inputs.registry.sources]
    done = (journal.where((F.col("load_status") == "success") & F.col("source_id").isin(registered))
            .select("source_id", "source_report_dt").distinct())
    pending = slice_rows(inputs).join(done, ["source_id", "source_report_dt"], "left_anti").checkpoint()
    todo = _collect_slices(pending, "source_id", "source_report_dt")
    empty = journal.where(F.lit(False)).select(
        "load_id", "source_id", "source_report_dt", "target_table", "load_status", "rows_loaded", "error_message")
    if not todo:
        return empty
    by_source: dict[int, list[str]] = {}
    for sid, dt in todo:
        by_source.setdefault(sid, []).append(dt)
    k = stored_keys(inputs, root)
    for spec in inputs.registry.sources:
        dates = by_source.get(spec.source_id)
        if not dates:
            continue
        only = _inputs_for(inputs, spec)
        where = F.col(spec.slice_col).isin(dates)
        if spec.is_monthly:
            upsert_monthly(spark, os.path.join(root, MONTHLY_TARGET), monthly_facts(only, k, where))
        else:
            upsert_daily(spark, os.path.join(root, DAILY_TARGET), daily_facts(only, k, where))
    top = journal.agg(F.max("load_id")).first()[0] or 0
    new_rows = load_log_rows(pending, inputs, run_time, first_id=top + 1).checkpoint(eager=True)
    append_table(new_rows, journal_path, JOURNAL_SCHEMA)
    return new_rows.select("load_id", "source_id", "source_report_dt", "target_table", "load_status",
                           "rows_loaded", "error_message")


def restart_pending_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart after a stop, with the given journal copied into a new warehouse folder."""
    root = work_root(spark, "restart_pending_slices")
    overwrite_table(read_table(spark, data_dir, "load_journal"), os.path.join(root, "load_journal"), JOURNAL_SCHEMA)
    return restart_load(spark, data_dir, root)


def _inputs_for(inputs: Inputs, spec: SourceSpec) -> Inputs:
    return inputs.narrowed([spec])


# ------------------------------------------------------------ stable keys, two loads


def incremental_monthly_load(spark: SparkSession, data_dir: str, first_until: str = "2025-04-30") -> DataFrame:
    """Two monthly loads with a stored, extended key map; returns the table after both.

    The extended key map is written before any fact.  The first load writes
    the months up to ``first_until``; the second appends only the later
    months' partitions.  Each load appends log rows for its slices.
    """
    inputs = load_inputs(spark, data_dir)
    root = work_root(spark, "incremental_monthly_load")
    key_path = os.path.join(root, "client_key_map")
    stored = read_table(spark, data_dir, "client_key_map")
    overwrite_table(keys.extend_keys(stored, inputs.all_wide()), key_path, KEY_MAP_SCHEMA, sort_by=("raw_client_id",))
    key_map = read_stored(spark, key_path, KEY_MAP_SCHEMA)
    table = os.path.join(root, MONTHLY_TARGET)
    log_path = os.path.join(root, "load_log")
    monthly_only = inputs.narrowed(inputs.registry.monthly)
    first_id = 1
    for step, where in enumerate([F.col("report_dt") <= F.lit(first_until), F.col("report_dt") > F.lit(first_until)]):
        facts = monthly_facts(monthly_only, key_map, where=where, key_type="long")
        if step == 0:
            overwrite_table(facts, table, MONTHLY_SCHEMA_LONG_KEY, partition_by=MONTHLY_PARTITION)
        else:
            append_table(facts, table, MONTHLY_SCHEMA_LONG_KEY, partition_by=MONTHLY_PARTITION)
        slices = slice_rows(monthly_only).where(F.col("source_report_dt") <= F.lit(first_until)) if step == 0 else \
            slice_rows(monthly_only).where(F.col("source_report_dt") > F.lit(first_until))
        log = load_log_rows(slices, monthly_only, first_id=first_id).checkpoint(eager=True)
        append_table(log, log_path, LOAD_LOG_SCHEMA)
        first_id += log.count()
    return read_stored(spark, table, MONTHLY_SCHEMA_LONG_KEY)


# ------------------------------------------------------------ daily replay


VERSION = "load_version"


def replay_daily(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Apply the daily slices one at a time in date-text order.

    The daily table is kept merge-on-read while slices arrive: each step
    appends the slice's rows as a new version (``load_version`` = step) and
    one log row, so a step writes only its own rows instead of rewriting the
    months it touches.  Reading the versions keeps, per (client, attribute,
    interval start), the row of the latest version, which is the upsert of
    every step in order.  After the last slice the versions are compacted
    into the daily table.

    The winners of every slice are found in one aggregation (a slice is a
    row_actual_to value, so per-slice winners are winners per
    (row_actual_to, id, row_actual_from)), keyed, unpivoted and checkpointed
    once; each step reads its slice from the checkpoint.
    """
    inputs = load_inputs(spark, data_dir)
    k = client_keys(inputs)
    table = os.path.join(root, DAILY_TARGET)
    versions = os.path.join(root, f"{DAILY_TARGET}_versions")
    log_path = os.path.join(root, "load_log")
    ids = inputs.attribute_ids
    staging = os.path.join(root, "_replay_slices")
    step = 0
    for spec in inputs.registry.daily:
        src = inputs.source(spec)
        per_slice = keyed_winners(src, k, lambda rows: dedup.keep_last(
            rows, (spec.slice_col, *dedup.DAILY_KEY), tuple(c for c in dedup.DAILY_WINNER if c != spec.slice_col)))
        rows = conform(eav.daily_eav(per_slice, spec, ids), DAILY_SCHEMA)
        # Staged once, partitioned by slice, so each step reads only its own
        # slice's files; rebalance lets AQE split a large slice over tasks.
        (rows.withColumn("_slice", F.col("row_actual_to")).hint("rebalance", "_slice")
         .write.mode("overwrite").partitionBy("_slice").parquet(f"{staging}/source_id={spec.source_id}"))
        staged = spark.read.schema(T.StructType(DAILY_SCHEMA.fields + [T.StructField("_slice", T.StringType())])) \
            .parquet(f"{staging}/source_id={spec.source_id}")
        counts = dict(src.groupBy(spec.slice_col).count().collect())
        for day in sorted(counts):
            step += 1
            (staged.where(F.col("_slice") == F.lit(day)).drop("_slice").withColumn(VERSION, F.lit(step))
             .write.mode("append").partitionBy(VERSION).parquet(versions))
            log = spark.range(1).select(
                F.lit(step).cast("long").alias("load_id"), F.lit(spec.source_id).alias("source_id"),
                F.lit(day).alias("source_report_dt"), catalog.ts(RUN_TIME).alias("load_start_dtime"),
                catalog.ts(RUN_TIME).alias("load_end_dtime"), F.lit(spec.target_table).alias("target_table"),
                F.lit("success").alias("load_status"), F.lit(counts[day]).cast("long").alias("rows_loaded"),
                F.lit(None).cast("string").alias("error_message"))
            append_table(log.coalesce(1), log_path, LOAD_LOG_SCHEMA)
    write_daily(current_versions(spark, versions), table)
    return read_daily(spark, table)


def current_versions(spark: SparkSession, versions: str) -> DataFrame:
    """The daily rows of a merge-on-read table: the latest version of each key."""
    stored = spark.read.schema(T.StructType(DAILY_SCHEMA.fields + [T.StructField(VERSION, T.IntegerType())])) \
        .parquet(versions)
    latest = dedup.keep_last(stored, ("client_id", "attribute_id", "row_actual_from"), (VERSION,))
    return latest.select(*DAILY_SCHEMA.fieldNames())


def replay_daily_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice-by-slice daily load into a new folder; ends equal to a full build."""
    return replay_daily(spark, data_dir, work_root(spark, "replay_daily_slices"))


# ------------------------------------------------------------ attribute set changes


def evolved_registry(inputs: Inputs, hist: DataFrame) -> tuple[Registry, list[tuple[int, str, str]]]:
    """Registry whose column lists follow the open history rows.

    Kept names stay in registry order; names opened later follow in name
    order.  A name open in the history but absent from the source table is
    not loaded and is reported as 'missing_column'; a listed name whose rows
    are all closed is reported as 'retired'.  The history says nothing about
    listed names it has no row of, so they are kept.
    """
    mentioned = set(_collect_slices(hist, "source_id", "attribute_name"))
    open_rows = _collect_slices(history.history_current(hist), "source_id", "attribute_name")
    status: list[tuple[int, str, str]] = []
    specs = []
    for spec in inputs.registry.sources:
        present = set(inputs.source(spec).columns)
        open_names = [n for sid, n in open_rows if sid == spec.source_id]
        open_names += [c for c in spec.attribute_columns if (spec.source_id, c) not in mentioned]
        cols = [c for c in spec.attribute_columns if c in open_names]
        added = sorted(n for n in open_names if n not in spec.attribute_columns)
        for c in spec.attribute_columns:
            status.append((spec.source_id, c, "kept" if c in open_names else "retired"))
        for n in added:
            if n in present:
                cols.append(n)
                status.append((spec.source_id, n, "added"))
            else:
                status.append((spec.source_id, n, "missing_column"))
        specs.append(SourceSpec(spec.source_id, spec.source_name, spec.source_description, spec.update_frequency,
                                spec.target_table, tuple(cols)))
    return Registry(tuple(specs)), status


def schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load after the change feed altered the sources' attribute sets.

    The history is built from the change feed; each source's open names
    become its new column list; attribute ids stay stable (registry ids
    kept, later names numbered after them); the history, the attribute
    catalog and both fact tables are written with the new column sets.
    Returns one row per (source, attribute) of the old or new sets with its
    id, status ('kept', 'added', 'retired', 'missing_column') and the number
    of fact rows loaded for it.
    """
    inputs = load_inputs(spark, data_dir)
    changes = read_table(spark, data_dir, "attribute_changes")
    root = work_root(spark, "schema_evolution_load")
    hist = conform(history.history_from_changes(changes), HISTORY_SCHEMA)
    overwrite_table(hist, os.path.join(root, "dim_attributes_history"), HISTORY_SCHEMA)
    hist = read_stored(spark, os.path.join(root, "dim_attributes_history"), HISTORY_SCHEMA)
    registry, status = evolved_registry(inputs, hist)
    ids_df = catalog.stable_attribute_ids(inputs.registry_df, changes)
    ids = dict(_collect_slices(ids_df, "attribute_name", "attribute_id"))
    evolved = Inputs(spark, data_dir, registry, inputs.registry_df, inputs.wide, ids)
    # the next load starts from the new column sets
    spark.createDataFrame([(s.source_id, s.source_name, s.source_description, s.update_frequency, s.target_table, list(s.attribute_columns))
                           for s in registry.sources], inputs.registry_df.select(
        "source_id", "source_name", "source_description", "update_frequency", "target_table", "attribute_columns").schema).coalesce(1).write.parquet(
        os.path.join(root, "source_registry.parquet"))
    k = client_keys(inputs)
    monthly_path, daily_path = os.path.join(root, MONTHLY_TARGET), os.path.join(root, DAILY_TARGET)
    write_monthly(_facts_with_ids(evolved, k, ids, monthly=True), monthly_path)
    write_daily(_facts_with_ids(evolved, k, ids, monthly=False), daily_path)
    frequencies = inputs.registry_df.select("source_id", "update_frequency")
    dim = ids_df.join(frequencies, "source_id", "left").select(
        "attribute_id", "attribute_name", F.concat(F.lit("Attribute "), "attribute_name").alias("attribute_description"),
        data_type_label(F.col("attribute_name")).alias("data_type"), "source_id",
        "update_frequency", catalog.ts(RUN_TIME).alias("row_create_dtime"), catalog.ts(RUN_TIME).alias("row_update_dtime"))
    overwrite_table(dim.coalesce(1), os.path.join(root, "dim_attributes"), DIM_ATTRIBUTES_SCHEMA)
    facts = read_stored(spark, monthly_path, MONTHLY_SCHEMA).select("attribute_id").unionByName(
        read_daily(spark, daily_path).select("attribute_id"))
    counts = facts.groupBy("attribute_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    rows = spark.createDataFrame(status, "source_id int, attribute_name string, status string")
    return (rows.join(F.broadcast(ids_df.select("attribute_name", "attribute_id")), "attribute_name", "left")
            .join(counts, "attribute_id", "left")
            .select("source_id", "attribute_name", F.col("attribute_id").cast("int"), "status",
                    F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows")))


def _facts_with_ids(inputs: Inputs, k: DataFrame, ids: dict[str, int], monthly: bool) -> DataFrame:
    parts = []
    for spec in (inputs.registry.monthly if monthly else inputs.registry.daily):
        if not spec.attribute_columns:
            continue
        src = inputs.source(spec)
        if monthly:
            parts.append(eav.monthly_eav(keyed_winners(src, k, monthly_winners), spec, ids))
        else:
            parts.append(eav.daily_eav(keyed_winners(src, k, daily_winners), spec, ids))
    return reduce(DataFrame.unionByName, parts)
