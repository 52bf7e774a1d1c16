"""Taking new sources into a stored warehouse, beside the ones it has."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.model import (
    DIM_ATTRIBUTES_SCHEMA, DIM_SOURCES_SCHEMA, KEY_MAP_SCHEMA, LOAD_LOG_SCHEMA, MONTHLY, MONTHLY_SCHEMA, MONTHLY_TARGET,
    Registry, SourceSpec,
)
from attrhouse.operators import catalog
from attrhouse.plans.common import RUN_TIME, Inputs, load_inputs, monthly_facts, slice_rows
from attrhouse.plans.warehouse import (
    MONTHLY_PARTITION, load_log_rows, stored_keys, upsert_monthly, write_tables,
)
from attrhouse.sources import read_table
from attrhouse.sources.sinks import append_table, read_stored, work_root


def monthly_event_attributes(events: DataFrame) -> DataFrame:
    """Events as a monthly source: per client and month with events their number, amount and
    last day.  Exact repeats count once; events without a client or a time are left out."""
    month_end = F.last_day("event_dtime")
    return (events.select("event_id", "id", "event_dtime", "event_type", "event_amt").distinct()
            .where(F.col("id").isNotNull() & F.col("event_dtime").isNotNull())
            .groupBy("id", month_end.cast("string").alias("report_dt"))
            .agg(F.count(F.lit(1)).alias("event_1m_qty"), F.sum("event_amt").alias("event_1m_amt"),
                 F.max("event_dtime").alias("row_update_dtime"))
            .withColumns({"last_event_1m_dt": F.to_date("row_update_dtime"),
                          "loading_id": F.date_format("report_dt", "yyyyMMdd01").cast("bigint"),
                          "row_hash_val": F.lit(None).cast("string")}))


def _register(spark: SparkSession, root: str, name: str, description: str, attributes: list[str],
              run_time: str) -> tuple[SourceSpec, dict[str, int]]:
    """The source and its attribute ids, added to both dimensions where they lack them."""
    sources_at, attributes_at = f"{root}/dim_sources", f"{root}/dim_attributes"
    sources = {r.source_name: r.source_id for r in read_stored(spark, sources_at, DIM_SOURCES_SCHEMA).collect()}
    known = read_stored(spark, attributes_at, DIM_ATTRIBUTES_SCHEMA).select("attribute_id", "attribute_name", "source_id").collect()
    source_id = sources.get(name, max(sources.values(), default=0) + 1)
    if taken := [r.attribute_name for r in known if r.attribute_name in attributes and r.source_id != source_id]:
        raise ValueError(f"attributes of another source: {taken}")
    ids = {r.attribute_name: r.attribute_id for r in known if r.source_id == source_id}
    missing = [a for a in attributes if a not in ids]
    first = max((r.attribute_id for r in known), default=0) + 1
    ids |= {a: first + k for k, a in enumerate(missing)}
    row = spark.createDataFrame([(source_id, name, description, MONTHLY, missing)], "source_id int, source_name string, "
                                "source_description string, update_frequency string, attribute_columns array<string>")
    if missing:
        numbers = F.create_map(*[F.lit(x) for a in missing for x in (a, ids[a])])
        rows = catalog.dim_attributes(row, run_time).withColumn("attribute_id", numbers[F.col("attribute_name")])
        append_table(rows.coalesce(1), attributes_at, DIM_ATTRIBUTES_SCHEMA)
    if name not in sources:
        append_table(catalog.dim_sources(row, run_time).coalesce(1), sources_at, DIM_SOURCES_SCHEMA)
    return SourceSpec(source_id, name, description, MONTHLY, MONTHLY_TARGET, tuple(attributes)), ids


def add_monthly_source(spark: SparkSession, root: str, name: str, description: str, attributes: list[str], rows: DataFrame,
                       run_time: str = RUN_TIME) -> SourceSpec:
    """Registers a monthly source in the warehouse at ``root`` and loads its slices.

    ``rows`` has a row per client and month: id, report_dt, row_update_dtime, loading_id,
    row_hash_val and the attributes.  The source and its attributes get the next free ids,
    clients that the warehouse does not know the next keys; all that is stored stays.

    A slice is loaded if the log has no success for it with as many rows.  New months are
    appended to their partitions, so nothing stored is rewritten; only months that already
    hold rows of the source, from a load that stopped or for a slice that has grown, are
    merged.  The log is written last.  Loading the same rows again changes nothing.
    """
    spec, ids = _register(spark, root, name, description, attributes, run_time)
    inputs = Inputs(spark, root, Registry((spec,)), None, {name: rows.checkpoint()}, ids)
    log_at, table = f"{root}/load_log", os.path.join(root, MONTHLY_TARGET)
    log = read_stored(spark, log_at, LOAD_LOG_SCHEMA)
    done = log.where("load_status = 'success'").select("source_id", "source_report_dt", "rows_loaded")
    pending = slice_rows(inputs).join(done, done.columns, "left_anti").checkpoint()
    months = {r.source_report_dt for r in pending.collect()}
    if not months:
        return spec
    keys = stored_keys(inputs, root)
    stored = read_stored(spark, table, MONTHLY_SCHEMA).where((F.col("source_id") == spec.source_id) & F.col("report_dt").isin(list(months)))
    begun = {r.report_dt for r in stored.select("report_dt").distinct().collect()}
    if begun:
        upsert_monthly(spark, table, monthly_facts(inputs, keys, F.col("report_dt").isin(list(begun))))
    if new := months - begun:
        append_table(monthly_facts(inputs, keys, F.col("report_dt").isin(list(new))), table, MONTHLY_SCHEMA, MONTHLY_PARTITION)
    last = log.agg(F.max("load_id")).first()[0] or 0
    append_table(load_log_rows(pending, inputs, run_time, first_id=last + 1).coalesce(1), log_at, LOAD_LOG_SCHEMA)
    return spec


def load_events(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """Takes client events into the warehouse at ``root`` as the monthly source
    ``client_events``; returns its rows of the monthly table with the raw client ids."""
    spec = add_monthly_source(spark, root, "client_events", "Client events by month", ["event_1m_qty", "event_1m_amt", "last_event_1m_dt"],
                              monthly_event_attributes(events))
    facts = read_stored(spark, os.path.join(root, MONTHLY_TARGET), MONTHLY_SCHEMA).where(F.col("source_id") == spec.source_id)
    return (facts.join(read_stored(spark, f"{root}/client_key_map", KEY_MAP_SCHEMA), "client_id")
            .select("raw_client_id", "attribute_id", "report_dt", "attribute_value", "source_id"))


def onboard_event_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full load of the registered sources, then the client events beside them."""
    root = work_root(spark, "onboard_event_source")
    write_tables(load_inputs(spark, data_dir), root)
    return load_events(spark, root, read_table(spark, data_dir, "client_events"))


ONBOARD_EVENT_SOURCE_SQL = """
WITH months AS (
  SELECT id, strftime(last_day(event_dtime), '%Y-%m-%d') AS report_dt, CAST(count(*) AS VARCHAR) AS event_1m_qty,
         CAST(sum(event_amt) AS VARCHAR) AS event_1m_amt, strftime(max(event_dtime), '%Y-%m-%d') AS last_event_1m_dt
  FROM (SELECT DISTINCT * FROM client_events WHERE id IS NOT NULL AND event_dtime IS NOT NULL) GROUP BY ALL),
registered AS (SELECT sum(len(attribute_columns)) AS n, max(source_id) AS last_id FROM source_registry)
SELECT id, CAST(n + position AS INT), report_dt, value, CAST(last_id + 1 AS INT)
FROM registered, (SELECT id, report_dt, 1 AS position, event_1m_qty AS value FROM months
  UNION ALL SELECT id, report_dt, 2, event_1m_amt FROM months
  UNION ALL SELECT id, report_dt, 3, last_event_1m_dt FROM months)"""
