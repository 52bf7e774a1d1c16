"""The warehouse load and its incremental variants.

Tables written (Parquet, under an output folder):

* ``dim_sources``, ``dim_attributes``: catalogs from the registry;
* ``client_monthly_attrs_scd1``: partitioned by ``report_dt``; both monthly
  sources share a month's partition;
* ``client_daily_attrs_scd2``: partitioned by ``start_month``, the month of
  ``row_actual_from``; it follows from the key, so an upsert rewrites only
  the start months it touches, and an as-of read skips later months;
* ``load_log``: written after the fact tables;
* ``client_key_map``: the surrogate keys, so later loads keep them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrhouse.model import (
    DAILY_SCHEMA, DAILY_STORED_SCHEMA, DAILY_TARGET, DIM_ATTRIBUTES_SCHEMA, DIM_SOURCES_SCHEMA, KEY_MAP_SCHEMA,
    LOAD_LOG_SCHEMA, MONTHLY_SCHEMA, MONTHLY_TARGET, conform,
)
from attrhouse.operators import catalog
from attrhouse.operators.keys import extend_keys, new_keys
from attrhouse.plans.common import (
    RUN_TIME, Inputs, client_keys, daily_facts, load_inputs, monthly_facts, slice_rows, target_of,
)
from attrhouse.sources import files, snapshots
from attrhouse.sources.sinks import (
    append_table, file_layout, overwrite_table, read_stored, table_exists, upsert_partitions, work_root,
)

FACT_SORT = ("client_id", "attribute_id")
MONTHLY_PARTITION = "report_dt"
DAILY_PARTITION = "start_month"
MONTHLY_KEY = ("client_id", "attribute_id", "report_dt")
DAILY_KEY = ("client_id", "attribute_id", "row_actual_from")
DAILY_ORDER = ("row_actual_to", "row_update_dtime", "row_loading_id", "row_hash_val")


def with_start_month(df: DataFrame) -> DataFrame:
    return df.withColumn(DAILY_PARTITION, F.substring("row_actual_from", 1, 7))


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, DAILY_STORED_SCHEMA).select(*DAILY_SCHEMA.fieldNames())


def load_log_rows(slices: DataFrame, inputs: Inputs, run_time: str = RUN_TIME, first_id: int = 1) -> DataFrame:
    """Log rows for ``slices`` (source_id, source_report_dt, rows_loaded and, if some
    slices failed, error_message).

    ``load_id`` numbers the slices from ``first_id`` by source, then slice
    date text.  The frame has one row per slice (days and months of the
    calendar times sources), so one ordered window is enough.
    """
    order = Window.orderBy("source_id", "source_report_dt")
    t = catalog.ts(run_time)
    error = F.col("error_message") if "error_message" in slices.columns else F.lit(None).cast("string")
    return slices.select(
        (F.row_number().over(order) + F.lit(first_id - 1)).cast("long").alias("load_id"),
        "source_id", "source_report_dt",
        t.alias("load_start_dtime"), t.alias("load_end_dtime"),
        target_of(inputs).alias("target_table"),
        F.when(error.isNull(), "success").otherwise("failed").alias("load_status"),
        F.col("rows_loaded").cast("long").alias("rows_loaded"),
        error.alias("error_message"),
    )


def _keyed_as(df: DataFrame, schema: T.StructType) -> T.StructType:
    """The schema with client keys as wide as those of ``df``."""
    return T.StructType([T.StructField("client_id", df.schema["client_id"].dataType, False) if f.name == "client_id" else f for f in schema])


def write_monthly(df: DataFrame, path: str) -> int | None:
    return overwrite_table(df, path, _keyed_as(df, MONTHLY_SCHEMA), partition_by=MONTHLY_PARTITION)


def write_daily(df: DataFrame, path: str) -> int | None:
    return overwrite_table(with_start_month(df), path, _keyed_as(df, DAILY_STORED_SCHEMA), partition_by=DAILY_PARTITION)


def build_tables(spark: SparkSession, data_dir: str, out_root: str, run_time: str = RUN_TIME,
                 counts: dict[str, int] | None = None) -> dict[str, str]:
    """Full refresh of the five warehouse tables (and the key map) under ``out_root``
    from the tables of ``data_dir``; see :func:`write_tables`."""
    return write_tables(load_inputs(spark, data_dir), out_root, run_time, counts)


def write_tables(inputs: Inputs, out_root: str, run_time: str = RUN_TIME, counts: dict[str, int] | None = None,
                 log: DataFrame | None = None, keys: DataFrame | None = None) -> dict[str, str]:
    """Writes the five warehouse tables and the key map.

    The registry is validated before any source is read; the key map is
    materialised before any table is written, so a NULL raw id fails the
    job with nothing written.  Writes are full overwrites of deterministic
    results, so a rerun gives identical tables.  When ``counts`` is given,
    it receives the rows written per table, observed during the writes.
    ``log`` replaces the log rows, for loads in which slices can fail; ``keys`` is a
    key map to use instead of a new numbering.  Its keys may have outgrown 32 bits, so the
    facts then have 64-bit keys.
    """
    key_type = "int" if keys is None else "bigint"
    keys = client_keys(inputs) if keys is None else keys
    paths = {name: os.path.join(out_root, name) for name in
             ("dim_sources", "dim_attributes", MONTHLY_TARGET, DAILY_TARGET, "load_log", "client_key_map")}
    written = {
        "client_key_map": overwrite_table(keys, paths["client_key_map"], KEY_MAP_SCHEMA, sort_by=("raw_client_id",)),
        "dim_sources": overwrite_table(catalog.dim_sources(inputs.registry_df, run_time).coalesce(1),
                                       paths["dim_sources"], DIM_SOURCES_SCHEMA),
        "dim_attributes": overwrite_table(catalog.dim_attributes(inputs.registry_df, run_time).coalesce(1),
                                          paths["dim_attributes"], DIM_ATTRIBUTES_SCHEMA),
        MONTHLY_TARGET: write_monthly(monthly_facts(inputs, keys, key_type=key_type), paths[MONTHLY_TARGET]),
        DAILY_TARGET: write_daily(daily_facts(inputs, keys, key_type=key_type), paths[DAILY_TARGET]),
        "load_log": overwrite_table((log if log is not None else load_log_rows(slice_rows(inputs), inputs, run_time)).coalesce(1),
                                    paths["load_log"], LOAD_LOG_SCHEMA),
    }
    if counts is not None:
        counts.update(written)
    return paths


WAREHOUSE_SCHEMAS = {
    "dim_sources": DIM_SOURCES_SCHEMA,
    "dim_attributes": DIM_ATTRIBUTES_SCHEMA,
    MONTHLY_TARGET: MONTHLY_SCHEMA,
    DAILY_TARGET: DAILY_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
}


def read_warehouse(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    out = {name: read_stored(spark, paths[name], schema) for name, schema in WAREHOUSE_SCHEMAS.items()
           if name != DAILY_TARGET}
    out[DAILY_TARGET] = read_daily(spark, paths[DAILY_TARGET])
    return out


def publish_load(inputs: Inputs, root: str, run_time: str = RUN_TIME, keys: DataFrame | None = None) -> snapshots.Version:
    """Builds all tables and makes them the current version under ``root`` together.

    Readers keep the version they began with; until everything is written, and
    for good if the load stops, new readers get the version before.  Clients keep the keys
    of the version before; the first load can be given a key map to begin with."""
    based_on = snapshots.read_version(inputs.spark, root)
    if "client_key_map" in based_on.parts:
        keys = read_stored(inputs.spark, f"{root}/{based_on.parts['client_key_map']}", KEY_MAP_SCHEMA)
    if keys is not None:
        keys = extend_keys(keys, inputs.all_wide(), given_out=based_on.given_out.get("client_id", 0))
    folder = files.new_folder(f"{root}/loads").removeprefix(f"{root}/")
    paths = write_tables(inputs, f"{root}/{folder}", run_time, keys=keys)
    return snapshots.publish(inputs.spark, root, based_on, {name: f"{folder}/{name}" for name in paths})


def read_published(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The five tables of one published version, by default the current one, with client keys
    as wide as they are stored."""
    parts = snapshots.read_version(spark, root, version).parts
    schemas = dict(WAREHOUSE_SCHEMAS)
    for name in (MONTHLY_TARGET, DAILY_TARGET):
        try:
            schemas[name] = _keyed_as(spark.read.parquet(f"{root}/{parts[name]}"), schemas[name])
        except AnalysisException:  # a table without rows has no files
            pass
    return {name: read_stored(spark, f"{root}/{parts[name]}", schema) for name, schema in schemas.items()}


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh; one row per written table with its row count."""
    written: dict[str, int] = {}
    build_tables(spark, data_dir, work_root(spark, "build_warehouse"), counts=written)
    counts = [(name, written[name]) for name in WAREHOUSE_SCHEMAS]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def monthly_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly SCD1 table of both monthly sources, written and read back."""
    inputs = load_inputs(spark, data_dir)
    path = os.path.join(work_root(spark, "monthly_scd1"), MONTHLY_TARGET)
    write_monthly(monthly_facts(inputs, client_keys(inputs)), path)
    return read_stored(spark, path, MONTHLY_SCHEMA)


def daily_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily SCD2 table, intervals as delivered, written and read back."""
    inputs = load_inputs(spark, data_dir)
    path = os.path.join(work_root(spark, "daily_scd2"), DAILY_TARGET)
    write_daily(daily_facts(inputs, client_keys(inputs)), path)
    return read_daily(spark, path)


def monthly_scd1_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly SCD1 rows as a plan, without writing them."""
    inputs = load_inputs(spark, data_dir)
    return conform(monthly_facts(inputs, client_keys(inputs)), MONTHLY_SCHEMA)


def daily_scd2_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily SCD2 rows as a plan, without writing them."""
    inputs = load_inputs(spark, data_dir)
    return conform(daily_facts(inputs, client_keys(inputs)), DAILY_SCHEMA)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log row per slice of every source with its input row count.

    The log is written by a full load, after the fact tables, and read back.
    """
    paths = build_tables(spark, data_dir, work_root(spark, "load_log"))
    return read_stored(spark, paths["load_log"], LOAD_LOG_SCHEMA)


def dim_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source dimension, written and read back."""
    inputs = load_inputs(spark, data_dir)
    path = os.path.join(work_root(spark, "dim_sources"), "dim_sources")
    overwrite_table(catalog.dim_sources(inputs.registry_df, RUN_TIME).coalesce(1), path, DIM_SOURCES_SCHEMA)
    return read_stored(spark, path, DIM_SOURCES_SCHEMA)


def dim_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribute dimension, written and read back."""
    inputs = load_inputs(spark, data_dir)
    path = os.path.join(work_root(spark, "dim_attributes"), "dim_attributes")
    overwrite_table(catalog.dim_attributes(inputs.registry_df, RUN_TIME).coalesce(1), path, DIM_ATTRIBUTES_SCHEMA)
    return read_stored(spark, path, DIM_ATTRIBUTES_SCHEMA)


def reload_monthly_partition(spark: SparkSession, data_dir: str, month: str = "2025-03-31") -> DataFrame:
    """Rebuild one report month of a built monthly table; other months stay.

    The table is first built in full; then the month is recomputed from the
    rows of both monthly sources with that report_dt (the filter reaches the
    Parquet scans) and only that partition is replaced.
    """
    inputs = load_inputs(spark, data_dir)
    keys = client_keys(inputs)
    root = os.path.join(work_root(spark, "reload_monthly_partition"), MONTHLY_TARGET)
    replace_months(monthly_facts(inputs, keys), root, set())
    version = replace_months(monthly_facts(inputs, keys, where=F.col("report_dt") == F.lit(month)), root, {month})
    return snapshots.read_parts(spark, root, version, MONTHLY_SCHEMA, {month})


def replace_months(rows: DataFrame, root: str, months: set[str]) -> snapshots.Version:
    """A new version of the monthly table at ``root`` with ``rows`` in place of ``months``."""
    return snapshots.replace_parts(rows, root, MONTHLY_SCHEMA, MONTHLY_PARTITION, months)


def stored_keys(inputs: Inputs, root: str) -> DataFrame:
    """The key map stored under ``root`` with keys for all ids of ``inputs``.  New keys are
    appended before any fact uses them; stored ones never change."""
    spark, path = inputs.spark, os.path.join(root, "client_key_map")
    if not table_exists(spark, path, KEY_MAP_SCHEMA):
        overwrite_table(client_keys(inputs), path, KEY_MAP_SCHEMA, sort_by=("raw_client_id",))
    else:
        new = new_keys(read_stored(spark, path, KEY_MAP_SCHEMA), inputs.all_wide())
        append_table(new, path, KEY_MAP_SCHEMA, sort_by=("raw_client_id",))
    return read_stored(spark, path, KEY_MAP_SCHEMA)


def upsert_monthly(spark: SparkSession, path: str, rows: DataFrame) -> list[str]:
    return upsert_partitions(spark, path, rows, MONTHLY_KEY, MONTHLY_PARTITION, MONTHLY_SCHEMA, FACT_SORT)


def upsert_daily(spark: SparkSession, path: str, rows: DataFrame, touched: list[str] | None = None,
                 exists: bool | None = None) -> list[str]:
    """Merge daily rows into the stored table; a later or open end beats an earlier
    one, whichever slice was loaded first."""
    if DAILY_PARTITION not in rows.columns:
        rows = with_start_month(rows)
    return upsert_partitions(spark, path, rows, (*DAILY_KEY, DAILY_PARTITION), DAILY_PARTITION,
                             DAILY_STORED_SCHEMA, FACT_SORT, touched=touched, exists=exists, order=DAILY_ORDER)
