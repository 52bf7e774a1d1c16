"""The warehouse load from sources delivered as one folder per slice."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.model import AUDIT_COLS, DAILY_TARGET, MONTHLY_TARGET, Registry
from attrhouse.plans.common import RUN_TIME, Inputs, slice_rows
from attrhouse.plans.warehouse import load_log_rows, read_warehouse, write_tables
from attrhouse.sources.slices import SliceError, damaged_slices, find_slices, read_slices


def load_delivery(spark: SparkSession, registry_df: DataFrame, delivery: str, root: str, keep_going: bool = False,
                  run_time: str = RUN_TIME) -> DataFrame:
    """Builds the warehouse tables under ``root`` from the slice folders of every
    registered source in ``delivery``.

    A slice loads whole or not at all.  With ``keep_going``, slices with a file that
    cannot be read or lacks a column are left out and logged as failed with the reason;
    otherwise they end the load.  Returns one row per slice folder: source_id,
    source_report_dt, load_status, rows_loaded (NULL if failed), fact_rows, error_message.
    """
    registry = Registry.from_frame(registry_df).validate()
    found = {spec: find_slices(spark, delivery, spec) for spec in registry.sources}
    bad: dict = {}
    if keep_going:
        for spec, slices in found.items():
            needed = {"id", *spec.period_cols, *AUDIT_COLS, *spec.attribute_columns} - {spec.slice_col}  # the folder has its date
            bad |= damaged_slices(spark, slices, sorted(needed))
    sound = {spec: kept for spec, slices in found.items() if (kept := [s for s in slices if s not in bad])}
    if not sound:
        raise SliceError(f"no slice of a registered source can be loaded from {delivery}")
    wide = {spec.source_name: read_slices(spark, slices, spec.slice_col) for spec, slices in sound.items()}
    loaded = Registry(tuple(sound)).validate({name: df.columns for name, df in wide.items()})
    inputs = Inputs(spark, delivery, loaded, registry_df, wide, registry.attribute_ids())

    # one row per slice folder: as many as there are days and months
    folders = spark.createDataFrame([(s.source_id, s.date, bad.get(s)) for slices in found.values() for s in slices],
                                    "source_id int, source_report_dt string, error_message string")
    counted = folders.join(slice_rows(inputs), ["source_id", "source_report_dt"], "left").withColumn(
        "rows_loaded", F.when(F.col("error_message").isNull(), F.coalesce("rows_loaded", F.lit(0))))
    log = load_log_rows(counted, replace(inputs, registry=registry), run_time)
    tables = read_warehouse(spark, write_tables(inputs, root, run_time, log=log))

    facts = [tables[t].groupBy("source_id", F.col(c).alias("source_report_dt")).agg(F.count(F.lit(1)).alias("fact_rows"))
             for t, c in ((MONTHLY_TARGET, "report_dt"), (DAILY_TARGET, "row_actual_to"))]
    return tables["load_log"].join(facts[0].unionByName(facts[1]), ["source_id", "source_report_dt"], "left").select(
        "source_id", "source_report_dt", "load_status", "rows_loaded",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"), "error_message")
