"""Jobs for the single steps of a load: ids and keys, reshaping, lookups,
deduplication, slice scans and the attribute catalog."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrhouse.functions import data_type_label
from attrhouse.model import KEY_MAP_SCHEMA, RegistryError
from attrhouse.operators import catalog, dedup, eav, keys
from attrhouse.plans.common import (
    WIDE_SOURCES, client_keys, load_inputs, monthly_facts,
)
from attrhouse.sources import read_table, read_wide_source
from attrhouse.sources.sinks import overwrite_table, read_stored, work_root


def union_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL raw client ids over every row of the three wide sources."""
    return keys.union_raw_ids([read_table(spark, data_dir, n) for n in WIDE_SOURCES])


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ids numbered 1..N in text order; a NULL id fails the job."""
    k = keys.surrogate_keys([read_table(spark, data_dir, n) for n in WIDE_SOURCES])
    return k.select("raw_client_id", F.col("client_id").cast("int").alias("client_id"))


def incremental_client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored key map extended with keys for new raw ids, written and read back."""
    stored = read_table(spark, data_dir, "client_key_map")
    extended = keys.extend_keys(stored, [read_table(spark, data_dir, n) for n in WIDE_SOURCES])
    path = os.path.join(work_root(spark, "incremental_client_keys"), "client_key_map")
    overwrite_table(extended, path, KEY_MAP_SCHEMA, sort_by=("raw_client_id",))
    return read_stored(spark, path, KEY_MAP_SCHEMA)


def join_client_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every debit-card row with the stored surrogate key of its raw id (NULL if none)."""
    src = read_table(spark, data_dir, "deb_cards_info")
    stored = read_table(spark, data_dir, "client_key_map")
    return keys.attach_keys(src, stored).select(*src.columns, F.col("client_id").cast("long"))


def sample_clients(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each distinct raw id kept independently with probability ``fraction``."""
    return keys.sample_ids(union_entity_ids(spark, data_dir), fraction, seed)


def stringify_attributes(spark: SparkSession, data_dir: str, source: str = "credit_cards_info") -> DataFrame:
    """Every row of a source with each registered attribute turned into text."""
    inputs = load_inputs(spark, data_dir)
    spec = inputs.registry.source(source)
    df = inputs.source(spec)
    text = eav.stringify_attributes(df, spec.attribute_columns)
    return text.select("id", "report_dt", "row_update_dtime", "loading_id", *spec.attribute_columns)


def unpivot(spark: SparkSession, data_dir: str, source: str = "deb_cards_info") -> DataFrame:
    """One name/value row per source row and registered attribute, NULLs kept."""
    inputs = load_inputs(spark, data_dir)
    spec = inputs.registry.source(source)
    return eav.unpivot_attributes(inputs.source(spec), ["id", "report_dt", "row_update_dtime", "loading_id"],
                                  spec.attribute_columns)


def eav_monthly(spark: SparkSession, data_dir: str, source: str = "credit_cards_info") -> DataFrame:
    """Every row of a monthly source, without dedup, in the monthly EAV layout."""
    inputs = load_inputs(spark, data_dir)
    spec = inputs.registry.source(source)
    keyed = keys.attach_keys(inputs.source(spec), client_keys(inputs))
    return eav.monthly_eav(keyed, spec, inputs.attribute_ids)


def eav_daily(spark: SparkSession, data_dir: str, source: str = "client_cards_daily") -> DataFrame:
    """Every row of a daily source, without dedup, in the daily EAV layout."""
    inputs = load_inputs(spark, data_dir)
    spec = inputs.registry.source(source)
    keyed = keys.attach_keys(inputs.source(spec), client_keys(inputs))
    return eav.daily_eav(keyed, spec, inputs.attribute_ids)


def attribute_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered attributes numbered 1..N; a name listed twice fails the job."""
    inputs = load_inputs(spark, data_dir, validate=False)
    repeated = [p for p in inputs.registry.problems() if p[1] == "repeated_attribute"]
    if repeated:
        raise RegistryError(f"attribute listed more than once: {sorted({p[2] for p in repeated})}")
    return catalog.attribute_catalog(inputs.registry_df).select("attribute_name", "source_id", "attribute_id")


def infer_attribute_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute name of the registry or the change feed with its type label."""
    return catalog.known_attribute_types(read_table(spark, data_dir, "source_registry"),
                                         read_table(spark, data_dir, "attribute_changes"))


def incremental_attribute_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry ids kept, later-added names numbered after them."""
    return catalog.stable_attribute_ids(read_table(spark, data_dir, "source_registry"),
                                        read_table(spark, data_dir, "attribute_changes"))


def lookup_attribute_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute id of each change request's name; NULL when the registry lacks it."""
    changes = read_table(spark, data_dir, "attribute_changes")
    cat = catalog.attribute_catalog(read_table(spark, data_dir, "source_registry"))
    # The catalog is registry-sized, so it is broadcast.
    ids = F.broadcast(cat.select(F.col("attribute_name").alias("_name"), "attribute_id"))
    return changes.join(ids, changes.attribute_name == F.col("_name"), "left").select(
        "change_id", "source_id", "attribute_name", "attribute_id")


def lookup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per attribute of the unpivoted sources; an attribute without an id fails the job."""
    inputs = load_inputs(spark, data_dir)
    cat = catalog.attribute_catalog(inputs.registry_df)
    cells = []
    for spec in inputs.registry.sources:
        cells.append(eav.unpivot_attributes(inputs.source(spec), [], spec.attribute_columns)
                     .select("attribute_name"))
    named = eav.strict_attribute_ids(reduce(DataFrame.unionByName, cells), cat)
    return named.groupBy("attribute_name", "attribute_id").agg(F.count(F.lit(1)).alias("cell_count"))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived whole row per id and report month of the credit-card source."""
    return dedup.keep_last(read_table(spark, data_dir, "credit_cards_info"), dedup.MONTHLY_KEY, dedup.MONTHLY_WINNER)


def dedup_keep_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per id and report month of the debit-card source."""
    return dedup.keep_any(read_table(spark, data_dir, "deb_cards_info"), dedup.MONTHLY_KEY)


def scan_source_slices(spark: SparkSession, data_dir: str,
                       slices: tuple[str, ...] = ("2025-03-31", "9999-12-31")) -> DataFrame:
    """Rows of the daily source whose row_actual_to is one of ``slices``."""
    return read_wide_source(spark, data_dir, "client_cards_daily", list(slices), "row_actual_to")


def preview_slice(spark: SparkSession, data_dir: str, report_dt: str = "2025-03-31", n: int = 20) -> DataFrame:
    """First ``n`` rows of one credit-card slice in a fixed total order, numbered.

    ``orderBy().limit()`` plans as a top-n: each task keeps its best ``n``
    rows and only those reach the final merge.
    """
    rows = read_wide_source(spark, data_dir, "credit_cards_info", [report_dt], "report_dt")
    # The listed order, then the remaining output columns, so the order is total.
    order = [F.col(c).asc_nulls_first() for c in
             ("id", "row_update_dtime", "loading_id", "row_hash_val", "client_income_amt", "cc_ever_nflag")]
    top = rows.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int").alias("position")
    return top.select(pos, "id", "report_dt", "row_update_dtime", "loading_id", "row_hash_val",
                      "client_income_amt", "cc_ever_nflag")


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly SCD1 text values read back by their name-suffix business type."""
    inputs = load_inputs(spark, data_dir)
    facts = monthly_facts(inputs, client_keys(inputs))
    # Attribute catalog is registry-sized: broadcast.
    types = F.broadcast(catalog.attribute_catalog(inputs.registry_df).select(
        "attribute_id", data_type_label(F.col("attribute_name")).alias("data_type")))
    t = facts.join(types, "attribute_id")
    v = F.col("attribute_value")
    as_number = v.try_cast("decimal(38,10)")
    is_int = as_number.isNotNull() & (as_number == F.floor(as_number))
    return t.select(
        "client_id", "attribute_id", "report_dt", "data_type",
        F.when((F.col("data_type") == "INT") & is_int, as_number.try_cast("bigint")).alias("value_int"),
        F.when(F.col("data_type") == "DECIMAL", v.try_cast("decimal(18,2)")).alias("value_decimal"),
        F.when(F.col("data_type") == "DATE", F.try_to_date(v, "yyyy-MM-dd")).alias("value_date"),
        F.when(F.col("data_type") == "STRING", v).alias("value_text"),
    )


def slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of every slice of every wide source."""
    parts = []
    for name, slice_col in (("client_cards_daily", "row_actual_to"), ("credit_cards_info", "report_dt"),
                            ("deb_cards_info", "report_dt")):
        df = read_table(spark, data_dir, name)
        parts.append(df.groupBy(F.col(slice_col).alias("slice_date")).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("source_name"), "slice_date", "row_count",
                             F.lit(len(df.columns)).alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
