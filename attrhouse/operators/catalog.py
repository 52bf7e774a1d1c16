"""Source and attribute catalogs, built from the registry table.

These frames are registry-sized (a handful of sources, tens of attributes),
so the global numbering windows below run on one partition by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions import data_type_label, describe_attribute

VALID_FROM = "2023-01-01 00:00:00"
VALID_TO = "9999-12-31 00:00:00"


def ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def dim_sources(registry: DataFrame, run_time: str) -> DataFrame:
    """One row per registered source, stamped with the run time."""
    return registry.select(
        F.col("source_id").cast("int").alias("source_id"),
        "source_name",
        "source_description",
        "update_frequency",
        ts(run_time).alias("row_create_dtime"),
        ts(run_time).alias("row_update_dtime"),
        ts(VALID_FROM).alias("valid_from"),
        ts(VALID_TO).alias("valid_to"),
    )


def attribute_catalog(registry: DataFrame) -> DataFrame:
    """(attribute_name, source_id, update_frequency, attribute_id).

    ``attribute_id`` is the 1-based position over sources by ascending
    ``source_id``, then each source's ``attribute_columns`` in list order.
    """
    listed = registry.select(
        F.col("source_id").cast("int").alias("source_id"),
        "update_frequency",
        F.posexplode("attribute_columns").alias("pos", "attribute_name"),
    )
    order = Window.orderBy("source_id", "pos")
    return listed.select(
        "attribute_name", "source_id", "update_frequency",
        F.row_number().over(order).cast("int").alias("attribute_id"),
    )


def dim_attributes(registry: DataFrame, run_time: str) -> DataFrame:
    cat = attribute_catalog(registry)
    return cat.select(
        "attribute_id",
        "attribute_name",
        describe_attribute(F.col("attribute_name")).alias("attribute_description"),
        data_type_label(F.col("attribute_name")).alias("data_type"),
        "source_id",
        "update_frequency",
        ts(run_time).alias("row_create_dtime"),
        ts(run_time).alias("row_update_dtime"),
    )


def known_attribute_types(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Every attribute name in the registry or the change feed with its type label."""
    names = (registry.select(F.explode("attribute_columns").alias("attribute_name"))
             .unionByName(changes.select("attribute_name"))
             .where(F.col("attribute_name").isNotNull())
             .distinct())
    return names.select("attribute_name", data_type_label(F.col("attribute_name")).alias("data_type"))


def stable_attribute_ids(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Registry ids kept; names added later by change requests get the next ids.

    New names are ordered by their earliest add effective date, then name;
    each takes the source of its earliest add (smallest source id on ties).
    Retires play no part, so a retired name keeps its id.
    """
    stored = attribute_catalog(registry).select("attribute_name", "attribute_id", "source_id")
    adds = changes.where(F.col("action") == "add").join(stored.select("attribute_name"), "attribute_name", "left_anti")
    first_add = adds.groupBy("attribute_name").agg(
        F.min(F.struct("effective_date", "source_id")).alias("_first"))
    top = stored.agg(F.max("attribute_id")).first()[0] or 0
    order = Window.orderBy(F.col("_first.effective_date"), F.col("attribute_name"))
    new = first_add.select(
        "attribute_name",
        (F.lit(top) + F.row_number().over(order)).cast("int").alias("attribute_id"),
        F.col("_first.source_id").cast("int").alias("source_id"),
    )
    return stored.unionByName(new)
