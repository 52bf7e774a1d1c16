"""Wide rows to entity-attribute-value rows.

Every registered attribute becomes text (:func:`attrhouse.functions.value_text`),
then ``DataFrame.unpivot`` turns each wide row into one row per attribute,
NULL values kept.  ``unpivot`` plans as a single code-generated ``Expand``.
Attribute ids are produced by the unpivot itself: each text column is named
by its attribute id before the unpivot, so no per-row lookup is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions import value_text
from attrhouse.model import SourceSpec


def stringify_attributes(df: DataFrame, attributes: list[str] | tuple[str, ...]) -> DataFrame:
    """Replace each listed attribute column by its value text, in place."""
    types = {f.name: f.dataType for f in df.schema.fields}
    attrs = set(attributes)
    return df.select(*[
        value_text(F.col(c), types[c]).alias(c) if c in attrs else F.col(c)
        for c in df.columns
    ])


def unpivot_attributes(df: DataFrame, keep: list[str], attributes: list[str] | tuple[str, ...],
                       name_col: str = "attribute_name", value_col: str = "attribute_value") -> DataFrame:
    """One (kept columns, name, value text) row per wide row and attribute.

    Source columns that are neither kept nor listed are dropped.
    """
    text = stringify_attributes(df.select(*keep, *attributes), attributes)
    return text.unpivot(keep, list(attributes), name_col, value_col)


def unpivot_to_ids(df: DataFrame, keep: list[str], spec: SourceSpec,
                   attribute_ids: dict[str, int]) -> DataFrame:
    """Like :func:`unpivot_attributes`, with an ``attribute_id`` column instead of the name."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [value_text(F.col(c), types[c]).alias(str(attribute_ids[c])) for c in spec.attribute_columns]
    wide = df.select(*keep, *cols)
    long = wide.unpivot(keep, [str(attribute_ids[c]) for c in spec.attribute_columns],
                        "attribute_id", "attribute_value")
    return long.withColumn("attribute_id", F.col("attribute_id").cast("int"))


def monthly_eav(df: DataFrame, spec: SourceSpec, attribute_ids: dict[str, int], key_type: str = "int") -> DataFrame:
    """Monthly layout from wide rows that carry ``client_id``."""
    keep = ["client_id", "report_dt", "row_update_dtime", "loading_id", "row_hash_val"]
    long = unpivot_to_ids(df, keep, spec, attribute_ids)
    return long.select(
        F.col("client_id").cast(key_type).alias("client_id"),
        "attribute_id",
        "report_dt",
        "attribute_value",
        F.lit(spec.source_id).cast("int").alias("source_id"),
        "row_update_dtime",
        F.col("loading_id").cast("long").alias("row_loading_id"),
        "row_hash_val",
    )


def daily_eav(df: DataFrame, spec: SourceSpec, attribute_ids: dict[str, int], key_type: str = "int") -> DataFrame:
    """Daily layout from wide rows that carry ``client_id``; intervals copied."""
    keep = ["client_id", "row_actual_from", "row_actual_to", "row_update_dtime", "loading_id", "row_hash_val"]
    long = unpivot_to_ids(df, keep, spec, attribute_ids)
    return long.select(
        F.col("client_id").cast(key_type).alias("client_id"),
        "attribute_id",
        "attribute_value",
        "row_actual_from",
        "row_actual_to",
        F.lit(spec.source_id).cast("int").alias("source_id"),
        "row_update_dtime",
        F.col("loading_id").cast("long").alias("row_loading_id"),
        "row_hash_val",
    )


def strict_attribute_ids(cells: DataFrame, catalog: DataFrame, name_col: str = "attribute_name") -> DataFrame:
    """Attach ``attribute_id`` by name; a name without an id fails the job.

    ``catalog`` is the attribute catalog (one row per registered attribute),
    bounded by the registry size, so it is broadcast.
    """
    ids = F.broadcast(catalog.select(F.col("attribute_name").alias("_name"), "attribute_id"))
    joined = cells.join(ids, F.col(name_col) == F.col("_name"), "left").drop("_name")
    return joined.withColumn(
        "attribute_id",
        F.when(F.col("attribute_id").isNull(),
               F.raise_error(F.concat(F.lit("attribute has no id: "), F.col(name_col))))
        .otherwise(F.col("attribute_id")),
    )
