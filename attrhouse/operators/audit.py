"""Checks of keys, parent links and required columns, and simple counts.

Every check groups or anti-joins; none collects rows to the driver.
Checks report violations; they never block a load by themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(cols: list[str]) -> Column:
    """Key values as text joined by '|', a NULL as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def repeated_keys(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table_name, key_columns, key_value, row_count) for key values held by more than one row.

    A partial + final count per key: a hot key is reduced inside each task.
    """
    counted = df.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
        key_text(cols).alias("key_value"), "row_count")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            child_name: str, parent_name: str, as_text: bool = False) -> DataFrame:
    """Child values without an equal parent value, with their child row counts.

    The child side is counted per value first, so a value repeated on many
    rows crosses the join once.
    """
    c = F.col(child_col).cast("string") if as_text else F.col(child_col)
    per_value = child.where(F.col(child_col).isNotNull()).groupBy(c.alias("_v")).agg(
        F.count(F.lit(1)).alias("row_count"))
    p = F.col(parent_col).cast("string") if as_text else F.col(parent_col)
    parents = parent.select(p.alias("_v")).distinct()
    missing = per_value.join(parents, "_v", "left_anti")
    return missing.select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                          F.col("_v").cast("string").alias("value"), "row_count")


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, row_count, null_count) for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)]))
    return one.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"), stacked).select(
        "table_name", "column_name", "row_count", "null_count")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
