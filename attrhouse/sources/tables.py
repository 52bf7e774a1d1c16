"""Reading the raw tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory).  Wide sources are read with their file schema; no
column is cast on read, so filters on the period columns reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.model import Registry


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry.from_frame(read_table(spark, data_dir, "source_registry"))


def read_wide_source(spark: SparkSession, data_dir: str, source_name: str,
                     slices: list[str] | None = None, slice_col: str | None = None) -> DataFrame:
    """A wide source table, optionally only the rows of the given slices.

    The slice filter is an ``IN`` on the stored text and is pushed to the
    Parquet reader, so row groups outside the slices are skipped.
    """
    df = read_table(spark, data_dir, source_name)
    if slices is not None:
        df = df.where(F.col(slice_col).isin(list(slices)))
    return df
