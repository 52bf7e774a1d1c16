"""Writing warehouse tables as Parquet.

* :func:`work_root` picks a fresh folder for a job's tables inside the shared
  folder the session names in ``spark.checkpoint.dir``.
* :func:`overwrite_table` replaces a table.  Each task writes its rows into the
  partitions they belong to: facts have several times the volume of the wide rows
  they come from, so they are neither moved again to make fewer files nor sorted
  by partition.  A task keeps a file open for each partition instead
  (:func:`open_partitions`).
* Rows keep the order in which they arise, client by client.  The attributes of a
  client's month repeat its row hash and load columns; next to each other they take
  a fraction of the space.
* :func:`upsert_partitions` merges rows into only the partitions they touch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrhouse.model import conform
from attrhouse.operators.dedup import keep_last


#: Files that one task of a partitioned write keeps open: one for each month of eight years.
OPEN_FILES = 100


def shared_folder(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return base.rstrip("/")


def work_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/attrhouse/{job}-{uuid.uuid4().hex[:12]}"


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema and column order.

    Giving the schema keeps partition columns as text (a ``report_dt``
    directory would otherwise come back as a date).
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


def file_layout(df: DataFrame, partition_by: str | None, sort_by: tuple[str, ...]) -> DataFrame:
    """The rows of each task sorted by partition and ``sort_by``, if it names columns."""
    return df.sortWithinPartitions(*([partition_by] if partition_by else []), *sort_by) if sort_by else df


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes inside need no sort by partition, as a task keeps up to
    ``OPEN_FILES`` files open.  Should it meet more partitions, Spark sorts the rest of its rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def overwrite_table(df: DataFrame, path: str, schema: T.StructType,
                    partition_by: str | None = None, sort_by: tuple[str, ...] = ()) -> int:
    """Replace the table at ``path`` with ``df`` conformed to ``schema``.

    Returns the number of rows written, counted by an observation on the
    write itself rather than by reading the table back.
    """
    rows = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
    observed = conform(df, schema).observe(rows, F.count(F.lit(1)).alias("n"))
    w = file_layout(observed, partition_by, sort_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    with open_partitions(df.sparkSession):
        w.parquet(path)
    try:
        return int(rows.get["n"])
    except Py4JJavaError:  # Spark drops the count from a plan that turns out to have no rows
        return 0


def append_table(df: DataFrame, path: str, schema: T.StructType,
                 partition_by: str | None = None, sort_by: tuple[str, ...] = ()) -> None:
    w = file_layout(conform(df, schema), partition_by, sort_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    with open_partitions(df.sparkSession):
        w.parquet(path)


def upsert_partitions(spark: SparkSession, path: str, updates: DataFrame, key: tuple[str, ...],
                      partition_by: str, schema: T.StructType, sort_by: tuple[str, ...] = (),
                      touched: list[str] | None = None, exists: bool | None = None,
                      order: tuple[str, ...] = ()) -> list[str]:
    """Upsert ``updates`` into the partitioned table at ``path``.

    An update replaces the stored row with the same key, NULL values
    included; stored rows with other keys stay; new keys are inserted.  Only
    the partitions holding update rows are read and rewritten (dynamic
    partition overwrite).  ``partition_by`` must be part of ``key`` so that a
    key never spans two partitions.  The merged rows are checkpointed before
    the overwrite, because a plan cannot overwrite the files it reads.  With
    ``order``, the greater row by these columns stays, stored or new, so the
    result does not depend on the order in which rows arrive.

    Callers that already know the partitions the updates touch, or whether
    the table exists, pass ``touched`` / ``exists`` to save the jobs that
    find out.  Returns the partition values rewritten.
    """
    if partition_by not in key:
        raise ValueError("the partition column must be part of the upsert key")
    updates = conform(updates, schema).checkpoint()  # they are read up to three times
    if touched is None:
        touched = [r[0] for r in updates.select(partition_by).distinct().collect()]
    if not touched:
        return []
    if exists is None:
        exists = table_exists(spark, path, schema)
    if exists:
        stored = read_stored(spark, path, schema).where(F.col(partition_by).isin(list(touched)))
        if order:
            merged = keep_last(stored.unionByName(updates), key, order)
        else:
            merged = stored.join(updates.select(*key), list(key), "left_anti").unionByName(updates)
        merged = merged.checkpoint(eager=True)
    else:
        merged = updates
    (file_layout(merged, partition_by, sort_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path))
    return sorted(touched)
