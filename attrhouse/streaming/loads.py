"""Structured Streaming loads.

Each source table is read as a file stream; every micro-batch is merged
into a versioned table with ``foreachBatch``.  The merge takes the batch's
rows and the stored rows of the partitions the batch touches, keeps the
winner per key by the same total order a batch load uses, and publishes a
version in which only those partitions are new.  Because the merge keeps the
greatest row whatever arrived first, the result does not depend on batch
boundaries or arrival order.  Nothing is deleted: a merge that stops half-way
leaves the version before it, and the batch is merged again on a restart.

Every merge writes the partitions it touches anew, so by default one batch takes all
files that wait: the cost of a run then follows its input, not the number of files.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrhouse.model import HISTORY_SCHEMA, SourceSpec, conform
from attrhouse.operators import dedup, eav, history
from attrhouse.sources import files, read_registry, read_table, snapshots, table_path
from attrhouse.sources.sinks import read_stored, work_root

RAW_MONTHLY_SCHEMA = T.StructType([
    T.StructField("raw_client_id", T.StringType()), T.StructField("attribute_id", T.IntegerType()),
    T.StructField("report_dt", T.StringType()), T.StructField("attribute_value", T.StringType()),
    T.StructField("source_id", T.IntegerType()), T.StructField("row_update_dtime", T.TimestampNTZType()),
    T.StructField("row_loading_id", T.LongType()), T.StructField("row_hash_val", T.StringType()),
])
RAW_DAILY_SCHEMA = T.StructType([
    T.StructField("raw_client_id", T.StringType()), T.StructField("attribute_id", T.IntegerType()),
    T.StructField("attribute_value", T.StringType()), T.StructField("row_actual_from", T.StringType()),
    T.StructField("row_actual_to", T.StringType()), T.StructField("source_id", T.IntegerType()),
    T.StructField("row_update_dtime", T.TimestampNTZType()), T.StructField("row_loading_id", T.LongType()),
    T.StructField("row_hash_val", T.StringType()),
])
# Stored tables carry a digest of the whole wide row, the last tie-breaker of
# the winner order, so that all attributes of a key come from one wide row.
DIGEST = "row_digest"


def _stored_schema(schema: T.StructType, partition: str | None) -> T.StructType:
    fields = list(schema.fields) + [T.StructField(DIGEST, T.LongType())]
    if partition and partition not in schema.fieldNames():
        fields.append(T.StructField(partition, T.StringType()))
    return T.StructType(fields)


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of the data folder as a file stream (schema from the table itself).

    A table stored as a folder of part files is streamed from that folder,
    new files becoming new batches; a table stored as one file is streamed
    from the data folder, filtered to that file's name.
    """
    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.basename(path) in files.file_names(spark, data_dir):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
    return reader.parquet(path)


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream with this checkpoint folder."""
    return json.loads(files.read_text(spark, f"{checkpoint}/metadata"))["id"]


def merge_winners(batch: DataFrame, root: str, key: tuple[str, ...], order: tuple[str, ...], partition: str,
                  schema: T.StructType, stream: str, batch_id: int, touched: set[str] | None = None) -> None:
    """Merge ``batch``, one row per key, into the versioned table at ``root``: per key the greatest row by ``order`` wins.

    Only rows of partitions that are already stored need the comparison; a batch of new ones
    is written as it is.  ``touched`` names the partitions of the batch, if the caller knows them.

    The version notes the batch, so a batch that the stream sends again after a stop is
    left out if it was published, and merged as new if it was not."""
    spark = batch.sparkSession
    version = snapshots.read_version(spark, root)
    if batch_id <= version.batches.get(stream, -1):
        return
    batch = batch.select(*schema.fieldNames())
    if touched is None:
        touched = {r[0] for r in batch.select(partition).distinct().collect()}
    if not touched.isdisjoint(version.parts):
        batch = dedup.keep_last(snapshots.read_parts(spark, root, version, schema, touched).unionByName(batch), key, order)
    snapshots.replace_parts(batch, root, schema, partition, touched, batches=version.batches | {stream: batch_id})


def _with_digest(df: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    return df.withColumn(DIGEST, F.xxhash64(*[F.col(c) for c in attributes]))


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _stream_source(spark: SparkSession, data_dir: str, spec: SourceSpec, files_per_batch: int | None, checkpoint: str, root: str,
                   reshape: Callable[[DataFrame], DataFrame], schema: T.StructType, partition: str, part: Column) -> None:
    """Streams one wide source into the versioned table at ``root``.  The winners of a
    batch are chosen among its wide rows, so only they are reshaped and merged.  ``part`` is
    the partition of a wide row; it follows from the key."""
    period, order = (dedup.MONTHLY_KEY, dedup.MONTHLY_WINNER) if spec.is_monthly else (dedup.DAILY_KEY, dedup.DAILY_WINNER)
    key = ("raw_client_id", "attribute_id", *period[1:], *({partition} - set(period)))
    stored_order = (*("row_loading_id" if c == "loading_id" else c for c in order), DIGEST)

    def merge(batch: DataFrame, batch_id: int) -> None:
        won = dedup.keep_last(_with_digest(batch, spec.attribute_columns), period, (*order, DIGEST))
        touched = {r[0] for r in batch.select(part).distinct().collect()}
        merge_winners(reshape(won).withColumn(partition, part), root, key, stored_order, partition, schema,
                      stream_name(spark, checkpoint), batch_id, touched)

    _run(stream_table(spark, data_dir, spec.source_name, files_per_batch).writeStream.foreachBatch(merge), checkpoint)


def stream_monthly_scd1(spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream both monthly sources into an SCD1 table keyed by raw id, attribute and month.

    Each source has partitions of its own, so a batch never rewrites rows of the other."""
    registry = read_registry(spark, data_dir)
    ids, table = registry.attribute_ids(), f"{root}/client_monthly_attrs_scd1"
    schema = _stored_schema(RAW_MONTHLY_SCHEMA, "source_month")
    for spec in registry.monthly:
        _stream_source(spark, data_dir, spec, files_per_batch, f"{root}/_stream_monthly/{spec.source_name}", table,
                       lambda won, spec=spec: _raw_monthly(won, spec, ids), schema, "source_month",
                       F.concat_ws("-", F.lit(spec.source_id), F.col("report_dt")))
    return snapshots.read_parts(spark, table, snapshots.read_version(spark, table), schema).select(*RAW_MONTHLY_SCHEMA.fieldNames())


def _raw_monthly(s: DataFrame, spec: SourceSpec, ids: dict[str, int]) -> DataFrame:
    keep = ["id", "report_dt", "row_update_dtime", "loading_id", "row_hash_val", DIGEST]
    long = eav.unpivot_to_ids(s, keep, spec, ids)
    return long.select(
        F.col("id").cast("string").alias("raw_client_id"), "attribute_id", "report_dt", "attribute_value",
        F.lit(spec.source_id).cast("int").alias("source_id"), "row_update_dtime",
        F.col("loading_id").cast("long").alias("row_loading_id"), "row_hash_val", DIGEST)


def stream_daily_scd2(spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the daily source into an SCD2 table keyed by raw id, attribute and interval start."""
    registry = read_registry(spark, data_dir)
    ids, table = registry.attribute_ids(), f"{root}/client_daily_attrs_scd2"
    schema = _stored_schema(RAW_DAILY_SCHEMA, "start_month")
    for spec in registry.daily:
        _stream_source(spark, data_dir, spec, files_per_batch, f"{root}/_stream_daily/{spec.source_name}", table,
                       lambda won, spec=spec: _raw_daily(won, spec, ids), schema, "start_month", F.substring("row_actual_from", 1, 7))
    return snapshots.read_parts(spark, table, snapshots.read_version(spark, table), schema).select(*RAW_DAILY_SCHEMA.fieldNames())


def _raw_daily(s: DataFrame, spec: SourceSpec, ids: dict[str, int]) -> DataFrame:
    keep = ["id", "row_actual_from", "row_actual_to", "row_update_dtime", "loading_id", "row_hash_val", DIGEST]
    long = eav.unpivot_to_ids(s, keep, spec, ids)
    return long.select(
        F.col("id").cast("string").alias("raw_client_id"), "attribute_id", "attribute_value",
        "row_actual_from", "row_actual_to", F.lit(spec.source_id).cast("int").alias("source_id"),
        "row_update_dtime", F.col("loading_id").cast("long").alias("row_loading_id"), "row_hash_val", DIGEST)


REQUEST_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("source_id", T.IntegerType()),
    T.StructField("attribute_name", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("effective_date", T.DateType()), T.StructField("requested_dtime", T.TimestampNTZType()),
])


def stream_history_changes(spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the attribute history current while change requests stream in.

    Each batch is stored in the request log under its batch id (a replayed
    batch overwrites its own folder), then the history rows of the
    (source, attribute) pairs the batch touches are recomputed from all
    their requests, so a request arriving out of order rewrites the rows it
    affects.  The history is attribute-sized and is rewritten whole, as a new
    version of the table.
    """
    stream = stream_table(spark, data_dir, "attribute_changes", files_per_batch)
    requests = os.path.join(root, "attribute_requests")
    hist_path = os.path.join(root, "dim_attributes_history")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = conform(batch, REQUEST_SCHEMA)
        batch.write.mode("overwrite").parquet(os.path.join(requests, f"batch_id={batch_id}"))
        log = read_stored(spark, requests, REQUEST_SCHEMA)
        pairs = batch.select("source_id", "attribute_name").distinct()
        redone = history.history_from_changes(log.join(pairs, ["source_id", "attribute_name"], "left_semi"))
        version = snapshots.read_version(spark, hist_path)
        kept = snapshots.read_parts(spark, hist_path, version, HISTORY_SCHEMA).join(pairs, ["source_id", "attribute_name"], "left_anti")
        new = kept.unionByName(conform(redone, HISTORY_SCHEMA)).coalesce(1)
        snapshots.replace_parts(new, hist_path, HISTORY_SCHEMA, "source_id", set(version.parts), ("attribute_name",))

    _run(stream.writeStream.foreachBatch(apply), os.path.join(root, "_stream_history"))
    return snapshots.read_parts(spark, hist_path, snapshots.read_version(spark, hist_path), HISTORY_SCHEMA)


def streaming_monthly_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_monthly_scd1(spark, data_dir, work_root(spark, "streaming_monthly_scd1"))


def streaming_daily_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_daily_scd2(spark, data_dir, work_root(spark, "streaming_daily_scd2"))


def streaming_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_history_changes(spark, data_dir, work_root(spark, "streaming_history_changes"))
