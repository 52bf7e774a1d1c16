"""Surrogate client keys.

Raw client ids are text and compare as exact text (binary, code-point
order), so ``'10'`` sorts before ``'2'`` and a zero-padded id is a different
id from its unpadded number.

Dense numbering 1..N in that order is done without funnelling the ids
through one task:

1. the distinct ids are range-partitioned on the id and sorted inside each
   range, then checkpointed to the shared folder so that the ranges are fixed
   (range bounds come from a sample and would differ on a recomputation);
2. one small aggregation counts the ids of each range (one row per range);
3. each id's key is the number of ids in earlier ranges plus its position
   inside its own range.

Everything after the checkpoint is a narrow projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW = "raw_client_id"
KEY = "client_id"


def checked_id(col: Column, what: str = "raw client id") -> Column:
    """The id as text; a NULL id fails the job."""
    text = col.cast("string")
    return F.when(text.isNull(), F.raise_error(F.lit(f"NULL {what} in a wide source"))).otherwise(text)


def union_raw_ids(frames: list[DataFrame], id_col: str = "id", fail_on_null: bool = False) -> DataFrame:
    """Distinct raw ids (as text) over all rows of the given frames.

    Each frame is projected to its id column first, so the scans read one
    column.  The distinct is a partial + final hash aggregate: a placeholder
    id repeated on a large share of the rows is reduced to one row per map
    task before the shuffle.
    """
    ids = [
        f.select((checked_id(F.col(id_col)) if fail_on_null else F.col(id_col).cast("string")).alias(RAW))
        for f in frames
    ]
    out = reduce(DataFrame.unionByName, ids)
    if not fail_on_null:
        out = out.where(F.col(RAW).isNotNull())
    return out.distinct()


def dense_keys(ids: DataFrame, start_after: int = 0, id_col: str = RAW, key_col: str = KEY,
               partitions: int | None = None) -> DataFrame:
    """Number distinct ``ids`` start_after+1 .. start_after+N in ascending text order."""
    spark = ids.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (ids.select(id_col)
              .repartitionByRange(n, F.col(id_col))
              .sortWithinPartitions(id_col)
              .checkpoint(eager=True))
    counts = dict(
        (r[0], r[1])
        for r in ranged.groupBy(F.spark_partition_id()).count().collect()
    )
    if not counts:
        return ranged.withColumn(key_col, F.lit(None).cast("long"))
    n_parts = max(counts) + 1
    offsets, total = [], start_after
    for p in range(n_parts):
        offsets.append(total)
        total += counts.get(p, 0)
    pid = F.spark_partition_id()
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    # monotonically_increasing_id() is (partition << 33) + row position in the
    # partition; the partition holds its range sorted, so the position is the
    # rank inside the range.
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return ranged.select(id_col, (offset + position + 1).alias(key_col))


def surrogate_keys(frames: list[DataFrame], id_col: str = "id") -> DataFrame:
    """(raw_client_id, client_id): distinct raw ids of all frames numbered 1..N.

    A NULL raw id fails the job.  The result is checkpointed, so using it in
    several plans does not recompute the numbering.
    """
    return dense_keys(union_raw_ids(frames, id_col, fail_on_null=True))


def new_keys(stored: DataFrame, frames: list[DataFrame], id_col: str = "id", given_out: int = 0) -> DataFrame:
    """Keys for the raw ids that a stored key map lacks: each gets the largest stored
    key plus its position among the new ids in text order.  ``given_out`` is the largest
    key that the map ever held, if keys have been taken out of it."""
    new_ids = union_raw_ids(frames, id_col, fail_on_null=True).join(
        stored.select(F.col(RAW).cast("string").alias(RAW)), RAW, "left_anti")
    top = stored.agg(F.max(KEY)).first()[0] or 0
    return dense_keys(new_ids, start_after=max(int(top), given_out))


def extend_keys(stored: DataFrame, frames: list[DataFrame], id_col: str = "id", given_out: int = 0) -> DataFrame:
    """Stored key map, its pairs unchanged, plus keys for raw ids it lacks."""
    stored = stored.select(F.col(RAW).cast("string").alias(RAW), F.col(KEY).cast("long").alias(KEY))
    return stored.unionByName(new_keys(stored, frames, id_col, given_out))


def attach_keys(df: DataFrame, keys: DataFrame, id_col: str = "id", key_col: str = KEY) -> DataFrame:
    """Left join of ``df`` to the key map on the raw id as text.

    Every row of ``df`` stays; an id without a key gets a NULL key.  No
    broadcast is forced: the key map grows with the client base, and AQE
    switches to a broadcast at run time only when it is actually small, or
    splits a skewed partition of a sort-merge join.
    """
    k = keys.select(F.col(RAW).alias("_raw_id"), F.col(KEY).alias(key_col))
    return df.join(k, F.col(id_col).cast("string") == F.col("_raw_id"), "left").drop("_raw_id")


def sample_ids(ids: DataFrame, fraction: float, seed: int, id_col: str = RAW) -> DataFrame:
    """Keep each id independently with probability ``fraction``.

    The draw is a hash of the seed and the id, so it does not depend on row
    order or partitioning and gives the same sample when a task is re-run.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(scale))
    return ids.where(draw < F.lit(int(fraction * scale)))
