"""Versioned tables: readers see one complete version, whatever happens to a writer.

A version is a small text file that names the folders the data lies in.  Folders are
written first, each under a name of its own, and never changed.  Publishing the text
file is the only step that readers notice, and it happens at once.  A writer that stops
before it leaves the current version as it was, and earlier versions stay readable.

A version lists its folders by name: the tables of a warehouse, or the partitions of one
table.  It can also note the last batch of a stream that it holds, so the note and the
data are published together and a batch that is sent again is known.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrhouse.model import conform
from attrhouse.sources import files
from attrhouse.sources.sinks import file_layout, open_partitions

#: Partition column of the written folders; the data keeps its own column.
_PART = "part_of"


@dataclass(frozen=True)
class Version:
    number: int = 0
    #: Folder of each part, relative to the root of all versions.
    parts: dict[str, str] = field(default_factory=dict)
    #: Last batch taken in, by the name of its stream.
    batches: dict[str, int] = field(default_factory=dict)
    #: Largest number ever given out, by the column it is for, so that none is given twice.
    given_out: dict[str, int] = field(default_factory=dict)


def _file(root: str, number: int) -> str:
    return f"{root}/versions/{number:09d}.json"


def numbers(spark: SparkSession, root: str) -> list[int]:
    """All published versions, oldest first."""
    return [int(n.removesuffix(".json")) for n in files.file_names(spark, f"{root}/versions")]


def read_version(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """A published version, by default the current one; an empty version 0 before the first."""
    number = number or max(numbers(spark, root), default=0)
    return Version(**json.loads(files.read_text(spark, _file(root, number)))) if number else Version()


def publish(spark: SparkSession, root: str, based_on: Version, parts: dict[str, str],
            batches: dict[str, int] | None = None, given_out: dict[str, int] | None = None) -> Version:
    """Makes ``parts`` the next version after the one they were made from.  Fails if another
    writer has published since, as its changes would be lost."""
    new = Version(based_on.number + 1, parts, batches if batches is not None else based_on.batches,
                  given_out if given_out is not None else based_on.given_out)
    if not files.write_new(spark, _file(root, new.number), json.dumps(new.__dict__)):
        raise RuntimeError(f"version {new.number} of {root} was published by another writer")
    return new


def read_parts(spark: SparkSession, root: str, version: Version, schema: T.StructType,
               only: set[str] | None = None) -> DataFrame:
    """The rows of a partitioned table, of all partitions or of some."""
    paths = [f"{root}/{folder}" for name, folder in version.parts.items() if only is None or name in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def remove_replaced(spark: SparkSession, root: str) -> list[str]:
    """Removes what only earlier versions name, and those versions, so that their rows cannot
    be read again.  Only folders that this process wrote are removed; returns the others,
    for whoever looks after the storage."""
    current = read_version(spark, root)
    left: dict[str, None] = {}
    for number in numbers(spark, root)[:-1]:
        replaced = [f"{root}/{f}" for f in read_version(spark, root, number).parts.values() if f not in current.parts.values()]
        kept = [folder for folder in replaced if not files.remove_own(spark, folder)]
        if not kept:
            files.remove_own(spark, _file(root, number))
        left.update(dict.fromkeys(kept))
    return list(left)


def write_parts(df: DataFrame, root: str, schema: T.StructType, partition_by: str,
                sort_by: tuple[str, ...] = ()) -> dict[str, str]:
    """Writes the rows to a new folder with a part for each value of ``partition_by``;
    returns the parts, which no reader sees before they are published."""
    folder = files.new_folder(f"{root}/data").removeprefix(f"{root}/")
    rows = conform(df, schema).withColumn(_PART, F.col(partition_by).cast("string"))
    with open_partitions(df.sparkSession):
        file_layout(rows, _PART, sort_by).write.partitionBy(_PART).parquet(f"{root}/{folder}")
    written = files.folder_names(df.sparkSession, f"{root}/{folder}")
    return {unquote(name.removeprefix(f"{_PART}=")): f"{folder}/{name}" for name in written}


def replace_parts(df: DataFrame, root: str, schema: T.StructType, partition_by: str, values: set[str],
                  sort_by: tuple[str, ...] = (), batches: dict[str, int] | None = None) -> Version:
    """Publishes a version with the rows of ``df`` in place of the partitions ``values``, also
    if no row is left for one of them.  ``df`` may be computed from the current version."""
    based_on = read_version(df.sparkSession, root)
    new = write_parts(df, root, schema, partition_by, sort_by)
    kept = {name: folder for name, folder in based_on.parts.items() if name not in values}
    return publish(df.sparkSession, root, based_on, kept | new, batches)
