"""Sources delivered as one folder per slice.

A source's folder holds ``report_dt='2025-03-31'`` folders (``row_actual_to=...`` for daily
sources) of Parquet files, with or without quotes around the date.  Reading the source's
folder as a partitioned table would turn the quotes into part of the value, so the slice
folders themselves are read, all in one scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.model import SourceSpec
from attrhouse.sources import files

#: Files whose columns are read at the same time.
READERS = 16


class SliceError(ValueError):
    """A delivered slice cannot be loaded."""


@dataclass(frozen=True)
class Slice:
    source_id: int
    date: str
    path: str
    #: Data files by name, the order in which a source writes them.
    files: tuple[str, ...]


def find_slices(spark: SparkSession, root: str, spec: SourceSpec) -> list[Slice]:
    """All slice folders of a source under ``root``; a folder without data files is an error."""
    found = []
    for name in files.folder_names(spark, f"{root}/{spec.source_name}"):
        column, _, value = name.partition("=")
        if column == spec.slice_col:
            path = f"{root}/{spec.source_name}/{name}"
            if not (names := files.file_names(spark, path)):
                raise SliceError(f"slice folder without data files: {path}")
            found.append(Slice(spec.source_id, value.strip("'"), path, tuple(names)))
    return found


def slice_date(column: str) -> Column:
    """The slice date in the name of the folder that a row was read from."""
    return F.regexp_extract(F.url_decode("_metadata.file_path"), f"/{column}='?([^/']*)'?/[^/]*$", 1)


def read_slices(spark: SparkSession, slices: Iterable[Slice], slice_col: str) -> DataFrame:
    """The rows of all given slices in one scan, with the columns of any of them.  Files
    without the slice column get it from the folder's name."""
    df = spark.read.option("mergeSchema", True).parquet(*[s.path for s in slices])
    named = slice_date(slice_col)
    return df.withColumn(slice_col, F.coalesce(slice_col, named) if slice_col in df.columns else named)


def _reason(error: Exception) -> str:
    return str(getattr(error, "java_exception", error)).split("\n")[0][:500]


def _unreadable(spark: SparkSession, slices: list[Slice]) -> dict[Slice, str]:
    """Slices with a file that breaks while it is read.  All are read at once; only if that
    fails, the halves are read by themselves, down to the slices at fault."""
    if not slices:
        return {}
    try:
        df = spark.read.option("mergeSchema", True).parquet(*[s.path for s in slices])
        df.agg(F.bit_xor(F.xxhash64(*df.columns))).collect()
        return {}
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error) and "CANNOT_READ_FILE" not in str(error):
            raise
        if len(slices) == 1:
            return {slices[0]: _reason(error)}
    middle = len(slices) // 2
    return _unreadable(spark, slices[:middle]) | _unreadable(spark, slices[middle:])


def damaged_slices(spark: SparkSession, slices: list[Slice], needed: Iterable[str]) -> dict[Slice, str]:
    """Slices that cannot be loaded whole, with the reason: a file that cannot be read, or
    one that lacks a needed column."""
    needed = list(needed)

    def look(path: str) -> str | None:
        try:
            missing = [c for c in needed if c not in spark.read.parquet(path).columns]
        except (PySparkException, Py4JJavaError) as error:
            return f"{path} cannot be read: {_reason(error)}"
        return f"{path} lacks {', '.join(missing)}" if missing else None

    with ThreadPoolExecutor(READERS) as readers:
        found = list(readers.map(look, [f"{s.path}/{name}" for s in slices for name in s.files]))
    owners = [s for s in slices for _ in s.files]
    bad = {s: reason for s, reason in reversed(list(zip(owners, found))) if reason}
    return bad | _unreadable(spark, [s for s in slices if s not in bad])
