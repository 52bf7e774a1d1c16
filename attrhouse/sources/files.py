"""Folders and small files, listed and written through the file system that Spark uses
for a path, so that they can lie in any store the cluster reads."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Folders and files that this process has made; nothing else is ever removed.
_made: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as that system knows it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    system, at = file_system(spark, path)
    return system.exists(at)


def _names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    """Names in a folder, sorted; those that begin with ``_`` or ``.`` are not data."""
    system, at = file_system(spark, path)
    if not system.exists(at):
        return []
    found = [x.getPath().getName() for x in system.listStatus(at) if x.isDirectory() == folders]
    return sorted(n for n in found if n[0] not in "_.")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    return _names(spark, path, True)


def file_names(spark: SparkSession, path: str) -> list[str]:
    return _names(spark, path, False)


def read_text(spark: SparkSession, path: str) -> str:
    system, at = file_system(spark, path)
    stream = system.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_folder(parent: str) -> str:
    """The path of a new folder, which the caller is about to fill."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    _made.add(folder)
    return folder


def remove_own(spark: SparkSession, path: str) -> bool:
    """Removes a folder or file if this process made it, or made a folder that it lies in.
    Returns whether nothing is left at the path."""
    parents = [path[:k] for k, c in enumerate(path) if c == "/"]
    system, at = file_system(spark, path)
    if _made.isdisjoint([path, *parents]):
        return not system.exists(at)
    return system.delete(at, True) or not system.exists(at)


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a file that appears with its whole content or not at all.  Returns whether
    it is new: a file that is already there stays as it is."""
    system, at = file_system(spark, path)
    hidden = spark._jvm.org.apache.hadoop.fs.Path(at.getParent(), f"_{uuid.uuid4().hex}")
    stream = system.create(hidden, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not system.exists(at) and system.rename(hidden, at):
        _made.add(path)
        return True
    system.delete(hidden, False)
    return False
