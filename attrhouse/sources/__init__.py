"""Readers of the source tables and slices, and the Parquet writers."""

from attrhouse.sources.tables import (
    read_registry,
    read_table,
    read_wide_source,
    table_path,
)
from attrhouse.sources.sinks import (
    overwrite_table,
    read_stored,
    upsert_partitions,
    work_root,
)

__all__ = [
    "overwrite_table",
    "read_registry",
    "read_stored",
    "read_table",
    "read_wide_source",
    "table_path",
    "upsert_partitions",
    "work_root",
]
