"""Shared fixtures: one local Spark session, the test data folders and a
DuckDB connection over the same tables."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[8]")
         .appName("attrhouse-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="attrhouse-ckpt-")
        s.conf.set("spark.checkpoint.dir", folder)
        s.sparkContext.setCheckpointDir(folder)
    yield s


@pytest.fixture(scope="session")
def sf001():
    return sf("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return sf("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf("odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in duck(data_dir).execute(sql).fetchall()), key=_key)


def assert_same(df, data_dir: str, sql: str):
    got, want = rows_of(df), sql_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        bad = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {bad}")


__all__ = ["assert_same", "date", "duck", "rows_of", "sf", "sql_rows"]
