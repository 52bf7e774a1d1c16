"""Worked examples and edge cases of the building blocks, on small rows made
up for the tests."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrhouse.functions import value_text
from attrhouse.model import Registry, RegistryError, SourceSpec
from attrhouse.operators import dedup, eav, keys, scd
from conftest import rows_of

T0 = datetime(2025, 1, 1, 10, 0, 0)
T1 = datetime(2025, 1, 2, 10, 0, 0)


def test_toy_unpivot_gives_four_text_rows(spark):
    df = spark.createDataFrame([("client_a", 100000, "Moscow"), ("client_b", 120000, "Kazan")],
                               "id string, income bigint, city string")
    got = rows_of(eav.unpivot_attributes(df, ["id"], ["income", "city"]))
    assert got == sorted([("client_a", "income", "100000"), ("client_a", "city", "Moscow"),
                          ("client_b", "income", "120000"), ("client_b", "city", "Kazan")])


def test_unpivot_keeps_all_null_rows(spark):
    df = spark.createDataFrame([("c", None, None)], "id string, a decimal(18,2), b int")
    assert rows_of(eav.unpivot_attributes(df, ["id"], ["a", "b"])) == [("c", "a", None), ("c", "b", None)]


def test_value_text_formats(spark):
    df = spark.createDataFrame([(Decimal("12345678.90"), Decimal("-0.50"), Decimal("0.00"), -7, 12345678.9)],
                               "a decimal(18,2), b decimal(18,2), c decimal(18,2), i int, d double")
    row = df.select(*[value_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]).first()
    assert tuple(row) == ("12345678.90", "-0.50", "0.00", "-7", "12345678.90")


WIDE = "client_id int, a string, row_actual_from string, row_actual_to string"


def wide_rows(spark, rows):
    return spark.createDataFrame(rows, WIDE), {"a": 1}, {"a": T.StringType()}


def test_a_change_closes_the_version_before_and_null_is_a_value(spark):
    df, ids, types = wide_rows(spark, [(1, v, start, None) for v, start in (
        ("A", "2023-01-01"), ("A", "2023-02-01"), ("B", "2023-03-02"), ("x", "2023-02-30"), (None, "2023-04-01"), (None, "2023-04-05"))])
    assert rows_of(scd.scd2_versions_wide(df, "client_id", "row_actual_from", ids, types).drop("attribute_id")) == rows_of(spark.createDataFrame(
        [(1, "A", "2023-01-01", "2023-03-01"), (1, "B", "2023-03-02", "2023-03-31"), (1, None, "2023-04-01", "9999-12-31")], WIDE))


def test_runs_join_only_adjacent_rows_of_equal_value(spark):
    df, ids, types = wide_rows(spark, [(1, "a", "1", "2"), (1, "a", "3", "4"), (1, "a", "6", "6"), (1, None, "7", "7"), (1, None, "8", "9")])
    adjacent = lambda w: F.col("row_actual_from").cast("int") == F.lag("row_actual_to").over(w).cast("int") + 1
    got = scd.runs_wide(df, "client_id", "row_actual_from", "row_actual_to", adjacent, ids, types)
    assert {tuple(r)[2:] for r in got.collect()} == {("a", "1", "4", 2), ("a", "6", "6", 1), (None, "7", "9", 2)}


def test_keep_last_takes_the_whole_later_row_with_its_nulls(spark):
    df = spark.createDataFrame([
        ("7", T0, 2025013101, "h1", "2025-01-31", Decimal("1.00")),
        ("7", T0, 2025013101, "h1", "2025-01-31", Decimal("1.00")),
        ("7", T1, 2025013102, "h2", "2025-01-31", None),
    ], "id string, row_update_dtime timestamp_ntz, loading_id bigint, row_hash_val string, report_dt string, "
       "a decimal(18,2)")
    got = rows_of(dedup.keep_last(df, dedup.MONTHLY_KEY, dedup.MONTHLY_WINNER))
    assert got == [("7", T1, 2025013102, "h2", "2025-01-31", None)]


def test_keep_last_null_hash_is_lowest(spark):
    df = spark.createDataFrame([("7", T0, 1, None, "2025-01-31"), ("7", T0, 1, "a", "2025-01-31")],
                               "id string, row_update_dtime timestamp_ntz, loading_id bigint, row_hash_val string, "
                               "report_dt string")
    assert rows_of(dedup.keep_last(df, dedup.MONTHLY_KEY, dedup.MONTHLY_WINNER))[0][3] == "a"


def test_open_interval_beats_closed_with_same_start(spark):
    df = spark.createDataFrame([("7", T1, 2, "h", "2025-01-05", "2025-02-01", 0),
                                ("7", T0, 1, "h", "2025-01-05", "9999-12-31", 1)],
                               "id string, row_update_dtime timestamp_ntz, loading_id bigint, row_hash_val string, "
                               "row_actual_from string, row_actual_to string, v int")
    got = rows_of(dedup.keep_last(df, dedup.DAILY_KEY, dedup.DAILY_WINNER))
    assert [r[5] for r in got] == ["9999-12-31"]


def test_keys_follow_text_order_and_extend_after_the_maximum(spark):
    first = spark.createDataFrame([("1",), ("2",), ("10",), ("2",)], "id string")
    k = dict(keys.surrogate_keys([first]).collect())
    assert k == {"1": 1, "10": 2, "2": 3}
    stored = spark.createDataFrame(list(k.items()), "raw_client_id string, client_id long")
    later = spark.createDataFrame([("0",), ("10",), ("000000000010",)], "id string")
    ext = dict(keys.extend_keys(stored, [first, later]).collect())
    assert ext == {"1": 1, "10": 2, "2": 3, "0": 4, "000000000010": 5}


def test_null_raw_id_fails_the_keys(spark):
    df = spark.createDataFrame([("1",), (None,)], "id string")
    with pytest.raises(Exception, match="NULL raw client id"):
        keys.surrogate_keys([df])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789 aZ", min_size=1, max_size=6), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_keys_are_dense_ordered_and_independent_of_partitions(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "raw_client_id string").repartition(parts)
    got = sorted(keys.dense_keys(df.distinct(), partitions=parts).collect(), key=lambda r: r.client_id)
    distinct = sorted(set(ids))
    assert [r.raw_client_id for r in got] == distinct
    assert [r.client_id for r in got] == list(range(1, len(distinct) + 1))


def test_registry_rejects_repeated_names_and_unknown_frequency():
    reg = Registry((SourceSpec(1, "a", None, "daily", "client_daily_attrs_scd2", ("x", "y")),
                    SourceSpec(2, "b", None, "weekly", "client_monthly_attrs_scd1", ("y",))))
    problems = {p[1] for p in reg.problems()}
    assert {"repeated_attribute", "unknown_frequency"} <= problems
    with pytest.raises(RegistryError):
        reg.validate()
