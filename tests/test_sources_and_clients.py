"""Clients leave a stored warehouse for good, and new sources join it.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attrhouse.model import KEY_MAP_SCHEMA, LOAD_LOG_SCHEMA, MONTHLY_SCHEMA, Registry, SourceSpec
from attrhouse.plans import erasure, onboarding
from attrhouse.plans.common import Inputs
from attrhouse.plans.warehouse import publish_load, read_published, write_tables
from attrhouse.sources import snapshots
from attrhouse.sources.sinks import append_table, read_stored, work_root
from conftest import assert_same, rows_of

AUDIT = "id string, row_update_dtime timestamp_ntz, loading_id bigint, row_hash_val string"


def small_inputs(spark, ids):
    """A daily source with one attribute and a monthly one with two, a row per client each."""
    specs = (SourceSpec(1, "daily", None, "daily", "client_daily_attrs_scd2", ("x",)),
             SourceSpec(2, "monthly", None, "monthly", "client_monthly_attrs_scd1", ("a", "b")))
    registry = spark.createDataFrame([(s.source_id, s.source_name, None, s.update_frequency, s.target_table, list(s.attribute_columns)) for s in specs],
                                     "source_id int, source_name string, source_description string, update_frequency string, "
                                     "target_table string, attribute_columns array<string>")
    wide = {"daily": spark.createDataFrame([(i, None, 1, None, "2025-01-01", "9999-12-31", 1) for i in ids],
                                           f"{AUDIT}, row_actual_from string, row_actual_to string, x int"),
            "monthly": spark.createDataFrame([(i, None, 1, None, "2025-01-31", 1, 2) for i in ids], f"{AUDIT}, report_dt string, a int, b int")}
    return Inputs(spark, "", Registry(specs), registry, wide)


def stored_keys_of(spark, root):
    folder = snapshots.read_version(spark, root).parts["client_key_map"]
    return {r.raw_client_id: r.client_id for r in read_stored(spark, f"{root}/{folder}", KEY_MAP_SCHEMA).collect()}


def asked(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "raw_client_id string")


def test_clients_with_keys_beyond_32_bits_are_loaded_and_erased(spark):
    root, high = work_root(spark, "test-erase"), 3_000_000_000
    keys = spark.createDataFrame([("1", high), ("2", high + 1)], KEY_MAP_SCHEMA)
    publish_load(small_inputs(spark, ["1", "2"]), root, keys=keys)
    assert rows_of(erasure.erase_clients(spark, root, asked(spark, "2")).receipt) == [("2", True, 2, 1)]
    for name in ("client_monthly_attrs_scd1", "client_daily_attrs_scd2"):
        assert {r.client_id for r in read_published(spark, root)[name].collect()} == {high}


def test_erased_clients_leave_no_file_and_their_keys_stay_unused(spark):
    root = work_root(spark, "test-erase")
    publish_load(small_inputs(spark, ["1", "01", "9"]), root)
    before = stored_keys_of(spark, root)
    done = erasure.erase_clients(spark, root, asked(spark, "9", "9", None, "unknown"))
    assert rows_of(done.receipt) == [("9", True, 2, 1), ("unknown", False, 0, 0)] and done.left_over == []
    assert stored_keys_of(spark, root) == {i: k for i, k in before.items() if i != "9"}
    tables = read_published(spark, root)
    for name in ("client_monthly_attrs_scd1", "client_daily_attrs_scd2"):
        assert {r.client_id for r in tables[name].collect()} == {before["1"], before["01"]}
    # no file of a fact table anywhere under the warehouse holds the erased key, the highest of all
    everything = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").schema("client_id int")
    for folder in snapshots.read_version(spark, root).parts.values():
        if "client_" in folder.rsplit("/", 1)[1] and "key_map" not in folder:
            assert everything.parquet(f"{root}/{folder}").where(F.col("client_id") == before["9"]).isEmpty()
    assert len(snapshots.numbers(spark, root)) == 1

    again = erasure.erase_clients(spark, root, asked(spark, "9"))
    assert rows_of(again.receipt) == [("9", False, 0, 0)] and len(snapshots.numbers(spark, root)) == 1
    publish_load(small_inputs(spark, ["1", "01", "new"]), root)
    assert stored_keys_of(spark, root) == {"1": before["1"], "01": before["01"], "new": before["9"] + 1}


def test_files_of_earlier_runs_are_listed_not_removed(spark, monkeypatch):
    root = work_root(spark, "test-erase")
    publish_load(small_inputs(spark, ["1", "2"]), root)
    old = set(snapshots.read_version(spark, root).parts.values())
    monkeypatch.setattr("attrhouse.sources.files._made", set())
    left = erasure.erase_clients(spark, root, asked(spark, "2")).left_over
    assert len(left) == 3 and {f.removeprefix(f"{root}/") for f in left} <= old
    assert spark.read.parquet(left[0]).count()


def test_a_stopped_erasure_changes_nothing(spark, monkeypatch):
    root = work_root(spark, "test-erase")
    publish_load(small_inputs(spark, ["1", "2"]), root)
    before = rows_of(read_published(spark, root)["client_monthly_attrs_scd1"])
    with monkeypatch.context() as stopped:
        stopped.setattr(snapshots, "publish", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_clients(spark, root, asked(spark, "2"))
    assert rows_of(read_published(spark, root)["client_monthly_attrs_scd1"]) == before


EVENTS = "event_id bigint, id string, event_dtime timestamp_ntz, event_type string, event_amt decimal(18,2)"


def events(spark, *rows):
    return spark.createDataFrame([(n, i, dt.datetime.fromisoformat(t), "x", a) for n, i, t, a in rows], EVENTS)


def test_a_new_source_joins_beside_the_others_once(spark):
    root = work_root(spark, "test-onboard")
    write_tables(small_inputs(spark, ["1", "9"]), root)
    read = {"client_monthly_attrs_scd1": MONTHLY_SCHEMA, "client_key_map": KEY_MAP_SCHEMA, "load_log": LOAD_LOG_SCHEMA}
    stored = lambda: {name: rows_of(read_stored(spark, f"{root}/{name}", schema)) for name, schema in read.items()}
    before = stored()
    january = [(1, "1", "2025-01-31T23:59:59.999999", None), (1, "1", "2025-01-31T23:59:59.999999", None), (1, "1", "2025-01-02", None),
               (2, None, "2025-01-02", None), (3, "0 new", "2025-02-01", None)]
    first = rows_of(onboarding.load_events(spark, root, events(spark, *january)))
    assert first == [("0 new", 4, "2025-02-28", "1", 3), ("0 new", 5, "2025-02-28", None, 3), ("0 new", 6, "2025-02-28", "2025-02-01", 3),
                     ("1", 4, "2025-01-31", "2", 3), ("1", 5, "2025-01-31", None, 3), ("1", 6, "2025-01-31", "2025-01-31", 3)]
    after = stored()
    assert all(set(before[name]) <= set(after[name]) for name in read)
    assert set(after["client_key_map"]) - set(before["client_key_map"]) == {("0 new", 3)}
    assert rows_of(onboarding.load_events(spark, root, events(spark, *january))) == first and stored() == after

    # a client more in January: the month is merged, February stays
    grown = rows_of(onboarding.load_events(spark, root, events(spark, *january, (4, "9", "2025-01-05", None))))
    assert set(first) < set(grown) and len(grown) == len(first) + 3


def test_a_load_that_stopped_before_its_log_is_finished_without_repeats(spark, monkeypatch):
    root = work_root(spark, "test-onboard")
    write_tables(small_inputs(spark, ["1"]), root)
    rows = events(spark, (1, "1", "2025-01-02", None), (2, "1", "2025-02-02", None))

    def stop_at_the_log(df, path, *rest):
        assert not path.endswith("load_log")
        append_table(df, path, *rest)

    with monkeypatch.context() as stopped:
        stopped.setattr(onboarding, "append_table", stop_at_the_log)
        with pytest.raises(AssertionError):
            onboarding.load_events(spark, root, rows)
    assert onboarding.load_events(spark, root, rows).count() == 6


def test_attributes_of_another_source_are_refused(spark):
    root = work_root(spark, "test-onboard")
    inputs = small_inputs(spark, ["1"])
    write_tables(inputs, root)
    with pytest.raises(ValueError, match="another source"):
        onboarding.add_monthly_source(spark, root, "more", "", ["a"], inputs.wide["monthly"])


def test_events_of_all_clients_match_sql(spark, sf01):
    assert_same(onboarding.onboard_event_source(spark, sf01), sf01, onboarding.ONBOARD_EVENT_SOURCE_SQL)
