"""Tables that outlive a load: slice folders, published versions, restarts and the history
table.  Rows and damaged files are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrhouse.model import DAILY_SCHEMA, JOURNAL_SCHEMA, MONTHLY_SCHEMA, SourceSpec, empty_frame
from attrhouse.plans import loads, warehouse
from attrhouse.plans.deliveries import load_delivery
from attrhouse.sources import read_table, sinks, snapshots
from attrhouse.sources.sinks import file_layout, overwrite_table, read_stored, work_root
from attrhouse.sources.slices import SliceError, find_slices, read_slices
from attrhouse.streaming import loads as streaming
from conftest import rows_of

SOURCE = SourceSpec(2, "cards", None, "monthly", "client_monthly_attrs_scd1", ("a",))
ROW = "id string, row_update_dtime timestamp_ntz, loading_id bigint, row_hash_val string, a int"


def delivery(spark, dates, column="a"):
    """Slice folders of one source, two rows each, without the period column."""
    root = work_root(spark, "test-delivery")
    for date in dates:
        rows = spark.createDataFrame([("1", None, 1, None, 1), ("2", None, 1, None, 2)], ROW).withColumnRenamed("a", column)
        rows.repartition(2).write.parquet(f"{root}/cards/{date}")
    return root


def registry(spark):
    return spark.createDataFrame([(2, "cards", None, "monthly", "client_monthly_attrs_scd1", ["a"])],
                                 "source_id int, source_name string, source_description string, update_frequency string, "
                                 "target_table string, attribute_columns array<string>")


def test_slice_dates_come_from_quoted_and_plain_folders(spark):
    slices = find_slices(spark, delivery(spark, ["report_dt='2023-03-31'", "report_dt=2023-02-28"]), SOURCE)
    got = read_slices(spark, slices, "report_dt").select("id", "report_dt")
    assert rows_of(got) == [("1", "2023-02-28"), ("1", "2023-03-31"), ("2", "2023-02-28"), ("2", "2023-03-31")]


def test_a_slice_folder_without_files_ends_the_load(spark):
    root = delivery(spark, ["report_dt='2023-03-31'"])
    os.makedirs(f"{root.removeprefix('file:')}/cards/report_dt='2023-04-30'")
    with pytest.raises(SliceError, match="2023-04-30"):
        load_delivery(spark, registry(spark), root, work_root(spark, "test-load"))


def test_damaged_slices_are_logged_and_the_others_load(spark):
    root = delivery(spark, [f"report_dt='2023-0{k}-28'" for k in range(1, 6)])
    other = delivery(spark, ["report_dt='2023-06-28'"], column="b").removeprefix("file:")
    os.symlink(f"{other}/cards/report_dt='2023-06-28'", f"{root.removeprefix('file:')}/cards/report_dt='2023-06-28'")
    for date, keep in (("2023-02-28", 0.5), ("2023-04-28", None)):
        folder = f"{root.removeprefix('file:')}/cards/report_dt='{date}'"
        name = next(n for n in sorted(os.listdir(folder)) if n.startswith("part"))
        with open(f"{folder}/{name}", "rb") as file:
            data = file.read()
        os.remove(f"{folder}/.{name}.crc")
        if keep:
            data = data[:int(keep * len(data))]
        else:  # the footer is sound, the data is not
            data = data[:4] + bytes(60) + data[64:]
        with open(f"{folder}/{name}", "wb") as file:
            file.write(data)
    target = work_root(spark, "test-load")
    got = {r.source_report_dt: r for r in load_delivery(spark, registry(spark), root, target, keep_going=True).collect()}
    assert {d for d, r in got.items() if r.load_status == "failed"} == {"2023-02-28", "2023-04-28", "2023-06-28"}
    assert "part-" in got["2023-02-28"].error_message and got["2023-06-28"].error_message.endswith("lacks a")
    assert all((r.rows_loaded, r.fact_rows) == ((2, 2) if r.load_status == "success" else (None, 0)) for r in got.values())
    with pytest.raises(Exception):
        load_delivery(spark, registry(spark), root, work_root(spark, "test-load"))


def test_readers_keep_a_whole_version_while_the_next_is_written(spark):
    root, schema = work_root(spark, "test-versions"), T.StructType([T.StructField("p", T.StringType()), T.StructField("v", T.IntegerType())])
    rows = lambda *r: spark.createDataFrame(r, schema)
    first = snapshots.replace_parts(rows(("a", 1), ("b", 1)), root, schema, "p", set())
    snapshots.write_parts(rows(("a", 9)), root, schema, "p")  # a writer that stops before it publishes
    assert snapshots.read_version(spark, root) == first
    second = snapshots.replace_parts(rows(("a", 2)), root, schema, "p", {"a", "b"})
    assert rows_of(snapshots.read_parts(spark, root, second, schema)) == [("a", 2)]
    assert rows_of(snapshots.read_parts(spark, root, snapshots.read_version(spark, root, 1), schema)) == [("a", 1), ("b", 1)]
    with pytest.raises(RuntimeError, match="another writer"):
        snapshots.publish(spark, root, first, {})


def test_a_batch_sent_again_after_a_stop_gives_the_batch_result(spark, monkeypatch):
    root, schema = work_root(spark, "test-merge"), streaming._stored_schema(streaming.RAW_MONTHLY_SCHEMA, None)
    row = lambda value, n: ("1", 5, "2025-01-31", value, 2, None, n, None, 0)
    merge = lambda rows, k: streaming.merge_winners(
        spark.createDataFrame(rows, schema), root, ("raw_client_id", "attribute_id", "report_dt"), ("row_loading_id",), "report_dt", schema, "s", k)
    values = lambda: [r.attribute_value for r in snapshots.read_parts(spark, root, snapshots.read_version(spark, root), schema).collect()]
    merge([row("old", 1)], 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(snapshots, "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge([row("new", 2)], 1)
    assert values() == ["old"]
    merge([row("new", 2)], 1)
    merge([row("never read", 3)], 1)
    assert values() == ["new"] and snapshots.read_version(spark, root).number == 2


def test_facts_are_written_without_moving_them_again(spark):
    rows = spark.createDataFrame([(2, 1, "2025-01-31"), (1, 2, "2025-01-31"), (1, 1, "2025-01-31")], "client_id int, attribute_id int, report_dt string")
    laid_out = file_layout(rows.coalesce(1), "report_dt", warehouse.FACT_SORT)
    assert "Exchange" not in laid_out._jdf.queryExecution().executedPlan().toString()
    assert [(r.client_id, r.attribute_id) for r in laid_out.collect()] == [(1, 1), (1, 2), (2, 1)]


def test_facts_are_written_without_sorting_them_by_month(spark, monkeypatch):
    """Sorting would take memory for all facts of a task, several times its wide rows."""
    months = [f"2025-{m:02}-28" for m in range(1, 13)]
    rows = spark.createDataFrame([(c, a, m, "v", 2, None, 1, None) for c in (2, 1) for m in months for a in (1, 2)], MONTHLY_SCHEMA).coalesce(1)
    setting, keys = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"), [(2, 1), (2, 2), (1, 1), (1, 2)]
    for open_files in (sinks.OPEN_FILES, 3):  # with fewer files than months, Spark sorts the rest
        monkeypatch.setattr(sinks, "OPEN_FILES", open_files)
        path = work_root(spark, "test-layout")
        assert warehouse.write_monthly(rows, path) == 48
        stored = {m: [(r.client_id, r.attribute_id) for r in spark.read.parquet(f"{path}/report_dt={m}").collect()] for m in months}
        assert all(sorted(found) == sorted(keys) for found in stored.values())
        if open_files > len(months):
            assert all(found == keys for found in stored.values())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting


def test_an_empty_month_leaves_no_old_rows(spark):
    root = work_root(spark, "test-months")
    rows = spark.createDataFrame([(1, 1, m, "v", 2, None, 1, None) for m in ("2025-01-31", "2025-02-28")], MONTHLY_SCHEMA)
    warehouse.replace_months(rows, root, set())
    version = warehouse.replace_months(rows.limit(0), root, {"2025-01-31"})
    assert [r.report_dt for r in snapshots.read_parts(spark, root, version, MONTHLY_SCHEMA).collect()] == ["2025-02-28"]


def test_two_restarts_equal_one_full_load(spark, sf001):
    """The second restart brings a client that sorts first and slices that close open rows late."""
    tables = {n: read_table(spark, sf001, n) for n in ("source_registry", "client_cards_daily", "credit_cards_info", "deb_cards_info")}
    new = tables["client_cards_daily"].limit(1).withColumns({"id": F.lit("!"), "row_actual_to": F.lit("2025-02-02"), "row_actual_from": F.lit("2025-01-02")})
    tables["client_cards_daily"] = tables["client_cards_daily"].unionByName(new).checkpoint()
    early = {n: df if n == "source_registry" else df.where("report_dt <= '2025-03-31'" if "report_dt" in df.columns else
                                                           "id <> '!' AND row_actual_to NOT LIKE '2025-02%'") for n, df in tables.items()}
    root, folders = work_root(spark, "test-restarts"), []
    for stage in (early, tables):
        folders.append(work_root(spark, "test-input"))
        for name, df in stage.items():
            df.write.parquet(f"{folders[-1]}/{name}.parquet")
    overwrite_table(empty_frame(spark, JOURNAL_SCHEMA), f"{root}/load_journal", JOURNAL_SCHEMA)
    assert loads.restart_load(spark, folders[0], root).count()
    keys = {r.raw_client_id: r.client_id for r in spark.read.parquet(f"{root}/client_key_map").collect()}
    assert loads.restart_load(spark, folders[1], root).count()
    later = {r.raw_client_id: r.client_id for r in spark.read.parquet(f"{root}/client_key_map").collect()}
    assert keys.items() <= later.items() and later["!"] > max(keys.values())
    full = warehouse.build_tables(spark, folders[1], work_root(spark, "test-full"))

    def by_raw_id(folder, name, read):
        return rows_of(read(f"{folder}/{name}").join(spark.read.parquet(f"{folder}/client_key_map"), "client_id").drop("client_id"))

    for name, read in (("client_monthly_attrs_scd1", lambda p: read_stored(spark, p, MONTHLY_SCHEMA)),
                       ("client_daily_attrs_scd2", lambda p: warehouse.read_daily(spark, p))):
        assert by_raw_id(root, name, read) == by_raw_id(os.path.dirname(full[name]), name, read)
    assert set(DAILY_SCHEMA.fieldNames()) == set(warehouse.read_daily(spark, f"{root}/client_daily_attrs_scd2").columns)
