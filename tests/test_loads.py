"""Incremental loads: restart, replay and partition reload."""

import os

from pyspark.sql import functions as F

from attrhouse.model import JOURNAL_SCHEMA, MONTHLY_SCHEMA
from attrhouse.plans import loads, warehouse
from attrhouse.sources import read_table, snapshots
from attrhouse.sources.sinks import overwrite_table, read_stored, work_root
from conftest import rows_of


def test_restart_loads_pending_once(spark, sf001):
    root = work_root(spark, "test_restart")
    overwrite_table(read_table(spark, sf001, "load_journal"), os.path.join(root, "load_journal"), JOURNAL_SCHEMA)
    first = loads.restart_load(spark, sf001, root).collect()
    assert first
    assert loads.restart_load(spark, sf001, root).count() == 0
    journal = read_stored(spark, os.path.join(root, "load_journal"), JOURNAL_SCHEMA)
    assert journal.count() == read_table(spark, sf001, "load_journal").count() + len(first)


def test_restart_writes_only_pending_slices(spark, sf001):
    root = work_root(spark, "test_restart_facts")
    journal = read_table(spark, sf001, "load_journal")
    overwrite_table(journal, os.path.join(root, "load_journal"), JOURNAL_SCHEMA)
    appended = {(r.source_id, r.source_report_dt) for r in loads.restart_load(spark, sf001, root).collect()}
    done = {(r.source_id, r.source_report_dt) for r in journal.where("load_status = 'success'").collect()}
    assert appended and not appended & done
    monthly = read_stored(spark, os.path.join(root, "client_monthly_attrs_scd1"), MONTHLY_SCHEMA)
    for r in monthly.select("source_id", "report_dt").distinct().collect():
        assert (r.source_id, r.report_dt) in appended
    daily = warehouse.read_daily(spark, os.path.join(root, "client_daily_attrs_scd2"))
    for r in daily.select("source_id", "row_actual_to").distinct().collect():
        assert (r.source_id, r.row_actual_to) in appended


def test_replay_equals_full_daily_build(spark, sf001):
    assert rows_of(loads.replay_daily_slices(spark, sf001)) == rows_of(warehouse.daily_scd2(spark, sf001))


def test_reload_replaces_one_month_and_leaves_the_others(spark, sf001):
    root = os.path.join(work_root(spark, "test_reload"), "m")
    full = warehouse.monthly_scd1_frame(spark, sf001).checkpoint()
    warehouse.replace_months(full, root, set())
    changed = full.where(F.col("report_dt") == "2025-03-31").withColumn("attribute_value", F.lit("changed")).limit(10).checkpoint()
    version = warehouse.replace_months(changed, root, {"2025-03-31"})
    expected = full.where(F.col("report_dt") != "2025-03-31").unionByName(changed)
    assert rows_of(snapshots.read_parts(spark, root, version, MONTHLY_SCHEMA)) == rows_of(expected)


def test_build_twice_gives_identical_tables(spark, sf001):
    a = warehouse.build_tables(spark, sf001, work_root(spark, "test_rerun"))
    b = warehouse.build_tables(spark, sf001, work_root(spark, "test_rerun"))
    ta, tb = warehouse.read_warehouse(spark, a), warehouse.read_warehouse(spark, b)
    for name in ta:
        assert rows_of(ta[name]) == rows_of(tb[name]), name


def test_schema_evolution_follows_the_change_feed(spark, sf001):
    rows = {(r.source_id, r.attribute_name): r for r in loads.schema_evolution_load(spark, sf001).collect()}
    assert rows[(1, "lne_tot_debt_ovrd_rub_amt")].status == "retired"
    assert rows[(1, "lne_tot_debt_ovrd_rub_amt")].fact_rows == 0
    assert rows[(1, "srv_mb_nflag")].status == "kept" and rows[(1, "srv_mb_nflag")].fact_rows > 0
    assert rows[(1, "card_reissue_qty")].status == "missing_column"
    assert rows[(1, "srv_mb_nflag")].attribute_id == 1
