"""Physical plans: built-in expressions only, no single-partition shuffle of
entity-sized data, and filters pushed to the Parquet scan."""

import re

from pyspark.sql import functions as F

from attrhouse.plans import analysis, common, reshape, warehouse
from conftest import rows_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plans_use_no_python_and_no_single_partition_exchange(spark, sf001):
    for df in (warehouse.monthly_scd1_frame(spark, sf001), warehouse.daily_scd2_frame(spark, sf001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "SinglePartition" not in text


def test_slice_filter_reaches_the_scan(spark, sf001):
    text = plan_text(reshape.scan_source_slices(spark, sf001))
    assert "PushedFilters: [In(row_actual_to" in text or "In(row_actual_to" in text


def test_winners_are_pre_aggregated_before_the_shuffle(spark, sf001):
    text = plan_text(warehouse.monthly_scd1_frame(spark, sf001))
    assert "partial_max" in text


def test_the_pivot_aggregates_after_dealing_out_the_facts(spark, sf001):
    """Aggregating before as well would sort all facts of a task."""
    above, exchange, below = plan_text(analysis.pivot_eav_to_wide(spark, sf001)).partition("Exchange hashpartitioning(client_id")
    assert exchange and "first(" in above and "first(" not in below


def test_rows_move_once_for_winners_and_keys(spark, tmp_path):
    """Ids and dates are made up for the test; in the second source one id holds half of the rows."""
    month = F.concat(F.lit("2025-0"), (F.col("n") % 3 + 1).cast("string"), F.lit("-28"))
    ids = {"even": F.col("n") % 200, "placeholder": F.when(F.col("n") % 2 == 0, 0).otherwise(F.col("n") % 200)}
    columns = [F.lit("2025-05-01").alias("row_update_dtime"), F.col("n").alias("loading_id"), F.lit(None).cast("string").alias("row_hash_val")]
    client_map = spark.range(200).select(F.col("id").cast("string").alias("raw_client_id"), (F.col("id") + 1).alias("client_id"))
    client_map.write.parquet(f"{tmp_path}/map")
    for name, number in ids.items():
        spark.range(3000).toDF("n").select(number.cast("string").alias("id"), month.alias("report_dt"), *columns).write.parquet(f"{tmp_path}/{name}")
        source = spark.read.parquet(f"{tmp_path}/{name}")
        keyed = common.keyed_winners(source, spark.read.parquet(f"{tmp_path}/map").hint("merge"), common.monthly_winners)
        last = source.groupBy("id", "report_dt").agg(F.max("loading_id").alias("loading_id")).collect()
        assert rows_of(keyed.select("id", "report_dt", "loading_id", "client_id")) == sorted(
            ((r.id, r.report_dt, r.loading_id, int(r.id) + 1) for r in last), key=lambda r: tuple(map(str, r)))
        moved = plan_text(keyed).count("Exchange hashpartitioning(id")
        assert moved == (1 if name == "even" else 3)  # a frequent id's rows are reduced before they move


def test_a_source_goes_to_more_tasks_the_more_rows_it_has(spark, monkeypatch):
    """Ids are made up for the test."""
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    client_map = spark.range(3000).select(F.col("id").cast("string").alias("raw_client_id"), (F.col("id") + 1).alias("client_id"))
    for rows, tasks in ((3000, 30), (500, 8)):  # the session's own number is 8
        source = spark.range(rows).select(F.col("id").cast("string"), F.lit("2025-01-31").alias("report_dt"), F.lit("2025-05-01").alias(
            "row_update_dtime"), F.lit(1).alias("loading_id"), F.lit(None).cast("string").alias("row_hash_val"))
        keyed = common.keyed_winners(source, client_map.hint("merge"), common.monthly_winners)
        assert re.search(r"Exchange hashpartitioning\(id#\d+, (\d+)\)", plan_text(keyed))[1] == str(tasks)
        assert keyed.where("client_id = CAST(id AS INT) + 1").count() == rows
