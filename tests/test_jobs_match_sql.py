"""Each job against a DuckDB statement of what it returns, row for row."""

import pytest

from attrhouse.plans import analysis, loads, quality, reshape, warehouse
from attrhouse.plans import reference_sql as ref
from attrhouse.streaming import loads as streaming
from conftest import assert_same, rows_of, sql_rows

CASES = {
    "union_entity_ids": (reshape.union_entity_ids, ref.UNION_ENTITY_IDS_SQL),
    "surrogate_keys": (reshape.surrogate_keys, ref.SURROGATE_KEYS_SQL),
    "incremental_client_keys": (reshape.incremental_client_keys, ref.INCREMENTAL_CLIENT_KEYS_SQL),
    "join_client_key": (reshape.join_client_key, ref.JOIN_CLIENT_KEY_SQL),
    "stringify_attributes": (reshape.stringify_attributes, ref.STRINGIFY_ATTRIBUTES_SQL),
    "unpivot": (reshape.unpivot, ref.UNPIVOT_SQL),
    "eav_monthly": (reshape.eav_monthly, ref.EAV_MONTHLY_SQL),
    "eav_daily": (reshape.eav_daily, ref.EAV_DAILY_SQL),
    "attribute_ids": (reshape.attribute_ids, ref.ATTRIBUTE_IDS_SQL),
    "infer_attribute_type": (reshape.infer_attribute_type, ref.INFER_ATTRIBUTE_TYPE_SQL),
    "incremental_attribute_ids": (reshape.incremental_attribute_ids, ref.INCREMENTAL_ATTRIBUTE_IDS_SQL),
    "lookup_attribute_id": (reshape.lookup_attribute_id, ref.LOOKUP_ATTRIBUTE_ID_SQL),
    "lookup_strict": (reshape.lookup_strict, ref.LOOKUP_STRICT_SQL),
    "dedup_keep_last": (reshape.dedup_keep_last, ref.DEDUP_KEEP_LAST_SQL),
    "scan_source_slices": (reshape.scan_source_slices, ref.SCAN_SOURCE_SLICES_SQL),
    "preview_slice": (reshape.preview_slice, ref.PREVIEW_SLICE_SQL),
    "slice_counts": (reshape.slice_counts, ref.SLICE_COUNTS_SQL),
    "typed_values": (reshape.typed_values, ref.TYPED_VALUES_SQL),
    "dim_sources": (warehouse.dim_sources, ref.DIM_SOURCES_SQL),
    "dim_attributes": (warehouse.dim_attributes, ref.DIM_ATTRIBUTES_SQL),
    "load_log": (warehouse.load_log, ref.LOAD_LOG_SQL),
    "build_warehouse": (warehouse.build_warehouse, ref.BUILD_WAREHOUSE_SQL),
    "reload_monthly_partition": (warehouse.reload_monthly_partition, ref.RELOAD_MONTHLY_PARTITION_SQL),
    "monthly_latest_values": (analysis.monthly_latest_values, ref.MONTHLY_LATEST_VALUES_SQL),
    "client_snapshot_as_of": (analysis.client_snapshot_as_of, ref.CLIENT_SNAPSHOT_AS_OF_SQL),
    "eav_as_of": (analysis.eav_as_of, ref.EAV_AS_OF_SQL),
    "snapshot_diff_between_dates": (analysis.snapshot_diff_between_dates, ref.SNAPSHOT_DIFF_BETWEEN_DATES_SQL),
    "scd2_apply_changes": (analysis.scd2_apply_changes, ref.SCD2_APPLY_CHANGES_SQL),
    "scd2_compact_intervals": (analysis.scd2_compact_intervals, ref.SCD2_COMPACT_INTERVALS_SQL),
    "monthly_value_changes": (analysis.monthly_value_changes, ref.MONTHLY_VALUE_CHANGES_SQL),
    "monthly_to_scd2": (analysis.monthly_to_scd2, ref.MONTHLY_TO_SCD2_SQL),
    "attribute_change_counts": (analysis.attribute_change_counts, ref.ATTRIBUTE_CHANGE_COUNTS_SQL),
    "attribute_value_drift": (analysis.attribute_value_drift, ref.ATTRIBUTE_VALUE_DRIFT_SQL),
    "attribute_profile": (analysis.attribute_profile, ref.ATTRIBUTE_PROFILE_SQL),
    "pivot_eav_to_wide": (analysis.pivot_eav_to_wide, ref.PIVOT_EAV_TO_WIDE_SQL),
    "point_in_time_join": (analysis.point_in_time_join, ref.POINT_IN_TIME_JOIN_SQL),
    "interval_gap_overlap_report": (analysis.interval_gap_overlap_report, ref.INTERVAL_GAP_OVERLAP_REPORT_SQL),
    "scd1_upsert": (analysis.scd1_upsert, ref.SCD1_UPSERT_SQL),
    "check_primary_keys": (quality.check_primary_keys, ref.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (quality.check_foreign_keys, ref.CHECK_FOREIGN_KEYS_SQL),
    "validate_registry": (quality.validate_registry, ref.VALIDATE_REGISTRY_SQL),
    "validate_source_rows": (quality.validate_source_rows, ref.VALIDATE_SOURCE_ROWS_SQL),
    "reconcile_load_journal": (quality.reconcile_load_journal, ref.RECONCILE_LOAD_JOURNAL_SQL),
    "source_freshness": (quality.source_freshness, ref.SOURCE_FRESHNESS_SQL),
    "late_rows_report": (quality.late_rows_report, ref.LATE_ROWS_REPORT_SQL),
    "duplicate_rows_report": (quality.duplicate_rows_report, ref.DUPLICATE_ROWS_REPORT_SQL),
    "top_clients_by_rows": (quality.top_clients_by_rows, ref.TOP_CLIENTS_BY_ROWS_SQL),
    "null_rate_by_slice": (quality.null_rate_by_slice, ref.NULL_RATE_BY_SLICE_SQL),
    "restart_pending_slices": (loads.restart_pending_slices, ref.RESTART_PENDING_SLICES_SQL),
    "incremental_monthly_load": (loads.incremental_monthly_load, ref.INCREMENTAL_MONTHLY_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), sf01, sql)


ODD_CASES = ["surrogate_keys", "eav_monthly", "dedup_keep_last", "point_in_time_join", "scd2_compact_intervals",
             "snapshot_diff_between_dates", "scd2_apply_changes", "monthly_value_changes", "monthly_latest_values", "client_snapshot_as_of", "monthly_to_scd2", "check_primary_keys", "duplicate_rows_report", "typed_values"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


def test_streaming_monthly_equals_batch_by_raw_id(spark, sf001):
    got = streaming.streaming_monthly_scd1(spark, sf001)
    sql = ref.with_facts(
        ", by_raw AS (SELECT k.raw_client_id, m.* EXCLUDE (client_id) FROM monthly_scd1 m "
        "JOIN client_keys k ON k.client_id = m.client_id) SELECT * FROM by_raw")
    assert rows_of(got) == sql_rows(sf001, sql)


def test_streaming_daily_equals_batch_by_raw_id(spark, sf001):
    got = streaming.streaming_daily_scd2(spark, sf001)
    sql = ref.with_facts(
        ", by_raw AS (SELECT k.raw_client_id, d.* EXCLUDE (client_id) FROM daily_scd2 d "
        "JOIN client_keys k ON k.client_id = d.client_id) SELECT * FROM by_raw")
    assert rows_of(got) == sql_rows(sf001, sql)
