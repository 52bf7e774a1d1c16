"""Histories of clients against statements that list every day, and small cases."""

import pytest

from attrhouse.operators.segments import as_of_join, disjoint_segments, merge_histories
from attrhouse.plans import client_history as jobs
from attrhouse.plans import client_history_sql as sql
from conftest import assert_same, rows_of

CASES = {
    "events_as_of_attributes": (jobs.events_as_of_attributes, sql.EVENTS_AS_OF_ATTRIBUTES_SQL),
    "client_month_risk_profile": (jobs.client_month_risk_profile, sql.CLIENT_MONTH_RISK_PROFILE_SQL),
    "decision_day_profiles": (jobs.decision_day_profiles, sql.DECISION_DAY_PROFILES_SQL),
    "client_timeline": (jobs.client_timeline, sql.CLIENT_TIMELINE_SQL),
    "overdue_roll_rates": (jobs.overdue_roll_rates, sql.OVERDUE_ROLL_RATES_SQL),
    "restated_monthly_values": (jobs.restated_monthly_values, sql.RESTATED_MONTHLY_VALUES_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_a_count_of_every_day(spark, sf01, name):
    job, statement = CASES[name]
    assert_same(job(spark, sf01), sf01, statement)


@pytest.fixture
def overlapping(spark):
    rows = [("a", "2025-01-01", "2025-01-20", 1), ("a", "2025-01-05", "2025-01-10", 2), ("a", "2025-01-07", "2025-01-08", 3),
            ("a", "2025-02-01", "9999-12-31", 4), ("a", "2025-03-01", "2025-02-01", 5), ("a", "2025-02-30", "2025-03-05", 6),
            ("b", "2025-01-01", "2025-01-01", None)]
    return spark.createDataFrame(rows, "id string, row_actual_from string, row_actual_to string, v int")


def test_a_covered_interval_goes_on_when_the_later_one_ends(overlapping):
    got = rows_of(disjoint_segments(overlapping, ["v"]).select("id", "valid_from", "valid_to", "v"))
    assert got == [("a", "2025-01-01", "2025-01-04", 1), ("a", "2025-01-05", "2025-01-06", 2), ("a", "2025-01-07", "2025-01-08", 3),
                   ("a", "2025-01-09", "2025-01-10", 2), ("a", "2025-01-11", "2025-01-20", 1), ("a", "2025-02-01", "9999-12-31", 4),
                   ("b", "2025-01-01", "2025-01-01", None)]


@pytest.mark.parametrize("group_rows", [1_000_000, 2])
def test_each_event_gets_one_row_however_events_are_dealt(spark, overlapping, group_rows):
    events = [(1, "a", "2025-01-04"), (2, "a", "2025-01-09"), (2, "a", "2025-01-09"), (3, "a", "2025-01-25"), (4, "a", "2030-01-01"),
              (5, None, "2025-01-04"), (6, "c", "2025-01-04"), (7, "a", "2024-12-31")]
    df = spark.createDataFrame(events, "n int, id string, day string")
    got = as_of_join(df, df.day, disjoint_segments(overlapping, ["v"]), group_rows=group_rows).select("n", "v").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 1), (2, 2), (2, 2), (3, None), (4, 4), (5, None), (6, None), (7, None)], key=str)


def test_merged_histories_change_only_where_a_value_does(spark):
    a = spark.createDataFrame([("x", "2025-01-01", "2025-01-10", 1), ("x", "2025-01-11", "9999-12-31", 1)], "id string, valid_from string, valid_to string, a int")
    b = spark.createDataFrame([("x", "2025-01-05", "2025-01-06", 7), ("x", "2025-01-08", "2025-01-09", None), ("y", "2025-01-01", "2025-01-02", None)],
                              "id string, valid_from string, valid_to string, b int")
    assert rows_of(merge_histories([a, b])) == [
        ("x", "2025-01-01", "2025-01-04", 1, None), ("x", "2025-01-05", "2025-01-06", 1, 7), ("x", "2025-01-07", "9999-12-31", 1, None),
        ("y", "2025-01-01", "2025-01-02", None, None)]
