"""The two fact tables against their SQL statement, on clean and odd data."""

import pytest

from attrhouse.plans import reference_sql as ref
from attrhouse.plans import warehouse
from conftest import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_monthly_scd1_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(warehouse.monthly_scd1(spark, data), data, ref.MONTHLY_SCD1_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_daily_scd2_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(warehouse.daily_scd2(spark, data), data, ref.DAILY_SCD2_SQL)
