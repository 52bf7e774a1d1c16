"""Bounds of the approximate jobs against exact answers computed in DuckDB."""

import math

from attrhouse.plans import analysis, reshape
from attrhouse.plans import reference_sql as ref
from conftest import duck


def test_distinct_estimate_within_five_percent(spark, sf01):
    exact = {r[0]: r[3] for r in duck(sf01).execute(ref.ATTRIBUTE_PROFILE_SQL).fetchall()}
    for r in analysis.attribute_profile_approx(spark, sf01).collect():
        n = exact[r.attribute_id]
        bound = 1 if n < 20 else 0.05 * n
        assert abs(r.approx_distinct_values - n) <= bound, (r.attribute_id, r.approx_distinct_values, n)


def test_quantile_ranks_within_one_percent(spark, sf01):
    values = {}
    sql = ref.with_facts("SELECT attribute_id, report_dt, TRY_CAST(attribute_value AS DECIMAL(18,2)) FROM monthly_scd1 "
                         "JOIN attribute_ids USING (attribute_id) WHERE ends_with(attribute_name, '_amt') "
                         "AND attribute_value IS NOT NULL")
    for aid, dt, v in duck(sf01).execute(sql).fetchall():
        values.setdefault((aid, dt), []).append(v)
    got = analysis.value_quantiles_approx(spark, sf01).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.attribute_id, r.report_dt)])
        n = len(vals)
        assert r.value_count == n
        tol = max(1, math.floor(0.01 * n))
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - want) for k in ranks) <= tol, (r.attribute_id, r.report_dt, q)


def test_frequent_values_bounds(spark, sf01):
    sql = ref.with_facts(", cells AS (SELECT attribute_id, attribute_value FROM monthly_scd1 UNION ALL "
                         "SELECT attribute_id, attribute_value FROM daily_scd2) "
                         "SELECT attribute_id, attribute_value, count(*) FROM cells WHERE attribute_value IS NOT NULL "
                         "GROUP BY ALL")
    counts, totals = {}, {}
    for aid, v, n in duck(sf01).execute(sql).fetchall():
        counts[(aid, v)] = n
        totals[aid] = totals.get(aid, 0) + n
    got = {(r.attribute_id, r.attribute_value): r.approx_count for r in analysis.frequent_values_approx(spark, sf01).collect()}
    must = {k for k, n in counts.items() if n >= 0.1 * totals[k[0]]}
    assert must <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.09 * totals[k[0]]
        assert abs(est - counts[k]) <= 0.01 * totals[k[0]]


def test_sample_is_a_bounded_subset_and_repeatable(spark, sf01):
    population = {r[0] for r in reshape.union_entity_ids(spark, sf01).collect()}
    got = [r[0] for r in reshape.sample_clients(spark, sf01).collect()]
    n = len(population)
    assert len(got) == len(set(got)) and set(got) <= population
    assert abs(len(got) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(got) == sorted(r[0] for r in reshape.sample_clients(spark, sf01).collect())
