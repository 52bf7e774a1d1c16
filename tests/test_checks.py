"""Checks without a SQL statement, against brute-force answers."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from attrhouse.model import Registry, SourceSpec
from attrhouse.operators import catalog, eav
from attrhouse.plans import quality, reshape
from attrhouse.plans.common import WIDE_SOURCES, load_inputs
from attrhouse.plans.warehouse import build_tables, read_warehouse
from attrhouse.sources.sinks import work_root


def test_null_counts_match_pandas(spark, odd):
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count)
           for r in quality.check_not_null(spark, odd).collect()}
    for name in WIDE_SOURCES:
        pdf = pd.read_parquet(f"{odd}/{name}.parquet")
        for col in pdf.columns:
            assert got[(name, col)] == (len(pdf), int(pdf[col].isna().sum())), (name, col)


def test_keep_any_returns_whole_input_rows_for_every_key(spark, odd):
    kept = reshape.dedup_keep_any(spark, odd).toPandas()
    src = pd.read_parquet(f"{odd}/deb_cards_info.parquet")
    assert len(kept) == len(src[["id", "report_dt"]].drop_duplicates())
    assert not kept.duplicated(["id", "report_dt"]).any()
    cols = list(src.columns)
    whole = set(map(tuple, src[cols].astype(str).values))
    assert all(tuple(r) in whole for r in kept[cols].astype(str).values)


def test_strict_lookup_names_the_unmapped_attribute(spark):
    # A registry and cells made up for the test.
    reg = spark.createDataFrame([(1, ["a", "b"])], "source_id int, attribute_columns array<string>").withColumn(
        "update_frequency", F.lit("daily"))
    cells = spark.createDataFrame([("a",), ("zz_unknown",)], "attribute_name string")
    with pytest.raises(Exception, match="zz_unknown"):
        eav.strict_attribute_ids(cells, catalog.attribute_catalog(reg)).collect()


def test_missing_registered_column_is_reported():
    reg = Registry((SourceSpec(2, "credit_cards_info", None, "monthly", "client_monthly_attrs_scd1", ("a", "b")),))
    problems = reg.problems({"credit_cards_info": ["id", "a"]})
    assert (2, "missing_column", "b") in problems and (2, "missing_column", "report_dt") in problems


def test_registry_check_reports_a_missing_source_and_raises_on_an_unreadable_one(spark, sf001, tmp_path):
    registry = spark.read.parquet(f"{sf001}/source_registry.parquet")
    registry.write.parquet(str(tmp_path / "source_registry.parquet"))
    sources = {r.source_id for r in registry.select("source_id").collect()}
    assert {r.source_id for r in quality.validate_registry(spark, str(tmp_path)).collect()} == sources
    for r in registry.collect():  # corrupted on purpose for the test
        (tmp_path / f"{r.source_name}.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        quality.validate_registry(spark, str(tmp_path))


def test_constraint_checks_count_planted_violations_and_nothing_else(spark, sf001):
    tables = read_warehouse(spark, build_tables(spark, sf001, work_root(spark, "test-constraints")))
    batches = quality.loaded_batches(load_inputs(spark, sf001), tables["load_log"]).checkpoint()
    clean = quality.warehouse_constraint_checks(tables, batches).collect()
    assert len(clean) == 5 + 8 + 11 and not any(r.violating_rows for r in clean)
    # made up for the test: a row twice, with an unknown attribute and an unknown batch
    monthly = tables["client_monthly_attrs_scd1"]
    bad = monthly.limit(1).withColumns({"attribute_id": F.lit(999), "row_loading_id": F.lit(-1).cast("bigint")}).checkpoint()
    tables["client_monthly_attrs_scd1"] = monthly.unionByName(bad).unionByName(bad)
    found = {(r.check_name, r.columns): r.violating_rows for r in quality.warehouse_constraint_checks(tables, batches).collect() if r.violating_rows}
    assert found == {("primary_key", "client_id,attribute_id,report_dt"): 2, ("foreign_key", "attribute_id->dim_attributes.attribute_id"): 2,
                     ("foreign_key", "row_loading_id->load_log.row_loading_id"): 2}
