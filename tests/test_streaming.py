"""Streaming loads: any batch split, arrival order or restart gives the
batch result."""

import os
import tempfile
from attrhouse.streaming import loads as streaming
from attrhouse.sources import read_table, snapshots
from conftest import rows_of


def split_copy(spark, src_dir, names, parts, order_col):
    """A data folder whose tables are folders of ``parts`` files, rows in reverse order."""
    out = tempfile.mkdtemp(prefix="stream-in-")
    for name in ["source_registry", *names]:
        df = read_table(spark, src_dir, name)
        if name == "source_registry":
            df.write.parquet(os.path.join(out, f"{name}.parquet"))
            continue
        df.withColumn("_part", (df[order_col].cast("string").substr(-1, 1).cast("int") % parts)).repartition(1) \
            .write.partitionBy("_part").parquet(os.path.join(out, "_staged", name))
        for p in sorted(os.listdir(os.path.join(out, "_staged", name)), reverse=True):
            if p.startswith("_part="):
                spark.read.parquet(os.path.join(out, "_staged", name, p)).coalesce(1).write.mode("append") \
                    .parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_monthly_stream_in_batches_with_restart_equals_one_batch(spark, sf001):
    data = split_copy(spark, sf001, ["credit_cards_info", "deb_cards_info"], 3, "loading_id")
    root = tempfile.mkdtemp(prefix="stream-out-")
    streaming.stream_monthly_scd1(spark, data, root, files_per_batch=1)
    # A second run on the same checkpoint finds no new files and changes nothing.
    again = streaming.stream_monthly_scd1(spark, data, root, files_per_batch=1)
    whole = streaming.streaming_monthly_scd1(spark, sf001)
    assert rows_of(again) == rows_of(whole)


def test_daily_stream_in_batches_equals_one_batch(spark, sf001):
    data = split_copy(spark, sf001, ["client_cards_daily"], 4, "loading_id")
    root = tempfile.mkdtemp(prefix="stream-out-")
    got = streaming.stream_daily_scd2(spark, data, root, files_per_batch=1)
    assert rows_of(got) == rows_of(streaming.streaming_daily_scd2(spark, sf001))


def test_a_run_takes_all_waiting_files_in_one_merge_per_source(spark, sf001):
    data = split_copy(spark, sf001, ["credit_cards_info", "deb_cards_info"], 3, "loading_id")
    root = tempfile.mkdtemp(prefix="stream-out-")
    got = streaming.stream_monthly_scd1(spark, data, root)
    table = f"{root}/client_monthly_attrs_scd1"
    assert len(snapshots.numbers(spark, table)) == 2
    # the second source left the files of the first as they were
    first, last = (set(snapshots.read_version(spark, table, n).parts.values()) for n in (1, 2))
    assert first < last
    assert rows_of(got) == rows_of(streaming.streaming_monthly_scd1(spark, sf001))
