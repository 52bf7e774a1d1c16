"""The corpus pipeline on small tables, stage by stage.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from attrhouse.sources.sinks import work_root

CIVIL = ["good", "morning", "window", "letter", "garden", "stone", "river", "music", "paper", "candle", "winter", "bridge"]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def folder_with(spark, texts, toxic, items):
    """A new folder with the three tables that the pipeline reads."""
    folder = work_root(spark, "test-pipeline")
    docs = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    for name, rows, schema in (("documents", docs, DOCUMENTS), ("labels", toxic, "doc_id bigint, quality int, toxic int"),
                               ("benchmark", items, "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    pick = random.Random(31)
    some = lambda n: pick.choices(CIVIL, k=n)
    texts = {k: " ".join(some(30) + ["horrid"] * (k % 4 == 0)) for k in range(400)}
    toxic = [(k, 1, int(k % 4 == 0)) for k in texts] + [(None, None, None)]
    item = " ".join(some(25))
    long = some(200)
    near = long[:50] + ["changed"] + long[51:150] + ["changed"] + long[151:]
    texts |= {500: " ".join(long), 501: " ".join(near), 502: " ".join(long),
              510: " ".join([*some(20), item, *some(20)]), 520: None, 521: "", 522: "stone " + "river" * 100_000,
              530: "Read more here\n" + " ".join(some(20)), 531: "Read more here\n" + " ".join(some(20))}
    return folder_with(spark, texts, toxic, [(1, item), (2, None)])


def test_each_stage_drops_what_it_is_for_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids, dropped = docs.columns, {r.doc_id for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        rows = docs.collect()
        dropped[name], ids = ids - {r.doc_id for r in rows}, {r.doc_id for r in rows}
        if name == "line_dedup":
            text = {r.doc_id: r.text for r in rows}
            assert text[530].startswith("Read more here\n") and "\n" not in text[531]
            assert all(r.n_chars == len(r.text or "") for r in rows if r.text is not None)
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert dropped == {"toxicity": set(range(0, 400, 4)), "line_dedup": {502}, "near_duplicates": {501},
                       "decontamination": {510}, "byte_bpe": set()}


def test_stages_write_what_the_next_one_reads(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == 409 - 100 - 3 and {r.n_tokens for r in rows if r.doc_id in (520, 521)} == {0}


def test_without_documents_the_result_is_empty(spark):
    assert corpus_pipeline.run(spark, folder_with(spark, {}, [], [])).count() == 0
