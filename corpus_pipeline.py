"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
as Parquet and read again as the ``docs`` of the next one.  All but the last
return the columns of ``documents``; ``n_chars`` follows changes of the text.
Rows that share a ``doc_id`` count as one document and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.llm import byte_bpe, decontamination, line_dedup, near_dups, toxicity
from attrhouse.llm.jobs import read, tokenizer
from attrhouse.sources.sinks import work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier civil than toxic."""
    scorer = toxicity.fit(docs, read(spark, data_dir, "labels"))
    return toxicity.score(docs, scorer).where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    kept = line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies: the one of smallest id."""
    copies = near_dups.near_duplicate_groups(docs).where("class_id <> doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.contaminated(docs, read(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with the offsets for decoding any part of them."""
    return byte_bpe.encode(docs, tokenizer()).select("doc_id", "lang", "source", "n_tokens", "token_ids", "token_ends")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to a new
    folder of this run in the shared folder."""
    folder = work_root(spark, "corpus-pipeline")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
