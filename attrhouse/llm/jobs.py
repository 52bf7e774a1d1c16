"""The corpus operators applied to the tables of a data folder.

Every function takes the session and a folder with one Parquet table per name
(``documents``, ``labels``, ``benchmark``) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.llm import byte_bpe, classifier, decontamination, line_dedup, near_dups, pii, quality, repeats, search, toxicity
from attrhouse.sources.sinks import work_root

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(folder: str | None = None) -> byte_bpe.Tokenizer:
    """The vocabulary file of a folder, by default the one that TOKENIZER_DIR names."""
    return byte_bpe.Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return byte_bpe.round_trip_digests(read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer(), ["doc_id"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    return quality.judge(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "labels")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "anomaly")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all ids whose labels are kept for measuring, never for learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document to be toxic, learned from the labels that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scorer = toxicity.fit(docs, read(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score(docs, scorer).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, exactly or but for one word."""
    return line_dedup.repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item found."""
    return decontamination.contaminated(read(spark, data_dir, "documents").select("doc_id", "text"),
                                        read(spark, data_dir, "benchmark").select("item_id", "text"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to."""
    return near_dups.near_duplicate_groups(read(spark, data_dir, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return pii.span_report(read(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages that occur again, and a digest of the rest."""
    return repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, by their words."""
    index = search.write_index(read(spark, data_dir, "documents").select("doc_id", "text"), f"{work_root(spark, 'search')}/index")
    return search.search(index, read(spark, data_dir, "benchmark").select("item_id", "text"))


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document to be good, learned from the labels that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = classifier.fit(docs, read(spark, data_dir, "labels").where(~held))
    return classifier.score(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
