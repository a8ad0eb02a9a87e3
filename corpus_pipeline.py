"""Prepare a corpus for training a language model.

In order: abusive documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, credentials are blanked out, and the rest
is encoded as pieces. Every stage's result is written as Parquet and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.llm import decontamination, secret_scan, segmentation, simhash, toxicity
from roomlens.session import new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not graded as abusive; the grades are learned from the documents' labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_severity(docs, labels, "doc_id", "toxic")
    return toxicity.score_severity(docs, model).where("not toxic").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, "doc_id", shingle_words=3, radius=2).select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_benchmark_passages(docs, benchmark, "doc_id").select(*COLUMNS)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    found = secret_scan.find_secrets(docs, "doc_id")
    text = secret_scan.redacted(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document as piece ids."""
    return segmentation.sample_segmentations(docs, "doc_id", samples=2, decode=False).select(
        F.col("key").alias("doc_id"), "sample", "piece_ids", "log_chance", "log_inclusion")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", blank_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
