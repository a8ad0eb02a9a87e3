"""Ready-made runs of the text operators over the tables of one folder.

Each function takes the Spark session and the folder that holds
``documents.parquet`` and its companions, works on the whole table and returns
one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.llm import (
    decontamination, embedding_links, language_model, quality, secret_scan, segmentation, sharding, simhash, toxicity, whitening,
)
from roomlens.llm.expressions import text_or_empty
from roomlens.session import new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order as 16 shards; where each document went.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its checksum,
    both taken from the written shards. Row counts per shard differ by one at
    most (``law`` is ``rows``), so there is no placement for a further shard.
    """
    shards = sharding.write_shuffled_shards(
        documents(spark, folder), new_run_dir(spark, "shards"), key=["doc_id"], size=F.octet_length(text_or_empty()) + 1, shards=16,
    )
    return shards.select(
        "doc_id",
        (F.octet_length(text_or_empty()) + 1).cast("bigint").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind of the three base rules and all spans found."""
    found = secret_scan.find_secrets(documents(spark, folder).select("doc_id", "text"), "doc_id")
    base = secret_scan.of_kinds(F.col("spans"), secret_scan.BASE_RULES)
    counts = [
        F.size(secret_scan.of_kinds(F.col("spans"), (rule,))).cast("bigint").alias(f"n_{rule.kind}")
        for rule in secret_scan.BASE_RULES
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id of its near-duplicate group."""
    groups = simhash.simhash_groups(documents(spark, folder), "doc_id", shingle_words=3, radius=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages shared with benchmark items, and with which items."""
    found = decontamination.benchmark_overlap(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), "doc_id")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity (0 to 3), grade and verdict for every document, learned from the toxicity labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "toxic")
    return toxicity.score_severity(docs, model).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a document is of good quality, for all documents, learned from four fifths of the labels.

    Documents whose id's checksum is a multiple of five are never learned from (``held_out``).
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels, "doc_id", "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under the recurrent model and under word frequencies.

    Documents whose id's checksum leaves 1 when divided by five are not learned from (``held_out``).
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score_texts(documents(spark, folder), "doc_id", train_on=~held_out)
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different sampled segmentations of every document, with the checksum of the text decoded from each."""
    sampled = segmentation.sample_segmentations(documents(spark, folder), "doc_id", samples=2)
    return sampled.select(
        F.col("key").alias("doc_id"), "sample", "piece_ids", F.size("piece_ids").alias("n_pieces"), "log_chance", "log_inclusion",
        F.crc32("decoded").alias("decoded_crc32"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: links of cosine 0.9 or more, and the smallest id of each group, which is kept."""
    linked = embedding_links.link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", cosine=0.9)
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.equal_null("id", "component_id").alias("kept"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the first eight principal components, scaled to variance one: a row per embedding and component.

    Components without variance are left out. ``deviation`` is null where it exceeds a long.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = whitening.fit_whitening(vectors, components=8)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = whitening.whiten(vectors, model, "vec_id")
    return rows.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"))
