"""The corpus jobs by name; each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplog.llm import contamination, language, licenses, mixture, near, quality, repeats, secrets, shards
from hoplog.session import load_table

SHARDS = 8
SEED = 17


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return quality.quality_report(load_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of all sources at target weights takes of every document."""
    return mixture.mixture_report(load_table(spark, data_dir, "documents"), SEED)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document under jump consistent hashing."""
    return shards.shard_layout(load_table(spark, data_dir, "documents"), SHARDS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License wordings in every document: places, labels and covered spans."""
    return licenses.scan_licenses(load_table(spark, data_dir, "documents"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out fold."""
    return language.language_report(load_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, word for word or with a few edits."""
    return contamination.find_leaks(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark")
    )


def _without_repeats(spark: SparkSession, data_dir: str, units: repeats.Units, counted: str) -> DataFrame:
    left = repeats.remove_repeats(load_table(spark, data_dir, "documents"), units)
    return left.select(
        "doc_id", F.col("n_units").alias(counted), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of twenty words that occur earlier in the corpus."""
    return _without_repeats(spark, data_dir, repeats.WORDS, "n_words")


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of a hundred bytes that occur earlier in the corpus."""
    return _without_repeats(spark, data_dir, repeats.BYTES, "n_bytes")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near.near_classes(load_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_texts")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the common kinds, their digest, and the list of all."""
    common = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return secrets.find_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in common],
        F.sha2(listed(of(*common)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
