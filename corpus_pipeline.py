"""The corpus pipeline: from raw documents to sharded training data, one written table a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoplog.llm.columns import stored
from hoplog.llm.contamination import remove_leaking
from hoplog.llm.mixture import mix_documents
from hoplog.llm.near import keep_one_of_each
from hoplog.llm.quality import clean_documents
from hoplog.llm.shards import shard_documents
from hoplog.session import load_table

SEED = 17
SHARDS = 8


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that are not prose; drop documents that are then too short, repetitive or torn."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold items of the table ``benchmark``."""
    return remove_leaking(docs, load_table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target weight."""
    return mix_documents(docs, SEED)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixture", source_mixture),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before has written."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
