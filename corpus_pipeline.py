"""Prepare the documents of a corpus for training, stage by stage.

Each stage reads what the one before wrote and keeps every document that it does not reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wryspark.llm.decontaminate import drop_contaminated
from wryspark.llm.jaccard_join import keep_one_of_each_group
from wryspark.llm.mixing import mix_sources
from wryspark.llm.sharding import shard_documents
from wryspark.llm.texts import read_table
from wryspark.llm.toxicity import drop_toxic
from wryspark.session import fresh_dir


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents towards flatter source weights and shuffle them."""
    return mix_sources(docs).select("doc.*")


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents to shards of near equal bytes."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixture", mixture),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
