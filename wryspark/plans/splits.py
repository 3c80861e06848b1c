"""Split jobs: exact-size, reproducible holdout and three-way splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wryspark.plans.common import holdout_parts, three_way_parts
from wryspark.session import fresh_dir
from wryspark.sources.tsv import read_tsv, write_tsv

RESPLIT_SCHEMA = "comment_id bigint, label int, comment string, parent_comment string"


def holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """(comment_id, label, split): the first ceil(test_size * n) rows in hash order are 'test'."""
    return holdout_parts(spark, data_dir, test_size, seed, fill=False).select("comment_id", "label", "split")


def train_valid_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(comment_id, label, split) with a 10% test part, then 90/10 train and valid."""
    return three_way_parts(spark, data_dir, fill=False).select("comment_id", "label", "split")


def resplit_labeled_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split valid labelled rows 90/10 and write 'train' and 'valid' TSV folders.

    Texts are written exactly as stored (null stays null) and read back from
    the written folders, so the result proves the round trip.
    """
    parts = holdout_parts(spark, data_dir, test_size=0.1, seed=42, fill=False)
    parts = parts.withColumn("split", F.when(F.col("split") == "test", "valid").otherwise("train"))
    out = out_dir or fresh_dir(spark, "resplit")
    columns = ["comment_id", "label", "comment", "parent_comment"]
    for part in ("train", "valid"):
        chosen = parts.filter(F.col("split") == part).select(*columns)
        write_tsv(chosen, f"{out}/{part}")
    back = [read_tsv(spark, f"{out}/{part}", RESPLIT_SCHEMA).withColumn("split", F.lit(part)) for part in ("train", "valid")]
    return back[0].unionByName(back[1]).select("comment_id", "split", "label", "comment", "parent_comment")


def label_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, label) with the share of the split."""
    counts = three_way_parts(spark, data_dir).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split")))
