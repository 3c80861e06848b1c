"""Data-quality and profile reports over the labelled comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wryspark.functions.text import whitespace_tokens
from wryspark.plans.common import holdout_parts, labeled
from wryspark.sources.comments import is_valid_label, read_labeled_comments


def exact_quantile(hist: DataFrame, group: str, value: str, count: str, q: float) -> DataFrame:
    """Smallest ``value`` whose cumulative share of rows reaches ``q``, per group.

    Works on a histogram (group, value, count), which has one row per
    distinct value; the running sum is a window over that small table.
    """
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(group)
    h = hist.withColumn("_cum", F.sum(count).over(running)).withColumn("_tot", F.sum(count).over(total))
    # cum / tot >= q, compared exactly in decimal arithmetic.
    # Precisions stay small enough that Spark never drops the fraction.
    reached = F.col("_cum").cast("decimal(20,0)") >= F.lit(str(q)).cast("decimal(12,10)") * F.col("_tot").cast(
        "decimal(20,0)"
    )
    return h.filter(reached).groupBy(group).agg(F.min(value).alias(f"q_{q}"))


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows, min, median, 99th percentile, max and mean whitespace-token count."""
    rows = labeled(spark, data_dir).withColumn("n_tokens", F.size(whitespace_tokens("comment")))
    hist = rows.groupBy("label", "n_tokens").agg(F.count(F.lit(1)).alias("_n"))
    stats = hist.groupBy("label").agg(
        F.sum("_n").alias("n_rows"),
        F.min("n_tokens").alias("min_tokens"),
        F.max("n_tokens").alias("max_tokens"),
        (F.sum(F.col("_n") * F.col("n_tokens")) / F.sum("_n")).alias("mean_tokens"),
    )
    median = exact_quantile(hist, "label", "n_tokens", "_n", 0.5).withColumnRenamed("q_0.5", "median_tokens")
    p99 = exact_quantile(hist, "label", "n_tokens", "_n", 0.99).withColumnRenamed("q_0.99", "p99_tokens")
    return stats.join(median, "label").join(p99, "label").select(
        "label",
        F.col("n_rows").cast("long"),
        F.col("min_tokens").cast("int"),
        F.col("median_tokens").cast("int"),
        F.col("p99_tokens").cast("int"),
        F.col("max_tokens").cast("int"),
        F.col("mean_tokens").cast("double"),
    )


def split_text_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment texts present on both sides of the 25% holdout split.

    Texts compare exactly as stored; null comments are left out. A text
    shared by a third of all rows is still one group, but every aggregate
    here combines map-side, so that group costs one row per partition.
    """
    parts = holdout_parts(spark, data_dir, fill=False).filter(F.col("comment").isNotNull())
    agg = parts.groupBy("comment").agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"),
        F.countDistinct("comment_id").alias("n_ids"),
        (F.min("label") == F.max("label")).alias("labels_agree"),
    )
    return agg.filter((F.col("n_train") > 0) & (F.col("n_test") > 0))


def repeated_comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts posted under two or more comment ids, with label counts."""
    raw = read_labeled_comments(spark, data_dir).filter(is_valid_label() & F.col("comment").isNotNull())
    agg = raw.groupBy("comment").agg(
        F.countDistinct("comment_id").alias("n_ids"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("label") == "0").cast("long")).alias("n_label0"),
        F.sum((F.col("label") == "1").cast("long")).alias("n_label1"),
    )
    return agg.filter(F.col("n_ids") >= 2)
