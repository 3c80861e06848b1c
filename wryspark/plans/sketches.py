"""Approximate corpus statistics with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.functions.text import punct_tokens, whitespace_tokens, word_tokens
from wryspark.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from wryspark.plans.common import labeled
from wryspark.sources.comments import read_labeled_comments


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct word tokens per label (HyperLogLog++, ~1% standard error)."""
    tokens = labeled(spark, data_dir).select("label", F.explode(word_tokens("comment")).alias("token"))
    return approx_distinct(tokens, "label", "token", rsd=0.01).select(
        "label", F.col("distinct_values").cast("long").alias("distinct_tokens")
    )


def approx_token_length_quantiles(spark: SparkSession, data_dir: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of whitespace-token counts over all labelled rows."""
    lengths = labeled(spark, data_dir).select(F.size(whitespace_tokens("comment")).alias("n_tokens"))
    est = approx_quantiles(lengths, "n_tokens", list(qs), accuracy=10_000)
    return est.select(F.col("q").cast("double"), F.col("value_q").cast("int").alias("n_tokens_q"))


def approx_frequent_tokens(spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Heavy-hitter punct tokens of all stored rows with approximate counts."""
    raw = read_labeled_comments(spark, data_dir)
    tokens = raw.select(F.explode(punct_tokens("comment")).alias("token"))
    return heavy_hitters(tokens, "token", support, error)
