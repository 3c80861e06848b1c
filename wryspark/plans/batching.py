"""Batching jobs for the sequence models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wryspark.functions.hashing import hash_order_key
from wryspark.functions.text import fill_missing_text, pad_to_min, punct_tokens, whitespace_tokens
from wryspark.operators.batching import batch_padding, length_batches as cut_by_length, pad_batches, shuffled_batches
from wryspark.operators.encode import encode_tokens
from wryspark.operators.ranking import global_rank
from wryspark.plans.common import one_row, row_keyed, three_way_parts
from wryspark.plans.vocabulary import review_parts, training_vocabulary


def _part(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    parts = three_way_parts(spark, data_dir).filter(F.col("split") == name)
    return parts.withColumn("n_tokens", F.size(whitespace_tokens("comment")).cast("int"))


def length_batches(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Validation rows cut into batches of similar length; only the last may be short."""
    valid = _part(spark, data_dir, "valid").select("comment_id", "comment", "n_tokens")
    batched = cut_by_length(valid, "n_tokens", ["comment_id", "comment"], batch_size)
    return batched.select("comment_id", "n_tokens", "batch_id")


def shuffled_training_batches(spark: SparkSession, data_dir: str, epochs: int = 20, batch_size: int = 32) -> DataFrame:
    """Per-epoch shuffled training batches cut from length-sorted pools of 100 batches."""
    train = _part(spark, data_dir, "train").select("comment_id", "comment", "n_tokens")
    rows = global_rank(train, ["comment_id", "comment"], rank_col="row_id")
    out = shuffled_batches(rows, "comment_id", "n_tokens", epochs=epochs, batch_size=batch_size)
    return out.select("epoch", "comment_id", "pool_id", "batch_id")


def padded_batches(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Validation id lists right-padded (id 1) to the longest list in their batch."""
    valid = _part(spark, data_dir, "valid").select("comment_id", "comment", "n_tokens")
    batched = row_keyed(cut_by_length(valid, "n_tokens", ["comment_id", "comment"], batch_size))
    vocab = training_vocabulary(spark, data_dir)
    docs = batched.withColumn("tokens", whitespace_tokens("comment"))
    seqs = encode_tokens(docs, vocab, key="row_key", carry=("comment_id", "batch_id"), vocab_rows=vocab.count())
    return pad_batches(seqs).select("comment_id", "batch_id", "token_ids", "n_pad")


def batch_padding_waste(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Padding needed by length-sorted batches versus hash-shuffled batches."""
    valid = _part(spark, data_dir, "valid").select("comment_id", "comment", "n_tokens")
    sorted_b = cut_by_length(valid, "n_tokens", ["comment_id", "comment"], batch_size)
    hashed = valid.withColumn("_h", hash_order_key("42", "comment_id"))
    unsorted = global_rank(hashed, ["_h", "comment_id", "comment"], rank_col="_r").withColumn(
        "batch_id", F.floor((F.col("_r") - 1) / batch_size)
    )
    totals = valid.agg(F.count(F.lit(1)).alias("n_rows"), F.sum("n_tokens").cast("long").alias("n_tokens"))
    pad_sorted = batch_padding(sorted_b, "n_tokens", "batch_id").withColumnRenamed("pad", "pad_sorted")
    pad_unsorted = batch_padding(unsorted, "n_tokens", "batch_id").withColumnRenamed("pad", "pad_unsorted")
    return one_row(totals, pad_sorted, pad_unsorted).select(
        "n_rows",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("pad_sorted", F.lit(0)).cast("long").alias("pad_sorted"),
        F.coalesce("pad_unsorted", F.lit(0)).cast("long").alias("pad_unsorted"),
    )


def review_corpus_batches(spark: SparkSession, data_dir: str, batch_size: int = 64) -> DataFrame:
    """Validation and test reviews cut into length-sorted batches of 64 per part."""
    parts = review_parts(spark, data_dir).filter(F.col("split").isin("valid", "test"))
    parts = parts.withColumn("n_tokens", F.size(punct_tokens("text")).cast("int")).select(
        "path", "split", F.when(F.col("label") == "pos", 1).otherwise(0).alias("label"), "n_tokens"
    )
    ranked = global_rank(parts, ["n_tokens", "path"], rank_col="_r", group_by=["split"])
    return ranked.select(
        "path", "split", "label", "n_tokens", F.floor((F.col("_r") - 1) / batch_size).cast("long").alias("batch_id")
    )


def padded_punct_tokens(text: Column) -> Column:
    """Punct tokens, padded to the widest filter of the n-gram models."""
    return pad_to_min(punct_tokens(text), 5)


def reply_pair_batches(
    spark: SparkSession,
    data_dir: str,
    tokenizer: Callable[[Column], Column] = padded_punct_tokens,
    sort_key: Column | None = None,
    batch_size: int = 32,
) -> DataFrame:
    """Validation and test comments with the comments they answer, in batches of similar length.

    ``tokenizer`` turns a text column into one of token lists; ``sort_key`` may use
    ``n_comment`` and ``n_parent``, their lengths, and any column of the table (default: the
    sum of both lengths). Either may hold a pandas UDF.
    """
    n_tokens = lambda name: F.size(tokenizer(fill_missing_text(name))).cast("int").alias(f"n_{name.split('_')[0]}")
    parts = three_way_parts(spark, data_dir, fill=False).where(F.col("split").isin("valid", "test"))
    counted = parts.select("*", n_tokens("comment"), n_tokens("parent_comment"))
    key = F.col("n_comment") + F.col("n_parent") if sort_key is None else sort_key
    batched = cut_by_length(counted, key, ["comment_id", "comment", "parent_comment"], batch_size, group_by=["split"])
    batch = Window.partitionBy("split", "batch_id")
    widths = [F.max(f"n_{name}").over(batch).alias(f"{name}_width") for name in ("comment", "parent")]
    return batched.select("split", "comment_id", "batch_id", "n_comment", "n_parent", *widths)
