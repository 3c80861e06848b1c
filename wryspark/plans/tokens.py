"""Token jobs over every stored labelled row, whatever its label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.functions.text import (
    fill_missing_text,
    lowercase_tokens as lower_all,
    pad_to_min,
    punct_tokens as punct,
    remove_words,
    whitespace_tokens as ws,
    word_tokens as words,
)
from wryspark.operators.encode import drop_listed_tokens
from wryspark.sources.comments import read_labeled_comments
from wryspark.sources.stop_words import load_stop_words


def _per_row(spark: SparkSession, data_dir: str, tokens) -> DataFrame:
    raw = read_labeled_comments(spark, data_dir)
    return raw.select("comment_id", tokens.alias("tokens"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of 2+ word characters per comment, case kept (the naive Bayes input)."""
    return _per_row(spark, data_dir, words("comment"))


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-separated tokens per comment (the LSTM training input)."""
    return _per_row(spark, data_dir, ws("comment"))


def punct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word runs and single punctuation marks per comment (the CNN and scoring input)."""
    return _per_row(spark, data_dir, punct("comment"))


def lowercase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens, each lower-cased after tokenizing."""
    return _per_row(spark, data_dir, lower_all(ws("comment")))


def stop_word_filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens without stop words (case-sensitive), order and repeats kept."""
    stop = load_stop_words(spark, data_dir)
    if isinstance(stop, DataFrame):
        return drop_listed_tokens(_per_row(spark, data_dir, words("comment")), stop)
    return _per_row(spark, data_dir, remove_words(words("comment"), stop))


def min_length_padding(spark: SparkSession, data_dir: str, min_len: int = 5) -> DataFrame:
    """Punct tokens padded with '<pad>' up to ``min_len``; never truncated."""
    return _per_row(spark, data_dir, pad_to_min(punct(fill_missing_text("comment")), min_len))


def corpus_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every punct token over all stored rows (null comments add nothing)."""
    raw = read_labeled_comments(spark, data_dir)
    return (
        raw.select(F.explode(punct("comment")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
