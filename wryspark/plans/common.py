"""Shared steps of the jobs: reading, validating and splitting the comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.functions.text import fill_missing_text, remove_words, word_tokens
from wryspark.operators.encode import drop_listed_tokens
from wryspark.operators.splits import holdout_split, train_valid_test_split
from wryspark.session import checkpoint_root
from wryspark.sources.comments import (
    labeled_rows,
    read_labeled_comments,
    read_unlabeled_comments,
    unlabeled_rows,
)
from wryspark.sources.stop_words import load_stop_words


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for intermediate tables read by several later steps (splits,
    vocabularies), so they are computed once and survive executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled rows (label int, null comment read as 'nan')."""
    return labeled_rows(read_labeled_comments(spark, data_dir))


def unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unlabelled comment_id from its first delivery."""
    return unlabeled_rows(read_unlabeled_comments(spark, data_dir))


def with_word_tokens(
    df: DataFrame, stop_words: list[str] | DataFrame | None = None, text: str = "comment"
) -> DataFrame:
    """Add word ``tokens``; stop words (a short list or a table) are dropped."""
    if isinstance(stop_words, DataFrame):
        return drop_listed_tokens(df.withColumn("tokens", word_tokens(text)), stop_words)
    tokens = word_tokens(text)
    if stop_words:
        tokens = remove_words(tokens, stop_words)
    return df.withColumn("tokens", tokens)


def stop_words_or_none(spark: SparkSession, data_dir: str, use: bool) -> list[str] | DataFrame | None:
    return load_stop_words(spark, data_dir) if use else None


def _stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_rows(read_labeled_comments(spark, data_dir), fill_text=False)


def _filled(df: DataFrame, fill: bool) -> DataFrame:
    return df.withColumn("comment", fill_missing_text("comment")) if fill else df


def holdout_parts(
    spark: SparkSession, data_dir: str, test_size: float = 0.25, seed: int = 42, fill: bool = True
) -> DataFrame:
    """Labelled rows with a 'train'/'test' split column.

    The order breaks ties on the stored comment (nulls first); the comment
    is read as 'nan' afterwards unless ``fill`` is off.
    """
    return _filled(holdout_split(_stored_rows(spark, data_dir), test_size=test_size, seed=seed), fill)


def three_way_parts(spark: SparkSession, data_dir: str, fill: bool = True) -> DataFrame:
    """Labelled rows with a 'train'/'valid'/'test' split column."""
    return _filled(train_valid_test_split(_stored_rows(spark, data_dir)), fill)


def row_keyed(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Tag each row with a unique key (rows are not unique by comment_id)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into a single row.

    The rows are stacked (missing columns null) and folded with ``max``, so
    no join between them is needed.
    """
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    columns = [c for frame in frames for c in frame.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
