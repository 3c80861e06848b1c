"""Loading jobs: validate, quarantine and write the tables the models read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.session import fresh_dir
from wryspark.sources.checkpoints import read_checkpoints, tensor_report
from wryspark.sources.comments import (
    clean_training_table,
    quarantined_rows,
    read_labeled_comments,
    read_unlabeled_comments,
    unlabeled_rows,
)
from wryspark.sources.reviews import read_review_files, review_corpus
from wryspark.sources.vectors import read_vector_lines, vector_rejects, word_vectors


def load_labeled_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate labels, write the clean training table and the quarantine table.

    Rows whose label is not exactly '0' or '1' go to ``quarantine`` with all
    their columns and a reason; valid rows go to ``clean`` with label as int
    and a null comment read as 'nan'. Returns the clean table as written.
    """
    out = out_dir or fresh_dir(spark, "labeled_comments")
    raw = read_labeled_comments(spark, data_dir)
    quarantined_rows(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    clean_training_table(raw).write.mode("errorifexists").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def load_unlabeled_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse redeliveries to one row per comment and write the scoring table.

    The table is range-partitioned and sorted by id, so its files cover
    disjoint id ranges and a reader looking up ids skips whole files.
    """
    out = out_dir or fresh_dir(spark, "unlabeled_comments")
    rows = unlabeled_rows(read_unlabeled_comments(spark, data_dir))
    rows.repartitionByRange("id").sortWithinPartitions("id").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def load_review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review files with split, class label, rating and text taken from the path."""
    return review_corpus(read_review_files(spark, data_dir))


def load_word_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One 100-value vector per token; malformed lines written to a rejects table."""
    out = out_dir or fresh_dir(spark, "word_vectors")
    lines = read_vector_lines(spark, data_dir)
    vector_rejects(lines).write.mode("errorifexists").parquet(f"{out}/rejects")
    word_vectors(lines).write.mode("errorifexists").parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


def load_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape report per saved model and tensor, checked before any scoring."""
    return tensor_report(read_checkpoints(spark, data_dir))


def preview_comments(spark: SparkSession, data_dir: str, n: int = 5, offset: int = 0) -> DataFrame:
    """``n`` labelled rows from position ``offset`` in a stable order, as stored.

    The sort with a limit plans as a per-partition top-(offset+n) followed by
    a small merge, never a full sort of the table.
    """
    raw = read_labeled_comments(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in ("comment_id", "label", "comment", "parent_comment")]
    rest = [F.col(c).asc_nulls_first() for c in ("subreddit", "author", "score", "created_utc")]
    return raw.orderBy(*order, *rest).offset(offset).limit(n)
