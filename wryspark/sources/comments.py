"""Readers for the labelled and unlabelled comment tables.

Both are read with an explicit schema (no inference), so a file with a
drifted type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wryspark.functions.text import fill_missing_text

LABELED_SCHEMA = StructType(
    [
        StructField("comment_id", LongType()),
        StructField("label", StringType()),
        StructField("comment", StringType()),
        StructField("parent_comment", StringType()),
        StructField("subreddit", StringType()),
        StructField("author", StringType()),
        StructField("score", IntegerType()),
        StructField("created_utc", TimestampType()),
    ]
)

UNLABELED_SCHEMA = StructType(
    [
        StructField("comment_id", LongType()),
        StructField("comment", StringType()),
        StructField("parent_comment", StringType()),
        StructField("subreddit", StringType()),
        StructField("author", StringType()),
        StructField("score", IntegerType()),
        StructField("created_utc", TimestampType()),
        StructField("ingested_at", TimestampType()),
    ]
)

VALID_LABELS = ("0", "1")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_labeled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw labelled table, every row and column as stored."""
    return spark.read.schema(LABELED_SCHEMA).parquet(table_path(data_dir, "labeled_comments"))


def read_unlabeled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table of comments to score, every delivery as stored."""
    return spark.read.schema(UNLABELED_SCHEMA).parquet(table_path(data_dir, "unlabeled_comments"))


def is_valid_label(label: str = "label"):
    """True only for the exact texts '0' and '1' (no trimming, no '1.0')."""
    return F.col(label).isNotNull() & F.col(label).isin(*VALID_LABELS)


def label_problem(label: str = "label"):
    """'null_label', 'bad_label' or null for a valid label."""
    return (
        F.when(F.col(label).isNull(), F.lit("null_label"))
        .when(~F.col(label).isin(*VALID_LABELS), F.lit("bad_label"))
        .otherwise(F.lit(None).cast("string"))
    )


def labeled_rows(raw: DataFrame, fill_text: bool = True) -> DataFrame:
    """Rows with a valid label, label cast to int, repeated rows kept.

    With ``fill_text`` a null comment reads as 'nan' so every row is scored;
    'NA', 'null' and '' stay as stored.
    """
    rows = raw.filter(is_valid_label()).withColumn("label", F.col("label").cast("int"))
    if fill_text:
        rows = rows.withColumn("comment", fill_missing_text("comment"))
    return rows


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows whose label is not exactly '0' or '1', with the reason."""
    return raw.withColumn("reason", label_problem()).filter(F.col("reason").isNotNull())


def clean_training_table(raw: DataFrame) -> DataFrame:
    """The validated training table in its published column order."""
    return labeled_rows(raw).select(
        "comment_id", "label", "comment", "parent_comment", "subreddit", "created_utc"
    )


def unlabeled_rows(raw: DataFrame) -> DataFrame:
    """One row per comment_id: its first delivery, with the delivery count.

    The first delivery is the earliest ``ingested_at`` (then the smallest
    comment, null first). ``min`` of a struct is an ordinary combinable
    aggregate, so a comment delivered many times is collapsed map-side before
    the shuffle. A null comment reads as 'nan'.
    """
    first = F.min(
        F.struct(
            F.col("ingested_at"),
            F.col("comment").isNotNull().alias("_has_text"),
            F.col("comment"),
            F.col("created_utc"),
        )
    )
    grouped = raw.groupBy("comment_id").agg(first.alias("_first"), F.count(F.lit(1)).alias("n_deliveries"))
    return grouped.select(
        F.col("comment_id").alias("id"),
        fill_missing_text(F.col("_first.comment")).alias("comment"),
        F.col("_first.created_utc").alias("created_utc"),
        F.col("_first.ingested_at").alias("ingested_at"),
        F.col("n_deliveries"),
    )


def first_replies(raw: DataFrame) -> DataFrame:
    """(id, comment, parent_comment) of each comment's first delivery, texts as stored.

    Deliveries that tie go by comment, then by parent comment, nulls first.
    """
    text = lambda name: [F.col(name).isNotNull().alias(f"_has_{name}"), F.col(name)]
    first = F.min(F.struct("ingested_at", *text("comment"), *text("parent_comment"))).alias("first")
    return raw.groupBy(F.col("comment_id").alias("id")).agg(first).select("id", "first.comment", "first.parent_comment")
