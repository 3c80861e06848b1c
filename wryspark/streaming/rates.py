"""Keep the daily share of ironic comments per forum current while comments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.plans.scoring import restore, score_rows
from wryspark.session import fresh_dir
from wryspark.streaming.scoring import run_stream, unlabeled_source

COUNTS = "batch_id bigint, subreddit string, day date, n_comments bigint, n_ironic bigint"
RATES = "subreddit string, n_comments bigint, n_ironic bigint, share_ironic double, day date"


def update_rates(labelled: DataFrame, out_dir: str, batch_id: int) -> None:
    """Count a batch's comments (subreddit, created_utc, label) and renew the days they were posted on.

    ``<out>/counts`` keeps the counts of each batch, ``<out>/rates`` one row for each forum and
    day. A day's rows are always summed from all counts, so a batch that comes again after a
    stop replaces its own counts and changes nothing else.
    """
    spark = labelled.sparkSession
    # Whole days since 1970 in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_utc") / 86400).cast("int"))
    counts = labelled.groupBy("subreddit", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_comments"), F.sum(F.col("label").cast("long")).alias("n_ironic")
    )
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")

    stored = spark.read.schema(COUNTS).parquet(f"{out_dir}/counts")
    renewed = stored.where(F.col("batch_id") == batch_id).select("day").distinct()
    n_comments, n_ironic = F.sum("n_comments"), F.sum("n_ironic")
    rates = stored.join(renewed, "day", "left_semi").groupBy("subreddit", "day").agg(
        n_comments.alias("n_comments"), n_ironic.alias("n_ironic"), (n_ironic / n_comments).alias("share_ironic")
    )
    by_day = rates.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("day").parquet(f"{out_dir}/rates")


def stream_irony_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Share of comments that the saved CNN calls ironic, for each forum and day of posting.

    A comment counts once, by its first delivery, and on the day it was posted however late it
    arrives. (subreddit, day, n_comments, n_ironic, share_ironic)
    """
    out = out_dir or fresh_dir(spark, "stream_irony_rates")
    weights = restore(spark, data_dir, "cnn")

    def count(new: DataFrame, batch_id: int) -> None:
        update_rates(score_rows(new, weights, "cnn", key="id", carry=("subreddit", "created_utc")), out, batch_id)

    run_stream(spark, unlabeled_source(data_dir), count, checkpoint_dir or f"{out}/_checkpoint")
    rates = spark.read.schema(RATES).parquet(f"{out}/rates")
    return rates.select("subreddit", "day", "n_comments", "n_ironic", "share_ironic")
