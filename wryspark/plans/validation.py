"""Judge labelled comments by naive Bayes models that never learned from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wryspark.functions.hashing import hash_order_key
from wryspark.functions.text import lowercase_tokens, word_tokens
from wryspark.operators.encode import drop_listed_tokens
from wryspark.operators.held_out import score_held_out
from wryspark.plans.common import labeled, materialize, row_keyed
from wryspark.sources.stop_words import load_stop_words


def _folded_rows(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Labelled rows with word tokens and a fold that rows of one comment share."""
    digits = F.substring(hash_order_key(str(seed), "comment_id"), 1, 8)
    fold = (F.conv(digits, 16, 10).cast("long") % folds).cast("int")
    rows = labeled(spark, data_dir).select("comment_id", "label", fold.alias("group"), word_tokens("comment").alias("tokens"))
    return materialize(row_keyed(rows))


def text_setting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right predictions for each choice of lowercasing and stop-word removal, by 5-fold cross-validation.

    Terms are counted once for each letter case. Leaving out stop words only takes terms away,
    so both choices are scored by the same join.
    """
    rows = _folded_rows(spark, data_dir)
    words = load_stop_words(spark, data_dir)
    tables = []

    def count_right(lowercase: bool, scored: DataFrame, views: dict[str, bool]) -> None:
        for name, dropped in views.items():
            right = F.count_if(F.col(f"{name}.prediction") == F.col("label")).alias("n_correct")
            tables.append(scored.agg(F.count("*").alias("n_rows"), right).select(F.lit(lowercase).alias("lowercase"), F.lit(dropped).alias("drop_stop_words"), "n_rows", "n_correct"))

    for lowercase in (False, True):
        cased = materialize(rows.withColumn("tokens", lowercase_tokens("tokens"))) if lowercase else rows
        if isinstance(words, DataFrame):
            count_right(lowercase, score_held_out(cased)[0], {"all": False})
            count_right(lowercase, score_held_out(materialize(drop_listed_tokens(cased, words)))[0], {"all": True})
        else:
            scores, _ = score_held_out(cased, views={"all": F.lit(True), "rest": ~F.col("term").isin(words)})
            count_right(lowercase, materialize(scores), {"all": False, "rest": True})
    # Four rows.
    rank = F.row_number().over(Window.orderBy(F.desc("n_correct"), "lowercase", "drop_stop_words"))
    return reduce(DataFrame.unionByName, tables).select("*", F.try_divide("n_correct", "n_rows").alias("accuracy"), (rank == 1).alias("best"))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled comments whose label a model fitted on the other folds contradicts, for people to check."""
    rows = _folded_rows(spark, data_dir)
    scores, _ = score_held_out(rows)
    doubted = scores.where(F.col("all.prediction") != F.col("label"))
    given, other = (F.when(F.col("label") == c, F.col("all.score0")).otherwise(F.col("all.score1")) for c in (0, 1))
    return rows.select("row_key", "comment_id").join(doubted, "row_key").select("comment_id", "label", given.alias("score_label"), other.alias("score_other"))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each month's labels under a model fitted on all earlier months."""
    month = F.trunc("created_utc", "month").alias("group")
    rows = materialize(row_keyed(labeled(spark, data_dir).select("label", month, word_tokens("comment").alias("tokens"))))
    scores, models = score_held_out(rows, in_order=True)
    right = scores.groupBy("group").agg(F.count("*").alias("n_test"), F.count_if(F.col("all.prediction") == F.col("label")).alias("n_correct"))
    n_train = (F.col("rows0") + F.col("rows1")).alias("n_train")
    months = right.join(models, "group").where("rows0 + rows1 > 0")
    return months.select(F.col("group").alias("month"), n_train, F.col("all_size").alias("vocab_size"), "n_test", "n_correct", (F.col("n_correct") / F.col("n_test")).alias("accuracy"))
