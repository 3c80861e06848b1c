"""Scoring jobs with saved CNN and LSTM weights, evaluation and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.functions.math import correct_col, log_loss_col
from wryspark.functions.text import pad_to_min, punct_tokens, whitespace_tokens
from wryspark.operators.batching import length_batches
from wryspark.operators.neural import score_tokens
from wryspark.plans.common import row_keyed, three_way_parts, unlabeled
from wryspark.session import fresh_dir
from wryspark.sources.checkpoints import Weights, load_weights, read_checkpoints
from wryspark.sources.submission import read_submission, write_submission

CNN_MIN_LEN = 5


def model_tokens(text: str, kind: str):
    """The tokens a saved model reads: punct tokens, padded to 5 for the CNN."""
    tokens = punct_tokens(text)
    return pad_to_min(tokens, CNN_MIN_LEN) if kind == "cnn" else tokens


def restore(spark: SparkSession, data_dir: str, kind: str) -> Weights:
    """Saved weights of model ``kind``, shape-checked before use."""
    return load_weights(read_checkpoints(spark, data_dir), kind)


def score_rows(
    df: DataFrame, weights: Weights, kind: str, key: str, text: str = "comment", carry: tuple[str, ...] = ()
) -> DataFrame:
    docs = df.select(key, *carry, model_tokens(text, kind).alias("tokens"))
    return score_tokens(docs, weights, kind, key=key, carry=carry)


def _scores(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    docs = unlabeled(spark, data_dir)
    return score_rows(docs, restore(spark, data_dir, kind), kind, key="id")


def cnn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit, probability and label of every unlabelled comment under the saved CNN."""
    return _scores(spark, data_dir, "cnn")


def lstm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit, probability and label of every unlabelled comment under the saved LSTM."""
    return _scores(spark, data_dir, "lstm")


def _checkpoint_submission(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None) -> DataFrame:
    path = out_dir or fresh_dir(spark, f"{kind}_submission")
    write_submission(_scores(spark, data_dir, kind).select("id", "label"), path)
    return read_submission(spark, path)


def cnn_checkpoint_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """id,label CSV for every unlabelled comment from the saved CNN."""
    return _checkpoint_submission(spark, data_dir, "cnn", out_dir)


def lstm_checkpoint_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """id,label CSV for every unlabelled comment from the saved LSTM."""
    return _checkpoint_submission(spark, data_dir, "lstm", out_dir)


def _scored_part(spark: SparkSession, data_dir: str, kind: str, part: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """(row_key, label, comment_id, comment, *extra, logit) for the rows of one split part."""
    rows = row_keyed(three_way_parts(spark, data_dir).filter(F.col("split") == part))
    rows = rows.withColumnRenamed("label", "_target")
    carry = ("_target", "comment_id", "comment", *extra)
    scores = score_rows(rows, restore(spark, data_dir, kind), kind, key="row_key", carry=carry)
    return scores.select("row_key", F.col("_target").alias("label"), "comment_id", "comment", *extra, "logit")


def row_metrics(scored: DataFrame) -> DataFrame:
    """One row: n_rows, mean log loss and accuracy (null on no rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(log_loss_col("logit", "label")).alias("loss"),
        F.avg(correct_col("logit", "label")).alias("accuracy"),
    )


def cnn_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted loss and accuracy of the saved CNN on the test part."""
    return row_metrics(_scored_part(spark, data_dir, "cnn", "test"))


def lstm_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted loss and accuracy of the saved LSTM on the test part."""
    return row_metrics(_scored_part(spark, data_dir, "lstm", "test"))


def cnn_accuracy_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and mean log loss of the saved CNN on the test part, per forum.

    Shows whether the model's errors concentrate in a few subreddits, next to
    the same breakdown for naive Bayes.
    """
    scored = _scored_part(spark, data_dir, "cnn", "test", extra=("subreddit",))
    correct = correct_col("logit", "label")
    return (
        scored.groupBy("subreddit")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sum(correct).cast("long").alias("n_correct"),
            F.avg(log_loss_col("logit", "label")).alias("loss"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
    )


def batch_mean_metrics(scored: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Unweighted mean over batches of per-batch loss and accuracy."""
    per_batch = scored.groupBy(batch_col).agg(
        F.avg(log_loss_col("logit", "label")).alias("_loss"),
        F.avg(correct_col("logit", "label")).alias("_acc"),
    )
    return per_batch.agg(
        F.count(F.lit(1)).alias("n_batches"), F.avg("_loss").alias("loss"), F.avg("_acc").alias("accuracy")
    )


def cnn_batch_mean_metrics(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """The saved CNN on the validation part, averaged per length batch then over batches."""
    scored = _scored_part(spark, data_dir, "cnn", "valid")
    scored = scored.withColumn("n_tokens", F.size(whitespace_tokens("comment")).cast("int"))
    batched = length_batches(scored.select("row_key", "comment_id", "comment", "n_tokens", "label", "logit"),
                             "n_tokens", ["comment_id", "comment"], batch_size)
    return batch_mean_metrics(batched)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often naive Bayes and the saved CNN give an unlabelled comment the same label."""
    from wryspark.plans.naive_bayes import score_unlabeled

    nb = score_unlabeled(spark, data_dir).select("id", F.col("label").alias("nb"))
    cnn = cnn_scores(spark, data_dir).select("id", F.col("label").alias("cnn"))
    both = nb.join(cnn, "id")
    return both.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum((F.col("nb") == F.col("cnn")).cast("long")), F.lit(0)).alias("n_agree"),
        F.try_divide(F.sum((F.col("nb") == F.col("cnn")).cast("double")), F.count(F.lit(1)).cast("double")).alias(
            "agreement"
        ),
        F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias("n_nb_positive"),
        F.coalesce(F.sum("cnn"), F.lit(0)).cast("long").alias("n_cnn_positive"),
    )
