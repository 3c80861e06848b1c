"""Naive Bayes jobs: holdout evaluation, model table, scoring and submissions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wryspark.functions.text import fill_missing_text
from wryspark.operators.labeler import comment_labeler
from wryspark.operators.naive_bayes import NaiveBayesModel, nb_fit, nb_scores
from wryspark.operators.vocab import count_vocabulary
from wryspark.plans.common import (
    holdout_parts,
    labeled,
    materialize,
    row_keyed,
    stop_words_or_none,
    unlabeled,
    with_word_tokens,
)
from wryspark.session import fresh_dir
from wryspark.sources.comments import first_replies, labeled_rows, read_unlabeled_comments
from wryspark.sources.submission import read_submission, write_submission
from wryspark.sources.tsv import read_tsv, with_positions


def _holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    stop_words: bool = False,
    vocab_scope: str = "all",
) -> tuple[DataFrame, NaiveBayesModel, int]:
    """Score the 25% holdout; returns (predictions, model, n_train)."""
    words = stop_words_or_none(spark, data_dir, stop_words)
    # Tokenized once and written: the vocabulary, the fit and the scoring all read these rows.
    tokenized = with_word_tokens(holdout_parts(spark, data_dir), words)
    parts = materialize(tokenized.select("split", "label", "subreddit", "tokens"))
    train = parts.filter(F.col("split") == "train")
    if vocab_scope == "all":
        vocab_rows = parts
    elif vocab_scope == "train":
        vocab_rows = train
    else:
        raise ValueError("vocab_scope must be 'all' or 'train'")
    vocab = materialize(count_vocabulary(vocab_rows, min_df=2, numbered=False))
    model = nb_fit(train, vocab)
    test = row_keyed(parts.filter(F.col("split") == "test"))
    scored = nb_scores(test, model, key="row_key", carry=("label", "subreddit"))
    n_train = train.count()
    return scored, model, n_train


def _accuracy_row(scored: DataFrame, model: NaiveBayesModel, n_train: int) -> DataFrame:
    correct = (F.col("prediction") == F.col("label")).cast("long")
    return scored.agg(
        F.lit(model.vocab_size).cast("long").alias("vocab_size"),
        F.lit(n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_holdout"),
        F.coalesce(F.sum(correct), F.lit(0)).cast("long").alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_holdout")))


def nb_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of unigram naive Bayes on a 25% holdout (vocabulary from all labelled rows)."""
    return _accuracy_row(*_holdout_predictions(spark, data_dir))


def nb_holdout_accuracy_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout accuracy with stop words dropped before the vocabulary is built."""
    return _accuracy_row(*_holdout_predictions(spark, data_dir, stop_words=True))


def nb_holdout_accuracy_train_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout accuracy with a vocabulary fitted on training rows only."""
    return _accuracy_row(*_holdout_predictions(spark, data_dir, vocab_scope="train"))


def nb_holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout counts per (true label, predicted label), zero cells included."""
    scored, _, _ = _holdout_predictions(spark, data_dir)
    cells = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    return grid.join(cells, on=["label", "prediction"], how="left").select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def nb_accuracy_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy per forum, exposing skew across subreddits."""
    scored, _, _ = _holdout_predictions(spark, data_dir)
    correct = (F.col("prediction") == F.col("label")).cast("long")
    return (
        scored.groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("n_holdout"), F.sum(correct).alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_holdout"))
    )


def fit_full_model(
    spark: SparkSession, data_dir: str, stop_words: bool = False, numbered: bool = False
) -> tuple[NaiveBayesModel, list | None]:
    """Naive Bayes fitted on every valid labelled row."""
    words = stop_words_or_none(spark, data_dir, stop_words)
    return fit_on(with_word_tokens(labeled(spark, data_dir), words), numbered), words


def fit_on(rows: DataFrame, numbered: bool = False) -> NaiveBayesModel:
    """The model of ``rows`` (label, tokens) over the terms found in at least two of them."""
    model = nb_fit(rows, materialize(count_vocabulary(rows, min_df=2, numbered=numbered)))
    model.table = materialize(model.table)
    return model


def nb_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model table (label, term, term_id, log_prior, log_prob), saved as Parquet and read back."""
    model, _ = fit_full_model(spark, data_dir, numbered=True)
    path = out_dir or fresh_dir(spark, "nb_model")
    model.table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def score_unlabeled(spark: SparkSession, data_dir: str, stop_words: bool = False) -> DataFrame:
    """(id, score0, score1, label) for every distinct unlabelled comment."""
    model, words = fit_full_model(spark, data_dir, stop_words)
    docs = with_word_tokens(unlabeled(spark, data_dir), words)
    scored = nb_scores(docs, model, key="id")
    return scored.select("id", "score0", "score1", F.col("prediction").alias("label"))


def nb_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both class log scores and the decision for every unlabelled comment."""
    return score_unlabeled(spark, data_dir)


def _submission(spark: SparkSession, data_dir: str, stop_words: bool, out_dir: str | None) -> DataFrame:
    pred = score_unlabeled(spark, data_dir, stop_words).select("id", "label")
    path = out_dir or fresh_dir(spark, "nb_submission")
    write_submission(pred, path)
    return read_submission(spark, path)


def nb_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit on all labelled rows, label every unlabelled comment, write id,label CSV."""
    return _submission(spark, data_dir, False, out_dir)


def nb_submission_stopwords(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The submission with stop words dropped on both sides."""
    return _submission(spark, data_dir, True, out_dir)


def label_tsv(spark: SparkSession, labeled_path: str, unlabeled_path: str, out_dir: str | None = None) -> DataFrame:
    """Fit on one TSV file or folder and label another; ids are the row positions of the second.

    The first needs the columns ``label`` and ``comment``, the second ``comment``. Rows whose
    label is not 0 or 1 are left out. Writes id,label CSV and returns what it says.
    """
    known = labeled_rows(read_tsv(spark, labeled_path, "label string, comment string"))
    model = fit_on(materialize(with_word_tokens(known).select("label", "tokens")))
    rows = with_positions(read_tsv(spark, unlabeled_path, "comment string", source=True))
    rows = rows.withColumn("comment", fill_missing_text("comment"))
    labels = nb_scores(with_word_tokens(rows), model, key="id").select("id", F.col("prediction").alias("label"))
    path = out_dir or fresh_dir(spark, "tsv_submission")
    write_submission(labels, path)
    return read_submission(spark, path)


def saved_labeler_replies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(id, label, parent_label): whether each unlabelled comment and the one it answers are ironic.

    The labeller is saved with its text steps and restored in a new session, which reads
    nothing else but the comments to label.
    """
    path = out_dir or fresh_dir(spark, "labeler")
    comment_labeler().fit(labeled(spark, data_dir)).save(path)
    later = spark.newSession()
    restored = PipelineModel.read().session(later).load(path)
    replies = first_replies(read_unlabeled_comments(later, data_dir))
    each = F.explode(F.array(F.struct(F.lit(False).alias("parent"), "comment"), F.struct(F.lit(True).alias("parent"), F.col("parent_comment").alias("comment"))))
    judged = restored.transform(replies.select("id", each.alias("text")).select("id", "text.*"))
    own = lambda parent: F.max(F.when(F.col("parent") == parent, F.col("prediction")))
    return judged.groupBy("id").agg(own(False).alias("label"), own(True).alias("parent_label"))


def nb_top_terms_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k terms with the largest log-probability ratio for each class.

    Each class ranks the whole vocabulary, of which only k terms a task are shuffled.
    """
    model, _ = fit_full_model(spark, data_dir)
    wide = model.wide()
    per_class = wide.select(
        "term",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("label"), (F.col("log_prob0") - F.col("log_prob1")).alias("log_ratio")),
                F.struct(F.lit(1).alias("label"), (F.col("log_prob1") - F.col("log_prob0")).alias("log_ratio")),
            )
        ).alias("s"),
    ).select(F.col("s.label").alias("label"), "term", F.col("s.log_ratio").alias("log_ratio"))
    return top_k_per_group(per_class, "label", [F.desc("log_ratio"), F.asc("term")], k)


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Exact top-k rows per group; Spark keeps each task's first k rows before the shuffle."""
    final = Window.partitionBy(group).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(final))
        .filter(F.col(rank_col) <= k)
        .select(group, F.col(rank_col).cast("int").alias(rank_col), *[c for c in df.columns if c != group])
    )
