"""Other classifiers on the naive Bayes counts: a linear SVM of pyspark.ml and a decision tree for sparse counts."""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wryspark.operators.count_tree import fit_count_tree
from wryspark.operators.encode import doc_term_counts
from wryspark.operators.naive_bayes import nb_fit, nb_scores
from wryspark.operators.vocab import count_vocabulary
from wryspark.plans.common import holdout_parts, materialize, row_keyed, with_word_tokens
from wryspark.session import fresh_dir


def count_vectors(docs: DataFrame, vocab: DataFrame, key: str, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(key, *carry, features): each document's term counts, as plain columns and as sparse ``pyspark.ml`` vectors.

    Written once as the columns that a vector is stored as (``indices`` and ``values`` among them)
    and read back in both forms, so neither the vocabulary nor the documents pass through Python or
    the driver. Documents without a known term have an empty vector.
    """
    spark, size = docs.sparkSession, vocab.count()
    found = doc_term_counts(docs, vocab, key=key, vocab_rows=size)
    entries = found.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("term_id", F.col("n").cast("double").alias("n")))).alias("entries"))
    rows = docs.select(key, *carry).join(entries, key, "left")
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).cast("int").alias("size"),
        F.coalesce(F.col("entries.term_id"), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("entries.n"), F.array().cast("array<double>")).alias("values"),
    )
    path = fresh_dir(spark, "count_vectors")
    rows.select(key, *carry, vector.alias("features")).write.parquet(path)
    as_vectors = StructType([*rows.select(key, *carry).schema, StructField("features", VectorUDT())])
    return spark.read.parquet(path), spark.read.schema(as_vectors).parquet(path)


def classification_report(predictions: DataFrame, classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Support, precision, recall and F1 of each class, and the accuracy, for each ``model``.

    ``predictions`` has ``model``, ``label`` and ``prediction``. A ratio without anything to
    divide by is 0.
    """
    cells = predictions.groupBy("model", "label", "prediction").agg(F.count("*").alias("n"))
    each = F.explode(F.array(*map(F.lit, classes))).alias("class")
    count = lambda condition, name: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
    actual, predicted = F.col("label") == F.col("class"), F.col("prediction") == F.col("class")
    sums = cells.select("*", each).groupBy("model", "class").agg(
        count(actual, "support"), count(predicted, "predicted"), count(actual & predicted, "hits"), count(F.col("label") == F.col("prediction"), "right"), F.sum("n").alias("total")
    )
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return sums.select(
        "model",
        F.col("class").alias("label"),
        "support",
        ratio("hits", "predicted").alias("precision"),
        ratio("hits", "support").alias("recall"),
        ratio(2 * F.col("hits"), F.col("support") + F.col("predicted")).alias("f1"),
        ratio("right", "total").alias("accuracy"),
    )


def classifier_comparison(spark: SparkSession, data_dir: str, svm_steps: int = 50, tree_depth: int = 5) -> DataFrame:
    """Naive Bayes, a linear SVM and a decision tree on the same counts, each with its report on the 25% holdout."""
    tokenized = with_word_tokens(holdout_parts(spark, data_dir)).select("split", "label", "tokens")
    parts = materialize(row_keyed(tokenized))
    vocab = materialize(count_vocabulary(parts))
    is_test = F.col("split") == "test"
    bayes = nb_scores(parts.where(is_test), nb_fit(parts.where(~is_test), vocab), key="row_key", carry=("label",))
    found = bayes.select(F.lit("naive_bayes").alias("model"), "label", "prediction")
    counts, vectors = count_vectors(parts, vocab, "row_key", ("split", "label"))
    svm = LinearSVC(maxIter=svm_steps, regParam=0.01).fit(vectors.where(~is_test)).transform(vectors.where(is_test))
    tree = fit_count_tree(counts.where(~is_test), tree_depth)
    labelled = {
        "linear_svm": svm.select("label", F.col("prediction").cast("int").alias("prediction")),
        "decision_tree": counts.where(is_test).select("label", tree.predict().alias("prediction")),
    }
    for name, rows in labelled.items():
        found = found.unionByName(rows.withColumn("model", F.lit(name)))
    return classification_report(found)
