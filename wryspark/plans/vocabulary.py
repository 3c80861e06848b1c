"""Vocabulary, encoding and embedding jobs for the sequence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wryspark.functions.text import punct_tokens, whitespace_tokens, word_tokens
from wryspark.operators import vocab as V
from wryspark.operators.embeddings import embedding_matrix as align, lookup_vectors, random_embedding_matrix as randomized
from wryspark.operators.encode import doc_term_counts as long_counts, embed_sequences, encode_tokens
from wryspark.operators.splits import ratio_split
from wryspark.plans.common import labeled, materialize, one_row, row_keyed, three_way_parts, unlabeled
from wryspark.sources.reviews import read_review_files, review_corpus
from wryspark.sources.vectors import load_vectors

REVIEW_SEED = "1234"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'train' part of the three-way split, whitespace tokens of each comment."""
    parts = three_way_parts(spark, data_dir)
    return parts.filter(F.col("split") == "train").withColumn("tokens", whitespace_tokens("comment"))


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence vocabulary of the training part, written once and reused."""
    return materialize(V.sequence_vocabulary(training_rows(spark, data_dir)))


def count_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes terms in at least 2 labelled rows, numbered in code-point order."""
    rows = labeled(spark, data_dir).withColumn("tokens", word_tokens("comment"))
    return V.count_vocabulary(rows, min_df=2)


def sequence_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """'<unk>', '<pad>', then training tokens by frequency (no minimum, no cap)."""
    return training_vocabulary(spark, data_dir)


def label_vocabulary(spark: SparkSession, data_dir: str, order: str = "frequency") -> DataFrame:
    """Distinct training labels, most frequent first."""
    parts = three_way_parts(spark, data_dir).filter(F.col("split") == "train")
    return V.label_vocabulary(parts, order=order)


def review_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted reviews; train files split 70/30 into 'train' and 'valid', test kept."""
    corpus = review_corpus(read_review_files(spark, data_dir))
    train = ratio_split(corpus.filter(F.col("split") == "train").drop("split"), 0.7, REVIEW_SEED, "path")
    return train.unionByName(corpus.filter(F.col("split") == "test"))


def top_review_vocabulary(spark: SparkSession, data_dir: str, max_size: int = 25_000) -> DataFrame:
    """The ``max_size`` most frequent training-review tokens after the two specials."""
    train = review_parts(spark, data_dir).filter(F.col("split") == "train")
    return V.sequence_vocabulary(train.withColumn("tokens", punct_tokens("text")), max_size=max_size)


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(comment_id, term_id, n) for vocabulary terms of each labelled row."""
    rows = labeled(spark, data_dir).withColumn("tokens", word_tokens("comment"))
    vocab = materialize(V.count_vocabulary(rows, min_df=2))
    docs = row_keyed(rows)
    return long_counts(docs, vocab, key="row_key", carry=("comment_id",), vocab_rows=vocab.count()).drop("row_key")


def token_id_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of every labelled row as training-vocabulary ids (unknown 0)."""
    vocab = training_vocabulary(spark, data_dir)
    docs = row_keyed(labeled(spark, data_dir).withColumn("tokens", whitespace_tokens("comment")))
    out = encode_tokens(docs, vocab, key="row_key", carry=("comment_id",), vocab_rows=vocab.count())
    return out.select("comment_id", "token_ids")


def label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's label text and its numeric target from the label vocabulary."""
    vocab = label_vocabulary(spark, data_dir)
    rows = labeled(spark, data_dir).select("comment_id", F.col("label").cast("string").alias("label"))
    return rows.join(F.broadcast(vocab.select("label", "label_id")), on="label", how="left").select(
        "comment_id", "label", "label_id"
    )


def embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 100-value vector per training-vocabulary entry, zeros where none exists."""
    return align(training_vocabulary(spark, data_dir), load_vectors(spark, data_dir))


def random_embedding_matrix(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded standard normal starting vectors for every training-vocabulary entry."""
    return randomized(training_vocabulary(spark, data_dir), seed=seed)


def embedded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's token ids replaced by their embedding vectors, in order."""
    vocab = training_vocabulary(spark, data_dir)
    n_vocab = vocab.count()
    table = materialize(align(vocab, load_vectors(spark, data_dir)))
    docs = row_keyed(labeled(spark, data_dir).withColumn("tokens", whitespace_tokens("comment")))
    seqs = encode_tokens(docs, vocab, key="row_key", carry=("comment_id",), vocab_rows=n_vocab)
    return embed_sequences(seqs, table, key="comment_id")


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the training vocabulary and token stream that has word vectors."""
    vocab = training_vocabulary(spark, data_dir).filter(~F.col("token").isin(*V.SPECIALS))
    vectors = load_vectors(spark, data_dir)
    flagged = lookup_vectors(vocab, vectors, "token", "exact")
    flagged = lookup_vectors(flagged.withColumn("_lower", F.lower("token")), vectors, "_lower", "lower")
    return flagged.agg(
        F.count(F.lit(1)).alias("vocab_size"),
        F.coalesce(F.sum(F.col("exact").cast("long")), F.lit(0)).alias("n_exact"),
        F.coalesce(F.sum((~F.col("exact") & F.col("lower")).cast("long")), F.lit(0)).alias("n_lower_only"),
        F.try_divide(
            F.sum(F.when(F.col("exact"), F.col("freq")).otherwise(0)).cast("double"), F.sum("freq").cast("double")
        ).alias("occurrence_share"),
    )


def top_oov_tokens(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent training tokens without a vector, and whether their lower case has one.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus a merge of
    k rows per partition.
    """
    counts = V.corpus_unigrams(training_rows(spark, data_dir))
    vectors = load_vectors(spark, data_dir)
    oov = counts.join(vectors.select("token"), on="token", how="left_anti")
    top = oov.orderBy(F.desc("freq"), F.asc("token")).limit(k)
    flagged = lookup_vectors(top.withColumn("_lower", F.lower("token")), vectors, "_lower", "has_lower_vector")
    ranked = flagged.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("freq"), F.asc("token"))))
    return ranked.select(F.col("rank").cast("int"), "token", "freq", "has_lower_vector")


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: split sizes, unlabelled count, vocabulary size and vector table shape."""
    parts = three_way_parts(spark, data_dir)
    sizes = parts.groupBy().agg(
        *[F.sum((F.col("split") == s).cast("long")).alias(f"n_{s}") for s in ("train", "valid", "test")]
    )
    n_unlabeled = unlabeled(spark, data_dir).agg(F.count(F.lit(1)).alias("n_unlabeled"))
    vocab = training_vocabulary(spark, data_dir)
    vectors = load_vectors(spark, data_dir)
    vocab_size = vocab.agg(F.count(F.lit(1)).alias("vocab_size"))
    n_vectors = vectors.agg(F.count(F.lit(1)).alias("n_vectors"))
    covered = (
        vocab.filter(~F.col("token").isin(*V.SPECIALS))
        .join(vectors.select("token"), on="token", how="left_semi")
        .agg(F.count(F.lit(1)).alias("n_covered"))
    )
    return one_row(sizes, n_unlabeled, vocab_size, n_vectors, covered).select(
        F.coalesce("n_train", F.lit(0)).alias("n_train"),
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "n_unlabeled",
        "vocab_size",
        "n_vectors",
        F.lit(100).alias("vector_dim"),
        "n_covered",
    )
