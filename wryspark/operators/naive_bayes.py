"""Multinomial naive Bayes as aggregates and joins.

Fit: ``log_prior(c) = ln(N_c / N)`` and
``log_prob(t, c) = ln((n_tc + alpha) / (n_c + alpha * V))`` where ``n_tc``
counts occurrences of vocabulary term ``t`` in class ``c``, ``n_c`` their
sum and ``V`` the vocabulary size. A document scores
``log_prior(c) + sum(count * log_prob(t, c))``; the higher score wins and a
tie goes to class 0. A document without known terms keeps its priors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryspark.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join

CLASSES = (0, 1)


@dataclass
class NaiveBayesModel:
    """A fitted model: the long table plus the few scalars scoring needs."""

    table: DataFrame  # label, term, term_id, log_prior, log_prob
    vocab_size: int
    log_priors: dict[int, float]

    def wide(self) -> DataFrame:
        """One row per term with the log probability of each class."""
        return self.table.groupBy("term").agg(
            *[F.max(F.when(F.col("label") == c, F.col("log_prob"))).alias(f"log_prob{c}") for c in CLASSES]
        )


def nb_fit(train: DataFrame, vocab: DataFrame, tokens: str = "tokens", alpha: float = 1.0) -> NaiveBayesModel:
    """Fit on ``train`` (label int, tokens) over ``vocab`` (term, term_id).

    Occurrences are counted per (label, token) first, so the join with the
    vocabulary sees one row per distinct pair instead of one per occurrence,
    and a frequent token cannot skew it.
    """
    class_rows = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(class_rows.values())
    vocab_size = vocab.count()
    log_priors = {c: _log_ratio(class_rows.get(c, 0), total) for c in CLASSES}

    pair_counts = (
        train.select("label", F.explode(tokens).alias("term"))
        .groupBy("label", "term")
        .agg(F.count(F.lit(1)).alias("n_tc"))
    )
    in_vocab = lookup_join(pair_counts, vocab.select("term"), on="term", how="left_semi", small_rows=vocab_size)
    in_vocab = in_vocab.checkpoint(eager=True)
    class_tokens = {
        r["label"]: r["n_c"] for r in in_vocab.groupBy("label").agg(F.sum("n_tc").alias("n_c")).collect()
    }

    if "term_id" not in vocab.columns:
        vocab = vocab.withColumn("term_id", F.lit(None).cast("int"))
    grid = vocab.select("term", "term_id", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("label"))
    table = grid.join(in_vocab, on=["label", "term"], how="left")
    denom = F.create_map(
        *[x for c in CLASSES for x in (F.lit(c), F.lit(float(class_tokens.get(c, 0)) + alpha * vocab_size))]
    )
    prior = F.create_map(*[x for c in CLASSES for x in (F.lit(c), F.lit(log_priors[c]))])
    table = table.select(
        F.col("label").cast("int").alias("label"),
        "term",
        F.col("term_id").cast("int").alias("term_id"),
        prior[F.col("label")].alias("log_prior"),
        F.log((F.coalesce(F.col("n_tc"), F.lit(0)).cast("double") + F.lit(alpha)) / denom[F.col("label")]).alias(
            "log_prob"
        ),
    )
    return NaiveBayesModel(table=table, vocab_size=vocab_size, log_priors=log_priors)


def _log_ratio(part: int, whole: int) -> float:
    import math

    if whole == 0 or part == 0:
        return float("-inf")
    return math.log(part / whole)


def nb_scores(
    docs: DataFrame,
    model: NaiveBayesModel,
    key: str,
    tokens: str = "tokens",
    carry: tuple[str, ...] = (),
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``score0``, ``score1`` and ``prediction`` per document.

    ``key`` must identify a document; ``carry`` columns ride along. Tokens
    are exploded with their document and joined to the per-term model; every
    occurrence of a document lives in one partition, so the partial
    aggregate collapses each document before the shuffle. Unknown tokens add
    nothing, and a document with none keeps its priors.
    """
    wide = model.wide()
    exploded = docs.select(key, *carry, F.explode_outer(tokens).alias("term"))
    joined = lookup_join(exploded, wide, on="term", how="left", small_rows=model.vocab_size,
                         max_broadcast_rows=max_broadcast_rows)
    sums = joined.groupBy(key, *carry).agg(
        *[F.sum(f"log_prob{c}").alias(f"_s{c}") for c in CLASSES]
    )
    out = sums.select(
        key,
        *carry,
        *[(F.lit(model.log_priors[c]) + F.coalesce(F.col(f"_s{c}"), F.lit(0.0))).alias(f"score{c}") for c in CLASSES],
    )
    return out.withColumn("prediction", (F.col("score1") > F.col("score0")).cast("int"))
