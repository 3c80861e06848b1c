"""Vocabularies: term tables built with aggregates and numbered by global rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryspark.operators.ranking import global_rank

UNK = "<unk>"
PAD = "<pad>"
SPECIALS = (UNK, PAD)


def corpus_unigrams(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Every token with its number of occurrences (token, freq).

    ``groupBy().count()`` combines map-side, so a very frequent token costs
    one row per partition in the shuffle, not one per occurrence.
    """
    return (
        df.select(F.explode(tokens).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def document_frequency(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(term, doc_freq): rows containing each term at least once; repeated rows count again."""
    return (
        df.select(F.explode(F.array_distinct(tokens)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )


def count_vocabulary(df: DataFrame, tokens: str = "tokens", min_df: int = 2, numbered: bool = True) -> DataFrame:
    """Terms in at least ``min_df`` rows, numbered from 0 in code-point order (no size cap).

    Without ``numbered`` the term ids are left out, which spares the global
    ranking when only membership matters (fitting and scoring).
    """
    kept = document_frequency(df, tokens).filter(F.col("doc_freq") >= min_df)
    if not numbered:
        return kept
    ranked = global_rank(kept, ["term"], rank_col="_r")
    return ranked.select("term", (F.col("_r") - 1).cast("int").alias("term_id"), "doc_freq")


def sequence_vocabulary(df: DataFrame, tokens: str = "tokens", max_size: int | None = None) -> DataFrame:
    """'<unk>'=0 and '<pad>'=1, then tokens by frequency descending, token ascending.

    Text tokens equal to a special are not listed again. With ``max_size``,
    only that many tokens follow the specials (a top-k vocabulary).
    """
    counts = corpus_unigrams(df, tokens).filter(~F.col("token").isin(*SPECIALS))
    ranked = global_rank(counts, [F.desc("freq"), "token"], rank_col="_r")
    if max_size is not None:
        ranked = ranked.filter(F.col("_r") <= max_size)
    body = ranked.select("token", (F.col("_r") + 1).cast("int").alias("token_id"), "freq")
    spark = df.sparkSession
    specials = spark.createDataFrame(
        [(tok, i, 0) for i, tok in enumerate(SPECIALS)], "token string, token_id int, freq long"
    )
    return specials.unionByName(body)


def label_vocabulary(df: DataFrame, label: str = "label", order: str = "frequency") -> DataFrame:
    """Distinct labels numbered from 0: most frequent first (ties by label), or by value.

    The distinct labels are few, so the numbering window runs over a tiny
    aggregated table.
    """
    counts = df.groupBy(F.col(label).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("freq"))
    if order == "frequency":
        ranked = global_rank(counts, [F.desc("freq"), "label"], rank_col="_r")
    elif order == "value":
        ranked = global_rank(counts, ["label"], rank_col="_r")
    else:
        raise ValueError(f"order must be 'frequency' or 'value', not {order!r}")
    return ranked.select("label", (F.col("_r") - 1).cast("int").alias("label_id"), "freq")
