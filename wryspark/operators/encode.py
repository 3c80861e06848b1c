"""Turning tokens into ids, counts and vectors with lookup joins.

Each document is exploded to one row per token position, joined to its
lookup table and regrouped by document. All positions of a document come
from one input row and so sit in one partition: the partial aggregate
rebuilds the document before the shuffle, which then moves one row per
document, not one per token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField

from wryspark.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from wryspark.operators.vector_groups import map_vectors
from wryspark.session import write_plainly

# A 100-float vector row is ~400 bytes: keep broadcast vector tables near 100 MB.
VECTOR_BROADCAST_ROWS = 250_000


def _ordered_values(collected: str, value: str):
    """Sort collected (pos, value) structs by position and keep the values."""
    present = F.filter(F.col(collected), lambda s: s["pos"].isNotNull())
    return F.transform(F.array_sort(present), lambda s: s[value])


def encode_tokens(
    docs: DataFrame,
    vocab: DataFrame,
    key: str,
    tokens: str = "tokens",
    carry: tuple[str, ...] = (),
    unknown_id: int = 0,
    vocab_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """(key, *carry, token_ids): each token's id in order; unknown tokens get ``unknown_id``.

    ``vocab`` has (token, token_id); ``key`` identifies a document.
    """
    exploded = docs.select(key, *carry, F.posexplode_outer(tokens).alias("pos", "token"))
    joined = lookup_join(
        exploded, vocab.select("token", "token_id"), on="token", how="left",
        small_rows=vocab_rows, max_broadcast_rows=max_broadcast_rows,
    )
    with_id = joined.withColumn(
        "token_id", F.when(F.col("pos").isNull(), F.lit(None)).otherwise(F.coalesce("token_id", F.lit(unknown_id)))
    )
    grouped = with_id.groupBy(key, *carry).agg(
        F.collect_list(F.struct(F.col("pos"), F.col("token_id").cast("int").alias("token_id"))).alias("_c")
    )
    return grouped.select(key, *carry, _ordered_values("_c", "token_id").alias("token_ids"))


def doc_term_counts(
    docs: DataFrame,
    vocab: DataFrame,
    key: str,
    tokens: str = "tokens",
    carry: tuple[str, ...] = (),
    vocab_rows: int | None = None,
) -> DataFrame:
    """Long-form counts (key, *carry, term_id, n) of vocabulary terms per document.

    Occurrences are counted per (document, term) before the join, so the join
    sees each term at most once per document.
    """
    counts = (
        docs.select(key, *carry, F.explode(tokens).alias("term"))
        .groupBy(key, *carry, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = lookup_join(counts, vocab.select("term", "term_id"), on="term", how="inner", small_rows=vocab_rows)
    return joined.select(key, *carry, "term_id", "n")


def _nested(vectors: np.ndarray, lengths: np.ndarray) -> list:
    """One column: each row's list of vectors."""
    ends = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    lists = pa.ListArray.from_arrays(ends, pa.array(vectors.astype(np.float32).ravel()))
    return [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), lists)]


def embed_sequences(
    seqs: DataFrame, table: DataFrame, key: str, ids: str = "token_ids", carry: tuple[str, ...] = ()
) -> DataFrame:
    """(key, *carry, embedded): the vector of each id, in order; zeros for an id that ``table`` lacks.

    Parquet's dictionary of numbers takes many times longer than the vectors themselves, so the
    session is set to write a column ``embedded`` of vector lists plainly.
    """
    write_plainly(seqs.sparkSession, "embedded.list.element.list.element")
    some = table.select(F.size("vector")).first()
    zeros = np.zeros(some[0] if some else 0, dtype=np.float32)
    field = StructField("embedded", ArrayType(ArrayType(FloatType())))
    return map_vectors(seqs.select(key, *carry, ids), table.select("token_id", "vector"), ids, zeros, _nested, [field])


def drop_listed_tokens(df: DataFrame, words: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``df`` with tokens found in ``words`` (one column ``word``) removed, order and repeats kept.

    The join form of ``functions.text.remove_words`` for a word list too long
    to travel as a literal. Each row is exploded by position, the tokens are
    flagged by a checked lookup join and the row is rebuilt by one regroup
    that carries its other columns along, so no join back is needed. A null
    token list stays null.
    """
    others = [c for c in df.columns if c != tokens]
    keyed = df.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(*others).alias("_cols"),
        F.col(tokens).isNull().alias("_null"),
        tokens,
    )
    exploded = keyed.select("_row", "_cols", "_null", F.posexplode_outer(tokens).alias("pos", "_tok"))
    listed = words.select(F.col("word").alias("_tok")).distinct().withColumn("_listed", F.lit(True))
    flagged = lookup_join(exploded, listed, on="_tok", how="left")
    kept = F.when(F.col("_listed").isNull(), F.struct("pos", F.col("_tok").alias("token")))
    grouped = flagged.groupBy("_row").agg(
        F.first("_cols").alias("_cols"), F.first("_null").alias("_null"), F.collect_list(kept).alias("_c")
    )
    rebuilt = F.when(~F.col("_null"), _ordered_values("_c", "token"))
    return grouped.select(*[F.col(f"_cols.{c}").alias(c) for c in others], rebuilt.alias(tokens)).select(*df.columns)
