"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryspark.session import checkpoint_root


def _toward_least(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours (all larger ones, or the smaller ones and itself) to its least neighbour."""
    both = edges.select("a", "b") if only_smaller else edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = both.join(least, "a")
    if only_smaller:
        return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is connected with) for every node of ``a``-``b`` edges.

    Each round is written to the checkpoint folder, so a lost executor costs one round.
    Neighbours are never gathered: a hub is only a large key of a join.
    """
    checkpoint_root(edges.sparkSession)
    tidy = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = tidy.checkpoint(), None
    while True:
        now = state.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if now == before:
            break
        before = now
        large = _toward_least(state, only_smaller=False).distinct()
        state = _toward_least(large, only_smaller=True).where("a <> b").distinct().checkpoint()
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
