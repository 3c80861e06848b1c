"""Mix sources to target weights by Poisson replication, in DataFrame expressions only.

Every document is repeated a random number of times whose mean is its source's repetition
rate: the size the source should have in the mixture over the size it has. The number is the
inverse of the Poisson distribution at a hash of the seed and the document, so a rerun, a
lost executor or another partitioning gives the same mixture. The copies are then dealt to
partitions and sorted by another hash, which shuffles them globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.llm.texts import read_table
from wryspark.operators.joins import lookup_join


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... repetitions, to beyond double precision."""
    top = F.ceil(rate + 10 * F.sqrt(rate) + 12).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log))).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), top), start, add, lambda s: s["steps"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """``source``, its ``size`` in bytes and its ``rate``, for ``epochs`` times the size of ``docs``.

    Without ``weights``, a source's share is its own share to the power ``flatten``. A source
    missing from ``weights`` is left out. A null source is the source ''.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size")
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(size)
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        given = F.create_map(*(F.lit(x) for name, weight in weights.items() for x in (name, float(weight)))) if weights else F.lit(None).cast("map<string,double>")
        weighted = sizes.withColumn("weight", F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0)))
    total = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    budget = epochs * (total["size"] or 0.0) / (total["weight"] or 1.0)
    return weighted.select("source", "size", (F.lit(budget) * F.col("weight") / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """``doc`` (all columns of ``docs``) and ``copy`` (from 1) of the mixture, in random order.

    Documents with null or empty texts are drawn like others. Repeated rows get equal
    numbers of copies. An empty table gives an empty mixture.
    """
    rates = repetition_rates(docs, weights, flatten, epochs).select(F.col("source").alias("mixed"), poisson_steps(F.col("rate")).alias("steps"))
    packed = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"),
        F.coalesce(docs["source"], F.lit("")).alias("mixed"),
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("draw"),
    )
    point = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    times = F.size(F.filter("steps", lambda step: point >= step)).alias("times")
    counted = lookup_join(packed, rates, "mixed", max_broadcast_rows=100_000).select("doc", "draw", times).where("times > 0")
    copies = counted.select("doc", F.explode(F.sequence(F.lit(1), "times")).alias("copy"), "draw")
    place = F.xxhash64(F.lit(seed + 1), "draw", "copy")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("doc", "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that large sources lose and small ones gain weight.

    ``copy`` numbers a document's repetitions and replaces a column of that name.
    """
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc.*", F.col("copy").alias("_copy")).drop("copy").withColumnRenamed("_copy", "copy")
