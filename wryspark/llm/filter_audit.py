"""How a chain of filters interacts: what each one removes, in every order they could run.

A text's failures are a bit mask, so a corpus comes down to a small table of cells: how many
documents of a part (here, a language) have which mask. Every cell is then folded over all
orders of the filters with higher-order functions, and the results are summed elementwise.
The texts are read once, and the orders cost nothing for each document.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wryspark.llm.quality import words_of
from wryspark.llm.texts import read_table

COPY_BIT = 1 << 4
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself."""

    def judge(words: Column) -> Column:
        failures = [
            F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
            text.rlike("[#$%&*|]"),
        ]
        return sum(F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures))

    # transform over a one-element array names the words, so that the text is split once.
    return F.get(F.transform(F.array(words_of(text)), judge), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``n`` documents for each ``part``, ``mask`` of failures, ``good`` and ``toxic`` label.

    Bit i of the mask stands for the i-th filter. ``COPY_BIT`` marks a copy: a text that a
    document with a smaller ``doc_id`` has too. Copies are combined before they are shuffled,
    so a text that fills a third of the table costs a few rows a task.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    own = F.coalesce(docs[f"`{part}`"], F.lit("")).alias("part")
    masked = docs.select("doc_id", own, F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("mask"))
    is_one = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(name)
    known = labels.groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    flags = [F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    kinds = ["digest", "part", "mask", "good", "toxic"]
    # Repeated rows of one document count together, so that all of them are its first copy.
    rows = masked.join(known, "doc_id", "left").select("doc_id", "digest", "part", "mask", *flags).groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
    has_id = F.col("doc_id").isNotNull().alias("has_id")
    groups = rows.groupBy(*kinds, has_id).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    least = F.min(F.when(F.col("has_id"), F.col("first.doc_id"))).over(Window.partitionBy("digest"))
    first = F.when(~F.col("has_id"), F.col("n")).when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    split = groups.withColumn("firsts", first).select(
        "part", "good", "toxic",
        F.explode(F.array(F.struct("mask", F.col("firsts").alias("n")), F.struct((F.col("mask") + COPY_BIT).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))).alias("cell"),
    )
    return split.where("cell.n > 0").groupBy("part", "cell.mask", "good", "toxic").agg(F.sum("cell.n").alias("n"))


def fold_orders(cells: DataFrame, filters: str) -> DataFrame:
    """``part``, ``filter_order``, ``step`` and what the filter at that step does to the part.

    There are n! orders of n filters, so this suits a handful of them.
    """
    orders = ["".join(order) for order in permutations(filters)]
    bits = F.lit([[1 << filters.index(name) for name in order] for order in orders])
    steps = f"array<struct<bit:int,{','.join(f'{m}:bigint' for m in MEASURES)}>>"

    def step(state: Column, bit: Column) -> Column:
        fails = F.col("mask").bitwiseAND(bit) != 0
        gone = state["gone"] | fails
        taken = ~state["gone"] & fails
        measured = {
            "kept": ~gone,
            "removed": taken,
            "redundant": state["gone"] & fails,
            "unique_fails": F.col("mask") == bit,
            "good_lost": taken & F.col("good"),
            "toxic_lost": taken & F.col("toxic"),
        }
        weighted = [F.when(measured[m], F.col("n")).otherwise(0).cast("bigint").alias(m) for m in MEASURES]
        return F.struct(gone.alias("gone"), F.concat(state["steps"], F.array(F.struct(bit.cast("int").alias("bit"), *weighted))).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(steps).alias("steps"))
    folded = F.flatten(F.transform(bits, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))
    each = cells.select("part", F.posexplode(folded).alias("at", "of"))
    sums = each.groupBy("part", "at", "of.bit").agg(*(F.sum(f"of.{m}").alias(m) for m in MEASURES))
    name = F.get(F.lit(orders), F.floor(F.col("at") / len(filters)).cast("int")).alias("filter_order")
    total = F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley")
    return sums.select("part", name, (F.col("at") % len(filters) + 1).cast("int").alias("step"), *MEASURES, total)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five filters over all documents in all 120 orders, for each language.

    A null language is the part '', a null text is empty. A document without an id is never a
    copy and makes none. ``shapley`` is what a filter removes over all orders together. An
    empty table has no parts.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    cells = mask_cells(docs, read_table(spark, data_dir, "labels"))
    return fold_orders(cells, "ABCDE")
