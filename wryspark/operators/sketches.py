"""Approximate answers with bounded error and bounded memory.

- distinct counts: HyperLogLog++ (``approx_count_distinct``);
- quantiles: Greenwald-Khanna (``percentile_approx``);
- heavy hitters: a Misra-Gries summary per partition, merged by summing.
  Each partition keeps at most ``1/error`` counters, so the shuffle moves a
  bounded number of rows per partition however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wryspark.session import checkpoint_root, ship_package


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` count per ``group`` (relative std. deviation ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd=rsd).alias("distinct_values"))


def approx_quantiles(df: DataFrame, value: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """(q, value_q) rows; rank error at most n / accuracy, and every value occurs in the data."""
    est = df.agg(F.percentile_approx(value, qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return est.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.v").alias("value_q"))


def _misra_gries(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep the ``capacity`` largest counters, each lowered by the next count.

    Lowering by the (capacity+1)-th count keeps the Misra-Gries guarantee:
    every estimate is at most the true count and at least the true count
    minus (partition size) / (capacity + 1).
    """
    if len(counts) <= capacity:
        return counts
    top = counts.nlargest(capacity + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:-1] - cut
    return kept[kept > 0]


def heavy_hitters(tokens: DataFrame, token_col: str, support: float, error: float) -> DataFrame:
    """(token, est_freq) for tokens above ``support`` of all occurrences.

    Guarantees: every token with frequency above ``support * N`` is reported,
    none below ``(support - error) * N``, and each estimate lies in
    ``[freq - error * N, freq]``.
    """
    capacity = int(np.ceil(1.0 / error))
    schema = StructType([StructField("token", StringType()), StructField("est", LongType()), StructField("n", LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            col = batch[token_col].dropna()
            seen += len(col)
            acc = acc.add(col.value_counts(), fill_value=0).astype("int64")
            if len(acc) > 4 * capacity:
                acc = _misra_gries(acc, capacity)
        acc = _misra_gries(acc, capacity)
        out = pd.DataFrame({"token": acc.index.astype(str), "est": acc.to_numpy(dtype="int64"), "n": 0})
        # One extra row carries the partition's occurrence count.
        total = pd.DataFrame({"token": [None], "est": [0], "n": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    # The summaries are small (at most capacity + 1 rows per partition); write
    # them once so the total and the merge read the same result.
    checkpoint_root(tokens.sparkSession)
    ship_package(tokens.sparkSession)
    partial = tokens.select(token_col).mapInPandas(summarize, schema).checkpoint(eager=True)
    total = partial.agg(F.sum("n")).first()[0] or 0
    merged = partial.filter(F.col("token").isNotNull()).groupBy("token").agg(F.sum("est").alias("est_freq"))
    # Report est >= (support - error) * N, compared in exact decimal arithmetic.
    threshold = F.lit(str(round(support - error, 10))).cast("decimal(12,10)") * F.lit(int(total)).cast("decimal(20,0)")
    return merged.filter(F.col("est_freq").cast("decimal(20,0)") >= threshold).select(
        "token", F.col("est_freq").cast("long")
    )
