"""Computing on the word vectors of token lists without sending a vector for every token.

Rows are dealt to groups of about ``GROUP_TOKENS`` tokens. Each distinct token of a group is
joined to its vector once, and the group's task gets these vectors first, as a dictionary, and
then the group's rows. A frequent token thus costs one row for each group, in the join as well
as in the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wryspark.session import checkpoint_root, ship_package

# Even if all are different, their vectors of 100 floats take no more than 200 MB.
GROUP_TOKENS = 500_000


def token_chunks(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Consecutive (start, stop) row ranges holding at most ``budget`` tokens (one row at least)."""
    start = 0
    while start < len(sizes):
        stop, used = start, 0
        while stop < len(sizes) and (stop == start or used + sizes[stop] <= budget):
            used += sizes[stop]
            stop += 1
        yield start, stop
        start = stop


def map_vectors(
    docs: DataFrame,
    table: DataFrame,
    tokens: str,
    missing: np.ndarray,
    compute: Callable[[np.ndarray, np.ndarray], list],
    fields: list[StructField],
    chunk_tokens: int = 200_000,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """The columns of ``docs`` but ``tokens``, and the ``fields`` that ``compute`` makes of their vectors.

    ``table`` has the tokens, or their ids, in its first column and ``vector``. ``compute``
    gets the vectors of several rows' tokens, one below the other, and the number of tokens of
    each row; it returns a column for each field. Tokens that the table lacks have the vector
    ``missing``; a row without a token list has no tokens.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    kept = [c for c in docs.columns if c != tokens]
    # Written once: both sides of the union must see the same rows in the same groups.
    rows = docs.select(
        F.xxhash64(F.monotonically_increasing_id()).alias("hash"),
        F.struct(F.lit(True).alias("_row"), *kept).alias("kept"),
        F.col(tokens).alias("tokens"),
    ).checkpoint()
    total = rows.agg(F.sum(F.size("tokens").cast("long"))).first()[0] or 0
    groups = max(total // group_tokens + 1, spark.sparkContext.defaultParallelism)
    rows = rows.select(F.pmod("hash", F.lit(groups)).alias("group"), "kept", "tokens")
    vectors = table.select(F.col(table.columns[0]).alias("token"), "vector")
    needed = rows.select("group", F.explode(F.array_distinct("tokens")).alias("token")).distinct()
    both = needed.join(vectors, "token").unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("group").sortWithinPartitions("group", F.col("kept").isNotNull())
    schema = StructType([docs.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, words, found = None, [], [missing[None]]
        for batch in batches:
            of_group = batch["group"].to_numpy()
            is_row = batch["kept"].is_valid().to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(of_group) != 0) | (np.diff(is_row.astype(np.int8)) != 0)) + 1
            for start, stop in pairwise([0, *changes.tolist(), len(of_group)]):
                if stop > start and of_group[start] != group:
                    group, words, found = of_group[start], [], [missing[None]]
                part = batch.slice(start, stop - start)
                if stop > start and not is_row[start]:
                    words.append(part["token"])
                    found.insert(-1, part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(missing)))
                    continue
                # One dictionary for the group: its words in order, the missing vector last.
                if len(found) > 1:
                    words, found = [pa.concat_arrays(words)], [np.concatenate(found)]
                elif not words:
                    words = [part["token"].slice(0, 0)]
                sizes = pc.fill_null(pc.list_value_length(part["tokens"]), 0).to_numpy()
                for first, last in token_chunks(sizes, chunk_tokens):
                    chunk = part.slice(first, last - first)
                    places = pc.fill_null(pc.index_in(chunk["tokens"].flatten(), value_set=words[0]), -1).to_numpy()
                    columns = compute(found[0][places], sizes[first:last].astype(np.int64))
                    yield pa.RecordBatch.from_arrays([*chunk["kept"].flatten()[1:], *map(pa.array, columns)], schema.names)

    return ordered.mapInArrow(run, schema)
