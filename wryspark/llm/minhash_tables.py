"""Near-duplicate documents from MinHash tables whose keys are pairs of smaller keys.

Two small collections of keys are made from a document's minhashes. Each key of the first,
paired with each key of the second, is looked up in a table of its own: 9 and 9 keys of three
minhashes make 81 tables from 54 minhashes instead of 486. Documents that meet in a table are
candidates, and their full shingle sets decide.

Two sets with similarity s meet unless one collection has no equal key, so they are missed
with a probability of at most 2 * (1 - s**3)**9: 0.0004 at 0.85, 0.00002 at 0.9.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.llm import hashing
from wryspark.llm.jaccard_join import node_of, shingle_sets, similar_groups
from wryspark.llm.texts import read_table

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def table_keys(flat: np.ndarray, starts: np.ndarray, keys: int, minhashes: int) -> np.ndarray:
    """A row of ``keys**2`` table keys for each set; ``starts`` says where each begins in ``flat``."""
    small = np.zeros((2 * keys, len(starts)), np.uint64)
    for i, factors in enumerate(_FACTORS[: 2 * keys * minhashes].reshape(2 * keys, minhashes)):
        for factor in factors:
            # Shingle hashes are even already; an odd factor reorders them.
            small[i] = hashing.mix(small[i] + np.minimum.reduceat(flat * factor, starts))
        small[i] += factors[0]
    return hashing.mix(small[:keys, None] * _FACTORS[-1] + small[None, keys:]).reshape(keys**2, -1).T


def table_candidates(texts: DataFrame, width: int, percent: int, keys: int = 9, minhashes: int = 3) -> DataFrame:
    """Edges from each set to the first one of every table entry that it shares."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for _, data, offsets in hashing.pieces(batch.column(0)):
                nodes, sets = [], []
                for own in shingle_sets(data, offsets, width):
                    node = node_of(own)
                    if len(own) and node not in seen:
                        seen.add(node)
                        nodes.append(node)
                        sets.append(own)
                if sets:
                    starts = np.cumsum([0, *map(len, sets[:-1])])
                    found = table_keys(np.concatenate(sets), starts, keys, minhashes)
                    columns = [found.reshape(-1).view(np.int64), np.repeat(np.array(nodes, np.int64), keys**2)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "node"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_first = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key, node = (c.to_numpy() for c in batch.columns)
            new = np.append(last_key is None or key[0] != last_key, key[1:] != key[:-1])
            at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            first = np.where(at >= 0, node[at], last_first)
            last_key, last_first = key[-1], first[-1]
            pairs = np.unique(np.stack([node, first], 1)[first != node], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    entries = texts.select("text").mapInArrow(fill, "key long, node long").repartition("key").sortWithinPartitions("key", "node")
    return entries.mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, carry: list[str], order_by: str, text: str = "text", width: int = 5, percent: int = 85, keys: int = 9, minhashes: int = 3) -> DataFrame:
    """``row`` (the ``carry`` columns), ``size`` of its shingle set and ``first``: the least ``order_by`` of its group.

    Null texts and texts without words are alone; a text of fewer words than ``width`` is one
    shingle. Every candidate is confirmed on full sets, so no group holds a false link.
    """
    find = partial(table_candidates, keys=keys, minhashes=minhashes)
    return similar_groups(docs, carry, order_by, text=text, width=width, percent=percent, find=find)


def kept_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents at least 85 % alike in five-word shingles; the least id of each is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = near_duplicates(docs, carry=["doc_id"], order_by="doc_id")
    component = F.col("first").alias("component_id")
    return found.select("row.doc_id", F.col("size").alias("n_shingles"), component, (F.col("row.doc_id") == F.col("first")).alias("kept"))
