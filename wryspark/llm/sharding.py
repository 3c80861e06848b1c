"""Shards of near equal size through fixed virtual slots.

A record's hash names one of a few thousand slots for good. Which shard holds a slot is said
by a small versioned map. Rebalancing edits that map by the slots' measured bytes, so only
whole slots move, and only as many as the balance needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wryspark.llm.texts import read_table
from wryspark.session import fresh_dir

SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """The shard of each slot; -1 where none is given yet."""

    version: int = 0
    shards: tuple[int, ...] = (-1,) * SLOTS


def rebalance(current: SlotMap, sizes: Sequence[int], shards: int, tolerance: float = 0.001) -> SlotMap:
    """The next version of the map for slots of ``sizes`` bytes and this many shards.

    Slots without a valid shard go, largest first, to the lightest shard. Then slots move from
    the heaviest to the lightest shard while that narrows a gap above ``tolerance`` of the mean.
    """
    held = [s if 0 <= s < shards else -1 for s in current.shards]
    load = [0] * shards
    for slot, shard in enumerate(held):
        if shard >= 0:
            load[shard] += sizes[slot]
    lightest = [(n, s) for s, n in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted((i for i, s in enumerate(held) if s < 0), key=lambda i: (-sizes[i], i)):
        n, shard = heapq.heappop(lightest)
        held[slot] = shard
        load[shard] = n + sizes[slot]
        heapq.heappush(lightest, (load[shard], shard))
    for _ in range(len(held)):
        full, spare = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[spare]
        movable = [i for i, s in enumerate(held) if s == full and 0 < sizes[i] < gap] if gap > tolerance * sum(load) / shards else []
        if not movable:
            break
        slot = min(movable, key=lambda i: (abs(gap - 2 * sizes[i]), i))
        held[slot] = spare
        load[full] -= sizes[slot]
        load[spare] += sizes[slot]
    return SlotMap(current.version + 1, tuple(held))


def write_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> str:
    """Store a version beside the earlier ones; returns its path."""
    path = f"{folder}/version={slot_map.version}"
    spark.createDataFrame(list(enumerate(slot_map.shards)), "slot int, shard int").coalesce(1).write.parquet(path)
    return path


def read_map(spark: SparkSession, folder: str, version: int) -> SlotMap:
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("slot").collect()
    return SlotMap(version, tuple(r["shard"] for r in rows))


def slot_of(doc_id: Column, text: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, text), F.lit(SLOTS)).cast("int")


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus eight for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def slot_totals(docs: DataFrame) -> dict[int, tuple[int, int]]:
    """(bytes, records) of each slot in use: at most ``SLOTS`` rows, whatever the table's size."""
    slots = docs.select(slot_of(docs["doc_id"], docs["text"]).alias("slot"), record_bytes(docs["text"]).alias("size"))
    rows = slots.groupBy("slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return {r["slot"]: (r["size"], r["n"]) for r in rows}


def assign_shards(docs: DataFrame, carry: Sequence[str], shards: int = 24, current: SlotMap | None = None, folder: str | None = None) -> DataFrame:
    """``doc`` (the ``carry`` columns), ``size``, ``text_crc32``, ``shard`` and the record's ``place`` in it.

    Places run from 0 without gaps. Null texts count as empty. Equal rows share a slot and
    take places next to each other. ``folder`` keeps the map's versions; by default it is a
    new one in the session's shared folder.
    """
    spark = docs.sparkSession
    totals = slot_totals(docs)
    folder = folder or fresh_dir(spark, "slot-map")
    version = rebalance(current or SlotMap(), [totals.get(i, (0, 0))[0] for i in range(SLOTS)], shards)
    write_map(spark, version, folder)
    begin, rows = [0] * shards, []
    for slot, shard in enumerate(version.shards):
        rows.append((slot, shard, begin[shard]))
        begin[shard] += totals.get(slot, (0, 0))[1]
    slots = spark.createDataFrame(rows, "slot int, shard int, begin long")
    records = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"),
        docs["doc_id"].alias("id"),
        record_bytes(docs["text"]).alias("size"),
        F.crc32(F.coalesce(docs["text"], F.lit("")).cast("binary")).alias("text_crc32"),
        slot_of(docs["doc_id"], docs["text"]).alias("slot"),
    )
    in_slot = F.row_number().over(Window.partitionBy("slot").orderBy("id", "text_crc32")) - 1
    placed = records.withColumn("in_slot", in_slot).join(F.broadcast(slots), "slot")
    return placed.select("doc", "size", "text_crc32", "shard", (F.col("begin") + F.col("in_slot")).alias("place"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, carry=["doc_id"]).select(
        "doc.doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The documents with their ``shard`` and ``place``, each slot's records together.

    Columns that ``docs`` already has under these two names are replaced.
    """
    carry = [c for c in docs.columns if c.lower() not in ("shard", "place")]
    return assign_shards(docs, carry=carry, shards=shards).select("doc.*", "shard", "place")
