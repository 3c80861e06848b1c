"""Exact Jaccard self-join of documents' word n-gram sets, as linked groups.

Equal sets are one node from the start, so copies cost nothing further. For the others:

1. Index lists by position. In a common order of shingles, rare ones first, two linked sets
   share one of their first shingles; a list holds the sets that have its shingle at such a
   position. Later positions are never listed. Lists are sorted by set size. A position says
   how large a partner can be, so whole stretches of a list are skipped (``ListWalk``).
2. Sets that meet in a list are gathered into candidate clusters. Only sets with such a
   partner travel, and of equal sets one row sends its own; everything else stays where it lies.
3. A cluster is joined exactly. One set's overlaps with all others are counted from posting
   lists; those of a similar set follow from them by counting only the shingles in which the
   two differ. Sets whose links can no longer change a component are skipped.

A cluster beyond ``block_shingles`` is cut into blocks, and each pair of blocks is a task of
its own. Only a spanning forest of links leaves a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from wryspark.llm import hashing
from wryspark.llm.components import components
from wryspark.llm.texts import map_texts, read_table
from wryspark.operators.joins import lookup_join
from wryspark.session import checkpoint_root, ship_package

_COUNT_BITS = 24
_COUNT_CHUNK = 1 << 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each document's sorted distinct shingles; a shorter text is one shingle."""
    hashes, first = hashing.words(data, offsets)
    every = hashing.shingles(hashes, width)
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= width:
            own = np.sort(every[begin : end - width + 1])
            new = np.ones(len(own), bool)
            new[1:] = own[1:] != own[:-1]
            yield own[new]
        else:
            yield hashing.shingles(hashes[begin:end], end - begin) if end > begin else every[:0]


def node_of(own: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets share it."""
    return int(hashing.mix(np.array([hashing.mix(own).sum() + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def first_shingles(own: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, one of which any set linked with it has to share."""
    n = len(own) - -(-len(own) * percent // 100) + 1
    order = np.argsort(frequency[own >> np.uint64(64 - _COUNT_BITS)], kind="stable")
    return own[order[:n]]


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of each set, where 100 * intersection >= percent * union links two sets."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    tokens, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(flat, kind="stable")
    lists = np.concatenate([[0], np.cumsum(np.bincount(flat, minlength=len(tokens)))])
    posting = owner[by_token]

    def count(found: np.ndarray) -> np.ndarray:
        n = lists[found + 1] - lists[found]
        at = np.repeat(lists[found] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        return np.bincount(posting[at], minlength=len(sets))

    component, done = np.arange(len(sets)), np.zeros(len(sets), bool)
    leader, overlap = np.zeros(0, np.int64), np.zeros(len(sets), np.int64)
    low = np.searchsorted(sizes, -(-sizes * percent // 100))
    high = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(sets)):
        near = slice(low[i], high[i])
        if np.all(done[near] | (component[near] == component[i])):
            done[i] = True
            continue
        own = flat[ends[i] - sizes[i] : ends[i]]
        more, less = np.setdiff1d(own, leader, True), np.setdiff1d(leader, own, True)
        if len(more) + len(less) < len(own):
            overlap = overlap + count(more) - count(less)
        else:
            overlap = count(own)
        leader = own
        linked = np.flatnonzero((100 + percent) * overlap >= percent * (sizes + sizes[i]))
        joined = np.unique(component[linked])
        if len(joined) > 1:
            component[np.isin(component, joined)] = joined[0]
        done[i] = True
    out = np.empty(len(sets), np.int64)
    out[order] = component
    return out


def _nodes(docs: DataFrame, text: str, carry: list[str], width: int) -> DataFrame:
    def score(texts: pa.Array) -> list[pa.Array]:
        sizes, names = [], []
        for _, data, offsets in hashing.pieces(texts):
            for own in shingle_sets(data, offsets, width):
                sizes.append(len(own))
                names.append(node_of(own) if len(own) else None)
        return [pa.array(sizes, pa.int64()), pa.array(names, pa.int64())]

    return map_texts(docs, text, score, [StructField("size", LongType()), StructField("node", LongType())], carry)


def _frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """For each slot of hash values, how many shingles of all texts fall in it (up to 255).

    Every task counts all its shingles in a table of fixed size, and the tables, mostly zeros
    and packed as such, are summed in chunks. The order of shingles follows from the sums; any common order gives right joins,
    a better one fewer chance meetings.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNT_BITS, np.uint16)
        for batch in batches:
            for _, data, offsets in hashing.pieces(batch.column(0)):
                found = hashing.shingles(hashing.words(data, offsets)[0], width)
                np.add.at(counts, found >> np.uint64(64 - _COUNT_BITS), 1)
                if len(found) > 1 << 15:
                    np.minimum(counts, 1 << 15, out=counts)
        chunks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, _COUNT_CHUNK)
        used = np.flatnonzero(chunks.any(1))
        for at in np.array_split(used, max(1, len(used) // 64)):
            packed = [pa.compress(chunks[i].tobytes(), "zstd", asbytes=True) for i in at]
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(packed, pa.binary())], names=["chunk", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(_COUNT_CHUNK, np.int64)
        for counts in group.column("counts"):
            total += np.frombuffer(pa.decompress(counts.as_buffer(), _COUNT_CHUNK, "zstd"), np.uint8)
        return pa.table({"chunk": group.column("chunk")[:1], "counts": pa.array([np.minimum(total, 255).astype(np.uint8).tobytes()], pa.binary())})

    schema = "chunk int, counts binary"
    rows = texts.mapInArrow(run, schema).groupBy("chunk").applyInArrow(add, schema).collect()
    table = np.zeros((1 << _COUNT_BITS) // _COUNT_CHUNK * _COUNT_CHUNK, np.uint8).reshape(-1, _COUNT_CHUNK)
    for row in rows:
        table[row["chunk"]] = np.frombuffer(row["counts"], np.uint8)
    return table.reshape(-1)


def farthest_size(size: np.ndarray, place: np.ndarray, percent: int) -> np.ndarray:
    """Size of the largest set that can still be linked if the first common shingle is at ``place``."""
    return (100 + percent) * (size - place) // percent - size


class ListWalk:
    """Walks through index lists sorted by key and set size, and links each set to one it may match.

    Two entries of a list can match if each one's position allows the other's size. Of the
    earlier entries small enough for a new one, that with the farthest reach decides: if it
    does not reach the new entry, no other does, and the whole stretch of the list is skipped.
    If several reach it, they reach one another too, so one link is enough.
    """

    def __init__(self) -> None:
        # The entries of the list at hand that reached farther than all before them.
        self.steps = [np.zeros(0, np.int64)] * 4

    def links(self, key: np.ndarray, size: np.ndarray, far: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(key):
            return node, node
        same = self.steps[0] == key[0]
        old = int(same.sum())
        key, size, far, node = (np.concatenate([step[same], new]) for step, new in zip(self.steps, (key, size, far, node), strict=True))
        group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]) << 32
        reach = np.maximum.accumulate(group + far)
        farther = np.append(True, reach[1:] > reach[:-1])
        best = np.maximum.accumulate(np.where(farther, np.arange(len(key)), 0))
        at = np.minimum(np.searchsorted(group + size, group + np.minimum(size, far), "right"), np.arange(len(key))) - 1
        met = np.flatnonzero((at >= 0) & (reach[at] >= group + size))
        met = met[met >= old]
        steps = farther & (group == group[-1])
        self.steps = [column[steps] for column in (key, size, far, node)]
        return node[met], node[best[at[met]]]


def index_candidates(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges between sets that may match by the positions of a shingle that both begin with."""
    frequency = _frequencies(texts.select("text"), width)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for _, data, offsets in hashing.pieces(batch.column(0)):
                keys, nodes, sizes = [np.zeros(0, np.uint64)], [], []
                for own in shingle_sets(data, offsets, width):
                    node = node_of(own)
                    if not len(own) or node in seen:
                        continue
                    seen.add(node)
                    keys.append(first_shingles(own, frequency, percent))
                    nodes.append(node)
                    sizes.append(len(own))
                n = [len(k) for k in keys[1:]]
                place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, n)])
                size = np.repeat(np.array(sizes, np.int64), n)
                far = farthest_size(size, place, percent)
                columns = [np.concatenate(keys).view(np.int64), size.astype(np.int32), far.astype(np.int32), np.repeat(np.array(nodes, np.int64), n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "size", "far", "node"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = ListWalk()
        for batch in batches:
            a, b = walk.links(*(c.to_numpy().astype(np.int64) for c in batch.columns))
            pairs = np.unique(np.stack([a[a != b], b[a != b]], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    lists = texts.select("text").mapInArrow(index, "key long, size int, far int, node long").repartition("key").sortWithinPartitions("key", "size", "node")
    return lists.mapInArrow(meet, "a long, b long")


def _sent_rows(clusters: DataFrame) -> np.ndarray:
    """A bit for each slot of hash values in which a row that is to send its set falls.

    There are about 16 slots for each such row, up to 2**27 (16 MB) in all.
    """
    bits = min(max((16 * clusters.count()).bit_length(), 10), 27)
    slots = clusters.select(F.shiftrightunsigned(F.col("node").bitwiseXOR(F.col("sender")), 64 - bits).alias("slot"))
    word = F.bit_or(F.expr("shiftleft(1L, int(slot % 32))")).alias("bits")
    rows = slots.groupBy(F.shiftright("slot", 5).alias("word")).agg(word).toPandas()
    table = np.zeros(1 << (bits - 5), np.uint32)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return table


def _clustered_sets(texts: DataFrame, clusters: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles`` of the sets in ``clusters``, sent by one row of each.

    ``clusters`` names that row's ``sender`` hash. A few other rows pass the table too; the
    sets they send are copies, or are dropped by the join that follows.
    """
    table = _sent_rows(clusters)
    shift = 64 - (len(table).bit_length() + 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            senders = batch.column(1).to_numpy()
            for row, data, offsets in hashing.pieces(batch.column(0)):
                nodes, sets = [], []
                for sender, own in zip(senders[row : row + len(offsets) - 1].tolist(), shingle_sets(data, offsets, width), strict=True):
                    node = node_of(own)
                    slot = ((node ^ sender) & ((1 << 64) - 1)) >> shift
                    if len(own) and node not in seen and int(table[slot >> 5]) >> (slot & 31) & 1:
                        seen.add(node)
                        nodes.append(node)
                        sets.append(own.view(np.int64))
                ends = np.cumsum([0, *map(len, sets)])
                flat = np.concatenate([np.zeros(0, np.int64), *sets])
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], names=["node", "shingles"])

    return texts.select("text", "sender").mapInArrow(run, "node long, shingles array<long>")


def linked_nodes(texts: DataFrame, nodes: DataFrame, candidates: DataFrame, width: int, percent: int, block_shingles: int) -> DataFrame:
    """``node`` and ``root`` of every set that has a link to a different set.

    ``candidates`` are edges (``a``, ``b``) whose components hold all sets that could be
    linked; within these the sets themselves are compared. ``sender`` identifies a row in both
    ``texts`` and ``nodes``: one row of each set sends it.
    """
    found = components(candidates).withColumnRenamed("root", "cluster")
    chosen = nodes.where("node is not null").groupBy("node").agg(F.max("size").alias("size"), F.min("sender").alias("sender"))
    clusters = found.join(chosen, "node").checkpoint()
    blocks = F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks")
    cut = clusters.join(clusters.groupBy("cluster").agg(blocks), "cluster").select("node", "cluster", "blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    # The sets are the bulk here: while the clusters' table is small, it goes to them.
    dealt = (
        lookup_join(_clustered_sets(texts, clusters, width), cut, "node", how="inner", max_broadcast_rows=1_000_000)
        .select("node", "shingles", "cluster", own.alias("own"), other)
        .select("node", "shingles", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        names, at = np.unique(group.column("node").to_numpy(), return_index=True)
        lists = group.column("shingles").chunk(0)
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        component = link_sets([flat[ends[i] : ends[i + 1]] for i in at], percent)
        _, first, inverse = np.unique(component, return_index=True, return_inverse=True)
        root = names[first][inverse]
        apart = root != names
        return pa.table({"a": names[apart], "b": root[apart]})

    return components(dealt.groupBy("cluster", "low", "high").applyInArrow(link, "a long, b long"))


def similar_groups(
    docs: DataFrame,
    carry: list[str],
    order_by: str,
    text: str = "text",
    width: int = 3,
    percent: int = 90,
    block_shingles: int = 4_000_000,
    find: Callable[[DataFrame, int, int], DataFrame] = index_candidates,
) -> DataFrame:
    """``row`` (the ``carry`` columns), ``size`` of its set and ``first``: the least ``order_by`` of its group.

    A text of fewer words than ``width`` has one shingle, all its words. Null texts and texts
    without words have an empty set and are alone. Repeated rows are linked like any copies.
    ``find`` names the candidates among the ``text`` column's sets.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    nodes = _nodes(docs, text, carry, width).withColumn("sender", F.xxhash64("row")).checkpoint()
    sender = F.xxhash64(F.struct(*(docs[f"`{c}`"] for c in carry))).alias("sender")
    texts = docs.select(docs[f"`{text}`"].alias("text"), sender)
    roots = linked_nodes(texts, nodes, find(texts, width, percent), width, percent, block_shingles)
    key = F.coalesce("root", "node").alias("group")
    named = nodes.join(roots, "node", "left").select("row", "size", key)
    least = named.where("group is not null").groupBy("group").agg(F.min(f"row.`{order_by}`").alias("first"))
    return named.join(least, "group", "left").select("row", "size", F.coalesce("first", f"row.`{order_by}`").alias("first"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = similar_groups(docs, carry=["doc_id"], order_by="doc_id")
    return found.select("row.doc_id", F.col("size").alias("n_shingles"), F.col("first").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with its columns.

    The one with the least id stays. Texts without words are alike to nothing and stay. Of
    rows with equal ids and texts, one stays.
    """
    digest = F.md5(F.coalesce(docs["text"], F.lit("")).cast("binary"))
    rank = F.concat_ws(":", F.lpad(F.coalesce(docs["doc_id"].cast("string"), F.lit("")), 20, "0"), digest)
    keyed = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), docs["text"].alias("text"), rank.alias("rank"))
    groups = similar_groups(keyed, carry=["rank"], order_by="rank", width=width, percent=percent)
    stay = groups.where("size = 0 or row.rank = first").select("row.rank").distinct()
    return keyed.select("rank", "doc").join(stay, "rank").dropDuplicates(["rank"]).select("doc.*")
