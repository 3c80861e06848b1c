"""Find benchmark passages in documents: a prefix-filtered join of word windows.

A window is ``window`` consecutive words of a benchmark item, or all words of a shorter
item. A document word is hit when it lies inside an occurrence of a window.

1. Every window is a set of short word shingles. Containment must be complete, so each
   window needs only one prefix shingle: its rarest one, by the count of the window's
   shingles over all documents.
2. A document position with a prefix shingle fixes where the window would begin. The
   document's bounds rule out places where it would not fit.
3. What is left is compared over the whole window.

The benchmark travels to the tasks in blocks of at most ``block_windows`` windows, whatever
its size; documents are scanned in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.llm import hashing
from wryspark.llm.texts import read_table
from wryspark.session import checkpoint_root, ship_package

SHINGLE = 3
# Runs of these bytes separate words: ASCII that is neither a digit nor a letter a-z or A-Z.
_IS_WORD = hashing.separators(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_FILTER_BITS = 20


@dataclass
class WindowIndex:
    """Windows sorted by their prefix shingle."""

    token: np.ndarray
    token_width: np.ndarray
    offset: np.ndarray
    window: np.ndarray
    width: np.ndarray
    item: np.ndarray


def _slots(tokens: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _FILTER_BITS, bool)
    table[tokens >> np.uint64(64 - _FILTER_BITS)] = True
    return table


def _places(hashes: np.ndarray, width: int, slots: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the shingles that occur in sorted ``tokens``."""
    found = hashing.shingles(hashes, width)
    at = np.flatnonzero(slots[found >> np.uint64(64 - _FILTER_BITS)])
    near = np.minimum(np.searchsorted(tokens, found[at]), len(tokens) - 1)
    at = at[tokens[near] == found[at]]
    return at, found[at]


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """A row for each window of each item: its hash and the hashes of its shingles."""
    ship_package(benchmark.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"item": [], "window": [], "width": [], "tokens": []}
            for row, data, offsets in hashing.pieces(batch.column(1)):
                hashes, first = hashing.words(data, offsets, _IS_WORD)
                for i in range(len(offsets) - 1):
                    own = hashes[first[i] : first[i + 1]]
                    width = min(window, len(own))
                    if not width:
                        continue
                    short = hashing.shingles(own, min(SHINGLE, width))
                    for at, value in enumerate(hashing.shingles(own, width)):
                        out["item"].append(batch.column(0)[row + i].as_py())
                        out["window"].append(value.astype(np.int64))
                        out["width"].append(width)
                        out["tokens"].append(short[at : at + width - min(SHINGLE, width) + 1].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["item"], pa.string()), pa.array(out["window"], pa.int64()), pa.array(out["width"], pa.int32()), pa.array(out["tokens"], pa.list_(pa.int64()))],
                names=list(out),
            )

    items = benchmark.select(benchmark[f"`{item_id}`"].cast("string").alias("item"), benchmark[f"`{text}`"].alias("text"))
    return items.mapInArrow(run, "item string, window long, width int, tokens array<long>").distinct()


def _count_shingles(docs: DataFrame, tokens: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each of the benchmark's shingles occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = {width: _slots(own) for width, own in tokens.items()}
        counts = {width: np.zeros(len(own), np.int64) for width, own in tokens.items()}
        for batch in batches:
            for _, data, offsets in hashing.pieces(batch.column(0)):
                hashes, _ = hashing.words(data, offsets, _IS_WORD)
                for width, own in tokens.items():
                    _, found = _places(hashes, width, slots[width], own)
                    counts[width] += np.bincount(np.searchsorted(own, found), minlength=len(own))
        for width, own in tokens.items():
            seen = np.flatnonzero(counts[width])
            yield pa.RecordBatch.from_arrays([pa.array(own[seen].view(np.int64)), pa.array(counts[width][seen])], names=["token", "n"])

    rows = docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(rows["token"], rows["n"], strict=True))


def _index(windows: DataFrame, docs: DataFrame) -> WindowIndex:
    """The index of one block of windows, each under its rarest shingle."""
    rows = windows.toPandas()
    widths = np.minimum(rows["width"].to_numpy(np.int64), SHINGLE)
    lists = [np.asarray(t, np.int64).view(np.uint64) for t in rows["tokens"]]
    tokens = {int(w): np.unique(np.concatenate([t for t, v in zip(lists, widths, strict=True) if v == w])) for w in np.unique(widths)}
    counts = _count_shingles(docs, tokens)
    offset = np.array([min(range(len(t)), key=lambda i: (counts.get(int(t[i].view(np.int64)), 0), int(t[i]))) for t in lists])
    token = np.array([t[i] for t, i in zip(lists, offset, strict=True)], np.uint64)
    order = np.argsort(token, kind="stable")
    columns = (token, widths, offset, rows["window"].to_numpy(np.int64).view(np.uint64), rows["width"].to_numpy(np.int64), rows["item"].to_numpy(object))
    return WindowIndex(*(c[order] for c in columns))


def _occurrences(hashes: np.ndarray, first: np.ndarray, index: WindowIndex, parts: list) -> tuple[np.ndarray, np.ndarray]:
    """(first word, row of the index) of each window found in a piece."""
    starts, rows = [], []
    for width, slots, own in parts:
        tokens = index.token[own]
        at, found = _places(hashes, width, slots, tokens)
        low, high = np.searchsorted(tokens, found), np.searchsorted(tokens, found, "right")
        n = high - low
        row = own[np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())] if len(at) else np.zeros(0, np.int64)
        place = np.repeat(at, n)
        start = place - index.offset[row]
        doc = np.searchsorted(first, place, "right") - 1
        fits = (start >= first[doc]) & (start + index.width[row] <= first[doc + 1])
        start, row = start[fits], row[fits]
        for size in np.unique(index.width[row]):
            same = index.width[row] == size
            begin, own_row = start[same], row[same]
            words = np.full(len(begin), size, np.uint64)
            for i in range(size):
                words = words * np.uint64(hashing._BASE) + hashes[begin + i]
            equal = hashing.mix(words) == index.window[own_row]
            starts.append(begin[equal])
            rows.append(own_row[equal])
    return (np.concatenate(starts), np.concatenate(rows)) if starts else (np.zeros(0, np.int64),) * 2


def _scan(docs: DataFrame, index: WindowIndex) -> DataFrame:
    """Add one block's hits to the words hit so far (a bit for each word) and the items found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = [(int(w), np.flatnonzero(index.token_width == w)) for w in np.unique(index.token_width)]
        parts = [(w, _slots(index.token[own]), own) for w, own in widths]
        for batch in batches:
            bits, items = batch.column("bits").to_pylist(), batch.column("items").to_pylist()
            n_words, n_hit = np.zeros(len(bits), np.int64), np.zeros(len(bits), np.int64)
            for row, data, offsets in hashing.pieces(batch.column("text")):
                hashes, first = hashing.words(data, offsets, _IS_WORD)
                n_words[row : row + len(first) - 1] = np.diff(first)
                start, found = _occurrences(hashes, first, index, parts)
                doc = np.searchsorted(first, start, "right") - 1
                for i in np.unique(doc):
                    mine = doc == i
                    edges = np.zeros(first[i + 1] - first[i] + 1, np.int64)
                    np.add.at(edges, start[mine] - first[i], 1)
                    np.add.at(edges, start[mine] - first[i] + index.width[found[mine]], -1)
                    hit = np.packbits(np.cumsum(edges)[:-1] > 0)
                    if bits[row + i]:
                        hit |= np.frombuffer(bits[row + i], np.uint8)
                    bits[row + i] = hit.tobytes()
                    items[row + i] = sorted({*items[row + i], *(x for x in index.item[found[mine]] if x is not None)})
            for i, b in enumerate(bits):
                if b:
                    n_hit[i] = np.unpackbits(np.frombuffer(b, np.uint8)).sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(bits, pa.binary()), pa.array(items, pa.list_(pa.string())), pa.array(n_words), pa.array(n_hit)],
                names=["row", "text", "bits", "items", "n_words", "n_hit"],
            )

    return docs.mapInArrow(run, docs.select("row", "text", "bits", "items", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit")).schema)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    carry: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_windows: int = 200_000,
) -> DataFrame:
    """For each document: ``row`` (the ``carry`` columns), ``n_words``, ``n_hit`` and ``items``.

    Null and empty texts have no words and no hits; so has everything when the benchmark is
    empty. Equal documents get equal results; equal items are all listed. An item with a
    null id marks words but is not listed.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    windows = item_windows(benchmark, item_id, item_text, window).checkpoint()
    blocks = -(-windows.count() // block_windows)
    state = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in carry)).alias("row"),
        docs[f"`{text}`"].alias("text"),
        F.lit(b"").alias("bits"),
        F.array().cast("array<string>").alias("items"),
    )
    texts = docs.select(docs[f"`{text}`"].alias("text"))
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("item", "window"), F.lit(blocks)) == block)
        if block and block % 4 == 0:
            state = state.checkpoint()
        if not own.isEmpty():
            state = _scan(state, _index(own, texts))
    if "n_words" not in state.columns:
        none = WindowIndex(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.uint64, np.int64, object)))
        state = _scan(state, none)
    return state.select("row", "n_words", "n_hit", "items")


def _items_digest(items: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(items), ","), 256)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats windows of ten words from the benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _items_digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with their columns as they were."""
    return find_passages(docs, benchmark, carry=docs.columns).where("n_hit = 0").select("row.*")
