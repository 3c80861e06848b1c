"""Remove long byte strings that occur more than once, with a family of sparse suffix arrays.

Every ``length``-byte window names one suffix inside it: the one whose first bytes have the
least hash. Equal windows name equal suffixes, so comparing these few suffixes finds every
repeated window.

1. Documents come in batches. A batch gets a suffix array: its suffixes' first bytes, as
   fingerprints, sorted within ranges. It is merge-scanned with the arrays of earlier batches
   for strings they share. Arrays of equal size are then merged, so that there are never more
   of them than the logarithm of the number of batches, and a string is rewritten as seldom.
2. The strings found say which stretches of text may hold a repetition; only these travel.
   They meet by their suffix, and all their windows are compared. Where very many share a
   suffix, several tasks compare them.
3. The repeated stretches return to their documents and are cut out.

Equal texts share everything by their digest. What the scans know of the found strings is a
bit table of fixed size: with more data it lets more through, and the results stay the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.llm import hashing
from wryspark.llm.texts import read_table
from wryspark.session import checkpoint_root, ship_package

PREFIX = 50
_TABLE_BITS = 26
_PLACE = np.uint64((1 << 28) - 1)
_ARRAYS = "range int, once binary, again binary"
_RANGE_BYTES = 1 << 20


def named_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that name equal suffixes: (first window, last window, fingerprint, several).

    In a text that repeats a short pattern, a run may name equal suffixes at ``several`` places.
    """
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))
    if len(data) < length:
        return none
    begin = np.arange(len(data) - PREFIX + 1)
    prints = hashing.substring_hashes(hashing.prefix_sums(data), begin, begin + PREFIX)
    width, n = length - PREFIX + 1, len(data) - length + 1
    keys = np.full(-(-len(prints) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    # The place breaks ties: of equal suffixes in one window, the first is named. Its last bits
    # are enough, as a window is short; so texts may be of any length.
    keys[: len(prints)] = (prints & ~_PLACE) | (begin.astype(np.uint64) & _PLACE)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    named = begin[:n] + ((least - begin[:n].astype(np.uint64)) & _PLACE).astype(np.int64)
    inside = np.zeros(n + 1, np.int64)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[:n])
    if not len(windows):
        return none
    place = named[windows]
    # Named suffixes have small hashes; another mixing spreads them over the ranges.
    found = hashing.mix(prints[place] + np.uint64(1))
    new = np.ones(len(windows), bool)
    new[1:] = (found[1:] != found[:-1]) | (windows[1:] != windows[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(windows)]]) - 1
    return windows[first], windows[last], found[first], place[first] != place[last]


def _merge(group: pa.Table) -> pa.Table:
    """One array of a range from several; strings that two of them hold occur again."""
    of = lambda name: [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column(name)]
    once, n = np.unique(np.concatenate(of("once")), return_counts=True)
    again = np.unique(np.concatenate([once[n > 1], *of("again")]))
    return pa.table({"range": group.column("range")[:1], "once": pa.array([once.tobytes()], pa.binary()), "again": pa.array([again.tobytes()], pa.binary())})


class SuffixFamily:
    """Suffix arrays of growing size over the batches added so far."""

    def __init__(self, length: int, range_bits: int) -> None:
        self.length, self.range_bits = length, range_bits
        self.levels: list[tuple[int, DataFrame]] = []
        self.found: list[DataFrame] = []

    def _array(self, texts: DataFrame) -> DataFrame:
        length, bits = self.length, self.range_bits

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in batches:
                digests = batch.column(0).to_pylist()
                fresh = np.array([not (d in seen or seen.add(d)) for d in digests], bool)
                found = [np.zeros(0, np.uint64)]
                for _, data, offsets in hashing.pieces(batch.column(1).filter(pa.array(fresh))):
                    _, _, prints, several = named_suffixes(data, offsets, length)
                    found += [prints, prints[several]]
                once, n = np.unique(np.concatenate(found), return_counts=True)
                ranges, at = np.unique(once >> np.uint64(64 - bits), return_index=True)
                parts = list(zip(at, [*at[1:], len(once)], strict=True))
                columns = [
                    pa.array(ranges.astype(np.int32)),
                    pa.array([once[a:b].tobytes() for a, b in parts], pa.binary()),
                    pa.array([once[a:b][n[a:b] > 1].tobytes() for a, b in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["range", "once", "again"])

        return texts.select("digest.a", "text").mapInArrow(run, _ARRAYS).groupBy("range").applyInArrow(_merge, _ARRAYS)

    def add(self, texts: DataFrame) -> None:
        """Index a batch and note the strings that it repeats, in itself or from earlier batches."""
        array = self._array(texts).checkpoint()
        scanned = array
        for _, level in self.levels:
            scanned = scanned.unionAll(level.select("range", "once", F.lit(b"").alias("again")))
        merged = scanned.groupBy("range").applyInArrow(_merge, _ARRAYS) if self.levels else array
        self.found.append(merged.select("range", "again").checkpoint())
        size = 1
        while self.levels and self.levels[-1][0] == size:
            _, level = self.levels.pop()
            array = array.unionAll(level).groupBy("range").applyInArrow(_merge, _ARRAYS).checkpoint()
            size *= 2
        self.levels.append((size, array))

    def table(self) -> np.ndarray:
        """A bit for each slot of fingerprints that holds a repeated string."""
        slot_bits = _TABLE_BITS - self.range_bits

        def pack(group: pa.Table) -> pa.Table:
            slots = np.zeros(1 << slot_bits, bool)
            for again in group.column("again"):
                prints = np.frombuffer(again.as_buffer(), np.uint64)
                slots[(prints >> np.uint64(64 - _TABLE_BITS)) & np.uint64((1 << slot_bits) - 1)] = True
            return pa.table({"range": group.column("range")[:1], "bits": pa.array([np.packbits(slots).tobytes()], pa.binary())})

        every = self.found[0]
        for more in self.found[1:]:
            every = every.unionAll(more)
        table = np.zeros((1 << self.range_bits, (1 << slot_bits) // 8), np.uint8)
        for row in every.groupBy("range").applyInArrow(pack, "range int, bits binary").toLocalIterator():
            table[row["range"]] = np.frombuffer(row["bits"], np.uint8)
        return table.ravel()


def _stretches(texts: DataFrame, table: np.ndarray, length: int, range_bits: int) -> DataFrame:
    """The stretches of text whose suffix occurs again, dealt by that suffix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            fresh = np.flatnonzero([not (d in seen or seen.add(d)) for d in a.tolist()])
            texts = batch.column(2) if len(fresh) == len(a) else batch.column(2).take(pa.array(fresh))
            for row, data, offsets in hashing.pieces(texts):
                first, last, prints, _ = named_suffixes(data, offsets, length)
                slot = prints >> np.uint64(64 - _TABLE_BITS)
                near = (table[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)) & 1 > 0
                first, last, prints = first[near], last[near], prints[near]
                doc = np.searchsorted(offsets, first, "right") - 1
                raw = data.tobytes()
                columns = [
                    pa.array((prints >> np.uint64(64 - range_bits)).astype(np.int32)),
                    pa.array(a[fresh[row + doc]]),
                    pa.array(b[fresh[row + doc]]),
                    pa.array(first - offsets[doc]),
                    pa.array([raw[x : y + length] for x, y in zip(first.tolist(), last.tolist(), strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["range", "a", "b", "start", "bytes"])

    return texts.select("digest.a", "digest.b", "text").mapInArrow(run, "range int, a long, b long, start long, bytes binary")


def _windows(group: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, place in its stretch) of every window of a group's stretches."""
    windows, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, data, offsets in hashing.pieces(group.column("bytes")):
        n = np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(n)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begin = offsets[owner] + place
        windows.append(hashing.substring_hashes(hashing.prefix_sums(data), begin, begin + length))
        owners.append(owner + row)
        places.append(place)
    return np.concatenate(windows), np.concatenate(owners), np.concatenate(places)


def _spans(group: pa.Table, owner: np.ndarray, place: np.ndarray, length: int) -> pa.Table:
    """Neighbouring repeated windows as one span of their text."""
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(owner)]])[: len(first)] - 1
    own = owner[first]
    start = group.column("start").to_numpy()[own]
    return pa.table({"a": group.column("a").to_numpy()[own], "b": group.column("b").to_numpy()[own], "start": start + place[first], "stop": start + place[last] + length})


_SPANS = "a long, b long, start long, stop long"


def _repeated(stretches: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """``a``, ``b`` (a text's digest), ``start`` and ``stop`` of its repeated bytes.

    A range is compared in one task. One that holds more than ``group_bytes``, as where many
    texts share a passage, is dealt to several: each names its distinct windows, these are
    counted over all tasks, and those that occur again return to the tasks that named them.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        windows, owner, place = _windows(group, length)
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        again = np.zeros(len(windows), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        return _spans(group, owner[again], place[again], length)

    def name(group: pa.Table) -> pa.Table:
        once, n = np.unique(_windows(group.combine_chunks(), length)[0], return_counts=True)
        return pa.table({**{c: pa.array(np.full(len(once), group.column(c)[0].as_py(), np.int32)) for c in ("range", "part")}, "window": once.view(np.int64), "n": n})

    def mark(group: pa.Table, found: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        windows, owner, place = _windows(group, length)
        again = np.isin(windows.view(np.int64), found.column("window").to_numpy())
        return _spans(group, owner[again], place[again], length)

    sizes = stretches.groupBy("range").agg(F.sum(F.octet_length("bytes")).alias("size"))
    large = sizes.where(F.col("size") > group_bytes).select("range", F.ceil(F.col("size") / group_bytes).cast("int").alias("parts")).checkpoint()
    if large.isEmpty():
        return stretches.groupBy("range").applyInArrow(compare, _SPANS)
    small = stretches.join(F.broadcast(large), "range", "left_anti").groupBy("range").applyInArrow(compare, _SPANS)
    part = F.pmod(F.xxhash64("a", "b", "start"), F.col("parts")).cast("int").alias("part")
    dealt = stretches.join(F.broadcast(large), "range").select("range", part, "a", "b", "start", "bytes").checkpoint()
    named = dealt.groupBy("range", "part").applyInArrow(name, "range int, part int, window long, n long").checkpoint()
    again = named.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    found = named.select("range", "part", "window").join(again, "window", "left_semi")
    return small.unionAll(dealt.groupBy("range", "part").cogroup(found.groupBy("range", "part")).applyInArrow(mark, _SPANS))


def _digest(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def remove_repeats(docs: DataFrame, carry: list[str], text: str = "text", length: int = 200, batches: int = 4, group_bytes: int = 8 << 20) -> DataFrame:
    """``row`` (the ``carry`` columns), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` bytes.

    Every byte inside a ``length``-byte string that also starts anywhere else is removed,
    judged on the texts as they came. Null texts are empty. A text with an equal elsewhere
    loses all its bytes if it has at least ``length``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    filled = F.coalesce(docs[f"`{text}`"], F.lit(""))
    texts = docs.select(F.struct(*(docs[f"`{c}`"] for c in carry)).alias("row"), filled.alias("text"), _digest(filled).alias("digest"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(24, max(4, int(total / _RANGE_BYTES).bit_length()))
    family = SuffixFamily(length, range_bits)
    for batch in range(batches):
        family.add(texts.where(F.pmod("digest.b", F.lit(batches)) == batch))
    spans = _repeated(_stretches(texts, family.table(), length, range_bits), length, group_bytes)
    copied = texts.where(F.octet_length("text") >= length).groupBy("digest").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("stop"))
    whole = copied.where("n > 1").select("digest.a", "digest.b", F.lit(0).cast("long").alias("start"), F.col("stop").cast("long").alias("stop"))
    marks = spans.unionAll(whole).groupBy("a", "b").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    marked = texts.select("row", "text", "digest.a", "digest.b").join(marks, ["a", "b"], "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for value, found in zip(batch.column(1), batch.column(2), strict=True):
                raw = value.as_buffer().to_pybytes()
                kept, end, n = [], 0, 0
                for span in sorted((s["start"], s["stop"]) for s in found.as_py() or ()):
                    if span[0] > end or not n:
                        kept.append(raw[end : span[0]])
                        n += 1
                    end = max(end, span[1])
                kept.append(raw[end:])
                left = b"".join(kept)
                for name, x in zip(out, (len(raw), len(raw) - len(left), n, left), strict=True):
                    out[name].append(x)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, pa.binary() if k == "kept" else pa.int64()) for k, v in out.items())], names=["row", *out])

    return marked.mapInArrow(cut, marked.select("row", *(F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")), F.lit(b"").alias("kept")).schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, carry=["doc_id"]).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
