"""Language of a text from one Bloom filter that holds the n-grams of all languages.

Each slot of the filter has a bit for every language. Looking an n-gram up takes the bits
that all its slots share, which names every language that uses it, in one go. A text's
n-grams are counted for each language, the share that would be found by chance is taken off,
and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from wryspark.llm import hashing
from wryspark.llm.texts import map_texts, read_table
from wryspark.session import checkpoint_root, ship_package

WIDTH = 4
UNKNOWN = "und"
_PROBES = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@dataclass
class LanguageFilter:
    languages: list[str]
    bits: int
    slots: list[np.ndarray]  # one array for every 64 languages
    by_chance: np.ndarray


def _prepared(texts: pa.Array) -> pa.Array:
    """Lower-cased texts between blanks, so that words at the edges have n-grams like others."""
    low = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    blank = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(blank, low, blank, pa.scalar("", pa.large_string()))


def _ngrams(data: np.ndarray) -> np.ndarray:
    if len(data) < WIDTH:
        return np.zeros(0, np.uint64)
    out = data[: len(data) - WIDTH + 1].astype(np.uint64)
    for i in range(1, WIDTH):
        out |= data[i : len(data) - WIDTH + 1 + i].astype(np.uint64) << np.uint64(8 * i)
    return out


def _slots_of(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(grams * probe) >> np.uint64(64 - bits) for probe in _PROBES]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and its number ``n`` over all texts; summed in each task first."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0)
            for language in pc.unique(languages).to_pylist():
                grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
                for _, data, _ in hashing.pieces(_prepared(batch.column(1).filter(pc.equal(languages, language)))):
                    own, n = np.unique(_ngrams(data), return_counts=True)
                    grams, at = np.unique(np.concatenate([grams, own]), return_inverse=True)
                    counts = np.bincount(at, np.concatenate([counts, n]), len(grams)).astype(np.int64)
                columns = [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    texts = docs.where("lang is not null and text is not null").select("lang", "text")
    return texts.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_filter(counts: DataFrame, rarest: float = 1 / 20_000, beside: float = 0.25) -> LanguageFilter | None:
    """The filter of each language's n-grams, from their counts over all texts to learn from.

    A language uses an n-gram that makes up at least ``rarest`` of its text, so it has at most
    1 / ``rarest`` of them, and that is not far rarer than in another language (``beside``),
    which leaves out quotations.
    """
    counts = counts.checkpoint()
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(total), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= rarest)
    rows = shares.toPandas()
    if rows.empty:
        return None
    rows = rows[rows["share"] >= beside * rows.groupby("gram")["share"].transform("max")]
    languages = sorted(rows["lang"].unique())
    bits = max(12, int(np.ceil(np.log2(8 * rows["gram"].nunique()))))
    slots = [np.zeros(1 << bits, np.uint64) for _ in range(0, len(languages), 64)]
    chance = np.zeros(len(languages))
    for i, language in enumerate(languages):
        own = np.zeros(1 << bits, bool)
        for slot in _slots_of(rows.loc[rows["lang"] == language, "gram"].to_numpy(np.int64).view(np.uint64), bits):
            own[slot] = True
        slots[i // 64][own] |= np.uint64(1 << (i % 64))
        chance[i] = own.mean() ** len(_PROBES)
    return LanguageFilter(languages, bits, slots, chance)


def predict(docs: DataFrame, known: LanguageFilter | None, carry: list[str], text: str = "text") -> DataFrame:
    """``row`` (the ``carry`` columns), ``lang_pred`` and ``score``.

    The score is the share of the text's n-grams that the language uses. Null texts, texts
    without a letter and, without a filter, all texts are ``und`` with score 0.
    """

    def score(texts: pa.Array) -> list[pa.Array]:
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
        for row, data, offsets in hashing.pieces(_prepared(texts)) if known else ():
            at = [slot.astype(np.int64) for slot in _slots_of(_ngrams(data), known.bits)]
            n = np.maximum(np.diff(offsets) - WIDTH + 1, 0)
            begin = np.minimum(offsets[:-1], len(at[0]))
            found = np.zeros((len(known.languages), len(n)))
            for word, slots in enumerate(known.slots):
                used = slots[at[0]] & slots[at[1]] & slots[at[2]]
                for i in range(word * 64, min(word * 64 + 64, len(known.languages))):
                    sums = np.concatenate([[0], np.cumsum((used >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
                    hits = sums[begin + n] - sums[begin]
                    found[i] = (hits - n * known.by_chance[i]) / (1 - known.by_chance[i])
            best = found.argmax(0)
            own = np.flatnonzero(lettered[row : row + len(n)])
            names[row + own] = np.array(known.languages, object)[best[own]]
            scores[row + own] = np.clip(found[best[own], own] / np.maximum(n[own], 1), 0, 1)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return map_texts(docs, text, score, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], carry)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    known = build_filter(count_ngrams(docs.where(fold != 2)))
    found = predict(docs, known, carry=["doc_id"])
    held_out = F.coalesce(F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return found.select("row.doc_id", held_out.alias("held_out"), "lang_pred", "score")
