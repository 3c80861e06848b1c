"""Align the tokens of two tokenizers on the same texts, and count which of them belong together.

Both token sequences of a text spell the same bytes. Where a token of A and one of B end at
the same byte, the two are linked, and the text can be cut without splitting any token. The
links are found in lockstep: one pair of pointers for each stretch of text, all of them moved
by the same few NumPy operations, and finished stretches leave the vector.

A word is encoded once for each batch, as no token reaches from one word into the next. Texts
are read once; what is written for the second pass are their links.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from wryspark.llm import hashing
from wryspark.llm.texts import map_texts, read_table
from wryspark.session import fresh_dir

# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are taken together up to this size: more words repeat, and more pointers move at once.
PIECE_BYTES = 512 << 10
# A longer text is aligned in several stretches at once.
STRETCH_BYTES = 2048
_SPACE_MARK = "▁"


@dataclass
class Vocabulary:
    """A tokenizer for words that begin with a space, and the bytes of each of its tokens."""

    encode: object
    spelled: np.ndarray
    lengths: np.ndarray


def _vocabulary(encode, spelled: list[bytes]) -> Vocabulary:
    table = np.empty(len(spelled), object)
    table[:] = spelled
    return Vocabulary(encode, table, np.array([len(s) for s in spelled], np.int64))


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=4)
def byte_level(model: bytes) -> Vocabulary:
    """A byte-level BPE from its JSON file. Special tokens are left out, so their names are plain text."""
    import tiktoken

    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in json.loads(model)["model"]["vocab"].items()}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    return _vocabulary(lambda words: [encoding.encode_ordinary(w) for w in words], spelled)


@lru_cache(maxsize=4)
def piece_level(model: bytes) -> Vocabulary:
    """A piece BPE with byte fallback from its model file; it puts a space before each text."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any(_SPACE_MARK in name.lstrip(_SPACE_MARK) for name in names):
        raise ValueError("the vocabulary has pieces that reach over the end of a word")
    spelled = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace(_SPACE_MARK, " ").encode() for i, n in enumerate(names)]
    return _vocabulary(lambda words: pieces.encode([w[1:] for w in words], num_threads=1), spelled)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(all ids, where each list starts and the last one ends)."""
    starts = np.cumsum([0, *map(len, ids)])
    return np.fromiter(chain.from_iterable(ids), np.int64, int(starts[-1])), starts


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each text begins, and each space after what is surely no white space.

    A text's last space stays with the word before it: piece models give nothing for a space alone.
    """
    before = np.zeros((3, len(data)), np.uint8)
    for i in range(3):
        before[i, i + 1 :] = data[: len(data) - i - 1]
    one, two, three = before
    # White space beyond ASCII takes two bytes from C2 or three from E1 to E3 on.
    solid = ((one > 0x20) & (one < 0x7F)) | ((one > 0x7F) & (two != 0xC2) & ((three < 0xE1) | (three > 0xE3)))
    solid &= data == 0x20
    solid[offsets[1:] - 1] = False
    solid[offsets[:-1]] = True
    return np.flatnonzero(solid)


def encode_texts(data: np.ndarray, offsets: np.ndarray, vocabularies: tuple[Vocabulary, Vocabulary]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each vocabulary the token ids of all texts, and where each text's begin.

    Every text begins with a space. One that either vocabulary spells otherwise has no tokens.
    """
    starts = word_starts(data, offsets)
    ends = np.append(starts[1:], len(data))
    names = hashing.substring_hashes(hashing.prefix_sums(data), starts, ends)
    _, first, which = np.unique(names, return_index=True, return_inverse=True)
    raw = data.tobytes()
    words = [raw[s:e].decode() for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    of_text = np.searchsorted(starts, offsets)
    found, right = [], np.ones(len(words), bool)
    for vocabulary in vocabularies:
        ids, at = _flat(vocabulary.encode(words))
        spelled = vocabulary.spelled[ids].tolist()
        if b"".join(spelled) != "".join(words).encode():
            right &= [b"".join(spelled[s:e]) == w.encode() for w, s, e in zip(words, at[:-1].tolist(), at[1:].tolist(), strict=True)]
        n = np.diff(at)[which]
        stops = np.concatenate([[0], np.cumsum(n)])
        found.append((ids[np.repeat(at[which] - stops[:-1], n) + np.arange(stops[-1])], stops[of_text]))
    if right.all():
        return found
    whole = np.diff(np.append(0, np.cumsum(~right[which]))[of_text]) == 0
    return [(tokens[np.repeat(whole, np.diff(b))], np.append(0, np.cumsum(np.diff(b) * whole))) for tokens, b in found]


def common_ends(a: np.ndarray, b: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` (rising token ends) of equal values.

    ``stretches`` holds the last byte of each part to walk through. The pointers of all parts
    move together; the one at the smaller end moves on, and both do where they agree.
    """
    stop_a, stop_b = np.searchsorted(a, stretches, "right"), np.searchsorted(b, stretches, "right")
    i, j = np.append(0, stop_a)[:-1], np.append(0, stop_b)[:-1]
    links_a, links_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while True:
        going = (i < stop_a) & (j < stop_b)
        if not going.all():
            i, j, stop_a, stop_b = i[going], j[going], stop_a[going], stop_b[going]
        if not len(i):
            break
        end_a, end_b = a[i], b[j]
        same = end_a == end_b
        links_a.append(i[same])
        links_b.append(j[same])
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


ALIGNED = [StructField(name, ArrayType(IntegerType())) for name in ("a", "b", "a_sizes", "b_sizes")]


def align_tokens(
    docs: DataFrame,
    model_a: bytes,
    model_b: bytes,
    carry: list[str],
    text: str = "text",
    derive: Callable[[list[pa.ListArray]], list[pa.Array]] = list,
    fields: Sequence[StructField] = ALIGNED,
) -> DataFrame:
    """``row`` (the ``carry`` columns), token ids ``a`` and ``b``, and ``a_sizes``, ``b_sizes``.

    The sizes say how many tokens of each side make up each group; the last tokens of a group
    are linked. ``model_a`` is the JSON of a byte-level BPE, ``model_b`` a piece model. Null
    and empty texts, and those that a model spells otherwise, have no tokens. ``derive`` turns
    the four columns of some texts into other ``fields`` before they leave the task.
    """

    def align(texts: pa.Array) -> list[pa.Array]:
        vocabularies = byte_level(model_a), piece_level(model_b)
        parts: list[list[pa.Array]] = []
        for _, data, offsets in hashing.pieces(texts, PIECE_BYTES):
            full = np.diff(offsets) > 0
            spaced = offsets[:-1][full]
            own = np.insert(data, spaced, 0x20)
            starts = np.append(spaced + np.arange(len(spaced)), len(own))
            (a, a_bounds), (b, b_bounds) = encode_texts(own, starts, vocabularies) if len(spaced) else [(np.zeros(0, np.int64), np.zeros(1, np.int64))] * 2
            ends_a, ends_b = np.cumsum(vocabularies[0].lengths[a]), np.cumsum(vocabularies[1].lengths[b])
            text_ends = ends_a[a_bounds[1:][np.diff(a_bounds) > 0] - 1]
            total = int(text_ends[-1]) if len(text_ends) else 0
            links_a, links_b = common_ends(ends_a, ends_b, np.union1d(text_ends, np.arange(STRETCH_BYTES, total, STRETCH_BYTES)))
            every = lambda bounds: np.append(0, bounds[1:])[np.cumsum(np.append(0, full))]
            groups = every(np.searchsorted(links_a, a_bounds))
            aligned = [_lists(a, every(a_bounds)), _lists(b, every(b_bounds)), _lists(np.diff(links_a, prepend=-1), groups), _lists(np.diff(links_b, prepend=-1), groups)]
            parts.append(derive(aligned))
        if not parts:
            return derive([_lists(np.zeros(0), np.zeros(1))] * 4)
        return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]

    return map_texts(docs, text, align, fields, carry, most_rows=500)


@lru_cache(maxsize=1)
def _decimals(n: int) -> np.ndarray:
    """Numbers below ``n`` in decimal, each followed by a comma, a bar and a semicolon in turn."""
    return np.array([f"{i}{mark}" for i in range(n) for mark in ",|;"], object)


def spell_groups(aligned: list[pa.ListArray]) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text: the ids of its groups in decimal."""
    bounds = sum(c.offsets.to_numpy() for c in aligned[:2])
    a, b, a_sizes, b_sizes = (c.values.to_numpy().astype(np.int64) for c in aligned)
    last_a, last_b = np.cumsum(a_sizes) - 1, np.cumsum(b_sizes) - 1
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 2
    # A group's tokens of A follow all tokens of B in earlier groups, and the other way round.
    out = np.empty(len(a) + len(b), np.int64)
    out[np.arange(len(a)) + np.repeat(np.append(0, last_b + 1)[:-1], a_sizes)] = a * 3 + mark_a
    out[np.arange(len(b)) + np.repeat(last_a + 1, b_sizes)] = b * 3 + mark_b
    spelled = _decimals(1 << int(out.max(initial=3) // 3).bit_length())[out].tolist()
    return ["".join(spelled[s:e])[:-1] for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


DIGEST = [*(StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups")), StructField("groups_sha256", StringType()), StructField("links", ArrayType(LongType()))]


def digest_groups(aligned: list[pa.ListArray]) -> list[pa.Array]:
    """Counts, a hash of the groups, and each link as one number: id of A times 2**32 plus id of B."""
    a, b, a_sizes, b_sizes = (c.values.to_numpy().astype(np.int64) for c in aligned)
    links = a[np.cumsum(a_sizes) - 1] << 32 | b[np.cumsum(b_sizes) - 1]
    counts = [pa.array(np.diff(c.offsets.to_numpy()), pa.int64()) for c in aligned[:3]]
    digests = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spell_groups(aligned)]
    return [*counts, pa.array(digests, pa.string()), pa.ListArray.from_arrays(aligned[2].offsets, pa.array(links))]


def count_links(digests: DataFrame) -> DataFrame:
    """``link`` and ``n``, how often its two tokens are linked in all texts.

    Of linked tokens one ends in the other. So there are never more kinds of links than the
    tokens of both vocabularies have bytes, however many texts there are.
    """
    return digests.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def weigh_links(digests: DataFrame, counts: DataFrame) -> DataFrame:
    """``digests`` with ``n_best`` and ``count_sum`` in place of the links.

    ``counts`` comes from ``count_links`` over all texts. A link is among the best if no other
    token of A is linked more often with its token of B.
    """
    table = counts.toPandas().sort_values("link")
    known, n = table["link"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    best = (table["n"] == table.groupby(table["link"] & 0xFFFFFFFF)["n"].transform("max")).to_numpy(np.int64)
    kept = [c for c in digests.columns if c != "links"]
    names = [*kept, "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column(len(kept))
            bounds = links.offsets.to_numpy() - links.offsets[0].as_py()
            at = np.searchsorted(known, links.flatten().to_numpy())
            sums = [np.diff(np.append(0, np.cumsum(values[at]))[bounds]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(s, pa.int64()) for s in sums)], names=names)

    schema = digests.select(kept).schema.add("n_best", "long").add("count_sum", "long")
    return digests.select(*kept, "links").mapInArrow(run, schema)


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document.

    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds ``byte_bpe_50k.json``
    and ``piece_bpe_32k.model``; the driver reads them and sends them to the tasks.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = fresh_dir(spark, "aligned")
    models = (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()
    align_tokens(docs, *models, carry=["doc_id"], derive=digest_groups, fields=DIGEST).write.parquet(path)
    digests = spark.read.parquet(path)
    weighed = weigh_links(digests, count_links(digests))
    return weighed.select("row.doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
