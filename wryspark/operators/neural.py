"""Scoring with fixed CNN and LSTM weights, batch-vectorized with NumPy.

Spark tokenizes and pads in the JVM; the weights travel once per executor
as a broadcast variable; each Arrow batch is scored with array operations
over all its rows at once (no per-row model call). A row's score depends
only on its own tokens.

CNN (one embedding lookup, then per width w and filter f):
    v[p] = bias[f] + sum_{k<w, d} W[f, k*D + d] * x[p+k, d]
    pooled[f] = max_p relu(v[p]);  logit = out_b + out_w . pooled
LSTM (gates i, f, g, o in blocks of H; states start at zero):
    z = W_ih x + W_hh h + b;  c = f*c + i*g;  h = o*tanh(c)
    logit = out_b + out_w . [h_fwd_final, h_bwd_final]
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from wryspark.operators.vector_groups import map_vectors, token_chunks
from wryspark.session import ship_package
from wryspark.sources.checkpoints import Weights

CNN_WIDTHS = (3, 4, 5)


def _token_ids(tokens: pd.Series, index: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of token lists to embedding rows (unknown -> 0) and lengths."""
    lengths = np.fromiter((0 if t is None else len(t) for t in tokens), dtype=np.int64, count=len(tokens))
    if lengths.sum() == 0:
        return np.zeros(0, dtype=np.int64), lengths
    flat = np.concatenate([np.asarray(t, dtype=object) for t in tokens if t is not None and len(t)])
    ids = index.get_indexer(flat)
    ids[ids < 0] = 0
    return ids.astype(np.int64), lengths


def cnn_logits(ids: np.ndarray, lengths: np.ndarray, w: Weights, widths=CNN_WIDTHS) -> np.ndarray:
    """Logits for rows whose concatenated embedding ids are ``ids``."""
    return cnn_from_vectors(w.tensors["embedding"][ids], lengths, w, widths)


def cnn_from_vectors(x: np.ndarray, lengths: np.ndarray, w: Weights, widths=CNN_WIDTHS) -> np.ndarray:
    """Logits for rows whose concatenated token vectors are the rows of ``x``."""
    dim = x.shape[1]
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    pooled = []
    for width in widths:
        kernel = w.tensors[f"conv{width}.weight"]
        bias = w.tensors[f"conv{width}.bias"].reshape(-1)
        n_filters = kernel.shape[0]
        n_win = len(x) - width + 1
        out = np.full((len(lengths), n_filters), -np.inf)
        ok = lengths >= width
        if n_win > 0 and ok.any():
            windows = np.lib.stride_tricks.sliding_window_view(x, (width, dim)).reshape(n_win, width * dim)
            v = windows @ kernel.T + bias
            # Windows of row i start at starts[i] .. starts[i] + len - width.
            seg_start = starts[ok]
            seg_end = seg_start + lengths[ok] - width + 1
            bounds = np.empty(2 * len(seg_start), dtype=np.int64)
            bounds[0::2] = seg_start
            bounds[1::2] = np.minimum(seg_end, n_win)
            padded = np.vstack([v, np.full((1, n_filters), -np.inf)])
            out[ok] = np.maximum.reduceat(padded, bounds, axis=0)[0::2]
        pooled.append(np.maximum(out, 0.0))
    feats = np.hstack(pooled)
    out_w = w.tensors["output.weight"].reshape(-1)
    out_b = float(w.tensors["output.bias"].reshape(-1)[0])
    return feats @ out_w + out_b


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _lstm_final(x: np.ndarray, lengths: np.ndarray, w_ih, w_hh, bias, reverse: bool) -> np.ndarray:
    """Final hidden state per row, all rows stepped together (longest first)."""
    hidden = w_hh.shape[1]
    n = len(lengths)
    h = np.zeros((n, hidden))
    if n == 0 or lengths.max(initial=0) == 0:
        return h
    order = np.argsort(-lengths, kind="stable")
    lens = lengths[order]
    starts = (np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64))[order]
    hs = np.zeros((n, hidden))
    cs = np.zeros((n, hidden))
    proj = x @ w_ih.T + bias  # input projection for every token at once
    for t in range(int(lens[0])):
        active = int(np.searchsorted(-lens, -t, side="left"))  # rows longer than t
        pos = starts[:active] + (lens[:active] - 1 - t if reverse else t)
        z = proj[pos] + hs[:active] @ w_hh.T
        i = _sigmoid(z[:, 0:hidden])
        f = _sigmoid(z[:, hidden:2 * hidden])
        g = np.tanh(z[:, 2 * hidden:3 * hidden])
        o = _sigmoid(z[:, 3 * hidden:4 * hidden])
        cs[:active] = f * cs[:active] + i * g
        hs[:active] = o * np.tanh(cs[:active])
    h[order] = hs
    return h


def lstm_logits(ids: np.ndarray, lengths: np.ndarray, w: Weights) -> np.ndarray:
    """Logits of a one-layer bidirectional LSTM over each row's embeddings."""
    return lstm_from_vectors(w.tensors["embedding"][ids], lengths, w)


def lstm_from_vectors(x: np.ndarray, lengths: np.ndarray, w: Weights) -> np.ndarray:
    """Logits of the bidirectional LSTM for rows whose concatenated token vectors are ``x``."""
    finals = []
    for name, reverse in (("fwd", False), ("bwd", True)):
        finals.append(
            _lstm_final(
                x,
                lengths,
                w.tensors[f"{name}.w_ih"],
                w.tensors[f"{name}.w_hh"],
                w.tensors[f"{name}.bias"].reshape(-1),
                reverse,
            )
        )
    feats = np.hstack(finals)
    out_w = w.tensors["output.weight"].reshape(-1)
    out_b = float(w.tensors["output.bias"].reshape(-1)[0])
    return feats @ out_w + out_b


def _output_schema(df: DataFrame, key: str, carry: tuple[str, ...]) -> StructType:
    return StructType(
        [
            StructField(key, df.schema[key].dataType),
            *[df.schema[c] for c in carry],
            StructField("logit", DoubleType()),
            StructField("probability", DoubleType()),
            StructField("label", IntegerType()),
        ]
    )


def _decisions(z: np.ndarray) -> list[np.ndarray]:
    """Logits, probabilities and labels."""
    p = 1.0 / (1.0 + np.exp(-z))
    return [z, p, (p > 0.5).astype(np.int32)]


def _result(part: pd.DataFrame, key: str, carry: tuple[str, ...], z: np.ndarray) -> pd.DataFrame:
    out = {c: part[c].to_numpy() for c in (key, *carry)}
    return pd.DataFrame(out | dict(zip(("logit", "probability", "label"), _decisions(z))))


def score_tokens(
    df: DataFrame,
    weights: Weights,
    kind: str,
    key: str = "id",
    tokens: str = "tokens",
    max_tokens_per_chunk: int = 200_000,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """(key, *carry, logit, probability, label) for every row of ``df``.

    ``key`` identifies a row. With a small embedding the whole model is
    broadcast once and tokens are looked up in the worker. With a large one
    (``weights.embedding_table``) each group of rows gets the vectors of its
    distinct tokens from a join, and only the dense weights are broadcast. Batches are cut further so no
    chunk holds more than ``max_tokens_per_chunk`` tokens, which bounds
    memory for very long texts. ``carry`` columns pass through unchanged, so
    callers need no join back to their rows.
    """
    if kind not in ("cnn", "lstm"):
        raise ValueError("kind must be 'cnn' or 'lstm'")
    if weights.embedding_table is not None:
        return _score_joined(df, weights, kind, key, tokens, max_tokens_per_chunk, carry)
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)
    logits = cnn_logits if kind == "cnn" else lstm_logits

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = shared.value
        index = pd.Index(w.tokens)
        for batch in batches:
            sizes = batch[tokens].map(lambda t: 0 if t is None else len(t)).to_numpy()
            for start, stop in token_chunks(sizes, max_tokens_per_chunk):
                part = batch.iloc[start:stop]
                ids, lengths = _token_ids(part[tokens], index)
                yield _result(part, key, carry, logits(ids, lengths, w))

    return df.select(key, *carry, tokens).mapInPandas(score, _output_schema(df, key, carry))


def _score_joined(
    df: DataFrame,
    weights: Weights,
    kind: str,
    key: str,
    tokens: str,
    max_tokens_per_chunk: int,
    carry: tuple[str, ...],
) -> DataFrame:
    """Scoring for an embedding too large to broadcast: each group of rows gets the vectors of its tokens."""
    shared = df.sparkSession.sparkContext.broadcast(weights.dense())
    from_vectors = cnn_from_vectors if kind == "cnn" else lstm_from_vectors

    def score(vectors: np.ndarray, lengths: np.ndarray) -> list:
        return _decisions(from_vectors(vectors.astype(np.float64), lengths, shared.value))

    docs = df.select(key, *carry, tokens)
    fields = _output_schema(df, key, carry).fields[1 + len(carry):]
    return map_vectors(docs, weights.embedding_table, tokens, weights.unknown_vector, score, fields, max_tokens_per_chunk)
