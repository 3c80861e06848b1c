"""Toxicity from confirmed toxic texts and unlabelled text: non-negative PU learning.

Only toxic examples are confirmed; everything else is unlabelled and hides some toxic texts
of its own. The risk of calling unlabelled text toxic is therefore corrected by the share of
toxic texts (the class prior), and kept from falling below zero, which would reward
over-fitting. Several linear classifiers are fitted in parallel tasks, each with all sampled
toxic texts and its own draw of unlabelled texts, and averaged into one table of weights.

Scoring reads every whole text once, where it lies; there is no shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from wryspark.llm import hashing
from wryspark.llm.texts import map_texts, read_table
from wryspark.session import ship_package

# Beside whole words, their first bytes: insults take endings.
PREFIXES = (5, 7)
_IS_WORD = hashing.separators(bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_FILTER_BITS = 20
# Deviations by which a word has to be more frequent in toxic texts to be learned from.
STRONG = 8


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of every word and word beginning."""
    starts, ends, first = hashing.word_bounds(data, offsets, _IS_WORD)
    sums = hashing.prefix_sums(data, hashing._FOLDED_VALUES)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    docs, found = [doc], [hashing.substring_hashes(sums, starts, ends)]
    for n in PREFIXES:
        long = ends - starts > n
        docs.append(doc[long])
        found.append(hashing.mix(hashing.substring_hashes(sums, starts[long], starts[long] + n)))
    return np.concatenate(docs), np.concatenate(found)


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    docs, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row, data, offsets in hashing.pieces(texts):
        doc, feature = _features(data, offsets)
        order = np.lexsort((feature, doc))
        doc, feature = doc[order], feature[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (feature[1:] != feature[:-1])
        docs.append(doc[new] + row)
        found.append(feature[new])
    return np.concatenate(docs), np.concatenate(found)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _places(names: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each feature is among the sorted ``names``, and where)."""
    at = np.minimum(np.searchsorted(names, feature), max(len(names) - 1, 0))
    return (names[at] == feature if len(names) else np.zeros(len(feature), bool)), at


def strength(in_toxic: np.ndarray, in_unlabelled: np.ndarray, n_toxic: int, n_unlabelled: int) -> np.ndarray:
    """How far a word's share of toxic texts lies above its share of unlabelled ones, in deviations."""
    rate = (in_unlabelled + 1) / (n_unlabelled + 1)
    return (in_toxic / n_toxic - rate) / np.sqrt(rate / n_toxic)


def choose_features(in_toxic: np.ndarray, in_unlabelled: np.ndarray, n_toxic: int, n_unlabelled: int, prior: float, most: int) -> np.ndarray:
    """Places of the features to learn from: words much more frequent in toxic than in unlabelled
    texts, and of those only the ones whose unlabelled uses hidden toxic texts can mostly explain.
    """
    z = strength(in_toxic, in_unlabelled, n_toxic, n_unlabelled)
    explained = prior * in_toxic / n_toxic > 0.4 * in_unlabelled / max(n_unlabelled, 1)
    good = np.flatnonzero((z > STRONG) & (in_toxic > 1) & explained)
    return np.sort(good[np.argsort(-z[good], kind="stable")[:most]])


def fit_nnpu(texts: list[np.ndarray], toxic: np.ndarray, prior: float, n_features: int, steps: int = 800, penalty: float = 3e-5) -> np.ndarray:
    """Minimise prior * E_toxic[l(f)] + max(0, E_unlabelled[l(-f)] - prior * E_toxic[l(-f)]).

    ``texts`` holds the features of each text, ``toxic`` says which are confirmed. Returns the
    weights and the intercept. The intercept starts one below the prior's log odds and stays
    there: the clipped risk alone would let it rise.
    """

    def side(own: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        sizes = [len(texts[i]) for i in own]
        return np.repeat(np.arange(len(own)), sizes), np.concatenate([np.zeros(0, np.int64), *(texts[i] for i in own)]), len(own)

    (pd, pc, n_p), (ud, uc, n_u) = side(np.flatnonzero(toxic)), side(np.flatnonzero(~toxic))
    w, moment, scale = (np.zeros(n_features + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior)) - 1
    for step in range(1, steps + 1):
        f_p = np.bincount(pd, w[pc], n_p) + w[-1]
        f_u = np.bincount(ud, w[uc], n_u) + w[-1]
        corrected = np.logaddexp(0, f_u).mean() - prior * np.logaddexp(0, f_p).mean()
        to_u, to_p = np.zeros(n_u), -prior * _sigmoid(-f_p) / n_p
        if corrected > 0:
            to_u, to_p = _sigmoid(f_u) / n_u, to_p - prior * _sigmoid(f_p) / n_p
        grad = np.bincount(pc, to_p[pd], n_features) + np.bincount(uc, to_u[ud], n_features) + penalty * w[:-1]
        grad = np.append(grad, 0.0)
        moment, scale = 0.9 * moment + 0.1 * grad, 0.99 * scale + 0.01 * grad**2
        w -= 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return w


def learns_from(doc_id: Column, folds: int = 5, held_out: int = 0) -> Column:
    """Whether a row's label may be learned from; a row without an id never is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds != held_out, F.lit(False))


def _count_strong(toxic: DataFrame, n_toxic: int, n_unlabelled: int) -> tuple[np.ndarray, np.ndarray]:
    """Features that could be chosen if no unlabelled text had them, sorted, and their toxic texts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, n = np.unique(_distinct(batch.column(0))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], names=["feature", "n"])

    possible = strength(np.arange(n_toxic + 1), np.zeros(n_toxic + 1), n_toxic, n_unlabelled) > STRONG
    least = int(np.argmax(possible)) if possible.any() else n_toxic + 1
    counts = toxic.select("text").mapInArrow(tally, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= max(least, 2)).toPandas()
    names = rows["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], rows["n"].to_numpy(np.int64)[order]


def _count_unlabelled(unlabelled: DataFrame, names: np.ndarray, classifiers: int) -> np.ndarray:
    """For each classifier, how many of its unlabelled texts have each of ``names``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((classifiers, len(names)), np.int64)
        for batch in batches:
            draws = batch.column(1).to_numpy()
            doc, feature = _distinct(batch.column(0))
            own, at = _places(names, feature)
            for i in range(classifiers):
                counts[i] += np.bincount(at[own & (draws[doc] >> i & 1 == 1)], minlength=len(names))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.reshape(-1)[used])], names=["at", "n"])

    rows = unlabelled.select("text", "draws").mapInArrow(tally, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(classifiers * len(names), np.int64)
    counts[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts.reshape(classifiers, -1)


def train(docs: DataFrame, labels: DataFrame, classifiers: int = 4, max_texts: int = 6_000, max_features: int = 5_000) -> ToxicityModel | None:
    """Fit on at most ``max_texts`` toxic texts and as many unlabelled ones per classifier.

    ``docs`` and ``labels`` hold the rows to learn from. The class prior is the toxic share
    of all ``labels``. Texts become features in the tasks that read them; a classifier gets
    only the features chosen for it, however long the texts are. Without a toxic text, or
    words that tell toxic texts apart, there is no model.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic is not null and doc_id is not null")
    total = known.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not total["toxic"]:
        return None
    prior = min(max(total["toxic"] / total["n"], 1e-4), 0.5)
    order = F.xxhash64(F.lit("toxic"), "doc_id")
    toxic_ids = known.where("toxic = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(max_texts)
    toxic = docs.join(F.broadcast(toxic_ids), "doc_id", "left_semi").select("text", F.lit((1 << classifiers) - 1).alias("draws"), F.lit(True).alias("toxic"))
    share = min(1.0, max_texts / max(docs.count(), 1))
    drawn = lambda i: F.pmod(F.xxhash64(F.lit("unlabelled"), "doc_id", F.lit(i)), F.lit(1 << 30)) < share * (1 << 30)
    draws = sum(F.when(drawn(i), 1 << i).otherwise(0) for i in range(classifiers))
    unlabelled = docs.select("text", draws.alias("draws"), F.lit(False).alias("toxic")).where("draws > 0")
    n_toxic = toxic.count()
    n_unlabelled = unlabelled.agg(*(F.count_if(F.col("draws").bitwiseAND(1 << i) > 0) for i in range(classifiers))).first()
    if not n_toxic or not all(n_unlabelled):
        return None
    names, in_toxic = _count_strong(toxic, n_toxic, max(n_unlabelled))
    in_unlabelled = _count_unlabelled(unlabelled, names, classifiers)
    chosen = [choose_features(in_toxic, counts, n_toxic, n, prior, max_features) for counts, n in zip(in_unlabelled, n_unlabelled, strict=True)]

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = batch.column(1).to_numpy()
            doc, feature = _distinct(batch.column(0))
            own, at = _places(names, feature)
            doc, at = doc[own], at[own]
            for i, places in enumerate(chosen):
                mine, column = _places(places, at)
                bounds = np.searchsorted(doc[mine], np.arange(len(draws) + 1))
                found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(column[mine]))
                rows = pa.RecordBatch.from_arrays([pa.array(np.full(len(draws), i, np.int32)), batch.column(2), found], names=["classifier", "toxic", "features"])
                yield rows.filter(pa.array(draws >> i & 1 == 1))

    def fit(group: pa.Table) -> pa.Table:
        places = chosen[group.column("classifier")[0].as_py()]
        weights = fit_nnpu([f.values.to_numpy() for f in group.column("features")], group.column("toxic").to_numpy(), prior, len(places))
        is_bias = np.arange(len(weights)) == len(places)
        return pa.table({"feature": np.append(names[places].view(np.int64), 0), "weight": weights, "bias": is_bias})

    selected = toxic.unionByName(unlabelled).mapInArrow(select, "classifier int, toxic boolean, features array<long>")
    rows = selected.groupBy("classifier").applyInArrow(fit, "feature long, weight double, bias boolean").toPandas()
    bias = rows.loc[rows["bias"], "weight"].sum() / classifiers
    weights = rows[~rows["bias"]].groupby("feature")["weight"].sum() / classifiers
    features = weights.index.to_numpy(np.int64).view(np.uint64)
    by_hash = np.argsort(features)
    return ToxicityModel(features[by_hash], weights.to_numpy()[by_hash], float(bias))


def score_texts(docs: DataFrame, model: ToxicityModel | None, carry: list[str], text: str = "text") -> DataFrame:
    """``row`` (the ``carry`` columns) and ``score``: 0 to 1, higher for toxic.

    Null and empty texts get the score of a text without any known word. Without a model
    every score is 0.
    """

    def score(texts: pa.Array) -> Iterator[pa.Array]:
        out = np.zeros(len(texts))
        if model is None:
            return [pa.array(out)]
        slots = np.zeros(1 << _FILTER_BITS, bool)
        slots[model.features >> np.uint64(64 - _FILTER_BITS)] = True
        for row, data, offsets in hashing.pieces(texts):
            doc, feature = _features(data, offsets)
            near = slots[feature >> np.uint64(64 - _FILTER_BITS)]
            doc, feature = doc[near], feature[near]
            at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
            own = model.features[at] == feature if len(at) else np.zeros(0, bool)
            seen = np.unique(doc[own] * len(model.features) + at[own]) if own.any() else np.zeros(0, np.int64)
            total = np.bincount(seen // max(len(model.features), 1), model.weights[seen % max(len(model.features), 1)], len(offsets) - 1)
            out[row : row + len(offsets) - 1] = _sigmoid(total + model.bias)
        return [pa.array(out)]

    return map_texts(docs, text, score, [StructField("score", DoubleType())], carry)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    usable = learns_from(F.col("doc_id"))
    model = train(docs.where(usable).select("doc_id", "text"), labels.where(usable))
    scored = score_texts(docs, model, carry=["doc_id"])
    held_out = F.coalesce(F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return scored.select("row.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents scored below ``threshold``, with their columns as they were."""
    usable = learns_from(F.col("doc_id"))
    model = train(docs.where(usable).select("doc_id", "text"), labels.where(usable))
    return score_texts(docs, model, carry=docs.columns).where(F.col("score") < threshold).select("row.*")
