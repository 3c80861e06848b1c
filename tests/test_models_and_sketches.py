"""Fixed-weight scoring, metrics, sketches and round trips."""

import collections
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DoubleType, StructField
from wryspark.operators.neural import score_tokens
from wryspark.operators.sketches import heavy_hitters
from wryspark.sources.checkpoints import Weights
from wryspark.sources.tsv import read_tsv, write_tsv


def _one_dim_weights(kind):
    w = Weights(kind, 1)
    w.tokens = ["<unk>", "<pad>", "a", "b", "c"]
    w.tensors["embedding"] = np.array([[0.0], [0.0], [1.0], [-2.0], [3.0]])
    if kind == "cnn":
        w.tensors.update(
            {
                "conv3.weight": np.array([[1.0, -1.0, 0.0]]),
                "conv3.bias": np.array([[0.0]]),
                "conv4.weight": np.zeros((1, 4)),
                "conv4.bias": np.array([[0.0]]),
                "conv5.weight": np.zeros((1, 5)),
                "conv5.bias": np.array([[0.0]]),
                "output.weight": np.array([[0.5, 0.0, 0.0]]),
                "output.bias": np.array([[-1.0]]),
            }
        )
    else:
        for d in ("fwd", "bwd"):
            w.tensors[f"{d}.w_ih"] = np.full((4, 1), 0.5)
            w.tensors[f"{d}.w_hh"] = np.full((4, 1), 0.25)
            w.tensors[f"{d}.bias"] = np.zeros((1, 4))
        w.tensors["output.weight"] = np.array([[1.0, 1.0]])
        w.tensors["output.bias"] = np.array([[0.0]])
    return w


def test_lstm_fixture_and_batch_independence(spark):
    w = _one_dim_weights("lstm")
    df = spark.createDataFrame(
        [(1, ["a", "b", "c"]), (2, ["a", "b", "c", "a", "b", "c", "zzz"]), (3, [])], "id long, tokens array<string>"
    )
    got = {r["id"]: r for r in score_tokens(df, w, "lstm").collect()}
    assert got[1]["logit"] == pytest.approx(0.636609, abs=1e-6)
    assert got[1]["probability"] == pytest.approx(0.653987, abs=1e-6)
    assert got[3]["logit"] == pytest.approx(0.0)
    assert got[3]["label"] == 0  # probability exactly 0.5 is label 0
    alone = score_tokens(df.filter("id = 1").repartition(1), w, "lstm").first()
    assert alone["logit"] == pytest.approx(got[1]["logit"], abs=1e-12)


def test_cnn_windows_stay_inside_each_row(spark):
    w = _one_dim_weights("cnn")
    df = spark.createDataFrame(
        [(1, ["a", "b", "c", "<pad>", "<pad>"]), (2, ["c", "a", "<pad>", "<pad>", "<pad>"])], "id long, tokens array<string>"
    )
    got = {r["id"]: r["logit"] for r in score_tokens(df, w, "cnn").collect()}
    # Row 1: windows (1,-2,3),(-2,3,0),(3,0,0): conv = x0 - x1 -> 3, -5, 3 -> pooled 3.
    assert got[1] == pytest.approx(0.5 * 3 - 1.0)
    # Row 2: windows (3,1,0),(1,0,0),(0,0,0): 2, 1, 0 -> pooled 2.
    assert got[2] == pytest.approx(0.5 * 2 - 1.0)


def test_heavy_hitters_against_exact_counts(spark):
    words = ["the"] * 500 + ["a"] * 120 + [f"w{i}" for i in range(2000)] + ["b"] * 3
    df = spark.createDataFrame([(t,) for t in words], "token string").repartition(4)
    got = {r["token"]: r["est_freq"] for r in heavy_hitters(df, "token", support=0.01, error=0.002).collect()}
    exact = collections.Counter(words)
    n = len(words)
    for token, freq in exact.items():
        if freq > 0.01 * n:
            assert token in got
        if freq < 0.008 * n:
            assert token not in got
    for token, est in got.items():
        assert exact[token] - 0.002 * n <= est <= exact[token]


def test_tsv_round_trip_of_odd_texts(spark, tmp_path):
    # Made-up texts with quotes, tabs, newlines, blanks and NA markers.
    rows = [(1, 'a "q"\tb\nc'), (2, None), (3, "NA"), (4, "  sp  "), (5, "null"), (6, ""), (7, "x\r\ny")]
    df = spark.createDataFrame(rows, "id long, comment string")
    write_tsv(df, str(tmp_path / "t"))
    back = read_tsv(spark, str(tmp_path / "t"), "id long, comment string").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: r[0])


def test_carried_columns_pass_through_scoring_unchanged(spark):
    import datetime as dt

    t = dt.datetime(2016, 2, 29, 23, 59, 59, 123456)
    df = spark.createDataFrame(
        [(1, ["a", "b", "c"], t, "x"), (2, [], None, None), (3, ["c", "c", "a", "b", "a"], t, "y\ttab")],
        "id long, tokens array<string>, at timestamp, note string",
    )
    got = score_tokens(df, _one_dim_weights("cnn"), "cnn", carry=("at", "note"))
    assert got.columns == ["id", "at", "note", "logit", "probability", "label"]
    assert sorted((r["id"], r["at"], r["note"]) for r in got.collect()) == sorted(
        (r["id"], r["at"], r["note"]) for r in df.collect()
    )


def test_cnn_accuracy_by_subreddit_adds_up_to_the_test_evaluation(spark, sf001):
    from wryspark.plans.scoring import cnn_accuracy_by_subreddit, cnn_holdout_evaluation

    per_forum = cnn_accuracy_by_subreddit(spark, sf001).collect()
    whole = cnn_holdout_evaluation(spark, sf001).first()
    assert sum(r["n_test"] for r in per_forum) == whole["n_rows"]
    assert sum(r["n_correct"] for r in per_forum) == round(whole["accuracy"] * whole["n_rows"])
    for r in per_forum:
        assert r["accuracy"] == pytest.approx(r["n_correct"] / r["n_test"])


def test_stream_lstm_scoring_equals_batch_scoring(spark, sf001, tmp_path):
    from wryspark.plans.scoring import lstm_scores
    from wryspark.streaming.scoring import stream_lstm_scoring

    streamed = stream_lstm_scoring(spark, sf001, out_dir=str(tmp_path / "out")).select("id", "logit", "label")
    batch = lstm_scores(spark, sf001).select("id", "logit", "label")
    a, b = ({r["id"]: r for r in df.collect()} for df in (streamed, batch))
    assert a.keys() == b.keys()
    for i, row in a.items():
        # Sums are taken over other groups of comments, which may change the last digits.
        assert math.isclose(row["logit"], b[i]["logit"], rel_tol=1e-9, abs_tol=1e-9)
        assert row["label"] == b[i]["label"]


def test_checkpoint_with_unnamed_embedding_rows_scores(spark, odd_dir):
    """An embedding row without a token is no word's vector; the others keep their places."""
    from wryspark.sources.checkpoints import load_weights, read_checkpoints

    ckpt = read_checkpoints(spark, odd_dir)
    named = {r["row_idx"]: r["token"] for r in ckpt.where("model = 'cnn' and tensor = 'embedding'").collect()}
    assert None in named.values()
    tokens = load_weights(ckpt, "cnn").tokens
    assert all(named[i] in (None, token) for i, token in enumerate(tokens)) and None not in tokens


def test_tsv_columns_bind_by_name(spark, tmp_path):
    (tmp_path / "t.tsv").write_text("comment\tlabel\nhello\t1\n")
    assert [tuple(r) for r in read_tsv(spark, str(tmp_path / "t.tsv"), "label int, comment string").collect()] == [(1, "hello")]


@pytest.mark.parametrize("kind", ["cnn", "lstm"])
def test_joined_embedding_scores_equal_broadcast_scores(spark, sf001, kind):
    from wryspark.plans.common import unlabeled
    from wryspark.plans.scoring import score_rows
    from wryspark.sources.checkpoints import load_weights, read_checkpoints

    ckpt = read_checkpoints(spark, sf001)
    small = load_weights(ckpt, kind)
    large = load_weights(ckpt, kind, max_broadcast_bytes=0)
    assert small.embedding_table is None and "embedding" in small.tensors
    assert large.embedding_table is not None and "embedding" not in large.tensors
    assert np.allclose(large.unknown_vector, small.tensors["embedding"][0])
    docs = unlabeled(spark, sf001)
    a = {r["id"]: r for r in score_rows(docs, small, kind, key="id").collect()}
    b = {r["id"]: r for r in score_rows(docs, large, kind, key="id").collect()}
    assert a.keys() == b.keys() and len(a) == docs.count()
    for i, row in a.items():
        assert math.isclose(row["logit"], b[i]["logit"], rel_tol=1e-9, abs_tol=1e-9)
        assert row["label"] == b[i]["label"]


def test_vectors_of_groups(spark):
    """Every token gets its own vector, however the rows are grouped and cut."""
    from wryspark.operators.encode import embed_sequences
    from wryspark.operators.vector_groups import map_vectors

    table = spark.createDataFrame([(i, [float(i), -float(i)]) for i in range(50)], "token_id int, vector array<float>")
    lists = [[(i * k) % 60 for k in range(i % 7)] for i in range(300)] + [None, [], [3, None, 3], [7] * 500]
    docs = spark.createDataFrame(list(enumerate(lists)), "id int, token_ids array<int>")
    vector = lambda i: [0.0, 0.0] if i is None or i >= 50 else [float(i), -float(i)]
    got = {r["id"]: r["embedded"] for r in embed_sequences(docs, table, "id").collect()}
    assert got == {i: [vector(t) for t in ids or []] for i, ids in enumerate(lists)}

    def sums(vectors, lengths):
        ends = np.cumsum(lengths)
        return [[float(vectors[end - n:end, 0].sum()) for n, end in zip(lengths, ends)]]

    field = StructField("total", DoubleType())
    small = map_vectors(docs, table, "token_ids", np.zeros(2, np.float32), sums, [field], chunk_tokens=5, group_tokens=20)
    assert {r["id"]: r["total"] for r in small.collect()} == {i: sum(v[0] for v in rows) for i, rows in got.items()}
    assert embed_sequences(docs.limit(0), table, "id").collect() == []


def test_saved_model_of_any_number_of_rows_is_restored(spark):
    """A made-up model with more dense rows than its embedding has comes back value for value."""
    from wryspark.sources.checkpoints import load_weights

    dense = spark.range(300_000).selectExpr("'m' model", "1 epoch", "'wide' tensor", "int(id) row_idx", "string(null) token", "array(float(id)) weights")
    words = spark.createDataFrame([("m", 1, "embedding", i, w, [float(i)]) for i, w in enumerate(["<unk>", "<pad>", "so"])], dense.schema)
    restored = load_weights(dense.unionAll(words), "m")
    assert (restored.tensors["wide"][:, 0] == np.arange(300_000)).all() and restored.tokens == ["<unk>", "<pad>", "so"]


def test_embedded_sequences_are_written_plainly(spark, tmp_path):
    from wryspark.operators.encode import embed_sequences

    docs = spark.createDataFrame([(1, [1, 2, 1])] * 500, "id long, token_ids array<int>")
    table = spark.createDataFrame([(1, [0.5, 1.5]), (2, [2.5, 3.5])], "token_id int, vector array<float>")
    embed_sequences(docs, table, "id").coalesce(1).write.parquet(f"{tmp_path}/out")
    row_group = pq.ParquetFile(next((tmp_path / "out").glob("*.parquet"))).metadata.row_group(0)
    dictionaries = {row_group.column(i).path_in_schema: row_group.column(i).has_dictionary_page for i in range(row_group.num_columns)}
    assert dictionaries == {"id": True, "embedded.list.element.list.element": False}
