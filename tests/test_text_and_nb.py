"""Tokenizers, vocabularies and naive Bayes on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from wryspark.functions.text import (
    lowercase_tokens,
    pad_to_min,
    punct_tokens,
    remove_words,
    whitespace_tokens,
    word_tokens,
)
from wryspark.operators.encode import encode_tokens
from wryspark.operators.naive_bayes import nb_fit, nb_scores
from wryspark.operators.vocab import count_vocabulary, label_vocabulary, sequence_vocabulary

# Made-up comments for the tests.
LABELLED = [
    (0, 1, "Oh great another Monday"),
    (1, 1, "Oh great great idea"),
    (2, 0, "great idea thanks"),
    (3, 0, "thanks for the idea"),
    (4, 1, "Oh the joy"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(LABELLED, "id long, label int, comment string")


def test_tokenizers_on_mixed_text(spark):
    df = spark.createDataFrame([("Don't  été a_b I x2",), ("",), (None,), ("/s x　y\x1cz",)], "t string")
    rows = df.select(
        word_tokens("t").alias("w"), whitespace_tokens("t").alias("ws"), punct_tokens("t").alias("p")
    ).collect()
    assert rows[0]["w"] == ["Don", "été", "a_b", "x2"]
    assert rows[0]["ws"] == ["Don't", "été", "a_b", "I", "x2"]
    assert rows[0]["p"] == ["Don", "'", "t", "été", "a_b", "I", "x2"]
    assert rows[1]["w"] == [] and rows[1]["ws"] == [] and rows[1]["p"] == []
    assert rows[2]["w"] is None
    assert rows[3]["ws"] == ["/s", "x", "y", "z"]
    assert rows[3]["p"] == ["/", "s", "x", "y", "z"]


def test_decomposed_accent_splits_word_tokens(spark):
    df = spark.createDataFrame([("café ok",)], "t string")
    assert df.select(word_tokens("t")).first()[0] == ["cafe", "ok"]
    assert df.select(punct_tokens("t")).first()[0] == ["cafe", "́", "ok"]


def test_stop_words_are_case_sensitive_and_keep_repeats(spark):
    df = spark.createDataFrame([(["The", "the", "joy", "joy"],)], "t array<string>")
    assert df.select(remove_words("t", ["the", "the"])).first()[0] == ["The", "joy", "joy"]


def test_padding_and_lowercase(spark):
    df = spark.createDataFrame([(["Oh", "great", "day"],), (["a", "b", "c", "d", "e", "f"],)], "t array<string>")
    rows = df.select(pad_to_min("t", 5).alias("p"), lowercase_tokens("t").alias("l")).collect()
    assert rows[0]["p"] == ["Oh", "great", "day", "<pad>", "<pad>"]
    assert rows[1]["p"] == ["a", "b", "c", "d", "e", "f"]
    assert rows[0]["l"] == ["oh", "great", "day"]


def test_count_vocabulary_code_point_order(labelled):
    vocab = count_vocabulary(labelled.withColumn("tokens", word_tokens("comment")), min_df=2)
    rows = sorted((r["term_id"], r["term"], r["doc_freq"]) for r in vocab.collect())
    assert rows == [(0, "Oh", 3), (1, "great", 3), (2, "idea", 3), (3, "thanks", 2), (4, "the", 2)]


def test_sequence_vocabulary_and_encoding(spark, labelled):
    docs = labelled.withColumn("tokens", whitespace_tokens("comment"))
    vocab = sequence_vocabulary(docs)
    by_id = {r["token_id"]: r["token"] for r in vocab.collect()}
    assert [by_id[i] for i in range(11)] == [
        "<unk>", "<pad>", "great", "Oh", "idea", "thanks", "the", "Monday", "another", "for", "joy"
    ]
    top = sequence_vocabulary(docs, max_size=2)
    assert sorted(r["token"] for r in top.collect()) == sorted(["<unk>", "<pad>", "great", "Oh"])
    probe = spark.createDataFrame([(9, "Oh great day")], "id long, comment string")
    probe = probe.withColumn("tokens", pad_to_min(whitespace_tokens("comment"), 5))
    assert encode_tokens(probe, vocab, key="id").first()["token_ids"] == [3, 2, 0, 1, 1]
    empty = spark.createDataFrame([(1, "")], "id long, comment string").withColumn("tokens", whitespace_tokens("comment"))
    assert encode_tokens(empty, vocab, key="id").first()["token_ids"] == []


def test_label_vocabulary_orders(labelled):
    freq = {r["label"]: r["label_id"] for r in label_vocabulary(labelled).collect()}
    assert freq == {"1": 0, "0": 1}
    value = {r["label"]: r["label_id"] for r in label_vocabulary(labelled, order="value").collect()}
    assert value == {"0": 0, "1": 1}


def test_naive_bayes_fixture(spark, labelled):
    docs = labelled.withColumn("tokens", word_tokens("comment"))
    vocab = count_vocabulary(docs, min_df=2)
    model = nb_fit(docs, vocab)
    probs = {(r["label"], r["term"]): math.exp(r["log_prob"]) for r in model.table.collect()}
    assert probs[(0, "Oh")] == pytest.approx(1 / 11)
    assert probs[(1, "Oh")] == pytest.approx(4 / 13)
    assert probs[(0, "idea")] == pytest.approx(3 / 11)
    assert probs[(1, "thanks")] == pytest.approx(1 / 13)
    for c in (0, 1):
        assert sum(p for (label, _), p in probs.items() if label == c) == pytest.approx(1.0)
    # Made-up comments to score, including a missing text and one with no known term.
    unlabelled = spark.createDataFrame(
        [(0, "Oh great"), (1, "thanks"), (2, None), (3, "You are amazing"), (4, "oh idea")], "id long, comment string"
    ).withColumn("tokens", word_tokens(F.coalesce("comment", F.lit("nan"))))
    scored = {r["id"]: r for r in nb_scores(unlabelled, model, key="id").collect()}
    expected = {
        0: (-5.018934, -2.868136, 1),
        1: (-2.215574, -3.075775, 0),
        2: (-0.916291, -0.510826, 1),
        3: (-0.916291, -0.510826, 1),
        4: (-2.215574, -2.382628, 0),
    }
    for i, (s0, s1, label) in expected.items():
        assert scored[i]["score0"] == pytest.approx(s0, abs=1e-6)
        assert scored[i]["score1"] == pytest.approx(s1, abs=1e-6)
        assert scored[i]["prediction"] == label


def test_joined_stop_word_removal_equals_literal_removal(spark, sf001, odd_dir):
    from wryspark.operators.encode import drop_listed_tokens
    from wryspark.plans.common import labeled, unlabeled, with_word_tokens
    from wryspark.sources.stop_words import load_stop_words

    for data_dir in (sf001, odd_dir):
        listed = load_stop_words(spark, data_dir)
        table = load_stop_words(spark, data_dir, max_literal=0)
        assert isinstance(listed, list) and not isinstance(table, list)
        for rows in (labeled(spark, data_dir), unlabeled(spark, data_dir)):
            a = with_word_tokens(rows, listed)
            b = with_word_tokens(rows, table)
            assert b.columns == a.columns
            assert sorted(map(repr, b.collect())) == sorted(map(repr, a.collect()))
    df = spark.createDataFrame(
        [(1, ["The", "the", "joy", "the"]), (2, None), (3, []), (4, ["the"])], "id int, tokens array<string>"
    )
    words = spark.createDataFrame([("the",), ("the",)], "word string")
    got = {r["id"]: r["tokens"] for r in drop_listed_tokens(df, words).collect()}
    assert got == {1: ["The", "joy"], 2: None, 3: [], 4: []}
