"""Jobs that fit, save and compare comment classifiers, on small tables."""

import gzip
import math
import random
import re
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wryspark.operators.count_tree import fit_count_tree
from wryspark.operators.held_out import score_held_out
from wryspark.operators.labeler import comment_labeler
from wryspark.plans import batching, classifiers, naive_bayes, splits
from wryspark.sources import tsv
from wryspark.sources.tsv import read_tsv, with_positions


def separate_fit(rows, test_group, knows, all_rows):
    """Naive Bayes of the rows that ``knows`` accepts, fitted and applied in plain Python."""
    train = [r for r in rows if knows(r[1], test_group)]
    seen = Counter(t for r in (rows if all_rows else train) for t in set(r[3]))
    vocab = {t for t, n in seen.items() if n >= 2}
    counts = [Counter(t for r in train if r[2] == c for t in r[3] if t in vocab) for c in (0, 1)]
    for key, group, _, tokens in rows:
        if group == test_group:
            scores = []
            for c in (0, 1):
                own = sum(r[2] == c for r in train)
                each = [math.log((counts[c][t] + 1) / (sum(counts[c].values()) + len(vocab))) for t in tokens if t in vocab]
                scores.append(math.log(own / len(train)) + sum(each) if own else None)
            yield key, scores


@pytest.mark.parametrize("in_order", [False, True])
def test_one_count_equals_a_fit_for_every_group(spark, in_order):
    words = "red green blue cold warm wet dry old new".split()
    rows = [(i, i * 7 % 4, int(i % 3 == 0 and i * 7 % 4 > 0), [words[(i * k) % 9] for k in range(1, i % 6)]) for i in range(40)]
    table = spark.createDataFrame(rows, "row_key long, group int, label int, tokens array<string>")
    scores, models = score_held_out(table, in_order=in_order)
    found = {r["row_key"]: r["all"] for r in scores.collect()}
    assert len(found) == len(rows) and models.count() == 4
    knows = (lambda g, own: g < own) if in_order else (lambda g, own: g != own)
    for group in range(int(in_order), 4):
        for key, (zero, one) in separate_fit(rows, group, knows, all_rows=not in_order):
            assert found[key]["score0"] == (zero if zero is None else pytest.approx(zero))
            assert found[key]["score1"] == (one if one is None else pytest.approx(one))
            assert zero is not None and found[key]["prediction"] == (one is not None and one > zero)


def test_tsv_columns_bind_by_name_and_positions_have_no_gaps(spark, tmp_path):
    # Made-up files with different column orders; records span lines.
    (tmp_path / "a b.tsv").write_text('comment\tlabel\textra\n"one\nline\tmore"\t1\tx\n""\t0\ty\n')
    (tmp_path / "b.tsv").write_text('label\tcomment\n1\tthird\n0\t"says ""no"""\n')
    rows = with_positions(read_tsv(spark, str(tmp_path), "label int, comment string", source=True)).orderBy("id").collect()
    assert [(r["id"], r["label"], r["comment"]) for r in rows] == [(0, 1, "one\nline\tmore"), (1, 0, ""), (2, 1, "third"), (3, 0, 'says "no"')]
    with pytest.raises(ValueError, match="no column score"):
        read_tsv(spark, str(tmp_path), "score int")


def test_headers_are_read_without_the_rows_below(spark, tmp_path):
    # A made-up file that is cut off on purpose, so reading it to its end is an error; another is empty.
    rows = "".join(f"{random.Random(i).random()}\t{i}\n" for i in range(100_000))
    whole = gzip.compress(f"comment\tlabel\n{rows}".encode())
    (tmp_path / "a b.tsv.gz").write_bytes(whole[: len(whole) // 2])
    (tmp_path / "c.tsv").write_text("")
    (tmp_path / "d.tsv").write_text("label\tcomment\n1\tx\n")
    found = tsv._headers(spark, str(tmp_path))
    assert {names: [f.rsplit("/", 1)[1] for f in files] for names, files in found.items()} == {("comment", "label"): ["a b.tsv.gz"], ("label", "comment"): ["d.tsv"]}


def test_reports_follow_from_the_confusion_counts(spark, odd_dir):
    found = {(r["model"], r["label"]): r for r in classifiers.classifier_comparison(spark, odd_dir, svm_steps=5, tree_depth=2).collect()}
    cells = {(r["label"], r["prediction"]): r["n"] for r in naive_bayes.nb_holdout_confusion(spark, odd_dir).collect()}
    assert len(found) == 6
    for label in (0, 1):
        own = found["naive_bayes", label]
        assert own["support"] == cells[label, 0] + cells[label, 1]
        assert own["recall"] == pytest.approx(cells[label, label] / own["support"])
        assert own["precision"] == pytest.approx(cells[label, label] / (cells[0, label] + cells[1, label]))
        assert own["accuracy"] == pytest.approx((cells[0, 0] + cells[1, 1]) / sum(cells.values()))
        for model in ("linear_svm", "decision_tree"):
            hits = found[model, label]["recall"] * own["support"]
            assert found[model, label]["support"] == own["support"] and hits == pytest.approx(round(hits))


COUNTED = "label int, features struct<indices: array<int>, values: array<double>>"


def test_count_tree_decides_like_a_tree_on_whole_vectors(spark):
    # Made-up counts of six terms; the label follows from three of them, with some noise.
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        counts = {t: float(rng.randint(1, 3)) for t in range(6) if rng.random() < 0.4}
        label = counts.get(1, 0) > 1 or (counts.get(3, 0) > 0 and counts.get(4, 0) < 2)
        rows.append((int(label != (rng.random() < 0.1)), (list(counts), list(counts.values()))))
    tree = fit_count_tree(spark.createDataFrame(rows, COUNTED), depth=4)
    found = [r[0] for r in spark.createDataFrame(rows, COUNTED).select(tree.predict()).collect()]
    vectors = spark.createDataFrame([(label, Vectors.sparse(6, *counts)) for label, counts in rows], ["label", "features"])
    expected = DecisionTreeClassifier(maxDepth=4).fit(vectors).transform(vectors)
    assert len(tree.splits) > 4
    assert found == [int(r["prediction"]) for r in expected.select("prediction").collect()]


def test_count_tree_does_not_grow_with_the_vocabulary(spark):
    """A value for each row and term would need terabytes here."""
    last = 2**31 - 2
    rows = [(int(i % 3 == 0), ([i, last] if i % 3 == 0 else [i], [1.0] * (1 + (i % 3 == 0)))) for i in range(300)]
    tree = fit_count_tree(spark.createDataFrame(rows, COUNTED))
    assert tree.splits == {1: (last, 0.0)} and tree.labels == {1: 0, 2: 0, 3: 1}


def test_saved_labeler_labels_as_before(spark, odd_dir, tmp_path):
    rows = [("so very good", 0), ("so very bad", 1), ("good bread", 0), ("bad bread", 1), (None, 1), ("nan", 1)]
    train = spark.createDataFrame(rows, "comment string, label int")
    fitted = comment_labeler().fit(train)
    fitted.save(f"{tmp_path}/model")
    later = spark.newSession()
    restored = PipelineModel.read().session(later).load(f"{tmp_path}/model")
    texts = [("good",), ("bad bad",), (None,), ("",), ("unknown words",)]
    label = lambda session, model: sorted(map(tuple, model.transform(session.createDataFrame(texts, "comment string")).select("comment", "prediction").collect()), key=repr)
    assert label(spark, fitted) == label(later, restored)
    replies = naive_bayes.saved_labeler_replies(spark, odd_dir)
    known = {r["id"]: r["label"] for r in naive_bayes.nb_scores_job(spark, odd_dir).collect()}
    assert {r["id"]: r["label"] for r in replies.collect()} == known


def test_labeler_copies_no_texts_for_their_tokens(spark):
    train = spark.createDataFrame([("so good", 0), ("so bad", 1)] * 2, "comment string, label int")
    plan = comment_labeler().fit(train).transform(train)._jdf.queryExecution().executedPlan().toString()
    carried = re.findall(r"Generate explode\(.*\), \[(.*?)\]", plan)
    assert carried and all(re.fullmatch(r"row_key#\d+L?", columns) for columns in carried)


def test_batches_take_the_callers_tokenizer_and_sort_key(spark, odd_dir):
    @pandas_udf("array<string>")
    def letters(text):
        return text.map(list)

    @pandas_udf("long")
    def negative(n):
        return -n

    rows = batching.reply_pair_batches(spark, odd_dir, tokenizer=letters, sort_key=negative(F.col("n_comment")), batch_size=10).collect()
    for split in ("valid", "test"):
        own = sorted((r for r in rows if r["split"] == split), key=lambda r: r["batch_id"])
        sizes = Counter(r["batch_id"] for r in own)
        assert set(list(sizes.values())[:-1]) == {10}
        least = {b: min(r["n_comment"] for r in own if r["batch_id"] == b) for b in sizes}
        assert all(r["n_comment"] <= least[r["batch_id"] - 1] for r in own if r["batch_id"])


def test_splits_scan_the_table_once(spark, sf001):
    plan = splits.train_valid_test_split(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Exchange" not in plan
