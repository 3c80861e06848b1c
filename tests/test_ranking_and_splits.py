"""Global ranks and splits: exact sizes, skew, and independence from partitioning."""

import math

import pytest

from pyspark.sql import functions as F
from wryspark.operators.ranking import global_rank
from wryspark.operators.splits import holdout_split, train_valid_test_split


def test_rank_is_a_permutation_with_a_hot_group(spark):
    # A third of the rows are copies of one row.
    rows = [(i % 97, f"t{i % 13}") for i in range(600)] + [(5, "hot")] * 300
    df = spark.createDataFrame(rows, "k int, t string").repartition(7)
    ranked = global_rank(df, ["k", "t"], rank_col="r", total_col="n", num_partitions=6).collect()
    assert sorted(r["r"] for r in ranked) == list(range(1, 901))
    assert {r["n"] for r in ranked} == {900}
    by_rank = sorted(ranked, key=lambda r: r["r"])
    keys = [(r["k"], r["t"]) for r in by_rank]
    assert keys == sorted(keys)


def test_rank_within_groups(spark):
    df = spark.createDataFrame([(g, i) for g in range(3) for i in range(50)], "g int, i int")
    ranked = global_rank(df, [F.desc("i")], rank_col="r", group_by=["g"]).collect()
    for r in ranked:
        assert r["r"] == 50 - r["i"]


def _split_rows(df):
    return sorted((r["comment_id"], r["label"], r["comment"], r["split"]) for r in df.collect())


def test_holdout_sizes_and_partition_independence(spark):
    rows = [(i, i % 2, None if i % 17 == 0 else f"c{i}") for i in range(1, 131)] + [(7, 1, "c7")] * 3
    df = spark.createDataFrame(rows, "comment_id long, label int, comment string")
    a = holdout_split(df.repartition(1), 0.25)
    b = holdout_split(df.repartition(5), 0.25)
    assert _split_rows(a) == _split_rows(b)
    n = len(rows)
    assert sum(1 for r in a.collect() if r["split"] == "test") == math.ceil(0.25 * n)
    other = holdout_split(df, 0.25, seed=7)
    assert _split_rows(other) != _split_rows(a)


def _brute_force_first(rows, salt, k):
    """The first k rows in hash order, tie-broken by label then comment (nulls first)."""
    import hashlib

    def order(r):
        digest = hashlib.md5(f"{salt}:{r[0]}".encode()).hexdigest()
        return (digest, r[0], r[1], r[2] is not None, r[2] or "")

    return sorted(sorted(rows, key=order)[:k], key=repr)


@pytest.mark.parametrize("window_max_rows", [1_000_000, 0])
def test_holdout_cut_inside_a_hot_key_matches_brute_force(spark, monkeypatch, window_max_rows):
    # A third of the rows share one comment id with varied labels and texts, and the
    # cut is placed inside that id's rows, so the exact tie-breaking decides the split.
    import hashlib

    from wryspark.operators import splits

    monkeypatch.setattr(splits, "WINDOW_MAX_ROWS", window_max_rows)
    cold = [(i, i % 2, None if i % 11 == 0 else f"c{i}") for i in range(1, 201)]
    first_key = min(range(1, 201), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    hot = [(first_key, j % 2, None if j % 9 == 0 else f"h{j % 40}") for j in range(100)]
    rows = cold + hot
    df = spark.createDataFrame(rows, "comment_id long, label int, comment string").repartition(6)
    test_size = 0.2  # 60 of 300 rows: the hot id's 101 rows come first, so the cut falls inside them
    got = sorted(
        ((r["comment_id"], r["label"], r["comment"]) for r in holdout_split(df, test_size).collect() if r["split"] == "test"),
        key=repr,
    )
    assert got == _brute_force_first(rows, "42", math.ceil(test_size * len(rows)))


def test_three_way_split_sizes(spark):
    df = spark.createDataFrame([(i, i % 2, f"c{i}") for i in range(30)], "comment_id long, label int, comment string")
    parts = [r["split"] for r in train_valid_test_split(df).collect()]
    assert parts.count("test") == 3  # ceil(0.1 * 30) is exactly 3
    assert parts.count("train") == round(0.9 * 27 + 1e-9)
    assert parts.count("valid") == 27 - parts.count("train")


def test_computed_order_is_not_shuffled_or_stored(spark):
    # Repeated, null and equal keys are numbered as by a stored column of the same values.
    rows = [(i % 3, None if i % 11 == 0 else i % 40, i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "part int, id long, length int")
    hashed = F.md5(F.concat(F.lit("7:"), F.col("id").cast("string")))
    stored = global_rank(df.withColumn("_h", hashed), ["_h", "id"], group_by=["part"], num_partitions=5).drop("_h")
    computed = global_rank(df, ["_h", "id"], group_by=["part"], num_partitions=5, computed={"_h": hashed})
    assert computed.columns == [*df.columns, "rank"]
    order = ["part", "rank"]
    assert computed.select(stored.columns).orderBy(order).collect() == stored.orderBy(order).collect()
