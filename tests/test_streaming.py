"""Streaming scoring: once per comment, across a stop and a restart."""

import datetime as dt

from pyspark.sql import functions as F

from wryspark.functions.text import word_tokens
from wryspark.operators.naive_bayes import nb_fit, nb_scores
from wryspark.operators.vocab import count_vocabulary
from wryspark.sources.comments import UNLABELED_SCHEMA
from wryspark.streaming.rates import RATES, stream_irony_rates, update_rates
from wryspark.streaming.scoring import run_scoring_stream, run_stream, stream_cnn_scoring, unlabeled_source


def _deliveries(spark, rows, folder):
    spark.createDataFrame(rows, UNLABELED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_scores_each_comment_once(spark, tmp_path):
    # Made-up training comments and deliveries.
    train = spark.createDataFrame(
        [(0, "great idea thanks"), (1, "oh great great idea"), (1, "oh the joy"), (0, "thanks for the idea")],
        "label int, comment string",
    ).withColumn("tokens", word_tokens("comment"))
    model = nb_fit(train, count_vocabulary(train, min_df=2, numbered=False))

    def score(batch):
        docs = batch.withColumn("tokens", word_tokens("comment"))
        out = nb_scores(docs, model, key="id", carry=("created_utc", "ingested_at"))
        return out.select("id", F.col("prediction").alias("label"), "created_utc", "ingested_at")

    t0 = dt.datetime(2016, 1, 1)
    first = [
        (1, "oh great", None, "s", "u", 1, t0, t0 + dt.timedelta(minutes=1)),
        (2, None, None, "s", "u", 1, t0, t0 + dt.timedelta(minutes=2)),
        (2, "thanks", None, "s", "u", 1, t0, t0 + dt.timedelta(minutes=3)),
    ]
    second = [
        (1, "thanks thanks", None, "s", "u", 1, t0, t0 + dt.timedelta(days=30)),  # a late redelivery
        (3, "the idea", None, "s", "u", 1, t0 - dt.timedelta(days=40), t0 + dt.timedelta(days=31)),
    ]
    source = tmp_path / "in"
    out = str(tmp_path / "out")
    ckpt = str(tmp_path / "ckpt")
    _deliveries(spark, first, str(source))
    run_scoring_stream(spark, str(source), score, out, ckpt)
    # The stream stops; new files arrive in the same folder; it restarts from its checkpoint.
    _deliveries(spark, second, str(source))
    run_scoring_stream(spark, str(source), score, out, ckpt)
    rows = spark.read.parquet(f"{out}/scores").collect()
    ids = sorted(r["id"] for r in rows)
    assert ids == [1, 2, 3]
    by_id = {r["id"]: r for r in rows}
    assert by_id[1]["ingested_at"] == t0 + dt.timedelta(minutes=1)
    assert by_id[2]["ingested_at"] == t0 + dt.timedelta(minutes=2)


def test_stored_order_decides_and_folders_are_read(spark, tmp_path):
    """A table in a folder of files gives every comment once, from its first stored row."""
    # Made-up deliveries: the first stored row was ingested later than the second.
    t0 = dt.datetime(2016, 1, 1)
    rows = [(7, "first", None, "s", "u", 1, t0, t0 + dt.timedelta(minutes=9)), (7, "second", None, "s", "u", 1, t0, t0)]
    folder = tmp_path / "tables" / "unlabeled_comments.parquet"
    _deliveries(spark, rows, str(folder))
    _deliveries(spark, [(8, "other", None, "s", "u", 1, t0, t0)], str(folder))
    out = str(tmp_path / "out")
    run_scoring_stream(spark, unlabeled_source(str(tmp_path / "tables")), lambda batch: batch, out, str(tmp_path / "ckpt"))
    assert {(r["id"], r["comment"]) for r in spark.read.parquet(f"{out}/scores").collect()} == {(7, "first"), (8, "other")}


def test_small_files_share_a_batch(spark, tmp_path):
    """The number of batches follows the size of the input, not its files; the first stored row still decides."""
    # Made-up deliveries: comment 0 comes again in every file.
    t0 = dt.datetime(2016, 1, 1)
    for n in range(4):
        _deliveries(spark, [(i, f"file {n}", None, "s", "u", 1, t0, t0) for i in (0, n + 1)], str(tmp_path / "in"))
    batches = []
    run_stream(spark, str(tmp_path / "in"), lambda new, _: batches.append(sorted((r["id"], r["comment"]) for r in new.collect())), str(tmp_path / "ckpt"))
    assert batches == [[(0, "file 0"), (1, "file 0"), (2, "file 1"), (3, "file 2"), (4, "file 3")]]


def test_rates_follow_late_comments_and_restarts(spark, tmp_path):
    """Each forum and day has one row, corrected by late comments and unchanged by a batch that comes again."""
    # Made-up comments; a text of "oh" counts as ironic.
    day = lambda n, hour=0: dt.datetime(2016, 1, n, hour)
    first = [
        (1, "oh", None, "a", "u", 1, day(1), day(1, 1)),
        (2, "yes", None, "a", "u", 1, day(1, 23), day(2)),
        (3, "oh", None, "B", "u", 1, day(2), day(2, 1)),
    ]
    late = [(1, "yes", None, "a", "u", 1, day(1), day(9)), (4, "oh", None, "a", "u", 1, day(1, 5), day(9))]
    source, out = tmp_path / "in coming", str(tmp_path / "out")

    def count(new, batch_id):
        labelled = new.withColumn("label", (F.col("comment") == "oh").cast("int"))
        update_rates(labelled, out, batch_id)
        update_rates(labelled, out, batch_id)

    for rows in (first, late):
        _deliveries(spark, rows, str(source))
        run_stream(spark, str(source), count, str(tmp_path / "ckpt"))
    got = {(r["subreddit"], r["day"].day): (r["n_comments"], r["n_ironic"]) for r in spark.read.schema(RATES).parquet(f"{out}/rates").collect()}
    assert got == {("a", 1): (3, 2), ("B", 2): (1, 1)}


def test_rates_add_up_to_the_scored_comments(spark, odd_dir):
    rates = stream_irony_rates(spark, odd_dir)
    scored = stream_cnn_scoring(spark, odd_dir)
    assert rates.groupBy("subreddit", "day").count().where("count > 1").isEmpty()
    assert rates.agg(F.sum("n_comments"), F.sum("n_ironic")).first() == scored.agg(F.count("id"), F.sum("label")).first()


def test_tasks_of_a_batch_do_not_grow_with_the_partitions_of_the_state(spark, tmp_path):
    # Made-up deliveries.
    t0 = dt.datetime(2016, 1, 1)
    _deliveries(spark, [(i, "oh great", None, "s", "u", 1, t0, t0) for i in range(50)], str(tmp_path / "in"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    context, seen = spark.sparkContext, []
    tracker = context.statusTracker()

    def take(new, batch_id):
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(context.getLocalProperty("spark.jobGroup.id")))
        stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
        # Stages whose output was there already were skipped and ran no task.
        seen.append((new.count(), max(s.numCompletedTasks for s in stages if s)))

    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        run_stream(spark, str(tmp_path / "in"), take, str(tmp_path / "ckpt"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    [(rows, tasks)] = seen
    assert rows == 50
    assert 0 < tasks <= context.defaultParallelism
