"""Score comments as they arrive, once per comment, surviving restarts.

Plan of a streaming job:

    file stream of deliveries (stored order, many small files or a few large ones per trigger)
      -> the least (file, row) of each comment_id, and the times of the first and last
         batch that brought the comment; redeliveries change neither the first row nor
         the first time, however late they come (no watermark). No text is kept
      -> foreachBatch: comments whose first and last batch is this one are new; their
         rows are read from the batch's files, scored with the batch operators and
         written to ``<out>/scores/batch_id=<n>``

Exactly once: the state and the source offsets are committed in the
checkpoint only after a batch's output is written; a replayed batch has
the same time, emits the same rows and overwrites the same folder.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryspark.functions.text import fill_missing_text, word_tokens
from wryspark.operators.naive_bayes import nb_scores
from wryspark.plans.naive_bayes import fit_full_model
from wryspark.plans.scoring import restore, score_rows
from wryspark.session import fresh_dir, ship_package
from wryspark.sources.comments import UNLABELED_SCHEMA

PLACE = ("_metadata.file_path", "_metadata.row_index")

# Every batch visits the whole state and reports its tasks to the driver, however few rows it
# brings. Batches are therefore cut by size: their number must not follow the number of files.
BATCH_BYTES = 512 * 1024**2


def deliveries(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Deliveries arriving in the files or folders that match ``source``, about ``batch_bytes`` of files per trigger."""
    return spark.readStream.schema(UNLABELED_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Where each comment's first delivery in stream order lies, and when the first and last one came."""
    place = F.struct(F.col("_metadata.file_modification_time").alias("t"), *[F.col(c) for c in PLACE])
    arrived = stream.select(F.col("comment_id").alias("id"), place.alias("place"), F.current_timestamp().alias("at"))
    return arrived.groupBy("id").agg(F.min("place").alias("place"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))


def rows_at(spark: SparkSession, places: DataFrame) -> DataFrame:
    """The deliveries at ``places`` (file_path, row_index), whose files are those of one batch."""
    files = [unquote(f) for f in places.agg(F.collect_set("file_path")).first()[0]]
    if not files:
        return spark.createDataFrame([], UNLABELED_SCHEMA)
    rows = spark.read.schema(UNLABELED_SCHEMA).parquet(*files).select("*", *PLACE)
    return rows.join(places, ["file_path", "row_index"], "left_semi").drop("file_path", "row_index")


def run_stream(
    spark: SparkSession, source: str, take: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> None:
    """Hand each batch's new comments and its number to ``take`` until the available input is consumed.

    ``source`` is a glob of the files, or of the folders whose files, are deliveries. After a
    stop, the unfinished batch comes again with the same comments and number.
    """

    def take_new(batch: DataFrame, batch_id: int) -> None:
        # The state has as many partitions as a shuffle. With a task for each of them in every batch,
        # what tasks report to the driver would grow with the square of the input.
        places = batch.where("first_at = last_at").select("place.file_path", "place.row_index")
        places = places.coalesce(spark.sparkContext.defaultParallelism).persist()
        new = rows_at(spark, places).withColumnRenamed("comment_id", "id")
        take(new.withColumn("comment", fill_missing_text("comment")), batch_id)
        places.unpersist()

    query = (
        first_deliveries(deliveries(spark, source))
        .writeStream.outputMode("update")
        .foreachBatch(take_new)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_scoring_stream(
    spark: SparkSession,
    source: str,
    score_batch: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
) -> None:
    """Write what ``score_batch`` makes of each batch's new comments (restartable)."""
    ship_package(spark)

    def write_scores(new: DataFrame, batch_id: int) -> None:
        score_batch(new).write.mode("overwrite").parquet(f"{out_dir}/scores/batch_id={batch_id}")

    run_stream(spark, source, write_scores, checkpoint_dir)


def read_scores(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Every batch's written scores, without the batch folder column."""
    columns = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.read.parquet(f"{out_dir}/scores").select(*columns)


def unlabeled_source(data_dir: str) -> str:
    """The unlabelled table as a glob, which may match one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/unlabeled_comments.parque[t]"


def _paths(spark: SparkSession, name: str, out_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    out = out_dir or fresh_dir(spark, name)
    return out, checkpoint_dir or f"{out}/_checkpoint"


def stream_nb_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Label arriving comments with naive Bayes fitted on the labelled comments.

    Output (id, label, created_utc, ingested_at): one row per comment id,
    from its first delivery.
    """
    model, _ = fit_full_model(spark, data_dir)

    def score(batch: DataFrame) -> DataFrame:
        docs = batch.withColumn("tokens", word_tokens("comment"))
        # Joined by a shuffle: a broadcast would send all terms through the driver for every batch.
        scored = nb_scores(docs, model, key="id", carry=("created_utc", "ingested_at"), max_broadcast_rows=0)
        return scored.select("id", F.col("prediction").alias("label"), "created_utc", "ingested_at")

    out, ckpt = _paths(spark, "stream_nb_scoring", out_dir, checkpoint_dir)
    run_scoring_stream(spark, unlabeled_source(data_dir), score, out, ckpt)
    return read_scores(spark, out, "id bigint, label int, created_utc timestamp, ingested_at timestamp")


def _stream_saved_model(
    spark: SparkSession, data_dir: str, kind: str, out_dir: str | None, checkpoint_dir: str | None
) -> DataFrame:
    weights = restore(spark, data_dir, kind)

    def score(batch: DataFrame) -> DataFrame:
        scores = score_rows(batch, weights, kind, key="id", carry=("ingested_at",))
        return scores.select("id", "logit", "probability", "label", "ingested_at")

    out, ckpt = _paths(spark, f"stream_{kind}_scoring", out_dir, checkpoint_dir)
    run_scoring_stream(spark, unlabeled_source(data_dir), score, out, ckpt)
    return read_scores(spark, out, "id bigint, logit double, probability double, label int, ingested_at timestamp")


def stream_cnn_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Score arriving comments with the saved CNN; (id, logit, probability, label, ingested_at)."""
    return _stream_saved_model(spark, data_dir, "cnn", out_dir, checkpoint_dir)


def stream_lstm_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Score arriving comments with the saved LSTM; (id, logit, probability, label, ingested_at)."""
    return _stream_saved_model(spark, data_dir, "lstm", out_dir, checkpoint_dir)
