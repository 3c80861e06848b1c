"""Saved classifier weights stored as a long table, one row per tensor row."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from wryspark.sources.comments import table_path

CHECKPOINT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("epoch", IntegerType()),
        StructField("tensor", StringType()),
        StructField("row_idx", IntegerType()),
        StructField("token", StringType()),
        StructField("weights", ArrayType(FloatType())),
    ]
)

# An embedding table of up to this size is broadcast with the dense tensors; a larger one
# stays a table, of which each group of comments gets the vectors that it needs.
EMBEDDING_BROADCAST_BYTES = 256 * 1024**2


def read_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CHECKPOINT_SCHEMA).parquet(table_path(data_dir, "checkpoints"))


def tensor_report(ckpt: DataFrame) -> DataFrame:
    """One row per (model, tensor): epoch, n_rows, width and whether the shape is sound.

    A tensor is valid when row_idx runs 0..n_rows-1 without gap or repeat,
    all rows have one width, and tokens are present, distinct and start with
    '<unk>', '<pad>' for the embedding, absent for every other tensor.
    """
    report = ckpt.groupBy("model", "tensor").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("row_idx").alias("_distinct_rows"),
        F.min("row_idx").alias("_min_row"),
        F.max("row_idx").alias("_max_row"),
        F.min(F.size("weights")).alias("_min_w"),
        F.max(F.size("weights")).alias("_max_w"),
        F.count("token").alias("_n_tokens"),
        F.countDistinct("token").alias("_distinct_tokens"),
        F.max(F.when(F.col("row_idx") == 0, F.col("token"))).alias("_tok0"),
        F.max(F.when(F.col("row_idx") == 1, F.col("token"))).alias("_tok1"),
        F.min("epoch").alias("_epoch_min"),
        F.max("epoch").alias("_epoch_max"),
    )
    width = F.when(F.col("_min_w") == F.col("_max_w"), F.col("_min_w")).cast("int")
    rows_ok = (
        (F.col("_distinct_rows") == F.col("n_rows"))
        & (F.col("_min_row") == 0)
        & (F.col("_max_row") == F.col("n_rows") - 1)
    )
    tokens_ok = F.when(
        F.col("tensor") == "embedding",
        (F.col("_n_tokens") == F.col("n_rows"))
        & (F.col("_distinct_tokens") == F.col("n_rows"))
        & (F.coalesce(F.col("_tok0"), F.lit("")) == "<unk>")
        & (F.coalesce(F.col("_tok1"), F.lit("")) == "<pad>"),
    ).otherwise(F.col("_n_tokens") == 0)
    per_model = Window.partitionBy("model")
    epoch = F.when(
        F.min("_epoch_min").over(per_model) == F.max("_epoch_max").over(per_model), F.min("_epoch_min").over(per_model)
    )
    return report.select(
        "model",
        epoch.cast("int").alias("epoch"),
        "tensor",
        F.col("n_rows").cast("long").alias("n_rows"),
        width.alias("width"),
        (rows_ok & width.isNotNull() & tokens_ok).alias("valid"),
    )


@dataclass
class Weights:
    """A restored model: named tensors plus the embedding vocabulary.

    A small embedding is held in ``tensors["embedding"]`` with its tokens in
    ``tokens``. A large one stays in Spark as ``embedding_table`` (token,
    vector), with the '<unk>' row in ``unknown_vector`` for tokens it lacks.
    """

    model: str
    epoch: int
    tensors: dict[str, np.ndarray] = field(default_factory=dict)
    tokens: list[str] = field(default_factory=list)
    embedding_table: DataFrame | None = None
    unknown_vector: np.ndarray | None = None

    def dense(self) -> "Weights":
        """This model without its embedding table, small enough to broadcast."""
        return replace(self, embedding_table=None)


def load_weights(ckpt: DataFrame, model: str, max_broadcast_bytes: int = EMBEDDING_BROADCAST_BYTES) -> Weights:
    """Restore one model's tensors after checking every shape.

    Scoring any comment takes all dense tensors, so these come to the driver whatever their
    size, row by row into arrays of their final shape. So does an embedding within
    ``max_broadcast_bytes``; a larger one stays a table.
    """
    # A row without a token is no word's vector, but keeps its place; NUL begins no word.
    unnamed = F.when(F.col("row_idx") == 0, "<unk>").when(F.col("row_idx") == 1, "<pad>").otherwise(F.concat(F.lit("\0"), "row_idx"))
    token = F.when((F.col("tensor") == "embedding") & F.col("token").isNull(), unnamed).otherwise(F.col("token"))
    rows_df = ckpt.filter(F.col("model") == model).withColumn("token", token)
    report = tensor_report(rows_df).collect()
    if not report:
        raise ValueError(f"no checkpoint rows for model {model!r}")
    bad = [r["tensor"] for r in report if not r["valid"]]
    if bad:
        raise ValueError(f"checkpoint {model!r} has malformed tensors: {sorted(bad)}")
    shapes = {r["tensor"]: (r["n_rows"], r["width"]) for r in report}
    n_rows, width = shapes.get("embedding", (0, 0))
    whole = 8 * n_rows * width <= max_broadcast_bytes
    weights = Weights(model=model, epoch=report[0]["epoch"])
    weights.tensors = {name: np.empty(shape) for name, shape in shapes.items() if whole or name != "embedding"}
    tokens = [""] * (n_rows if whole else 0)
    needed = rows_df if whole else rows_df.where("tensor <> 'embedding' or row_idx = 0")
    for name, at, token, values in needed.select("tensor", "row_idx", "token", "weights").toLocalIterator(prefetchPartitions=True):
        if name in weights.tensors:
            weights.tensors[name][at] = values
        else:
            weights.unknown_vector = np.array(values)
        if name == "embedding" and whole:
            tokens[at] = token
    weights.tokens = tokens
    if not whole:
        weights.embedding_table = rows_df.where("tensor = 'embedding'").select("token", F.col("weights").alias("vector"))
    return weights
