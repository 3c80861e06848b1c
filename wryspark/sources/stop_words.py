"""The stop-word list: a small, fixed parameter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wryspark.functions.text import _SPACE_CLASS
from wryspark.sources.comments import table_path

STOP_WORDS_SCHEMA = StructType([StructField("word", StringType())])

# A stop list up to this size travels inside the plan as a literal array; a
# longer one is applied with a join.
MAX_STOP_WORDS = 10_000


def strip_space(col):
    """Remove surrounding Unicode whitespace (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, rf"^[{_SPACE_CLASS}]+|[{_SPACE_CLASS}]+$", "")


def stop_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.schema(STOP_WORDS_SCHEMA).parquet(table_path(data_dir, "stop_words"))
    return raw.select(strip_space(F.col("word")).alias("word")).filter(F.col("word").isNotNull()).distinct()


def load_stop_words(
    spark: SparkSession, data_dir: str, max_literal: int = MAX_STOP_WORDS
) -> list[str] | DataFrame:
    """Distinct, stripped stop words, compared case-sensitively later.

    A list of at most ``max_literal`` words comes back sorted, to travel in
    the plan as a literal; its size is checked before it leaves Spark. A
    longer list comes back as its table (column ``word``) for a join.
    """
    table = stop_word_table(spark, data_dir)
    rows = table.limit(max_literal + 1).collect()
    if len(rows) > max_literal:
        return table
    return sorted(r["word"] for r in rows)
