"""Run a NumPy function over the whole texts of a table without losing its columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wryspark.session import ship_package


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_texts(
    df: DataFrame,
    text: str,
    score: Callable[[pa.Array], Sequence[pa.Array]],
    fields: Sequence[StructField],
    carry: Sequence[str],
    most_rows: int = 10_000,
) -> DataFrame:
    """``carry`` columns packed in a struct ``row``, then what ``score`` returns for each text.

    Packing keeps the results apart from columns of the same name in ``df``. There is no
    shuffle: the texts pass through the tasks that read them. Where results are large,
    ``most_rows`` keeps fewer of them in memory.
    """
    ship_package(df.sparkSession)
    carried = [df[f"`{c}`"] for c in carry] or [F.lit(None).cast("int").alias("none")]
    row = F.struct(*carried).alias("row")
    # A carried text is read from the packed row, so it is sent once.
    packed = df.select(row) if text in carry else df.select(row, df[f"`{text}`"].alias("text"))
    names = ["row", *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, most_rows) for whole in batches for at in range(0, whole.num_rows, most_rows)):
            texts = batch.column(0).field(text) if text in carry else batch.column(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *score(texts)], names=names)

    return packed.mapInArrow(run, StructType([packed.schema["row"], *fields]))
