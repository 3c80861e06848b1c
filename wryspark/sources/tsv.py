"""Tab-separated text files that round-trip any comment text.

Fields with tabs, newlines, quotes or surrounding blanks are quoted, quotes
are doubled, a null is an empty unquoted field and an empty text is ``""``,
so 'NA', 'null', '' and null all come back apart.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wryspark.session import checkpoint_root

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
WRITE_OPTIONS = {
    **TSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escapeQuotes": "true",
}
READ_OPTIONS = {
    **{k: v for k, v in TSV_OPTIONS.items() if k != "lineSep"},
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # An unquoted empty field is null; a quoted "" must stay an empty text, so
    # the null marker is a value no comment is (a lone NUL character).
    "nullValue": "\u0000",
    "emptyValue": "",
}


def write_tsv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their column names, reading no further than each file's first line."""

    def first_line(file: str) -> Row | None:
        return spark.read.text(file).where("_metadata.file_block_start = 0").head()

    files = [unquote(file) for file in sorted(spark.read.text(path).inputFiles())]
    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:  # a short job for each file
        for file, row in zip(files, pool.map(first_line, files), strict=True):
            if row:
                names = next(csv.reader([row["value"].lstrip("\ufeff")], delimiter="\t"), [])
                found.setdefault(tuple(names), []).append(file)
    return found


def read_tsv(spark: SparkSession, path: str, schema: str, source: bool = False) -> DataFrame:
    """Read a TSV file or folder; columns bind by each file's own header, in any order.

    Other columns are left out; a file without one of ``schema`` is an error that names both.
    With ``source``, ``file`` and ``place`` say where a record comes from; places rise by one
    within a file. Records may span lines, so a file is one task.
    """
    fields = StructType.fromDDL(schema).fields
    tables = []
    for names, files in _headers(spark, path).items():
        missing = [f.name for f in fields if f.name not in names]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in the header of {files[0]}")
        rows = spark.read.options(**READ_OPTIONS).schema(StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])).csv(files)
        where = [F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place")] if source else []
        tables.append(rows.select(*(F.col(f"c{names.index(f.name)}").cast(f.dataType).alias(f.name) for f in fields), *where))
    if not tables:
        return spark.createDataFrame([], StructType.fromDDL(schema + (", file string, place long" if source else "")))
    return reduce(DataFrame.unionAll, tables)


def with_positions(rows: DataFrame, name: str = "id") -> DataFrame:
    """Number records from 0 in the order of their files' paths, then of the records in each.

    ``rows`` comes from ``read_tsv`` with ``source`` and is written once, so places stay as they
    were read. Only a row for each file is counted on.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    # Places of one file are consecutive: a task reads it from its first record to its last.
    files = rows.groupBy("file").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.join(F.broadcast(files.select("file", "first", before.alias("before"))), "file")
    return placed.withColumn(name, F.col("before") + F.col("place") - F.col("first")).drop("file", "place", "first", "before")
