"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wryspark") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). A local-mode session without one gets a fresh folder
    so tests and single-machine runs work; a cluster session must name a
    shared folder, because a machine-local folder would vanish with its
    executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "before running jobs that write intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="wryspark-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_vectors(df: DataFrame, path: str) -> None:
    """Write a table of float vectors, replacing what is at ``path``.

    Parquet would look each number up in a dictionary of those before it. Numbers of vectors
    hardly repeat, and the lookups take far longer than writing them plainly.
    """
    df.write.mode("overwrite").option("parquet.enable.dictionary", "false").parquet(path)


def write_plainly(spark: SparkSession, column: str) -> None:
    """Have this session write the Parquet column ``column`` (its full path in the file) without a dictionary.

    For results that callers write themselves: a table's rows can't carry this setting. Other
    columns are written as before.
    """
    spark.conf.set(f"parquet.enable.dictionary#{column}", "false")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python on executors (Arrow-batched scoring, sketches)
    reference functions of this package; the package is zipped on the driver
    and distributed with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    from pathlib import Path

    package = Path(__file__).resolve().parent
    out = tempfile.mkdtemp(prefix="wryspark-pkg-")
    archive = shutil.make_archive(f"{out}/wryspark", "zip", root_dir=package.parent, base_dir=package.name)
    sc.addPyFile(archive)
    _SHIPPED.add(app)
