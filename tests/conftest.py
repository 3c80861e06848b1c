import datetime as dt
import math
import os
import sys
from pathlib import Path

import pytest

os.environ.setdefault("TZ", "UTC")
ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

TABLES = (
    "labeled_comments",
    "unlabeled_comments",
    "review_files",
    "word_vectors_raw",
    "stop_words",
    "checkpoints",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from wryspark.session import local_session

    session = local_session(cores=8, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(value):
    """Comparable form: floats rounded to 6 places, lists as tuples, UTC-naive timestamps."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def as_multiset(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
