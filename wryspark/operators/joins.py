"""Lookup joins that broadcast only a side whose row count has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 MB for a table of short strings and a few numbers.
DEFAULT_BROADCAST_ROWS = 2_000_000


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    small_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting it only when it is small.

    ``small_rows`` is the lookup's known row count; when not given it is
    counted. Beyond the bound the join is a shuffle join, and AQE splits any
    skewed key on the big side.
    """
    if small_rows is None:
        small_rows = small.count()
    if small_rows <= max_broadcast_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)
