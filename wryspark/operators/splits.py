"""Exact-size, reproducible random splits.

``randomSplit`` draws per row, so sizes vary and the chosen rows change with
the partitioning. Here rows are ordered by an MD5 hash of a salted key and
cut at an exact count, so the same seed always gives the same rows and the
sizes are exact for any table size.

A split only needs to know which side of the cut each row falls on, not every row's position,
so the table is never sorted. Rows are counted by hash prefix (a partial aggregate over the key
column), and the prefix is narrowed until it names the cut exactly. The split itself is then an
expression in the scan. Only if the cut falls between rows of one key are these rows ranked, with
the full tie-breaking order.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wryspark.functions.hashing import hash_order_key
from wryspark.operators.ranking import global_rank, orderable

PREFIX_DIGITS = 4
# The rows of the cut's key are ranked in one window task up to this many; the
# rows of a hotter key are ranked across tasks.
WINDOW_MAX_ROWS = 1_000_000
_HKEY = "_hkey"


def exact_count(fraction: float, n: int, rounding: str) -> int:
    """``fraction * n`` rounded in exact decimal arithmetic, so ceil(0.1 * 30) is 3, not 4.

    ``rounding`` is ``'ceil'`` or ``'half_up'`` (halves away from zero).
    """
    mode = decimal.ROUND_CEILING if rounding == "ceil" else decimal.ROUND_HALF_UP
    return int((decimal.Decimal(str(fraction)) * n).quantize(decimal.Decimal(1), rounding=mode))


def _find_cut(hashed: DataFrame, first_count: Callable[[int], int]) -> tuple[str | None, int, int]:
    """(prefix, rows up to its end, rows to take) of the hashes at the cut.

    Each look at the keys narrows the cut to a group 65,536 times smaller, until the cut falls
    on the group's end or the group is one key. Without anything to cut there is no prefix.
    """
    prefix, before, cut = "", 0, None
    while True:
        width = len(prefix) + PREFIX_DIGITS
        groups = hashed.filter(F.col(_HKEY).startswith(prefix)).groupBy(F.substring(_HKEY, 1, width).alias("group"))
        # At most 16**PREFIX_DIGITS rows reach the driver, whatever the table size.
        counts = sorted(tuple(r) for r in groups.agg(F.count(F.lit(1)), F.min(_HKEY), F.max(_HKEY)).collect())
        if cut is None:
            n = sum(c for _, c, _, _ in counts)
            cut = first_count(n)
            if cut <= 0 or cut >= n:
                return None, n, cut
        for prefix, c, low, high in counts:
            before += c
            if before >= cut:
                break
        if before == cut:
            return prefix, before, cut
        if low == high:
            return low, before, cut
        before -= c


def cut_in_hash_order(
    df: DataFrame,
    salt: str,
    key: str,
    tie_cols: list[str],
    first_count: Callable[[int], int],
    flag_col: str,
) -> DataFrame:
    """Flag the first ``first_count(n)`` rows in hash order (salt ``salt``).

    The order is ``md5('<salt>:' || key)``, then ``key``, then ``tie_cols``
    and every remaining column (nulls first), so rows that tie on it are
    identical and the flagged set does not depend on the partitioning.
    """
    hashed = df.withColumn(_HKEY, hash_order_key(salt, key))
    prefix, end, cut = _find_cut(hashed, first_count)
    if prefix is None:
        return df.withColumn(flag_col, F.lit(cut >= end and end > 0))
    at = F.substring(_HKEY, 1, len(prefix))
    if end == cut:
        return hashed.withColumn(flag_col, at <= F.lit(prefix)).drop(_HKEY)

    # The cut falls between rows of one key: only these are ranked.
    group = hashed.filter(at == F.lit(prefix))
    c = group.count()
    order = [_HKEY, key, *tie_cols]
    if c <= WINDOW_MAX_ROWS:
        rest = [x for x in group.columns if x not in order and orderable(group, x)]
        keys = [F.col(x).asc_nulls_first() for x in [*order[1:], *rest]]
        inside = group.withColumn("_r", F.row_number().over(Window.partitionBy(_HKEY).orderBy(*keys)))
    else:
        inside = global_rank(group, order, rank_col="_r")
    inside = inside.withColumn(flag_col, F.col("_r") <= F.lit(cut - end + c))
    outside = hashed.filter(at != F.lit(prefix)).withColumn(flag_col, at < F.lit(prefix))
    out_cols = [*df.columns, flag_col]
    return outside.select(*out_cols).unionByName(inside.select(*out_cols))


def holdout_split(
    df: DataFrame,
    test_size: float = 0.25,
    seed: int = 42,
    key: str = "comment_id",
    tie_cols: tuple[str, ...] = ("label", "comment"),
    split_col: str = "split",
) -> DataFrame:
    """Mark the first ``ceil(test_size * n)`` rows in hash order 'test', the rest 'train'."""
    flagged = cut_in_hash_order(df, str(seed), key, list(tie_cols), lambda n: exact_count(test_size, n, "ceil"), "_first")
    return _named(flagged, split_col, "test", "train")


def train_valid_test_split(
    df: DataFrame,
    test_size: float = 0.1,
    train_ratio: float = 0.9,
    seed: int = 42,
    key: str = "comment_id",
    tie_cols: tuple[str, ...] = ("label", "comment"),
    split_col: str = "split",
) -> DataFrame:
    """A 'test' part of ``ceil(test_size * n)`` rows, then the rest cut train/valid.

    The second cut uses its own hash order (salt ``'<seed>:valid'``) and keeps
    ``round(train_ratio * m)`` rows, rounding halves away from zero.
    """
    first = cut_in_hash_order(df, str(seed), key, list(tie_cols), lambda n: exact_count(test_size, n, "ceil"), "_test")
    # Unless the cut falls between rows of one key, one expression marks all three parts in one scan.
    rest = first.filter(~F.col("_test"))
    hashed = rest.withColumn(_HKEY, hash_order_key(f"{seed}:valid", key))
    prefix, end, cut = _find_cut(hashed, lambda m: exact_count(train_ratio, m, "half_up"))
    if prefix is not None and end == cut:
        part = F.when(F.substring(hash_order_key(f"{seed}:valid", key), 1, len(prefix)) <= F.lit(prefix), "train").otherwise("valid")
        return first.withColumn(split_col, F.when(F.col("_test"), "test").otherwise(part)).drop("_test")
    second = cut_in_hash_order(
        rest.drop("_test"), f"{seed}:valid", key, list(tie_cols), lambda m: exact_count(train_ratio, m, "half_up"), "_first"
    )
    test = first.filter(F.col("_test")).drop("_test").withColumn(split_col, F.lit("test"))
    return _named(second, split_col, "train", "valid").unionByName(test)


def ratio_split(
    df: DataFrame,
    ratio: float,
    seed_text: str,
    key: str,
    first: str = "train",
    second: str = "valid",
    split_col: str = "split",
) -> DataFrame:
    """The first ``round(ratio * n)`` rows in hash order (salt ``seed_text``) get ``first``."""
    flagged = cut_in_hash_order(df, seed_text, key, [], lambda n: exact_count(ratio, n, "half_up"), "_first")
    return _named(flagged, split_col, first, second)


def _named(flagged: DataFrame, split_col: str, first: str, second: str) -> DataFrame:
    return flagged.withColumn(split_col, F.when(F.col("_first"), F.lit(first)).otherwise(F.lit(second))).drop("_first")
