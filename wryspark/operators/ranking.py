"""Exact global row numbers without funnelling a table through one task.

``Window.orderBy(...)`` with no partition moves every row into one task. At
scale that task is the whole table. Instead:

1. range-partition the rows by the sort key (Spark samples the key to pick
   boundaries, so partitions hold contiguous, similar-sized key ranges);
   a per-row salt from the scan is the last tie-breaker, so even a group of
   identical rows holding a third of the table is split across tasks;
2. sort within each partition and read each row's local position from
   ``monotonically_increasing_id`` (partition index in the high bits, the
   position inside the partition in the low 33 bits);
3. count rows per (partition, group) - a table no larger than the number of
   partitions plus groups - and turn the counts into running offsets;
4. rank = offset of the row's partition + local position + 1.

The sorted table is checkpointed (written once to the shared checkpoint
folder), so the sort is not repeated for the offsets and the lineage is cut.

Every tie in the caller's keys is broken by all remaining columns, so rows
that tie on every column are interchangeable and the result does not depend
on the partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryspark.session import checkpoint_root

_LOCAL_BITS = 33
_SALT = "_rank_salt"
_MID = "_rank_mid"
_PID = "_rank_pid"


def _sort_key(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def global_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    rank_col: str = "rank",
    group_by: Sequence[str] = (),
    total_col: str | None = None,
    num_partitions: int | None = None,
    computed: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based row number over ``order_by`` (within ``group_by`` groups).

    ``order_by`` items are column names (ascending, nulls first) or sort
    expressions such as ``F.desc('freq')``. Remaining columns break ties so
    the numbering is total. With ``total_col``, the group's row count is
    added too, which the split operators need for exact sizes.

    ``computed`` names expressions of ``df``'s columns for use in ``order_by``. They order the
    rows without being shuffled, stored or returned: each row's value is computed again where
    it is sorted. That suits hashes, which are long and don't compress.
    """
    group_by, computed = list(group_by), dict(computed or {})
    groups = [F.col(g).asc_nulls_first() for g in group_by]
    named = {c for c in order_by if isinstance(c, str)} | set(group_by)
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in named and orderable(df, c)]
    keys = [*groups, *map(_sort_key, order_by), *rest, F.col(_SALT).asc()]
    range_order = [computed[c].asc_nulls_first() if isinstance(c, str) and c in computed else _sort_key(c) for c in order_by]
    range_keys = [*groups, *range_order, *rest, F.col(_SALT).asc()]

    salted = df.withColumn(_SALT, F.monotonically_increasing_id())
    if num_partitions:
        ranged = salted.repartitionByRange(num_partitions, *range_keys)
    else:
        ranged = salted.repartitionByRange(*range_keys)
    located = ranged.withColumns(computed).sortWithinPartitions(*keys).withColumn(_MID, F.monotonically_increasing_id())
    located = located.withColumn(_PID, F.shiftright(F.col(_MID), _LOCAL_BITS)).drop(_SALT, *computed)
    # The located table feeds both the offset counts and the final join; write
    # it once to the shared checkpoint folder so the sort runs once and the
    # positions stay fixed even if an executor is lost afterwards.
    checkpoint_root(df.sparkSession)
    located = located.checkpoint(eager=True)

    cell_cols = [_PID] + group_by
    cells = located.groupBy(*cell_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(_MID).alias("_first_mid"),
    )
    running = Window.partitionBy(*group_by).orderBy(_PID) if group_by else Window.orderBy(_PID)
    cells = cells.withColumn(
        "_offset",
        F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, -1)),
    )
    if total_col:
        whole = Window.partitionBy(*group_by) if group_by else Window.partitionBy()
        cells = cells.withColumn(total_col, F.sum("_n").over(whole))
    cells = cells.select(
        *cell_cols,
        F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"),
        "_first_mid",
        *([total_col] if total_col else []),
    )

    # One row for each partition and group in it: far smaller than the ranked table.
    joined = located.join(F.broadcast(cells), on=cell_cols, how="inner")
    # Inside a partition, rows of one group are contiguous, so the position in
    # the group is the distance from the group's first row there.
    ranked = joined.withColumn(
        rank_col,
        F.col("_offset") + (F.col(_MID) - F.col("_first_mid")) + F.lit(1),
    )
    return ranked.drop(_MID, _PID, "_offset", "_first_mid")


def orderable(df: DataFrame, name: str) -> bool:
    dtype = df.schema[name].dataType.typeName()
    return dtype not in ("map", "variant")
