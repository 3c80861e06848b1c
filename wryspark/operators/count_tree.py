"""A decision tree for two classes on sparse counts, grown with one aggregate for each level.

A row is a list of the terms it holds and their counts; terms it lacks count 0. Only counts
above 0 are grouped, and what they leave of a node's rows has count 0. Work and memory thus
follow the terms in the rows, not rows times vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CountTree:
    """The root is node 1, and below node ``n`` are ``2 * n`` and ``2 * n + 1``.

    ``splits`` has a node's term and the greatest count that leads to ``2 * n``; ``labels`` has
    the most frequent label of each node, 0 if both are equally frequent.
    """

    splits: dict[int, tuple[int, float]]
    labels: dict[int, int]

    def predict(self, counts: str = "features") -> Column:
        """The label of a row whose terms and counts are ``indices`` and ``values`` of ``counts``."""
        return _at_leaf(self.splits, self.labels, counts)


def _at_leaf(splits: dict[int, tuple[int, float]], values: dict[int, int], counts: str, node: int = 1) -> Column:
    """The entry in ``values`` of the node where a row ends; null where there is none."""
    if node not in splits:
        return F.lit(values.get(node)).cast("int")
    term, most = splits[node]
    place = F.array_position(f"{counts}.indices", F.lit(term)).cast("int") - 1
    count = F.coalesce(F.get(f"{counts}.values", place), F.lit(0.0))
    return F.when(count <= most, _at_leaf(splits, values, counts, 2 * node)).otherwise(_at_leaf(splits, values, counts, 2 * node + 1))


def _impurity(rows: Column, ones: Column) -> Column:
    """The Gini impurity of ``rows`` rows, ``ones`` of which have label 1."""
    zero, one = (rows - ones) / rows, ones / rows
    return 1 - zero * zero - one * one


def _best_splits(rows: DataFrame, sizes: dict[int, tuple[int, int]], counts: str) -> DataFrame:
    """The split of each node in ``sizes`` (rows, ones) that lowers impurity most: node, term, most, above, ones_above.

    ``above`` is the number of rows with a greater count than ``most``. Equally good splits are
    settled by the smallest term and then the smallest count.
    """
    entry = F.explode(F.arrays_zip(f"{counts}.indices", f"{counts}.values")).alias("entry")
    cells = rows.where(F.col("node").isNotNull()).select("node", "label", entry)
    cells = cells.groupBy("node", F.col("entry.indices").alias("term"), F.col("entry.values").alias("count")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")
    )
    of_term = Window.partitionBy("node", "term").orderBy(F.desc("count"))
    from_here = of_term.rowsBetween(Window.unboundedPreceding, 0)
    all_rows, all_ones = (F.create_map(*[F.lit(x) for node, size in sizes.items() for x in (node, size[i])])[F.col("node")] for i in (0, 1))
    ways = cells.select(
        "node",
        "term",
        F.coalesce(F.lead("count").over(of_term), F.lit(0.0)).alias("most"),
        F.sum("n").over(from_here).alias("above"),
        F.sum("ones").over(from_here).alias("ones_above"),
        all_rows.cast("long").alias("rows"),
        all_ones.cast("long").alias("ones"),
    ).where("above < rows")
    below, ones_below = F.col("rows") - F.col("above"), F.col("ones") - F.col("ones_above")
    gain = (
        _impurity(F.col("rows"), F.col("ones"))
        - below / F.col("rows") * _impurity(below, ones_below)
        - F.col("above") / F.col("rows") * _impurity(F.col("above"), F.col("ones_above"))
    )
    best = F.max(F.struct(gain.alias("gain"), (-F.col("term")).alias("term"), (-F.col("most")).alias("most"), "above", "ones_above"))
    found = ways.groupBy("node").agg(best.alias("best")).where("best.gain > 0")
    return found.select("node", -F.col("best.term"), -F.col("best.most"), "best.above", "best.ones_above")


def fit_count_tree(rows: DataFrame, depth: int = 5, counts: str = "features") -> CountTree:
    """A tree of at most ``depth`` splits above each leaf, from ``rows`` with ``label`` (0 or 1) and ``counts``."""
    size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    sizes, splits, level = {1: tuple(size)}, {}, [1]
    for _ in range(depth):
        mixed = {node: sizes[node] for node in level if 0 < sizes[node][1] < sizes[node][0]}
        if not mixed:
            break
        placed = rows.withColumn("node", _at_leaf(splits, {node: node for node in mixed}, counts))
        level = []
        for node, term, most, above, ones_above in _best_splits(placed, mixed, counts).collect():
            n, ones = sizes[node]
            splits[node] = (term, most)
            sizes[2 * node], sizes[2 * node + 1] = (n - above, ones - ones_above), (above, ones_above)
            level += [2 * node, 2 * node + 1]
    return CountTree(splits, {node: int(2 * ones > n) for node, (n, ones) in sizes.items()})
