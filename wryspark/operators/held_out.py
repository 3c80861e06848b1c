"""Naive Bayes for many groups of rows, each judged by a model that never saw the group.

A model for each fold or month does not need a fit of its own. Terms are counted once for each
group; what a group's model learned from is then all counts less the group's own (cross-
validation), or the counts of the groups before it (a replay over time). A row's terms are
looked up together with its group, so one join scores all rows under all models.

Smoothing, decision and ties are those of ``naive_bayes``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryspark.operators.joins import lookup_join
from wryspark.session import checkpoint_root

CLASSES = (0, 1)


def group_counts(rows: DataFrame) -> DataFrame:
    """(term, group, n0, n1, n_rows): occurrences in each class, and rows with the term."""
    entry = lambda t, once: F.struct(t.alias("term"), F.lit(once).alias("once"))
    entries = F.concat(F.transform("tokens", lambda t: entry(t, 0)), F.transform(F.array_distinct("tokens"), lambda t: entry(t, 1)))
    each = rows.select("group", "label", F.explode(entries).alias("e"))
    own = [F.count_if((F.col("e.once") == 0) & (F.col("label") == c)).alias(f"n{c}") for c in CLASSES]
    return each.groupBy("e.term", "group").agg(*own, F.sum("e.once").alias("n_rows"))


def class_rows(rows: DataFrame) -> DataFrame:
    """(group, rows0, rows1): a row for each group."""
    return rows.groupBy("group").agg(*(F.count_if(F.col("label") == c).alias(f"rows{c}") for c in CLASSES))


def _without_own(counts: DataFrame, sizes: DataFrame, views: Mapping[str, Column], min_df: int) -> tuple[DataFrame, DataFrame]:
    """Training counts from all other groups; the vocabulary is that of all rows."""
    term, every = Window.partitionBy("term"), Window.partitionBy()
    terms = counts.withColumns({f"all{c}": F.sum(f"n{c}").over(term) for c in CLASSES} | {"df": F.sum("n_rows").over(term), "first": F.min("group").over(term)})
    terms = terms.where(F.col("df") >= min_df).checkpoint()
    sums = [F.sum(F.when(view, F.col(f"n{c}")).otherwise(0)).alias(f"{name}_own{c}") for name, view in views.items() for c in CLASSES]
    new = [F.count_if(view & (F.col("group") == F.col("first"))).alias(f"{name}_new") for name, view in views.items()]
    # One row for each group from here on, so windows over all of them are small.
    facts = sizes.join(terms.groupBy("group").agg(*sums, *new), "group", "left").na.fill(0)
    rest = lambda column: F.sum(column).over(every) - F.col(column)
    totals = {f"{name}_n{c}": rest(f"{name}_own{c}") for name in views for c in CLASSES} | {f"{name}_size": F.sum(f"{name}_new").over(every) for name in views}
    facts = facts.select("group", *(rest(f"rows{c}").alias(f"rows{c}") for c in CLASSES), *(value.alias(name) for name, value in totals.items()))
    return terms.select("term", "group", *(F.col(f"all{c}") - F.col(f"n{c}") for c in CLASSES)).toDF("term", "group", "n0", "n1"), facts


def _before_own(counts: DataFrame, sizes: DataFrame, views: Mapping[str, Column], min_df: int) -> tuple[DataFrame, DataFrame]:
    """Training counts and vocabulary from the groups before each group, in their order."""
    earlier = Window.partitionBy("term").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    terms = counts.withColumns({f"past{c}": before(f"n{c}") for c in CLASSES} | {"df": before("n_rows")}).checkpoint()
    known, joins = F.col("df") >= min_df, (F.col("df") < min_df) & (F.col("df") + F.col("n_rows") >= min_df)
    # A term that enters the vocabulary brings its earlier occurrences along.
    gain = lambda c: F.when(known, F.col(f"n{c}")).when(joins, F.col(f"past{c}") + F.col(f"n{c}")).otherwise(0)
    sums = [F.sum(F.when(view, gain(c)).otherwise(0)).alias(f"{name}_n{c}") for name, view in views.items() for c in CLASSES]
    new = [F.count_if(view & joins).alias(f"{name}_size") for name, view in views.items()]
    facts = sizes.join(terms.groupBy("group").agg(*sums, *new), "group", "left").na.fill(0)
    # One row for each group, so this window is small.
    past = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    facts = facts.select("group", *(F.coalesce(F.sum(c).over(past), F.lit(0)).alias(c) for c in facts.columns if c != "group"))
    return terms.where(known).select("term", "group", F.col("past0").alias("n0"), F.col("past1").alias("n1")), facts


def score_held_out(rows: DataFrame, in_order: bool = False, views: Mapping[str, Column] | None = None, min_df: int = 2) -> tuple[DataFrame, DataFrame]:
    """Score every row under a model fitted without its group.

    ``rows`` has ``row_key`` (unique), ``group``, ``label`` (0 or 1) and ``tokens``, and is read
    several times. With ``in_order`` a group's model knows only the groups before it. Each of
    ``views`` is a condition on ``term`` and scores with the terms that meet it; by default
    there is one, 'all', with every term.

    Returns (scores, models). ``scores`` has a struct for each view: ``score0``, ``score1``
    and ``prediction``. A class without training rows has no score and never wins.
    ``models`` has a row for each group: ``rows0`` and ``rows1`` learned from, and
    ``<view>_size``, the size of the vocabulary.
    """
    checkpoint_root(rows.sparkSession)
    views = views or {"all": F.lit(True)}
    fit = _before_own if in_order else _without_own
    terms, models = fit(group_counts(rows), class_rows(rows), views, min_df)
    models = models.checkpoint()
    share = lambda name, c: F.log((F.col(f"n{c}") + 1.0) / (F.col(f"{name}_n{c}") + F.col(f"{name}_size")))
    table = terms.join(F.broadcast(models), "group").select(
        "term", "group", *(F.when(view, share(name, c)).alias(f"{name}_{c}") for name, view in views.items() for c in CLASSES)
    )
    each = rows.select("row_key", "group", "label", F.explode_outer("tokens").alias("term"))
    joined = lookup_join(each, table.checkpoint(), on=["term", "group"], how="left")
    sums = joined.groupBy("row_key", "group", "label").agg(*(F.coalesce(F.sum(f"{name}_{c}"), F.lit(0.0)).alias(f"{name}_{c}") for name in views for c in CLASSES))
    total = F.col("rows0") + F.col("rows1")
    priors = {f"prior{c}": F.when(F.col(f"rows{c}") > 0, F.log(F.col(f"rows{c}") / total)) for c in CLASSES}
    scored = sums.join(F.broadcast(models), "group").withColumns(priors)

    def decided(name: str) -> Column:
        zero, one = (F.col(f"prior{c}") + F.col(f"{name}_{c}") for c in CLASSES)
        wins = F.coalesce(one > zero, one.isNotNull()).cast("int")
        return F.struct(zero.alias("score0"), one.alias("score1"), wins.alias("prediction")).alias(name)

    return scored.select("row_key", "group", "label", *map(decided, views)), models
