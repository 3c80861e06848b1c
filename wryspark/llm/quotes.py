"""Turn messages that quote each other into reply-ordered conversations without quotes.

A line that begins with ``>`` marks is a quotation, as deep as it has marks. Written and quoted
text is cut into sentences, which are hashed without spaces and line breaks, so a quotation that
was wrapped anew is still found. Each quoted sentence is looked up among those that earlier
messages of the conversation wrote themselves. The messages found at the first level are those
answered, and a walk round these links puts each conversation into reply order. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryspark.operators.ranking import global_rank
from wryspark.session import checkpoint_root

_MARKS = r"^((?:[ \t]*>)*)"
_SENTENCE_END = r"(?<=[.!?…。！？])\s+|\n\s*\n"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))


def _runs(lines: Column) -> Column:
    """Neighbouring lines of one level as one string: the level, a mark and the lines without theirs."""

    def tagged(line: Column, i: Column) -> Column:
        text = F.regexp_replace(F.regexp_replace(line["line"], _MARKS, ""), "[\x01\x02]", " ")
        same = (i > 0) & (F.get(lines, i - 1)["level"] == line["level"])
        return F.concat(F.when(same, "\n").otherwise(F.concat(F.lit("\x01"), line["level"].cast("string"), F.lit("\x02"))), text)

    return F.array_remove(F.split(F.array_join(F.transform(lines, tagged), ""), "\x01"), "")


def _passages(parsed: DataFrame) -> DataFrame:
    """A row for each sentence of a message and, if it has several lines, for each of those."""
    runs = parsed.where("conv_id is not null and turn is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), F.posexplode(_runs(F.col("lines"))).alias("run", "tagged"))
    parts = runs.select("conv_id", "turn", "run", F.split("tagged", "\x02").alias("parts"))
    sentences = parts.select("conv_id", "turn", "run", F.col("parts")[0].cast("int").alias("level"), F.posexplode(F.split(F.col("parts")[1], _SENTENCE_END)).alias("sentence", "text"))
    lines = F.split(F.trim(F.col("text"), F.lit("\n ")), "\n")
    several = F.when(F.size(lines) > 1, lines).otherwise(F.array().cast("array<string>"))
    # Place 0 is the whole sentence.
    each = sentences.select("conv_id", "turn", "run", "level", "sentence", F.posexplode(F.concat(F.array("text"), several)).alias("line", "text"))
    plain = each.withColumn("text", F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", "")).where("text <> ''")
    return plain.select("conv_id", "turn", "run", "level", "sentence", "line", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))


def _sources(passages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``level``, ``source`` (a turn quoted there) and ``n``, its passages.

    A passage that one earlier message wrote is its. One that several wrote, such as a
    signature, goes with the passages around it if their message wrote it too, else to the
    latest.
    """
    earlier = Window.partitionBy("conv_id", "a", "b").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    author = F.when(F.col("level") == 0, F.col("turn"))
    found = passages.withColumns({"latest": F.max(author).over(earlier), "earliest": F.min(author).over(earlier)}).where("level > 0 and latest is not null")
    # Single lines count only where their whole sentence was not found.
    sentence = Window.partitionBy("conv_id", "turn", "run", "sentence")
    found = found.withColumn("whole", F.min("line").over(sentence) == 0).where("line = 0 or not whole")
    run = Window.partitionBy("conv_id", "turn", "run")
    found = found.withColumn("sure", (F.col("earliest") == F.col("latest")) | (F.col("latest") == F.min("latest").over(run)))
    anchor, placed = F.when(F.col("sure"), F.col("latest")), run.orderBy("sentence", "line")
    before = F.last(anchor, ignorenulls=True).over(placed.rowsBetween(Window.unboundedPreceding, 0))
    # The same from the other end.
    after = F.last(anchor, ignorenulls=True).over(run.orderBy(F.desc("sentence"), F.desc("line")).rowsBetween(Window.unboundedPreceding, 0))
    options = F.when(F.col("sure"), F.array("latest")).otherwise(F.array_distinct(F.array_compact(F.array("before", "after", "latest"))))
    asked = found.withColumns({"before": before, "after": after}).select("conv_id", "turn", "run", "level", "sentence", "line", "a", "b", F.posexplode(options).alias("choice", "source"))
    written = passages.where("level = 0").select("conv_id", F.col("turn").alias("source"), "a", "b").distinct()
    chosen = asked.join(written, ["conv_id", "source", "a", "b"]).groupBy("conv_id", "turn", "level", "run", "sentence", "line").agg(F.min_by("source", "choice").alias("source"))
    return chosen.groupBy("conv_id", "turn", "level", "source").agg(F.count("*").alias("n"))


def _answers(sources: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``reply_to``, which is always an earlier turn.

    A message without quotations may still be known to answer another: where a later one
    quotes both, one level apart.
    """
    levels = sources.groupBy("conv_id", "turn", "level").agg(F.max_by("source", F.struct("n", "source")).alias("source"), F.count("*").alias("n"))
    chains = levels.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(F.struct("level", "source", "n"))).alias("chain"))
    own = chains.select("conv_id", "turn", F.col("chain")[0]["source"].alias("reply_to"), F.lit(True).alias("own"))
    steps = F.transform("chain", lambda x, i: F.struct(x.alias("last"), F.get("chain", i + 1).alias("first")))
    told = chains.select("conv_id", F.explode(steps).alias("step")).where("step.last.n = 1 and step.first.n = 1 and step.first.source < step.last.source")
    told = told.select("conv_id", F.col("step.last.source").alias("turn"), F.col("step.first.source").alias("reply_to"), F.lit(False).alias("own"))
    return own.unionAll(told).groupBy("conv_id", "turn").agg(F.max_by("reply_to", F.struct("own", "reply_to")).alias("reply_to"))


def _reply_order(answers: DataFrame) -> DataFrame:
    """``answers`` (one row for each message) with ``depth`` and ``place``, its number in reply order.

    A walk round a conversation enters each message, then its answers by turn, and leaves it
    again. Every step knows the one before; each round adds up the steps behind twice as far
    back. So a walk of n steps takes log2(n) rounds over rows of fixed size.
    """
    family = F.struct("conv_id", "reply_to")
    ranked = global_rank(answers, ["conv_id", "reply_to", "turn"]).checkpoint()
    before = ranked.select((F.col("rank") + 1).alias("rank"), family.alias("family"), F.col("turn").alias("older"))
    youngest = answers.where("reply_to is not null").groupBy("conv_id", F.col("reply_to").alias("turn")).agg(F.max("turn").alias("youngest"))
    known = ranked.join(before, "rank", "left").join(youngest, ["conv_id", "turn"], "left")

    step = lambda turn, leaves: F.when(F.col(turn).isNotNull(), F.struct(F.col(turn).alias("turn"), F.lit(leaves).alias("leaves")))
    older = F.when(family.eqNullSafe(F.col("family")), step("older", True))
    steps = [
        (step("turn", False), F.coalesce(older, step("reply_to", False)), 1, 1),
        (step("turn", True), F.coalesce(step("youngest", True), step("turn", False)), 0, -1),
    ]
    both = [F.struct(at.alias("step"), back.alias("back"), F.lit(place).alias("place"), F.lit(depth).alias("depth")) for at, back, place, depth in steps]
    walk = known.select("conv_id", "reply_to", F.inline(F.array(*both))).checkpoint()
    while not walk.where("back is not null").isEmpty():
        behind = walk.select("conv_id", F.col("step").alias("back"), F.col("back").alias("next"), F.col("place").alias("places"), F.col("depth").alias("depths"))
        moved = walk.join(behind, ["conv_id", "back"]).select(
            "conv_id", "reply_to", "step", F.col("next").alias("back"), (F.col("place") + F.col("places")).alias("place"), (F.col("depth") + F.col("depths")).alias("depth")
        )
        walk = walk.where("back is null").unionAll(moved).checkpoint()
    return walk.where("not step.leaves").select("conv_id", "step.turn", "reply_to", (F.col("depth") - 1).alias("depth"), "place")


def link_quotes(messages: DataFrame) -> DataFrame:
    """One row for each message, ordered so that every answer follows what it answers.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are left
    out. The result has ``conv_id``, ``turn``, ``role``, ``text`` without quotations,
    ``reply_to`` (the turn answered; null for none), ``depth`` (how many messages lead to it),
    ``place`` (the message's number in its conversation, counted so that all direct and
    indirect answers to a message follow it before any other) and ``quoted`` (``level`` and
    ``turn`` of every message that it quotes).

    Of several messages answered, ``reply_to`` is the one quoted most. Quotations of nothing
    that was written before link to nothing. Null texts become empty. Repeated rows stay, each
    with the same links and place. Messages without a conversation or turn are linked with
    nothing and have no place.
    """
    checkpoint_root(messages.sparkSession)
    lines = F.split(F.regexp_replace(F.coalesce("text", F.lit("")), "\r\n", "\n"), "\n")
    parsed = messages.select("conv_id", "turn", "role", F.transform(lines, lambda x: F.struct(_level(x).alias("level"), x.alias("line"))).alias("lines"))
    own = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"])

    sources = _sources(_passages(parsed).checkpoint()).checkpoint()
    quoted = sources.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(F.struct("level", F.col("source").alias("turn")))).alias("quoted"))
    turns = parsed.select("conv_id", F.col("turn").cast("long").alias("turn")).dropna().distinct()
    links = _reply_order(turns.join(_answers(sources), ["conv_id", "turn"], "left")).join(quoted, ["conv_id", "turn"], "left")
    linked = parsed.withColumn("text", F.trim(F.array_join(own, "\n"), F.lit("\n "))).join(links, ["conv_id", "turn"], "left")
    none = F.array().cast("array<struct<level:int,turn:bigint>>")
    return linked.select(
        "conv_id", "turn", "role", "text", "reply_to", F.coalesce("depth", F.lit(0)).alias("depth"), "place", F.coalesce("quoted", none).alias("quoted")
    ).orderBy("conv_id", "place")
