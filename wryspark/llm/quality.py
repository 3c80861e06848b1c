"""Quality rules: counts of each text, and its distance from what its language looks like.

A text is compared with references learned from all documents: for each language, the shares
of its most common short words and of character classes. The measure is the Jensen-Shannon
distance (0: equal, 1: nothing in common). A text passes if any language is near enough, so a
wrong or missing ``lang`` does no harm. Short texts have few words to judge by, so the word
rule has a least length. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wryspark.llm.texts import read_table

_SPACE = r"[\x20\x09-\x0D]+"
_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r"[\p{P}\p{S}]"}


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def repeated_words(words: Column, windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more; ``windows`` holds their hashes."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(all_placed: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(all_placed, k)["h"] == x["h"], F.lit(False))
        return F.filter(all_placed, lambda x, k: same(x, k - 1) | same(x, k + 1))

    # transform over a one-element array names the sorted list, so that it is made once.
    found = F.get(F.transform(F.array(placed), twice), F.lit(0))
    starts = F.sort_array(F.transform(found, lambda x: x["i"]))
    covered = F.get(
        F.transform(
            F.array(starts),
            lambda s: F.aggregate(F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b),
        ),
        F.lit(0),
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered).cast("long")


def text_counts(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``doc`` (the ``carry`` columns), counts of each text, and a key that equal texts share."""
    text = F.coalesce(docs["text"], F.lit(""))
    key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    base = docs.select(F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"), text.alias("text"), key.alias("key"), words_of(docs["text"]).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    triple = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    n_windows = F.greatest(F.size("words") - 2, F.lit(0))
    staged = base.withColumns({"lines": lines, "windows": F.slice(triple, F.lit(1), n_windows)})
    return staged.select(
        "doc",
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words"), F.col("windows")).alias("n_repeat_words"),
        *(F.regexp_count("text", F.lit(pattern)).alias(name) for name, pattern in _CLASSES.items()),
    )


def _divergence(p: Column, q: Column) -> Column:
    """One entry's part of the Jensen-Shannon divergence in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def common_words(docs: DataFrame, n: int = 40, longest: int = 6) -> DataFrame:
    """``lang``, ``word`` and its share ``q`` of the language's words, for the ``n`` most common."""
    each = docs.where("lang is not null").select("lang", F.explode(words_of(F.lower("text"))).alias("word"))
    counts = each.groupBy("lang", F.when(F.length("word") <= longest, F.col("word")).alias("word")).agg(F.count("*").alias("n"))
    # All longer words are one row, so the totals come from the same small table.
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # That row ranks last and is dropped afterwards: dropped before, all words would be counted twice.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.isnull("word"), F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).where((F.col("rank") <= n) & F.col("word").isNotNull())
    return top.join(total, "lang").select("lang", "word", (F.col("n") / F.col("total")).alias("q"))


def word_distances(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``key`` of a text, its least distance from any language's common words, and ``word_share``.

    ``word_share`` is how much of the text these words make up, as a part of what they usually
    make up in that language. Equal texts are compared once, and only their common words are
    shuffled, all words of a text together.
    """
    listed_words = common.collect()  # a few for each language
    common = docs.sparkSession.createDataFrame(listed_words, common.schema)
    text = F.coalesce(docs["text"], F.lit(""))
    key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    words = docs.select(key.alias("key"), words_of(F.lower(docs["text"])).alias("words"))
    known = F.filter("words", lambda word: word.isin({row["word"] for row in listed_words}))
    texts = words.select("key", F.size("words").alias("size"), F.array_join(known, " ").alias("known")).dropDuplicates(["key"])
    frequency = lambda word: (F.size("known") - F.size(F.array_remove("known", word))) / F.col("size")
    each = F.transform(F.array_distinct("known"), lambda word: F.struct(word.alias("word"), frequency(word).alias("p")))
    shares = texts.where("known != ''").withColumn("known", F.split("known", " ")).select("key", F.inline(each))
    listed = common.groupBy("lang").agg(F.sum("q").alias("listed"))
    sums = (
        shares.join(F.broadcast(common.join(listed, "lang")), "word")
        .groupBy("key", "lang", "listed")
        .agg(F.sum("p").alias("p"), F.sum("q").alias("q"), F.sum(_divergence(F.col("p"), F.col("q"))).alias("d"))
    )
    rest = _divergence(F.greatest(1 - F.col("p"), F.lit(0.0)), 1 - F.col("listed"))
    divergence = F.col("d") + (F.col("listed") - F.col("q")) / 2 + rest
    share = F.min_by(F.col("p") / F.col("listed"), divergence).alias("word_share")
    return sums.groupBy("key").agg(F.sqrt(F.greatest(F.min(divergence), F.lit(0.0))).alias("word_distance"), share)


def usual_classes(docs: DataFrame) -> list[dict[str, float]]:
    """Each language's median share of every character class; a row for each language."""
    chars = F.greatest(F.length("text"), F.lit(1))
    shares = [F.percentile_approx(F.regexp_count("text", F.lit(pattern)) / chars, 0.5).alias(name) for name, pattern in _CLASSES.items()]
    return [row.asDict() for row in docs.where("lang is not null and length(text) > 0").groupBy("lang").agg(*shares).drop("lang").distinct().collect()]


def class_distance(references: list[dict[str, float]]) -> Column:
    """Least distance of a text's character classes from any language's."""
    chars = F.greatest(F.col("word_chars") + F.col("n_words"), F.lit(1))
    shares = {name: F.col(name) / chars for name in _CLASSES}
    others = F.greatest(1 - sum(shares.values()), F.lit(0.0))

    def distance(reference: dict[str, float]) -> Column:
        parts = [_divergence(p, F.lit(reference[name])) for name, p in shares.items()]
        return sum(parts) + _divergence(others, F.lit(max(0.0, 1 - sum(reference.values()))))

    least = F.array_min(F.array(*map(distance, references))) if references else F.lit(1.0)
    return F.sqrt(F.greatest(least, F.lit(0.0)))


def judge(docs: DataFrame, carry: list[str], farthest_words: float = 0.42, farthest_classes: float = 0.3, least_words: int = 50, least_share: float = 0.25) -> DataFrame:
    """``doc``, the counts, ``base_failed``, both distances, ``word_share`` and ``kept``.

    Null and empty texts fail the base rule, as do texts under ``least_words`` words and those
    of which more than half lies in repeated windows. A text with less than ``least_share`` of
    its language's usual share of common words is not kept: few of them are near the language
    by distance alone, as most words of any text are others. Equal texts get equal results.
    If no document names its language, there is nothing to compare with, and the base rule
    alone decides.
    """
    counts, references = text_counts(docs, carry), usual_classes(docs)
    distances = word_distances(docs, common_words(docs))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counts.join(distances, "key", "left").withColumns(
        {"base_failed": failed, "word_distance": F.coalesce("word_distance", F.lit(1.0)), "word_share": F.coalesce("word_share", F.lit(0.0)), "class_distance": class_distance(references)}
    )
    near = (F.col("word_distance") <= farthest_words) & (F.col("word_share") >= least_share) & (F.col("class_distance") <= farthest_classes)
    return judged.withColumn("kept", ~F.col("base_failed") & (near if references else F.lit(True)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "word_distance", "word_share", "class_distance"]
    return judge(docs, carry=["doc_id"]).select("doc.doc_id", *columns)
