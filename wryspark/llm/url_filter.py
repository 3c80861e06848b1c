"""Accept or reject URLs: host and path rules, and for the rest two character language models.

URLs that a rule allows or blocks are the examples of two Markov models of characters. Each
position of a new URL is predicted from the longest context that the examples have, and the
logarithms of the two probabilities are compared. The mean difference per character decides,
at the threshold that separates held-out examples best. Everything is DataFrame expressions.

Characters are folded to an alphabet of 39, so a model has at most 39**n entries of n
characters, however many URLs there are; that bounds the broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wryspark.llm.texts import read_table
from wryspark.session import checkpoint_root

LONGEST = 4
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Characters that are kept beside a to z; all others are one. The hyphen comes last, as it
# would name a range elsewhere.
_MARKS = "0/.:?=&%#+_-"
_ALPHABET = 26 + len(_MARKS) + 1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule (struct of ``rule`` and ``verdict``) for the host or a parent of it, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, prefix, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _characters(urls: DataFrame) -> DataFrame:
    """A row for each position of each URL, with the characters up to there (at most ``LONGEST``)."""
    folded = F.regexp_replace(F.regexp_replace(F.lower("url"), "[0-9]", "0"), f"[^a-z{_MARKS}]", "*")
    padded = F.concat(F.repeat(F.lit("^"), F.lit(LONGEST - 1)), folded)
    at = F.explode(F.sequence(F.lit(1), F.length("padded") - (LONGEST - 1))).alias("at")
    rows = urls.withColumn("padded", padded).where(F.length("padded") >= LONGEST).select(*urls.columns, "padded", at)
    return rows.withColumn("gram", F.substring(F.col("padded"), F.col("at"), F.lit(LONGEST))).drop("padded", "at")


def train(examples: DataFrame, least: int = 5) -> list[DataFrame]:
    """Log ratios of the two models for contexts of falling length.

    ``examples`` has ``url`` and ``verdict``. A context counts from ``least`` uses on; the
    next character's probabilities are smoothed by adding a half.
    """
    grams = _characters(examples).groupBy("gram").agg(
        F.count_if(F.col("verdict") == "allow").alias("yes"), F.count_if(F.col("verdict") == "block").alias("no")
    )
    grams = grams.checkpoint()
    models = []
    for n in range(LONGEST, 0, -1):
        gram = F.substring("gram", LONGEST - n + 1, n)
        counts = grams.groupBy(gram.alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        context = Window.partitionBy(F.substring("gram", 1, n - 1))
        share = lambda side: F.log((F.col(side) + 0.5) / (F.sum(side).over(context) + 0.5 * _ALPHABET))
        ratio = counts.withColumns({"uses": F.sum(F.col("yes") + F.col("no")).over(context), f"ratio{n}": share("yes") - share("no")})
        models.append(ratio.where(F.col("uses") >= least).select(F.col("gram").alias(f"gram{n}"), f"ratio{n}"))
    return models


def url_scores(urls: DataFrame, models: list[DataFrame]) -> DataFrame:
    """``url`` and ``score``: the mean log ratio per character, higher for acceptable ones."""
    rows = _characters(urls)
    for n, model in zip(range(LONGEST, 0, -1), models, strict=True):
        rows = rows.withColumn(f"gram{n}", F.substring("gram", LONGEST - n + 1, n)).join(F.broadcast(model), f"gram{n}", "left")
    ratio = F.coalesce(*(f"ratio{n}" for n in range(LONGEST, 0, -1)), F.lit(0.0))
    return rows.groupBy("url").agg(F.avg(ratio).alias("score"))


def best_threshold(scored: DataFrame, bins: int = 2000, reach: float = 5.0) -> float:
    """The score that separates held-out examples of both kinds best, midway between them."""
    at = F.floor((F.least(F.greatest("score", F.lit(-reach)), F.lit(reach)) + reach) * (bins / (2 * reach))).alias("bin")
    rows = scored.groupBy(at).agg(F.count_if(F.col("verdict") == "allow").alias("yes"), F.count_if(F.col("verdict") == "block").alias("no")).orderBy("bin").collect()
    yes, no = sum(r["yes"] for r in rows), sum(r["no"] for r in rows)
    if not yes or not no:
        return 0.0
    best, edge, lost, caught = 0.0, -reach, 0, 0
    for row, after in zip(rows, [*rows[1:], rows[-1]], strict=True):
        lost, caught = lost + row["yes"], caught + row["no"]
        if caught / no - lost / yes > best:
            best, edge = caught / no - lost / yes, (row["bin"] + after["bin"] + 1) * (reach / bins) - reach
    return edge


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """All columns of ``pages`` in ``page``, with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    Repeated URLs are judged once and count once as examples. Null and empty URLs score 0;
    they are allowed if the threshold lets 0 pass. With examples of one kind only, or none,
    the threshold is 0.
    """
    checkpoint_root(pages.sparkSession)
    url = F.coalesce(pages["url"], F.lit(""))
    packed = pages.select(F.struct(*(pages[f"`{c}`"] for c in pages.columns)).alias("page"), url.alias("url"))
    hit = matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)
    distinct = packed.select("url").distinct().select("url", hit["verdict"].alias("verdict"))
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    models = [m.checkpoint() for m in train(distinct.where("verdict is not null").where(~held))]
    scores = url_scores(distinct.select("url"), models).checkpoint()
    threshold = best_threshold(distinct.where("verdict is not null").where(held).join(scores, "url"))
    judged = packed.join(scores, "url", "left").withColumns({"score": F.coalesce("score", F.lit(0.0)), "hit": hit})
    own = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select("page", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "hit.rule", F.coalesce("hit.verdict", own).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is accepted, by rule or by the character models."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page.page_id", "host", "path", "rule", "verdict", "score")
