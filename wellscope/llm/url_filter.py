"""Judging URLs by rules, and by character language models where no rule fits.

One variable-order Markov model is counted over the URLs that rules allow and one
over those they block. A URL without a rule is judged by the difference of its log
likelihoods under both, per character, against a threshold calibrated on the URLs
with a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.sources.tables import read_table

ORDER = 4  # characters of context at most
ALPHABET = 128
FREQUENT_GRAMS = 100_000
PAD = "\n"  # stands before a URL's first character
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's path, as
    ``struct<length, rule, verdict>``, or null."""
    listed = F.array(*[F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                F.lit(verdict).alias("verdict"), F.lit(rule.split("/", 1)[0]).alias("host"),
                                F.lit("/" + rule.split("/", 1)[1]).alias("path")) for rule, verdict in rules])
    fits = F.filter(listed, lambda r: F.concat(F.lit("."), host).endswith(F.concat(F.lit("."), r["host"]))
                    & path.startswith(r["path"]))
    return F.array_max(fits)


def gram_log_ratios(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram``, ``ratio``: how much likelier the gram's last character is in allowed URLs than in
    blocked ones after the characters before it, as a difference of natural logarithms.

    ``grams`` has distinct grams of ``order + 1`` characters with their counts ``allow`` and
    ``block``. Each context's estimate is smoothed by that of the context one character
    shorter, weighted by the number of characters seen after it (Witten and Bell).
    """
    kinds = ("allow", "block")
    model = None
    for k in range(order + 1):
        tail = grams.select(F.expr(f"right(gram, {k + 1})").alias("tail"), *kinds)
        counts = (tail.groupBy("tail").agg(*[F.sum(c).alias(c) for c in kinds])
                  .withColumn("context", F.expr(f"left(tail, {k})")))
        after = counts.groupBy("context").agg(
            *[F.sum(c).alias(f"{c}_all") for c in kinds],
            *[F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds") for c in kinds])
        counts = counts.join(after, "context")
        if model is None:
            counts = counts.withColumns({f"{c}_lower": F.lit(1.0 / ALPHABET) for c in kinds})
        else:
            lower = model.select(F.col("tail").alias("shorter"), *[F.col(f"{c}_p").alias(f"{c}_lower") for c in kinds])
            counts = counts.withColumn("shorter", F.expr(f"right(tail, {k})")).join(lower, "shorter")
        model = counts.select("tail", *[
            F.when(F.col(f"{c}_all") == 0, F.col(f"{c}_lower")).otherwise(
                (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_lower"))
                / (F.col(f"{c}_all") + F.greatest(F.col(f"{c}_kinds"), F.lit(1)))).alias(f"{c}_p") for c in kinds])
    return model.select(F.col("tail").alias("gram"), (F.log("allow_p") - F.log("block_p")).alias("ratio"))


def score_urls(known: DataFrame, order: int = ORDER) -> DataFrame:
    """``key``, ``allowed`` and ``score``: the mean log ratio of an address's characters.

    ``known`` has one row per non-empty ``address`` with its ``key`` and ``allowed``, what a rule
    says, or null. Grams that make up a ``1 / FREQUENT_GRAMS`` share of all or more are so few that
    they can be broadcast; only the rarer ones are shuffled, so no gram is hot.
    """
    # A look-ahead takes no characters, so that the grams overlap.
    overlapping = F.regexp_extract_all(F.concat(F.lit(PAD * order), F.col("address")),
                                       F.lit(f"(?s)(?=(.{{{order + 1}}}))"), F.lit(1))
    grams = known.select("key", "allowed", F.explode(overlapping).alias("gram"))
    counted = grams.groupBy("gram").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("allowed"), 1)).alias("allow"),
        F.count(F.when(~F.col("allowed"), 1)).alias("block")).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    ratios = gram_log_ratios(counted, order).join(counted.select("gram", "n"), "gram").checkpoint()
    frequent = F.col("n") * FREQUENT_GRAMS >= total
    looked_up = grams.join(F.broadcast(ratios.where(frequent).select("gram", "ratio")), "gram", "left")
    rare = looked_up.where("ratio is null").drop("ratio").join(ratios.where(~frequent).select("gram", "ratio"), "gram")
    sums = [F.sum("ratio").alias("total"), F.count(F.lit(1)).alias("grams")]
    parts = [part.groupBy("key", "allowed").agg(*sums) for part in (looked_up.where("ratio is not null"), rare)]
    return (parts[0].unionByName(parts[1]).groupBy("key", "allowed")
            .agg((F.sum("total") / F.sum("grams")).alias("score")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, order: int = ORDER) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` to rows with a ``url``.

    A rule is a host, ``/`` and the start of a path. The threshold lies between the mean scores
    of allowed and blocked URLs, each as many of its standard deviations away. Rules see host and
    path, scores the whole URL. Equal URLs count once. Null and empty ones are allowed, as is every
    URL without a rule where rules allow none or block none. Equal columns of ``pages`` are replaced.
    """
    new = ("host", "path", "rule", "verdict", "score")
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    split = (pages.drop(*new).withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
             .withColumn("_fit", fit))
    key = F.unhex(F.md5("url"))  # 16 bytes stand for an address of any length
    known = (split.select(F.col("url").alias("address"), (F.col("_fit.verdict") == "allow").alias("allowed"))
             .where("address != ''").groupBy("address").agg(F.first("allowed").alias("allowed"))
             .withColumn("key", F.unhex(F.md5("address"))))
    scores = score_urls(known, order).checkpoint()
    seen = {r["allowed"]: r for r in scores.where("allowed is not null").groupBy("allowed").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(seen) == 2:
        a, b = seen[True], seen[False]
        spread = a["spread"] + b["spread"]
        between = (a["mean"] * b["spread"] + b["mean"] * a["spread"]) / spread if spread else (a["mean"] + b["mean"]) / 2
        by_model = F.when(F.col("score") < F.lit(between), "block").otherwise("allow")
    else:
        by_model = F.lit("allow")
    judged = split.withColumn("_key", key).join(scores.select(F.col("key").alias("_key"), "score"), "_key", "left")
    return judged.withColumns({"rule": F.col("_fit.rule"), "verdict": F.coalesce(F.col("_fit.verdict"), by_model)}
                              ).drop("_fit", "_key")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' URLs are allowed or blocked, by which rule, or by how they read."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
