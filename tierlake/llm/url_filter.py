"""URL verdicts from explicit rules and from rules mined from them.

Explicit rules decide the URLs they fit.  These URLs are also the labelled
examples: frequent combinations of URL tokens with a verdict give association
rules, and those with enough support and confidence decide the other URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.session import run_folder

#: Share of the labelled URLs that a mined combination is in, and share of these
#: that have the rule's verdict.
SUPPORT, CONFIDENCE = 0.01, 0.9
#: Labelled URLs that a combination is in at least, however few there are.
LEAST = 5
VERDICTS = ("allow", "block")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a host or a parent domain of it, and
    the start of the path; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """The words of the host, its last label, and the parts of the path."""
    words = F.transform(F.split(host, "[.-]"), lambda w: F.concat(F.lit("host:"), w))
    parts = F.transform(F.split(path, "/"), lambda p: F.concat(F.lit("path:"), F.regexp_replace(p, "[0-9]+", "0")))
    top = F.array(F.concat(F.lit("top:"), F.substring_index(host, ".", -1)))
    return F.array_sort(F.array_distinct(F.filter(F.concat(words, parts, top), lambda t: ~t.endswith(":"))))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE, least: int = LEAST) -> DataFrame:
    """(tokens, verdict, confidence) of the token combinations that tell a verdict.

    ``labelled`` has tokens and verdict.  A combination must be in ``least`` URLs and in the
    share ``support`` of them.  It goes if a part of it tells the same verdict as surely."""
    support = min(1.0, max(support, least / max(1, labelled.count())))
    items = labelled.select(F.array_union("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    verdict = F.col("consequent")[0]
    rules = found.where(verdict.startswith("verdict:")).select(F.array_sort("antecedent").alias("tokens"), F.substring(verdict, 9, 9).alias("verdict"), "confidence")
    part = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("as_sure"), F.explode("tokens").alias("token"))
    # a part shares each of its tokens with the whole: meet on tokens, then compare
    whole = rules.select("tokens", "verdict", F.explode("tokens").alias("token"), "confidence")
    longer = whole.join(part, "token").where((F.size("part") < F.size("tokens")) & (F.col("same") == F.col("verdict")) & (F.col("as_sure") >= F.col("confidence")) & (F.size(F.array_except("part", "tokens")) == 0))
    return rules.join(longer.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def apply_rules(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of URLs that the surest mined rule blocks; on a tie they pass."""
    distinct = urls.select("tokens").distinct()
    postings = distinct.select("tokens", F.explode("tokens").alias("token"))
    # the inverted index lists each rule under its token that the fewest URLs have
    spread = postings.groupBy("token").count()
    needed = mined.select(F.col("tokens").alias("needed"), F.col("verdict").alias("mined"), "confidence", F.explode("tokens").alias("token"))
    index = needed.join(spread, "token", "left").groupBy("needed", "mined", "confidence").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token")).alias("rarest")).withColumn("token", F.col("rarest.token"))
    hits = postings.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    best = hits.groupBy("tokens").agg(F.max_by("mined", F.struct("confidence", F.col("mined") == "allow")).alias("mined"))
    return best.where("mined = 'block'").select("tokens")


def held_out_quality(labelled: DataFrame, parts: int = 5, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """One row: ``precision`` and ``recall`` of blocking, by rules mined without the URLs judged.

    One part in ``parts`` of the token sets is held out; NULL where nothing is blocked."""
    folder = run_folder(labelled.sparkSession, "held-out")
    held = F.pmod(F.xxhash64("tokens"), F.lit(parts)) == 0
    mine_rules(labelled.where(~held), support, confidence).write.parquet(folder)
    test = labelled.where(held)
    blocked = apply_rules(test, labelled.sparkSession.read.parquet(folder)).withColumn("blocked", F.lit(True))
    right = F.count_if(F.col("blocked") & (F.col("verdict") == "block"))
    return test.join(blocked, "tokens", "left").agg(
        F.try_divide(right, F.count("blocked")).alias("precision"), F.try_divide(right, F.count_if(F.col("verdict") == "block")).alias("recall"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url_column: str = "url", support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Every row (``page``: a struct of all columns) with host, path, rule and verdict.

    ``rules`` maps ``host/path`` to allow or block.  Where none fits, ``rule`` is null
    and the surest mined rule decides; on a tie, or without one, the URL is allowed.
    Null and malformed URLs have an empty host and path, and are allowed."""
    spark, url = pages.sparkSession, F.col(f"`{url_column}`")
    parsed = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"), host_of(url).alias("host"), path_of(url).alias("path"))
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict_of = reduce(lambda last, rule: last.when(F.col("rule") == rule, F.lit(rules[rule])), rules, F.when(F.lit(False), F.lit("")))
    tokens = url_tokens(F.col("host"), F.col("path"))
    folder = run_folder(spark, "url-rules")
    mine_rules(parsed.where("rule is not null").select(tokens.alias("tokens"), verdict_of.alias("verdict")), support, confidence).write.parquet(folder)
    mined = spark.read.parquet(folder)
    open_ = parsed.where("rule is null").withColumn("tokens", tokens)
    blocked = apply_rules(open_, mined).withColumn("_mined", F.lit("block"))
    verdict = F.coalesce(verdict_of, F.col("_mined"), F.lit("allow")).alias("verdict")
    columns = ["page", "host", "path", "rule", verdict]
    ruled = parsed.where("rule is not null").withColumn("_mined", F.lit(None).cast("string"))
    return ruled.select(*columns).unionByName(open_.join(blocked, "tokens", "left").select(*columns))
