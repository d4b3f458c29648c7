"""Allow or block pages by their URL.

Written rules come first; the longest that fits decides. Other URLs are
judged by rules learned from labelled pages: FP-growth mines combinations of
URL tokens that often come with a bad label, and a URL that holds all tokens
of such a combination is blocked. An inverted index from tokens to rules finds
them without trying each rule on each URL.

A NULL URL, or one without ``://``, has no host, path or tokens and is allowed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.tables import read_text_table

#: Verdict, host (subdomains included) and beginning of the path.
WRITTEN_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Share of the labelled URLs that a combination must be in, and share of those that must be bad.
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6
BAD = "label:bad"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Host labels, path segments and query keys; numbers in segments count as one token."""
    labels = F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path_of(url), "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    keys = F.transform(F.regexp_extract_all(url, F.lit("[?&]([^=&#]*)="), F.lit(1)), lambda x: F.concat(F.lit("query:"), x))
    tokens = F.concat(labels, segments, F.coalesce(keys, F.array().cast("array<string>")))
    return F.array_distinct(F.filter(tokens, lambda x: ~x.isin("host:", "path:", "query:")))


def mine_url_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``rule_id, tokens, confidence, support`` learned from rows of ``url`` and ``bad``."""
    rows = labelled.where("url is not null and bad is not null")
    items = F.when(F.col("bad"), F.array_append(url_tokens(F.col("url")), F.lit(BAD))).otherwise(url_tokens(F.col("url")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(rows.select(items.alias("items")))
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
    return rules.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support").select(
        F.xxhash64("tokens").alias("rule_id"), "tokens", "confidence", "support"
    )


def blocked_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that hold all tokens of some rule."""
    index = rules.select("rule_id", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    tokens = urls.select("url").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    found = tokens.join(index, "token").groupBy("url", "rule_id", "needed").count()
    return found.where("count = needed").select("url").distinct()


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for each page; ``rule`` is the written rule that decided."""
    host, path = F.col("host"), F.col("path")
    rule = verdict = F
    for kind, name, start in sorted(WRITTEN_RULES, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule, verdict = rule.when(fits, name + start), verdict.when(fits, kind)
    learned = blocked_urls(pages, rules).withColumn("learned", F.lit("block"))
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return parts.join(learned, "url", "left").select(
        "page_id", "url", "host", "path", rule.alias("rule"), F.coalesce(verdict.otherwise(None), "learned", F.lit("allow")).alias("verdict")
    )


def verdicts_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL, with rules learned from the quality labels of pages."""
    pages = read_text_table(spark, root, "pages").select("page_id", "url")
    labels = read_text_table(spark, root, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return judge_urls(pages, mine_url_rules(pages.join(labels, "page_id"))).drop("url")
