"""Allow and block rules for web addresses, matched by hashed expressions.

Every address is expanded into its host suffixes joined with its path prefixes. A rule is
one such expression, so rules are found by an equi-join on a short hash prefix; the full
digest confirms them, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules given as (verdict, host, path) as a DataFrame with these columns."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def split_url(url: str = "url") -> tuple:
    """Host (A-Z in lower case) and path of an address; both empty for null or without ``://``."""
    rest = F.when(F.locate("://", F.col(url)) > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``: page_id, host, path, rule, verdict.

    ``rules`` has columns verdict, host and path. A rule fits its host and all subdomains
    if the path starts with the rule's. The longest fitting rule wins, block before allow
    among equals; without one, ``rule`` is null and ``verdict`` is ``default``. Rules with a
    null part fit nothing. Every distinct host and path is judged once, and every row of
    ``pages`` is returned, repeated ones too.
    """
    host, path = split_url()
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        "verdict", F.concat("host", "path").alias("rule"), F.length("path").alias("length"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"))
    lengths = known.agg(F.collect_set("length")).scalar()

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter("lengths", lambda n: n <= F.length("path"))
    expanded = rows.select("host", "path").distinct().withColumn("lengths", lengths).select(
        "host", "path", F.explode(suffixes).alias("suffix"), cuts.alias("cuts")).select(
        "host", "path", "suffix", F.explode("cuts").alias("cut")).select(
        "host", "path", F.sha2(F.concat("suffix", F.lit("\n"), F.expr("substring(path, 1, cut)")), 256).alias("found"))
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS)
    fitting = expanded.join(known, (short("found") == short("digest")) & (F.col("found") == F.col("digest")))
    best = fitting.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(
        F.max(F.struct(F.length("rule"), F.col("verdict") == "block", "rule", "verdict")).alias("best"))
    return rows.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
