"""URL filters: allow and block rules for hosts and paths, joined by hashed expressions.

A rule names a host and the beginning of a path.  Each URL is expanded into
the pairs (suffix of its host, beginning of its path) that a rule could name.
The pairs are joined with the rules on the first four bytes of their digests,
and the full digests confirm a match.  The longest matching rule decides.

A URL that is null or has no ``://`` has an empty host and path, and no rule.
Each distinct URL is judged once, however many pages have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, small_side

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT = 8  # hexadecimal digits of the digest that the join compares first

# (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of each distinct URL that a rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Of the rules that fit, the
    longest wins (host and path together), then the one with the longer host;
    of two equal rules with different verdicts, ``block`` wins.
    """
    # How many labels a rule's host has, and how long its path is, bound the expansion:
    # both are small sets of integers, whatever the number of rules.
    labels, lengths = rules.agg(F.collect_set(F.size(F.split("host", "[.]"))), F.collect_set(F.char_length("path"))).first()
    labels, lengths = (F.array(*map(F.lit, sorted(sizes))).cast("array<int>") for sizes in (labels, lengths))
    hashed = small_side(
        rules.select(
            _digest(F.col("host"), F.col("path")).alias("rule_digest"),
            F.concat("host", "path").alias("rule"),
            F.char_length("host").alias("host_length"),
            "verdict",
        ).withColumn("short", F.substring("rule_digest", 1, SHORT))
    )
    found = urls.select("url").where(F.col("url").isNotNull()).distinct()
    found = found.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = found.where("host != ''").select("url", "host", "path", F.explode(labels).alias("n_labels"))
    found = found.where(F.size(F.split("host", "[.]")) >= F.col("n_labels"))
    found = found.select("url", F.expr("substring_index(host, '.', -n_labels)").alias("suffix"), "path", F.explode(lengths).alias("length"))
    found = found.where(F.char_length("path") >= F.col("length"))
    found = found.select("url", _digest(F.col("suffix"), F.expr("substring(path, 1, length)")).alias("digest"))
    found = found.withColumn("short", F.substring("digest", 1, SHORT))
    hits = found.join(hashed, "short").where(F.col("digest") == F.col("rule_digest"))
    best = F.max(F.struct(F.char_length("rule").alias("length"), "host_length", "verdict", "rule"))
    return hits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each page; ``default`` where no rule fits."""
    pages = pages.select("page_id", "url")
    return pages.join(match_rules(pages, rules), "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL under the standing rules."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
