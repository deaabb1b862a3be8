"""Judging URLs against lists of blocked and allowed sites.

A rule names a host and the start of a path; it covers the host's subdomains
too.  Each URL is expanded into the host suffixes and path folders that a rule
could name; those meet the rules in an equi-join on a short hash prefix, and a
candidate counts only if the full digests agree.  The most specific rule wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.columns import named, packed, unpacked
from recordflow.sources.tables import read_table

#: Characters of the hexadecimal SHA-256 digest that the join compares.
HASH_PREFIX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The sites the corpus policy names: verdict, host, start of the path.
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, in lower case; empty for null and for texts without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _folder(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with every leading
    folder of the path down to ``folders`` levels."""
    names, parts = F.split(host, r"\.", -1), F.split(path, "/", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                           lambda n: F.array_join(F.slice(names, -n, n), "."))
    starts = F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(folders))),
                         lambda n: F.when(n == 0, "").otherwise(
                             F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))


def judged_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Judge every row's URL.

    ``rules`` has (verdict, host, path).  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  The rule with the
    longest host wins, then the longest path, then a block over an allow.
    Returns the rows with ``host``, ``path``, ``rule`` (host and path joined;
    null if none fits) and ``verdict`` (the rule's, or ``otherwise``); columns
    of these names are replaced.  Null or malformed URLs have an empty host
    and path, which no rule fits; repeated rows are judged alike; rules with a
    null or empty host, or a null path or verdict, are ignored.
    """
    usable = rules.filter((F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isNotNull())
    # No URL needs more labels or folders than the deepest rule has.
    depth = usable.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    lists = usable.select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
    ).withColumn("digest", F.sha2(F.concat("rule_host", _folder(F.col("rule_path"))), 256))
    split = pages.select(packed(pages), url_host(named(url)).alias("host"), url_path(named(url)).alias("path"))
    sites = split.select("host", "path").filter(F.col("host") != "").distinct()
    expanded = (sites.select("host", "path", F.explode(
        _expressions(F.col("host"), F.col("path"), depth[0] or 1, depth[1] or 0)).alias("expression"))
        .withColumn("url_digest", F.sha2("expression", 256)))
    candidates = expanded.join(
        lists, F.substring("url_digest", 1, HASH_PREFIX) == F.substring("digest", 1, HASH_PREFIX))
    fitting = candidates.filter((F.col("url_digest") == F.col("digest")) & expanded["path"].startswith(F.col("rule_path")))
    rank = F.struct(F.length("rule_host"), F.length("rule_path"), F.col("verdict"))
    best = fitting.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best"))
    return unpacked(
        split.join(best, ["host", "path"], "left")
        .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(otherwise))}),
        pages.columns, "host", "path", "rule", "verdict")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the corpus policy on the URL of every crawled page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judged_urls(pages, rule_table(spark, SITE_RULES)).select("page_id", "host", "path", "rule", "verdict")
