"""Allow or block pages by rules on host and path.

A rule such as ``example.com/en/`` covers the host, its subdomains and every
path that starts with ``/en/``. Rules are filed under the token of theirs that
fewest URLs hold; a URL's tokens fetch the rules to try, and only those run as
regular expressions. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vatio.llm import blocks

ALLOW, BLOCK = "allow", "block"
RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``, cut at the first ``/``, ``?`` or ``#``; the path ends at ``?`` or ``#``.

    Both are empty for a null URL and for one without ``://``.
    """
    after = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _tokens(host: Column, path: Column) -> Column:
    """Host labels and whole path segments, told apart by a leading slash."""
    segments = F.transform(F.split(path, "/"), lambda s: F.concat(F.lit("/"), s))
    return F.array_distinct(F.concat(F.split(host, r"\."), segments))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` (url).

    ``rules`` has rule and verdict; the longest rule that fits wins, the first by text among equals. URLs
    that no rule fits get ``otherwise`` and a null rule. Null rules fit nothing; a rule given twice counts
    once, and one given with both verdicts blocks. Columns of these names that ``pages`` has are replaced.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    # a path's last segment may go on in the URL, so only the segments before it are whole tokens
    rule_host, rule_path = F.regexp_extract("rule", r"^[^/]*", 0), F.regexp_extract("rule", r"(?s)^[^/]*(.*)/[^/]*$", 1)
    literal = F.regexp_replace("rule", r"([^0-9A-Za-z\x{80}-\x{10ffff}])", r"\\$1")
    known = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict")).select(
        "rule", "verdict", F.concat(F.lit(r"(?s)^([^/]*\.)?"), literal).alias("pattern"),
        F.explode(_tokens(rule_host, rule_path)).alias("token"))

    urls = judged.groupBy("host", "path").agg(F.count("*").alias("pages"))
    tokens = urls.select("host", "path", "pages", F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
    wanted = tokens.join(known.select("token").distinct(), "token", "left_semi")
    held = wanted.groupBy("token").agg(F.sum("pages").alias("held"))
    index = known.join(held, "token", "left").groupBy("rule", "verdict", "pattern").agg(
        F.min_by("token", F.struct(F.coalesce("held", F.lit(0)), "token")).alias("token"))
    fits = tokens.join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
    best = fits.groupBy("host", "path").agg(
        F.min_by(F.struct("rule", "verdict"), F.struct(-F.length("rule"), "rule")).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        *[c for c in judged.columns], F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL, and the rule that gave it."""
    rules = blocks.small_table(spark, RULES, ["rule", "verdict"])
    return judge_urls(blocks.table(spark, root, "pages").select("page_id", "url"), rules).drop("url")
