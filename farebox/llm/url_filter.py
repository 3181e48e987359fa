"""Judging URLs by host rules and pattern rules.

Every rule has a regular expression and the literal tokens (runs of ASCII
letters and digits) that any matching URL must contain.  Each rule is indexed
by the token that is rarest among the URLs; a URL's own tokens fetch its
candidate rules, and only those run their regular expression.  Rules are a
table, so Spark broadcasts a short list and shuffles a long one.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.expressions import ascii_lower


class Rule(NamedTuple):
    """``kind`` 1 for host rules, which outrank patterns; the longest name wins."""
    kind: int
    name: str
    verdict: str
    pattern: str
    tokens: list[str]


def host_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Fits the host and its subdomains where the URL's path starts with ``path``."""
    host = host.lower()
    whole = re.sub(r"[A-Za-z0-9]+\Z", "", path)  # the URL may continue the last token
    tokens = re.findall(r"[a-z0-9]+", f"{host} {whole.lower()}")
    return Rule(1, host + path, verdict, rf"\A(?:[^/]*\.)?{_quoted(host)}(?=/|\z){_quoted(path)}",
                tokens)


def pattern_rule(verdict: str, name: str, pattern: str, *tokens: str) -> Rule:
    """Fits where ``pattern`` is found in host and path; ``tokens`` are those it requires whole."""
    return Rule(0, name, verdict, pattern, list(tokens))


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


# The crawl's host policy.
HOST_RULES = (
    host_rule("allow", "org"), host_rule("block", "example.org", "/es/"),
    host_rule("block", "example.org", "/en/1"), host_rule("allow", "com", "/fr/"),
    host_rule("block", "com", "/de/"))

# Pages that no host rule covers: link farms, gambling, adult pages, advertising and sign-in forms.
PATTERN_RULES = (
    pattern_rule("block", "spam host", r"\A[^/]*\bspam\b", "spam"),
    pattern_rule("block", "casino host", r"\A[^/]*\bcasino\b", "casino"),
    pattern_rule("block", "adult host", r"\A[^/]*\b(?<=[.-]|\A)porn\b", "porn"),
    pattern_rule("block", "ad server", r"\A(?:ads|adserver)\.", "ads"),
    pattern_rule("block", "ad server name", r"\Aadserver\.", "adserver"),
    pattern_rule("block", "sign-in form", r"/login(?:/|\.|\z)", "login"))


def rule_table(spark: SparkSession, rules) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rules],
                                 "kind int, name string, verdict string, pattern string, "
                                 "tokens array<string>")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: key, host, path, rule, verdict, pattern_rule.

    ``rule`` is the longest host rule that fits and gives the verdict; without
    one the longest fitting pattern rule does (named in ``pattern_rule``), else
    ``default``.  NULL URLs and URLs without ``://`` have an empty host and path
    and get the default.  Equal rule names are settled by verdict, ``block``
    winning.  Repeated rows are judged each; other columns are left behind.
    """
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    target = F.concat("host", "path")
    # The empty token fetches the rules that require none, and keeps URLs without any.
    tokens = urls.select("*", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.regexp_extract_all(ascii_lower(target), F.lit("[a-z0-9]+"),
                                                 F.lit(0))))).alias("token"))
    needed = rules.select("kind", "name", "verdict", "pattern",
                          F.explode(F.when(F.size("tokens") > 0, F.col("tokens"))
                                    .otherwise(F.array(F.lit("")))).alias("token"))
    seen = (tokens.join(needed.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("urls")))
    index = (needed.join(seen, "token", "left").groupBy("kind", "name", "verdict", "pattern")
             .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("rarest"))
             .select("kind", "name", "verdict", "pattern", F.col("rarest.token").alias("token")))
    fits = F.when(F.regexp_like(target, F.col("pattern")), F.struct(
        "kind", F.length("name").alias("length"), (F.col("verdict") == "block").alias("blocks"),
        "name", "verdict"))
    best = (tokens.join(index, "token", "left").groupBy("row", "key", "host", "path")
            .agg(F.max(fits).alias("best")))
    return best.select(
        F.col("key").alias(key), "host", "path",
        F.when(F.col("best.kind") == 1, F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("best.kind") == 0, F.col("best.name")).alias("pattern_rule"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every crawled page under the crawl's host policy and the general patterns."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return judge_urls(pages, rule_table(spark, HOST_RULES + PATTERN_RULES))
