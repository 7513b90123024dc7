"""URL filtering with an index from tokens to rules.

A rule is a host with a path prefix, like ``example.org/ads/``, which also fits subdomains, or
a pattern with wildcards, like ``*/banner/*``. Each rule is filed under the token of its text
that is rarest in the URLs at hand. The tokens of a URL fetch the rules filed under them, and
only these run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    text: str
    verdict: str


#: Advertising and tracking addresses.
JUNK_PATTERNS = (
    Rule("*/ads/*", "block"),
    Rule("*.ads-track.*", "block"),
    Rule("*/banner/*", "block"),
    Rule("*.doubleclick.net/*", "block"),
    Rule("*/pixel.gif*", "block"),
)


def _tokens(rule: str) -> list[str]:
    """Tokens that every fitting URL has as a whole: neither end may be open."""
    return re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", rule.lower() + "*") or [""]


def _expression(rule: str) -> str:
    """A regular expression for the host and what follows it."""
    if "*" in rule:
        # a leading full stop also stands for the start of the host
        return ("(?s)^" + ".*".join(map(re.escape, rule.split("*")))).replace(r"^.*\.", r"^(?:.*\.)?", 1)
    host, slash, path = rule.partition("/")
    return rf"^(?:[^/?#]*\.)?{re.escape(host.lower())}{slash}{re.escape(path)}"


def _rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    rows = [F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit("*" in r.text).alias("wild"), F.lit(_expression(r.text)).alias("expression"), F.array(*map(F.lit, _tokens(r.text))).alias("tokens")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """For each row its ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    The longest host rule that fits decides; without one the longest fitting pattern does, then
    ``default``. ``rule`` and ``pattern`` name the two, or are null. A null URL, or one without
    ``://``, has an empty host and path, and no rule. Repeated rows get the same verdict.
    """
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    table = _rule_table(pages.sparkSession, rules)
    urls = pages.where("locate('://', url) > 0").select("url").distinct().withColumn("rest", F.expr("substring(url, locate('://', url) + 3)"))
    host = F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), _UPPER, _LOWER)
    urls = urls.select("url", F.concat(host, F.regexp_replace("rest", "^[^/?#]*", "")).alias("address"))
    tokens = urls.select("url", "address", F.explode(F.array_union(F.array(F.lit("")), F.split(F.translate("address", _UPPER, _LOWER), "[^a-z0-9]+"))).alias("token"))

    filed = table.withColumn("token", F.explode("tokens")).drop("tokens")
    seen = tokens.join(filed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = filed.join(seen, "token", "left").groupBy("rule", "verdict", "wild", "expression").agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))

    fits = tokens.join(index, "token").where("address rlike expression")
    longest = F.struct(F.length("rule"), "rule")
    best = fits.groupBy("url").agg(
        F.max_by(F.when(~F.col("wild"), F.struct("rule", "verdict")), F.when(~F.col("wild"), longest)).alias("host_rule"),
        F.max_by(F.when(F.col("wild"), F.struct("rule", "verdict")), F.when(F.col("wild"), longest)).alias("pattern"),
    )
    rest = F.expr("if(locate('://', url) > 0, substring(url, locate('://', url) + 3), '')")
    return pages.join(best, "url", "left").select(
        "page_id",
        F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"),
        F.col("host_rule.rule").alias("rule"),
        F.coalesce("host_rule.verdict", "pattern.verdict", F.lit(default)).alias("verdict"),
        F.col("pattern.rule").alias("pattern"),
    )
