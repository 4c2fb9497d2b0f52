r"""URL filters: rules indexed by their rarest literal token.

A rule is a regular expression over ``host + path``, with the literal tokens
(runs of letters and digits) that every matching address must hold. Each rule
is filed under the token of its own that the fewest addresses have. The tokens
of an address fetch its candidate rules, and only those run their regular
expression. Rules that name a site (``example.com/en/``) decide before general
patterns, and the longest such rule wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import table_path

TOKEN_GAP = r"[^0-9a-z\x{80}-\x{10ffff}]+"


@dataclass(frozen=True)
class Rule:
    """``site`` is the text of a rule for one site, or None for a general pattern."""

    verdict: str
    pattern: str
    literals: tuple[str, ...]
    site: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains, and for the paths that start with the part from the first slash."""
    host, slash, path = site.partition("/")
    whole = re.findall(r"[0-9a-z]+", host) + re.findall(r"[0-9A-Za-z]+(?=[^0-9A-Za-z])", path)
    pattern = r"^(?:[^/]*\.)?" + _quoted(host) + (_quoted(slash + path) if slash else r"(?:/|$)")
    return Rule(verdict, pattern, tuple(w.lower() for w in whole), site)


def _quoted(text: str) -> str:
    return re.sub(r"([^0-9A-Za-z/])", r"\\\1", text)


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)

# Advertising, spam and adult addresses, and pages without prose of their own.
PATTERN_RULES = (
    Rule("block", r"(?:^|[.-])spam-farm\.", ("spam", "farm")),
    Rule("block", r"(?:^|[.-])cheap-pills\.", ("cheap", "pills")),
    Rule("block", r"(?:^|[.-])(?:online-)?casino[.-]", ("casino",)),
    Rule("block", r"(?:^|[.-])porn[.-]", ("porn",)),
    Rule("block", r"(?:^|[.-])xxx[.-]", ("xxx",)),
    Rule("block", r"^ad(?:s|server)?\d*\.[^/]*/.*/banner/", ("banner",)),
    Rule("block", r"/wp-login\.php$", ("wp", "login", "php")),
    Rule("block", r"/cart/checkout(?:/|$)", ("cart", "checkout")),
)


def host_of(url: Column) -> Column:
    """The host, with A-Z in lower case; empty when there is no ``://``."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    """Rules as rows: rule (its number), verdict, pattern, literals, site."""
    rows = [F.struct(F.lit(i).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
                     F.array(*map(F.lit, r.literals)).cast("array<string>").alias("literals"),
                     F.lit(r.site).cast("string").alias("site")) for i, r in enumerate(rules)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _tokens(address: Column) -> Column:
    """The distinct tokens of an address, and the empty one, under which rules without literals are filed."""
    lower = F.translate(address, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(lower, TOKEN_GAP)))


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """File each rule under its literal token that the fewest addresses hold."""
    literals = rules.select("rule", F.explode("literals").alias("token"))
    seen = (addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
            .join(literals.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    rarest = (literals.join(seen, "token", "left").groupBy("rule")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token"))["token"].alias("token")))
    return rules.join(rarest, "rule", "left").withColumn("token", F.coalesce("token", F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, verdict: str = "url_filter") -> DataFrame:
    """``pages`` with host, path, rule (the deciding site rule or null) and verdict in a struct named by ``verdict``.

    The verdict depends on the address alone: equal addresses are judged once,
    and repeated rows or null ids make no difference. A null address, or one
    without ``://``, has an empty host and path, fits no site rule and is
    allowed unless a pattern without literals blocks it. A column of ``pages``
    already named like ``verdict`` is an error; all others are kept.
    """
    if verdict in pages.columns:
        raise ValueError(f"the pages have a column {verdict}; pass another name as verdict")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    known = pages.withColumn("_url_address", F.coalesce(F.concat(host, path), F.lit("")))
    addresses = known.select(F.col("_url_address").alias("address")).distinct()
    candidates = (addresses.select("address", F.explode(_tokens(F.col("address"))).alias("token"))
                  .join(index_rules(rules, addresses), "token"))
    # Site rules before patterns, then the longest, then the first listed.
    rank = F.struct(F.col("site").isNotNull(), F.length(F.coalesce("site", F.lit(""))), -F.col("rule"))
    decided = (candidates.filter(F.expr("address rlike pattern")).groupBy(F.col("address").alias("_url_address"))
               .agg(F.max_by(F.struct("site", "verdict"), rank).alias("_url_best")))
    return (known.join(decided, "_url_address", "left")
            .withColumn(verdict, F.struct(
                F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"),
                F.col("_url_best.site").alias("rule"), F.coalesce("_url_best.verdict", F.lit("allow")).alias("verdict")))
            .drop("_url_address", "_url_best"))


def run_url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address, with the site rule that decided it."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SITE_RULES + PATTERN_RULES)).select("page_id", "url_filter.*")
