"""URL rules whose decisions reach all aliases of a page.

A rule fits a host with its subdomains and the start of a path; the longest
rule that fits decides. URLs that redirect to each other or name each other as
canonical are aliases: connected components over those links. A URL without a
rule of its own is blocked if a rule blocks one of its aliases, unless a rule
allows one of them.
"""

from __future__ import annotations

from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.storage import Workspace
from rivulet.sources.tables import read_table


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in
    lower case; empty without ``://`` or for null."""
    return F.translate(_after_scheme(url, r"^([^/?#]*)"), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.regexp_extract(F.substring(url, at + 3, F.length(url)), pattern, 1)).otherwise("")


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits as a struct of its name and verdict, else
    null. Of two equally long ones an allowing rule wins."""
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(fits, own).otherwise(choice)
    return choice


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``url, target`` for every page that names a canonical address or sends
    its reader on to another one."""
    canonical = F.regexp_extract(html, r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    links = pages.select(F.col(url).alias("url"), F.explode(F.array(canonical, refresh)).alias("target"))
    return links.where("target <> '' and url is not null").withColumn(
        "target", F.pandas_udf(_resolved, "string")("url", "target")
    )


def _resolved(base: pd.Series, target: pd.Series) -> pd.Series:
    """Addresses as written in pages, in full: character references decoded,
    relative ones resolved against the page's own URL."""

    def resolve(page: str, address: str) -> str:
        try:
            return urljoin(page, unescape(address))
        except ValueError:  # not an address, for example an open bracket in the host
            return unescape(address)

    return pd.Series([resolve(*pair) for pair in zip(base, target, strict=True)], dtype=object)


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule], id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge each row of ``pages``: id, host, path, rule and verdict.

    ``links(url, target)`` holds redirects and canonical addresses, whose ends
    need not be among the pages. URLs that differ only after a hash are one.
    Null URLs and URLs without ``://`` have no host and no path, fit no rule
    and are allowed. Repeated rows get the same verdict; other columns are
    ignored.
    """
    space = Workspace(pages.sparkSession, "url-aliases")
    key = lambda name: F.xxhash64(F.regexp_replace(name, "#.*", ""))
    judged = lambda frame, name: frame.withColumn(
        "own", fitting_rule(url_host(F.col(name)), url_path(F.col(name)), rules)
    )
    edges = space.keep(links.select("url", "target", key("url").alias("src"), key("target").alias("dst")))
    aliases = connected_components(edges, space)
    ends = edges.selectExpr("url", "src as node").unionByName(edges.selectExpr("target as url", "dst as node"))
    decided = (
        judged(ends, "url")
        .join(aliases, "node")
        .groupBy("component")
        .agg(F.max(F.col("own.verdict") == "allow").alias("allowed"), F.max(F.col("own.verdict") == "block").alias("blocked"))
        .where("blocked and not allowed")
    )
    blocked = aliases.join(decided, "component").select("node", F.lit(True).alias("blocked"))
    own = pages.select(F.col(id), F.col(url).alias("url")).withColumn("node", key("url"))
    return judged(own, "url").join(blocked, "node", "left").select(
        id,
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, page_links(pages), RULES)
