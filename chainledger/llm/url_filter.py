"""Blocks or allows pages by rules on their addresses, and by what the rules say of their aliases.

A rule covers a host with its subdomains and the paths that start with its own; the longest rule
that covers an address decides. Addresses without a rule follow those they are an alias of: pages
name their canonical address or redirect to another one, and sites answer on several schemes,
mobile hosts and tracking links with one page. These links join addresses into components, over
which decisions spread. An explicit allow in a component outranks its blocks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.components import connected_components
from chainledger.llm.frames import written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Query parameters that don't change a page.
_TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def host(url: Column) -> Column:
    """From after the first :// to the first of / ? #, with A-Z in lower case; empty for a null or other text."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """The address a site usually redirects to: https, no www. or m., no fragment, tracking parameters or closing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), _TRACKING, "")
    plain = F.regexp_replace(path(url), r"(?:/index)?(?:\.html?)?/*$", "")
    return F.concat(F.lit("https://"), F.regexp_replace(host(url), r"^(?:www|m)\.", ""), plain, F.when(query != "", F.concat(F.lit("?"), F.rtrim(query, F.lit("&")))).otherwise(""))


def resolved(link: Column, url: Column) -> Column:
    """The address that a link on page `url` leads to, also one relative to the page; null for none, such as mailto: links and the page itself."""
    origin, scheme = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(url, r"(?s)^(.*?:)//", 1)
    # The path from the root on, then . and .. taken out step by step.
    way = F.regexp_extract(link, r"(?s)^[^?#]*", 0)
    segments = F.split(F.when(way.startswith("/"), way).otherwise(F.concat(F.regexp_extract(path(url), r"(?s)^.*/", 0), way)), "/")

    def step(done: Column, segment: Column) -> Column:
        return F.when(segment == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(segment.isin(".", ""), done).otherwise(F.concat(done, F.array(segment)))

    plain = F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/")
    closing = F.when((plain != "") & F.element_at(segments, -1).isin("", ".", ".."), "/").otherwise("")
    rest = F.regexp_extract(link, r"(?s)\?.*$", 0)
    return (F.when((link == "") | link.startswith("#"), None).when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link).when(link.startswith("//"), F.concat(scheme, link))
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None).when(link.startswith("?"), F.concat(origin, path(url), link))
            .otherwise(F.concat(origin, F.lit("/"), plain, closing, rest)))


def _target(html: Column, tag: str, value: str, url: Column) -> Column:
    """The address in the first such tag."""
    return resolved(F.regexp_extract(F.regexp_extract(html, tag, 0), value, 1), url)


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs (a, b) of addresses that are one page: from canonical links, immediate redirects and the usual forms of an address."""
    url, html = F.col("url"), F.col("html")
    to = F.array(
        canonical(url),
        _target(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", url),
        _target(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", url),
    )
    named = pages.where(url.contains("://")).select(url.alias("a"), F.explode(to).alias("b")).dropna()
    return named.union(named.select("b", canonical(F.col("b")))).where("a != b").distinct()


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each address in `url` that a rule covers, once, with the longest such rule and its verdict.

    Each host is looked up with all its parent domains, so the rules can be many.
    """
    labels = F.split(host(F.col("url")), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    each = urls.select("url", path(F.col("url")).alias("own_path"), F.explode(parents).alias("host"))
    fits = each.join(rules.select("host", "path", "verdict"), "host").where(F.startswith("own_path", "path"))
    # Of equally long ones, the greater verdict in the alphabet would be block: allow counts first.
    best = F.max(F.struct(F.length(F.concat("host", "path")).alias("size"), (F.col("verdict") == "allow").alias("allowed"), F.concat("host", "path").alias("rule"), "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """For each row of `pages`: page_id, host, path, the rule that decided (or null) and the verdict, allow or block.

    `rules` has verdict, host and path; `redirects`, where a crawler has logged them, pairs (a, b)
    of addresses. Only page_id, url and html of `pages` are read. Pages without an address, and
    those that neither a rule nor an alias's rule covers, are allowed. Repeated rows get one verdict.
    """
    # Written once, since finding them means searching all pages.
    links = written(alias_links(pages), "alias-links")
    components = connected_components(links if redirects is None else links.union(redirects.select("a", "b")))
    urls = pages.select("url").dropna().union(links.select("b")).distinct()
    known = urls.join(ruled(urls, rules), "url", "left").join(components.select(F.col("a").alias("url"), F.col("b").alias("component")), "url", "left").withColumn("component", F.coalesce("component", "url"))
    spread = known.groupBy("component").agg(F.max(F.col("verdict") == "allow").alias("allowed"), F.max(F.col("verdict") == "block").alias("blocked"))
    by_alias = F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow")
    decided = known.join(spread, "component").select("url", "rule", F.coalesce("verdict", by_alias).alias("verdict"))
    url = F.col("url")
    return pages.select("page_id", "url").join(decided, "url", "left").select("page_id", host(url).alias("host"), path(url).alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages by the library's rules."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.createDataFrame(RULES, "verdict string, host string, path string"))
