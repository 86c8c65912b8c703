"""Allow and block decisions for URLs, carried over to the other addresses of a page.

Rules name a host and the beginning of a path; the longest that fits decides. A URL without
a rule takes the decision of its aliases: addresses joined to it by redirects or canonical
links, directly or through others, whether they were crawled or not. If a rule allows any
alias, that outweighs all blocks; else a blocked alias blocks it; with neither, it is allowed.

Defined results: a null URL, or one without ``://``, has an empty host and path, no rule and
no alias, and is allowed. Repeated URLs get equal decisions.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm.components import connected_components
from uptrack.llm.stored import stored

#: Host, beginning of the path, decision.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Attributes of the tags that name a page's own address or send the reader to another.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The URL's host, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def redirect_target(url: Column) -> Column:
    """Where sites commonly redirect a URL: https, no www or m host, no tracking, no last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.concat(
        F.lit("https://"),
        F.regexp_replace(host_of(url), r"^(www|m)\.", ""),
        F.regexp_replace(path_of(url), "/+$", ""),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""),
    )


def resolved(link: Column, url: Column) -> Column:
    """The address that a ``link`` on the page at ``url`` means; null if it is no web address."""
    root = F.regexp_extract(url, r"^([^?#]*?://[^/?#]*)", 1)
    page = F.regexp_extract(url, r"^([^?#]*)", 1)
    folder = F.concat(root, F.regexp_replace(path_of(url), "[^/]*$", ""))
    folder = F.when(path_of(url) == "", F.concat(root, F.lit("/"))).otherwise(folder)
    full = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.rlike("^[^:]*://"), link))
        .when(link.startswith("//"), F.concat(F.regexp_extract(url, "^([^:]*:)", 1), link))
        .when(link.startswith("/"), F.concat(root, link))
        .when(link.startswith("?"), F.concat(page, link))
        .when(link.startswith("#"), F.concat(F.regexp_extract(url, "^([^#]*)", 1), link))
        .otherwise(F.concat(folder, link))
    )
    # "." is the folder itself, ".." the one above; the root has none above.
    names = F.split(path_of(full), "/")
    closed = F.when(F.element_at(names, -1).isin(".", ".."), F.concat(names, F.array(F.lit("")))).otherwise(names)
    walked = F.aggregate(
        closed,
        F.array().cast("array<string>"),
        lambda path, name: F.when(name == ".", path)
        .when(name == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1))))
        .otherwise(F.concat(path, F.array(name))),
    )
    host, rest = F.regexp_extract(full, r"^([^?#]*?://[^/?#]*)", 1), F.regexp_extract(full, r"^[^?#]*(.*)$", 1)
    return F.when(path_of(full).rlike(r"/\.\.?(/|$)"), F.concat(host, F.array_join(walked, "/"), rest)).otherwise(full)


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``alias`` for each canonical link and refresh tag in ``html``."""
    tags = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    linked = pages.where(F.col("url").contains("://")).select("url", F.explode(tags).alias("link")).where("link != ''")
    return linked.select("url", resolved(F.col("link"), F.col("url")).alias("alias")).where("alias is not null")


def alias_edges(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of addresses (``url``, ``alias``) that lead to one page, by ``links`` and the redirects above."""
    return links.union(addresses.select("url", redirect_target(F.col("url"))))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("rule_host", "rule_path", "decision"), r, strict=True))) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct ``host`` and ``path`` that has one.

    A host is looked up by itself and by each domain above it, so the rules are joined by
    equality, however many they are.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (
        urls.where("host != ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(domains).alias("rule_host"))
        .join(rules, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
    )
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.length("rule_path"), F.col("decision") == "allow", rule.alias("rule"), "decision"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.decision")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null without one) and ``verdict`` of every page."""
    split = {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    links = stored(page_links(pages), "links")
    # Addresses that were not crawled count too. Those that only a usual redirect suggests do not:
    # without its last slash, a blocked folder would no longer fit its rule.
    addresses = pages.select("url").union(links.select("alias")).where(F.col("url").contains("://")).distinct()
    matched = matching_rules(addresses.withColumns(split), rules)
    ruled = pages.select("page_id", "url").withColumns(split).join(matched, ["host", "path"], "left")
    aliases = connected_components(alias_edges(addresses, links)).withColumnRenamed("node", "url")
    decided = (
        addresses.withColumns(split)
        .join(matched, ["host", "path"])
        .select("url", "decision")
        .join(aliases, "url")
        .groupBy("component")
        .agg(F.max(F.col("decision") == "allow").alias("allowed"))
    )
    carried = aliases.join(decided, "component").select("url", "allowed")
    verdict = F.when(F.col("rule").isNotNull(), F.col("decision")).when(~F.col("allowed"), "block").otherwise("allow")
    return ruled.join(carried, "url", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def judge_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every crawled page by the standing rules."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return judge_pages(pages, rule_table(spark, RULES))
