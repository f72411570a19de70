"""URL filter rules that reach all aliases of a page.

A blocked page often stays reachable under other addresses.  Addresses joined by redirects or
canonical links form one component of a graph; a block on any of them holds for all, except where
an address has a rule of its own that allows it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.common import pack, store, unpack
from talentscope.operators.graph import connected_components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def address_of(url: Column) -> Column:
    """The address without what servers do not see or serve alike: fragment, tracking, last slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda q: (q != "") & ~q.rlike(r"^(utm_\w+|ref|gclid|fbclid)(=|$)")), "&")
    return F.concat(F.lit("//"), host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def declared_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(source, target)``: canonical links and refresh redirects that pages declare in their HTML."""
    url, html = F.col(f"`{url_column}`"), F.col(f"`{html_column}`")
    canonical = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    targets = F.array(F.regexp_extract(canonical, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
                      F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    root = F.concat(F.lit("http://"), host_of(url))
    target = F.col("target")
    whole = (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
             .when(target.startswith("/"), F.concat(root, target))
             .otherwise(F.concat(root, F.regexp_replace(path_of(url), "[^/]*$", ""), target)))
    return (pages.select(url, F.explode(targets).alias("target")).where("target != ''")
            .select(url.alias("source"), whole.alias("target")))


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame, url_column: str = "url") -> DataFrame:
    """Allow or block each page.

    ``links`` has the addresses ``source`` and ``target`` of redirects and canonical links; either
    end may be missing from ``pages``.  Returns the input columns with ``host``, ``path``, ``rule``
    (of the longest fitting rule, or null), ``verdict`` and ``alias_of`` (the blocked component's
    first address where it decided).  A page with a rule gets that rule's verdict.  Any other is
    blocked if an address joined to it by links, over any number of steps, is blocked by a rule, and
    allowed otherwise.  Null and malformed urls have empty host and path and link with nothing.
    Rules are tested one by one, so the list should stay within some hundreds.
    """
    end = lambda url: F.struct(address_of(url).alias("node"), F.coalesce(
        matching_rule(host_of(url), path_of(url), rules)["verdict"] == "block", F.lit(False)).alias("blocked"))
    edges = store(links.where((host_of(F.col("source")) != "") & (host_of(F.col("target")) != ""))
                  .select(end(F.col("source")).alias("u"), end(F.col("target")).alias("v")).where("u.node != v.node").distinct(), "url-links")
    # Rules are tested on the links' own spelling: an address without its last slash may fit none.
    nodes = edges.select(F.explode(F.array("u", "v")).alias("n")).groupBy("n.node").agg(F.max("n.blocked").alias("blocked"))
    labels = connected_components(edges.select(F.col("u.node").alias("u"), F.col("v.node").alias("v")), nodes)
    labels = store(labels.join(nodes, "node"), "url-groups")
    blocked = labels.where("blocked").select("label").distinct()
    aliases = labels.join(blocked, "label").select(F.col("node").alias("address"), F.col("label").alias("alias_of"))
    url = F.col(f"`{url_column}`")
    rows = pack(pages, host=host_of(url), path=path_of(url), address=address_of(url))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).join(aliases, "address", "left")
    by_alias = F.when(F.col("found").isNull(), F.col("alias_of"))
    return unpack(rows, host=F.col("host"), path=F.col("path"), rule=F.col("found.rule"),
                  verdict=F.coalesce("found.verdict", F.when(by_alias.isNotNull(), "block").otherwise("allow")), alias_of=by_alias)
