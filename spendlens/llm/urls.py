"""URL filtering that sees through redirects.

Rules block or allow a host with its subdomains, from a path on.  A page that
no rule fits shares the fate of its aliases: addresses joined to it by
redirects and canonical links, over any number of steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.store import settle
from spendlens.llm.words import bind

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that say where a visitor came from, not what is shown.
TRACKING = r"^(?:utm_[a-z]+|ref|fbclid|gclid)="


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest rule that fits, or null.

    ``rules`` are settings given by the caller, compiled into one expression.
    """
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        at_host = (host == rule.host) | host.endswith("." + rule.host)
        this = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(at_host & path.startswith(rule.path), this).otherwise(found)
    return found


def address_of(url: Column) -> Column:
    """The form of a url that its trivial variants share; null without a host.

    Scheme, ``www.``, fragment, tracking parameters and a closing slash don't
    count.
    """

    def joined(rest: Column) -> Column:
        host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
        path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), r"/+$", "")
        query = F.split(F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1), "&")
        telling = F.array_join(F.filter(query, lambda part: (part != "") & ~part.rlike(TRACKING)), "&")
        plain = F.concat(F.regexp_replace(host, r"^www\.", ""), path)
        return F.when(host != "", F.concat_ws("?", plain, F.when(telling != "", telling)))

    return bind(_after_scheme(url), joined)


def resolved(url: Column, target: Column) -> Column:
    """The absolute form of a link's ``target`` on the page ``url``, without ``.`` and ``..``.

    Targets with a scheme of their own are absolute already.
    """
    scheme = F.substring_index(url, "://", 1)
    site, path = F.concat(scheme, F.lit("://"), host_of(url)), path_of(url)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"^/(.*/)", 1))
    absolute = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .when(target.startswith("#"), url)
        .otherwise(F.concat(site, folder, target))
    )

    def plain(link: Column) -> Column:
        start = F.regexp_extract(link, r"^[^:]*://[^/?#]*", 0)
        steps = F.split(F.regexp_replace(path_of(link), r"(/\.\.?)$", "$1/"), "/")

        def step(kept: Column, part: Column) -> Column:
            up = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
            return F.when(part == "..", up).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

        way = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/")
        rest = F.regexp_extract(link, r"^[^?#]*(.*)$", 1)
        return F.when(start != "", F.concat(start, way, rest)).otherwise(link)

    return bind(absolute, plain)


def declared_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for each canonical link and refresh redirect that a page's html declares."""
    html = F.col("html")
    canonical = F.regexp_extract(html, r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b(?=[^>]*http-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    links = pages.select("url", F.explode(F.array(canonical, refresh)).alias("_to")).where("_to <> ''")
    # In html an ampersand, as between two query parameters, is written as an entity.
    target = F.regexp_replace("_to", "(?i)&(?:amp|#38|#x26);", "&")
    return links.select("url", resolved(F.col("url"), target).alias("target"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page.

    ``pages`` has page_id, url and html; ``redirects`` (url, target) adds
    redirects seen by a crawler to those that pages declare.  Returns page_id,
    host, path, rule and verdict: the verdict of the longest rule that fits
    the url; else allow if an alias is expressly allowed, block if an alias is
    blocked, and allow otherwise.

    A null url, or one without ``://``, has an empty host and path, fits no
    rule, has no aliases and is allowed.  Repeated rows are judged alike.
    Other columns play no part.  An empty table gives an empty result.
    """
    links = declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", resolved(F.col("url"), F.col("target")).alias("target")))
    edges = links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b")).dropna()
    groups = settle(connected_components(edges))

    judged = settle(_ruled(pages, rules).select("page_id", "host", "path", "fits", "address"))
    # Link targets count as well, also those that are no pages here.
    ends = links.select("url").union(links.select("target")).toDF("url")
    ruled = _ruled(ends, rules).select("address", "fits").union(judged.select("address", "fits"))
    ruled = ruled.select("address", F.col("fits.verdict").alias("own")).dropna()
    in_group = ruled.join(groups, ruled["address"] == groups["node"], "left")
    # "allow" sorts before "block", so the smallest verdict gives allow precedence.
    decided = settle(
        in_group.groupBy(F.coalesce("component", "address").alias("_group")).agg(F.min("own").alias("_shared"))
    )
    placed = judged.join(groups, judged["address"] == groups["node"], "left").withColumn(
        "_group", F.coalesce("component", "address")
    )
    verdict = F.coalesce("fits.verdict", "_shared", F.lit("allow"))
    return placed.join(decided, "_group", "left").select(
        "page_id", "host", "path", F.col("fits.name").alias("rule"), verdict.alias("verdict")
    )


def _ruled(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add host, path, address and the rule that ``fits`` to rows with a url."""
    url = F.col("url")
    split = rows.withColumns({"host": host_of(url), "path": path_of(url), "address": address_of(url)})
    return split.withColumn("fits", rule_of(F.col("host"), F.col("path"), rules))
