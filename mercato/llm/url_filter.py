"""URL allow and block rules that also hold for redirect and canonical aliases.

Everything here is built-in Spark functions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.graph import connected_components
from mercato.llm.storage import Workspace

ALLOW, BLOCK = "allow", "block"

CANONICAL_TAG = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_TARGET = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""
# Sites answer these spellings with a redirect to the plain address: mobile and
# www hosts, index pages, a trailing slash.
HOST_PREFIX = r"^(?:www|m|mobile)\."
PATH_ENDING = r"(?:/(?:index|default)\.(?:html?|php|aspx?))?/*$"
# Query parameters that only track where a visitor came from.
TRACKING = r"(?i)(?:^|&)(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def redirect_target(url: Column) -> Column:
    """The plain address that conventional redirects lead to; null without a host."""
    host = F.regexp_replace(url_host(url), HOST_PREFIX, "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), "^&+", "")
    target = F.concat(F.lit("http://"), host, F.regexp_replace(url_path(url), PATH_ENDING, ""),
                      F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", target)


def _without_dots(path: Column) -> Column:
    """Follow the ``.`` and ``..`` steps of a path that begins with a slash."""
    def step(done: Column, part: Column) -> Column:
        return (F.when(part == ".", done).when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                .otherwise(F.concat(done, F.array(part))))
    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")


def _absolute(link: Column, url: Column) -> Column:
    """Resolve a link of an HTML page against the page's url; null for empty links and those that lead to no page."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract(url, r"(?s)^(.*?://)", 1)
    site, path = F.concat(scheme, url_host(url)), url_path(url)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)", 1))
    below = F.concat(site, _without_dots(F.concat(folder, F.regexp_extract(link, r"(?s)^[^?#]*", 0))),
                     F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.substring_index(scheme, "/", 1), link))
            .when(link.startswith("/"), F.concat(site, link))
            .when(link.startswith("?"), F.concat(site, path, link))
            .when((link != "") & ~link.rlike(r"^(?:#|[A-Za-z][A-Za-z0-9+.-]*:)"), below))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Text of the longest rule whose host equals or contains this host and whose path starts this path."""
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), F.lit(rule.text))
            for rule in sorted(rules, key=lambda rule: (-len(rule.text), rule))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
               html_col: str | None = "html", redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page by the rules, and pages without a rule by their aliases.

    Canonical links, refresh redirects and the redirects that sites apply to
    alternative spellings connect urls; the connected components of these edges
    are groups of aliases.  ``redirects`` adds redirects that a crawler observed, as
    urls in its first two columns; null urls there are ignored.  A page's own rule always decides for it.  Without
    one, an allowed alias wins over a blocked one, a blocked alias blocks, and
    a page without judged aliases is allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``by_alias`` (an alias decided), one row per input row.
    A null url, or one without ``://``, has an empty host and path and no aliases.
    """
    url = F.col("url")
    with Workspace(pages.sparkSession, "url-filter") as work:
        html = F.col(html_col) if html_col else F.lit(None).cast("string")
        own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"))
        links = F.array(redirect_target(url),
                        _absolute(F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1), url),
                        _absolute(F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_TARGET, 1), url))
        verdicts = F.create_map(*[F.lit(x) for rule in rules for x in (rule.text, rule.verdict)])
        judged = work.store(
            own.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"),
                       F.filter(links, lambda link: link.isNotNull()).alias("links"))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("own", verdicts[F.col("rule")] if rules else F.lit(None).cast("string")))
        edges = judged.where("host != ''").select(F.col("url").alias("a"), F.explode("links").alias("link"))
        # A link's own spelling redirects too, so that it meets pages that reach the same place.
        edges = edges.select("a", F.explode(F.array("link", redirect_target(F.col("link")))).alias("b"))
        if redirects is not None:
            edges = edges.unionAll(redirects.toDF("a", "b", *map(str, range(len(redirects.columns) - 2))).select("a", "b"))
        groups = connected_components(edges, work)
        members = work.store(judged.drop("links").join(groups, F.col("url") == F.col("node"), "left").drop("node", "url"))
        decided = (members.where("component is not null and own is not null").groupBy("component")
                   .agg(F.min("own").alias("shared")))  # "allow" sorts before "block"
        return work.keep(
            members.join(decided, "component", "left").select(
                "page_id", "host", "path", "rule", F.coalesce("own", "shared", F.lit(ALLOW)).alias("verdict"),
                (F.col("own").isNull() & F.col("shared").isNotNull()).alias("by_alias")))
