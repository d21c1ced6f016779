"""URL block and allow rules that follow redirects and canonical links.

A rule names a host (with its subdomains) and a path prefix; the longest fitting
rule decides a page. Pages without a rule take over the decision of their
aliases: addresses that differ only in scheme, fragment, tracking parameters or
a closing slash are the same address, and canonical links and refresh redirects
in the pages join addresses into groups by distributed connected components. A
group with an allowed address is allowed, else one with a blocked address is
blocked, whether or not that address was crawled itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.operators.components import connected_components
from listwright.session import saved
from listwright.sources.tables import table_path

#: (host, path prefix, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TRACKING = r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)=[^&]*(&|$)"
CANONICAL_TAG = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL with ``://``, else an empty text."""
    return F.coalesce(F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), UPPER, LOWER),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a URL with ``://``, else an empty text."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """A URL without scheme, fragment, tracking parameters and closing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), r"^", "?")
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]$", "")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), r"/$", ""), query)


def _decided(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule; both NULL without one."""
    ordered = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for h, p, _ in ordered]
    return (F.coalesce(*[F.when(f, F.lit(h + p)) for f, (h, p, _) in zip(fits, ordered)]),
            F.coalesce(*[F.when(f, F.lit(v)) for f, (_, _, v) in zip(fits, ordered)]))


def _without_dots(path: Column) -> Column:
    """A path that starts with ``/``, its ``.`` and ``..`` segments followed."""
    parts = F.split(path, "/")
    kept = F.aggregate(
        F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(
            F.size(done) - 1, F.lit(0)))).when(part == ".", done)
        .otherwise(F.concat(done, F.array(part))))
    closing = F.when(path.rlike(r"/\.\.?$") & (F.size(kept) > 0), "/").otherwise("")
    return F.concat(F.lit("/"), F.array_join(kept, "/"), closing)


def resolved(target: Column, url: Column) -> Column:
    """The full URL of a link target in the page at ``url``, with http where the
    target names no scheme; NULL for targets of other kinds, such as ``mailto:``."""
    page = path_of(url)
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.regexp_extract(target, r"(?s)[?#].*$", 0)
    folder = F.when(page == "", "/").otherwise(F.regexp_extract(page, r"(?s)^.*/", 0))
    place = (F.when(path == "", page).when(path.startswith("/"), _without_dots(path))
             .otherwise(_without_dots(F.concat(folder, path))))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(~target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"),
                  F.concat(F.lit("http://"), host_of(url), place, rest)))


def alias_edges(pages: DataFrame) -> DataFrame:
    """(a, b) URLs joined by a canonical link or a refresh redirect: the page's own
    and the target's, which may be absolute or relative to the page."""
    targets = F.array(F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1),
                      F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_URL, 1))
    marked = F.col("html").rlike("(?i)canonical|http-equiv")
    return (pages.filter(marked & host_of(F.col("url")).rlike("."))
            .select("url", F.explode(targets).alias("target")).filter("target != ''")
            .select(F.col("url").alias("a"), resolved(F.col("target"), F.col("url")).alias("b"))
            .filter("b IS NOT NULL"))


def judge_urls(pages: DataFrame, rules=RULES, edges: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``edges`` may add (a, b) URL pairs known from a crawl's redirect log. A page
    without rule whose aliases have none either is allowed, and so is one with a
    NULL URL or one without ``://``. Other columns are ignored."""
    url = F.col("url").cast("string")
    pages = pages.select("page_id", url.alias("url"), F.col("html").cast("string").alias("html"))
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                         address_of(url).alias("address"))
    rule, verdict = _decided(F.col("host"), F.col("path"), rules)
    parts = saved(parts.select("page_id", "host", "path", rule.alias("rule"),
                               verdict.alias("own"), F.when(F.col("host") != "", F.col("address"))
                               .alias("address")), "urls")
    found = alias_edges(pages)
    if edges is not None:
        found = found.unionByName(edges.select(F.col("a").cast("string"),
                                               F.col("b").cast("string")))
    a, b = F.col("a"), F.col("b")
    links = saved(found.filter((host_of(a) != "") & (host_of(b) != "")).select(
        *[f(end).alias(f"{name}_{part}") for name, end in (("a", a), ("b", b))
          for part, f in (("address", address_of),
                          ("own", lambda u: _decided(host_of(u), path_of(u), rules)[1]))]),
        "links")
    aliases = connected_components(links, "a_address", "b_address") \
        .withColumnRenamed("node", "address")
    # Targets count with their own rules, also those that are not in ``pages``.
    judged = parts.select("address", "own")
    for end in ("a", "b"):
        judged = judged.unionByName(links.select(F.col(f"{end}_address").alias("address"),
                                                 F.col(f"{end}_own").alias("own")))
    group = F.coalesce("component", "address").alias("group")
    decided = saved(judged.filter("own IS NOT NULL").distinct()
                    .join(aliases, "address", "left").groupBy(group)
                    .agg(F.min("own").alias("shared")), "decided")
    return (parts.join(aliases, "address", "left")
            .select("page_id", "host", "path", "rule", "own", group)
            .join(decided, "group", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("own", "shared", F.lit("allow")).alias("verdict")))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")))
