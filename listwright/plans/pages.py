"""Crawled-page jobs: validation, freshest fetch per URL and field extraction.

Extraction runs map-side over every successful fetch of the wanted page
type; the freshest fetch per URL (latest ``fetched_at``, ties to the larger
``page_id``) is then picked among the small extracted rows, so the HTML
column never crosses a shuffle, even for a URL re-fetched millions of times.
Jobs that need few of the pages pick them by id first and parse only those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions import urls
from listwright.operators import extract as X
from listwright.operators.joins import broadcast_if_small
from listwright.operators.keys import latest_per_key
from listwright.session import saved
from listwright.sources.tables import read_table

OK = 200


# ------------------------------------------------------------- ingest_pages

@dataclass
class IngestResult:
    good: DataFrame
    quarantine: DataFrame


def quarantine_reason():
    html = F.col("html")
    return (F.when(~F.coalesce(F.col("http_status") == OK, F.lit(False)), F.lit("status"))
            .when(html.isNull() | (html == ""), F.lit("empty"))
            .when(~F.lower(html).contains("</html>"), F.lit("truncated")))


def ingest_pages(pages: DataFrame) -> IngestResult:
    """Good pages (status 200, non-empty, closed document) and the rest,
    each with its reason; good + quarantined = input."""
    tagged = pages.withColumn("_reason", quarantine_reason())
    good = tagged.filter(F.col("_reason").isNull()).select(
        "page_id", "url", "page_type", "fetched_at", "html")
    bad = tagged.filter(F.col("_reason").isNotNull()).select(
        "page_id", "url", "http_status", F.col("_reason").alias("reason"))
    return IngestResult(good, bad)


def run_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_pages(read_table(spark, folder, "crawl_pages")).good


# ------------------------------------------------------------- latest_pages

def successful(pages: DataFrame, page_type: str | None = None) -> DataFrame:
    ok = F.col("http_status") == OK
    if page_type is not None:
        ok = ok & (F.col("page_type") == page_type)
    return pages.filter(ok)


def latest_pages(pages: DataFrame) -> DataFrame:
    """Most recent successful fetch of each URL, html unchanged."""
    return with_ids(successful(pages), latest_fetch_ids(pages)).select(
        "url", "page_id", "page_type", "fetched_at", "html")


def run_latest_pages(spark: SparkSession, folder: str) -> DataFrame:
    return latest_pages(read_table(spark, folder, "crawl_pages"))


def latest_fetch_ids(pages: DataFrame, page_type: str | None = None) -> DataFrame:
    """(url, page_id) of the freshest successful fetch, from a pruned scan."""
    small = successful(pages, page_type).select("url", "page_id", "fetched_at")
    return latest_per_key(small, "url", ["fetched_at", "page_id"]).select("url", "page_id")


def with_ids(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """The pages whose page_id is among ``ids``. Few ids are broadcast, so the HTML
    stays where it is read; many meet the pages in a hash join, which shuffles the
    HTML once and never sorts it."""
    wanted = saved(ids.select("page_id"), "page-ids").hint("shuffle_hash")
    return pages.join(broadcast_if_small(wanted), "page_id", "left_semi")


def latest_of(pages: DataFrame, page_type: str, wanted: DataFrame) -> DataFrame:
    """Freshest successful page of a type for each URL in ``wanted`` (column url)."""
    ids = latest_fetch_ids(pages, page_type).join(wanted.select("url").distinct(), "url",
                                                  "left_semi")
    return with_ids(successful(pages, page_type), ids)


def freshest(extracted: DataFrame) -> DataFrame:
    """Keep the row of the freshest fetch per url among extracted rows."""
    return latest_per_key(extracted, "url", ["fetched_at", "page_id"])


# --------------------------------------------------------------- extraction

def listing_cards(pages: DataFrame):
    """(cards, rejects) of the freshest successful search page per URL."""
    ids = latest_fetch_ids(pages, "search").select("page_id")
    rows = X.extract_cards(successful(pages, "search")).join(ids, "page_id", "left_semi")
    cards = rows.filter(F.col("reject").isNull()).select(
        "page_id", "card_no", *[f.name for f in X.CARD_FIELDS.fields if f.name != "card_no"])
    rejects = rows.filter(F.col("reject").isNotNull()).select(
        "page_id", "card_no", F.col("reject").alias("reason"))
    return cards, rejects


def profile_fields(pages: DataFrame) -> DataFrame:
    out = freshest(X.extract_profiles(successful(pages, "profile")))
    return out.select("url", *[f.name for f in X.PROFILE_SCHEMA.fields])


def profile_fields_with_fetch(pages: DataFrame) -> DataFrame:
    return freshest(X.extract_profiles(successful(pages, "profile")))


def listing_profile_fields(pages: DataFrame) -> DataFrame:
    return freshest(X.extract_listing_profile(successful(pages, "profile"))).select(
        "url", "pro_url", "user_ratings")


def site_logos(pages: DataFrame) -> DataFrame:
    return freshest(X.extract_site_logos(successful(pages, "site"))).select("url", "pro_logo")


def site_favicon_logo(pages: DataFrame) -> DataFrame:
    return freshest(X.extract_favicon_logo(successful(pages, "site"))).select(
        "url", "favicon", "pro_logo")


def body_text(pages: DataFrame) -> DataFrame:
    return freshest(X.extract_body_text(successful(pages, "site"))).select("url", "pro_text")


def corpus_sections(pages: DataFrame) -> DataFrame:
    return freshest(X.extract_corpus_sections(successful(pages, "profile"))).select(
        "url", "bbb_overview", "bbb_categories", "bbb_products_services")


def profile_links(pages: DataFrame) -> DataFrame:
    """Distinct (page url, target) profile links of the freshest search pages."""
    ids = latest_fetch_ids(pages, "search").select("page_id")
    links = X.extract_result_links(successful(pages, "search")).join(ids, "page_id", "left_semi")
    return (links.filter(urls.is_profile_target("target"))
            .select(F.col("url").alias("page_url"), "target").distinct())




def run_listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    return listing_cards(read_table(spark, folder, "crawl_pages"))[0]


def run_profile_fields(spark: SparkSession, folder: str) -> DataFrame:
    return profile_fields(read_table(spark, folder, "crawl_pages"))


def run_listing_profile_fields(spark: SparkSession, folder: str) -> DataFrame:
    return listing_profile_fields(read_table(spark, folder, "crawl_pages"))


def run_site_logos(spark: SparkSession, folder: str) -> DataFrame:
    return site_logos(read_table(spark, folder, "crawl_pages"))


def run_site_favicon_logo(spark: SparkSession, folder: str) -> DataFrame:
    return site_favicon_logo(read_table(spark, folder, "crawl_pages"))


def run_body_text(spark: SparkSession, folder: str) -> DataFrame:
    return body_text(read_table(spark, folder, "crawl_pages"))


def run_corpus_sections(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_sections(read_table(spark, folder, "crawl_pages"))


def run_profile_links(spark: SparkSession, folder: str) -> DataFrame:
    return profile_links(read_table(spark, folder, "crawl_pages"))


INGEST_PAGES_SQL = """
SELECT page_id, url, page_type, fetched_at, html FROM crawl_pages
WHERE http_status = 200 AND html <> '' AND contains(lower(html), '</html>')
"""

LATEST_PAGES_SQL = """
SELECT url, page_id, page_type, fetched_at, html FROM crawl_pages WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
"""
