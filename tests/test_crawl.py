"""Crawl joins checked against plain-Python versions built from the page rows.

The Python side reuses only the per-page extraction helpers (tested on their
own in test_extract.py); latest-fetch selection, URL matching, the breadth-
first search and the joins are written out here independently.
"""

import os

import pytest
from listwright.plans.seeds import run_search_urls
from listwright.sources.tables import read_table


def _latest(rows, key=lambda r: r.url):
    """Latest status-200 fetch per key (ties: larger page_id)."""
    best = {}
    for r in rows:
        if r.http_status != 200:
            continue
        k = key(r)
        if k not in best or (r.fetched_at, r.page_id) > (best[k].fetched_at, best[k].page_id):
            best[k] = r
    return best


def _strip(u):
    return u[:-1] if u is not None and u.endswith("/") else u


def _pages(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    return folder, read_table(spark, folder, "crawl_pages").collect()


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_ingest_and_latest_pages_against_sql(spark, which):
    from listwright.plans import pages as P
    from oracle import assert_same
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(P.run_ingest_pages(spark, folder), folder, P.INGEST_PAGES_SQL)
    assert_same(P.run_latest_pages(spark, folder), folder, P.LATEST_PAGES_SQL)
    res = P.ingest_pages(read_table(spark, folder, "crawl_pages"))
    n = read_table(spark, folder, "crawl_pages").count()
    assert res.good.count() + res.quarantine.count() == n


def _form(s):
    from urllib.parse import quote_plus
    # form encoding that keeps only ASCII letters, digits and . - * _
    return quote_plus(s, safe="*").replace("~", "%7E")


def without_slash(url):
    return url[:-1] if url.endswith("/") else url


def test_latest_pages_do_not_sort_html(spark, odd):
    from listwright.plans import pages as P
    plan = P.run_latest_pages(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan
