"""Page extraction jobs over the stored pages, checked page by page in Python.

The Spark jobs choose the latest status-200 fetch of each URL of one page
type and run the extractor on it inside pandas tasks; here the same choice is
made in plain Python and the extractor is called directly.
"""

import os

import pytest

from listwright.functions import html as H
from listwright.operators import extract as X
from listwright.plans import pages as P
from listwright.sources.tables import read_table

JOBS = [
    (P.profile_fields, "profile",
     lambda root, url: X.profile_fields(root, url)),
    (P.listing_profile_fields, "profile",
     lambda root, url: X.listing_profile_fields(root, url)),
    (P.site_logos, "site", lambda root, url: {"pro_logo": X.site_logos(root, url)}),
    (P.site_favicon_logo, "site", lambda root, url: X.site_favicon_logo(root, url)),
    (P.body_text, "site", lambda root, url: {"pro_text": X.body_text(root, url)}),
    (P.corpus_sections, "profile", lambda root, url: X.corpus_sections(root, url)),
]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def pages(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    df = read_table(spark, folder, "crawl_pages")
    return df, df.collect()


@pytest.mark.parametrize("job,page_type,extract", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_equals_per_page_python(pages, job, page_type, extract):
    df, rows = pages
    latest = {}
    for r in rows:
        if r.http_status == 200 and r.page_type == page_type:
            if r.url not in latest or (r.fetched_at, r.page_id) > (
                    latest[r.url].fetched_at, latest[r.url].page_id):
                latest[r.url] = r
    got_rows = job(df).collect()
    cols = [c for c in got_rows[0].asDict() if c != "url"] if got_rows else []
    got = {r.url: {c: r[c] for c in cols} for r in got_rows}
    want = {}
    for url, r in latest.items():
        fields = extract(H.parse(r.html), url)
        want[url] = {c: fields.get(c) for c in cols}
    assert len(got) == len(got_rows)
    assert got.keys() == want.keys()
    diffs = {u: (got[u], want[u]) for u in got if got[u] != want[u]}
    assert not diffs, list(diffs.items())[:3]


def test_listing_cards_equal_per_page_python(pages):
    df, rows = pages
    latest = {}
    for r in rows:
        if r.http_status == 200 and r.page_type == "search":
            if r.url not in latest or (r.fetched_at, r.page_id) > (
                    latest[r.url].fetched_at, latest[r.url].page_id):
                latest[r.url] = r
    cards, rejects = P.listing_cards(df)
    fields = [f.name for f in X.CARD_FIELDS.fields if f.name != "card_no"]
    got = {(r.page_id, r.card_no): tuple(r[c] for c in fields) for r in cards.collect()}
    got_rej = {(r.page_id, r.card_no): r.reason for r in rejects.collect()}
    want, want_rej = {}, {}
    for url, r in latest.items():
        good, bad = X.listing_cards(H.parse(r.html), url)
        for c in good:
            want[(r.page_id, c["card_no"])] = tuple(c.get(f) for f in fields)
        for c in bad:
            want_rej[(r.page_id, c["card_no"])] = c["reason"]
    assert got == want
    assert got_rej == want_rej
