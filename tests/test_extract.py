"""Extraction rules on small hand-written pages (all content made up)."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import types as T

from listwright.functions import html as H
from listwright.operators import extract as X

MAIN = 'class="Main-sc-1djngy6-0 hTDGTj result-item__main"'
LOGO = 'class="Logo__Link-sc-1w8yjp1-1 bdKudD"'


def card(href, name, grade=None, phone=None, address=None, seal=False, logo=None):
    g = f"<span>{grade}</span>" if grade else ""
    s = '<img alt="seal" src="/seal.svg">' if seal else ""
    ph = f'<p><a href="tel:">{phone}</a></p>' if phone else ""
    ad = f'<p class="bds result-item__address">{address}</p>' if address else ""
    lg = f'<div><div {LOGO}><img src="{logo}"></div></div>' if logo else ""
    a = f'<a href="{href}">{name}</a>' if href else f"<a>{name}</a>"
    return (f'<div class="Card result-item__content"><div><div {MAIN}><div><h3>{a}</h3>'
            f'<div><div>{g}{s}</div></div>{ph}{ad}</div></div>{lg}</div></div>')


LISTING = ("<html><body><script>var s='<div class=\"result-item__content\">';</script>"
           + card("https://www.bureau.example/redirect?cid=1&amp;u=https://www.bureau.example/us/tx/austin/profile/plumbing/acme-1",
                  "Acme <em>Plumbing</em> &amp; Co", "A+", " (512) 555-0100 ",
                  "1 Main St<br>Austin, TX 78701", True, "https://www.bureau.example/logos/1.png")
           + card("https://www.bureau.example/us/tx/dallas/profile/roofing/top-2", "Top Roof",
                  None, None, "9 Elm<br>No comma here")
           + card(None, "No Link")
           + card("https://x.example/a?u=1&u=2", "Two U", None, None, None, False,
                  "/TerminusContent/x.png")
           + "<!-- <div class='result-item__content'>hidden</div> --></body></html>")


def test_listing_cards():
    cards, rejects = X.listing_cards(H.parse(LISTING), "https://www.bureau.example/search?x")
    assert [r["reason"] for r in rejects] == ["no_address_comma", "no_href"]
    a, b = cards
    assert a["card_no"] == 1 and a["company_name"] == "Acme Plumbing & Co"
    assert a["bbb_url"] == "https://www.bureau.example/us/tx/austin/profile/plumbing/acme-1"
    assert (a["bbb_rating"], a["phone_no"], a["is_accredited"]) == ("A+", "(512) 555-0100", True)
    assert (a["address_line_1"], a["city"], a["state"], a["zip_code"]) == \
        ("1 Main St", "Austin", "TX", "78701")
    assert a["bbb_category"] == "plumbing" and a["logo"].endswith("/logos/1.png")
    assert b["card_no"] == 4 and b["bbb_url"] == "https://x.example/a?"
    assert b["bbb_rating"] == "Not Rated" and b["logo"] is None and b["city"] is None


CONTACT = 'class="MuiCardContent-root Default__CardContent-sc-1b8c5zl-1 eNoSzV"'


def profile(addr_items, site=None, alt="BBB accredited business", logo="/img/biz.png"):
    ps = "".join(f"<p>{t}</p>" for t in addr_items)
    link = f'<div><p><a href="{site}">Visit</a></p></div>' if site else ""
    return ("<html><body>"
            f'<div><a href="/acc"><picture><img alt="{alt}" src="/a.png"></picture></a></div>'
            f'<img class="x BusinessLogo__LogoImage-sc-1umu6wn-0" src="{logo}">'
            '<header class="styles__Title-sc-1nxgmxz-0 bGoUZy"><div><div><h3>Acme &amp; Sons'
            '<span>ignored</span></h3></div></div></header>'
            f'<div {CONTACT}><div>{ps}</div>{link}'
            '<div><a class="dtm-phone" href="tel:">512-555-0100</a></div></div>'
            '<div><div><div><span><strong>4.5/5</strong></span></div></div></div>'
            '<div><div><a href="#"><span class="LetterGrade-sc-1exw0et-0 q">B+</span></a></div></div>'
            "</body></html>")


def test_profile_fields_six_items():
    items = ["1 Main St", "Austin", ", ", "TX", " ", "78701-1234", "extra"]
    url = "https://www.bureau.example/us/tx/austin/profile/plumbing/acme-1"
    got = X.profile_fields(H.parse(profile(items, "https://acme.example")), url)
    assert got == {"company_name": "Acme & Sons", "logo": "/img/biz.png",
                   "phone_no": "512-555-0100", "pro_url": "https://acme.example",
                   "user_ratings": "4.5/5", "bbb_rating": "B+", "is_accredited": True,
                   "address_line_1": "1 Main St", "city": "Austin", "state": "TX",
                   "zip_code": "78701"}


def test_profile_fields_short_address_uses_url():
    url = "https://www.bureau.example/us/tx/austin/profile/plumbing/acme-1"
    got = X.profile_fields(H.parse(profile(["Austin", "78701"], alt="no",
                                           logo="/TerminusContent/n.png")), url)
    assert (got["address_line_1"], got["zip_code"], got["state"], got["city"]) == \
        (None, None, "tx", "austin")
    assert got["is_accredited"] is False and got["logo"] is None and got["pro_url"] is None


def test_listing_profile_fields_by_position():
    page = ("<html><body><div><div><div>a</div><div>b</div><div><p><a>"
            "<b>https://acme.example</b></a></p></div></div></div>"
            "<div><span><strong> 3.1/5 </strong></span></div></body></html>")
    got = X.listing_profile_fields(H.parse(page), "u")
    assert got == {"pro_url": "https://acme.example", "user_ratings": " 3.1/5 "}


SITE = ("<html><head><link rel='icon' href='/favicon.ico'><style>p{}</style>"
        "<script>var x = '<img src=\"/img/logo-fake.png\">';</script></head>"
        "<body>\n <h1>Acme&nbsp;Café</h1><img src='img/logo.png'>"
        "<img src='https://seals.bureau.example/bbb-logo.png'><img src='/att/logo.png'>"
        "<img src='/img/logo.png'><img src='/photo.jpg'><img src='img/logo.png'>"
        "<p>Call <b>US</b><!-- not text --> today\x1c</p></body></html>")


def test_site_pages():
    root = H.parse(SITE)
    assert X.site_logos(root, "https://acme.example/home/") == [
        "https://acme.example/home/img/logo.png", "https://acme.example/img/logo.png",
        "https://acme.example/home/img/logo.png"]
    assert X.site_favicon_logo(root, "u") == {"favicon": "/favicon.ico", "pro_logo": "img/logo.png"}
    assert X.body_text(root, "u") == "acme\xa0cafécall us today"
    assert X.body_text(H.parse("<html><p>x</p></html>"), "u") == ""
    assert X.site_logos(H.parse("<html><body></body></html>"), "u") is None


def test_search_links_and_edges():
    page = ("<html><body><div><div><h3><a href='/redirect?u=https://www.bureau.example/us/a/b/profile/c/d'>x</a></h3>"
            "</div></div><div><div><h3><a href='https://www.bureau.example/us/a/b/profile/c/d/details'>y</a>"
            "</h3></div></div><h3><a href='/profile/z'>not nested</a></h3>"
            "<a href='/other#frag'>o</a></body></html>")
    root = H.parse(page)
    base = "https://www.bureau.example/search?q=1"
    assert X.result_link_targets(root, base) == [
        "https://www.bureau.example/us/a/b/profile/c/d",
        "https://www.bureau.example/us/a/b/profile/c/d/details"]
    assert "https://www.bureau.example/other" in X.crawl_edges(root, base)


def test_corpus_sections():
    page = ("<html><body><div><div class='a OverviewParagraph-sc-1k7cf7n-0'><span><span>One "
            "<b>two</b></span></span></div></div>"
            "<div class='business-categories-card__content'><div>Lawn Care</div><div> </div></div>"
            "<div class='dtm-products-services'>Mowing<br>Edging</div></body></html>")
    got = X.corpus_sections(H.parse(page), "u")
    assert got == {"bbb_overview": ["One ", "two"], "bbb_categories": ["Lawn Care", " "],
                   "bbb_products_services": ["Mowing", "Edging"]}
    empty = X.corpus_sections(H.parse("<html><body></body></html>"), "u")
    assert empty == {"bbb_overview": [], "bbb_categories": [], "bbb_products_services": []}


def test_tag_soup_recovery():
    root = H.parse("<div><p>a<p>b<div>c</div></span>d<li>e<li>f</div><p>truncated <b")
    texts = H._ordered_text(root)
    assert texts[:6] == ["a", "b", "c", "d", "e", "f"]
    ps = [n for n in root.iter() if n.tag == "p"]
    assert all(not any(isinstance(c, H.Node) and c.tag == "div" for c in p.children) for p in ps)


def test_extract_through_spark(spark):
    from listwright.plans import pages as P
    rows = [(1, "https://www.bureau.example/search?a", "search", dt.datetime(2024, 1, 1), 200, LISTING),
            (2, "https://www.bureau.example/search?a", "search", dt.datetime(2024, 2, 1), 200,
             "<html><body></body></html>"),
            (3, "https://www.bureau.example/search?a", "search", dt.datetime(2024, 3, 1), 503, "")]
    pages = spark.createDataFrame(rows, X.schemas.CRAWL_PAGES)
    cards, rejects = P.listing_cards(pages)
    assert cards.count() == 0 and rejects.count() == 0  # freshest 200 fetch has no cards
    cards, rejects = P.listing_cards(pages.filter("page_id = 1"))
    assert cards.count() == 2 and rejects.count() == 2


def test_a_repeated_link_is_one_edge(spark):
    html = "<body>" + "<a href='/b'>b</a><a href='/b#part'>b</a>" * 1000 + "<a href='/c'>c</a>"
    pages = spark.createDataFrame([(1, "https://a.example/", "site", dt.datetime(2024, 1, 1), 200, html)],
                                  X.schemas.CRAWL_PAGES)
    assert [r.target for r in X.extract_edges(pages).collect()] == ["https://a.example/b", "https://a.example/c"]


def test_deep_and_broken_pages_do_not_raise():
    # made-up pathological pages: very deep nesting, truncation, stray tags
    deep = "<html><body>" + "<div>" * 50_000 + "x" + "</div>" * 10 + "<p><b>cut"
    odd = "<html><body></p></div><a href='u=1&u=2'>a</a><<>>&bogus;&#xffffff;<script></p>"
    wide = "<html><body><ul>" + "<li>i" * 50_000 + "</ul>" + "<p>t" * 50_000
    cell = "<html><body><p><table><tr><td>" + "<div>" * 50_000 + "<li>x"
    for page in (deep, odd, wide, cell, "", None):
        root = H.parse(page)
        X.profile_fields(root, "https://www.bureau.example/us/tx/a/profile/b/c-1")
        X.listing_cards(root, "https://www.bureau.example/search?x=1")
        X.body_text(root, "https://site.example/")
        X.crawl_edges(root, "https://site.example/")


def test_a_large_batch_is_parsed_a_few_pages_at_a_time():
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    batch = pa.RecordBatch.from_pylist([
        {"page_id": k, "url": f"https://a.example/{k}", "fetched_at": when,
         "html": None if k == 3 else f"<body>Page {k}</body>"} for k in range(500)])
    parsed = []

    def per_page(root, rec):
        parsed.append(rec["url"])
        return [{"pro_text": X.body_text(root, rec["url"])}] * (len(parsed) % 3)

    parts = X.extracted_rows(iter([batch]), per_page, [T.StructField("pro_text", T.StringType())])
    first = next(parts)
    assert len(parsed) == X.PAGES_AT_ONCE < 50
    rows = [r for part in [first, *parts] for r in part.to_pylist()]
    assert rows == [{"page_id": k, "url": f"https://a.example/{k}", "fetched_at": when,
                     "pro_text": "" if k == 3 else f"page {k}"}
                    for k in range(500) for _ in range((k + 1) % 3)]
