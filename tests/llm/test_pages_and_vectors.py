"""URL rules, archives, vector search and components on small made-up rows."""

import hashlib
import math
import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from listwright.llm import url_filter, vector_search, warc
from listwright.operators.components import connected_components
from listwright.session import scratch_path


def test_urls(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [(1, "http://A.example.com/de/1?x#y", None), (2, "https://net.example/x", "<p>"),
             (3, "http://www.other.net/en/", ""), (4, "http://sub.example.net/en/a", None),
             (5, "http://alias.example/p", link.format("http://a.example.com/de/1?x")),
             (6, "https://alias.example/p/#top", None), (7, None, None), (8, "no scheme", "x"),
             (9, "http://both.example/", link.format("http://alias.example/p")),
             (10, "http://both.example/?utm_source=z", link.format("http://x.example.net/en/k")),
             (11, "http://x.example.net/en/k", None), (1, "http://A.example.com/de/1?x#y", None)]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(
        pages, "page_id long, url string, html string")).collect()}
    assert (got[1].host, got[1].path, got[1].rule) == ("a.example.com", "/de/1", "example.com/de/")
    assert {k: r.verdict for k, r in got.items()} == {
        1: "block", 2: "allow", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow",
        8: "allow", 9: "allow", 10: "allow", 11: "allow"}
    alone = url_filter.judge_urls(spark.createDataFrame(
        pages[:1] + pages[4:6], "page_id long, url string, html string")).collect()
    assert [r.verdict for r in alone] == ["block"] * 3
    assert [r.host for r in got.values() if r.page_id in (7, 8)] == ["", ""]


def test_urls_take_over_rules_of_targets_that_were_not_crawled(spark):
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv=refresh content="0; url={}">'
    pages = [(1, "http://a.example/1", link.format("http://www.other.net/x")),
             (2, "http://b.example/1", refresh.format("//other.net/y")),
             (3, "http://c.example/1", link.format("http://www.example.net/en/")),
             (4, "http://example.com/fr/1", link.format("../de/2?k=http://x.example/")),
             (5, "http://example.com", refresh.format("de/3")),
             (6, "http://d.example/1", link.format("mailto:someone@other.net")),
             (7, "http://e.example/1", None), (8, "http://f.example/1", link.format("2"))]
    log = spark.createDataFrame([("http://e.example/1", "http://gone.net/"),
                                 ("http://f.example/2", "http://gone.example/"),
                                 ("http://gone.example/", "http://deep.net/z")], "a string, b string")
    got = url_filter.judge_urls(spark.createDataFrame(
        pages, "page_id long, url string, html string"), edges=log).collect()
    assert {r.page_id: r.verdict for r in got} == {
        1: "block", 2: "block", 3: "allow", 4: "block", 5: "block", 6: "allow", 7: "block", 8: "block"}


def test_link_targets_resolve_like_a_browser(spark):
    page = "http://h.example/a/b/c?q#f"
    targets = ["d", "./d", "../d", "../../../d", "..", ".", "?x=1", "/r/./s/../t", "d/?x=../y", "/",
               "//o.example/p", "https://o.example/p/../q", "tel:1", "d?u=http://o.example/"]
    rows = spark.createDataFrame([(k, t, page) for k, t in enumerate(targets)],
                                 "k int, target string, url string")
    got = dict(rows.select("k", url_filter.resolved(F.col("target"), F.col("url"))).collect())
    want = [None if t == "tel:1" else t if "://" in t[:9] else urljoin(page, t) for t in targets]
    assert [got[k] for k in range(len(targets))] == want


def test_archives_round_trip(spark):
    big = "é" * 700
    pages = [(1, "http://a/ b\n", big), (2, None, big), (3, "u", "small"), (4, "u", "small"),
             (5, "u", None), (6, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40), (None, "u", big)]
    archives = warc.write_archives(spark.createDataFrame(
        pages, "page_id long, url string, html string"), scratch_path(spark, "archives"))
    members = warc.normalise_archives(archives)
    assert members.agg(F.sum("records")).first()[0] == len(pages)
    again = warc.normalise_archives(members)
    for table in (members, again):
        got = {r.page_id: r for r in warc.read_archives(table).collect()}
        for key, _, html in pages:
            data, r = (html or "").encode(), got[key]
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
            assert (r.record_type, r.refers_to) == (
                ("revisit", 2) if html == big and key != 2 else ("response", None))
            assert r.payload is None or bytes(r.payload) == data


def test_search_equals_brute_force(spark):
    rng = random.Random(8)
    rows = [(k, [rng.gauss(0, 1) for _ in range(8)]) for k in range(700)]
    rows += [(700 + k, rows[3][1]) for k in range(30)]
    odd = [(900, None), (920, [None] * 8), (940, [math.nan] * 8), (None, rows[1][1]), (960, [])]
    found = vector_search.top_k(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    whole = {k: [math.floor(64 * x) for x in v] for k, v in [*rows, (960, [0] * 8)]}
    want = set()
    for q in (k for k in whole if k % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == want


def test_search_beyond_exact_doubles(spark):
    rows = [(0, [1e8]), (1, [1e8 + 1]), (2, [1e8])]
    found = vector_search.top_k(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 2).collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, (1 << 63) - 1), (2, (1 << 63) - 1)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(60, 99)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert got == {**{k: 0 for k in range(1, 41)}, **{k: 60 for k in [*range(61, 99), 100]}}
