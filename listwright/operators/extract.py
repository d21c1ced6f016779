"""Field extraction from stored pages, as map-side Arrow jobs.

Every extractor parses a page once and returns plain rows; ``extract`` runs
it with ``mapInArrow`` over the page partitions, so the raw HTML is read
once, never shuffled, and only the small extracted rows travel further.
Class names such as ``BusinessLogo__LogoImage-sc-1umu6wn-0`` are build
artefacts of the bureau site and live in the selector constants below.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from listwright import schemas
from listwright.functions import html as H
from listwright.session import ship_package

# Selector vocabulary of the bureau pages (class names as served).
CARD_TOKEN = "result-item__content"
CARD_MAIN_CLASS = "Main-sc-1djngy6-0 hTDGTj result-item__main"
CARD_ADDRESS_TOKEN = "result-item__address"
CARD_LOGO_CLASS = "Logo__Link-sc-1w8yjp1-1 bdKudD"
PROFILE_LOGO_TOKEN = "BusinessLogo__LogoImage-sc-1umu6wn-0"
PROFILE_TITLE_CLASS = "styles__Title-sc-1nxgmxz-0 bGoUZy"
PROFILE_CONTACT_CLASS = "MuiCardContent-root Default__CardContent-sc-1b8c5zl-1 eNoSzV"
PROFILE_PHONE_CLASS = "dtm-phone"
PROFILE_GRADE_TOKEN = "LetterGrade-sc-1exw0et-0"
ACCREDITED_ALT = "BBB accredited business"
OVERVIEW_TOKEN = "OverviewParagraph-sc-1k7cf7n-0"
CATEGORIES_TOKEN = "business-categories-card__content"
PRODUCTS_TOKEN = "dtm-products-services"
NOT_RATED = "Not Rated"
LOGO_EXCLUDE = ["bbb", "att/logo.png"]

S = H.step


def real_logo(src: str | None) -> str | None:
    """NULL for the placeholder logos, else the src as written."""
    if src is None or src.startswith(schemas.PLACEHOLDER_LOGO_PREFIX) \
            or src == schemas.PLACEHOLDER_LOGO_URL:
        return None
    return src


def profile_url_from_href(href: str) -> str:
    parts = href.split("u=")
    return parts[1] if len(parts) == 2 else parts[0]


def _part(parts: list[str], i: int):
    return parts[i] if -len(parts) <= i < len(parts) else None


# ------------------------------------------------------------------ extractors

def listing_cards(root: H.Node, url: str) -> tuple[list[dict], list[dict]]:
    """Result cards of a search page: (cards, rejects)."""
    cards, rejects = [], []
    for no, card in enumerate(H.select(root, [S("*", token=CARD_TOKEN)]), start=1):
        main = [S("div"), S("div", cls=CARD_MAIN_CLASS)]
        anchors = H.select(root, main + [S("div"), S("h3"), S("a")], anchored=card)
        hrefs = H.attr_values(anchors, "href")
        if not hrefs:
            rejects.append({"card_no": no, "reason": "no_href"})
            continue
        bbb_url = profile_url_from_href(hrefs[0])
        grade = H.first(H.direct_texts(
            H.select(root, main + [S("div"), S("div"), S("div"), S("span")], anchored=card)))
        phone = H.first(H.direct_texts(
            H.select(root, main + [S("div"), S("p"), S("a")], anchored=card)))
        address = H.deep_texts(H.select(
            root, main + [S("div"), S("p", token=CARD_ADDRESS_TOKEN)], anchored=card))
        city = state = zip_code = None
        if address:
            pieces = address[-1].split(",")
            if len(pieces) < 2:
                rejects.append({"card_no": no, "reason": "no_address_comma"})
                continue
            city = pieces[0].strip()
            words = pieces[1].split(" ")
            state, zip_code = _part(words, 1), _part(words, 2)
        accredited = bool(H.select(root, main + [S("div"), S("div"), S("div"), S("img")],
                                   anchored=card))
        logo = H.first(H.attr_values(H.select(
            root, [S("div"), S("div"), S("div", cls=CARD_LOGO_CLASS), S("img")],
            anchored=card), "src"))
        cards.append({
            "card_no": no,
            "company_name": "".join(H.deep_texts(anchors)),
            "bbb_url": bbb_url,
            "bbb_rating": grade if grade is not None else NOT_RATED,
            "phone_no": phone.strip() if phone is not None else None,
            "address_line_1": address[0] if address else None,
            "city": city, "state": state, "zip_code": zip_code,
            "bbb_category": _part(bbb_url.split("/"), -2),
            "is_accredited": accredited,
            "logo": real_logo(logo),
        })
    return cards, rejects


def profile_fields(root: H.Node, url: str) -> dict:
    """Business fields of a bureau profile page."""
    logo = H.first(H.attr_values(
        H.select(root, [S("img", token=PROFILE_LOGO_TOKEN)]), "src"))
    name = H.first(H.direct_texts(H.select(
        root, [S("header", cls=PROFILE_TITLE_CLASS), S("div"), S("div"), S("h3")])))
    contact = [S("div", cls=PROFILE_CONTACT_CLASS), S("div")]
    address = H.direct_texts(H.select(root, contact + [S("p")]))[:6]
    pro_url = H.first(H.attr_values(H.select(root, contact + [S("p"), S("a")]), "href"))
    phone = H.first(H.direct_texts(H.select(root, contact + [S("a", cls=PROFILE_PHONE_CLASS)])))
    user_rating = H.first(H.direct_texts(H.select(
        root, [S("div"), S("div"), S("div"), S("span"), S("strong")])))
    grade = H.first(H.direct_texts(H.select(
        root, [S("div"), S("div"), S("a"), S("span", token=PROFILE_GRADE_TOKEN)])))
    alt = H.first(H.attr_values(H.select(root, [S("a"), S("picture"), S("img")]), "alt"))
    if len(address) >= 3:
        line1, city, zip_code, state = address[0], address[1], address[-1][:5], address[-3]
    else:
        parts = (url or "").split("/")
        line1, zip_code, state, city = None, None, _part(parts, 4), _part(parts, 5)
    return {"company_name": name, "logo": real_logo(logo), "phone_no": phone,
            "pro_url": pro_url, "user_ratings": user_rating, "bbb_rating": grade,
            "is_accredited": alt == ACCREDITED_ALT, "address_line_1": line1,
            "city": city, "state": state, "zip_code": zip_code}


def listing_profile_fields(root: H.Node, url: str) -> dict:
    """Site link text and user rating read by position, as the listing crawl does."""
    link = H.select(root, [S("div"), S("div"), S("div", pos=3), S("p"), S("a")])
    rating = H.select(root, [S("div"), S("span"), S("strong")])
    return {"pro_url": H.first(H.deep_texts(link)),
            "user_ratings": H.first(H.deep_texts(rating))}


def site_logos(root: H.Node, url: str) -> list[str] | None:
    srcs = H.attr_values(H.find_all(root, "img"), "src")
    kept = [s for s in srcs if "logo" in s and not any(x in s for x in LOGO_EXCLUDE)]
    return [H.resolve(url, s) for s in kept] or None


def site_favicon_logo(root: H.Node, url: str) -> dict:
    hrefs = H.attr_values(H.find_all(root, "link"), "href")
    srcs = H.attr_values(H.find_all(root, "img"), "src")
    return {"favicon": H.first([h for h in hrefs if "favicon" in h]),
            "pro_logo": H.first([s for s in srcs if "logo" in s])}


def body_text(root: H.Node, url: str) -> str:
    body = H.first(H.find_all(root, "body"))
    if body is None:
        return ""
    return "".join(body.all_text()).strip().lower()


def corpus_sections(root: H.Node, url: str) -> dict:
    overview = H.deep_texts(H.select(
        root, [S("div"), S("div", token=OVERVIEW_TOKEN), S("span"), S("span")]))
    categories = H.deep_texts(H.select(root, [S("div", token=CATEGORIES_TOKEN), S("div")]))
    products = H.direct_texts(H.select(root, [S("div", token=PRODUCTS_TOKEN)]))
    return {"bbb_overview": overview, "bbb_categories": categories,
            "bbb_products_services": products}


def result_link_targets(root: H.Node, url: str) -> list[str]:
    """Targets of //div/div/h3/a links, resolved against the page url."""
    anchors = H.select(root, [S("div"), S("div"), S("h3"), S("a")])
    return [H.resolve(url, profile_url_from_href(h)) for h in H.attr_values(anchors, "href")]


def crawl_edges(root: H.Node, url: str) -> list[str]:
    """Every a href, mapped like a result link, resolved, fragment removed."""
    hrefs = H.attr_values(H.find_all(root, "a"), "href")
    return [H.drop_fragment(H.resolve(url, profile_url_from_href(h))) for h in hrefs]


# ----------------------------------------------------------------- Spark side

PROFILE_SCHEMA = T.StructType([
    T.StructField(n, T.BooleanType() if n == "is_accredited" else T.StringType())
    for n in ["company_name", "logo", "phone_no", "pro_url", "user_ratings", "bbb_rating",
              "is_accredited", "address_line_1", "city", "state", "zip_code"]])

CARD_FIELDS = T.StructType([
    T.StructField("card_no", T.IntegerType()),
    *[T.StructField(n, T.StringType()) for n in
      ["company_name", "bbb_url", "bbb_rating", "phone_no", "address_line_1", "city",
       "state", "zip_code", "bbb_category"]],
    T.StructField("is_accredited", T.BooleanType()),
    T.StructField("logo", T.StringType()),
])

_KEEP = [T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
         T.StructField("fetched_at", T.TimestampType())]


#: Pages that are parsed before their rows are handed on.
PAGES_AT_ONCE = 20


def extracted_rows(batches: Iterator[pa.RecordBatch], per_page: Callable[[H.Node, dict], list[dict]],
                   out_fields: list[T.StructField]) -> Iterator[pa.RecordBatch]:
    """The rows of all pages, a few pages at a time: however many pages a batch holds,
    only the trees and rows of these few are kept beside it."""
    types = {f.name: to_arrow_type(f.dataType) for f in out_fields}
    for batch in batches:
        for first in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(first, PAGES_AT_ONCE)
            at, rows = [], []
            for k in range(part.num_rows):
                found = per_page(H.parse(part["html"][k].as_py()), {"url": part["url"][k].as_py()})
                at += [k] * len(found)
                rows += found
            kept = part.select([f.name for f in _KEEP]).take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *[pa.array([r.get(n) for r in rows], t) for n, t in types.items()]],
                names=[*kept.schema.names, *types])


def _run(pages: DataFrame, per_page: Callable[[H.Node, dict], list[dict]],
         out_fields: list[T.StructField]) -> DataFrame:
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "fetched_at", "html").mapInArrow(
        lambda batches: extracted_rows(batches, per_page, out_fields), T.StructType(_KEEP + out_fields))


def extract_profiles(pages: DataFrame) -> DataFrame:
    return _run(pages, lambda r, rec: [profile_fields(r, rec["url"])],
                list(PROFILE_SCHEMA.fields))


def extract_listing_profile(pages: DataFrame) -> DataFrame:
    return _run(pages, lambda r, rec: [listing_profile_fields(r, rec["url"])],
                [T.StructField("pro_url", T.StringType()),
                 T.StructField("user_ratings", T.StringType())])


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per card, plus reject rows (``reject`` not NULL)."""
    def per_page(root, rec):
        cards, rejects = listing_cards(root, rec["url"])
        out = [{**c, "reject": None} for c in cards]
        out += [{"card_no": r["card_no"], "reject": r["reason"]} for r in rejects]
        return out
    return _run(pages, per_page, list(CARD_FIELDS.fields)
                + [T.StructField("reject", T.StringType())])


def extract_site_logos(pages: DataFrame) -> DataFrame:
    return _run(pages, lambda r, rec: [{"pro_logo": site_logos(r, rec["url"])}],
                [T.StructField("pro_logo", T.ArrayType(T.StringType()))])


def extract_favicon_logo(pages: DataFrame) -> DataFrame:
    return _run(pages, lambda r, rec: [site_favicon_logo(r, rec["url"])],
                [T.StructField("favicon", T.StringType()),
                 T.StructField("pro_logo", T.StringType())])


def extract_body_text(pages: DataFrame) -> DataFrame:
    return _run(pages, lambda r, rec: [{"pro_text": body_text(r, rec["url"])}],
                [T.StructField("pro_text", T.StringType())])


def extract_corpus_sections(pages: DataFrame) -> DataFrame:
    arr = T.ArrayType(T.StringType())
    return _run(pages, lambda r, rec: [corpus_sections(r, rec["url"])],
                [T.StructField("bbb_overview", arr), T.StructField("bbb_categories", arr),
                 T.StructField("bbb_products_services", arr)])


def extract_result_links(pages: DataFrame) -> DataFrame:
    return _run(pages, lambda r, rec: [{"target": t} for t in result_link_targets(r, rec["url"])],
                [T.StructField("target", T.StringType())])


def extract_edges(pages: DataFrame) -> DataFrame:
    """One row per page and target, however often the page links to it."""
    return _run(pages, lambda r, rec: [{"target": t} for t in dict.fromkeys(crawl_edges(r, rec["url"]))],
                [T.StructField("target", T.StringType())])


def result_hrefs(root: H.Node, url: str) -> list[str]:
    """Raw hrefs of //div/div/h3/a links, as written."""
    return H.attr_values(H.select(root, [S("div"), S("div"), S("h3"), S("a")]), "href")


def extract_result_hrefs(pages: DataFrame) -> DataFrame:
    return _run(pages, lambda r, rec: [{"href": h} for h in result_hrefs(r, rec["url"])],
                [T.StructField("href", T.StringType())])
