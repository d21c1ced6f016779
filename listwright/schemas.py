"""Explicit schemas of the directory tables and the missing-value markers."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "boolean": T.BooleanType(), "bigint": T.LongType(),
    "int": T.IntegerType(), "double": T.DoubleType(),
    "timestamp": T.TimestampType(), "date": T.DateType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _struct(spec: str) -> T.StructType:
    """'name type, ...' to a StructType (no session needed at import)."""
    fields = []
    for part in spec.split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()], True))
    return T.StructType(fields)


PROS = _struct(
    "_id string, company_name string, bbb_url string, bbb_rating string, "
    "bbb_category string, logo string, phone_no string, address_line_1 string, "
    "city string, state string, zip_code string, pro_url string, "
    "user_ratings string, is_accredited boolean, pro_logo array<string>, "
    "favicon string, ht_category string, in_production boolean, "
    "is_franchise boolean, yelp_id string, yelp_url string, timezone string, "
    "pred_industry string, google_id string, subcats array<string>, "
    "updated_at timestamp")

COMPANIES = _struct(
    "id bigint, name string, bbb_url string, logo string, website string, "
    "phone_no string, address_line_1 string, address_line_2 string, city string, "
    "state string, zip_code string, yelp_url string, email string, "
    "subdomain string, slug string, facebook_url string, twitter_url string, "
    "googleplus_url string, overview string, yelp_rating_img_url string, "
    "timezone string, google_place_id string, bbb_rating double, "
    "created_at timestamp, updated_at timestamp, is_accredited boolean, "
    "is_insured boolean, is_bonded boolean, is_active boolean, is_fake boolean, "
    "is_deleted boolean, works_on_crew_level boolean, step_completed int, "
    "trial_expire_reminder_status int, minimum_appointment_time_window int, "
    "minimum_travel_time_window int, hide_from int")

COMPANY_INDUSTRY = _struct(
    "company_id bigint, free_consultation boolean, trip_fee_waived boolean, "
    "industry_id int, created_at timestamp")

COMPANY_SERVICES = _struct("companyservicetype_id bigint, servicetype_id bigint")

SERVICE_TYPES = _struct("id bigint, name string")

CRAWL_PAGES = _struct(
    "page_id bigint, url string, page_type string, fetched_at timestamp, "
    "http_status int, html string")

PRO_PATCHES = _struct(
    "patch_id bigint, emitted_at timestamp, source string, bbb_url string, "
    "present_fields array<string>, company_name string, phone_no string, "
    "address_line_1 string, city string, state string, zip_code string, "
    "pro_url string, user_ratings string, bbb_rating string, logo string, "
    "is_accredited boolean, pro_logo array<string>, favicon string")

SEEDS = _struct("zip_code string, category string")

PARTNER_SLUGS = _struct("slug string, kind string")

LOAD_LOG = _struct("line_no bigint, value string")

MERGE_DECISIONS = _struct(
    "group_key string, column_name string, choice_id bigint, skip boolean")

CORPUS = _struct(
    "mongoid string, bbb_url string, yelp_url string, pro_url string, pro_text string, "
    "bbb_overview array<string>, bbb_categories array<string>, "
    "bbb_products_services array<string>")

TABLES = {
    "pros": PROS,
    "companies": COMPANIES,
    "company_industry": COMPANY_INDUSTRY,
    "company_services": COMPANY_SERVICES,
    "service_types": SERVICE_TYPES,
    "crawl_pages": CRAWL_PAGES,
    "pro_patches": PRO_PATCHES,
    "seeds": SEEDS,
    "partner_slugs": PARTNER_SLUGS,
    "load_log": LOAD_LOG,
    "merge_decisions": MERGE_DECISIONS,
    "corpus": CORPUS,
}

# Fields a crawl item (patch) can carry, in table order.
PATCH_FIELDS = [f.name for f in PRO_PATCHES.fields][5:]

# Missing-value markers written by the crawlers and matchers, per pros column.
# Whole, case-sensitive values; "Not Rated" is a real grade and is kept.
NONE_MARKER = "None"
MARKERS_BY_COLUMN = {
    "logo": ["No BBB logo"],
    "company_name": ["NoMatch", "nan"],
    "pred_industry": ["NoMatch", "nan"],
    "yelp_id": ["NoMatch", "NoPhoneMatch"],
    "google_id": ["NoPhoneMatch", "NoAddressMatch"],
}

# Every marker value the data-quality profile counts.
PROFILE_MARKERS = ["None", "Not Rated", "No BBB logo", "NoMatch", "nan",
                   "NoPhoneMatch", "NoAddressMatch", ""]

# Placeholder logo images: a path prefix and one stock image.
PLACEHOLDER_LOGO_PREFIX = "/Terminus"
PLACEHOLDER_LOGO_URL = (
    "https://www.bureau.example/corecmsimages/0f3c2a11-placeholder.png")

BUREAU_HOST = "https://www.bureau.example"
