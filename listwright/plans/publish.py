"""Publish eligible accredited pros as new companies.

Eligible pros are ordered by ``_id``; each gets a unique slug (sequential
walk against every taken slug), a dense new id after the current maximum and
one industry row. Only the inserted rows are returned; callers append them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright import schemas
from listwright.functions import lookup, text
from listwright.operators.ids import dense_rank_in_order
from listwright.operators.slugs import assign_slugs, successor_slug
from listwright.plans.quality import in_production
from listwright.plans.subcats import offered_services
from listwright.session import saved
from listwright.sources.tables import read_table, taken_slug_rows

# Default run time of the publish job when none is given: the end of the
# snapshot period, so reruns over the same snapshot give the same rows.
DEFAULT_RUN_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

NAME_MARKERS = ["None", "NoMatch", "nan"]
YELP_MARKERS = ["None", "NoMatch", "NoPhoneMatch"]


def eligible_pros(pros: DataFrame) -> DataFrame:
    """In-production accredited pros with a usable name and review-site id."""
    return (in_production(pros)
            .filter((F.col("is_accredited") == F.lit(True))
                    & F.col("company_name").isNotNull()
                    & ~F.col("company_name").isin(NAME_MARKERS)
                    & F.col("yelp_id").isNotNull() & ~F.col("yelp_id").isin(YELP_MARKERS)))


def new_slugs(pros: DataFrame, companies: DataFrame, partner_slugs: DataFrame) -> DataFrame:
    """(_id, slug) for every eligible pro, in _id order."""
    new = eligible_pros(pros).select("_id", text.slug_base("company_name").alias("base"))
    taken = taken_slug_rows(companies, partner_slugs)
    return assign_slugs(new, taken, "_id", "base", "_id")


def new_company_ids(pros: DataFrame, companies: DataFrame) -> DataFrame:
    """(_id, id): max(companies.id) + position of the pro in _id order."""
    top = companies.agg(F.max("id").cast("bigint").alias("m")).first().m or 0
    return dense_rank_in_order(eligible_pros(pros).select("_id"), "_id", "id", start=top + 1)


def run_successor_slug(spark: SparkSession, folder: str) -> DataFrame:
    slugs = (read_table(spark, folder, "partner_slugs").select("slug")
             .filter(F.col("slug").isNotNull() & (F.length("slug") <= 30)).distinct())
    return slugs.select("slug", successor_slug("slug").alias("next_slug"))


@dataclass
class PublishResult:
    companies: DataFrame
    industries: DataFrame
    log: DataFrame
    rejects: DataFrame


def publish_accredited(pros: DataFrame, companies: DataFrame, partner_slugs: DataFrame,
                       run_time: dt.datetime = DEFAULT_RUN_TIME) -> PublishResult:
    elig = eligible_pros(pros)
    slugs = new_slugs(pros, companies, partner_slugs)
    ids = new_company_ids(pros, companies)
    now = F.lit(run_time).cast("timestamp")
    rows = elig.join(slugs, "_id", "left").join(ids, "_id", "left")
    values = {
        "id": F.col("id"), "name": F.col("company_name"), "bbb_url": F.col("bbb_url"),
        "logo": F.col("logo"), "website": F.col("pro_url"),
        "phone_no": F.coalesce(text.clean_phone("phone_no"), F.lit("")),
        "address_line_1": F.col("address_line_1"), "address_line_2": F.lit(""),
        "city": F.col("city"), "state": F.col("state"), "zip_code": F.col("zip_code"),
        "yelp_url": F.col("yelp_url"), "email": F.lit(""), "subdomain": F.col("slug"),
        "slug": F.col("slug"), "facebook_url": F.lit(""), "twitter_url": F.lit(""),
        "googleplus_url": F.lit(""), "overview": F.lit(""), "yelp_rating_img_url": F.lit(""),
        "timezone": F.col("timezone"), "google_place_id": F.lit(None),
        "bbb_rating": lookup.grade_number("bbb_rating"), "created_at": now, "updated_at": now,
        "is_accredited": F.col("is_accredited"), "is_insured": F.lit(False),
        "is_bonded": F.lit(False), "is_active": F.lit(False), "is_fake": F.lit(True),
        "is_deleted": F.lit(False), "works_on_crew_level": F.lit(False),
        "step_completed": F.lit(0), "trial_expire_reminder_status": F.lit(0),
        "minimum_appointment_time_window": F.lit(60), "minimum_travel_time_window": F.lit(30),
        "hide_from": F.lit(1),
    }
    ok = F.col("slug").isNotNull() & F.col("id").isNotNull()
    inserted = rows.filter(ok).select(*[values[f.name].cast(f.dataType).alias(f.name)
                                        for f in schemas.COMPANIES.fields])
    industries = rows.filter(ok).select(
        F.col("id").alias("company_id"), F.lit(False).alias("free_consultation"),
        F.lit(False).alias("trip_fee_waived"),
        lookup.industry_id("pred_industry").alias("industry_id"),
        now.alias("created_at"))
    log = rows.filter(ok).select("_id", "id")
    rejects = rows.filter(~ok).select("_id", F.lit("slug_or_id").alias("reason"))
    return PublishResult(inserted, industries, log, rejects)


def run_assign_slugs(spark: SparkSession, folder: str) -> DataFrame:
    return new_slugs(read_table(spark, folder, "pros"), read_table(spark, folder, "companies"),
                     read_table(spark, folder, "partner_slugs"))


def run_new_company_ids(spark: SparkSession, folder: str) -> DataFrame:
    return new_company_ids(read_table(spark, folder, "pros"),
                           read_table(spark, folder, "companies"))


def run_publish_accredited(spark: SparkSession, folder: str) -> DataFrame:
    return publish_accredited(read_table(spark, folder, "pros"),
                              read_table(spark, folder, "companies"),
                              read_table(spark, folder, "partner_slugs")).companies


# ------------------------------------------------------------ publish and link

@dataclass
class LinkedPublishResult:
    """What one run adds to each table, and the pros that got no services."""

    companies: DataFrame
    company_industry: DataFrame
    company_services: DataFrame
    load_log: DataFrame
    links: DataFrame
    rejects: DataFrame


def publish_and_link(pros: DataFrame, companies: DataFrame, partner_slugs: DataFrame,
                     service_types: DataFrame,
                     run_time: dt.datetime = DEFAULT_RUN_TIME) -> LinkedPublishResult:
    """Publish the eligible pros and link each new company to the services its pro offers.

    A pro gets services only if its new company is the one row, old rows included, with
    its profile URL, and only if all its subcategories are known. The log has the lines from
    which ``parse_load_log`` recovers the ids of all published pros."""
    new = publish_accredited(pros, companies, partner_slugs, run_time)
    # Slugs and ids are settled once; every table below starts from the same rows.
    added = saved(new.companies, "new-companies")
    log = saved(new.log, "published")
    holders = companies.select("id", "bbb_url").unionByName(added.select("id", "bbb_url"))
    links, rejects = offered_services(pros.join(log, "_id", "left_semi"), holders, service_types)
    lines = log.select("id", F.posexplode(F.array(
        F.concat(F.lit("pro_mongo_id : "), "_id"), F.concat(F.lit("sql_id: "), F.col("id").cast("string")))))
    return LinkedPublishResult(
        added, new.industries,
        links.select(F.col("company_id").alias("companyservicetype_id"), "servicetype_id"),
        lines.select((2 * F.col("id") + F.col("pos")).alias("line_no"), F.col("col").alias("value")),
        links, rejects.unionByName(new.rejects))


def run_publish_and_link(spark: SparkSession, folder: str) -> DataFrame:
    return publish_and_link(*[read_table(spark, folder, t) for t in (
        "pros", "companies", "partner_slugs", "service_types")]).links


_ELIGIBLE = """
SELECT * FROM pros WHERE in_production AND is_accredited
  AND company_name IS NOT NULL AND company_name NOT IN ('None', 'NoMatch', 'nan')
  AND yelp_id IS NOT NULL AND yelp_id NOT IN ('None', 'NoMatch', 'NoPhoneMatch')
"""

NEW_COMPANY_IDS_SQL = f"""
SELECT _id, (SELECT coalesce(max(id), 0) FROM companies) + row_number() OVER (ORDER BY _id) AS id
FROM ({_ELIGIBLE})
"""
