"""Column-level clean-up jobs over one table (projection only, no shuffle).

Each ``run_*`` function reads the table snapshot folder and returns the
result; the SQL constants state the same result for DuckDB over views named
after the tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions import lookup, text, urls
from listwright.sources.tables import read_table


def phones_cleaned(pros: DataFrame) -> DataFrame:
    return pros.select("_id", text.clean_phone("phone_no").alias("phone_clean"))


def names_without_specials(companies: DataFrame) -> DataFrame:
    return companies.select("id", text.clean_special("name").alias("name_clean"))


def names_as_clean_text(pros: DataFrame) -> DataFrame:
    return pros.select("_id", text.clean_text("company_name").alias("text_clean"))


def service_keys(service_types: DataFrame) -> DataFrame:
    return service_types.select("id", text.service_key("name").alias("key"))


def base_slugs(pros: DataFrame) -> DataFrame:
    return (pros.filter(F.col("company_name").isNotNull())
            .select("_id", text.slug_base("company_name").alias("slug")))


def grade_numbers(pros: DataFrame) -> DataFrame:
    return pros.select("_id", lookup.grade_number("bbb_rating").alias("rating"))


def industry_ids(pros: DataFrame, compat: bool = False):
    """(ids, rejects): one id per pro, and the pros whose name is unknown."""
    ids = pros.select("_id", "pred_industry",
                      lookup.industry_id("pred_industry", compat).alias("industry_id"))
    rejects = (ids.filter(F.col("industry_id").isNull())
               .select("_id", "pred_industry", F.lit("unknown_industry").alias("reason")))
    return ids.select("_id", "industry_id"), rejects


def profile_url_parts(pros: DataFrame) -> DataFrame:
    u = F.col("bbb_url")
    return (pros.filter(u.isNotNull())
            .select("_id", urls.path_part(u, 5).alias("state"),
                    urls.path_part(u, 6).alias("city"),
                    urls.path_part(u, -2).alias("category"),
                    urls.path_part(u, -1).alias("tail")))


def sites_with_scheme(pros: DataFrame) -> DataFrame:
    u = F.col("pro_url")
    return (pros.filter(u.isNotNull() & (u != "None"))
            .select("_id", urls.default_scheme(u).alias("site")))


def run_clean_phone(spark: SparkSession, folder: str) -> DataFrame:
    return phones_cleaned(read_table(spark, folder, "pros"))


def run_clean_special(spark: SparkSession, folder: str) -> DataFrame:
    return names_without_specials(read_table(spark, folder, "companies"))


def run_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return names_as_clean_text(read_table(spark, folder, "pros"))


def run_service_key(spark: SparkSession, folder: str) -> DataFrame:
    return service_keys(read_table(spark, folder, "service_types"))


def run_slug_base(spark: SparkSession, folder: str) -> DataFrame:
    return base_slugs(read_table(spark, folder, "pros"))


def run_grade_number(spark: SparkSession, folder: str) -> DataFrame:
    return grade_numbers(read_table(spark, folder, "pros"))


def run_industry_id_map(spark: SparkSession, folder: str) -> DataFrame:
    return industry_ids(read_table(spark, folder, "pros"))[0]


def run_url_path_parts(spark: SparkSession, folder: str) -> DataFrame:
    return profile_url_parts(read_table(spark, folder, "pros"))


def run_default_scheme(spark: SparkSession, folder: str) -> DataFrame:
    return sites_with_scheme(read_table(spark, folder, "pros"))


# DuckDB statements of the same results, used by the tests.
_WS = r"\t\n\x0B\f\r\x1C-\x1F "
_SPECIAL = "[!”#$%&’()*+,./:;<=>?@[\\]^`{|}~]"
_CLEAN_TEXT = (
    "lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace({x}, "
    r"'[^\x00-\x7F]', ' ', 'g'), "
    f"'http[^{_WS}]+', '', 'g'), "
    r''''[\n\r0-9''"]', ' ', 'g'), '''
    f"'^[{_WS}]+|[{_WS}]+$', '', 'g'))")

PHONE_CLEAN_SQL = r"""
SELECT _id, regexp_replace(phone_no, '[\[\]()\\ -]', '', 'g') AS phone_clean FROM pros
"""

NAME_CLEAN_SQL = f"""
SELECT id, translate(name, '{_SPECIAL}', '') AS name_clean FROM companies
"""

TEXT_CLEAN_SQL = f"""
SELECT _id, {_CLEAN_TEXT.format(x='company_name')} AS text_clean FROM pros
"""

SERVICE_KEY_SQL = f"""
SELECT id, translate({_CLEAN_TEXT.format(x='name')}, '{_SPECIAL}', '') AS key
FROM service_types
"""

SLUG_BASE_SQL = f"""
SELECT _id, substring(lower(replace(translate(company_name, '{_SPECIAL}', ''), ' ', '-')), 1, 30)
       AS slug
FROM pros WHERE company_name IS NOT NULL
"""

GRADE_NUMBER_SQL = """
SELECT _id, CASE bbb_rating
  WHEN 'A+' THEN 4.2 WHEN 'A' THEN 4.0 WHEN 'A-' THEN 3.7
  WHEN 'B+' THEN 3.2 WHEN 'B' THEN 3.0 WHEN 'B-' THEN 2.7
  WHEN 'C+' THEN 2.2 WHEN 'C' THEN 2.0 WHEN 'C-' THEN 1.7
  WHEN 'D+' THEN 1.2 WHEN 'D' THEN 1.0 WHEN 'D-' THEN 0.7
  WHEN 'F' THEN 0.0 END::DOUBLE AS rating
FROM pros
"""

INDUSTRY_ID_SQL = """
SELECT _id, CASE pred_industry
  WHEN 'ac  heating' THEN 1 WHEN 'appliance' THEN 2 WHEN 'cleaning services' THEN 3
  WHEN 'plumbing' THEN 5 WHEN 'handyman' THEN 6 WHEN 'garage  gate' THEN 7
  WHEN 'pest  termite' THEN 8 WHEN 'locksmith' THEN 12 WHEN 'lawn care' THEN 13
  WHEN 'pool and spa' THEN 14 WHEN 'movers' THEN 19 WHEN 'construction  remodel' THEN 20
  WHEN 'electrical' THEN 21 WHEN 'painting' THEN 23 END::INTEGER AS industry_id
FROM pros
"""

URL_PARTS_SQL = """
SELECT _id, p[5] AS state, p[6] AS city,
       CASE WHEN len(p) >= 2 THEN p[len(p) - 1] END AS category, p[len(p)] AS tail
FROM (SELECT _id, string_split(bbb_url, '/') AS p FROM pros WHERE bbb_url IS NOT NULL)
"""

DEFAULT_SCHEME_SQL = """
SELECT _id, CASE WHEN regexp_matches(pro_url, '^[a-z]+://') THEN pro_url
                 ELSE 'http://' || pro_url END AS site
FROM pros WHERE pro_url IS NOT NULL AND pro_url <> 'None'
"""
