"""Jobs that copy values from the document store onto published companies.

Each job is one or two keyed joins on ``bbb_url``; lookups are reduced to one
row per key with a partial aggregate first, so the join is many-to-one and a
hot URL never multiplies rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright import schemas
from listwright.functions import lookup
from listwright.operators import keys, mutate
from listwright.plans.quality import in_production
from listwright.sources.tables import read_table


@dataclass
class SyncResult:
    table: DataFrame
    report: DataFrame


# ---------------------------------------------------------------- fill_ratings

def graded_pros(pros: DataFrame) -> DataFrame:
    """In-production pros with a profile URL and a grade."""
    return in_production(pros).filter(
        F.col("bbb_rating").isNotNull() & (F.col("bbb_rating") != "None")
        & F.col("bbb_url").isNotNull())


def rating_sources(pros: DataFrame) -> DataFrame:
    """(bbb_url, value): grade number of the first in-production pro by _id
    whose grade maps to a number."""
    src = (graded_pros(pros)
           .select("bbb_url", "_id", lookup.grade_number("bbb_rating").alias("value"))
           .filter(F.col("value").isNotNull()))
    return src.groupBy("bbb_url").agg(F.min_by("value", "_id").alias("value"))


def fill_ratings(pros: DataFrame, companies: DataFrame) -> SyncResult:
    """Fill NULL company ratings from the grade of the matching pro. The report has
    every graded URL with the number of company rows that it filled."""
    src = rating_sources(pros)
    table = mutate.set_column(companies, src, "bbb_url", "bbb_rating", only_if_null=True)
    filled = companies.filter(F.col("bbb_rating").isNull()).join(src, "bbb_url", "left_semi")
    return SyncResult(table, keys.match_report(graded_pros(pros), filled, "bbb_url"))


def run_fill_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return fill_ratings(read_table(spark, folder, "pros"),
                        read_table(spark, folder, "companies")).table


# -------------------------------------------------------------- flag_accredited

def flag_accredited(pros: DataFrame, companies: DataFrame) -> SyncResult:
    """Mark companies accredited when an in-production pro with the URL is."""
    src = (in_production(pros).filter(F.col("is_accredited") == F.lit(True))
           .select("bbb_url").filter(F.col("bbb_url").isNotNull()).distinct())
    table = mutate.flag_matches(companies, src, "bbb_url", "is_accredited", F.lit(True))
    return SyncResult(table, keys.match_report(src, companies, "bbb_url"))


def run_flag_accredited(spark: SparkSession, folder: str) -> DataFrame:
    return flag_accredited(read_table(spark, folder, "pros"),
                           read_table(spark, folder, "companies")).table


# --------------------------------------------------------------- sync_place_ids

PLACE_MARKERS = schemas.MARKERS_BY_COLUMN["google_id"]


def sync_place_ids(pros: DataFrame, companies: DataFrame) -> SyncResult:
    """Copy google_id of the first pro (by _id) onto every company with its
    URL; match markers become NULL and NULL overwrites. ``report`` lists the
    company URLs that no pro holds."""
    first = (pros.filter(F.col("bbb_url").isNotNull())
             .groupBy("bbb_url").agg(F.min_by("google_id", "_id").alias("g")))
    value = F.when(F.col("g").isin(PLACE_MARKERS), F.lit(None).cast("string")) \
        .otherwise(F.col("g"))
    src = first.select("bbb_url", value.alias("value"))
    table = mutate.set_column(companies, src, "bbb_url", "google_place_id")
    absent = (companies.select("bbb_url").filter(F.col("bbb_url").isNotNull()).distinct()
              .join(src.select("bbb_url"), "bbb_url", "left_anti"))
    return SyncResult(table, absent)


def run_sync_place_ids(spark: SparkSession, folder: str) -> DataFrame:
    return sync_place_ids(read_table(spark, folder, "pros"),
                          read_table(spark, folder, "companies")).table


# --------------------------------------------------------------- write_back_ids

def write_back_ids(pros: DataFrame, companies: DataFrame, env: str = "prod") -> SyncResult:
    """Add ``{env}_sql_id``: the id of the only company with the pro's URL,
    on the first pro (by _id) of that URL; NULL elsewhere. ``report`` lists
    URLs held by several companies."""
    col = f"{env}_sql_id"
    per_url = (companies.filter(F.col("bbb_url").isNotNull()).groupBy("bbb_url")
               .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("cid")))
    single = per_url.filter(F.col("n") == 1).select("bbb_url", "cid")
    first = (pros.filter(F.col("bbb_url").isNotNull()).groupBy("bbb_url")
             .agg(F.min("_id").alias("_first")))
    winners = first.join(single, "bbb_url", "inner").select(
        F.col("_first").alias("_wid"), F.col("cid").cast("bigint").alias(col))
    table = (pros.join(winners, pros["_id"] == winners["_wid"], "left")
             .select(*pros.columns, col))
    several = per_url.filter(F.col("n") >= 2).select("bbb_url", "n")
    return SyncResult(table, several)


def run_write_back_ids(spark: SparkSession, folder: str) -> DataFrame:
    return write_back_ids(read_table(spark, folder, "pros"),
                          read_table(spark, folder, "companies"), "prod").table


# ------------------------------------------------------------- SQL statements

_COMPANY_COLS = [f.name for f in schemas.COMPANIES.fields]
_PROS_COLS = [f.name for f in schemas.PROS.fields]


def _replace(cols, name, expr):
    return ", ".join(f"{expr} AS {c}" if c == name else f"c.{c}" for c in cols)


FILL_RATINGS_SQL = f"""
WITH src AS (
  SELECT bbb_url, arg_min(v, _id) AS v FROM (
    SELECT bbb_url, _id, CASE bbb_rating WHEN 'A+' THEN 4.2 WHEN 'A' THEN 4.0
      WHEN 'A-' THEN 3.7 WHEN 'B+' THEN 3.2 WHEN 'B' THEN 3.0 WHEN 'B-' THEN 2.7
      WHEN 'C+' THEN 2.2 WHEN 'C' THEN 2.0 WHEN 'C-' THEN 1.7 WHEN 'D+' THEN 1.2
      WHEN 'D' THEN 1.0 WHEN 'D-' THEN 0.7 WHEN 'F' THEN 0.0 END::DOUBLE AS v
    FROM pros WHERE in_production AND bbb_url IS NOT NULL)
  WHERE v IS NOT NULL GROUP BY bbb_url)
SELECT {_replace(_COMPANY_COLS, 'bbb_rating', 'coalesce(c.bbb_rating, s.v)')}
FROM companies c LEFT JOIN src s ON c.bbb_url = s.bbb_url
"""

FLAG_ACCREDITED_SQL = f"""
WITH src AS (SELECT DISTINCT bbb_url FROM pros
             WHERE in_production AND is_accredited AND bbb_url IS NOT NULL)
SELECT {_replace(_COMPANY_COLS, 'is_accredited',
                 'CASE WHEN s.bbb_url IS NOT NULL THEN true ELSE c.is_accredited END')}
FROM companies c LEFT JOIN src s ON c.bbb_url = s.bbb_url
"""

SYNC_PLACE_IDS_SQL = f"""
WITH src AS (
  SELECT bbb_url, arg_min_null(google_id, _id) AS g FROM pros
  WHERE bbb_url IS NOT NULL GROUP BY bbb_url)
SELECT {_replace(_COMPANY_COLS, 'google_place_id',
                 "CASE WHEN s.bbb_url IS NULL THEN c.google_place_id "
                 "WHEN s.g IN ('NoPhoneMatch', 'NoAddressMatch') THEN NULL ELSE s.g END")}
FROM companies c LEFT JOIN src s ON c.bbb_url = s.bbb_url
"""

WRITE_BACK_IDS_SQL = f"""
WITH single AS (
  SELECT bbb_url, min(id) AS cid FROM companies WHERE bbb_url IS NOT NULL
  GROUP BY bbb_url HAVING count(*) = 1),
first AS (SELECT bbb_url, min(_id) AS _id FROM pros WHERE bbb_url IS NOT NULL GROUP BY bbb_url),
w AS (SELECT f._id, s.cid FROM first f JOIN single s ON f.bbb_url = s.bbb_url)
SELECT {", ".join("c." + x for x in _PROS_COLS)}, w.cid AS prod_sql_id
FROM pros c LEFT JOIN w ON c._id = w._id
"""
