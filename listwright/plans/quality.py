"""Ingest normalisation, data-quality profiles and read-only reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwright import schemas
from listwright.functions import lookup, text
from listwright.operators import keys
from listwright.sources.tables import read_table, taken_slug_rows


# ---------------------------------------------------------------- ingest_pros

def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalise_markers(pros: DataFrame):
    """(pros, counts): per-column missing-value markers turned into NULL.

    'None' is a marker in every string column; a few columns have their own
    markers as well (see ``schemas.MARKERS_BY_COLUMN``). ``pro_logo`` loses
    its 'None' elements. ``counts`` has one row per column with the number of
    values replaced.
    """
    strings = set(_string_columns(pros))
    out, hits = [], []
    for c in pros.columns:
        if c in strings:
            markers = [schemas.NONE_MARKER] + schemas.MARKERS_BY_COLUMN.get(c, [])
            is_marker = F.col(c).isin(markers)
            out.append(F.when(is_marker, F.lit(None).cast("string"))
                       .otherwise(F.col(c)).alias(c))
            hits.append((c, is_marker))
        elif c == "pro_logo":
            out.append(F.array_remove(F.col(c), schemas.NONE_MARKER).alias(c))
            removed = F.coalesce(F.size(F.col(c)) - F.size(F.array_remove(
                F.col(c), schemas.NONE_MARKER)), F.lit(0))
            hits.append((c, removed))
        else:
            out.append(F.col(c))
    agg = [F.coalesce(F.sum(h.cast("long")), F.lit(0)).alias(c) for c, h in hits]
    counts = pros.agg(*agg)
    stack = ", ".join(f"'{c}', `{c}`" for c, _ in hits)
    counts = counts.selectExpr(f"stack({len(hits)}, {stack}) AS (column, replaced)")
    return pros.select(*out), counts


def run_ingest_pros(spark: SparkSession, folder: str) -> DataFrame:
    return normalise_markers(read_table(spark, folder, "pros"))[0]


# ----------------------------------------------------------- sentinel_profile

def marker_profile(pros: DataFrame) -> DataFrame:
    """(column, marker, n, share) for every string column and marker found.

    Each row contributes one (column, marker) cell per string column, the
    marker being NULL for ordinary values; the cells go straight into a
    partial aggregate, so only (column, marker) counts are shuffled. The
    expression is one SQL string, which keeps plan building cheap.
    """
    cols = _string_columns(pros)
    markers = ", ".join("'" + m.replace("'", "''") + "'" for m in schemas.PROFILE_MARKERS)
    cells = ", ".join(
        f"named_struct('column', '{c}', 'marker', CASE WHEN `{c}` IS NULL THEN 'NULL' "
        f"WHEN `{c}` IN ({markers}) THEN `{c}` END)" for c in cols)
    counts = (pros.selectExpr(f"inline(array({cells}))")
              .groupBy("column", "marker").agg(F.count(F.lit(1)).alias("n")))
    return (counts.selectExpr("column", "marker", "n",
                              "n / sum(n) OVER (PARTITION BY column) AS share")
            .filter(F.col("marker").isNotNull()))


def run_sentinel_profile(spark: SparkSession, folder: str) -> DataFrame:
    return marker_profile(read_table(spark, folder, "pros"))


# --------------------------------------------------- company_integrity_report

INTEGRITY_RULES = ["dup_bbb_url", "dup_slug", "long_slug", "subdomain_differs",
                   "bad_zip", "no_industry", "many_industries"]


def integrity_report(companies: DataFrame, partner_slugs: DataFrame,
                     company_industry: DataFrame) -> DataFrame:
    """One row per (company id, broken rule)."""
    url_n = (companies.filter(F.col("bbb_url").isNotNull()).groupBy("bbb_url")
             .agg(F.count(F.lit(1)).alias("_url_n")))
    slug_n = (taken_slug_rows(companies, partner_slugs).groupBy("slug")
              .agg(F.count(F.lit(1)).alias("_slug_n")))
    ind_n = (company_industry.groupBy(F.col("company_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("_ind_n")))
    c = (companies.select("id", "bbb_url", "slug", "subdomain", "zip_code")
         .join(url_n, "bbb_url", "left").join(slug_n, "slug", "left")
         .join(ind_n, "id", "left"))
    ind = F.coalesce(F.col("_ind_n"), F.lit(0))
    checks = {
        "dup_bbb_url": F.coalesce(F.col("_url_n"), F.lit(0)) >= 2,
        "dup_slug": F.coalesce(F.col("_slug_n"), F.lit(0)) >= 2,
        "long_slug": F.coalesce(F.length("slug") > 30, F.lit(False)),
        "subdomain_differs": ~F.col("subdomain").eqNullSafe(F.col("slug")),
        "bad_zip": ~F.coalesce(F.col("zip_code").rlike(r"^[0-9]{5}\z"), F.lit(False)),
        "no_industry": ind == 0,
        "many_industries": ind >= 2,
    }
    broken = F.filter(F.array(*[F.when(cond, F.lit(r)) for r, cond in checks.items()]),
                      lambda x: x.isNotNull())
    return c.select("id", F.explode(broken).alias("rule"))


def run_company_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_report(read_table(spark, folder, "companies"),
                            read_table(spark, folder, "partner_slugs"),
                            read_table(spark, folder, "company_industry"))


# ------------------------------------------------------ company_snapshot_json

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timeZone": "UTC", "ignoreNullFields": "false"}


def snapshot_json(df: DataFrame, key: str = "id") -> DataFrame:
    """Each row as one JSON document with ISO-8601 UTC timestamps."""
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
    return df.select(key, doc.alias("doc"))


def run_company_snapshot_json(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_json(read_table(spark, folder, "companies"))


# --------------------------------------------------- slugs held by the tables

def taken_slugs(companies: DataFrame, partner_slugs: DataFrame) -> DataFrame:
    """Distinct slugs held by companies or partner tables, with holder count."""
    return (taken_slug_rows(companies, partner_slugs).groupBy("slug")
            .agg(F.count(F.lit(1)).alias("n")))


def slug_conflicts(companies: DataFrame, partner_slugs: DataFrame) -> DataFrame:
    """Slugs held by two or more holder rows, with the holder kinds."""
    return (taken_slug_rows(companies, partner_slugs).groupBy("slug")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_set("kind")).alias("kinds"))
            .filter(F.col("n") >= 2))


def run_taken_slugs(spark: SparkSession, folder: str) -> DataFrame:
    return taken_slugs(read_table(spark, folder, "companies"),
                       read_table(spark, folder, "partner_slugs"))


def run_slug_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return slug_conflicts(read_table(spark, folder, "companies"),
                          read_table(spark, folder, "partner_slugs"))


# ------------------------------------------------------------ service_coverage

def service_coverage(company_services: DataFrame, service_types: DataFrame,
                     companies: DataFrame) -> DataFrame:
    """Distinct linked companies (and accredited ones) per service type."""
    pairs = company_services.select(
        F.col("companyservicetype_id").alias("id"), "servicetype_id").distinct()
    comp = companies.select("id", F.coalesce(F.col("is_accredited"), F.lit(False))
                            .alias("_acc"))
    counts = (pairs.join(comp, "id", "inner").groupBy("servicetype_id")
              .agg(F.count(F.lit(1)).alias("n_companies"),
                   F.sum(F.col("_acc").cast("long")).alias("n_accredited")))
    st = service_types.select(F.col("id").alias("servicetype_id"), "name")
    return (st.join(counts, "servicetype_id", "left")
            .select("servicetype_id", "name",
                    F.coalesce("n_companies", F.lit(0)).cast("bigint").alias("n_companies"),
                    F.coalesce("n_accredited", F.lit(0)).cast("bigint").alias("n_accredited")))


def run_service_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return service_coverage(read_table(spark, folder, "company_services"),
                            read_table(spark, folder, "service_types"),
                            read_table(spark, folder, "companies"))


# --------------------------------------------------------------- stale_ratings

def stale_ratings(pros: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies whose rating differs from the grade of their newest pro."""
    newest = keys.latest_per_key(
        pros.filter(F.col("bbb_url").isNotNull()).select("bbb_url", "updated_at", "_id",
                                                         "bbb_rating"),
        "bbb_url", ["updated_at", "_id"])
    proposed = newest.select("bbb_url", lookup.grade_number("bbb_rating").alias("proposed"))
    c = companies.filter(F.col("bbb_url").isNotNull()).select(
        "id", "bbb_url", F.col("bbb_rating").alias("current"))
    return (c.join(proposed, "bbb_url", "inner")
            .filter(F.col("proposed").isNotNull()
                    & ~F.col("current").eqNullSafe(F.col("proposed")))
            .select("id", "bbb_url", "current", "proposed"))


def run_stale_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return stale_ratings(read_table(spark, folder, "pros"),
                         read_table(spark, folder, "companies"))


# ------------------------------------------------------- phone_match_companies

def phone_matches(pros: DataFrame, companies: DataFrame) -> DataFrame:
    """(company id, pro _id) pairs with equal phone keys whose profile URLs
    disagree or are missing on the company side."""
    c = (companies.select("id", F.col("bbb_url").alias("_c_url"),
                          text.phone_key("phone_no").alias("phone_key"))
         .filter(F.col("phone_key").isNotNull()))
    p = (pros.select("_id", F.col("bbb_url").alias("_p_url"),
                     text.phone_key("phone_no").alias("phone_key"))
         .filter(F.col("phone_key").isNotNull()))
    same_url = F.coalesce(F.col("_c_url") == F.col("_p_url"), F.lit(False))
    return (c.join(p, "phone_key", "inner").filter(~same_url)
            .select("id", "_id", "phone_key"))


def run_phone_match_companies(spark: SparkSession, folder: str) -> DataFrame:
    return phone_matches(read_table(spark, folder, "pros"),
                         read_table(spark, folder, "companies"))


# ------------------------------------------------ simple keyed reports on pros

def in_production(pros: DataFrame) -> DataFrame:
    return pros.filter(F.col("in_production") == F.lit(True))


def unpublished_pros(pros: DataFrame, companies: DataFrame) -> DataFrame:
    """In-production accredited pros whose URL no company holds."""
    src = in_production(pros).filter((F.col("is_accredited") == F.lit(True))
                                     & F.col("bbb_url").isNotNull())
    urls = companies.select("bbb_url").filter(F.col("bbb_url").isNotNull())
    return (src.join(urls, "bbb_url", "left_anti")
            .select("_id", "bbb_url", "company_name"))


def run_unpublished_pros(spark: SparkSession, folder: str) -> DataFrame:
    return unpublished_pros(read_table(spark, folder, "pros"),
                            read_table(spark, folder, "companies"))


def run_find_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return keys.find_duplicates(read_table(spark, folder, "companies"), "yelp_url", "id")


def run_first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return keys.first_per_key(read_table(spark, folder, "pros"), "bbb_url", "_id")


def run_match_report(spark: SparkSession, folder: str) -> DataFrame:
    pros = read_table(spark, folder, "pros")
    return keys.match_report(in_production(pros), read_table(spark, folder, "companies"),
                             "bbb_url")


# ------------------------------------------------------------- SQL statements

_PROS_STRINGS = [f.name for f in schemas.PROS.fields
                 if isinstance(f.dataType, T.StringType)]


def _ingest_sql() -> str:
    cols = []
    for f in schemas.PROS.fields:
        c = f.name
        if c in _PROS_STRINGS:
            ms = [schemas.NONE_MARKER] + schemas.MARKERS_BY_COLUMN.get(c, [])
            lst = ", ".join(f"'{m}'" for m in ms)
            cols.append(f"CASE WHEN {c} IN ({lst}) THEN NULL ELSE {c} END AS {c}")
        elif c == "pro_logo":
            cols.append("list_filter(pro_logo, lambda x: x IS DISTINCT FROM 'None') AS pro_logo")
        else:
            cols.append(c)
    return "SELECT " + ", ".join(cols) + " FROM pros"


INGEST_PROS_SQL = _ingest_sql()


def _profile_sql() -> str:
    parts = []
    for c in _PROS_STRINGS:
        parts.append(f"SELECT '{c}' AS \"column\", 'NULL' AS marker, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS n FROM pros")
        for m in schemas.PROFILE_MARKERS:
            parts.append(f"SELECT '{c}', '{m}', count(*) FILTER (WHERE {c} = '{m}') FROM pros")
    return ('SELECT "column", marker, n, n / (SELECT count(*) FROM pros)::DOUBLE AS share FROM ('
            + " UNION ALL ".join(parts) + ") WHERE n > 0")


SENTINEL_PROFILE_SQL = _profile_sql()

INTEGRITY_SQL = """
WITH holders AS (
  SELECT slug FROM companies WHERE slug IS NOT NULL
  UNION ALL SELECT slug FROM partner_slugs WHERE slug IS NOT NULL),
slug_n AS (SELECT slug, count(*) AS n FROM holders GROUP BY slug),
url_n AS (SELECT bbb_url, count(*) AS n FROM companies WHERE bbb_url IS NOT NULL GROUP BY bbb_url),
ind_n AS (SELECT company_id, count(*) AS n FROM company_industry GROUP BY company_id),
c AS (
  SELECT c.id, coalesce(u.n, 0) AS url_n, coalesce(s.n, 0) AS slug_n,
         coalesce(i.n, 0) AS ind_n, c.slug, c.subdomain, c.zip_code
  FROM companies c LEFT JOIN url_n u ON c.bbb_url = u.bbb_url
  LEFT JOIN slug_n s ON c.slug = s.slug LEFT JOIN ind_n i ON c.id = i.company_id)
SELECT id, 'dup_bbb_url' AS rule FROM c WHERE url_n >= 2
UNION ALL SELECT id, 'dup_slug' FROM c WHERE slug_n >= 2
UNION ALL SELECT id, 'long_slug' FROM c WHERE length(slug) > 30
UNION ALL SELECT id, 'subdomain_differs' FROM c WHERE subdomain IS DISTINCT FROM slug
UNION ALL SELECT id, 'bad_zip' FROM c
  WHERE NOT coalesce(regexp_full_match(zip_code, '[0-9]{5}'), false)
UNION ALL SELECT id, 'no_industry' FROM c WHERE ind_n = 0
UNION ALL SELECT id, 'many_industries' FROM c WHERE ind_n >= 2
"""

TAKEN_SLUGS_SQL = """
SELECT slug, count(*) AS n FROM (
  SELECT slug FROM companies UNION ALL SELECT slug FROM partner_slugs)
WHERE slug IS NOT NULL GROUP BY slug
"""

SLUG_CONFLICTS_SQL = """
SELECT slug, count(*) AS n, list_sort(list_distinct(list(kind))) AS kinds FROM (
  SELECT slug, 'company' AS kind FROM companies UNION ALL SELECT slug, kind FROM partner_slugs)
WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) >= 2
"""

SERVICE_COVERAGE_SQL = """
WITH pairs AS (SELECT DISTINCT companyservicetype_id AS id, servicetype_id FROM company_services),
linked AS (
  SELECT p.servicetype_id, count(*) AS n, count(*) FILTER (WHERE c.is_accredited) AS a
  FROM pairs p JOIN companies c ON c.id = p.id GROUP BY p.servicetype_id)
SELECT s.id AS servicetype_id, s.name, coalesce(l.n, 0) AS n_companies,
       coalesce(l.a, 0) AS n_accredited
FROM service_types s LEFT JOIN linked l ON l.servicetype_id = s.id
"""

STALE_RATINGS_SQL = """
WITH newest AS (
  SELECT bbb_url, arg_max_null(bbb_rating, (updated_at IS NOT NULL, updated_at, _id)) AS g
  FROM pros WHERE bbb_url IS NOT NULL GROUP BY bbb_url),
p AS (
  SELECT bbb_url, CASE g WHEN 'A+' THEN 4.2 WHEN 'A' THEN 4.0 WHEN 'A-' THEN 3.7
    WHEN 'B+' THEN 3.2 WHEN 'B' THEN 3.0 WHEN 'B-' THEN 2.7 WHEN 'C+' THEN 2.2
    WHEN 'C' THEN 2.0 WHEN 'C-' THEN 1.7 WHEN 'D+' THEN 1.2 WHEN 'D' THEN 1.0
    WHEN 'D-' THEN 0.7 WHEN 'F' THEN 0.0 END::DOUBLE AS proposed FROM newest)
SELECT c.id, c.bbb_url, c.bbb_rating AS current, p.proposed
FROM companies c JOIN p ON c.bbb_url = p.bbb_url
WHERE p.proposed IS NOT NULL AND c.bbb_rating IS DISTINCT FROM p.proposed
"""

_PHONE_KEY = """CASE WHEN length(d) = 11 AND d[1] = '1' THEN d[2:] ELSE d END"""
PHONE_MATCH_SQL = f"""
WITH c AS (
  SELECT id, bbb_url, {_PHONE_KEY} AS k FROM (
    SELECT id, bbb_url, regexp_replace(regexp_replace(phone_no, 'x.*$', ''), '[^0-9]', '', 'g') AS d
    FROM companies)),
p AS (
  SELECT _id, bbb_url, {_PHONE_KEY} AS k FROM (
    SELECT _id, bbb_url, regexp_replace(regexp_replace(phone_no, 'x.*$', ''), '[^0-9]', '', 'g') AS d
    FROM pros))
SELECT c.id, p._id, c.k AS phone_key FROM c JOIN p ON c.k = p.k
WHERE length(c.k) = 10 AND NOT coalesce(c.bbb_url = p.bbb_url, false)
"""

UNPUBLISHED_PROS_SQL = """
SELECT _id, bbb_url, company_name FROM pros p
WHERE in_production AND is_accredited AND bbb_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.bbb_url = p.bbb_url)
"""

FIND_DUPLICATES_SQL = """
SELECT id, yelp_url, n, id = min_id AS keep FROM (
  SELECT id, yelp_url, count(*) OVER (PARTITION BY yelp_url) AS n,
         min(id) OVER (PARTITION BY yelp_url) AS min_id
  FROM companies WHERE yelp_url IS NOT NULL AND yelp_url <> '')
WHERE n >= 2
"""

FIRST_PER_KEY_SQL = """
SELECT * FROM pros WHERE bbb_url IS NULL
UNION ALL
SELECT * FROM pros WHERE bbb_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bbb_url ORDER BY _id) = 1
"""

MATCH_REPORT_SQL = """
WITH u AS (SELECT DISTINCT bbb_url FROM pros WHERE in_production AND bbb_url IS NOT NULL),
n AS (SELECT u.bbb_url, count(c.id) AS n FROM u LEFT JOIN companies c ON c.bbb_url = u.bbb_url
      GROUP BY u.bbb_url)
SELECT bbb_url, n, CASE WHEN n = 0 THEN 'missing' WHEN n = 1 THEN 'updated'
                        ELSE 'updated_duplicates' END AS status FROM n
"""
