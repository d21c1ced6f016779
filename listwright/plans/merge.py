"""Merge published companies that share a review-site URL.

A group is every company row with the same non-empty ``yelp_url`` (two or
more rows). The smallest id survives. Recorded decisions say, per group and
column, which member's value the survivor takes; a skip decision leaves the
whole group untouched. The other members are deleted.

Everything is keyed joins and grouped aggregates: the group table has one
row per key, decisions are reduced to one choice per (group, column) and
pivoted to one row per group before they meet the survivor rows, so no step
gathers a whole group in one place except the two audit strings the change
log asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright import schemas
from listwright.operators.metrics import count_metric, sum_metric
from listwright.sources.tables import read_table

IMMUTABLE = ("id", "created_at", "updated_at")
KEY = "yelp_url"


@dataclass
class MergeResult:
    table: DataFrame
    deleted: DataFrame
    changes: DataFrame
    metrics: DataFrame | None = None


def _mergeable(companies: DataFrame) -> list[str]:
    return [c for c in companies.columns if c not in IMMUTABLE]


def _q(c: str) -> str:
    return f"`{c}`"


def merge_companies(companies: DataFrame, decisions: DataFrame) -> MergeResult:
    cols = _mergeable(companies)
    keyed = companies.filter(F.col(KEY).isNotNull() & (F.col(KEY) != ""))
    groups = (keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"),
                                     F.min("id").alias("_sid"))
              .filter(F.col("_n") >= 2))
    skipped = (decisions.filter(F.col("skip") == F.lit(True))
               .select(F.col("group_key").alias(KEY)).distinct())
    merged = groups.join(skipped, KEY, "left_anti").select(KEY, "_sid")

    # usable decisions: skip false, a known column, a choice that is a member
    usable = (decisions.filter(~F.coalesce(F.col("skip"), F.lit(False))
                               & F.col("column_name").isin(cols)
                               & F.col("choice_id").isNotNull())
              .select(F.col("group_key").alias(KEY), "column_name", "choice_id"))
    members = keyed.select(F.col("id").alias("choice_id"), KEY)
    usable = (usable.join(members, ["choice_id", KEY], "left_semi")
              .join(merged.select(KEY), KEY, "left_semi")
              .groupBy(F.col(KEY).alias("_pkey"), "column_name")
              .agg(F.min("choice_id").alias("choice_id")))
    # the chosen member's value for its column, pivoted to one row per group;
    # expressions are SQL strings so building the plan stays cheap
    chosen = usable.join(companies.select(F.col("id").alias("choice_id"), *cols),
                         "choice_id", "inner")
    picks = chosen.groupBy("_pkey").agg(*[
        F.expr(f"max(CASE WHEN column_name = '{c}' THEN named_struct('v', {_q(c)}) END)")
        .alias(f"_d_{c}") for c in cols])

    flagged = companies.join(merged.withColumnRenamed(KEY, "_gkey"),
                             companies[KEY] == F.col("_gkey"), "left")
    kept = flagged.filter("_sid IS NULL OR id = _sid")
    deleted = flagged.filter("_sid IS NOT NULL AND id <> _sid").selectExpr(
        "_gkey AS group_key", "id", "logo", "_sid")
    with_picks = kept.join(picks, F.col("_gkey") == F.col("_pkey"), "left")

    def new_value(c: str) -> str:
        t = companies.schema[c].dataType.simpleString()
        return f"CAST(CASE WHEN _d_{c} IS NOT NULL THEN _d_{c}.v ELSE {_q(c)} END AS {t})"

    table = with_picks.selectExpr(*[
        f"{new_value(c)} AS {_q(c)}" if c in cols else _q(c) for c in companies.columns])
    audit_src = with_picks.filter("_gkey IS NOT NULL").selectExpr(
        "id", "_gkey AS group_key", f"{new_value('logo')} AS _kept_logo",
        "inline(array(" + ", ".join(
            f"named_struct('column', '{c}', 'old', CAST({_q(c)} AS STRING), "
            f"'new', CAST({new_value(c)} AS STRING), "
            f"'chg', NOT ({_q(c)} <=> {new_value(c)}))" for c in cols) + "))")
    value_changes = (audit_src.filter("chg")
                     .select("id", "column", "group_key", "old", "new"))
    kept_logo = audit_src.select("group_key", "_kept_logo").distinct()
    losers = (deleted.join(kept_logo, "group_key", "left")
              .groupBy("group_key", "_sid").agg(
                  F.expr("array_sort(collect_set(CASE WHEN logo IS NOT NULL AND NOT "
                         "(logo <=> _kept_logo) THEN logo END))").alias("_losers"),
                  F.expr("array_sort(collect_list(id))").alias("_ids")))
    logo_rows = losers.selectExpr(
        "_sid AS id", "'logo_losers' AS column", "group_key", "CAST(NULL AS STRING) AS old",
        "array_join(_losers, ' | ') AS new")
    id_rows = losers.selectExpr(
        "_sid AS id", "'deleted_ids' AS column", "group_key", "CAST(NULL AS STRING) AS old",
        "array_join(transform(_ids, x -> CAST(x AS STRING)), ',') AS new")
    changes = value_changes.unionByName(logo_rows).unionByName(id_rows)
    metrics = (count_metric(companies, "rows_read")
               .unionByName(sum_metric(groups, F.col("_n"), "duplicate_rows"))
               .unionByName(count_metric(groups, "duplicate_groups"))
               .unionByName(count_metric(merged, "groups_merged"))
               .unionByName(count_metric(deleted, "rows_deleted")))
    gone = deleted.select("group_key", "id", F.col("_sid").alias("survivor_id"))
    return MergeResult(table, gone, changes, metrics)


def moved_to_survivors(rows: DataFrame, deleted: DataFrame, company_id: str) -> DataFrame:
    """``rows`` of another table with the ids of deleted companies replaced by those of the
    companies that survive them, each distinct row once."""
    gone = deleted.select(F.col("id").alias("_gone"), "survivor_id")
    moved = F.coalesce("survivor_id", company_id).alias(company_id)
    return rows.join(gone, F.col(company_id) == F.col("_gone"), "left").select(
        *[moved if c == company_id else c for c in rows.columns]).distinct()


@dataclass
class FullMergeResult:
    companies: DataFrame
    company_services: DataFrame
    company_industry: DataFrame


def merge_with_services(companies: DataFrame, decisions: DataFrame, services: DataFrame,
                        industries: DataFrame) -> FullMergeResult:
    """Duplicate companies merged, their services and industries passed on to the survivors."""
    merged = merge_companies(companies, decisions)
    return FullMergeResult(merged.table,
                           moved_to_survivors(services, merged.deleted, "companyservicetype_id"),
                           moved_to_survivors(industries, merged.deleted, "company_id"))


def run_merge_with_services(spark: SparkSession, folder: str) -> DataFrame:
    return merge_with_services(*[read_table(spark, folder, t) for t in (
        "companies", "merge_decisions", "company_services", "company_industry")]).company_services


def run_merge_companies(spark: SparkSession, folder: str) -> DataFrame:
    return merge_companies(read_table(spark, folder, "companies"),
                           read_table(spark, folder, "merge_decisions")).table


def run_merge_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return merge_companies(read_table(spark, folder, "companies"),
                           read_table(spark, folder, "merge_decisions")).changes


# ------------------------------------------------------------- SQL statements

_ALL = [f.name for f in schemas.COMPANIES.fields]
_MERGEABLE = [c for c in _ALL if c not in IMMUTABLE]

_MERGE_BASE = """
WITH keyed AS (SELECT * FROM companies WHERE yelp_url IS NOT NULL AND yelp_url <> ''),
g AS (SELECT yelp_url, min(id) AS sid FROM keyed GROUP BY yelp_url HAVING count(*) >= 2),
mg AS (SELECT * FROM g WHERE yelp_url NOT IN
       (SELECT group_key FROM merge_decisions WHERE skip)),
d AS (SELECT d.group_key, d.column_name, min(d.choice_id) AS cid
      FROM merge_decisions d JOIN keyed k ON k.id = d.choice_id AND k.yelp_url = d.group_key
      WHERE NOT d.skip AND d.group_key IN (SELECT yelp_url FROM mg)
      GROUP BY d.group_key, d.column_name),
dv AS (SELECT d.group_key, d.column_name, c.* FROM d JOIN companies c ON c.id = d.cid),
surv AS (
  SELECT c.id AS sid, mg.yelp_url AS gk, {picked}
  FROM companies c JOIN mg ON c.id = mg.sid)
"""


def _picked() -> str:
    out = []
    for c in _MERGEABLE:
        out.append(
            f"CASE WHEN EXISTS (SELECT 1 FROM dv WHERE dv.group_key = mg.yelp_url "
            f"AND dv.column_name = '{c}') THEN (SELECT dv.{c} FROM dv WHERE dv.group_key = "
            f"mg.yelp_url AND dv.column_name = '{c}') ELSE c.{c} END AS {c}")
    return ", ".join(out)


MERGE_COMPANIES_SQL = _MERGE_BASE.format(picked=_picked()) + f"""
SELECT {", ".join(f"CASE WHEN s.sid IS NOT NULL THEN s.{c} ELSE c.{c} END AS {c}"
                  if c in _MERGEABLE else f"c.{c}" for c in _ALL)}
FROM companies c LEFT JOIN surv s ON c.id = s.sid
LEFT JOIN mg ON c.yelp_url = mg.yelp_url
WHERE mg.sid IS NULL OR c.id = mg.sid
"""

MERGE_CHANGE_LOG_SQL = _MERGE_BASE.format(picked=_picked()) + f"""
, vals AS (
  {" UNION ALL ".join(
      f"SELECT s.sid AS id, '{c}' AS col, s.gk, CAST(c.{c} AS VARCHAR) AS old, "
      f"CAST(s.{c} AS VARCHAR) AS new, c.{c} IS DISTINCT FROM s.{c} AS chg "
      f"FROM surv s JOIN companies c ON c.id = s.sid" for c in _MERGEABLE)}),
del AS (SELECT mg.sid, mg.yelp_url AS gk, c.id, c.logo FROM mg
        JOIN companies c ON c.yelp_url = mg.yelp_url AND c.id <> mg.sid)
SELECT id, col AS "column", gk AS group_key, old, new FROM vals WHERE chg
UNION ALL
SELECT d.sid, 'logo_losers', d.gk, NULL,
       coalesce(string_agg(DISTINCT d.logo, ' | ' ORDER BY d.logo)
                FILTER (WHERE d.logo IS NOT NULL AND d.logo IS DISTINCT FROM s.logo), '')
FROM del d JOIN surv s ON s.sid = d.sid GROUP BY d.sid, d.gk
UNION ALL
SELECT sid, 'deleted_ids', gk, NULL, string_agg(CAST(id AS VARCHAR), ',' ORDER BY id)
FROM del GROUP BY sid, gk
"""


# ------------------------------------------------------------- review sheet

def merge_review_sheet(companies: DataFrame, decisions: DataFrame) -> DataFrame:
    """What a person decides before a merge: for every duplicate group (not
    skipped) and every column whose members differ, one row per member with
    its value as text, whether it is the survivor, and the choice already
    recorded for that column (NULL when none is usable yet). Filling the
    decision table from this sheet and running ``merge_companies`` applies
    the merge."""
    cols = _mergeable(companies)
    keyed = companies.filter(F.col(KEY).isNotNull() & (F.col(KEY) != ""))
    groups = (keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_sid"))
              .filter(F.col("_n") >= 2))
    skipped = (decisions.filter(F.col("skip") == F.lit(True))
               .select(F.col("group_key").alias(KEY)).distinct())
    merged = groups.join(skipped, KEY, "left_anti").select(KEY, "_sid")
    members = keyed.join(merged, KEY, "inner")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in cols])
    long = members.select(F.col(KEY).alias("group_key"), "id", "_sid",
                          F.explode(cells).alias("cell")) \
        .select("group_key", "id", "_sid", "cell.column_name", "cell.value")
    marker = F.coalesce(F.col("value"), F.lit("\u0000NULL"))
    differing = (long.groupBy("group_key", "column_name")
                 .agg(F.count_distinct(marker).alias("_nv")).filter(F.col("_nv") > 1)
                 .select("group_key", "column_name"))
    member_ids = keyed.select(F.col("id").alias("choice_id"), F.col(KEY).alias("group_key"))
    usable = (decisions.filter(~F.coalesce(F.col("skip"), F.lit(False))
                               & F.col("choice_id").isNotNull())
              .join(member_ids, ["choice_id", "group_key"], "left_semi")
              .groupBy("group_key", "column_name")
              .agg(F.min("choice_id").alias("decided_choice")))
    return (long.join(differing, ["group_key", "column_name"], "inner")
            .join(usable, ["group_key", "column_name"], "left")
            .select("group_key", "column_name", "id", "value",
                    (F.col("id") == F.col("_sid")).alias("is_survivor"), "decided_choice"))


def run_interactive_merge_review(spark: SparkSession, folder: str) -> DataFrame:
    return merge_review_sheet(read_table(spark, folder, "companies"),
                              read_table(spark, folder, "merge_decisions"))

MERGED_SERVICES_SQL = _MERGE_BASE.format(picked=_picked()) + """
SELECT DISTINCT coalesce(mg.sid, s.companyservicetype_id) AS companyservicetype_id, s.servicetype_id
FROM company_services s LEFT JOIN companies c ON c.id = s.companyservicetype_id
LEFT JOIN mg ON mg.yelp_url = c.yelp_url
"""
