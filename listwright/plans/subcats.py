"""Service links: recover published pros from a run log, bridge their subcategories.

The run log of an earlier publish job names uploaded documents by id and,
where an insert failed, by company name. Those pros get one bridge row per
(company, service type), all or nothing per pro. The service-type lookup is
broadcast after a check of its size; everything else is keyed joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions import text
from listwright.operators.joins import broadcast_if_small
from listwright.sources.tables import read_table

# One white-space character, as the log writer emitted it.
_WS1 = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]"
ID_PATTERN = f"pro_mongo_id{_WS1}:{_WS1}"
NAME_PATTERN = f"'name':{_WS1}'(.*?)'"


def parse_load_log(log: DataFrame) -> DataFrame:
    """(line_no, kind, value): uploaded ids ('id') and company names ('name').

    The id test comes first: its value is the text between the first and
    second ':' of the line, trimmed. Otherwise the first "'name': '...'"
    match gives the shortest quoted text."""
    v = F.col("value")
    is_id = v.rlike(ID_PATTERN)
    is_name = v.rlike(NAME_PATTERN)
    id_val = text.strip_ws(F.get(F.split(v, ":", -1), 1))
    name_val = F.regexp_extract(v, NAME_PATTERN, 1)
    return (log.select("line_no",
                       F.when(is_id, F.lit("id")).when(is_name, F.lit("name")).alias("kind"),
                       F.when(is_id, id_val).when(is_name, name_val).alias("value"))
            .filter(F.col("kind").isNotNull()))


def run_load_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_load_log(read_table(spark, folder, "load_log"))


@dataclass
class LinkResult:
    links: DataFrame
    rejects: DataFrame


def service_lookup(service_types: DataFrame) -> DataFrame:
    """(key, servicetype_id): the largest id wins for a shared key."""
    return (service_types.select(text.service_key("name").alias("key"), "id")
            .groupBy("key").agg(F.max("id").alias("servicetype_id")))


def offered_services(pros: DataFrame, companies: DataFrame,
                     service_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((_id, company_id, servicetype_id), (_id, reason)): the services that each pro offers,
    all or none, and why a pro gets none. ``companies`` needs ``id`` and ``bbb_url``; exactly
    one of them must hold the pro's URL."""
    per_url = (companies.filter(F.col("bbb_url").isNotNull()).groupBy("bbb_url")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("company_id")))
    with_company = pros.select("_id", "bbb_url", "subcats").join(per_url, "bbb_url", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    offers = F.coalesce(F.size("subcats"), F.lit(0)) > 0
    items = (with_company.filter(n == 1)
             .select("_id", "company_id", F.explode(F.array_distinct("subcats")).alias("key"))
             .join(broadcast_if_small(service_lookup(service_types)), "key", "left"))
    unknown = items.filter("servicetype_id IS NULL").select("_id").distinct()
    rejects = with_company.filter((n != 1) | ~offers).select(
        "_id", F.when(n == 0, "no_company").when(n > 1, "several_companies").otherwise("no_subcats")
        .alias("reason")).unionByName(unknown.withColumn("reason", F.lit("unknown_subcat")))
    return items.join(unknown, "_id", "left_anti").select("_id", "company_id", "servicetype_id"), rejects


def link_subcategories(load_log: DataFrame, pros: DataFrame, companies: DataFrame,
                       service_types: DataFrame, company_services: DataFrame) -> LinkResult:
    parsed = parse_load_log(load_log)
    by_id = (parsed.filter(F.col("kind") == "id").select(F.col("value").alias("_id"))
             .join(pros.select("_id"), "_id", "left_semi"))
    names = parsed.filter(F.col("kind") == "name").select(F.col("value").alias("company_name"))
    by_name = (pros.join(names.distinct(), "company_name", "left_semi")
               .groupBy("company_name").agg(F.min("_id").alias("_id")).select("_id"))
    chosen = by_id.unionByName(by_name).distinct()
    offered, rejects = offered_services(pros.join(chosen, "_id", "left_semi"), companies,
                                        service_types)
    pairs = offered.select(F.col("company_id").alias("companyservicetype_id"),
                           "servicetype_id").distinct()
    existing = company_services.select("companyservicetype_id", "servicetype_id").distinct()
    links = pairs.join(existing, ["companyservicetype_id", "servicetype_id"], "left_anti")
    return LinkResult(links, rejects)


def run_link_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    return link_subcategories(*[read_table(spark, folder, t) for t in
                                ["load_log", "pros", "companies", "service_types",
                                 "company_services"]]).links


_WS1_SQL = r"[\t\n\x0B\f\r\x1C-\x1F ]"
LOAD_LOG_PARSE_SQL = f"""
SELECT line_no, kind, value FROM (
  SELECT line_no,
    CASE WHEN regexp_matches(value, 'pro_mongo_id{_WS1_SQL}:{_WS1_SQL}') THEN 'id'
         WHEN regexp_matches(value, '''name'':{_WS1_SQL}''(.*?)''') THEN 'name' END AS kind,
    CASE WHEN regexp_matches(value, 'pro_mongo_id{_WS1_SQL}:{_WS1_SQL}')
           THEN regexp_replace(string_split(value, ':')[2],
                '^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]+$', '', 'g')
         ELSE regexp_extract(value, '''name'':{_WS1_SQL}''(.*?)''', 1) END AS value
  FROM load_log)
WHERE kind IS NOT NULL
"""
