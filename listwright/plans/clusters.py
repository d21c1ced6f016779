"""Records of the same business across the document store and the published companies.

Records that share a profile URL, a review-site URL or a place id are linked. Each
shared value is a node of its own, so a value held by n records costs n links, not
n times n; connected components over these links are the businesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.operators.components import connected_components
from listwright.sources.tables import read_table

#: Values that stand for a missing key.
NO_KEY = ["", "None", "NoMatch", "NoPhoneMatch", "NoAddressMatch"]
KEYS = ["bbb_url", "yelp_url", "place_id"]
#: Values that stand for a missing field.
NO_VALUE = ["", "None", "NoMatch", "nan"]
ADDRESS = ["address_line_1", "city", "state", "zip_code"]


def records(pros: DataFrame, companies: DataFrame) -> DataFrame:
    """Both tables under the same column names; ``record`` names a row's kind and id."""
    shared = ["bbb_url", "yelp_url", *ADDRESS, "phone_no", "updated_at"]
    return pros.select(
        F.concat(F.lit("pro:"), "_id").alias("record"), F.col("google_id").alias("place_id"),
        F.col("company_name").alias("name"), F.col("pro_url").alias("website"), *shared).unionByName(
        companies.select(F.concat(F.lit("company:"), F.col("id").cast("string")).alias("record"),
                         F.col("google_place_id").alias("place_id"), "name", "website", *shared))


def clusters(rows: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """(record, business): the smallest record name among all that are linked, directly or
    through others, by an equal value in one of the ``keys``."""
    # Value nodes begin with '~', behind every record name, so a record is always smallest.
    nodes = F.array_compact(F.array(*[F.when(~F.col(k).isin(NO_KEY), F.concat(F.lit(f"~{k}:"), k))
                                      for k in keys]))
    found = connected_components(rows.select("record", F.explode(nodes).alias("held")), "record", "held")
    return rows.select("record").join(
        found.select(F.col("node").alias("record"), "component"), "record", "left").select(
        "record", F.coalesce("component", "record").alias("business"))


def business_clusters(pros: DataFrame, companies: DataFrame) -> DataFrame:
    """(record, business, n) for every record; ``n`` counts the records of its business."""
    found = clusters(records(pros, companies))
    sizes = found.groupBy("business").agg(F.count("*").alias("n"))
    return found.join(sizes, "business").select("record", "business", "n")


def golden_records(pros: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per business. Name, phone and website come from the newest record that has
    one; the address from the record with most of its four parts, the newest among equals.
    Records of the same time go by name, and a NULL time is oldest."""
    rows = records(pros, companies)
    rows = rows.join(clusters(rows), "record")
    rows = rows.select("record", "business", "updated_at", *[
        F.when(~F.col(c).isin(NO_VALUE), F.col(c)).alias(c)
        for c in ("name", "phone_no", "website", *ADDRESS)])
    age = F.coalesce(-F.unix_micros(F.col("updated_at").cast("timestamp")), F.lit((1 << 63) - 1))
    newest = F.struct(age.alias("age"), "record")
    parts = sum(F.col(c).isNotNull().cast("int") for c in ADDRESS)
    best = rows.groupBy("business").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in ("name", "phone_no", "website")],
        F.min_by(F.struct(*ADDRESS), F.struct((-parts).alias("parts"), age.alias("age"), "record"))
        .alias("address"),
        F.count_if(F.col("record").startswith("pro:")).alias("n_pros"),
        F.count_if(F.col("record").startswith("company:")).alias("n_companies"))
    return best.select("business", "name", "phone_no", "website",
                       *[F.col("address")[c].alias(c) for c in ADDRESS], "n_pros", "n_companies")


def _of_both(job):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return job(read_table(spark, folder, "pros"), read_table(spark, folder, "companies"))
    return run


run_business_clusters = _of_both(business_clusters)
run_golden_records = _of_both(golden_records)
