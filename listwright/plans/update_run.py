"""Bring the published companies up to date in one run.

Ratings, accreditation and place ids all come from the store document with the company's
profile URL. One pass over the store reduces it to a row per URL with all three, so the
companies are joined once instead of three times, and then merged where they are
duplicates, with decisions choosing among the updated values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions import lookup
from listwright.plans.merge import merge_companies
from listwright.plans.sync import PLACE_MARKERS, fill_ratings, flag_accredited, sync_place_ids
from listwright.session import saved
from listwright.sources.tables import read_table

UPDATED = ["bbb_rating", "is_accredited", "google_place_id"]


@dataclass
class UpdateRunResult:
    table: DataFrame
    changes: DataFrame
    deleted: DataFrame
    rating_report: DataFrame
    accreditation_report: DataFrame
    absent_urls: DataFrame


def store_values(pros: DataFrame) -> DataFrame:
    """(bbb_url, rating, accredited, place_id): what the store says about a profile URL. The
    rating and the place id are those of the first document that has a say in them."""
    live = F.coalesce(F.col("in_production"), F.lit(False))
    rating = lookup.grade_number("bbb_rating")
    place = F.min_by(F.struct("google_id"), "_id")["google_id"]
    return (pros.filter("bbb_url IS NOT NULL").groupBy("bbb_url").agg(
        F.min_by(rating, F.when(live & rating.isNotNull(), F.col("_id"))).alias("rating"),
        F.max(live & F.coalesce(F.col("is_accredited"), F.lit(False))).alias("accredited"),
        place.alias("place_id"))
        .withColumn("place_id", F.when(~F.col("place_id").isin(PLACE_MARKERS), F.col("place_id"))))


def update_companies(pros: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new companies, changes as id, column, old, new) after the three updates."""
    known = store_values(pros).select(F.col("bbb_url").alias("_url"), F.struct(
        "rating", "accredited", "place_id").alias("_store"))
    joined = companies.join(known, F.col("bbb_url") == F.col("_url"), "left")
    store = F.col("_store")
    new = {"bbb_rating": F.coalesce("bbb_rating", store["rating"]),
           "is_accredited": F.when(store["accredited"], True).otherwise(F.col("is_accredited")),
           "google_place_id": F.when(store.isNotNull(), store["place_id"]).otherwise(F.col("google_place_id"))}
    both = saved(joined.select(*companies.columns, F.struct(*[v.alias(c) for c, v in new.items()]).alias("_new")),
                 "updated-companies")
    changes = both.select("id", F.inline(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(c).cast("string").alias("old"),
        F.col("_new")[c].cast("string").alias("new")) for c in UPDATED]))).filter("NOT old <=> new")
    return both.select(*[F.col("_new")[c].alias(c) if c in new else F.col(c) for c in companies.columns]), changes


def company_update_run(pros: DataFrame, companies: DataFrame, decisions: DataFrame) -> UpdateRunResult:
    updated, changes = update_companies(pros, companies)
    merged = merge_companies(updated, decisions)
    values = merged.changes.filter(~F.col("column").isin("logo_losers", "deleted_ids"))
    return UpdateRunResult(
        merged.table, changes.unionByName(values.select("id", "column", "old", "new")), merged.deleted,
        fill_ratings(pros, companies).report, flag_accredited(pros, companies).report,
        sync_place_ids(pros, companies).report)


def run_company_update_run(spark: SparkSession, folder: str) -> DataFrame:
    return company_update_run(*[read_table(spark, folder, t) for t in (
        "pros", "companies", "merge_decisions")]).table
