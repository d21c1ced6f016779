"""Make store documents ready to publish: newest crawl items, outside ids, services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.plans.matching import place_id_match, review_site_match
from listwright.plans.patches import apply_item_patches
from listwright.plans.phrases import match_subcategories
from listwright.session import saved
from listwright.sources.tables import read_table, table_path

#: What stands in an id column while no id is known.
NO_ID = ["", "None", "NoMatch", "NoPhoneMatch", "NoAddressMatch"]


def _lacks_id(column: str):
    return F.col(column).isNull() | F.col(column).isin(NO_ID)


def complete_pros(pros: DataFrame, patches: DataFrame, listings: DataFrame, places: DataFrame,
                  corpus: DataFrame, service_types: DataFrame) -> DataFrame:
    """The pros with the crawl items applied and their gaps filled.

    A document without a review-site id or place id takes the match for its patched name,
    phone and address, or the marker that tells why there is none. One without
    subcategories takes the services that its corpus texts name, if there are any. Only
    documents with a gap are matched, and what a document already has stays, so a second
    run changes nothing. No document is added or removed."""
    patched = saved(apply_item_patches(pros, patches).table, "patched-pros")
    reviews = review_site_match(patched.filter(_lacks_id("yelp_id")), listings).select(
        "_id", F.col("yelp_id").alias("_yelp_id"), F.col("yelp_url").alias("_yelp_url"))
    place_ids = place_id_match(patched.filter(_lacks_id("google_id")), places).select(
        "_id", F.col("google_id").alias("_google_id"))
    bare = patched.filter("subcats IS NULL OR size(subcats) = 0").select(
        F.col("_id").alias("mongoid"))
    services = match_subcategories(corpus.join(bare, "mongoid", "left_semi"), service_types) \
        .filter("size(subcats) > 0").select(F.col("mongoid").alias("_id"),
                                            F.col("subcats").alias("_subcats"))
    found = {"yelp_id": "_yelp_id", "yelp_url": "_yelp_url", "google_id": "_google_id",
             "subcats": "_subcats"}
    return (patched.join(reviews, "_id", "left").join(place_ids, "_id", "left")
            .join(services, "_id", "left")
            .select(*[F.coalesce(found[c], c).alias(c) if c in found else c
                      for c in pros.columns]))


def run_complete_pros(spark: SparkSession, folder: str) -> DataFrame:
    listings = spark.read.parquet(table_path(folder, "review_site_listings"))
    places = spark.read.parquet(table_path(folder, "map_places"))
    return complete_pros(
        read_table(spark, folder, "pros"), read_table(spark, folder, "pro_patches"),
        listings.withColumnRenamed("url", "listing_url"),
        places.withColumnRenamed("address", "address_line_1"),
        read_table(spark, folder, "corpus"), read_table(spark, folder, "service_types"))
