"""Match store documents to review-site listings and to map places.

Both matchers are keyed joins on normalised keys. Candidate tables are
reduced to one row per join key before they meet the documents, so every
join is many-to-one and a popular name or phone cannot multiply rows.

Listing and place tables come from the review site and the map service;
the jobs take them as DataFrames and never fetch anything themselves. Digits
count in names ("Studio 54") and addresses (house numbers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions.text import phone_key
from listwright.sources.tables import table_path


def _words(c) -> Column:
    """Distinct lower-case runs of letters and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def name_key(c) -> Column:
    """Order-free word key of a business name."""
    words = _words(c)
    return F.when(F.size(words) > 0, F.array_join(F.array_sort(words), " "))


def address_key(line, zip_code) -> Column:
    """House number and street words plus the five-digit zip."""
    words = _words(line)
    z = F.regexp_extract(F.coalesce(zip_code, F.lit("")), "^([0-9]{5})", 1)
    return F.when((F.size(words) > 0) & (z != ""),
                  F.concat_ws("|", F.array_join(F.array_sort(words), " "), z))


def review_site_match(pros: DataFrame, listings: DataFrame) -> DataFrame:
    """(_id, yelp_id, yelp_url): a listing id when name and phone agree,
    'NoPhoneMatch' when only the name agrees, 'NoMatch' otherwise."""
    lk = listings.select("listing_id", "listing_url", name_key("name").alias("nk"),
                         phone_key("phone").alias("pk")).filter(F.col("nk").isNotNull())
    by_name = lk.select("nk").distinct().withColumn("_name_hit", F.lit(True))
    by_both = (lk.filter(F.col("pk").isNotNull()).groupBy("nk", "pk")
               .agg(F.min_by(F.struct("listing_id", "listing_url"), "listing_id").alias("l")))
    p = pros.select("_id", name_key("company_name").alias("nk"),
                    phone_key("phone_no").alias("pk"))
    j = p.join(by_name, "nk", "left").join(by_both, ["nk", "pk"], "left")
    yelp_id = (F.when(F.col("l").isNotNull(), F.col("l.listing_id"))
               .when(F.col("_name_hit").isNotNull(), F.lit("NoPhoneMatch"))
               .otherwise(F.lit("NoMatch")))
    return j.select("_id", yelp_id.alias("yelp_id"), F.col("l.listing_url").alias("yelp_url"))


def place_id_match(pros: DataFrame, places: DataFrame) -> DataFrame:
    """(_id, google_id): a place id when phone and address agree,
    'NoAddressMatch' when only the phone agrees, 'NoPhoneMatch' otherwise."""
    pl = places.select("place_id", phone_key("phone").alias("pk"),
                       address_key("address_line_1", "zip_code").alias("ak")) \
        .filter(F.col("pk").isNotNull())
    by_phone = pl.select("pk").distinct().withColumn("_phone_hit", F.lit(True))
    by_both = (pl.filter(F.col("ak").isNotNull()).groupBy("pk", "ak")
               .agg(F.min("place_id").alias("place")))
    p = pros.select("_id", phone_key("phone_no").alias("pk"),
                    address_key("address_line_1", "zip_code").alias("ak"))
    j = p.join(by_phone, "pk", "left").join(by_both, ["pk", "ak"], "left")
    gid = (F.when(F.col("place").isNotNull(), F.col("place"))
           .when(F.col("_phone_hit").isNotNull(), F.lit("NoAddressMatch"))
           .otherwise(F.lit("NoPhoneMatch")))
    return j.select("_id", gid.alias("google_id"))



def run_review_site_match(spark: SparkSession, folder: str) -> DataFrame:
    listings = spark.read.parquet(table_path(folder, "review_site_listings"))
    return review_site_match(spark.read.parquet(table_path(folder, "pros")),
                             listings.withColumnRenamed("url", "listing_url"))


def run_place_id_match(spark: SparkSession, folder: str) -> DataFrame:
    places = spark.read.parquet(table_path(folder, "map_places"))
    return place_id_match(spark.read.parquet(table_path(folder, "pros")),
                          places.withColumnRenamed("address", "address_line_1"))
