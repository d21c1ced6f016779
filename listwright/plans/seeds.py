"""Crawl seeds: clean-up and search-URL expansion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions import text, urls
from listwright.operators.metrics import count_metric
from listwright.sources.tables import read_table


@dataclass
class SeedResult:
    seeds: DataFrame
    rejects: DataFrame
    metrics: DataFrame


def clean_seeds(seeds: DataFrame) -> SeedResult:
    """Trimmed, usable, distinct (zip_code, category) pairs; the unusable
    rows go to ``rejects``; ``metrics`` holds (metric, value) rows for the
    rows read and the seeds kept."""
    trimmed = seeds.select(text.strip_ws("zip_code").alias("zip_code"),
                           text.strip_ws("category").alias("category"))
    usable = (F.col("zip_code").isNotNull() & (F.col("zip_code") != "")
              & F.col("category").isNotNull() & (F.col("category") != ""))
    kept = trimmed.filter(usable).distinct()
    rejects = trimmed.filter(~usable).withColumn(
        "reason", F.when(F.col("zip_code").isNull() | (F.col("zip_code") == ""),
                         F.lit("no_zip")).otherwise(F.lit("no_category")))
    metrics = count_metric(seeds, "seeds_read").unionByName(count_metric(kept, "seeds_kept"))
    return SeedResult(kept, rejects, metrics)


def search_urls(seeds: DataFrame, pages=(1, 2)) -> DataFrame:
    """(zip_code, category, page, url) for every seed and page number."""
    page = F.explode(F.array(*[F.lit(p) for p in pages])).alias("page")
    return (seeds.select("zip_code", "category", page)
            .withColumn("url", urls.search_url("zip_code", "category", "page")))


def run_clean_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return clean_seeds(read_table(spark, folder, "seeds")).seeds


def run_search_urls(spark: SparkSession, folder: str) -> DataFrame:
    return search_urls(clean_seeds(read_table(spark, folder, "seeds")).seeds)


_TRIM = r"regexp_replace({x}, '^[\t\n\x0B\f\r\x1C-\x1F ]+|[\t\n\x0B\f\r\x1C-\x1F ]+$', '', 'g')"

CLEAN_SEEDS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_TRIM.format(x='zip_code')} AS zip_code, {_TRIM.format(x='category')} AS category
  FROM seeds)
WHERE zip_code IS NOT NULL AND zip_code <> '' AND category IS NOT NULL AND category <> ''
"""
