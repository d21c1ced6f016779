"""Extract profile fields from crawled pages as they stream in.

Pages that are not complete, successful profile fetches go to a quarantine
table per batch. Good pages are parsed inside the micro-batch and the
batch's freshest fetch per URL is appended to one profile table, so a batch
writes only its own rows; the answer is the freshest row per URL of that
table. A re-run batch appends equal rows, which cannot change the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.operators import extract as X
from listwright.operators.keys import latest_per_key
from listwright.plans.pages import quarantine_reason
from listwright.session import checkpoint_root
from listwright.streaming.common import (
    BatchLog, fresh_state_dir, run_available, stored_rows, stream_table,
)

OUT = ["url", "page_id", "fetched_at"] + [f.name for f in X.PROFILE_SCHEMA.fields]


def stream_profile_extract(spark: SparkSession, pages_stream: DataFrame,
                           state_dir: str) -> DataFrame:
    checkpoint_root(spark)
    log = BatchLog(spark, state_dir)
    profiles_path = f"{state_dir.rstrip('/')}/profiles"

    def handle(batch: DataFrame, batch_id: int) -> None:
        reason = F.when(F.col("page_type") != "profile", F.lit("page_type")) \
            .otherwise(quarantine_reason())
        tagged = batch.withColumn("_reason", reason)
        bad = tagged.filter(F.col("_reason").isNotNull()).select(
            "page_id", "url", "page_type", "http_status", F.col("_reason").alias("reason"))
        qpath = log.new_path("quarantine", batch_id)
        bad.write.parquet(qpath)
        log.record(batch_id, "quarantine", qpath)
        good = tagged.filter(F.col("_reason").isNull())
        fields = X.extract_profiles(good).select(*OUT)
        (latest_per_key(fields, "url", ["fetched_at", "page_id"])
         .write.mode("append").parquet(profiles_path))

    run_available(pages_stream, handle, f"{state_dir.rstrip('/')}/_checkpoint")
    schema = ", ".join(["url string", "page_id bigint", "fetched_at timestamp"]
                       + [f"{f.name} {f.dataType.simpleString()}" for f in X.PROFILE_SCHEMA.fields])
    stored = stored_rows(spark, profiles_path, schema)
    return latest_per_key(stored.select(*OUT), "url", ["fetched_at", "page_id"])


def run_stream_profile_extract(spark: SparkSession, folder: str) -> DataFrame:
    return stream_profile_extract(spark, stream_table(spark, folder, "crawl_pages"),
                                  fresh_state_dir(spark, "stream_profile_extract"))
