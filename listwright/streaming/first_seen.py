"""Pass on only the first item seen for each profile URL.

"First" is by event time: the smallest ``emitted_at`` (then ``patch_id``), so an item
that arrives late but was emitted earliest still wins. A micro-batch is reduced to its own
first item per URL and compared with the items passed on before; only items of new URLs,
and earlier items of known ones, are passed on. What was passed on is the memory of the
stream: a restart finds it again, and a batch that is run twice passes nothing on the
second time. With ``allowed_lateness`` a URL is forgotten when that much event time has
gone by since its item, and repeated deliveries are dropped by the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.session import checkpoint_root
from listwright.streaming.common import (
    fresh_state_dir, run_available, stored_rows, stream_table,
)

OUT = ["bbb_url", "patch_id", "emitted_at", "source"]
CHANGES = "bbb_url string, patch_id bigint, emitted_at timestamp, source string"


def first_per_url(items: DataFrame) -> DataFrame:
    """Earliest item per URL by (emitted_at, patch_id)."""
    row = F.struct("patch_id", "emitted_at", "source")
    order = F.struct("emitted_at", "patch_id")
    return (items.filter(F.col("bbb_url").isNotNull()).groupBy("bbb_url")
            .agg(F.min_by(row, order).alias("r"))
            .select("bbb_url", "r.patch_id", "r.emitted_at", "r.source"))


def stream_first_seen(spark: SparkSession, patches_stream: DataFrame, state_dir: str,
                      allowed_lateness: str | None = None) -> DataFrame:
    checkpoint_root(spark)
    root = state_dir.rstrip("/")
    changes_path = f"{root}/changes"
    items = patches_stream.filter(F.col("bbb_url").isNotNull()).select(*OUT)
    if allowed_lateness:
        items = (items.withWatermark("emitted_at", allowed_lateness)
                 .dropDuplicatesWithinWatermark(["patch_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_per_url(batch).persist()
        known = stored_rows(spark, changes_path, CHANGES)
        if allowed_lateness:
            latest = known.agg(F.max("emitted_at")).first()[0]
            known = known.filter(F.col("emitted_at") >= F.lit(latest) - F.expr(
                f"INTERVAL {allowed_lateness}")) if latest else known
        seen = known.groupBy(F.col("bbb_url").alias("_url")).agg(
            F.min(F.struct("emitted_at", "patch_id")).alias("_seen"))
        unseen = first.join(seen, F.col("bbb_url") == F.col("_url"), "left").filter(
            F.col("_seen").isNull() | (F.struct("emitted_at", "patch_id") < F.col("_seen")))
        unseen.select(*OUT).write.mode("append").parquet(changes_path)
        first.unpersist()

    run_available(items, handle, f"{root}/_checkpoint")
    return first_per_url(stored_rows(spark, changes_path, CHANGES))


def run_stream_first_seen_urls(spark: SparkSession, folder: str) -> DataFrame:
    return stream_first_seen(spark, stream_table(spark, folder, "pro_patches"),
                             fresh_state_dir(spark, "stream_first_seen_urls"))


FIRST_SEEN_SQL = """
SELECT bbb_url, patch_id, emitted_at, source FROM pro_patches WHERE bbb_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bbb_url ORDER BY emitted_at, patch_id) = 1
"""
