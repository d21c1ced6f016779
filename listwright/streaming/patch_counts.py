"""Count crawl items per UTC day and source as they stream in.

Two streaming queries read the same item files, each with its own
checkpoint. One drops re-delivered items with the stream's de-duplication
state on ``patch_id`` and adds each batch's counts to a small (day, source)
count table. The other keeps only the first (day, source, bbb_url) it sees
(copies of an item share all three) and adds the number of new keys per
(day, source). The growing state (seen patch ids, seen keys) lives in the
state store; every batch writes only the small count tables, and a late
item is added to its day whatever its delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.session import checkpoint_root
from listwright.streaming.common import (
    BatchLog, fresh_state_dir, run_available, stream_table, utc_day,
)


def _add_counts(spark: SparkSession, log: BatchLog, name: str, batch_id: int,
                counts: DataFrame) -> None:
    """Add ``counts`` (day, source, sums) to the previous table ``name``."""
    measures = [c for c in counts.columns if c not in ("day", "source")]
    prev = log.path_before(name, batch_id)
    if prev is not None:
        counts = (spark.read.parquet(prev).unionByName(counts).groupBy("day", "source")
                  .agg(*[F.sum(c).alias(c) for c in measures]))
    path = log.new_path(name, batch_id)
    counts.write.parquet(path)
    log.record(batch_id, name, path)


def stream_patch_counts(spark: SparkSession, patches_stream: DataFrame,
                        state_dir: str) -> DataFrame:
    checkpoint_root(spark)
    root = state_dir.rstrip("/")
    log = BatchLog(spark, state_dir)
    items = patches_stream.select("patch_id", utc_day("emitted_at").alias("day"), "source",
                                  "bbb_url")

    def count_items(batch: DataFrame, batch_id: int) -> None:
        _add_counts(spark, log, "counts", batch_id, batch.groupBy("day", "source").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("bbb_url").isNull().cast("long")).alias("n_null_key")))

    def count_new_keys(batch: DataFrame, batch_id: int) -> None:
        _add_counts(spark, log, "key_counts", batch_id, batch.groupBy("day", "source").agg(
            F.count(F.lit(1)).alias("n_keys")))

    run_available(items.dropDuplicates(["patch_id"]), count_items, f"{root}/_checkpoint")
    new_keys = (items.filter(F.col("bbb_url").isNotNull())
                .select("day", "source", "bbb_url").dropDuplicates())
    run_available(new_keys, count_new_keys, f"{root}/_checkpoint_keys")
    c, k = log.latest("counts"), log.latest("key_counts")
    if c is None:
        return spark.createDataFrame(
            [], "day date, source string, n bigint, n_keys bigint, n_null_key bigint")
    counts = spark.read.parquet(c)
    if k is not None:
        counts = counts.join(spark.read.parquet(k), ["day", "source"], "left")
    else:
        counts = counts.withColumn("n_keys", F.lit(None).cast("bigint"))
    return counts.select("day", "source", F.col("n").cast("bigint"),
                         F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
                         F.col("n_null_key").cast("bigint"))


def run_stream_patch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stream_patch_counts(spark, stream_table(spark, folder, "pro_patches"),
                               fresh_state_dir(spark, "stream_patch_counts"))


PATCH_COUNTS_SQL = """
SELECT CAST(emitted_at AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS n,
       count(DISTINCT bbb_url) AS n_keys, count(*) FILTER (WHERE bbb_url IS NULL) AS n_null_key
FROM (SELECT DISTINCT ON (patch_id) * FROM pro_patches)
GROUP BY 1, 2
"""
