"""Apply the item flow to the pros as a stream of micro-batches.

The per-field winners of the item flow (latest ``emitted_at``/``patch_id``
among the items holding the field) are a streaming aggregation whose state
lives in the state store, so late rows only win where they are latest and
re-delivered rows change nothing. Each micro-batch receives the current
winners of the URLs it touched and applies them to the previous batch's pros
snapshot: untouched URLs already carry their winners, so the result equals
patching the original pros with every item so far. Every batch writes a new
pros snapshot named by its batch id.

The state keeps the winners as ``fold_patches`` lays them out. Spark refuses to
continue a state folder with another layout, left by an earlier version. Start
again in a new folder then: all items are read anew and give the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwright.operators.patch import apply_patches, fold_patches
from listwright.session import checkpoint_root
from listwright.sources.tables import read_table
from listwright.streaming.common import BatchLog, fresh_state_dir, run_available, stream_table


def stream_patch_upsert(spark: SparkSession, pros: DataFrame, patches_stream: DataFrame,
                        state_dir: str) -> DataFrame:
    """Run the stream over all available patches; return the last snapshot."""
    checkpoint_root(spark)
    log = BatchLog(spark, state_dir)

    def handle(touched: DataFrame, batch_id: int) -> None:
        prev = log.path_before("pros", batch_id)
        base = spark.read.schema(pros.schema).parquet(prev) if prev is not None else pros
        snap = apply_patches(base, None, folded=touched).table
        path = log.new_path("pros", batch_id)
        snap.write.parquet(path)
        log.record(batch_id, "pros", path)

    run_available(fold_patches(patches_stream), handle,
                  f"{state_dir.rstrip('/')}/_checkpoint", output_mode="update")
    last = log.latest("pros")
    return spark.read.schema(pros.schema).parquet(last) if last else pros


def run_stream_patch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return stream_patch_upsert(spark, read_table(spark, folder, "pros"),
                               stream_table(spark, folder, "pro_patches"),
                               fresh_state_dir(spark, "stream_patch_upsert"))
