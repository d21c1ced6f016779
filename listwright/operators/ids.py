"""Dense, ordered ids without a single-partition window.

The rows are range-partitioned on the order column and sorted within each
partition; each row gets its partition id and its position in the partition.
The per-partition counts (one row per partition, a proven-small table) are
turned into offsets and broadcast back. The ranged frame is checkpointed to
the shared checkpoint folder first, so both passes see the same partitions
and positions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwright.session import checkpoint_root


def dense_rank_in_order(df: DataFrame, order_col: str | list[str], out_col: str,
                        start: int | str = 1, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... following ``order_col`` (one
    column or a list; ascending; ties broken arbitrarily but consistently).
    ``start`` may be a column name holding the same value on every row."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0))
                            .alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    base = F.col(start) if isinstance(start, str) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, (base + F.col("_off") + local).cast("bigint"))
            .drop("_pid", "_mono", "_off"))
