"""Table mutations that return the whole new table.

Snapshots are immutable: each function returns the new DataFrame (and, where
useful, an audit DataFrame); callers write it to a new path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_column(target: DataFrame, updates: DataFrame, key: str, column: str,
               value: str = "value", only_if_null: bool = False) -> DataFrame:
    """Set ``column`` of every target row whose ``key`` matches an update.

    ``updates`` holds one row per key (``key``, ``value``); NULL values do
    overwrite, so the match is tested with a flag rather than coalesce. With
    ``only_if_null`` only rows whose current value is NULL change.
    """
    upd = updates.select(F.col(key).alias("_k"), F.col(value).alias("_v"),
                         F.lit(True).alias("_hit"))
    joined = target.join(upd, target[key] == upd["_k"], "left")
    cond = F.col("_hit").isNotNull()
    if only_if_null:
        cond = cond & F.col(column).isNull()
    new = F.when(cond, F.col("_v")).otherwise(F.col(column))
    return joined.select(*[
        new.cast(target.schema[c].dataType).alias(c) if c == column else F.col(c)
        for c in target.columns])


def flag_matches(target: DataFrame, keys: DataFrame, key: str, column: str,
                 value: Column) -> DataFrame:
    """Set ``column`` to a constant on every target row whose key is in ``keys``."""
    k = keys.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    k = k.withColumn("_hit", F.lit(True))
    joined = target.join(k, target[key] == k["_k"], "left")
    new = F.when(F.col("_hit").isNotNull(), value).otherwise(F.col(column))
    return joined.select(*[
        new.cast(target.schema[c].dataType).alias(c) if c == column else F.col(c)
        for c in target.columns])
