"""Run counters as (metric, value) rows, returned next to a job's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_metric(df: DataFrame, name: str) -> DataFrame:
    """One (metric, value) row: the row count of ``df`` under ``name``."""
    return df.agg(F.lit(name).alias("metric"), F.count(F.lit(1)).alias("value"))


def sum_metric(df: DataFrame, value: Column, name: str) -> DataFrame:
    """One (metric, value) row: the sum of ``value`` over ``df`` (0 when empty)."""
    return df.agg(F.lit(name).alias("metric"),
                  F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("value"))
