"""Keyed selection: latest or first row per key, duplicate groups, match counts.

Selections use grouped ``max_by``/``min_by`` rather than a window: the
aggregate runs partially on the map side, so a hot key is reduced to one row
per map task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cs) -> list[str]:
    return [cs] if isinstance(cs, str) else list(cs)


def pick_per_key(df: DataFrame, keys, order: Sequence[Column | str],
                 latest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (``latest``) or smallest
    ``order`` tuple. Rows whose order is NULL are never picked while a
    non-NULL one exists. All columns are kept, in their order."""
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    pick = F.max_by if latest else F.min_by
    row = F.struct(*[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(pick(row, order_struct).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(
        *df.columns)


def latest_per_key(df: DataFrame, keys, order: Sequence[Column | str]) -> DataFrame:
    return pick_per_key(df, keys, order, latest=True)


def first_per_key(df: DataFrame, key: str, order: str,
                  keep_null_keys: bool = True) -> DataFrame:
    """Keep one row per ``key`` value, the smallest ``order``; rows with a
    NULL key are all kept when ``keep_null_keys``."""
    keyed = df.filter(F.col(key).isNotNull())
    picked = pick_per_key(keyed, key, [order], latest=False)
    if keep_null_keys:
        picked = picked.unionByName(df.filter(F.col(key).isNull()))
    return picked


def duplicate_groups(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Keys held by two or more rows: (key, n, min_id). NULL and '' are not keys."""
    return (df.filter(F.col(key).isNotNull() & (F.col(key) != ""))
            .groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                              F.min(id_col).alias("min_id"))
            .filter(F.col("n") >= 2))


def find_duplicates(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Every row whose key is shared: id, key, n and keep (smallest id)."""
    groups = duplicate_groups(df, key, id_col)
    return (df.select(id_col, key).join(groups, key, "inner")
            .select(id_col, key, "n", (F.col(id_col) == F.col("min_id")).alias("keep")))


def match_report(keys: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """For each distinct key of ``keys``: how many ``target`` rows hold it and
    a status 'missing' (0), 'updated' (1) or 'updated_duplicates' (2+)."""
    counts = (target.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("n")))
    k = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (k.join(counts, key, "left")
            .select(key, n.alias("n"))
            .withColumn("status", F.when(F.col("n") == 0, "missing")
                        .when(F.col("n") == 1, "updated")
                        .otherwise("updated_duplicates")))
