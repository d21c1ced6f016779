"""How business profiles changed over time, from the crawl item flow.

A profile's state after an item depends on all items before it, so the items of a profile
are brought together and followed in order. So that a profile that is crawled all the time
isn't followed in one task, its items are cut into days: each day starts from what the days
before left, which takes one row for each day to find out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwright import schemas
from listwright.operators.patch import held_sql
from listwright.session import saved
from listwright.sources.tables import read_table

_TEXTS = [f for f in schemas.PATCH_FIELDS
          if schemas.PRO_PATCHES[f].dataType.simpleString() == "string"]
FIELDS = _TEXTS + [f for f in schemas.PATCH_FIELDS if f not in _TEXTS]

#: Profiles with more than BUSY_ITEMS items are followed day by day, but only the BUSY_URLS
#: busiest, so their list stays small. Any other profile has at most BUSY_ITEMS items or a
#: BUSY_URLS-th of all.
BUSY_ITEMS, BUSY_URLS = 1_000, 10_000


def profile_history(patches: DataFrame) -> DataFrame:
    """One row per profile and span of time in which its values stayed the same.

    Items set the fields they hold, also to NULL, in the order of ``emitted_at``; of
    items with the same time the larger ``patch_id`` comes last. ``valid_to`` is NULL in
    the row that still holds. Items without a URL take no part."""
    # A held value is wrapped in a struct, which tells a held NULL from a field not held.
    # An item without a time sets nothing.
    items = patches.filter("bbb_url IS NOT NULL").select("bbb_url", "emitted_at", "patch_id", *[
        F.expr(f"CASE WHEN emitted_at IS NOT NULL AND {held_sql(patches, f)} "
               f"THEN named_struct('v', `{f}`) END").alias(f) for f in FIELDS])
    busy = _busy_urls(items)
    if busy.isEmpty():
        return _in_one_pass(items)
    return _in_one_pass(items.join(F.broadcast(busy), "bbb_url", "left_anti")).unionByName(
        _day_by_day(items.join(F.broadcast(busy), "bbb_url", "left_semi")))


def _busy_urls(items: DataFrame) -> DataFrame:
    """URLs of the profiles to follow day by day."""
    counts = items.groupBy("bbb_url").count().filter(F.col("count") > BUSY_ITEMS)
    return saved(counts.orderBy(F.desc("count"), "bbb_url").limit(BUSY_URLS).select("bbb_url"),
                 "busy")


def _steps(items: DataFrame) -> DataFrame:
    """What the items of each URL and time set together."""
    return items.groupBy("bbb_url", "emitted_at").agg(*[
        F.expr(f"max_by(`{f}`, CASE WHEN `{f}` IS NOT NULL THEN patch_id END)").alias(f)
        for f in FIELDS])


def _in_one_pass(items: DataFrame) -> DataFrame:
    """History of profiles with few items each. The items are dealt out by URL once, and
    all that follows keeps to that layout."""
    in_order = Window.partitionBy("bbb_url").orderBy("emitted_at")
    states = _steps(items.repartition("bbb_url")).select("bbb_url", "emitted_at", F.struct(*[
        F.last(f, True).over(in_order)["v"].alias(f) for f in FIELDS]).alias("_state"))
    first = F.row_number().over(in_order) == 1
    changes = states.withColumn(
        "_new", first | ~F.col("_state").eqNullSafe(F.lag("_state").over(in_order))).filter("_new")
    return changes.select(
        "bbb_url", F.col("emitted_at").alias("valid_from"),
        F.lead("emitted_at").over(in_order).alias("valid_to"), "_state.*"
    ).filter("valid_from IS NOT NULL")


def _day_by_day(items: DataFrame) -> DataFrame:
    """History of profiles with many items each, spread over tasks by day."""
    steps = saved(_steps(items).withColumn("_day", F.to_date("emitted_at")), "steps")
    days = steps.groupBy("bbb_url", "_day").agg(*[
        F.expr(f"max_by(`{f}`, CASE WHEN `{f}` IS NOT NULL THEN emitted_at END)").alias(f)
        for f in FIELDS])
    by_day = Window.partitionBy("bbb_url").orderBy("_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    start = days.select("bbb_url", "_day", (F.row_number().over(by_day) == 1).alias("_first_day"),
                        F.struct(*[F.last(f, True).over(earlier)["v"].alias(f)
                                   for f in FIELDS]).alias("_start"))

    in_day = Window.partitionBy("bbb_url", "_day").orderBy("emitted_at")
    states = steps.join(start, ["bbb_url", "_day"]).select(
        "bbb_url", "_day", "emitted_at", "_first_day", "_start", F.struct(*[
            F.when(F.last(f, True).over(in_day).isNotNull(), F.last(f, True).over(in_day)["v"])
            .otherwise(F.col(f"_start.{f}")).alias(f) for f in FIELDS]).alias("_state"))
    before = F.coalesce(F.lag("_state").over(in_day), "_start")
    first = F.col("_first_day") & (F.row_number().over(in_day) == 1)
    changes = saved(states.withColumn("_new", first | ~F.col("_state").eqNullSafe(before))
                    .filter("_new").select("bbb_url", "_day", "emitted_at", "_state"), "changes")

    next_day = (changes.groupBy("bbb_url", "_day").agg(F.min("emitted_at").alias("_opens"))
                .select("bbb_url", "_day", F.lead("_opens").over(by_day).alias("_next_day")))
    return changes.join(next_day, ["bbb_url", "_day"]).select(
        "bbb_url", F.col("emitted_at").alias("valid_from"),
        F.coalesce(F.lead("emitted_at").over(in_day), "_next_day").alias("valid_to"), "_state.*")


def run_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return profile_history(read_table(spark, folder, "pro_patches"))


def _held(field: str) -> str:
    marker = f" AND {field} IS DISTINCT FROM 'None'" if field in _TEXTS else ""
    return f"list_contains(present_fields, '{field}'){marker}"


PROFILE_HISTORY_SQL = f"""
WITH steps AS (
  SELECT bbb_url, emitted_at, {", ".join(
      f"arg_max(struct_pack(v := {f}), patch_id) FILTER (WHERE {_held(f)}) AS {f}" for f in FIELDS)}
  FROM pro_patches WHERE bbb_url IS NOT NULL GROUP BY ALL),
states AS (
  SELECT bbb_url, emitted_at, {", ".join(
      f"(last_value({f} IGNORE NULLS) OVER w).v AS {f}" for f in FIELDS)}
  FROM steps WINDOW w AS (PARTITION BY bbb_url ORDER BY emitted_at)),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY bbb_url ORDER BY emitted_at)
  QUALIFY row_number() OVER w = 1 OR {" OR ".join(
      f"{f} IS DISTINCT FROM lag({f}) OVER w" for f in FIELDS)})
SELECT bbb_url, emitted_at AS valid_from,
       lead(emitted_at) OVER (PARTITION BY bbb_url ORDER BY emitted_at) AS valid_to,
       {", ".join(FIELDS)} FROM changes
"""
