"""Apply the crawl item flow to the pro documents (batch)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright import schemas
from listwright.operators.patch import PatchResult, apply_patches, collapse_patches, held
from listwright.sources.tables import read_table


@dataclass
class ItemCheck:
    items: DataFrame
    rejects: DataFrame


def validate_items(patches: DataFrame) -> ItemCheck:
    """Item checks of the crawl output before it patches the store.

    An item that holds no company name (not present, NULL or 'None') is
    rejected. A held zip code that is not five characters long is set to
    NULL and no longer counts as held, so it cannot overwrite a stored zip.
    Each item is checked on its own; re-delivered copies stay copies."""
    has_name = held(patches, "company_name") & F.col("company_name").isNotNull()
    bad_zip = (F.array_contains("present_fields", "zip_code") & F.col("zip_code").isNotNull()
               & (F.length("zip_code") != 5))
    items = patches.filter(has_name).select(*[
        F.when(bad_zip, F.array_remove("present_fields", "zip_code")).otherwise(
            F.col("present_fields")).alias("present_fields") if c == "present_fields"
        else F.when(bad_zip, F.lit(None).cast("string")).otherwise(F.col("zip_code"))
        .alias("zip_code") if c == "zip_code" else F.col(c)
        for c in patches.columns])
    rejects = patches.filter(~has_name).select("patch_id", F.lit("no_name").alias("reason"))
    return ItemCheck(items, rejects)


def run_validate_items(spark: SparkSession, folder: str) -> DataFrame:
    return validate_items(read_table(spark, folder, "pro_patches")).items


def apply_item_patches(pros: DataFrame, patches: DataFrame) -> PatchResult:
    """Update-only keyed patch of the pros by bbb_url."""
    return apply_patches(pros, patches, "bbb_url")


def collapse_duplicate_pros(pros: DataFrame, patches: DataFrame) -> PatchResult:
    """Patch the first pro of each patched URL and delete the others."""
    return collapse_patches(pros, patches, "bbb_url", "_id")


def run_apply_item_patches(spark: SparkSession, folder: str) -> DataFrame:
    return apply_item_patches(read_table(spark, folder, "pros"),
                              read_table(spark, folder, "pro_patches")).table


def run_collapse_duplicate_pros(spark: SparkSession, folder: str) -> DataFrame:
    return collapse_duplicate_pros(read_table(spark, folder, "pros"),
                                   read_table(spark, folder, "pro_patches")).table


def _winners_sql() -> str:
    aggs = []
    string_fields = {f.name for f in schemas.PRO_PATCHES.fields
                     if f.dataType.simpleString() == "string"}
    for f in schemas.PATCH_FIELDS:
        cond = f"list_contains(present_fields, '{f}')"
        if f in string_fields:
            cond += f" AND {f} IS DISTINCT FROM 'None'"
        aggs.append(f"arg_max_null({f}, (emitted_at, patch_id)) FILTER (WHERE {cond}) AS {f}")
        aggs.append(f"count(*) FILTER (WHERE {cond}) AS {f}__n")
    return ("SELECT bbb_url, " + ", ".join(aggs)
            + " FROM pro_patches WHERE bbb_url IS NOT NULL GROUP BY bbb_url")


def _patched_cols(only_first: bool) -> str:
    out = []
    for f in schemas.PROS.fields:
        c = f.name
        if c in schemas.PATCH_FIELDS:
            cond = f"w.{c}__n > 0" + (" AND p._id = k.keep" if only_first else "")
            out.append(f"CASE WHEN {cond} THEN w.{c} ELSE p.{c} END AS {c}")
        else:
            out.append(f"p.{c}")
    return ", ".join(out)


APPLY_ITEM_PATCHES_SQL = f"""
WITH w AS ({_winners_sql()})
SELECT {_patched_cols(False)} FROM pros p LEFT JOIN w ON p.bbb_url = w.bbb_url
"""

COLLAPSE_DUPLICATE_PROS_SQL = f"""
WITH w AS ({_winners_sql()}),
k AS (SELECT p.bbb_url, min(p._id) AS keep FROM pros p JOIN w ON p.bbb_url = w.bbb_url
      GROUP BY p.bbb_url)
SELECT {_patched_cols(True)} FROM pros p LEFT JOIN w ON p.bbb_url = w.bbb_url
LEFT JOIN k ON p.bbb_url = k.bbb_url
WHERE k.keep IS NULL OR p._id = k.keep
"""


VALIDATE_ITEMS_SQL = f"""
SELECT {", ".join(
    "CASE WHEN list_contains(present_fields, 'zip_code') AND zip_code IS NOT NULL "
    "AND length(zip_code) <> 5 THEN list_filter(present_fields, lambda x: x <> 'zip_code') "
    "ELSE present_fields END AS present_fields" if f.name == "present_fields" else
    "CASE WHEN list_contains(present_fields, 'zip_code') AND zip_code IS NOT NULL "
    "AND length(zip_code) <> 5 THEN NULL ELSE zip_code END AS zip_code"
    if f.name == "zip_code" else f.name for f in schemas.PRO_PATCHES.fields)}
FROM pro_patches
WHERE coalesce(list_contains(present_fields, 'company_name'), false)
  AND company_name IS NOT NULL AND company_name <> 'None'
"""
