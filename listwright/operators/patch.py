"""Keyed patches: fold an item flow into per-field winners, apply them.

An item (patch) holds only some fields: ``present_fields`` names them, and a
held string value equal to 'None' counts as not held. Per key and field the
held value of the latest patch wins (``emitted_at``, then larger
``patch_id``); a held NULL does overwrite. Folding is one grouped aggregate
with one ``max`` per field, over structs that begin with the time and id, so
it combines map-side and a hot key costs one row per map task in the shuffle.
Re-delivered copies of a patch are identical rows and cannot change a winner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwright import schemas


def held(patches: DataFrame, field: str) -> Column:
    """True when the patch holds ``field``."""
    cond = F.array_contains(F.col("present_fields"), F.lit(field))
    if isinstance(patches.schema[field].dataType, T.StringType):
        cond = cond & ~F.col(field).eqNullSafe(F.lit(schemas.NONE_MARKER))
    return F.coalesce(cond, F.lit(False))


def patch_order() -> Column:
    return F.struct(F.col("emitted_at"), F.col("patch_id"))


def held_sql(patches: DataFrame, field: str) -> str:
    """SQL form of ``held``."""
    cond = f"array_contains(present_fields, '{field}')"
    if isinstance(patches.schema[field].dataType, T.StringType):
        cond += f" AND NOT (`{field}` <=> '{schemas.NONE_MARKER}')"
    return f"coalesce({cond}, false)"


def fold_patches(patches: DataFrame, key: str = "bbb_url",
                 fields: list[str] | None = None) -> DataFrame:
    """One row per key: for each field a struct (at, pid, v) of the winning
    held value, or NULL when no patch holds the field."""
    fields = fields or schemas.PATCH_FIELDS
    p = patches.filter(F.col(key).isNotNull())
    aggs = [F.expr(f"max(CASE WHEN {held_sql(p, f)} THEN named_struct('at', emitted_at, "
                   f"'pid', patch_id, 'v', `{f}`) END)").alias(f) for f in fields]
    return p.groupBy(key).agg(*aggs)


@dataclass
class PatchResult:
    table: DataFrame
    audit: DataFrame
    unmatched: DataFrame
    deleted: DataFrame | None = None


def _apply(target: DataFrame, winners: DataFrame, key: str, fields: list[str],
           only: str | None = None):
    """Target joined to the winners; new values plus per-field audit cells.
    Expressions are SQL strings so the plan is cheap to build."""
    w = winners.select(F.col(key).alias("_wkey"), F.lit(True).alias("_hit"), *[
        F.expr(f"CASE WHEN `{f}` IS NOT NULL THEN named_struct('v', `{f}`.v) END").alias(f"_w_{f}")
        for f in fields])
    j = target.join(w, target[key] == w["_wkey"], "left")
    take = {f: f"(_w_{f} IS NOT NULL" + (f" AND {only})" if only else ")") for f in fields}
    exprs = []
    for c in target.columns:
        if c in take:
            t = target.schema[c].dataType.simpleString()
            exprs.append(f"CAST(CASE WHEN {take[c]} THEN _w_{c}.v ELSE `{c}` END AS {t}) AS `{c}`")
        else:
            exprs.append(f"`{c}`")
    exprs.append("_hit")
    for f in fields:
        exprs.append(f"named_struct('old', CAST(`{f}` AS STRING), 'new', CAST(_w_{f}.v AS STRING), "
                     f"'chg', {take[f]} AND NOT (`{f}` <=> _w_{f}.v)) AS _a_{f}")
    return j.selectExpr(*exprs)


def _audit(applied: DataFrame, key: str, fields: list[str]) -> DataFrame:
    cells = ", ".join(f"named_struct('column', '{f}', 'old', _a_{f}.old, 'new', _a_{f}.new, "
                      f"'chg', _a_{f}.chg)" for f in fields)
    return (applied.filter("_hit IS NOT NULL")
            .selectExpr(f"`{key}`", "_id", f"inline(array({cells}))")
            .filter("chg").select(key, "_id", "column", "old", "new"))


def apply_patches(target: DataFrame, patches: DataFrame, key: str = "bbb_url",
                  fields: list[str] | None = None, folded: DataFrame | None = None
                  ) -> PatchResult:
    """Update-only patch: every target row whose key equals a patch key takes
    the winning held values; other rows and fields stay, unknown keys are
    reported in ``unmatched`` and not inserted."""
    fields = [f for f in (fields or schemas.PATCH_FIELDS) if f in target.columns]
    winners = folded if folded is not None else fold_patches(patches, key, fields)
    applied = _apply(target, winners, key, fields)
    table = applied.select(*target.columns)
    unmatched = winners.select(key).join(
        target.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return PatchResult(table, _audit(applied, key, fields), unmatched)


def collapse_patches(target: DataFrame, patches: DataFrame, key: str = "bbb_url",
                     id_col: str = "_id", fields: list[str] | None = None) -> PatchResult:
    """Patch the first row (smallest id) of every patched key and delete the
    other rows with that key; unpatched keys keep all their rows."""
    fields = [f for f in (fields or schemas.PATCH_FIELDS) if f in target.columns]
    winners = fold_patches(patches, key, fields)
    firsts = (target.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min(id_col).alias("_keep")))
    marked = target.join(firsts, key, "left").select(*target.columns, "_keep")
    # Only the join with the winners tells which keys are patched.
    stays = f"(_hit IS NULL OR _keep IS NULL OR `{id_col}` = _keep)"
    applied = _apply(marked, winners, key, fields, only=stays)
    table = applied.filter(stays).select(*target.columns)
    deleted = applied.filter(f"NOT {stays}").select(key, id_col)
    unmatched = winners.select(key).join(
        target.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    audit = _audit(applied.filter(stays), key, fields)
    return PatchResult(table, audit, unmatched, deleted)


@dataclass
class UpsertResult:
    table: DataFrame
    inserted: DataFrame
    updated_keys: DataFrame


def _as_target_type(c: str, source: T.DataType, target: T.DataType) -> Column:
    col = F.col(c)
    if isinstance(target, T.ArrayType) and not isinstance(source, T.ArrayType):
        return F.when(col.isNotNull(), F.array(col.cast(target.elementType))).cast(target)
    return col.cast(target)


def upsert_records(target: DataFrame, records: DataFrame, key: str = "bbb_url",
                   id_col: str = "_id") -> UpsertResult:
    """Upsert whole records by ``key``.

    Every target row with a record's key takes the record's non-NULL fields
    (a NULL in a record means "not found" and keeps the stored value); a key
    no target row holds becomes a new row whose id is derived from the key
    (the first 24 hex digits of its SHA-256), so a rerun inserts the same
    ids. Records are reduced to one per key first (the smallest), so the
    result does not depend on their order."""
    fields = [c for c in records.columns if c != key and c in target.columns and c != id_col]
    types = {f.name: f.dataType for f in target.schema.fields}
    rtypes = {f.name: f.dataType for f in records.schema.fields}
    recs = (records.filter(F.col(key).isNotNull())
            .select(key, *[_as_target_type(c, rtypes[c], types[c]).alias(c) for c in fields])
            .groupBy(key).agg(F.min(F.struct(*fields)).alias("_r")))
    keys = target.select(key).filter(F.col(key).isNotNull()).distinct()
    j = target.join(recs, key, "left")
    updated = j.select(*[
        F.coalesce(F.col(f"_r.{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
        for c in target.columns])
    new = recs.join(keys, key, "left_anti")
    inserted = new.select(*[
        F.substring(F.sha2(F.col(key), 256), 1, 24).cast(types[c]).alias(c) if c == id_col
        else F.col(key).alias(c) if c == key
        else F.col(f"_r.{c}").alias(c) if c in fields
        else F.lit(None).cast(types[c]).alias(c)
        for c in target.columns])
    updated_keys = recs.select(key).join(keys, key, "left_semi")
    return UpsertResult(updated.unionByName(inserted), inserted, updated_keys)
