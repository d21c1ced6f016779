"""Unique slug allocation.

A new business takes its base slug; while that is taken (by a stored table or
by a business earlier in the run) it steps to the successor slug. The walk is
sequential by definition, but most successor steps change digits and hyphens
only, so a walk mostly keeps its *chain key*: the first letters of the slug.
Rows are therefore grouped by chain key and each group is settled on its own, with
the taken slugs of that key only:

* groups whose bases are all distinct and untaken keep their bases, with no
  Python at all;
* groups holding one digit-free name that arrives many times follow that
  name's chain in closed form (``b``, ``b-1``, ``b-2``, ...): the k-th
  arrival gets the k-th chain position that is not taken. Arrival ranks and
  free positions are numbered with distributed range-partitioned ranks, so a
  name shared by a large part of the rows is spread over many tasks;
* groups where one digit-free name arrives many times next to a few other
  colliding names: the other arrivals are walked in one pandas task that
  sees the busy name only as counts (how many of its arrivals come before
  each other arrival, from a distributed rank) and its chain as positions;
  the busy name's own arrivals then take, in closed form, the chain
  positions left free by taken slugs and by the other arrivals;
* the remaining groups are walked in order inside one pandas task per group
  (``cogroup().applyInPandas``).

A walk that leaves its key (long or digit-heavy names, which lose letters on the
way) names the keys that it enters. Keys joined by such walks are merged into one
group (connected components), and only the merged groups are settled again, until
no walk leaves its group. The result always equals the global sequential walk, and
an odd name only meets the names whose slugs it runs into.
"""

from __future__ import annotations

import bisect
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.operators.components import connected_components
from listwright.operators.ids import dense_rank_in_order
from listwright.operators.joins import broadcast_if_small
from listwright.session import checkpoint_root, ship_package

MAX_LEN = 30
CUT_LEN = 28
# Characters the shortening step treats as letters: the code range 'A'..'z'.
_LETTER_CLASS = "A-z"
# Chain positions generated per task when a name arrives many times.
POSITION_BLOCK = 4096
# Arrivals of one name from which its group stops being walked whole in one
# task: the name is settled in closed form (alone or beside the others).
HOT_MIN_ARRIVALS = 10_000
# Characters of a chain key: few enough that cutting a long slug for its suffix keeps the key.
KEY_LETTERS = 20
_SETTLED = "_row string, base string, slug string, _k string, entered array<string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def successor_slug(c) -> Column:
    """Next candidate after a taken slug (native Column expression).

    Trailing digits D: D+1 replaces every occurrence of D, then while longer
    than 30 the last letter (code range 'A'..'z') after the first character
    is deleted (the first character when there is none). No trailing
    digits: append '-1', cutting to 28 characters first when 28 or longer.
    """
    s = _col(c)
    digits = F.regexp_extract(s, "([0-9]+)$", 1)
    bumped = (digits.cast("decimal(38,0)") + F.lit(1)).cast("decimal(38,0)").cast("string")
    replaced = F.replace(s, digits, bumped)
    shorten = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length(replaced) - MAX_LEN, F.lit(1))),
        replaced,
        lambda acc, _: F.when(
            F.length(acc) > MAX_LEN,
            F.when(acc.rlike(f"(?s)^.+[{_LETTER_CLASS}]"),
                   F.regexp_replace(acc, f"(?s)^(.+)[{_LETTER_CLASS}]([^{_LETTER_CLASS}]*)\\z",
                                    "$1$2"))
            .otherwise(F.substring(acc, 2, 1 << 20))).otherwise(acc))
    no_digits = F.when(F.length(s) < CUT_LEN, F.concat(s, F.lit("-1"))) \
        .otherwise(F.concat(F.substring(s, 1, CUT_LEN), F.lit("-1")))
    return F.when(s.isNull(), F.lit(None).cast("string")) \
        .when(digits != "", shorten).otherwise(no_digits)


_TRAIL = re.compile(r"[0-9]+$")
_SHORT = re.compile(r"^(.+)[A-z]([^A-z]*)\Z", re.S)


def successor_py(slug: str) -> str:
    """Python twin of ``successor_slug`` for the in-task walk."""
    m = _TRAIL.search(slug)
    if not m:
        return (slug if len(slug) < CUT_LEN else slug[:CUT_LEN]) + "-1"
    d = m.group(0)
    out = slug.replace(d, str(int(d) + 1))
    while len(out) > MAX_LEN:
        m2 = _SHORT.match(out)
        out = m2.group(1) + m2.group(2) if m2 else out[1:]
    return out


def chain_key_py(slug: str) -> str:
    return re.sub("[0-9-]", "", slug)[:KEY_LETTERS]


def chain_key(c) -> Column:
    return F.substring(F.regexp_replace(_col(c), "[0-9-]", ""), 1, KEY_LETTERS)


def _walked(rows: pd.DataFrame, slugs: list[str], entered: list[list[str]]) -> pd.DataFrame:
    return pd.DataFrame({"_row": rows["_row"].astype(str).tolist(), "base": rows["base"].tolist(),
                         "slug": slugs, "_k": rows["_k"].tolist(), "entered": entered})


def _walk_group(new: pd.DataFrame, taken: pd.DataFrame) -> pd.DataFrame:
    if new.empty:
        return _walked(new, [], [])
    own = {new["_k"].iloc[0], *taken["member"].dropna()}
    used = set(taken["slug"].dropna())
    last: dict[str, str] = {}
    slugs, entered = [], []
    ordered = new.sort_values(["_ord", "_row"], kind="stable")
    for base in ordered["base"].tolist():
        cand, foreign = last.get(base, base), set()
        while cand in used:
            cand = successor_py(cand)
            foreign |= {chain_key_py(cand)} - own
        used.add(cand)
        last[base] = cand
        slugs.append(cand)
        entered.append(sorted(foreign))
    return _walked(ordered, slugs, entered)


def _grouped(df: DataFrame, slug: str, merged: DataFrame | None) -> DataFrame:
    """``df`` with its group ``_k``: the chain key, or the group that this key was merged into."""
    keyed = df.withColumn("_k", chain_key(slug))
    if merged is None:
        return keyed
    return (keyed.join(broadcast_if_small(merged), "_k", "left")
            .withColumn("_k", F.coalesce("_group", "_k")).drop("_group"))


def assign_slugs(new: DataFrame, taken: DataFrame, id_col: str, base_col: str,
                 order_col: str) -> DataFrame:
    """(id_col, slug) for every row of ``new``: the sequential walk in
    ``order_col`` order against the distinct slugs of ``taken``."""
    rows = new.select(F.col(id_col).cast("string").alias("_row"),
                      F.col(base_col).alias("base"), F.col(order_col).alias("_ord"))
    taken_d = taken.select("slug").filter(F.col("slug").isNotNull()).distinct()
    checkpoint_root(new.sparkSession)
    ship_package(new.sparkSession)
    todo, settled, crossings, merged = _grouped(rows, "base", None), None, None, None
    while True:
        out = _settle(todo, _grouped(taken_d, "slug", merged), merged).checkpoint(eager=True)
        settled = out if settled is None else (
            settled.join(out.select("_row"), "_row", "left_anti").unionByName(out))
        crossed = out.select("_k", F.explode("entered").alias("_entered")).distinct()
        if crossed.isEmpty():
            return settled.select(F.col("_row").alias(id_col), "slug")
        crossings = crossed if crossings is None else crossings.unionByName(crossed)
        merged = connected_components(crossings, "_k", "_entered").select(
            F.col("node").alias("_k"), F.col("component").alias("_group"))
        # every row of a group that a walk left or entered is settled again
        again = (crossed.join(merged, "_k", "left")
                 .select(F.coalesce("_group", "_k").alias("_k")).distinct())
        todo = _grouped(rows, "base", merged).join(broadcast_if_small(again), "_k", "left_semi")


def _settle(r: DataFrame, t: DataFrame, merged: DataFrame | None) -> DataFrame:
    """The rows ``r`` with their slugs, each group ``_k`` on its own, and the chain keys
    outside the group that a row's walk ``entered``. ``t`` holds the taken slugs by group."""
    hit = t.select(F.col("slug").alias("base"), F.lit(True).alias("_taken"))
    taken_n = t.groupBy("_k").agg(F.count(F.lit(1)).alias("_p"))
    stats = (r.join(hit, "base", "left").groupBy("_k")
             .agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("base").alias("_nd"),
                  F.max(F.coalesce("_taken", F.lit(False))).alias("_any_taken"))
             .join(taken_n, "_k", "left")
             .withColumn("_p", F.coalesce("_p", F.lit(0))))
    busiest = (r.groupBy("_k", "base").agg(F.count(F.lit(1)).alias("_c"))
               .groupBy("_k").agg(F.max_by("base", F.struct("_c", "base")).alias("_hb"),
                                  F.max("_c").alias("_hc")))
    stats = stats.join(busiest, "_k")
    is_clean = (F.col("_n") == F.col("_nd")) & ~F.col("_any_taken")
    # a digit-free name whose chain fits in 30 characters up to position n + p
    fits = ~F.col("_hb").rlike("[0-9]") & (
        F.length("_hb") + 1 + F.length((F.col("_n") + F.col("_p")).cast("string")) <= MAX_LEN)
    # busy names only; a small group is cheaper to walk in one task
    busy_name = (F.col("_hc") >= HOT_MIN_ARRIVALS) & fits
    is_single = ~is_clean & (F.col("_nd") == 1) & busy_name
    is_hot = ~is_clean & (F.col("_nd") > 1) & busy_name
    kind = stats.select("_k", F.when(is_clean, F.lit("clean"))
                        .when(is_single, F.lit("single")).when(is_hot, F.lit("hot"))
                        .otherwise(F.lit("walk")).alias("_kind"),
                        "_n", "_p", "_hb", "_hc").checkpoint(eager=True)
    # one row per key; broadcast when small so a busy key is not one join task
    r = r.join(broadcast_if_small(kind), "_k").checkpoint(eager=True)
    present = {row._kind for row in r.select("_kind").distinct().collect()}
    parts = [r.filter(F.col("_kind") == "clean").select(
        "_row", "base", F.col("base").alias("slug"), "_k", F.array().cast("array<string>").alias("entered"))]
    # what a walk must know: the taken slugs and the chain keys of its group
    known = t.select("_k", "slug", F.lit(None).cast("string").alias("member"))
    if merged is not None:
        known = known.unionByName(merged.select(
            F.col("_group").alias("_k"), F.lit(None).cast("string").alias("slug"),
            F.col("_k").alias("member")))
    if "single" in present:
        parts.append(_settle_single_names(r.filter(F.col("_kind") == "single"), t))
    if "hot" in present:
        parts.append(_settle_hot_groups(r.filter(F.col("_kind") == "hot"), t, known))
    if "walk" in present:
        busy = r.filter(F.col("_kind") == "walk").select("_row", "base", "_ord", "_k")
        busy_known = known.join(busy.select("_k").distinct(), "_k", "left_semi")
        parts.append(busy.groupBy("_k").cogroup(busy_known.groupBy("_k"))
                     .applyInPandas(_walk_group, _SETTLED))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _settle_hot_groups(r: DataFrame, taken: DataFrame, known: DataFrame) -> DataFrame:
    """Groups with a busy digit-free name ``_hb`` and a few other names."""
    ranked = _rank_in_group(r.select("_row", "base", "_ord", "_k", "_hb"),
                            ["_k", "_ord", "_row"], "_gp")
    is_hot = F.col("base") == F.col("_hb")
    others = ranked.filter(~is_hot)
    others_known = known.join(others.select("_k").distinct(), "_k", "left_semi")
    walked = (others.groupBy("_k").cogroup(others_known.groupBy("_k"))
              .applyInPandas(_walk_beside_hot, _SETTLED).checkpoint(eager=True))
    # one row per busy group: at most (rows / HOT_MIN_ARRIVALS) of them
    groups = r.select("_k", F.col("_hc").alias("_n"),
                      (F.col("_p") + F.col("_n") - F.col("_hc")).alias("_p")).distinct()
    busy = (ranked.filter(is_hot).join(broadcast_if_small(groups), "_k")
            .select("_row", "base", "_ord", "_k", "_n", "_p"))
    blocked = taken.select("_k", "slug").unionByName(walked.select("_k", "slug"))
    return walked.unionByName(_settle_single_names(busy, blocked))


def _walk_beside_hot(others: pd.DataFrame, taken: pd.DataFrame) -> pd.DataFrame:
    if others.empty:
        return _walked(others, [], [])
    hot = others["_hb"].iloc[0]
    own = {others["_k"].iloc[0], *taken["member"].dropna()}
    on_chain = re.compile(re.escape(hot) + r"-([1-9][0-9]*)\Z")

    def position(s: str):
        if s == hot:
            return 0
        m = on_chain.match(s)
        return int(m.group(1)) if m else None

    taken_set = set(taken["slug"].dropna())
    blocked = sorted({p for p in map(position, taken_set) if p is not None})
    blocked_set, assigned = set(blocked), set()
    pointer = -1    # every chain position up to here is used

    def advanced(at: int, n: int) -> int:
        while n > 0:
            i = bisect.bisect_right(blocked, at)
            gap = blocked[i] - at - 1 if i < len(blocked) else n
            if n <= gap:
                return at + n
            n -= gap
            at = blocked[i]
        return at

    def used(s: str) -> bool:
        p = position(s)
        if p is not None:
            return p <= pointer or p in blocked_set
        return s in taken_set or s in assigned

    ordered = others.sort_values("_gp", kind="stable")
    last: dict[str, str] = {}
    slugs, entered, hot_done = [], [], 0
    for i, (base, gp) in enumerate(zip(ordered["base"].tolist(), ordered["_gp"].tolist())):
        hot_before = int(gp) - i
        pointer = advanced(pointer, hot_before - hot_done)
        hot_done = hot_before
        cand, foreign = last.get(base, base), set()
        while used(cand):
            cand = successor_py(cand)
            foreign |= {chain_key_py(cand)} - own
        p = position(cand)
        if p is not None:
            bisect.insort(blocked, p)
            blocked_set.add(p)
        else:
            assigned.add(cand)
        last[base] = cand
        slugs.append(cand)
        entered.append(sorted(foreign))
    return _walked(ordered, slugs, entered)


def _chain_slug(base, pos) -> Column:
    """Position ``pos`` on the chain of a digit-free base: the base itself,
    then base-1, base-2, ..."""
    return F.when(pos == 0, base).otherwise(F.concat(base, F.lit("-"), pos.cast("string")))


def _settle_single_names(r: DataFrame, taken: DataFrame) -> DataFrame:
    """Closed-form walk of groups holding one name ``b`` (rows with _k, base,
    _ord, _n, _p): the i-th arrival (0-based, in _ord order) gets the i-th
    position of b's chain whose slug is not taken."""
    names = r.select("_k", "base", "_n", "_p").distinct()
    # chain positions 0 .. n+p-1 hold at least n free ones; generated in
    # blocks so a name with many arrivals is spread over many tasks
    block = POSITION_BLOCK
    blocks = (names.select("_k", "base", "_n", "_p", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("_n") + F.col("_p") - 1) / block).cast("int"))).alias("_blk"))
        .repartition("_k", "_blk"))
    positions = blocks.select("_k", "base", F.explode(F.sequence(
        F.col("_blk") * block,
        F.least((F.col("_blk") + 1) * block, F.col("_n") + F.col("_p")) - 1)).alias("_pos"))
    free = (positions.withColumn("slug", _chain_slug(F.col("base"), F.col("_pos")))
            .join(taken.select("_k", "slug"), ["_k", "slug"], "left_anti"))
    free_rank = _rank_in_group(free.select("_k", "slug", "_pos"), ["_k", "_pos"], "_i")
    arrivals = _rank_in_group(r.select("_row", "base", "_k", "_ord"), ["_k", "_ord", "_row"], "_i")
    out = arrivals.join(free_rank.select("_k", "_i", "slug"), ["_k", "_i"])
    return out.select("_row", "base", "slug", "_k", F.array().cast("array<string>").alias("entered"))


def _rank_in_group(df: DataFrame, order: list[str], out_col: str) -> DataFrame:
    """0-based rank of each row inside its ``order[0]`` group, following the
    remaining order columns, without a per-group window."""
    ranked = dense_rank_in_order(df, order, "_g", start=0)
    first = broadcast_if_small(ranked.groupBy(order[0]).agg(F.min("_g").alias("_g0")))
    return (ranked.join(first, order[0])
            .withColumn(out_col, F.col("_g") - F.col("_g0")).drop("_g", "_g0"))
