"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the wanted size, but no more than a
maximum number of passes over it; what a capped source cannot take is shared
out again by weight until no target is above its cap. A target of 1.4 passes
takes every document once and a seeded part of the source a second time.
Documents are put in a seeded order for that part and taken from its start, so
each source lands within one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwright.llm.text import words_of
from listwright.session import saved
from listwright.sources.tables import table_path

#: Weights repeat over the sources in code-point order.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of the size of all documents.
SHARE = 1.5
MAX_PASSES = 2
SEED = 17
#: The seeded order of a source is summed in so many parts, one task's work each.
PART_BITS = 12


def _place(seed: int) -> Column:
    """A document's place in the seeded order: 63 bits of its hashed doc_id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return saved(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                             F.size(words_of(text)).cast("long").alias("size"),
                             _place(seed).alias("place")), "sizes")


def _targets(sources: DataFrame, weights, share: float, max_passes: int) -> DataFrame:
    """``sources`` (source, source_size) with ``target`` added. There is one row per
    source here, so the ordering windows hold the list of sources, not documents."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = (sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), place + 1))
        .withColumn("cap", F.col("source_size") * float(max_passes)))
    # Sources reach their cap in the order of cap / weight as the water rises.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * share
    rows = rows.withColumn("level", (wanted - F.coalesce(before, F.lit(0.0))) / rest)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    return rows.withColumn("level", level.over(everything)).select(
        "source", "source_size",
        F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def _plan(sized: DataFrame, weights, share: float, max_passes: int) -> DataFrame:
    """(source, source_size, target, passes, last): every document of the source is
    taken ``passes`` times, and once more if its place is at most ``last`` (NULL:
    none is)."""
    sources = saved(_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_passes), "sources")
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    sources = sources.withColumn("passes", passes)
    part = F.shiftright("place", 63 - PART_BITS).alias("part")
    parts = sized.groupBy("source", part).agg(F.sum("size").alias("part_size"))
    earlier = (Window.partitionBy("source").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("source", "part", F.coalesce(
        F.sum("part_size").over(earlier), F.lit(0)).alias("start"))
    open_parts = (starts.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source"))
                  .select("p.source", "p.part", F.expr(
                      "s.target - s.passes * s.source_size - p.start").alias("open"))
                  .filter("open > 0"))
    within = (Window.partitionBy("source", "part").orderBy("place", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = (sized.select("source", part, "place", "size")
             .withColumn("upto", F.sum("size").over(within)))
    last = (steps.alias("d").join(saved(open_parts, "parts").alias("p"), F.expr(
        "d.source <=> p.source AND d.part = p.part"))
        .filter("d.upto - d.size / 2 <= p.open")
        .groupBy("d.source").agg(F.max("place").alias("last")))
    return saved(sources.alias("s").join(last.alias("l"), F.expr("s.source <=> l.source"), "left")
                 .select("s.*", "l.last"), "plan")


def _times() -> Column:
    return F.col("m.passes") + F.coalesce((F.col("d.place") <= F.col("m.last")).cast("long"),
                                          F.lit(0))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE,
                max_passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``size`` counts words, ``taken`` the words the mix takes of the document with
    repeats. A NULL source is a source of its own and comes last; a NULL text is
    empty. Rows that share a doc_id are taken together. The same seed gives the
    same mix. Other columns are ignored."""
    sized = _sized(docs, seed)
    plan = _plan(sized, weights, share, max_passes)
    return (sized.alias("d").join(plan.alias("m"), F.expr("d.source <=> m.source"))
            .select("d.doc_id", "d.size", "m.source_size", "m.target",
                    (F.col("d.size") * _times()).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, share: float = SHARE,
                    max_passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns."""
    plan = _plan(_sized(docs, seed), weights, share, max_passes)
    columns = [F.col("d.row")[c].alias(c) for c in docs.columns]
    rows = docs.select(F.struct(*docs.columns).alias("row"), _place(seed).alias("place"),
                       F.col("source").cast("string").alias("source"))
    return (rows.alias("d").join(plan.alias("m"), F.expr("d.source <=> m.source"))
            .withColumn("copy", F.explode(F.sequence(F.lit(0), _times())))
            .filter("copy > 0").select(*columns))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150 % of all words takes of every document."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents")))
