"""Near-duplicate documents: sketches, banding, exact verification, components.

Documents are compared by their sets of word shingles. Equal sets collapse to
one representative first, so exact copies cost one row however many there are.
Representatives that agree in a whole band of their similarity sketch become
candidates, and every link is confirmed on the full sets.

Within a bucket no list of all pairs is made. First every member is checked
against the bucket's first member; that settles almost all of a group of
copies. What is left are pairs of documents that share a bucket but not yet a
component. Of those, only pairs whose sizes, unshared shingles and parity bits
still allow the wanted similarity are verified, each in the first bucket that
both share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.hashing import shingle_sets
from listwright.llm.sketch import band_keys, sketch
from listwright.operators.components import connected_components
from listwright.session import saved, ship_package
from listwright.sources.tables import table_path

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 85
#: 30 bands of 6 coordinates miss a pair at 85 % similarity once in a million.
BANDS = 30
BAND_ROWS = 6

_SIGNATURES = "doc_id long, n_shingles long, set_id binary, bands array<long>"
_SETS = "doc_id long, n_shingles long, shingles array<long>, parity array<long>"
#: Longs of parity bits for each set.
PARITY_LONGS = 16


def _signature_rows(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            sizes, ids, keys = [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                ids.append(blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(band_keys(sketch(found, bands * rows), bands).view(np.int64)
                            if len(found) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "bands"])
    return run


def parity_bits(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of elements falls in each of 64 * PARITY_LONGS classes.
    Two sets differ in at least as many elements as these bits differ."""
    counts = np.bincount((found % np.uint64(64 * PARITY_LONGS)).astype(np.int64),
                         minlength=64 * PARITY_LONGS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _set_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1), width))
            sets = [s.view(np.int64) for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sets, pa.list_(pa.int64())),
                 pa.array([parity_bits(s) for s in found], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "shingles", "parity"])
    return run


def signatures(docs: DataFrame, width: int = SHINGLE_WORDS, bands: int = BANDS,
               rows: int = BAND_ROWS) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands) per row of ``docs``; equal shingle sets
    have equal ``set_id``."""
    ship_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_signature_rows(width, bands, rows), _SIGNATURES))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (x, y) pairs whose full sets are similar enough."""
    x = sets.select(F.col("doc_id").alias("x"), F.col("shingles").alias("of_x"))
    y = sets.select(F.col("doc_id").alias("y"), F.col("shingles").alias("of_y"))
    both = F.size(F.array_intersect("of_x", "of_y"))
    return (pairs.join(x, "x").join(y, "y")
            .filter(100 * both >= percent * (F.size("of_x") + F.size("of_y") - both))
            .select("x", "y"))


def _unshared(sets: DataFrame) -> DataFrame:
    """(doc_id, alone): how many of a document's shingles no other candidate has.
    Shingles are cut to 32 bits here, which can only make ``alone`` too small."""
    return (sets.select("doc_id", F.explode("shingles").alias("shingle"))
            .groupBy((F.col("shingle") % (1 << 31)).cast("int").alias("shingle"))
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).filter("n = 1")
            .groupBy("doc_id").agg(F.count("*").alias("alone")))


def _apart(members: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(x, y) pairs that share a bucket but no component and may still be similar.
    One side of each pair lies outside the component of its bucket's head."""
    about = saved(sets.select("doc_id", "n_shingles", "parity")
                  .join(_unshared(sets), "doc_id", "left")
                  .join(links.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("doc_id", "n_shingles", "parity",
                          F.coalesce("alone", F.lit(0)).alias("alone"),
                          F.coalesce("component", "doc_id").alias("component"))
                  .filter(100 * F.col("alone") <= (100 - percent) * F.col("n_shingles")), "about")
    of_head = links.select(F.col("node").alias("head"), F.col("component").alias("of_head"))
    rows = saved(members.join(about, "doc_id").join(of_head, "head", "left")
                 .withColumn("outside", F.col("component") != F.coalesce("of_head", "head")),
                 "rows")

    def side(name: str) -> DataFrame:
        return rows.select("key", *[F.col(c).alias(f"{c}_{name}") for c in (
            "doc_id", "bands", "n_shingles", "parity", "alone", "component", "outside")])

    def can_share(a: str, b: str) -> tuple[Column, Column]:
        own = F.col(f"n_shingles_{a}")
        return own - F.col(f"alone_{a}"), own + F.col(f"alone_{b}")

    (shared_x, union_x), (shared_y, union_y) = can_share("x", "y"), can_share("y", "x")
    differing = reduce(Column.__add__, [F.bit_count(
        F.col("parity_x")[k].bitwiseXOR(F.col("parity_y")[k])) for k in range(PARITY_LONGS)])
    total = F.col("n_shingles_x") + F.col("n_shingles_y")
    first_shared = F.element_at(F.array_intersect("bands_x", "bands_y"), 1)
    return (side("x").filter("outside_x").join(side("y"), "key")
            .filter((F.col("component_x") != F.col("component_y"))
                    & (~F.col("outside_y") | (F.col("doc_id_x") < F.col("doc_id_y")))
                    & (100 * F.least(shared_x, shared_y) >= percent * F.greatest(union_x, union_y))
                    & ((100 + percent) * differing <= (100 - percent) * total)
                    & (first_shared == F.col("key")))
            .select(F.col("doc_id_x").alias("x"), F.col("doc_id_y").alias("y")))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS,
                    bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that similar documents lead to, and
    the document that has it is the one to keep. A text without words, or NULL,
    has no shingles and stays alone. Rows without doc_id take no part and are
    kept with a NULL component; rows that share a doc_id count as one document.
    Other columns are ignored."""
    marked = saved(signatures(docs, width, bands, rows), "signatures")
    texts = marked.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    groups = saved(texts.groupBy("set_id", "bands").agg(F.min("doc_id").alias("doc_id")),
                   "groups")
    keyed = groups.select("doc_id", F.explode("bands").alias("key"))
    heads = (keyed.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n"))
             .filter("n > 1").select("key", "head"))
    members = saved(keyed.join(saved(heads, "heads"), "key")
                    .join(groups.select("doc_id", "bands"), "doc_id"), "members")
    wanted = saved(members.select("doc_id").distinct(), "candidates")
    sets = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                 .join(wanted, "doc_id", "left_semi").mapInArrow(_set_rows(width), _SETS), "sets")
    tested = (members.filter("doc_id != head")
              .select(F.col("doc_id").alias("x"), F.col("head").alias("y")).distinct())
    certain = saved(_confirmed(tested, sets, percent), "links")
    links = connected_components(certain, "x", "y")
    more = saved(_confirmed(_apart(members, links, sets, percent), sets, percent), "links")
    joined = connected_components(
        more.unionByName(links.select(F.col("node").alias("x"), F.col("component").alias("y"))),
        "x", "y")
    of_set = saved(groups.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .select("set_id", F.coalesce("component", "doc_id").alias("component_id")),
                   "components")
    found = marked.drop("bands").join(of_set, "set_id", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(),
                       F.col("component_id")).otherwise(F.col("doc_id"))
    return (found.select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates. Of equal rows
    that share a doc_id one stays; rows without doc_id all stay."""
    found = saved(near_duplicates(docs, **options), "duplicates").filter("doc_id IS NOT NULL")
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("kept").alias("kept")) \
        .filter("n > 1")
    gone = found.filter("NOT kept").select("doc_id").unionByName(repeated.select("doc_id"))
    again = (docs.join(repeated.filter("kept").select("doc_id"), "doc_id", "left_semi")
             .dropDuplicates(["doc_id", "text"]))
    return (docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
            .unionByName(again.select(*docs.columns)))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 % shared five-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
