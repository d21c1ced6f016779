"""Near-duplicate company names within a state, by word-set Jaccard.

Companies are first reduced to their distinct (state, word set) pairs, so a
name repeated by many branches is one row in the similarity search. MinHash
with banding (locality-sensitive hashing) proposes candidate pairs of
distinct sets that share a band bucket in the same state; each candidate's
Jaccard is computed exactly and only pairs at or above the threshold are
kept. With 20 bands of 4 hashes a pair at Jaccard 0.8 becomes a candidate
with probability 1 - (1 - 0.8^4)^20 > 0.9999. Accepted set pairs, and
companies sharing one set (Jaccard 1), are then expanded to company ids;
that expansion is exactly the answer's size. All hashing is the built-in
``xxhash64`` inside higher-order array functions, so the work stays in the
JVM; no all-pairs comparison is made inside a state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions.text import word_set
from listwright.sources.tables import read_table

BANDS = 20
ROWS = 4
THRESHOLD = 0.6


def minhash_bands(words, bands: int = BANDS, rows: int = ROWS):
    """Array of band bucket ids of a word set."""
    def seeded(i: int):
        return lambda w: F.xxhash64(F.lit(i), w)

    mins = [F.array_min(F.transform(words, seeded(i))) for i in range(bands * rows)]
    return F.array(*[F.xxhash64(F.lit(b), *mins[b * rows:(b + 1) * rows]) for b in range(bands)])


def near_duplicate_names(companies: DataFrame, threshold: float = THRESHOLD,
                         bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id_a, id_b, jaccard) for same-state pairs with Jaccard >= threshold."""
    words = F.array_sort(word_set("name"))
    members = (companies.filter(F.col("state").isNotNull() & F.col("name").isNotNull())
               .select("id", "state", F.array_join(words, " ").alias("sk"))
               .filter(F.col("sk") != ""))
    # one row per distinct word set and state; words are letters and digits only,
    # so the space-joined form is an exact key of the set
    sets = members.select("state", "sk").distinct()
    buckets = sets.select("state", "sk", F.posexplode(
        minhash_bands(F.split("sk", " "), bands, rows)).alias("band", "bucket"))
    a = buckets.select("state", "band", "bucket", F.col("sk").alias("sk_a"))
    b = buckets.select("state", "band", "bucket", F.col("sk").alias("sk_b"))
    cands = (a.join(b, ["state", "band", "bucket"]).filter(F.col("sk_a") < F.col("sk_b"))
             .select("state", "sk_a", "sk_b").distinct())
    wa, wb = F.split("sk_a", " "), F.split("sk_b", " ")
    jac = (F.size(F.array_intersect(wa, wb)) / F.size(F.array_union(wa, wb))).alias("jaccard")
    set_pairs = cands.select("state", "sk_a", "sk_b", jac).filter(F.col("jaccard") >= threshold)

    ma = members.select(F.col("id").alias("x"), "state", F.col("sk").alias("sk_a"))
    mb = members.select(F.col("id").alias("y"), "state", F.col("sk").alias("sk_b"))
    across = set_pairs.join(ma, ["state", "sk_a"]).join(mb, ["state", "sk_b"])
    same = (ma.join(mb.withColumnRenamed("sk_b", "sk_a"), ["state", "sk_a"])
            .filter(F.col("x") < F.col("y")).withColumn("jaccard", F.lit(1.0)))
    return (across.select("x", "y", "jaccard").unionByName(same.select("x", "y", "jaccard"))
            .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                    F.col("jaccard").cast("double").alias("jaccard")))


def run_near_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_names(read_table(spark, folder, "companies"))
