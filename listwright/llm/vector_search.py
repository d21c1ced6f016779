"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are turned into small integers, so a vector is a document whose terms
are its dimensions. Rows are packed where they are read into groups, and each
group into blocks of neighbouring rows with the largest and smallest value of
every dimension. For a query the sum of the best products is a bound on any
score in the block. Blocks are visited from the highest bound down and scored
through their packed rows, until the bounds fall below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwright.session import saved, ship_package
from listwright.sources.tables import table_path

TOP = 20
#: Components become floor(SCALE * x).
SCALE = 64
BLOCK_ROWS = 64
GROUP_ROWS = 4096
#: Every so many-th vec_id is a query.
QUERY_STEP = 20

#: Whole numbers up to here are exact as doubles.
_EXACT = 2.0 ** 53


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of rows as (vec_ids, vectors) in bytes; short vectors end in zeros."""
    for batch in batches:
        for first in range(0, batch.num_rows, GROUP_ROWS):
            part = batch.slice(first, GROUP_ROWS)
            vectors = part.column(1).to_pylist()
            table = np.zeros((len(vectors), max(map(len, vectors), default=0)))
            for row, vector in zip(table, vectors):
                row[:len(vector)] = vector
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes()]),
                 pa.array([np.floor(table * SCALE).tobytes()])], names=["ids", "vectors"])


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(vectors).reshape(len(found), -1)


def best_rows(query_ids, queries, ids, rows, k: int) -> Iterator[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's ``k`` best rows of one group. A row
    with the query's own id is no candidate; ties go to the smaller vec_id."""
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, rows))
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * width
    if largest >= _EXACT:
        queries, rows = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
                         for m in (queries, rows))
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    top, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ low.T
    for query_id, query, bound in zip(query_ids.tolist(), queries, bounds):
        order = np.argsort(-bound, kind="stable")
        scores, places = np.zeros(0, rows.dtype), np.zeros(0, np.int64)
        at, step = 0, max(1, 2 * k // BLOCK_ROWS)
        while at < len(order) and (len(scores) < k or bound[order[at]] >= scores[-1]):
            blocks = order[at:at + step]
            new = (starts[blocks][:, None] + np.arange(BLOCK_ROWS)).ravel()
            new = new[new < len(rows)]
            new = new[ids[new] != query_id]
            scores, places = np.append(scores, rows[new] @ query), np.append(places, new)
            best = np.lexsort((ids[places], -scores))[:k]
            scores, places = scores[best], places[best]
            at, step = at + step, 2 * step
        yield from zip([query_id] * len(places), ids[places].tolist(), map(int, scores))


def _search_rows(k: int):
    limit = (1 << 63) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, queries, ids, rows in zip(*(c.to_pylist() for c in batch.columns)):
                found = list(best_rows(*_unpack(query_ids, queries), *_unpack(ids, rows), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[0] for f in found], pa.int64()),
                     pa.array([f[1] for f in found], pa.int64()),
                     pa.array([max(-limit, min(limit, f[2])) for f in found], pa.int64())],
                    names=["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best rows for every query.

    ``vectors`` has vec_id and embedding; rows where ``is_query`` holds are
    searched against all rows. Vectors that are NULL or hold a NULL, NaN or
    infinite component take no part, nor do rows without vec_id; a shorter vector
    ends in zeros. Each repeated row is a candidate of its own; of rows that share
    a query's vec_id the smallest vector is the query. Scores beyond 64 bits stop
    at the largest number. Other columns are ignored."""
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"),
                           is_query.alias("is_query"))
            .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite))
    kind = "ids binary, vectors binary"
    queries = saved(rows.filter("is_query").groupBy("vec_id").agg(F.min("embedding"))
                    .mapInArrow(_packed, kind), "queries")
    groups = saved(rows.select("vec_id", "embedding").mapInArrow(_packed, kind), "groups")
    pairs = queries.toDF("query_ids", "queries").crossJoin(groups)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(_search_rows(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_k(vectors, F.col("vec_id") % QUERY_STEP == 0)
