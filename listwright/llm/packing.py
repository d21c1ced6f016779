"""Best-fit packing of tokenised documents into sequences of fixed length.

Each task packs the documents it reads as they come, with a bounded number of
open sequences. A bitset has one bit for each amount of free space that some
open sequence has, so the tightest fit for a piece is the lowest set bit at or
above its length. When more sequences are open than the bound allows, the
fullest one closes. Nothing is shuffled, and a task that is run again gives the
same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.tokens import default_ranks, encoder
from listwright.session import ship_package
from listwright.sources.tables import table_path

SEQUENCE_TOKENS = 2048
#: Ends every document.
END_ID = 0
OPEN_SEQUENCES = 1024

PLACES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")


class BestFit:
    """Open sequences by free space; ``put`` returns (sequence, offset)."""

    def __init__(self, size: int, most_open: int, first_id: int):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.free: list[list[int]] = [[] for _ in range(size + 1)]
        self.bits = self.n_open = 0

    def _take(self, space: int) -> int:
        sequence = self.free[space].pop()
        if not self.free[space]:
            self.bits ^= 1 << space
        self.n_open -= 1
        return sequence

    def put(self, length: int) -> tuple[int, int]:
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.free[left].append(sequence)
            self.bits |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.size - space


def pieces(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole unless it is longer than a
    sequence; then all but the first are full."""
    first = n_tokens % size or size
    return [(0, first), *((at, size) for at in range(first, n_tokens, size))]


def _pack_rows(ranks: str, size: int, most_open: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(ranks).ids
        end = np.array([END_ID], "<u4").tobytes()
        packer = BestFit(size, most_open, TaskContext.get().partitionId() << 33)
        for batch in batches:
            cut = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                cut += [(doc_id, k, start, length, ids[4 * start:4 * (start + length)])
                        for k, (start, length) in enumerate(pieces(len(ids) // 4, size))]
            # The longer pieces of a batch go first, which leaves fewer gaps.
            cut.sort(key=lambda piece: -piece[3])
            placed = [packer.put(piece[3]) for piece in cut]
            columns = [pa.array([p[0] for p in cut], pa.int64()),
                       pa.array([p[1] for p in cut], pa.int32()),
                       pa.array([p[2] for p in cut], pa.int64()),
                       pa.array([p[3] for p in cut], pa.int64()),
                       pa.array([crc32(p[4]) for p in cut], pa.int64()),
                       pa.array([p[0] for p in placed], pa.int64()),
                       pa.array([p[1] for p in placed], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            if with_ids:
                columns.append(pa.array([np.frombuffer(p[4], "<i4") for p in cut],
                                        pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def pack_documents(docs: DataFrame, ranks_path: str | None = None, size: int = SEQUENCE_TOKENS,
                   most_open: int = OPEN_SEQUENCES, with_ids: bool = False) -> DataFrame:
    """One row per piece of every document: doc_id, piece (from 0), start (tokens of
    the document before it), length, ids_crc32, sequence_id and offset in the
    sequence, and with ``with_ids`` the token ids. A document is its tokens and
    one end token, so an empty or NULL text has one token. Rows with a NULL or
    repeated doc_id are packed like any other; other columns are ignored."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _pack_rows(ranks_path or default_ranks(), size, most_open, with_ids),
        PLACES + (", ids array<int>" if with_ids else ""))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")))
