"""Repeated byte strings across and within documents, by suffix order.

A string of LENGTH bytes that occurs twice has the same smallest gram (by hash)
at both places. These anchor grams therefore split all candidate strings into
groups that never need comparing with each other. Anchors seen once are dropped
after one counting pass. Around the others a context holds every string that
has this anchor; equal contexts collapse to their first occurrence.

What is left is compared in suffix order. Each group of contexts is joined into
one text, its suffixes are ranked by their first LENGTH bytes through prefix
doubling, and in that order the previous and next smaller positions of a suffix
tell whether an earlier or a later match is at least LENGTH bytes long, which is
all that a longest-previous-factor array is asked here. An anchor with many
different contexts, such as the edge of a passage that a third of all documents
share, is not gathered in one task: its strings are counted by their hashes in a
plain aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.hashing import BYTE_VALUES, prefix_sums, range_hash
from listwright.session import saved, ship_package
from listwright.sources.tables import table_path

LENGTH = 200
GRAM = 50
#: Texts are searched in overlapping stretches of at most this many bytes.
STRETCH = 1 << 20
#: Contexts of one anchor up to which they meet in one task.
GROUP_CONTEXTS = 10
#: Bytes of context that one task ranks at a time.
GROUP_BYTES = 1 << 20

#: Rows from which a task hands on what it has found.
BATCH_ROWS = 1 << 16
#: A join key that holds more than one in this many rows is spread over several tasks.
SHARES = 1000

_PLACE_BITS = np.uint64(21)


def anchors(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, context, start, size) arrays: the hash of each anchor gram, the hash
    of the bytes that its strings cover, and where these bytes lie."""
    reach = length - GRAM + 1
    data = np.frombuffer(text, np.uint8)
    for first in range(0, max(1, len(data) - length + 1), STRETCH):
        part = data[first:first + STRETCH + length - 1]
        if len(part) < length:
            return
        sums = prefix_sums(part, BYTE_VALUES)
        places = np.arange(len(part) - GRAM + 1)
        grams = range_hash(sums, places, places + GRAM)
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
        done = 1
        while done < reach:
            step = min(done, reach - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        at = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        ends = np.append(starts[1:], len(at)) + length - 1
        yield grams[at[starts]], range_hash(sums, starts, ends), starts + first, ends - starts


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [a[0] for text in batch.column(0) for a in anchors(text.as_py() or b"", length)]
            seen, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]),
                                return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(n)],
                                             names=["anchor", "n"])
    return run


def _rows_of(batch: pa.RecordBatch, keep: list[str], names: list[str],
             parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Record batches of the arrays in ``parts``, many small parts in one batch. The first
    array of a part numbers rows of ``batch``, whose columns ``keep`` come first."""
    held, rows = [], 0
    for part in chain(parts, [None]):
        if part is not None:
            held.append(part)
            rows += len(part[0])
        if held and (part is None or rows >= BATCH_ROWS):
            of, *values = (np.concatenate(column) for column in zip(*held))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(of)) for c in keep), *map(pa.array, values)],
                names=[*keep, *names])
            held, rows = [], 0


def _context_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rows_of(batch, ["doc_id", "row"], ["anchor", "context", "start", "size"], (
                (np.full(len(start), i), anchor.view(np.int64), context.view(np.int64), start, size)
                for i, text in enumerate(batch.column("text"))
                for anchor, context, start, size in anchors(text.as_py() or b"", length)))
    return run


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted context."""
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
            data = text.as_py()
            rows = [{**w, "bytes": data[w["start"]:w["start"] + w["size"]]} for w in wanted]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("group", pa.int64()), ("wide", pa.bool_()), ("anchor", pa.int64()),
                 ("doc_id", pa.int64()), ("row", pa.int64()), ("start", pa.int64()),
                 ("size", pa.int64()), ("bytes", pa.binary())]))


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Numbers that order all suffixes by their first ``length`` bytes; equal starts
    have equal numbers. Suffixes shorter than that are left out."""
    ranks, bound, known = data.astype(np.int64), 256, 1
    while known < length:
        if bound >= 1 << 31:
            ranks = np.unique(ranks, return_inverse=True)[1]
            bound = int(ranks.max()) + 1
        step = min(known, length - known)
        ranks = ranks[:-step] * bound + ranks[step:]
        bound, known = bound * bound, known + step
    return ranks


def matches(data: np.ndarray, starts: np.ndarray, order: np.ndarray,
            length: int) -> tuple[np.ndarray, np.ndarray]:
    """(earlier, later): whether the string at each of ``starts`` also starts at one
    with a smaller or larger ``order``."""
    ranks = suffix_ranks(data, length)[starts]
    by_suffix = np.lexsort((order, ranks))
    same = np.diff(ranks[by_suffix]) == 0
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[by_suffix[1:]], later[by_suffix[:-1]] = same, same
    return earlier, later


def _match_groups(length: int, keep_first: bool):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("row", "ascending"),
                               ("start", "ascending")])
        row, start = table["row"].to_numpy(), table["start"].to_numpy()
        table = table.filter(pa.array((np.diff(row, prepend=~row[:1]) != 0)
                                      | (np.diff(start, prepend=-1) != 0)))
        parts = table["bytes"].to_pylist()
        sizes = np.array([len(p) for p in parts])
        begins = np.cumsum(sizes) - sizes
        n = sizes - length + 1
        of = np.repeat(np.arange(len(parts)), n)
        within = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        earlier, later = matches(np.frombuffer(b"".join(parts), np.uint8), begins[of] + within,
                                 np.arange(len(of)), length)
        hit = np.flatnonzero(earlier if keep_first else earlier | later)
        # Neighbouring starts become one span.
        opens = np.flatnonzero((np.diff(hit, prepend=-2) != 1)
                               | (np.diff(of[hit], prepend=-1) != 0))
        closes = np.append(opens[1:], len(hit)) - 1
        start = table["start"].to_numpy()[of[hit]] + within[hit]
        return pa.table({"row": table["row"].to_numpy()[of[hit[opens]]], "start": start[opens],
                         "stop": start[closes] + length})
    return run


def _strings(data: bytes, length: int) -> np.ndarray:
    """The hash of each string of ``length`` bytes."""
    places = np.arange(len(data) - length + 1)
    sums = prefix_sums(np.frombuffer(data, np.uint8), BYTE_VALUES)
    return range_hash(sums, places, places + length).view(np.int64)


def _string_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ((i, start, _strings(data.as_py(), length)) for i, (start, data) in enumerate(
                zip(batch.column("start").to_pylist(), batch.column("bytes"))))
            yield from _rows_of(batch, ["anchor", "doc_id", "row"], ["string", "start"], (
                (np.full(len(strings), i), strings, np.arange(start, start + len(strings)))
                for i, start, strings in found))
    return run


def _join_counted(places: DataFrame, counted: DataFrame, key: list[str]) -> DataFrame:
    """``places`` joined with ``counted``, which has one row and the number ``n`` of places
    for each wanted ``key``. The places of a frequent key are dealt into equal shares,
    each with its own copy of the key's row, so no task gets them all."""
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    shares = F.ceil(F.col("n") * SHARES / total).cast("int")
    # Fewer than SHARES keys can hold more than one in SHARES places.
    frequent = counted.select(*key, shares.alias("_shares")).filter("_shares > 1")
    dealt = places.join(F.broadcast(frequent), key, "left").withColumn(
        "_share", F.coalesce(F.pmod(F.xxhash64("row", "start"), "_shares"), F.lit(0))
        .cast("int")).drop("_shares")
    copies = counted.withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return dealt.join(copies.drop("n"), [*key, "_share"]).drop("_share")


def _identified(docs: DataFrame) -> DataFrame:
    """(doc_id, row, text): ``row`` tells texts apart that share a doc_id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")) \
        .select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """(row, start, stop): byte spans, some of them overlapping, that are covered by
    strings of ``length`` bytes found elsewhere too; with ``keep_first`` only those
    with an earlier occurrence, by doc_id and place."""
    ship_package(docs.sparkSession)
    texts = _identified(docs)
    repeated = saved(texts.select("text").mapInArrow(_anchor_rows(length), "anchor long, n long")
                     .groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
                     .select("anchor"), "anchors")
    places = "doc_id long, row long, anchor long, context long, start long, size long"
    found = saved(texts.mapInArrow(_context_rows(length), places)
                  .join(repeated, "anchor", "left_semi"), "contexts")
    first = F.min(F.struct("doc_id", "row", "start", "size")).alias("first")
    distinct = saved(found.groupBy("anchor", "context").agg(F.count("*").alias("n"), first),
                     "distinct-contexts")

    # A context found twice is repeated as a whole.
    whole = (_join_counted(found, distinct.filter("n > 1"), ["anchor", "context"])
             .filter(F.lit(not keep_first) | (F.col("row") != F.col("first.row"))
                     | (F.col("start") != F.col("first.start")))
             .select("row", "start", (F.col("start") + F.col("size")).alias("stop")))

    # The strings of different contexts of one anchor are compared with each other.
    groups = saved(distinct.groupBy("anchor").agg(F.count("*").alias("contexts"),
                                                  F.sum("first.size").alias("bytes"))
                   .filter("contexts > 1"), "groups")
    total = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    wanted = (distinct.join(groups, "anchor").select("first.row", F.struct(
        F.pmod("anchor", F.lit(total // GROUP_BYTES + 1)).alias("group"),
        (F.col("contexts") > GROUP_CONTEXTS).alias("wide"), "anchor", "first.doc_id", "first.row",
        "first.start", "first.size").alias("wanted"))
        .groupBy("row").agg(F.collect_list("wanted").alias("wanted")))
    cut = saved(texts.select("row", "text").join(wanted, "row")
                .select("text", "wanted").mapInArrow(
                    _cut_rows, "group long, wide boolean, anchor long, doc_id long, row long, start long, "
                    "size long, bytes binary"), "context-bytes")
    spans = "row long, start long, stop long"
    close = (cut.filter("NOT wide").groupBy("group")
             .applyInArrow(_match_groups(length, keep_first), spans))
    strings = cut.filter("wide").select("anchor", "doc_id", "row", "start", "bytes").mapInArrow(
        _string_rows(length), "anchor long, doc_id long, row long, string long, start long")
    order = F.struct("doc_id", "row", "start")
    counts = [F.count("*").alias("n"), *([F.min(order).alias("first")] if keep_first else [])]
    twice = saved(strings.groupBy("anchor", "string").agg(*counts).filter("n > 1"), "strings")
    wide = _join_counted(strings, twice, ["anchor", "string"])
    if keep_first:
        wide = wide.filter(order != F.col("first"))
    wide = wide.select("row", "start", (F.col("start") + length).alias("stop"))
    return whole.unionByName(close).unionByName(wide)


def _removed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged, kept = [], []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            data, own, at, rest = text.as_py(), [], 0, []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                if own and start <= own[-1]["stop"]:
                    own[-1]["stop"] = max(own[-1]["stop"], stop)
                else:
                    own.append({"start": start, "stop": stop})
            for span in own:
                rest.append(data[at:span["start"]])
                at = span["stop"]
            merged.append(own)
            kept.append(b"".join([*rest, data[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(merged, pa.list_(pa.struct(
                [("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """(doc_id, removed, kept) for every row of ``docs``: the maximal byte spans that
    repeat elsewhere, and the UTF-8 text without them.

    Strings are judged on the texts as given. With ``keep_first`` the first
    occurrence by doc_id and place stays, else every occurrence goes. A NULL text
    is empty. Rows with equal doc_id and text are treated alike and, with
    ``keep_first``, do not repeat each other. Cuts may fall inside a character, so
    ``kept`` is binary. Other columns are ignored."""
    spans = (repeated_spans(docs, length, keep_first).groupBy("row")
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    return (_identified(docs).join(spans, "row", "left").select("doc_id", "text", "spans")
            .mapInArrow(_removed_rows, "doc_id long, removed array<struct<start: long, "
                        "stop: long>>, kept binary"))


def run_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return remove_repeats(docs, keep_first=False).select(
        "doc_id", (F.octet_length("kept") + gone).cast("long").alias("n_bytes"),
        gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
