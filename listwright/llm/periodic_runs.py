"""Runs of words that repeat one short passage over and over.

The work is tiled by scale. For the periods of an octave, Q to 2Q - 1, boundaries
are set 3Q words apart, so that every run of four periods crosses one. A tile
reaches 4Q words to either side of its boundary, overlaps its neighbours and is
solved without them: its Z-values tell, for each period, how far the words after
the boundary and those before it equal the words one period later. What a tile
finds is a fragment of a run. Fragments are shuffled by document and period, and
those that touch are stitched together.

Z-values are looked up in ranks of all stretches of 1, 2, 4, ... words, which cost
one pass for each octave and compare stretches exactly, so a text that is one
single run costs no more than prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwright.llm.text import identified, split_words
from listwright.session import saved, ship_package

#: A run has at least so many periods, and so many words.
REPEATS = 4
MIN_WORDS = 6
#: Texts of so many words are solved together; a longer one is solved alone.
SLICE_WORDS = 1 << 20

FRAGMENTS = "doc_id long, row long, period long, start long, stop long"


class Stretches:
    """Ranks of the stretches of 1, 2, 4, ... words: two are equal where their ranks are."""

    def __init__(self, words: np.ndarray):
        self.ranks = [words]

    def double(self, size: int) -> None:
        """Add ranks for twice as many words, of the first ``size`` places only. Places
        where a stretch would pass the end get ranks of their own."""
        last, step = self.ranks[-1], 1 << (len(self.ranks) - 1)
        pairs = last[:size - step] * (int(last[:size].max()) + 1) + last[step:size]
        self.ranks.append(np.concatenate([pd.factorize(pairs)[0], len(pairs) + np.arange(step)]))

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, up to nearly four
        of the longest stretches."""
        top, n = len(self.ranks) - 1, np.zeros(len(a), np.int64)
        for k in [top, top, *range(top, -1, -1)]:
            n += (self.ranks[k][a + n] == self.ranks[k][b + n]).astype(np.int64) << k
        return n

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The same for the words that end before ``a`` and ``b``, with a < b."""
        top, n = len(self.ranks) - 1, np.zeros(len(a), np.int64)
        for k in [top, top, *range(top, -1, -1)]:
            at = a - n - (1 << k)
            same = self.ranks[k][np.maximum(at, 0)] == self.ranks[k][np.maximum(at, 0) + b - a]
            n += (same & (at >= 0)).astype(np.int64) << k
        return n

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` on equal those from ``b`` on."""
        out, power = np.zeros(len(a), bool), np.frexp(length)[1] - 1
        for k in np.unique(power):
            at = np.flatnonzero(power == k)
            rest = length[at] - (1 << k)
            ranks = self.ranks[k]
            out[at] = (ranks[a[at]] == ranks[b[at]]) & (
                ranks[a[at] + rest] == ranks[b[at] + rest])
        return out


def _is_shortest(stretches: Stretches, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``at`` on are no repetition of fewer words."""
    out, rest, factor = np.ones(len(at), bool), period.copy(), 2
    while (open_ := np.flatnonzero(out & (rest > 1))).size:
        # Beyond the square root of what is left, only that itself can be a prime factor.
        prime = np.where(factor * factor > rest[open_], rest[open_], factor)
        divides = rest[open_] % prime == 0
        hit, prime = open_[divides], prime[divides]
        part = period[hit] // prime
        out[hit] = ~stretches.equal(at[hit], at[hit] + part, period[hit] - part)
        rest[hit] //= prime
        factor += not divides.any()
    return out


def fragments(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(period, start, stop) arrays, one triple for each octave: the places in
    start..stop-1 equal the places one period later.

    ``words`` holds numbered words of texts one after the other, longest text first,
    each closed by a number that occurs once; ``ends`` has the place after each one."""
    lengths = np.diff(ends, prepend=0) - 1
    stretches, q = Stretches(words), 1
    while n := int(np.count_nonzero(lengths >= max(MIN_WORDS, REPEATS * q))):
        size, reach = int(ends[n - 1]), (REPEATS - 1) * q
        if q > 1:
            stretches.double(size)
        ranks = stretches.ranks[-1]
        tile = np.arange(0, size, reach)[:, None]
        later = tile + np.arange(q, 2 * q)
        inside = np.minimum(later, size - 1)
        back = np.maximum(tile - q, 0)
        found = (later < size) & ((ranks[tile] == ranks[inside]) | (
            (tile >= q) & (ranks[back] == ranks[np.minimum(back + later - tile, size - 1)])))
        which, period = np.nonzero(found)
        at, period = which * reach, period + q
        right = stretches.after(at, at + period)
        left = stretches.before(at, at + period)
        good = (left + right >= (REPEATS - 1) * period) | (np.maximum(left, right) >= reach)
        at, period, left, right = at[good], period[good], left[good], right[good]
        good = _is_shortest(stretches, at, period)
        yield period[good], (at - left)[good], (at + right)[good]
        q *= 2


def _fragment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = split_words(batch.column(2))
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] >= MIN_WORDS]
        groups = np.cumsum(lengths[order]) // SLICE_WORDS
        for group in np.split(order, np.flatnonzero(np.diff(groups)) + 1) if len(order) else []:
            own = np.concatenate([np.append(codes[offsets[r]:offsets[r + 1]], len(codes) + k)
                                  for k, r in enumerate(group)])
            ends = np.cumsum(lengths[group] + 1)
            for period, start, stop in fragments(own, ends):
                of = np.searchsorted(ends, start, "right")
                begin = ends[of] - lengths[group][of] - 1
                rows = pa.array(group[of])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(period),
                     pa.array(start - begin), pa.array(stop - begin)],
                    names=["doc_id", "row", "period", "start", "stop"])


def periodic_runs(texts: DataFrame) -> DataFrame:
    """(doc_id, row, start, length, period), in words from 0, of every run in the
    identified texts: at least four periods and six words, as long as it can be, and
    no shorter period would do. Texts with the same doc_id and row count once."""
    ship_package(texts.sparkSession)
    found = texts.select("doc_id", "row", "text").mapInArrow(_fragment_rows, FRAGMENTS)
    along = Window.partitionBy("doc_id", "row", "period").orderBy("start", "stop")
    reached = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") > reached).cast("long"), F.lit(1))
    return (found.withColumn("opens", opens)
            .withColumn("run", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "row", "period", "run")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .select("doc_id", "row", "start",
                    (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")
            .filter((F.col("length") >= REPEATS * F.col("period"))
                    & (F.col("length") >= MIN_WORDS)))


def _collapse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = split_words(batch.column("text"))
        kept = np.ones(len(words), bool)
        for first, runs in zip(offsets, batch.column("runs").to_pylist()):
            for run in runs or []:
                at = first + run["start"]
                kept[at + run["period"]:at + run["length"]] = False
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(kept)])[offsets], pa.int32()),
            words.filter(pa.array(kept)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("runs"),
             pc.binary_join(lists, " ")], names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``: its runs as an array of
    (start, length, period) by start and period, and its words, joined by single
    spaces, without the repetitions: of each run only the first period stays.

    A text without runs has an empty array, and one that is NULL or has no words an
    empty ``collapsed``. Rows with a NULL or repeated doc_id are treated like any
    other, and further columns are ignored."""
    texts = identified(docs)
    runs = saved(periodic_runs(texts).groupBy(F.col("doc_id").alias("id"), F.col("row").alias("key"))
                 .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length")))
                      .alias("runs")), "periodic-runs")
    found = F.transform(F.coalesce("runs", F.array()), lambda r: F.struct(
        r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    # Runs grow with the texts, so they are never broadcast.
    joined = (texts.join(runs.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("key")),
                         "left").select("doc_id", "text", found.alias("runs")))
    return joined.mapInArrow(_collapse_rows, "doc_id long, runs array<struct<start: long, "
                             "length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row for each document: how many runs it has, its run of most periods (ties: the
    first one, then the shorter period), and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("before"),
        (-r["period"]).alias("shorter"), r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start",
                    "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
