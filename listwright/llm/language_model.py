"""Scores of texts under a byte-level language model (prediction by partial matching).

The model is a trie of contexts: for every run of up to CONTEXT bytes in the training
texts, which bytes follow it, and how often. A byte is predicted from the longest
context known. If it never came there, the model escapes to the next shorter one,
where the bytes that the longer context knew are left out, as it can be none of them;
an escape is as likely as the number of different bytes seen tells. The end of a text
is predicted like a byte.

What a byte costs depends on it and its context alone, a gram of CONTEXT + 1 bytes. Texts
are dealt into blocks of bounded size. A block sends each of its grams once, so
that neither the counts nor the lookup grow with the repetitions in a text; all grams
are counted and priced by a distributed pass over the trie, and return to the
blocks that hold them. Word counts for the unigram score take the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.hashing import byte_slices, constants
from listwright.llm.text import split_words
from listwright.session import saved, ship_package
from listwright.sources.tables import table_path

#: Bytes of context. A gram of up to six and a symbol fits 64 bits.
CONTEXT = 5
#: Symbols are the byte values and the end of a text.
END = 256
SYMBOLS = 257
#: Bytes of text that are scored together.
BLOCK_BYTES = 5 << 22
#: Texts of a block that are taken apart at a time.
PART_ROWS = 1000
#: Texts that are sorted by block at a time.
PACKED_ROWS = 4000
#: Bytes whose costs are looked up at a time; their arrays fit a processor's cache.
SCORED_BYTES = 1 << 17
#: Slices of a block whose counts are held apart before they are merged.
MERGED_SLICES = 8

_SYMBOL_BITS = 9
_SYMBOL = (1 << _SYMBOL_BITS) - 1
#: Stands for the end of a text among the words.
_END_WORD = ""

SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
          "score double")


def _context(grams: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of the context; the last byte has the highest bits, so
    that sorted grams have the order of the trie."""
    return grams >> (_SYMBOL_BITS + 8 * (CONTEXT - length))


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(gram of every byte and text end, grams before each text). A text begins as if
    after zero bytes."""
    at = offsets + np.arange(len(offsets))
    ends = at[1:] - 1
    # A zero byte stands for each end. Eight bytes read as one number are a context and its symbol.
    inner = np.ones(at[-1], bool)
    inner[ends] = False
    spaced = np.zeros(at[-1] + 8, np.uint8)
    spaced[CONTEXT:at[-1] + CONTEXT][inner] = data
    windows = np.ndarray(at[-1], "<i8", spaced, strides=(1,)).astype(np.int64)
    grams = windows & ((1 << 8 * CONTEXT) - 1)
    grams <<= _SYMBOL_BITS
    windows >>= 8 * CONTEXT
    windows &= 255
    grams |= windows
    grams[ends] |= END
    for known in range(CONTEXT):
        early = at[:-1] + known
        grams[early[early <= ends]] &= ~(((1 << 8 * (CONTEXT - known)) - 1) << _SYMBOL_BITS)
    return grams, at


def _first_places(keys: np.ndarray) -> np.ndarray:
    """Where each distinct one of the sorted ``keys`` comes first."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct grams and their counts."""
    rows = np.sort(grams)
    first = _first_places(rows)
    return rows[first], np.diff(first, append=len(rows))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The counts of several parts in one."""
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    del order
    first = _first_places(keys)
    return keys[first], np.add.reduceat(counts, first)


class _Costs:
    """What each gram costs. A gram and its cost lie at a place that the gram's hash gives;
    those that find their place taken lie in a smaller table of the same kind."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray, level: int = 0):
        self.factor = constants(1, level)[0]
        self.shift = np.uint64(64 - len(grams).bit_length())
        self.table = np.full((1 << (64 - int(self.shift)), 2), -1)
        places = self._places(grams)
        self.table[places, 0] = grams
        own = self.table[places, 0] == grams
        self.table[places[own], 1] = costs[own].view(np.int64)
        self.rest = None if own.all() else _Costs(grams[~own], costs[~own], level + 1)

    def _places(self, grams: np.ndarray) -> np.ndarray:
        return ((grams.view(np.uint64) * self.factor) >> self.shift).view(np.int64)

    def of(self, grams: np.ndarray) -> np.ndarray:
        found = self.table.take(self._places(grams), axis=0)
        out = found[:, 1].copy().view(np.float64)
        if self.rest is not None:
            missed = np.flatnonzero(found[:, 0] != grams)
            out[missed] = self.rest.of(grams[missed])
        return out


def _packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that go to the same block, a few compressed together."""
    for batch in batches:
        for first in range(0, batch.num_rows, PACKED_ROWS):
            table = pa.Table.from_batches([batch.slice(first, PACKED_ROWS)]).sort_by("block")
            blocks = table["block"].to_numpy()
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            packed = []
            for start, stop in zip(starts, np.append(starts[1:], len(blocks))):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema,
                                       options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(table.slice(start, stop - start), PART_ROWS)
                packed.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(blocks[starts]), pa.array(packed, pa.binary())],
                                             names=["block", "texts"])


def _parts(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The rows of a block, a thousand or so at a time, and their lower-cased texts."""
    held: list[pa.RecordBatch] = []
    last = len(table) - 1
    for k, packed in enumerate(table["texts"]):
        held += pa.ipc.open_stream(packed.as_buffer())
        if k == last or sum(part.num_rows for part in held) >= PART_ROWS:
            part, = pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
            yield part, pc.ascii_lower(part["text"])
            # The worker goes on to other texts, and should not hold more than these need.
            del part
            pa.default_memory_pool().release_unused()


def _block_terms(table: pa.Table) -> pa.Table:
    """Every gram and word of a block, with its count in the training texts."""
    grams, words, n_trained = [], [], 0
    for part, texts in _parts(table):
        trained = ~part["held_out"].to_numpy(zero_copy_only=False)
        n_trained += int(trained.sum())
        for used in (True, False):
            for _, data, offsets in byte_slices(texts.filter(pa.array(trained == used))):
                keys, counts = _counted(text_grams(data, offsets)[0])
                grams.append((keys, counts * used))
                if len(grams) == MERGED_SLICES:
                    grams = [_merged(grams)]
        found, at = split_words(texts)
        found = found.dictionary_encode()
        used = np.bincount(found.indices.to_numpy(), np.repeat(trained, np.diff(at)),
                           len(found.dictionary)).astype(np.int64)
        words.append(pa.table({"word": found.dictionary, "n": used}))
        del part, texts, found
    words.append(pa.table({"word": [_END_WORD], "n": [n_trained]}))
    keys, counts = _merged(grams)
    del grams
    counted = pa.concat_tables(words).group_by("word").aggregate([("n", "sum")])
    return pa.concat_tables([
        pa.table({"gram": keys, "word": pa.nulls(len(keys), pa.string()), "n": counts}),
        pa.table({"gram": pa.nulls(len(counted), pa.int64()), "word": counted["word"],
                  "n": counted["n_sum"]})]).add_column(
        0, "block", pa.repeat(table["block"][0], len(keys) + len(counted)))


def gram_costs(grams: np.ndarray, counts: np.ndarray, after_one: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's symbol in its context.

    ``grams`` are sorted and hold all grams of the contexts' last two bytes, with their
    counts in the training texts; ``after_one`` counts each symbol after each single byte."""
    after_none = after_one.sum(axis=0)
    symbol, last = grams & _SYMBOL, _context(grams, 1)
    # For each length: the symbol's count, all counts, different symbols, and how many of
    # the counts belong to symbols that the next longer context knows.
    found = {0: (after_none[symbol], after_none.sum(), np.count_nonzero(after_none),
                 ((after_one > 0) @ after_none)[last]),
             1: [after_one[last, symbol], after_one.sum(axis=1)[last],
                 np.count_nonzero(after_one, axis=1)[last], None]}
    shorter = found[1]
    for length in range(2, CONTEXT + 1):
        pairs = _context(grams, length) << _SYMBOL_BITS | symbol
        _, first, of = np.unique(pairs, return_index=True, return_inverse=True)
        n = np.bincount(of, counts).astype(np.int64)
        context = _context(grams[first], length)
        opens = np.flatnonzero(np.diff(context, prepend=-1))
        group = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(context)))[of]
        shorter[3] = np.add.reduceat(shorter[0][first] * (n > 0), opens)[group]
        shorter = found[length] = [n[of], np.add.reduceat(n, opens)[group],
                                   np.add.reduceat((n > 0).astype(np.int64), opens)[group], None]
    cost, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
    known, excluded = 0, 0
    for length in range(CONTEXT, -1, -1):
        own, total, different, _ = found[length]
        fresh = different - known
        room = np.maximum(2 * (total - excluded), 1)
        hit, miss = open_ & (own > 0), open_ & (own == 0) & (fresh > 0)
        cost[hit] += np.log10((2 * own - 1)[hit] / room[hit])
        cost[miss] += np.log10((fresh / room)[miss])
        open_ &= ~hit
        known, excluded = different, found[length - 1][3] if length else 0
    cost[open_] -= np.log10(SYMBOLS - known)
    return cost


def _cost_rows(after_one: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("gram")
        grams = table["gram"].to_numpy()
        return pa.table({"gram": grams, "cost": gram_costs(grams, table["n"].to_numpy(), after_one)})
    return run


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring offsets."""
    return np.array([values[a:b].sum() for a, b in zip(offsets[:-1], offsets[1:])], values.dtype)


def _score_rows(total: int, different: int):
    def run(texts: pa.Table, terms: pa.Table) -> pa.Table:
        """Sums of what the grams and words of each text cost."""
        grams = terms.filter(pc.is_valid(terms["gram"])).select(["gram", "cost"])
        costs = _Costs(grams["gram"].to_numpy(), grams["cost"].to_numpy())
        words = terms.filter(pc.is_valid(terms["word"])).select(["word", "n"]).combine_chunks()
        del grams, terms
        parts = []
        for part, lowered in _parts(texts):
            scores = [_sums(costs.of(found), at) for found, at in (
                text_grams(data, offsets) for _, data, offsets in byte_slices(lowered, SCORED_BYTES))]
            found, at = split_words(lowered)
            parts.append((part.select(["doc_id", "held_out"]), np.concatenate(scores), found.dictionary_encode(), at))
            del part, lowered, found
        del costs
        pa.default_memory_pool().release_unused()
        # One search for the words of all parts, as each begins by hashing the block's words.
        where = pc.index_in(pa.chunked_array([found.dictionary for _, _, found, _ in parts]), words["word"]).to_numpy()
        end = pc.index_in(pa.scalar(_END_WORD), words["word"]).as_py()
        n = words["n"].to_numpy()
        unigram, known = np.log10((n + 0.5) / (total + 0.5 * (different + 1))), (n > 0).astype(int)
        out, first = [], 0
        for part, scores, found, at in parts:
            own = where[first:first + len(found.dictionary)][found.indices.to_numpy()]
            first += len(found.dictionary)
            out.append(pa.table({
                "doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": np.diff(at) + 1,
                "n_known": _sums(known[own], at) + known[end],
                "base_score": _sums(unigram[own], at) + unigram[end], "score": scores}))
        return pa.concat_tables(out)
    return run


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every
    row of ``docs``: the log10 probability of its text with A-Z lower-cased, under the
    model (``score``) and as independent words and an end (``base_score``).

    Both learn from the rows that are not ``held_out`` (NULL: not held out), which are
    scored too. n_tokens counts words and the end, n_known those seen in training, and
    train_tokens all of the training texts. A NULL text is empty: only its end is
    predicted. Without training texts all symbols are equally likely. Rows with a NULL or
    repeated doc_id are scored like any other, and further columns are ignored."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1))
    texts = texts.withColumn("block", block).mapInArrow(_packed_rows, "block long, texts binary")
    terms = saved(texts.groupBy("block").applyInArrow(
        _block_terms, "block long, gram long, word string, n long"), "terms")

    grams = saved(terms.filter("gram IS NOT NULL").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    # At most 256 * 257 rows, however large the corpus.
    pairs = (grams.filter("n > 0").groupBy(
        F.shiftright("gram", _SYMBOL_BITS + 8 * (CONTEXT - 1)).alias("last"),
        F.col("gram").bitwiseAND(_SYMBOL).alias("symbol")).agg(F.sum("n")).collect())
    after_one = np.zeros((256, SYMBOLS), np.int64)
    for last, symbol, n in pairs:
        after_one[last, symbol] = n
    # The trie is dealt by the last two bytes of the context, which keeps branches whole.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    branch = F.pmod(F.xxhash64(F.shiftright("gram", _SYMBOL_BITS + 8 * (CONTEXT - 2))), F.lit(parts))
    costs = grams.groupBy(branch.alias("branch")).applyInArrow(
        _cost_rows(after_one), "gram long, cost double")

    words = saved(terms.filter("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    priced = (terms.select("block", "gram").join(costs, "gram").unionByName(
        terms.select("block", "word").join(words, "word"), allowMissingColumns=True))
    found = texts.groupBy("block").cogroup(priced.groupBy("block")).applyInArrow(
        _score_rows(total, different), SCORES)
    return found.select("doc_id", "held_out", "n_tokens", "n_known",
                        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; every fifth one, by the checksum of its id, is held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
