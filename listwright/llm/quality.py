"""Line-first cleaning of documents, in built-in column functions only.

Rules are evaluated for each line: a line of text needs sentence punctuation
and must be neither navigation (a row of separated links) nor boilerplate
(decoration, shouting, stock phrases). Failing lines are removed; a document is
rejected when too much of it is removed, when it is short, or when most of its
words belong to repeated three-word windows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.text import words_of
from listwright.sources.tables import table_path

MIN_WORDS = 50
#: Percent of words in repeated three-word windows beyond which a text fails.
MAX_REPEATED = 50
#: Percent of a text's characters that the line rules may remove.
MAX_REMOVED = 30
#: Up to so many repeated windows are looked up in a list, more by sorting.
LOOKUP_MAX = 64

HAS_WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
#: A sentence end: a stop, closing quotes or brackets, then white space or the end.
PUNCTUATION = r"""[.!?…。！？][\"'”’»)\]]*([\x20\x09-\x0D]|$)"""
#: Two or more separators, as in menus and breadcrumbs.
NAVIGATION = r"([|>][^|>]*){2}"
#: Three runs of decoration or of doubled exclamation marks.
DECORATION = r"([#*$%&<>]{2,}[^#*$%&<>]+){2}[#*$%&<>]{2}"
SHOUTING = r"(!![^!]*){3}"
#: Stock phrases of web pages, in lower case.
BOILERPLATE = ("lorem ipsum", "enable javascript", "use cookies", "uses cookies",
               "cookie policy", "terms of use", "terms of service", "privacy policy",
               "all rights reserved")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _windows_repeated(words: Column) -> Column:
    """How many words lie in three-word windows found twice or more. Windows are
    compared by 64-bit hashes."""
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2))), 1, F.size(words) - 2)

    def covered(places: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(
            places, lambda i: F.array(i, i + 1, i + 2)))))

    def by_lookup(found: Column, twice: Column) -> Column:
        return covered(F.filter(F.transform(found, lambda h, i: F.when(
            F.array_contains(twice, h), i)), lambda i: i.isNotNull()))

    def by_order(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(placed, lambda rows: covered(F.transform(F.filter(rows, lambda w, i: F.coalesce(
            w["h"] == F.get(rows, i - 1)["h"], F.lit(False)) | F.coalesce(
            w["h"] == F.get(rows, i + 1)["h"], F.lit(False))), lambda w: w["i"])))

    def count(found: Column) -> Column:
        twice = _with(F.sort_array(found), lambda rows: F.array_distinct(F.filter(
            rows, lambda h, i: F.coalesce(h == F.get(rows, i - 1), F.lit(False)))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _with(twice, lambda few: F.when(F.size(few) <= LOOKUP_MAX, by_lookup(found, few))
                  .otherwise(by_order(found))))

    return F.when(F.size(words) < 4, 0).otherwise(_with(hashes, count))


def _line_rule(text: Column, n_symbols: Column) -> Column:
    """A struct saying which rules can fail at all in this text; the others need
    not be tried on its lines."""
    lowered = F.lower(text)
    return F.struct((n_symbols > 0).alias("symbols"), text.contains("!!").alias("shouting"),
                    _with(lowered, lambda low: reduce(
                        or_, [low.contains(phrase) for phrase in BOILERPLATE])).alias("phrases"))


def line_passes(line: Column, rules: Column) -> Column:
    """Whether a line with a word keeps its place in the text."""
    phrase = reduce(or_, [F.lower(line).contains(phrase) for phrase in BOILERPLATE])
    return (line.rlike(PUNCTUATION)
            & ~(rules["symbols"] & (line.rlike(NAVIGATION) | line.rlike(DECORATION)))
            & ~(rules["shouting"] & line.rlike(SHOUTING)) & ~(rules["phrases"] & phrase))


def assess(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED,
           max_removed: int = MAX_REMOVED) -> DataFrame:
    """``docs`` with a struct ``quality`` added: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept and ``cleaned``, the text
    without the lines that fail. A NULL text counts as empty (and fails); other
    columns pass through untouched."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _windows_repeated(words).cast("long").alias("n_repeat_words"))

    def of_lines(lines: Column, rules: Column) -> Column:
        return _with(F.filter(lines, lambda line: line.rlike(HAS_WORD)), lambda full: _with(
            F.filter(full, lambda line: line_passes(line, rules)), lambda good: F.struct(
                (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
                F.length(F.array_join(full, "")).alias("chars"),
                F.length(F.array_join(good, "")).alias("good_chars"),
                F.when(F.size(good) == F.size(full), text).otherwise(F.array_join(F.filter(
                    lines, lambda line: ~line.rlike(HAS_WORD) | line_passes(line, rules)), "\n"))
                .alias("cleaned"))))

    def of_text(n_symbols: Column) -> Column:
        return F.struct(
            n_symbols.alias("n_symbols"), _with(words_of(text), of_words).alias("w"),
            _with(_line_rule(text, n_symbols),
                  lambda rules: _with(F.split(text, "\n"), lambda lines: of_lines(lines, rules)))
            .alias("l"))

    found = docs.withColumn("quality", _with(
        F.regexp_count(text, F.lit(SYMBOL)).cast("long"), of_text))
    w, line = F.col("quality.w"), F.col("quality.l")
    failed = (w["n_words"] < min_words) | (
        100 * w["n_repeat_words"] > max_repeated * w["n_words"])
    removed = 100 * (line["chars"] - line["good_chars"]) > max_removed * line["chars"]
    return found.withColumn("quality", F.struct(
        w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
        F.col("quality.n_symbols").alias("n_symbols"), line["n_dup_lines"].alias("n_dup_lines"),
        w["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & ~removed).alias("kept"), line["cleaned"].alias("cleaned")))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts and the verdict for every document."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return assess(docs).select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept")])
