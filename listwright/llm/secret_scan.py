"""Secrets in texts: known formats, and tokens that look random.

Assignments of passwords and keys, cloud access keys and long hexadecimal runs
are found by pattern. Other long tokens are judged by two character models, one
of random strings and one of ordinary identifiers: a token whose characters are
far likelier under the first than under the second is reported. Both models are
fitted on labelled samples, counted in one pass over the texts: the values that
the patterns find are the random ones, all other words the ordinary ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.hashing import byte_slices
from listwright.session import ship_package
from listwright.sources.tables import table_path

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_VALUE = 6
#: Cheap tests for a keyword before the pattern is tried.
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")

#: A token is judged from this length on; shorter ones say too little.
TOKEN_LENGTH = 20
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % TOKEN_LENGTH)
#: Mean log-likelihood ratio for each character from which a token is random.
MIN_RATIO = 1.0
MASK = "[secret]"

#: Characters of the models: letters, digits and these signs; 0 is any other.
ALPHABET = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_N = len(ALPHABET) + 1
_CODES = np.zeros(256, np.int64)
_CODES[list(ALPHABET)] = np.arange(1, _N)


def pair_counts(data: np.ndarray) -> np.ndarray:
    """How often each character follows each other one, as a flat table. Pairs with
    a character outside the alphabet are not counted."""
    codes = _CODES[data]
    table = np.bincount(codes[:-1] * _N + codes[1:], minlength=_N * _N).reshape(_N, _N)
    table[0], table[:, 0] = 0, 0
    return table.ravel()


def _long_words(text: str) -> Iterator[tuple[int, str]]:
    """(start, word) of words that are long enough for a key."""
    at = 0
    for word in text.split():
        if len(word) >= TOKEN_LENGTH:
            at = text.find(word, at)
            yield at, word
            at += len(word)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the secrets with a known format; ends are exclusive."""
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in KEYWORDS):
        spans += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= ASSIGN_VALUE]
    for start, word in _long_words(text):
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            spans += [(start + m.start(), start + m.end(), kind) for m in pattern.finditer(word)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, random = np.zeros(_N * _N, np.int64), np.zeros(_N * _N, np.int64)
    for batch in batches:
        for _, data, _ in byte_slices(batch.column(0)):
            if len(data) > 1:
                every += pair_counts(data)
        values = [re.split("[:=\"' ]+", text[a:b])[-1] for text in batch.column(0).to_pylist()
                  if text for a, b, _ in known_spans(text)]
        random += pair_counts(np.frombuffer(" ".join(["", *values, ""]).encode(), np.uint8)) \
            if values else 0
    seen = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array((every - random)[seen]), pa.array(random[seen])],
        names=["pair", "ordinary", "random"])


def train(docs: DataFrame) -> np.ndarray:
    """The log-likelihood ratio, random over ordinary, of every character pair.

    All texts are counted; what reaches the driver is one row for each pair of
    the alphabet. Without texts every ratio is 0 and no token is random; from about
    100 kB of text on, ordinary pairs are known well enough to tell most random
    tokens."""
    ship_package(docs.sparkSession)
    counts = (docs.select(F.col("text").cast("string"))
              .mapInArrow(_count_rows, "pair long, ordinary long, random long")
              .groupBy("pair").agg(F.sum("ordinary"), F.sum("random")).collect())
    tables = np.zeros((2, _N * _N))
    for pair, ordinary, random in counts:
        tables[:, pair] = ordinary, random
    # Half an occurrence for each unseen pair keeps all ratios finite, and makes all
    # pairs equally likely in random strings where no pattern found a value. A value
    # found by two patterns counts twice, which may take more from the rest than it has.
    ordinary, random = np.maximum(tables, 0).reshape(2, _N, _N) + 0.5
    return (np.log(random / random.sum(1, keepdims=True))
            - np.log(ordinary / ordinary.sum(1, keepdims=True)))


def _random_spans(text: str, ratios: np.ndarray, known) -> Iterator[tuple[int, int, int]]:
    for start, word in _long_words(text):
        for m in TOKEN.finditer(word):
            a, b = start + m.start(), start + m.end()
            if any(a < end and first < b for first, end, _ in known):
                continue
            codes = _CODES[np.frombuffer(m[0].encode(), np.uint8)]
            if ratios[codes[:-1], codes[1:]].mean() >= MIN_RATIO:
                yield a, b, 3


def _joined(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def masked(text: str, spans) -> str:
    """The text with every secret replaced; overlapping spans become one mask."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan_rows(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                text = text or ""
                known = known_spans(text)
                spans = sorted([*known, *_random_spans(text, ratios, known)],
                               key=lambda s: (s[0], s[2]))
                rows.append({**{f"n_{kind}": sum(s[2] == k for s in known)
                                for k, kind in enumerate(KINDS[:3])},
                             "base_sha256": sha256(_joined(known).encode()).hexdigest(),
                             "spans": _joined(spans),
                             "masked": masked(text, spans) if spans else None})
            found = pa.array(rows, pa.struct(
                [*((f"n_{kind}", pa.int64()) for kind in KINDS[:3]), ("base_sha256", pa.string()),
                 ("spans", pa.string()), ("masked", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["row", "found"])
    return run


FOUND = ("struct<n_assign: long, n_access: long, n_hex: long, base_sha256: string, "
         "spans: string, masked: string>")


def scan_secrets(docs: DataFrame, keep: list[str], ratios: np.ndarray | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` as a struct ``row``, and a struct ``found``:
    the number of secrets of each known format, all spans as ``kind:start:end`` in
    code points, the digest of the known ones, and the masked text (NULL if the
    text has no secret). A NULL text is empty. ``ratios`` is a trained model;
    without it one is fitted on ``docs``."""
    ratios = train(docs) if ratios is None else ratios
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_scan_rows(ratios), f"row {kind}, found {FOUND}")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return scan_secrets(docs, ["doc_id"]).select("row.doc_id", *[f"found.{c}" for c in (
        "n_assign", "n_access", "n_hex", "base_sha256", "spans")])
