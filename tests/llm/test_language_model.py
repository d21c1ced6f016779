"""The language model against one that keeps all contexts in dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from listwright.llm import language_model
from listwright.llm.language_model import CONTEXT, END, SYMBOLS, score_documents
from listwright.sources.tables import table_path


def symbols(text):
    return [*(text or "").lower().encode(), END]


def contexts(text):
    """(bytes before, symbol) of every byte of a text and its end."""
    known = [0] * CONTEXT + symbols(text)
    return [(tuple(known[k - CONTEXT:k]), known[k]) for k in range(CONTEXT, len(known))]


def trained(texts):
    follows = defaultdict(Counter)
    for text in texts:
        for before, symbol in contexts(text):
            for length in range(CONTEXT + 1):
                follows[before[CONTEXT - length:]][symbol] += 1
    return follows


def log_probability(follows, before, symbol):
    total, excluded = 0.0, set()
    for length in range(CONTEXT, -1, -1):
        seen = follows.get(before[CONTEXT - length:], {})
        rest = {s: n for s, n in seen.items() if s not in excluded}
        if symbol in rest:
            return total + math.log10((2 * rest[symbol] - 1) / (2 * sum(rest.values())))
        if rest:
            total += math.log10(len(rest) / (2 * sum(rest.values())))
        excluded |= set(rest)
    return total - math.log10(SYMBOLS - len(excluded))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["banana", "ban", "Anna", "nab\x0b", "é"]) for _ in range(rng.randrange(40)))
             for _ in range(60)] + ["", None, " \n", "unseen words!", "ban" * 2000]
    found = [(k, text, k % 5 == 1, 7) for k, text in enumerate(texts)]
    return [*found, found[3], (None, "banana", None, 7)]


def test_scores_equal_dictionaries(spark, rows, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 << 12)
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean, score int")
    follows = trained(text for _, text, held, _ in rows if not held)
    words = Counter(w for _, text, held, _ in rows if not held for w in [*(text or "").lower().split(), ""])
    n, v = sum(words.values()), len(words)
    want = Counter()
    for doc_id, text, held, _ in rows:
        own = [*(text or "").lower().split(), ""]
        want[doc_id, bool(held), len(own), sum(w in words for w in own), n,
             round(sum(math.log10((words[w] + .5) / (n + .5 * (v + 1))) for w in own), 5),
             round(sum(log_probability(follows, *c) for c in contexts(text)), 5)] += 1
    got = Counter((*r[:5], round(r.base_score, 5), round(r.score, 5))
                  for r in score_documents(docs, F.col("held")).collect())
    assert got == want


def test_probabilities_of_all_symbols_add_up_to_one(rows):
    follows = trained(text for _, text, *_ in rows)
    for before in [(0,) * CONTEXT, tuple(b"banan"), tuple(b"zzzan"), tuple(b"zzzzz")]:
        assert sum(10 ** log_probability(follows, before, s) for s in range(SYMBOLS)) == pytest.approx(1)


def test_without_training_texts_all_symbols_are_equal(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    only, = score_documents(docs, F.lit(True)).collect()
    assert (only.n_known, only.train_tokens, only.base_score) == (0, 0, 0)
    assert only.score == pytest.approx(-4 * math.log10(SYMBOLS))
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_prose_is_likelier_than_shuffled_prose(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents")).select("doc_id", "text")
    mixed = docs.filter("doc_id % 5 = 1").select(
        (-F.col("doc_id") - 1).alias("doc_id"), F.reverse("text").alias("text"))
    got = {r.doc_id: r.score for r in score_documents(
        docs.unionByName(mixed), F.col("doc_id").between(0, 1 << 40) & (F.col("doc_id") % 5 != 1)
        | (F.col("doc_id") < 0)).collect()}
    pairs = [(got[-k - 1], score) for k, score in got.items() if -k - 1 in got and k >= 0 and score < -100]
    assert sum(backwards < score for backwards, score in pairs) > 0.95 * len(pairs)


def test_words_of_a_block_are_searched_once(monkeypatch):
    monkeypatch.setattr(language_model, "PART_ROWS", 2)
    texts = ["one two", "two  three", "", "one one four"] * 5
    rows = pa.RecordBatch.from_pydict({"doc_id": range(20), "held_out": [k % 2 == 1 for k in range(20)],
                                       "text": texts, "block": [0] * 20})
    block = pa.Table.from_batches(language_model._packed_rows(iter([rows])))
    terms = language_model._block_terms(block)
    searched = []
    search = pc.index_in
    monkeypatch.setattr(pc, "index_in", lambda values, among: searched.append(values) or search(values, among))
    got = language_model._score_rows(40, 5)(block, terms.append_column("cost", pa.array([-1.0] * len(terms))))
    assert len([v for v in searched if not isinstance(v, pa.Scalar)]) == 1
    # Texts of odd numbers are held out, so "three" and "four" are unknown.
    assert got["n_known"].to_pylist() == [3, 2, 1, 3] * 5
    assert got["score"].to_pylist() == [-len(t) - 1 for t in texts]


def test_every_gram_finds_its_cost():
    grams = np.random.default_rng(3).permutation(1 << 20)[:100_000] ** 2
    costs = language_model._Costs(grams, grams / 8)
    assert costs.rest is not None
    assert (costs.of(grams[::-1]) == grams[::-1] / 8).all()
