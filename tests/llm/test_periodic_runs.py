"""Periodic runs against a search over every period."""

import random
import re
from collections import Counter

import pytest

from listwright.llm.periodic_runs import collapse_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words):
    """(start, length, period) of all runs, by comparing all places for each period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for k in range(len(words) - period + 1):
            same = k + period < len(words) and words[k] == words[k + period]
            if same and start is None:
                start = k
            elif not same and start is not None:
                length = k - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.fixture(scope="module")
def texts():
    """Few different words make many runs by chance; others are periodic by design."""
    rng = random.Random(3)
    out = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "Fizzy\x0bbuzz " * 9,
           "é " * 700, "a a a a a b " * 5]
    out += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(150)]
    for _ in range(60):
        part = [str(rng.randrange(9)) for _ in range(rng.randrange(1, 60))]
        whole = (part * 9)[:rng.randrange(1, 9 * len(part))]
        out.append("\n".join(["x", *whole, "y"] * rng.randrange(1, 6)))
    return out


def test_runs_equal_search_over_all_periods(spark, texts):
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    rows += [rows[9], (None, texts[7], "x", 1), (8, "another text", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = Counter((r.doc_id, tuple(tuple(x) for x in r.runs), r.collapsed)
                  for r in collapse_runs(docs).collect())
    want = Counter()
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = brute_runs(words)
        want[doc_id, tuple(runs), collapsed(words, runs)] += 1
    assert sum(len(key[1]) for key in want) > 100
    assert got == want


def test_digests_name_the_run_of_most_periods(spark):
    docs = spark.createDataFrame([(1, "q " + "a b " * 4 + "- " + "c d " * 4 + "z z z z"), (2, None)],
                                 "doc_id long, text string")
    one, none = run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 1, 8, 2, 4000)
    assert tuple(none)[1:6] == (0, None, None, None, None)
    assert run_digests(docs.limit(0)).count() == 0
