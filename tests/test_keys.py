"""Keyed selections with one key holding a third of the rows."""

import contextlib
import datetime as dt
import io
import random

from listwright.operators import keys


def _rows(n=3000, seed=3):
    # made-up fetch rows: key 'hot' holds a third of them, the rest are spread
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    out = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(500)}"
        if i % 97 == 0:
            key = None
        out.append((i, key, base + dt.timedelta(minutes=rnd.randrange(10_000)), f"v{i}"))
    return out


def test_latest_and_first_per_key_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id bigint, key string, ts timestamp, v string")
    latest = {r.key: r.id for r in keys.latest_per_key(
        df.filter("key IS NOT NULL"), "key", ["ts", "id"]).collect()}
    want = {}
    for i, k, ts, _ in rows:
        if k is not None and (k not in want or (ts, i) > want[k][0]):
            want[k] = ((ts, i), i)
    assert latest == {k: v[1] for k, v in want.items()}
    first = keys.first_per_key(df, "key", "id").collect()
    nulls = sum(1 for r in rows if r[1] is None)
    assert len(first) == len({r[1] for r in rows if r[1] is not None}) + nulls
    smallest = {}
    for i, k, _, _ in rows:
        if k is not None:
            smallest[k] = min(smallest.get(k, i), i)
    assert {r.key: r.id for r in first if r.key is not None} == smallest


def test_keyed_selection_combines_before_the_shuffle(spark):
    df = spark.createDataFrame(_rows(), "id bigint, key string, ts timestamp, v string")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        keys.latest_per_key(df, "key", ["ts", "id"]).explain()
    plan = buf.getvalue()
    # a partial aggregate runs before the exchange, so the hot key sends one
    # row per map task through the shuffle
    assert "partial_max_by" in plan
    assert plan.index("partial_max_by") > plan.index("Exchange")
