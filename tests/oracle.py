"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["pros", "companies", "company_industry", "company_services",
          "service_types", "crawl_pages", "pro_patches", "seeds", "partner_slugs",
          "load_log", "merge_decisions", "corpus"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(folder, sql):
    con = duck(folder)
    try:
        return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()),
                      key=repr)
    finally:
        con.close()


def assert_same(df, folder, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(folder, sql)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
