import os
import random

import pytest

from listwright.operators import slugs as S
from listwright.plans import publish as q
from oracle import assert_same, rows_of_sql


def test_successor_examples():
    assert S.successor_py("studio-54") == "studio-55"
    assert S.successor_py("a1-b1") == "a2-b2"
    assert S.successor_py("a007") == "a8"
    assert S.successor_py("foo") == "foo-1"
    assert S.successor_py("x" * 28) == "x" * 28 + "-1"
    assert S.successor_py("y" * 29 + "9") == "y" * 28 + "10"


def _random_slugs(n, seed=7):
    rnd = random.Random(seed)
    alphabet = "abcz_-0123456789é'"
    out = ["studio-54", "a1-b1", "a007", "9-9-9-9-9-9-9-9-9-9-9-9-9-9-9", "x" * 30,
           "y" * 29 + "9", "99999999999999999999999999999", "-1", "1", "_9"]
    for _ in range(n):
        out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 30))))
    return out


def test_successor_column_equals_python(spark):
    slugs = _random_slugs(2000)
    df = spark.createDataFrame([(s,) for s in slugs], "slug string")
    got = {r.slug: r.n for r in df.select("slug", S.successor_slug("slug").alias("n")).collect()}
    for s in slugs:
        assert got[s] == S.successor_py(s), s


def _sequential(names_in_order, taken):
    used, out = set(taken), []
    for base in names_in_order:
        cand = base
        while cand in used:
            cand = S.successor_py(cand)
        used.add(cand)
        out.append(cand)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_assign_slugs_equals_sequential_walk(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {r._id: r.slug for r in q.run_assign_slugs(spark, folder).collect()}
    elig = rows_of_sql(folder, "SELECT _id, company_name FROM (" + q._ELIGIBLE + ")")
    bases = {r._id: r.slug for r in spark.createDataFrame(elig, "_id string, company_name string")
             .select("_id", q.text.slug_base("company_name").alias("slug")).collect()}
    taken = [r[0] for r in rows_of_sql(folder, "SELECT slug FROM companies UNION ALL "
                                               "SELECT slug FROM partner_slugs") if r[0] is not None]
    order = sorted(bases)
    want = dict(zip(order, _sequential([bases[i] for i in order], taken)))
    assert got == want
    assert len(set(got.values())) == len(got)
    assert all(len(s) <= 30 for s in got.values())
    assert not set(got.values()) & set(taken)


def test_assign_slugs_collisions(spark):
    from pyspark.sql import functions as F
    # names that collide on purpose: repeats, numbered names, long names
    names = ["Foo", "Foo", "Foo", "Foo-1", "Studio 54", "Studio 54", "A" * 28, "A" * 28,
             "B" * 29 + "9", "B" * 29 + "9", "ab 1", "ab 1", "", ""]
    rows = [(f"{i:03d}", n) for i, n in enumerate(names)]
    new = spark.createDataFrame(rows, "_id string, name string").select(
        "_id", q.text.slug_base("name").alias("base"))
    taken = spark.createDataFrame([("foo",), ("studio-55",), ("",)], "slug string")
    got = {r._id: r.slug for r in S.assign_slugs(new, taken, "_id", "base", "_id").collect()}
    bases = {r._id: r.base for r in new.collect()}
    order = sorted(bases)
    want = dict(zip(order, _sequential([bases[i] for i in order], ["foo", "studio-55", ""])))
    assert got == want


@pytest.mark.parametrize("block", [4096, 7])
def test_assign_slugs_one_name_many_times(spark, monkeypatch, block):
    monkeypatch.setattr(S, "POSITION_BLOCK", block)
    monkeypatch.setattr(S, "HOT_MIN_ARRIVALS", 3)
    # one made-up chain name arriving many times, with parts of its chain taken
    names = [("acme-plumbing", 300), ("acme-plumbing-co", 3), ("zeta", 1), ("zeta-2", 1)]
    rows, i = [], 0
    for name, n in names:
        for _ in range(n):
            rows.append((f"{(i * 7919) % 1000:04d}-{i}", name))
            i += 1
    new = spark.createDataFrame(rows, "_id string, base string")
    taken = ["acme-plumbing", "acme-plumbing-2", "acme-plumbing-3", "acme-plumbing-17",
             "acme-plumbing-01", "zeta-1"]
    tdf = spark.createDataFrame([(t,) for t in taken], "slug string")
    got = {r._id: r.slug for r in S.assign_slugs(new, tdf, "_id", "base", "_id").collect()}
    order = sorted(rows)
    want = dict(zip([r[0] for r in order], _sequential([r[1] for r in order], taken)))
    assert got == want


@pytest.mark.parametrize("hot_min", [10_000, 4])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_assign_slugs_random_against_walk(spark, monkeypatch, seed, hot_min):
    monkeypatch.setattr(S, "HOT_MIN_ARRIVALS", hot_min)
    rnd = random.Random(seed)
    # made-up names: short, numbered and long ones collide and leave their keys
    vocab = ["ab", "ab-1", "a1", "b9", "x" * 28, "x" * 27 + "9", "y" * 29 + "9", "hot-name",
             "hot-name-2", "zz", "", "q-99", "longish-name-" + "k" * 15, "m" * 30]
    weights = [3, 1, 2, 2, 2, 1, 2, 20, 1, 1, 1, 2, 2, 2]
    bases = rnd.choices(vocab, weights, k=400)
    rows = [(f"{rnd.randrange(10 ** 6):06d}-{i}", b) for i, b in enumerate(bases)]
    taken = rnd.sample(["ab", "ab-2", "a2", "hot-name-1", "hot-name-5", "zz-1", "-1",
                        "x" * 28 + "-1", "q-100", "m" * 30, "b10"], 6)
    new = spark.createDataFrame(rows, "_id string, base string")
    tdf = spark.createDataFrame([(t,) for t in taken], "slug string")
    got = {r._id: r.slug for r in S.assign_slugs(new, tdf, "_id", "base", "_id").collect()}
    order = sorted(rows)
    want = dict(zip([r[0] for r in order], _sequential([r[1] for r in order], taken)))
    assert got == want


@pytest.mark.parametrize("seed", [4, 5, 6, 7])
def test_assign_slugs_busy_name_beside_others(spark, monkeypatch, seed):
    monkeypatch.setattr(S, "HOT_MIN_ARRIVALS", 5)
    monkeypatch.setattr(S, "POSITION_BLOCK", 16)
    rnd = random.Random(seed)
    # a made-up chain name arriving often, next to numbered variants of it
    vocab = ["acme", "acme-2", "acme-5", "acme-1-1", "acme-co", "acme9", "ac-me", "zeta",
             "zeta-3", "b" * 27]
    weights = [60, 4, 3, 2, 3, 2, 2, 10, 2, 5]
    bases = rnd.choices(vocab, weights, k=300)
    rows = [(f"{rnd.randrange(10 ** 6):06d}-{i}", b) for i, b in enumerate(bases)]
    taken = rnd.sample(["acme", "acme-1", "acme-3", "acme-4", "acme-7", "acme-40", "acme-02",
                        "zeta", "zeta-1", "acme-co", "b" * 27], 7)
    new = spark.createDataFrame(rows, "_id string, base string")
    tdf = spark.createDataFrame([(t,) for t in taken], "slug string")
    got = {r._id: r.slug for r in S.assign_slugs(new, tdf, "_id", "base", "_id").collect()}
    order = sorted(rows)
    want = dict(zip([r[0] for r in order], _sequential([r[1] for r in order], taken)))
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_new_company_ids(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(q.run_new_company_ids(spark, folder), folder, q.NEW_COMPANY_IDS_SQL)


def test_publish_rows(spark, odd):
    res = q.publish_accredited(q.read_table(spark, odd, "pros"),
                               q.read_table(spark, odd, "companies"),
                               q.read_table(spark, odd, "partner_slugs"))
    rows = res.companies.collect()
    assert [f.name for f in res.companies.schema.fields] == [f.name for f in q.schemas.COMPANIES.fields]
    assert len({r.id for r in rows}) == len(rows)
    assert all(r.slug == r.subdomain and r.is_fake and r.hide_from == 1 for r in rows)
    assert res.industries.count() == len(rows)


def test_slugs_in_other_scripts_are_settled_apart(spark):
    slugs = ["кафе", "кафе-2", "茶室", "茶室-14", "acme", "acme-7"]
    keys = [S.chain_key_py(s) for s in slugs]
    assert keys == ["кафе", "кафе", "茶室", "茶室", "acme", "acme"]
    df = spark.createDataFrame([(s,) for s in slugs], "slug string")
    assert {r.slug: r.k for r in df.select("slug", S.chain_key("slug").alias("k")).collect()} \
        == dict(zip(slugs, keys))
    new = spark.createDataFrame([(str(k), s) for k, s in enumerate(
        ["кафе", "кафе", "茶室", "кафе"])], "_id string, base string")
    taken = spark.createDataFrame([("кафе-1",), ("茶室",)], "slug string")
    got = {r._id: r.slug for r in S.assign_slugs(new, taken, "_id", "base", "_id").collect()}
    assert got == {"0": "кафе", "1": "кафе-2", "2": "茶室-1", "3": "кафе-3"}


def test_a_slug_that_loses_its_letters_meets_only_its_own_chain(spark, monkeypatch):
    odd_slug = "abcd" + "9" * 26
    bases = [f"shop{c}{d}" for c in "abcdefghij" for d in "klmnopqrst"]
    bases += ["abc", "ab", odd_slug, odd_slug, odd_slug]
    taken = ["abc" + "1" + "0" * 26]
    settled = []
    settle = S._settle

    def counted(rows, *rest):
        settled.append(rows.count())
        return settle(rows, *rest)

    monkeypatch.setattr(S, "_settle", counted)
    new = spark.createDataFrame([(f"{i:04}", b) for i, b in enumerate(bases)],
                                "_id string, base string")
    got = {r._id: r.slug for r in S.assign_slugs(
        new, spark.createDataFrame([(t,) for t in taken], "slug string"),
        "_id", "base", "_id").collect()}
    assert [got[f"{i:04}"] for i in range(len(bases))] == _sequential(bases, taken)
    assert settled[0] == len(bases) and max(settled[1:]) <= 5
