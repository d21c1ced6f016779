import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from listwright import schemas
from listwright.operators.patch import fold_patches
from listwright.plans import patches as q
from listwright.sources.tables import read_table
from oracle import assert_same

CASES = [
    (q.run_apply_item_patches, q.APPLY_ITEM_PATCHES_SQL),
    (q.run_collapse_duplicate_pros, q.COLLAPSE_DUPLICATE_PROS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, run, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(run(spark, folder), folder, sql)


def _pro(i, url, name):
    row = {f.name: None for f in schemas.PROS.fields}
    row.update(_id=i, bbb_url=url, company_name=name, phone_no="1")
    return tuple(row[f.name] for f in schemas.PROS.fields)


def _patch(pid, minute, url, present, **vals):
    row = {f.name: None for f in schemas.PRO_PATCHES.fields}
    row.update(patch_id=pid, emitted_at=dt.datetime(2024, 1, 1, 0, minute),
               source="listing", bbb_url=url, present_fields=present, **vals)
    return tuple(row[f.name] for f in schemas.PRO_PATCHES.fields)


@pytest.fixture
def small(spark):
    pros = spark.createDataFrame(
        [_pro("a", "u1", "A"), _pro("b", "u1", "B"), _pro("c", "u2", "C"),
         _pro("d", None, "D"), _pro("e", "u1/", "E")], schemas.PROS)
    patches = spark.createDataFrame([
        _patch(1, 1, "u1", ["company_name"], company_name="new1"),
        _patch(2, 5, "u1", ["company_name", "phone_no"], company_name="None", phone_no=None),
        _patch(3, 3, "u1", ["company_name"], company_name="late"),
        _patch(3, 3, "u1", ["company_name"], company_name="late"),
        _patch(4, 2, "u9", ["company_name"], company_name="nobody"),
        _patch(5, 2, None, ["company_name"], company_name="nokey"),
        _patch(6, 9, "u2", ["city"], company_name="not held"),
    ], schemas.PRO_PATCHES)
    return pros, patches


def test_apply_semantics(small):
    pros, patches = small
    res = q.apply_item_patches(pros, patches)
    got = {r._id: (r.company_name, r.phone_no, r.city) for r in res.table.collect()}
    # 'late' (minute 3) beats 'new1'; the 'None' at minute 5 is not held;
    # the held NULL phone overwrites; trailing slash is another key.
    assert got == {"a": ("late", None, None), "b": ("late", None, None),
                   "c": ("C", "1", None), "d": ("D", "1", None), "e": ("E", "1", None)}
    assert [r.bbb_url for r in res.unmatched.collect()] == ["u9"]
    audit = {(r._id, r.column) for r in res.audit.collect()}
    assert ("a", "company_name") in audit and ("a", "phone_no") in audit
    assert not any(i == "c" for i, _ in audit)


def test_items_without_a_time_come_first(spark):
    pros = spark.createDataFrame([_pro("a", "u1", "A")], schemas.PROS)
    patches = spark.createDataFrame([
        _patch(4, 0, "u1", ["company_name", "city"], company_name="untimed", city="Ames"),
        _patch(5, 0, "u1", ["company_name"], company_name="untimed, larger id"),
        _patch(1, 1, "u1", ["city"], city=None)], schemas.PRO_PATCHES
    ).withColumn("emitted_at", F.expr("CASE WHEN patch_id < 4 THEN emitted_at END"))
    for run in (q.apply_item_patches, q.collapse_duplicate_pros):
        row, = run(pros, patches).table.collect()
        assert (row.company_name, row.city) == ("untimed, larger id", None)


def test_fold_shuffles_one_value_per_field(spark, odd):
    folded = fold_patches(read_table(spark, odd, "pro_patches"))
    plan = spark._jvm.PythonSQLUtils.explainString(folded._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"Exchange\s+Input \[(\d+)\]", plan)
    assert shuffled == [str(1 + len(schemas.PATCH_FIELDS))]


def test_apply_twice_is_once(small):
    pros, patches = small
    once = q.apply_item_patches(pros, patches).table
    twice = q.apply_item_patches(once, patches).table
    assert sorted(once.collect()) == sorted(twice.collect())


def test_collapse_semantics(small):
    pros, patches = small
    res = q.collapse_duplicate_pros(pros, patches)
    got = {r._id: r.company_name for r in res.table.collect()}
    assert got == {"a": "late", "c": "C", "d": "D", "e": "E"}
    assert [(r.bbb_url, r._id) for r in res.deleted.collect()] == [("u1", "b")]
    assert [r.bbb_url for r in res.unmatched.collect()] == ["u9"]
    assert {r._id for r in res.audit.collect()} == {"a"}


def test_collapse_keeps_duplicates_without_a_patch(spark):
    pros = spark.createDataFrame(
        [_pro("a", "u1", "A"), _pro("b", "u1", "B"), _pro("c", None, "C"), _pro("d", None, "D"),
         _pro("f", "", "F"), _pro("e", "", "E")], schemas.PROS)
    patches = spark.createDataFrame([
        _patch(1, 1, "", ["company_name"], company_name=None),
        _patch(2, 1, None, ["company_name"], company_name="nokey")], schemas.PRO_PATCHES)
    res = q.collapse_duplicate_pros(pros, patches)
    assert {r._id: r.company_name for r in res.table.collect()} == {
        "a": "A", "b": "B", "c": "C", "d": "D", "e": None}
    assert [(r.bbb_url, r._id) for r in res.deleted.collect()] == [("", "f")]
    assert res.unmatched.count() == 0
    assert q.collapse_duplicate_pros(pros, patches.limit(0)).table.count() == 6


def test_collapse_reads_the_items_once(spark, odd):
    plan = q.run_collapse_duplicate_pros(spark, odd)._jdf.queryExecution().executedPlan()
    # the items, the documents, and the documents' ids and URLs
    assert plan.toString().count("FileScan") == 3


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_validate_items_against_sql(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(q.run_validate_items(spark, folder), folder, q.VALIDATE_ITEMS_SQL)


def test_validate_items_rules(spark):
    # crawl items made up for the test
    base = {f.name: None for f in schemas.PRO_PATCHES.fields}
    rows = []
    for pid, present, name, zip_code in [
            (1, ["company_name", "zip_code"], "Acme", "78701"),
            (2, ["company_name", "zip_code"], "Acme", "787"),
            (3, ["zip_code"], "Acme", "78701"),
            (4, ["company_name"], "None", None),
            (5, ["company_name"], None, None),
            (6, ["company_name"], "Zeta", "1234567")]:
        r = dict(base, patch_id=pid, emitted_at=None, source="s", bbb_url="u",
                 present_fields=present, company_name=name, zip_code=zip_code)
        rows.append(tuple(r[f.name] for f in schemas.PRO_PATCHES.fields))
    df = spark.createDataFrame(rows, schemas.PRO_PATCHES)
    res = q.validate_items(df)
    got = {r.patch_id: (r.present_fields, r.zip_code) for r in res.items.collect()}
    assert got == {1: (["company_name", "zip_code"], "78701"), 2: (["company_name"], None),
                   6: (["company_name"], "1234567")}
    assert {r.patch_id: r.reason for r in res.rejects.collect()} == {
        3: "no_name", 4: "no_name", 5: "no_name"}


def test_upsert_records(spark):
    from listwright.operators.patch import upsert_records
    # documents and records made up for the test
    pros = spark.createDataFrame(
        [("p1", "u1", "Old", None, ["a.png"]), ("p2", "u1", "Old", "1", None),
         ("p3", "u2", "Keep", "2", None), ("p4", None, "NoUrl", None, None)],
        "_id string, bbb_url string, company_name string, phone_no string, "
        "pro_logo array<string>")
    records = spark.createDataFrame(
        [("u1", "New", None, "b.png"), ("u9", "Fresh", "9", None), ("u9", "Zed", "9", None),
         (None, "Lost", None, None)],
        "bbb_url string, company_name string, phone_no string, pro_logo string")
    res = upsert_records(pros, records)
    got = {(r._id, r.bbb_url): (r.company_name, r.phone_no, r.pro_logo)
           for r in res.table.collect()}
    import hashlib
    new_id = hashlib.sha256(b"u9").hexdigest()[:24]
    assert got == {("p1", "u1"): ("New", None, ["b.png"]), ("p2", "u1"): ("New", "1", ["b.png"]),
                   ("p3", "u2"): ("Keep", "2", None), ("p4", None): ("NoUrl", None, None),
                   (new_id, "u9"): ("Fresh", "9", None)}
    assert [r.bbb_url for r in res.updated_keys.collect()] == ["u1"]


def test_patch_jobs_with_one_url_holding_a_third_of_the_items(spark, odd):
    """A third of the crawl items patch one URL that several pros hold
    (made-up skew on the odd tables): both patch jobs still equal their SQL."""
    import tempfile

    from pyspark.sql import functions as F

    from listwright.sources.tables import read_table, write_table
    out = tempfile.mkdtemp(prefix="skew-")
    hot = "https://www.bureau.example/us/tx/austin/profile/plumber/hot-1"
    pros = read_table(spark, odd, "pros")
    patches = read_table(spark, odd, "pro_patches")
    write_table(pros.withColumn("bbb_url", F.when(F.hash("_id") % 7 == 0, F.lit(hot))
                                .otherwise(F.col("bbb_url"))), out, "pros")
    write_table(patches.withColumn("bbb_url", F.when(F.col("patch_id") % 3 == 0, F.lit(hot))
                                   .otherwise(F.col("bbb_url"))), out, "pro_patches")
    for run, sql in CASES:
        assert_same(run(spark, out), out, sql)
