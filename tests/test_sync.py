import os

import pytest

from listwright.plans import sync as q
from oracle import assert_same

CASES = [
    (q.run_fill_ratings, q.FILL_RATINGS_SQL),
    (q.run_flag_accredited, q.FLAG_ACCREDITED_SQL),
    (q.run_sync_place_ids, q.SYNC_PLACE_IDS_SQL),
    (q.run_write_back_ids, q.WRITE_BACK_IDS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, run, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(run(spark, folder), folder, sql)


def test_fill_report_statuses(spark, odd):
    from listwright.sources.tables import read_table
    res = q.fill_ratings(read_table(spark, odd, "pros"), read_table(spark, odd, "companies"))
    statuses = {r.status for r in res.report.collect()}
    assert statuses <= {"missing", "updated", "updated_duplicates"}
    # only bbb_rating may change
    before = {r.id: r for r in read_table(spark, odd, "companies").collect()}
    for r in res.table.collect():
        b = before[r.id]
        for c in r.asDict():
            if c != "bbb_rating":
                assert r[c] == b[c]
        if b.bbb_rating is not None:
            assert r.bbb_rating == b.bbb_rating


def test_write_back_env_column(spark, odd):
    from listwright.sources.tables import read_table
    res = q.write_back_ids(read_table(spark, odd, "pros"),
                           read_table(spark, odd, "companies"), "staging")
    assert res.table.columns[-1] == "staging_sql_id"


def test_sync_jobs_with_one_url_holding_a_third_of_the_rows(spark, odd):
    """A profile URL shared by a third of the pros and of the companies
    (made-up skew on the odd tables): every sync job still equals its SQL."""
    import tempfile

    from pyspark.sql import functions as F

    from listwright.sources.tables import read_table, write_table
    out = tempfile.mkdtemp(prefix="skew-")
    hot = "https://www.bureau.example/us/tx/austin/profile/plumber/hot-1"
    pros = read_table(spark, odd, "pros")
    comp = read_table(spark, odd, "companies")
    write_table(pros.withColumn("bbb_url", F.when(F.hash("_id") % 3 == 0, F.lit(hot))
                                .otherwise(F.col("bbb_url"))), out, "pros")
    write_table(comp.withColumn("bbb_url", F.when(F.col("id") % 3 == 0, F.lit(hot))
                                .otherwise(F.col("bbb_url"))), out, "companies")
    for run, sql in CASES:
        assert_same(run(spark, out), out, sql)


def test_rating_report_counts_filled_rows(spark):
    pros = spark.createDataFrame(
        [("1", "u1", "A", True), ("2", "u2", "Not Rated", True), ("3", "u3", "B", True),
         ("4", "u4", "B", True), ("5", "u5", "A", False)],
        "_id string, bbb_url string, bbb_rating string, in_production boolean")
    companies = spark.createDataFrame(
        [(1, "u1", None), (2, "u1", None), (3, "u2", None), (4, "u3", 1.0), (5, "u4", None)],
        "id long, bbb_url string, bbb_rating double")
    result = q.fill_ratings(pros, companies)
    assert {r.bbb_url: (r.n, r.status) for r in result.report.collect()} == {
        "u1": (2, "updated_duplicates"), "u2": (0, "missing"), "u3": (0, "missing"),
        "u4": (1, "updated")}
