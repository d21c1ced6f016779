import os

import pytest

from listwright.plans import merge as q
from oracle import assert_same

CASES = [
    (q.run_merge_companies, q.MERGE_COMPANIES_SQL),
    (q.run_merge_change_log, q.MERGE_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, run, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(run(spark, folder), folder, sql)


def test_merge_is_idempotent(spark, odd):
    from listwright.sources.tables import read_table
    comp = read_table(spark, odd, "companies")
    dec = read_table(spark, odd, "merge_decisions")
    once = q.merge_companies(comp, dec).table
    twice = q.merge_companies(once, dec).table
    assert sorted(once.collect()) == sorted(twice.collect())


def test_merge_metrics_add_up(spark, odd):
    from listwright.sources.tables import read_table
    comp = read_table(spark, odd, "companies")
    res = q.merge_companies(comp, read_table(spark, odd, "merge_decisions"))
    m = {r.metric: r.value for r in res.metrics.collect()}
    assert m["rows_read"] == comp.count()
    assert m["rows_deleted"] == res.deleted.count()
    assert m["rows_read"] - m["rows_deleted"] == res.table.count()
    assert m["groups_merged"] <= m["duplicate_groups"] <= m["duplicate_rows"] // 2
    assert m["groups_merged"] > 0


def test_merge_with_one_group_holding_a_third_of_the_rows(spark, odd):
    """A review-site URL shared by a third of the companies (made-up skew on
    the odd tables): the merge and its change log still equal the SQL."""
    import tempfile

    from pyspark.sql import functions as F

    from listwright.sources.tables import read_table, write_table
    out = tempfile.mkdtemp(prefix="skew-")
    comp = read_table(spark, odd, "companies")
    hot = "https://www.review.example/biz/hot-listing"
    skewed = comp.withColumn("yelp_url", F.when(F.col("id") % 3 == 0, F.lit(hot))
                             .otherwise(F.col("yelp_url")))
    write_table(skewed, out, "companies")
    write_table(read_table(spark, odd, "merge_decisions"), out, "merge_decisions")
    for run, sql in CASES:
        assert_same(run(spark, out), out, sql)
    merged = q.run_merge_companies(spark, out)
    assert merged.filter(F.col("yelp_url") == hot).count() == 1
