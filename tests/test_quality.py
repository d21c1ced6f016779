import json
import os

import pytest

from listwright.plans import quality as q
from oracle import assert_same, rows_of_sql

CASES = [
    (q.run_ingest_pros, q.INGEST_PROS_SQL),
    (q.run_sentinel_profile, q.SENTINEL_PROFILE_SQL),
    (q.run_company_integrity_report, q.INTEGRITY_SQL),
    (q.run_taken_slugs, q.TAKEN_SLUGS_SQL),
    (q.run_slug_conflicts, q.SLUG_CONFLICTS_SQL),
    (q.run_service_coverage, q.SERVICE_COVERAGE_SQL),
    (q.run_stale_ratings, q.STALE_RATINGS_SQL),
    (q.run_phone_match_companies, q.PHONE_MATCH_SQL),
    (q.run_unpublished_pros, q.UNPUBLISHED_PROS_SQL),
    (q.run_find_duplicates, q.FIND_DUPLICATES_SQL),
    (q.run_first_per_key, q.FIRST_PER_KEY_SQL),
    (q.run_match_report, q.MATCH_REPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, run, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(run(spark, folder), folder, sql)


def test_snapshot_json_round_trip(spark, odd):
    docs = {r.id: json.loads(r.doc) for r in q.run_company_snapshot_json(spark, odd).collect()}
    want = rows_of_sql(odd, "SELECT * FROM companies")
    cols = [f.name for f in q.schemas.COMPANIES.fields]
    assert len(docs) == len(want)
    for row in want:
        d = docs[row[0]]
        assert sorted(d) == sorted(cols)
        for c, v in zip(cols, row):
            if hasattr(v, "isoformat"):
                assert d[c] == v.strftime("%Y-%m-%dT%H:%M:%S.%f")
            elif isinstance(v, float):
                assert d[c] == pytest.approx(v)
            else:
                assert d[c] == v


def test_ingest_marker_counts(spark):
    from listwright.schemas import PROS
    row = [None] * len(PROS.fields)
    names = [f.name for f in PROS.fields]
    a = list(row); a[names.index("_id")] = "a"; a[names.index("company_name")] = "nan"
    a[names.index("logo")] = "No BBB logo"; a[names.index("pro_logo")] = ["None", "x"]
    b = list(row); b[names.index("_id")] = "b"; b[names.index("company_name")] = " None"
    b[names.index("bbb_rating")] = "Not Rated"; b[names.index("pro_logo")] = []
    df = spark.createDataFrame([tuple(a), tuple(b)], PROS)
    out, counts = q.normalise_markers(df)
    got = {r._id: r for r in out.collect()}
    assert got["a"].company_name is None and got["a"].logo is None
    assert got["a"].pro_logo == ["x"] and got["b"].pro_logo == []
    assert got["b"].company_name == " None" and got["b"].bbb_rating == "Not Rated"
    c = {r.column: r.replaced for r in counts.collect()}
    assert c["company_name"] == 1 and c["logo"] == 1 and c["pro_logo"] == 1
