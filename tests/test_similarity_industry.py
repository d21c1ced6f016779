import itertools

from listwright.functions.text import word_set
from listwright.plans import industry, similarity
from listwright.sources.tables import read_table


def test_near_duplicates_against_brute_force(spark, odd, sf001):
    for folder in (odd, sf001):
        comp = read_table(spark, folder, "companies")
        sets = {r.id: (r.state, set(r.w)) for r in
                comp.filter("state IS NOT NULL AND name IS NOT NULL")
                .select("id", "state", word_set("name").alias("w")).collect() if r.w}
        want = {}
        for (a, (sa, wa)), (b, (sb, wb)) in itertools.combinations(sorted(sets.items()), 2):
            if sa == sb:
                j = len(wa & wb) / len(wa | wb)
                if j >= 0.6:
                    want[(a, b)] = j
        rows = similarity.near_duplicate_names(comp).collect()
        got = {(r.id_a, r.id_b): r.jaccard for r in rows}
        assert len(got) == len(rows)
        for k, j in got.items():
            assert abs(want[k] - j) < 1e-12
        strong = [k for k, j in want.items() if j >= 0.8]
        assert all(k in got for k in strong)


def test_near_duplicates_made_up_names(spark):
    # names made up for the test
    rows = [(1, "Acme Plumbing LLC", "TX"), (2, "acme plumbing, llc", "TX"),
            (3, "Acme Plumbing LLC", "CA"), (4, "Acme Roofing", "TX"), (5, None, "TX"),
            (6, "123", "TX"), (7, "Acme Plumbing & Drain LLC", "TX")]
    df = spark.createDataFrame(rows, "id bigint, name string, state string")
    got = {(r.id_a, r.id_b): round(r.jaccard, 4)
           for r in similarity.near_duplicate_names(df).collect()}
    assert got == {(1, 2): 1.0, (1, 7): 0.75, (2, 7): 0.75}


def test_near_duplicates_repeated_name(spark):
    # branches of one made-up chain: the same name many times in one state
    rows = [(i, "Acme Plumbing", "TX") for i in range(1, 41)]
    rows += [(100, "acme plumbing co", "TX"), (101, "Acme Plumbing", "OK")]
    df = spark.createDataFrame(rows, "id bigint, name string, state string")
    got = similarity.near_duplicate_names(df).collect()
    pairs = {(r.id_a, r.id_b): round(r.jaccard, 4) for r in got}
    assert len(pairs) == len(got)
    want = {(a, b): 1.0 for a in range(1, 41) for b in range(a + 1, 41)}
    want.update({(a, 100): 0.6667 for a in range(1, 41)})
    assert pairs == want


def test_industry_holdout_accuracy(spark, sf001):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert industry.holdout_accuracy(read_table(spark, folder, "pros")) >= 0.8


def test_industry_predictions_are_known_names(spark, odd):
    out = industry.run_predict_industry(spark, odd).collect()
    assert out and all(r.industry in industry.INDUSTRY_NAMES for r in out)
    assert len({r._id for r in out}) == len(out)
