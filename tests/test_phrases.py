import os

import pytest

from listwright.plans import phrases
from oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_match_subcategories(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(phrases.run_match_subcategories(spark, folder), folder, phrases.MATCH_SUBCATEGORIES_SQL)


def test_phrases_stand_word_by_word_in_one_text(spark):
    # Texts and services made up for the test.
    corpus = spark.createDataFrame(
        [("a", "We do DRAIN\x0bcleaning! Also roofs.", None, ["drain"], ["cleaning"]),
         ("b", "drain cleanings", ["drain", "cleaning"], [], None), ("c", None, None, None, [None]),
         ("d", "", ["gutter  guards, http://x.example/drain cleaning"], None, None)],
        "mongoid string, pro_text string, bbb_overview array<string>, bbb_categories array<string>, "
        "bbb_products_services array<string>")
    services = spark.createDataFrame([(1, "Drain Cleaning"), (2, "drain cleaning "), (3, "Roofs"), (4, "123"),
                                      (5, "Gutter Guards")], "id long, name string")
    got = {r.mongoid: r.subcats for r in phrases.match_subcategories(corpus, services).collect()}
    assert got == {"a": ["drain cleaning", "roofs"], "b": [], "c": [], "d": ["gutter guards"]}
    assert phrases.match_subcategories(corpus.limit(0), services).count() == 0
    assert all(r.subcats == [] for r in phrases.match_subcategories(corpus, services.limit(0)).collect())


def test_no_cross_join(spark, sf0001):
    plan = phrases.run_match_subcategories(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
