import os

import pytest

from listwright.plans import seeds as sd
from listwright.plans import subcats as q
from listwright.plans.columns import _CLEAN_TEXT, _SPECIAL
from listwright.sources.tables import read_seed_csv
from oracle import assert_same

LINK_SQL = f"""
WITH parsed AS ({q.LOAD_LOG_PARSE_SQL}),
svc AS (SELECT translate({_CLEAN_TEXT.format(x='name')}, '{_SPECIAL}', '') AS key, max(id) AS sid
        FROM service_types GROUP BY 1),
chosen AS (
  SELECT _id FROM pros WHERE _id IN (SELECT value FROM parsed WHERE kind = 'id')
  UNION
  SELECT min(_id) FROM pros WHERE company_name IN (SELECT value FROM parsed WHERE kind = 'name')
  GROUP BY company_name),
comp AS (SELECT bbb_url, min(id) AS cid FROM companies WHERE bbb_url IS NOT NULL
         GROUP BY bbb_url HAVING count(*) = 1),
items AS (
  SELECT p._id, c.cid, s.sid FROM pros p JOIN chosen USING (_id) JOIN comp c ON c.bbb_url = p.bbb_url
  CROSS JOIN unnest(list_distinct(p.subcats)) AS u(k) LEFT JOIN svc s ON s.key = u.k),
ok AS (SELECT _id FROM items GROUP BY _id HAVING count(*) = count(sid))
SELECT DISTINCT cid AS companyservicetype_id, sid AS servicetype_id FROM items
WHERE _id IN (SELECT _id FROM ok)
  AND (cid, sid) NOT IN (SELECT (companyservicetype_id, servicetype_id) FROM company_services)
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_log_parse(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(q.run_load_log_parse(spark, folder), folder, q.LOAD_LOG_PARSE_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_link_subcategories(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(q.run_link_subcategories(spark, folder), folder, LINK_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_clean_seeds(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(sd.run_clean_seeds(spark, folder), folder, sd.CLEAN_SEEDS_SQL)


def test_log_examples(spark):
    # log lines made up for the test
    lines = [(1, "pro_mongo_id : 5f1a00000000000000000001 "),
             (2, "x {'name': 'O'Neil Co', 'city': 'Austin'}"),
             (3, "pro_mongo_id: abc"), (4, "{'name':'tight'}"), (5, ""),
             (6, "2024-01-01 10:00:00 pro_mongo_id : zz")]
    df = spark.createDataFrame(lines, "line_no bigint, value string")
    got = [tuple(r) for r in q.parse_load_log(df).orderBy("line_no").collect()]
    assert got == [(1, "id", "5f1a00000000000000000001"), (2, "name", "O"),
                   (6, "id", "00")]


def test_search_urls_encoding(spark):
    df = spark.createDataFrame([(" 78701 ", "Heating & Air"), ("78701", "Heating & Air"),
                                ("", "x"), (None, "y"), ("12345", "Café/é")],
                               "zip_code string, category string")
    res = sd.clean_seeds(df)
    assert res.seeds.count() == 2 and res.rejects.count() == 2
    urls = {(r.category, r.page): r.url for r in sd.search_urls(res.seeds).collect()}
    assert "find_loc=78701&find_text=Heating+%26+Air&page=2&touched=1" in urls[("Heating & Air", 2)]
    assert "find_text=Caf%C3%A9%2F%C3%A9&page=1" in urls[("Café/é", 1)]
    m = {r.metric: r.value for r in res.metrics.collect()}
    assert m == {"seeds_read": 5, "seeds_kept": 2}


def test_seed_csv_comes_back_as_written(spark, tmp_path):
    # Seeds made up for the test.
    text = ('zip_code,category\n01234," Heat, ""Air"" \\ "\n,\n 7,"two\nlines\r\nand\\"\n,"\\"\n'
            'zip_code,category\né,\'x\'\n').encode()
    (tmp_path / "seeds.csv").write_bytes(text)
    got = [tuple(r) for r in read_seed_csv(spark, str(tmp_path / "seeds.csv")).collect()]
    assert got == [("01234", ' Heat, "Air" \\ '), ("", ""), (" 7", "two\nlines\r\nand\\"), ("", "\\"),
                   ("zip_code", "category"), ("é", "'x'")]
