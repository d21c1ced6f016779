"""Find the directory's services in what businesses write about themselves.

All services are searched for at once. A text is cut into words, and its runs of one
word, of two words and so on, up to the longest service name, are joined with the
names. The work for a text depends on its length and on how many different lengths
names have, not on how many services there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions import text
from listwright.operators.joins import broadcast_if_small
from listwright.plans.columns import _CLEAN_TEXT, _SPECIAL, _WS
from listwright.sources.tables import read_table

TEXT_LISTS = ["bbb_overview", "bbb_categories", "bbb_products_services"]


def _words(c):
    return F.array_remove(F.split(c, f"[{text.WS_CLASS}]+"), "")


def _runs(words: str, n: int):
    """Every run of ``n`` words; NULL at places with fewer words left."""
    return F.transform(words, lambda _, i: F.when(
        i + n <= F.size(words), F.array_join(F.slice(words, i + 1, n), " ")))


def find_phrases(texts: DataFrame, phrases: DataFrame, id_col: str) -> DataFrame:
    """Distinct (id_col, phrase): which of the ``phrases`` stand, word by word, in one of the
    texts of an id. Both are compared as they are; a phrase without words is never found."""
    wanted = (phrases.select("phrase", _words("phrase").alias("_words")).distinct()
              .select("phrase", F.size("_words").alias("_n"),
                      F.array_join("_words", " ").alias("_run")).filter("_n > 0"))
    # One row for each number of words that a phrase has.
    lengths = sorted(r._n for r in wanted.select("_n").distinct().collect())
    words = texts.select(id_col, _words("text").alias("_words"))
    runs = F.concat(F.array().cast("array<string>"), *[_runs("_words", n) for n in lengths])
    return (words.select(id_col, F.explode(F.array_distinct(runs)).alias("_run"))
            .filter("_run IS NOT NULL")
            .join(broadcast_if_small(wanted.select("phrase", "_run")), "_run")
            .select(id_col, "phrase").distinct())


def match_subcategories(corpus: DataFrame, service_types: DataFrame) -> DataFrame:
    """(mongoid, subcats) for every corpus document: the lookup keys of the services that
    its texts name, sorted; an empty list if there are none."""
    lists = [F.coalesce(c, F.array().cast("array<string>")) for c in TEXT_LISTS]
    texts = (corpus.select("mongoid", F.explode(F.concat(F.array("pro_text"), *lists)).alias("text"))
             .filter("text IS NOT NULL").select("mongoid", text.service_key("text").alias("text")))
    keys = service_types.select(text.service_key("name").alias("phrase"))
    found = (find_phrases(texts, keys, "mongoid").groupBy("mongoid")
             .agg(F.sort_array(F.collect_list("phrase")).alias("subcats")))
    return corpus.select("mongoid").join(found, "mongoid", "left").select(
        "mongoid", F.coalesce("subcats", F.array().cast("array<string>")).alias("subcats"))


def run_match_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    return match_subcategories(read_table(spark, folder, "corpus"),
                               read_table(spark, folder, "service_types"))


def _spaced(x: str) -> str:
    """A text in its lookup form, with one space around and between its words."""
    key = f"translate({_CLEAN_TEXT.format(x=x)}, '{_SPECIAL}', '')"
    return f"regexp_replace(' ' || {key} || ' ', '[{_WS}]+', ' ', 'g')"


# Every service is tried on every text.
MATCH_SUBCATEGORIES_SQL = f"""
WITH keys AS (SELECT DISTINCT translate({_CLEAN_TEXT.format(x='name')}, '{_SPECIAL}', '') AS key,
                     {_spaced('name')} AS run FROM service_types),
texts AS (SELECT mongoid, {_spaced('t')} AS t FROM (
  SELECT mongoid, unnest([pro_text] || coalesce(bbb_overview, []) || coalesce(bbb_categories, [])
                         || coalesce(bbb_products_services, [])) AS t FROM corpus) WHERE t IS NOT NULL),
found AS (SELECT mongoid, list_sort(list(DISTINCT key)) AS subcats
          FROM texts JOIN keys ON trim(run) <> '' AND contains(t, run) GROUP BY mongoid)
SELECT mongoid, coalesce(subcats, []) AS subcats FROM corpus LEFT JOIN found USING (mongoid)
"""
