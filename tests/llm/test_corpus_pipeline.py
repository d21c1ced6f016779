"""Stages of the corpus pipeline on small made-up documents."""

import pytest

import corpus_pipeline
from listwright.llm.quality import SYMBOL
from listwright.sources.tables import table_path

LINES = "\n".join(" ".join(f"w{k * 13 % 97}x{j}" for j in range(k, k + 10)) + "." for k in range(9))
#: The columns named like those that the stages use themselves come from the caller.
COLUMNS = "doc_id long, text string, source string, quality string, masked string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [LINES, f"{LINES}\nHome | News | About | Contact", None, "", "Too short.",
             f"{LINES}\nMy password: hunter22hunter22."]
    return spark.createDataFrame(
        [(k, t, "web" if k % 2 else None, "good", "no", len(t or "")) for k, t in enumerate(texts)], COLUMNS)


def test_near_duplicates_from_80_percent(spark):
    words = [f"w{k}" for k in range(104)]
    # 100 shingles each: ten changed words at the end leave 90 of 110 shared, 14 leave 86 of 114.
    texts = [words, words[:94] + [f"x{k}" for k in range(10)],
             words[:90] + [f"y{k}" for k in range(14)]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)],
                                 "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]


def test_quality_stage_drops_lines_and_documents(spark, docs):
    left = corpus_pipeline.clean_lines(spark, docs, "")
    assert left.schema.names == docs.columns
    got = {r.doc_id: r for r in left.collect()}
    assert sorted(got) == [0, 1, 5]
    assert got[1].text == LINES and got[1].n_chars == len(LINES)
    assert {(r.quality, r.masked) for r in got.values()} == {("good", "no")}


def test_quality_stage_assesses_each_document_once(spark, docs):
    plan = corpus_pipeline.clean_lines(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(SYMBOL) == 1


def test_secret_stage_masks_in_place(spark, docs):
    got = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert got[5].text == f"{LINES}\nMy [secret]" and got[5].n_chars == len(got[5].text)
    assert [got[k].text for k in range(5)] == [r.text for r in docs.orderBy("doc_id").collect()[:5]]
    assert got[2].masked == "no"


def test_mixing_repeats_whole_documents(spark, docs):
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} <= set(range(6))


def test_all_stages_in_a_row(spark, docs, tmp_path):
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(len(r.ids) == r.length for r in packed)
    none = tmp_path / "none"
    docs.limit(0).write.parquet(table_path(str(none), "documents"))
    assert corpus_pipeline.run(spark, str(none)).count() == 0
