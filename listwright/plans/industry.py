"""Predict a pro's industry from its profile category, subcategories and name.

A multinomial naive Bayes model trained with grouped counts: the features of
a pro are tokens ('cat:' bureau category, 'ht:' directory category, 'sub:'
each subcategory, 'w:' each name word). Training is two aggregations
(token x label counts, label totals); scoring explodes a pro's tokens, joins
the observed (token, label) counts and takes the best label per pro. The
model table grows with the vocabulary, not with the number of pros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions.lookup import INDUSTRY_NAMES
from listwright.functions.text import word_set
from listwright.session import checkpoint_root
from listwright.sources.tables import read_table

MISSING = ["None", "NoMatch", "nan"]


def token_array() -> F.Column:
    """Distinct features of a pro: 'cat:' bureau category, 'ht:' directory
    category, 'sub:' each subcategory, 'w:' each name word."""
    parts = F.concat(
        F.array(F.concat(F.lit("cat:"), F.col("bbb_category")),
                F.concat(F.lit("ht:"), F.col("ht_category"))),
        F.transform(F.coalesce("subcats", F.array().cast("array<string>")),
                    lambda s: F.concat(F.lit("sub:"), s)),
        F.transform(F.coalesce(word_set("company_name"), F.array().cast("array<string>")),
                    lambda w: F.concat(F.lit("w:"), w)))
    return F.array_distinct(F.filter(parts, lambda t: t.isNotNull()))


def tokens(pros: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(_id, *keep, token) features of each pro; a pro may have no tokens."""
    return pros.select("_id", *keep, F.explode(token_array()).alias("token"))


@dataclass
class Model:
    token_counts: DataFrame   # token, label, c
    label_stats: DataFrame    # label, prior, denom (log values)


def train(labelled: DataFrame) -> Model:
    """labelled: pros with a ``label`` column.

    The pros are read twice (token counts, document counts); the vocabulary
    size and token totals come from the (token, label) count table, which is
    checkpointed once and grows with the vocabulary only."""
    checkpoint_root(labelled.sparkSession)
    token_counts = (tokens(labelled, ("label",)).groupBy("token", "label")
                    .agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True))
    vocab = token_counts.select("token").distinct().count()
    # one row per known industry: a bounded table
    doc_rows = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("docs")).collect()
    docs = labelled.sparkSession.createDataFrame(doc_rows, "label string, docs bigint")
    n_docs = sum(r.docs for r in doc_rows)
    totals = token_counts.groupBy("label").agg(F.sum("c").alias("tokens"))
    k = len(INDUSTRY_NAMES)
    stats = (docs.join(totals, "label", "left")
             .select("label",
                     F.log((F.col("docs") + 1) / F.lit(n_docs + k)).alias("prior"),
                     F.log(F.coalesce("tokens", F.lit(0)) + F.lit(vocab + 1)).alias("denom")))
    return Model(token_counts, stats)


def predict(model: Model, pros: DataFrame) -> DataFrame:
    """(_id, industry) for every row of ``pros``."""
    tok = tokens(pros)
    base = (pros.select("_id", F.size(token_array()).alias("n"),
                        F.explode(F.array(*[F.lit(x) for x in INDUSTRY_NAMES])).alias("label"))
            # label_stats has one row per known industry at most
            .join(F.broadcast(model.label_stats), "label", "left"))
    hits = (tok.join(model.token_counts, "token")
            .groupBy("_id", "label").agg(F.sum(F.log(F.col("c") + 1)).alias("hit")))
    prior = F.coalesce(F.col("prior"), F.lit(-1e9))
    denom = F.coalesce(F.col("denom"), F.lit(0.0))
    scored = (base.join(hits, ["_id", "label"], "left")
              .select("_id", "label",
                      (prior - F.col("n") * denom + F.coalesce("hit", F.lit(0.0))).alias("s")))
    return scored.groupBy("_id").agg(F.max_by("label", F.struct("s", "label")).alias("industry"))


def split_pros(pros: DataFrame):
    labelled = pros.filter(F.col("pred_industry").isin(INDUSTRY_NAMES)).withColumn(
        "label", F.col("pred_industry"))
    missing = pros.filter(F.col("pred_industry").isNull()
                          | F.col("pred_industry").isin(MISSING))
    return labelled, missing


def predict_industry(pros: DataFrame) -> DataFrame:
    labelled, missing = split_pros(pros)
    return predict(train(labelled), missing)


def holdout_accuracy(pros: DataFrame, seed: int = 7) -> float:
    """Accuracy on a random fifth of the labelled pros, trained on the rest."""
    labelled, _ = split_pros(pros)
    test, train_rows = labelled.randomSplit([0.2, 0.8], seed)
    pred = predict(train(train_rows), test)
    j = pred.join(test.select("_id", "label"), "_id")
    row = j.agg(F.avg((F.col("industry") == F.col("label")).cast("double")).alias("a")).collect()
    return float(row[0].a or 0.0)


def run_predict_industry(spark: SparkSession, folder: str) -> DataFrame:
    return predict_industry(read_table(spark, folder, "pros"))
