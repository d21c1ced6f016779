"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder), ``docs`` being what the stage before it
kept, and returns a DataFrame. All but the last return the columns they were
given. ``run`` writes each stage's result as Parquet under the shared checkpoint
folder and goes on from there, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.mixing import mixed_documents
from listwright.llm.near_duplicates import without_duplicates
from listwright.llm.packing import pack_documents
from listwright.llm.quality import assess
from listwright.llm.secret_scan import scan_secrets
from listwright.session import saved
from listwright.sources.tables import table_path

#: Share of five-word shingles from which documents count as near duplicates.
DUPLICATE_PERCENT = 80
#: 35 bands of 5 coordinates miss a pair at 80 % similarity once in a million.
DUPLICATE_BANDS = {"bands": 35, "rows": 5}


def _with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The given fields of ``row`` with a new text, and its length where that is a column."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in columns])


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines. NULL, empty and
    short texts are rejected; repeated rows are judged alike, and other columns stay."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    # A filter would be moved below the assessment and repeat it; it cannot pass a generator.
    judged = assess(rows).select("row", F.explode(F.array("quality")).alias("found"))
    return _with_text(judged.filter("found.kept"), F.col("found.cleaned"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates. Texts without words are no
    duplicates of each other, and a repeated row stays once."""
    return without_duplicates(docs, percent=DUPLICATE_PERCENT, **DUPLICATE_BANDS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of every secret. NULL and empty texts stay as
    they are, as do repeated rows and other columns."""
    found = scan_secrets(docs, docs.columns)
    return _with_text(found, F.coalesce(F.col("found.masked"), F.col("row.text")), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; NULL is a source too, and a
    NULL text has no weight."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences. A NULL text is empty."""
    return pack_documents(docs, with_ids=True)


STAGES = [("quality rules", clean_lines), ("near duplicates", drop_near_duplicates),
          ("secret scans", mask_secrets), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
