"""Scans and writes of the directory tables.

Every reader takes the folder that holds the table snapshots; the snapshot of
table ``name`` lives at ``{folder}/{name}.parquet`` (a file or a folder of
part files). Filters and projections applied afterwards are pushed into the
Parquet scan by Catalyst. Writers never replace an existing snapshot: a job's
new table goes to a new folder, and appended rows become new part files.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one directory table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the new snapshot of table ``name`` under ``folder``.

    Fails if that snapshot exists, so a job never overwrites the table it
    read; the columns are put in the declared order of the table."""
    path = table_path(folder, name)
    columns = [f.name for f in schemas.TABLES[name].fields] if name in schemas.TABLES \
        else df.columns
    df.select(*columns).write.mode("errorifexists").parquet(path)
    return path


def append_table(df: DataFrame, folder: str, name: str) -> str:
    """Add ``df``'s rows to table ``name`` (a folder of part files) as new
    part files; the rows already there are not rewritten."""
    path = table_path(folder, name)
    columns = [f.name for f in schemas.TABLES[name].fields] if name in schemas.TABLES \
        else df.columns
    df.select(*columns).write.mode("append").parquet(path)
    return path


def write_result(result, folder: str, **names: str) -> dict[str, str]:
    """Write every table of a job's result (new table, report, rejects) under
    ``folder`` and return their paths by field. A table is named after its field
    unless ``names`` says otherwise: ``write_result(result, out, table="pros")``."""
    tables = {f.name: getattr(result, f.name) for f in fields(result)}
    return {field: write_table(df, folder, names.get(field, field))
            for field, df in tables.items() if isinstance(df, DataFrame)}


#: How seed files are written: quoted values may hold line breaks, quotes inside them are
#: doubled, and a backslash is a character like any other.
SEED_CSV = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "emptyValue": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The seed list from UTF-8 CSV files with a header. Every value is text and comes back
    as written; a missing one is ''. A file is read by one task, as records may span
    lines, so a large list belongs in several files."""
    rows = spark.read.schema(schemas.SEEDS).options(**SEED_CSV).csv(path)
    return rows.select(*[F.coalesce(c, F.lit("")).alias(c) for c in rows.columns])


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """A plain-text run log as (line_no, value), line_no counted from 1.

    Line numbers come from the file offset order of a single text source; the
    numbering uses zipWithIndex-free window-less ids: each partition's count is
    offset by the counts of the partitions before it.
    """
    from listwright.operators.ids import dense_rank_in_order

    lines = spark.read.text(path).select(
        F.col("value"), F.monotonically_increasing_id().alias("_pos"))
    return dense_rank_in_order(lines, "_pos", "line_no", start=1).select(
        "line_no", "value")


def taken_slug_rows(companies: DataFrame, partner_slugs: DataFrame) -> DataFrame:
    """All slug holders as (holder, kind, slug), NULL slugs left out."""
    comp = companies.select(
        F.col("id").cast("string").alias("holder"), F.lit("company").alias("kind"),
        "slug")
    other = partner_slugs.select(
        F.lit(None).cast("string").alias("holder"), "kind", "slug")
    return comp.unionByName(other).filter(F.col("slug").isNotNull())
