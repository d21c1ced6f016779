"""Several tables published together.

A run writes the rows it adds to each table under a folder of its own. They belong to the
tables only from the moment that a commit record names the run: a run that was
stopped halfway left files, but no reader sees them, and it can simply be started again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from listwright import schemas
from listwright.sources.tables import read_table, write_table

COMMITS = "_commits"
COMMIT_SCHEMA = "run string, table string"


def commit_run(tables: dict[str, DataFrame], folder: str) -> str:
    """Add each DataFrame's rows to the table of its name, all at once; returns the run's name.
    The record is one file, which the file system shows whole or not at all."""
    run = uuid.uuid4().hex
    for name, rows in tables.items():
        write_table(rows, f"{folder}/runs/{run}", name)
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(run, name) for name in tables], COMMIT_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{folder}/{COMMITS}")
    return run


def read_with_runs(spark: SparkSession, folder: str, runs_folder: str, name: str) -> DataFrame:
    """A table with the rows of all committed runs."""
    table = read_table(spark, folder, name)
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{runs_folder}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return table
    # One row for each committed run, not for the rows it added.
    paths = [f"{runs_folder}/runs/{r.run}/{name}.parquet" for r in commits.filter(commits.table == name).collect()]
    return table.unionByName(spark.read.schema(schemas.TABLES[name]).parquet(*paths)) if paths else table
