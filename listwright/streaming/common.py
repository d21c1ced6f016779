"""Shared pieces of the streaming jobs: sources, the batch log, run helpers.

Jobs that keep a result table per micro-batch (the patch upsert snapshots,
the small count tables) write it under a fresh path: micro-batch ``N`` reads
the table of batch ``N-1``, merges its own rows and writes a new one; a small
append-only log records which path holds batch ``N``. Nothing is overwritten
or deleted, so a batch that is re-run after a failure simply writes an equal
table and the log points at the newest one. Together with the query
checkpoint (which records the files already read and the state store) a
stopped job restarts without loss or double work.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright import schemas
from listwright.session import scratch_path

LOG_SCHEMA = "batch_id bigint, name string, path string, written_at timestamp"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a table snapshot (a single file or a folder)."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a one-character glob keeps the path a pattern, so a single-file table
    # and a folder of part files are both accepted
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written under ``path``, none if nothing has been written yet. Any
    other trouble in reading is an error, as a stream must not restart from nothing."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class BatchLog:
    """Append-only record of the snapshot path written for each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_batches"

    def new_path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}-{uuid.uuid4().hex[:8]}"

    def record(self, batch_id: int, name: str, path: str) -> None:
        row = [(int(batch_id), name, path, dt.datetime.now(dt.timezone.utc))]
        (self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_path))

    def _rows(self, name: str):
        log = stored_rows(self.spark, self.log_path, LOG_SCHEMA)
        return log.filter(F.col("name") == name).collect()

    def path_before(self, name: str, batch_id: int) -> str | None:
        """Snapshot of the latest batch before ``batch_id``."""
        rows = [r for r in self._rows(name) if r.batch_id < batch_id]
        if not rows:
            return None
        best = max(rows, key=lambda r: (r.batch_id, r.written_at))
        return best.path

    def latest(self, name: str) -> str | None:
        rows = self._rows(name)
        if not rows:
            return None
        return max(rows, key=lambda r: (r.batch_id, r.written_at)).path


def run_available(stream: DataFrame, handle_batch, checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now through ``handle_batch`` and stop."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def fresh_state_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def utc_day(ts_col: str):
    """Calendar day in UTC of a timestamp, independent of the session zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(ts_col)) / F.lit(micros_per_day)).cast("int"))
