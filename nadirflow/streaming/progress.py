"""Record the ingest query's progress metrics in a table for operations dashboards.

Each batch writes its row counts before its offsets are committed, so no batch is ever missing.
Spark reports rates and durations only after the commit; they are added on the next flush, and stay
null if the job is killed before then.
"""

import threading
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import StructType

from nadirflow.sources.keyed import KeyedTable
from nadirflow.streaming.ingest import BatchCounts, Ingest

# Flush interval for pending timing metrics while the stream is idle.
FLUSH_SECONDS = 10

_FINAL_REPORT_TIMEOUT_SECONDS = 30
_SCHEMA = (
    "batch_id long, run_id string, started_at timestamp, input_rows long, inserted_rows long, "
    "rejected_rows long, input_rows_per_second double, processed_rows_per_second double, "
    "batch_ms long, store_ms long, backlog_rows long"
)


def progress_table(ingest: Ingest, path: str) -> KeyedTable:
    """Return the metrics table: one row per micro-batch with counts, rates, durations and lag."""
    return KeyedTable(
        ingest.target.spark, path, StructType.fromDDL(_SCHEMA), ("batch_id",)
    )


def run_with_progress(
    ingest: Ingest, path: str, flush_seconds: float = FLUSH_SECONDS
) -> KeyedTable:
    """Run the ingest query until it terminates, writing per-batch metrics to a table."""
    query_manager = ingest.target.spark.streams
    table = progress_table(ingest, path)
    recorder = _ProgressRecorder(ingest, table)
    query_manager.addListener(recorder)
    try:
        recorder.run(flush_seconds)
    finally:
        query_manager.removeListener(recorder)
    return table


class _ProgressRecorder(StreamingQueryListener):
    """Listener that merges each batch's row counts with Spark's progress metrics."""

    def __init__(self, ingest: Ingest, table: KeyedTable):
        self._ingest, self._table = ingest, table
        self._backlog = ingest.source.backlog(table.spark)
        self._lock = threading.RLock()
        self._ended = threading.Event()
        self._run_id, self._rows_read = None, None
        self._untimed: dict[int, dict] = {}
        self._unwritten: dict[int, dict] = {}

    def run(self, flush_seconds: float) -> None:
        with self._lock:
            query = self._ingest.start(self._count)
            self._run_id = str(query.runId)
        try:
            while not query.awaitTermination(flush_seconds):
                self._write()
        finally:
            query.stop()
            self._ended.wait(_FINAL_REPORT_TIMEOUT_SECONDS)
            self._write()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        with self._lock:
            if (
                str(progress.runId) != self._run_id
                or progress.batchId not in self._untimed
            ):
                return
            row = self._untimed.pop(progress.batchId)
            if row["backlog_rows"] is None:
                row["backlog_rows"] = self._backlog.after(
                    self._rows_read, progress.sources[0]
                )
            self._unwritten[progress.batchId] = row | {
                "started_at": datetime.fromisoformat(progress.timestamp),
                "input_rows_per_second": progress.inputRowsPerSecond,
                "processed_rows_per_second": progress.processedRowsPerSecond,
                "batch_ms": progress.durationMs["triggerExecution"],
                "store_ms": progress.durationMs["addBatch"],
            }

    def onQueryTerminated(self, event) -> None:
        with self._lock:
            if str(event.runId) == self._run_id:
                self._ended.set()

    def _count(self, counts: BatchCounts) -> None:
        previously_inserted = 0
        if self._rows_read is None:
            self._rows_read, previously_inserted = self._recorded_before(
                counts.batch_id
            )
        self._rows_read += counts.messages
        backlog = self._backlog.after(self._rows_read, None)
        with self._lock:
            self._untimed[counts.batch_id] = self._unwritten[counts.batch_id] = {
                "batch_id": counts.batch_id,
                "run_id": self._run_id,
                "started_at": datetime.now(UTC),
                "input_rows": counts.messages,
                "inserted_rows": previously_inserted + counts.inserted,
                "rejected_rows": counts.rejected,
                "backlog_rows": backlog,
            }
            self._write()

    def _recorded_before(self, batch_id: int) -> tuple[int, int]:
        """Count the rows read by earlier batches and inserted by earlier attempts at this batch."""
        num_read = F.sum(when(col("batch_id") < batch_id, col("input_rows")))
        num_inserted = F.sum(when(col("batch_id") == batch_id, col("inserted_rows")))
        return (
            self._table.read()
            .agg(zeroifnull(num_read), zeroifnull(num_inserted))
            .first()
        )

    def _write(self) -> None:
        with self._lock:
            if rows := list(self._unwritten.values()):
                arrow_table = pa.Table.from_pylist(
                    rows, to_arrow_schema(self._table.schema)
                )
                updates_df = self._table.spark.createDataFrame(arrow_table).coalesce(1)
                self._table.upsert(updates_df, self._table.last_version() + 1)
                self._unwritten.clear()
