"""Streaming ingestion from a topic into the position table and the raw message lake."""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from nadirflow.analytics.messages import (
    get_valid_readings,
    rejected,
    to_positions,
    decode_and_prune,
)
from nadirflow.session import run_concurrently
from nadirflow.sources.lake import MessageLake, Quarantine, arrival_second
from nadirflow.sources.positions import FirstMessageTable
from nadirflow.sources.spans import TimeSpans
from nadirflow.sources.store import PositionStore
from nadirflow.sources.topics import Topic
from nadirflow.sources.workspace import cached, new_folder_path
from nadirflow.streaming.runner import (
    DRAIN_TRIGGER,
    LIVE_TRIGGER,
    LiveTable,
    Sink,
    start_stream,
)

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class BatchCounts:
    """Row counts for one micro-batch. Messages neither rejected nor inserted were duplicates."""

    batch_id: int
    messages: int
    rejected: int
    inserted: int


@dataclass(frozen=True)
class Ingest:
    """Streaming job that parses and validates messages and stores deduplicated readings.

    The query is stateless: it deduplicates against the keys already in the target, so arbitrarily
    late duplicates are dropped and batch replays are idempotent. Invalid or duplicate messages
    never cause other rows to be lost, and a failed write stops the query before its offsets are
    committed. `batch_limit` counts messages for a `KafkaTopic` and files for a `FolderTopic`.
    """

    source: Topic
    target: PositionStore
    checkpoint: str
    quarantine: Quarantine
    trigger: str = LIVE_TRIGGER
    batch_limit: int | None = None

    @classmethod
    def in_workspace(
        cls, spark: SparkSession, source: Topic, batch_limit: int | None = None
    ) -> Self:
        """Create a job that ingests all available messages into a new shared workspace table."""
        root = new_folder_path(spark, "ingest")
        table = FirstMessageTable.in_workspace(spark)
        quarantine = Quarantine(f"{root}/quarantine")
        return cls(
            source, table, f"{root}/checkpoint", quarantine, DRAIN_TRIGGER, batch_limit
        )

    def start(
        self, after_batch: Callable[[BatchCounts], None] | None = None
    ) -> StreamingQuery:
        """Start the query at the beginning of the topic, or resume from the checkpoint."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = self._store(batch_df, batch_id)
            if after_batch:
                after_batch(counts)

        self.target.create()
        self.target.settle()
        messages = self.source.stream(self.target.spark, self.batch_limit)
        return start_stream(
            decode_and_prune(messages), process_batch, self.checkpoint, self.trigger
        )

    def run(self, max_batches: int | None = None) -> None:
        """Run until the query terminates, or stop it once `max_batches` batches are written.

        With `max_batches`, the query stops before its last batch commits, so a restart replays it.
        """
        limit_reached = threading.Event()
        written_batches = []

        def block_at_max_batches(counts: BatchCounts) -> None:
            written_batches.append(counts)
            if len(written_batches) == max_batches:
                limit_reached.set()
                while query.isActive:
                    time.sleep(_POLL_SECONDS)

        query = self.start(block_at_max_batches if max_batches else None)
        try:
            while not limit_reached.is_set() and not query.awaitTermination(
                _POLL_SECONDS
            ):
                pass
        finally:
            query.stop()

    def _store(self, batch_df: DataFrame, batch_id: int) -> BatchCounts:
        """Quarantine a decoded batch's invalid messages and insert its new readings."""

        def quarantine_invalid() -> None:
            if spans.untimed_rows:
                self.quarantine.add(rejected(batch_df), arrival_spans)

        def insert_valid() -> int:
            return spans.rows and self.target.insert_new(
                to_positions(get_valid_readings(batch_df)), spans
            )

        with cached(batch_df):
            reading_ts = when(col("reason").isNull(), col("ts_unix"))
            spans, arrival_spans = TimeSpans.of_either(
                batch_df, reading_ts, arrival_second()
            )
            _, num_inserted = run_concurrently(
                batch_df.sparkSession, quarantine_invalid, insert_valid
            )
        num_rejected = spans.untimed_rows
        total = spans.rows + spans.untimed_rows
        if total:
            log.info(
                "batch %d: inserted %d rows of %d messages",
                batch_id,
                num_inserted,
                total,
            )
        return BatchCounts(batch_id, total, num_rejected, num_inserted)


def land_messages(messages: DataFrame, sink: Sink) -> LiveTable:
    """Write each raw message, including malformed ones, once to a date-partitioned lake."""
    lake = MessageLake(sink.target)
    query = sink.start(messages, lambda batch_df, _: lake.add(batch_df))
    return LiveTable(query, lambda: lake.read(messages.sparkSession))
