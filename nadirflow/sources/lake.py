"""Parquet storage for raw messages: the long-term data lake and the quarantine."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds
from pyspark.sql.types import StructType

from nadirflow.functions.clock import utc_date
from nadirflow.schemas import ENVELOPE
from nadirflow.sources import files
from nadirflow.sources.spans import TimeSpans

_MESSAGE_KEY_COLUMNS = ["partition_id", "msg_offset"]

# A micro-batch spans a date or two and is shuffled only for deduplication. A backlog with more
# dates than this is also rebalanced by date, or every task would write a small file per date.
_DATES_PER_TASK = 4


@dataclass(frozen=True)
class MessageLake:
    """Deduplicated raw messages, partitioned by `landing_date` (the UTC arrival date).

    A lake can be replayed by opening its path as a `FolderTopic`.
    """

    path: str

    def add(self, messages_df: DataFrame) -> None:
        """Append only new messages, making retries and redeliveries idempotent."""
        deduplicated_df = messages_df.select(*ENVELOPE.names).dropDuplicates(
            _MESSAGE_KEY_COLUMNS
        )
        _append_new_messages(
            deduplicated_df, self.path, TimeSpans.of(messages_df, arrival_second())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages, including `landing_date`."""
        return _read_or_empty(
            spark, self.path, StructType(list(ENVELOPE)).add("landing_date", "date")
        )


@dataclass(frozen=True)
class Quarantine:
    """Dead-letter store of raw messages and their rejection `reason`, for inspection and replay.

    Like the lake, it is deduplicated and partitioned by `landing_date`.
    """

    path: str
    schema: ClassVar[StructType] = StructType(list(ENVELOPE)).add("reason", "string")

    def add(
        self, messages_df: DataFrame, arrival_spans: TimeSpans | None = None
    ) -> None:
        """Append rejected messages that aren't already stored. The input must be deduplicated.

        Pass `arrival_spans`, precomputed from `arrival_second`, to avoid an extra scan.
        """
        _append_new_messages(
            messages_df,
            self.path,
            arrival_spans or TimeSpans.of(messages_df, arrival_second()),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all quarantined messages."""
        return _read_or_empty(spark, self.path, self.schema).select(*self.schema.names)


def arrival_second() -> Column:
    """Return the broker arrival time in epoch seconds."""
    return unix_seconds("broker_ts")


def _append_new_messages(
    deduplicated_df: DataFrame, path: str, spans: TimeSpans
) -> None:
    """Append new messages. Duplicates share an arrival time, so only `spans` is scanned."""
    spark = deduplicated_df.sparkSession
    new_df = deduplicated_df
    if overlapping_dates := files.list_partition_values(
        spark, path, "landing_date"
    ).intersection(spans.dates):
        stored_df = files.read_parquet(
            spark, ENVELOPE, [f"{path}/landing_date={d}" for d in overlapping_dates]
        )
        candidates_df = stored_df.filter(spans.hold("broker_ts", as_timestamp=True))
        new_df = deduplicated_df.join(
            candidates_df.select(*_MESSAGE_KEY_COLUMNS),
            _MESSAGE_KEY_COLUMNS,
            "left_anti",
        )
    new_df = new_df.withColumn("landing_date", utc_date(arrival_second()))
    if len(spans.dates) > _DATES_PER_TASK:
        new_df = new_df.hint("rebalance", "landing_date")
    new_df = new_df.sortWithinPartitions("landing_date", "broker_ts")
    new_df.write.parquet(path, mode="append", partitionBy="landing_date")


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the path, or return an empty DataFrame if no write has created it yet."""
    return files.read_parquet(
        spark, schema, [path] if files.exists(spark, path) else []
    )
