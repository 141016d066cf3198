"""Helpers for starting streaming queries and writing their results to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nadirflow.constants import TRIGGER_SECONDS
from nadirflow.session import overridden, get_shuffle_partitions
from nadirflow.sources.keyed import KeyedTable
from nadirflow.sources.workspace import new_folder_path

# Triggers: run a micro-batch every two seconds until stopped, or process available data and exit.
LIVE_TRIGGER = f"{TRIGGER_SECONDS} seconds"
DRAIN_TRIGGER = "drain"

# Applied only when not set on the session. RocksDB allows state to exceed executor memory.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def start_stream(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: str,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `handler`.

    An error in `handler` stops the query. The last batch is replayed after a failure, so `handler`
    must be idempotent.
    """
    spark = df.sparkSession
    trigger_args = (
        {"availableNow": True}
        if trigger == DRAIN_TRIGGER
        else {"processingTime": trigger}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(handler)
        .trigger(**trigger_args)
    )
    defaults = {
        **_STREAM_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with overridden(spark, overrides):
        return writer.start(checkpointLocation=checkpoint_dir)


def with_heartbeat(df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even when no data arrives, without adding rows."""
    heartbeat_df = df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return df.unionByName(
        heartbeat_df.filter(lit(False)).select(), allowMissingColumns=True
    )


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a `read` function that returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then return its result."""
        self.query.awaitTermination()
        return self.read()

    def viewed(self, transform: Callable[[DataFrame], DataFrame]) -> "LiveTable":
        """Return a `LiveTable` for the same query that applies `transform` on read."""
        return LiveTable(self.query, lambda: transform(self.read()))


@dataclass(frozen=True)
class Sink:
    """Output location, checkpoint location, trigger and watermark for a streaming query.

    By default there is no watermark: late rows are accepted and state is retained indefinitely.
    With a `lateness` such as '7 days', jobs with per-message or per-window state evict it after
    that delay and drop rows that are older than the watermark.
    """

    target: str
    checkpoint: str
    trigger: str = LIVE_TRIGGER
    lateness: str | None = None

    @classmethod
    def in_workspace(cls, spark: SparkSession, purpose: str) -> Self:
        """Create a sink in a new workspace directory for a single run over all available input."""
        root = new_folder_path(spark, purpose)
        return cls(f"{root}/tables", f"{root}/checkpoint", DRAIN_TRIGGER)

    def table(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        period: tuple[str, str] | None = None,
    ) -> KeyedTable:
        """Return the keyed table `name` under this sink's target directory."""
        return KeyedTable(
            spark, f"{self.target}/{name}", schema, tuple(keys), period=period
        )

    def watermarked(self, df: DataFrame, event_time_col: str) -> DataFrame:
        """Add a watermark on `event_time_col` if `lateness` is set."""
        return df.withWatermark(event_time_col, self.lateness) if self.lateness else df

    def start(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `start_stream` with this sink's checkpoint location and trigger."""
        return start_stream(df, handler, self.checkpoint, self.trigger)

    def keep(self, updates_df: DataFrame, name: str, keys: Sequence[str]) -> LiveTable:
        """Upsert the changed rows of a streaming aggregation into a table after each batch."""
        table = self.table(updates_df.sparkSession, name, updates_df.schema, keys)
        return LiveTable(self.start(updates_df, table.upsert), table.read)
