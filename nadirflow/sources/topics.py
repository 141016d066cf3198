"""Keyed message topics, backed by Kafka or by a Parquet directory that emulates it.

Both are read as `schemas.ENVELOPE`, so downstream code is independent of the backend.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.streaming.listener import SourceProgress

from nadirflow.schemas import ENVELOPE
from nadirflow.sources import files
from nadirflow.sources.tables import stream_parquet

# Default Kafka consumer and producer options.
CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "kafka.session.timeout.ms": "30000",
    "kafka.request.timeout.ms": "40000",
}
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "gzip",
    "kafka.linger.ms": "10",
    "kafka.batch.size": "16384",
}

_BATCH_MESSAGES_PER_CORE = 100_000
_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    path: str

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages with `msg_key` and `msg_value` columns, preserving any extra columns.

        If `msg_offset` is missing, assign a partition, offset and timestamp as a broker would.
        """
        if "msg_offset" not in messages_df.columns:
            start_offset = self._next_offset(messages_df.sparkSession)
            messages_df = messages_df.withColumns(
                {
                    "partition_id": spark_partition_id().cast("long"),
                    "msg_offset": start_offset + monotonically_increasing_id(),
                    "broker_ts": current_timestamp(),
                }
            )
        messages_df.write.parquet(self.path, mode="append")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return spark.read.schema(ENVELOPE).parquet(self.path).select(*ENVELOPE.names)

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream all messages, reading at most `batch_limit` files per micro-batch."""
        return stream_parquet(spark, self.path, ENVELOPE, batch_limit)

    def backlog(self, spark: SparkSession) -> "FolderBacklog":
        """Return a consumer lag tracker for this topic."""
        return FolderBacklog(spark, self)

    def _next_offset(self, spark: SparkSession) -> int:
        if not files.exists(spark, self.path):
            return 0
        return self.read(spark).agg(zeroifnull(F.max("msg_offset") + 1)).first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options` extends or overrides defaults."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, df: DataFrame) -> None:
        """Publish each row's `msg_key` and `msg_value` with at-least-once delivery."""
        kafka_df = df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        options = self._options({**PRODUCER_OPTIONS, "topic": self.name})
        kafka_df.write.format("kafka").options(**options).mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the broker as a batch DataFrame."""
        options = self._options({**CONSUMER_OPTIONS, "subscribe": self.name})
        return _as_envelope(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with at most `batch_limit` messages per micro-batch."""
        num_cores = spark.sparkContext.defaultParallelism
        options = {
            **CONSUMER_OPTIONS,
            "subscribe": self.name,
            "maxOffsetsPerTrigger": str(
                batch_limit or num_cores * _BATCH_MESSAGES_PER_CORE
            ),
            # Split a hot partition across several tasks when one producer skews the load.
            "minPartitions": str(num_cores),
        }
        reader = spark.readStream.format("kafka").options(**self._options(options))
        return _as_envelope(reader.load())

    def backlog(self, spark: SparkSession) -> "KafkaBacklog":
        """Return a consumer lag tracker for this topic."""
        return KafkaBacklog(self.name)

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


class FolderBacklog:
    """Tracks consumer lag for a `FolderTopic`, counting the messages in each new file once."""

    def __init__(self, spark: SparkSession, topic: FolderTopic):
        self._spark, self._topic = spark, topic
        self._counted: set[str] = set()
        self._messages = 0

    def after(self, rows_read: int, progress: SourceProgress | None) -> int:
        """Return the number of unread messages once `rows_read` have been consumed."""
        if new_files := set(self._topic.read(self._spark).inputFiles()) - self._counted:
            paths = [unquote(uri) for uri in new_files]
            self._messages += files.read_parquet(self._spark, ENVELOPE, paths).count()
            self._counted |= new_files
        return self._messages - rows_read


@dataclass(frozen=True)
class KafkaBacklog:
    """Computes consumer lag for a Kafka topic from the offsets that Spark reports."""

    topic: str

    def after(self, rows_read: int, progress: SourceProgress | None) -> int | None:
        """Return the total offset lag after the batch in `progress`, or None if unavailable."""
        offsets = json.loads(progress.json) if progress else {}
        if not offsets.get("latestOffset"):
            return None
        consumed = offsets["endOffset"][self.topic]
        latest = offsets["latestOffset"][self.topic]
        return sum(
            offset - consumed.get(partition, 0) for partition, offset in latest.items()
        )


def open_topic(address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, otherwise a `FolderTopic`."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, topic_name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {address!r}")
    return KafkaTopic(servers, topic_name)


def _as_envelope(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
