"""Ingestion of readings from the position service through the topic into the position table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, octet_length, sha2, when

from nadirflow.analytics import messages, polls
from nadirflow.functions.metrics import lifetime_statistics
from nadirflow.jobs import backlog, publishing
from nadirflow.schemas import POSITION_COLUMNS
from nadirflow.sources.lake import Quarantine
from nadirflow.sources.positions import PositionTable
from nadirflow.sources.tables import ATTEMPTS, MESSAGES, POLLS, POSITIONS
from nadirflow.sources.topics import FolderTopic
from nadirflow.sources.workspace import new_folder_path
from nadirflow.streaming.ingest import Ingest, land_messages
from nadirflow.streaming.producer import start_producer
from nadirflow.streaming.runner import DRAIN_TRIGGER, Sink

_READING_COLUMNS = (
    "id",
    "ts_unix",
    "latitude",
    "longitude",
    "altitude_km",
    "velocity_kmh",
    "visibility",
)


def _read_published_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    return messages.decode(spark.read.parquet(topic.path)).select(
        col("msg_offset").alias("poll_id"),
        col("msg_key").cast("string"),
        *(
            "name",
            "id",
            "ts_unix",
            "latitude",
            "longitude",
            "altitude",
            "velocity",
            "visibility",
        ),
        "source",
    )


def normalize_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each position service response into a record, or report why it is invalid."""
    return polls.normalized_polls(POLLS.read(spark, data_dir))


def publish_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per poll to a new file-backed topic and return the messages."""
    topic = FolderTopic(new_folder_path(spark, "topic"))
    publishing.publish_polls(POLLS.read(spark, data_dir), topic)
    return _read_published_messages(spark, topic)


def stream_publish_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls to a new file-backed topic and return the deduplicated messages."""
    output_dir = new_folder_path(spark, "producer")
    topic = FolderTopic(f"{output_dir}/topic")
    poll_stream = POLLS.stream(spark, data_dir)
    start_producer(
        poll_stream, topic, f"{output_dir}/checkpoint", DRAIN_TRIGGER
    ).awaitTermination()
    return _read_published_messages(spark, topic).distinct()


def republish_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish stored positions to a new file-backed topic and return the messages."""
    topic = FolderTopic(new_folder_path(spark, "topic"))
    publishing.republish_positions(POSITIONS.read(spark, data_dir), topic)
    string_cols = (col(name).cast("string") for name in ("msg_key", "msg_value"))
    return spark.read.parquet(topic.path).select("record_id", *string_cols)


def parse_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message on a best-effort basis."""
    return messages.parsed_messages(MESSAGES.read(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected messages to separate directories and return the rejected ones."""
    output_dir = new_folder_path(spark, "sorted_messages")
    quarantine = Quarantine(f"{output_dir}/quarantine")
    accepted_topic = FolderTopic(f"{output_dir}/accepted")
    backlog.route_messages(MESSAGES.read(spark, data_dir), accepted_topic, quarantine)
    size = messages.value_bytes().alias("value_bytes")
    return quarantine.read(spark).select(
        "partition_id", "msg_offset", "broker_ts", "reason", size
    )


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new position table and return the table."""
    ingest = Ingest.in_workspace(spark, FolderTopic(MESSAGES.path(data_dir)))
    ingest.run()
    return ingest.target.read().select(*POSITION_COLUMNS)


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into a new data lake and return a fingerprint of each landed message."""
    lake = land_messages(
        MESSAGES.stream(spark, data_dir), Sink.in_workspace(spark, "lake")
    )
    return lake.final().select(
        "partition_id",
        "msg_offset",
        "landing_date",
        "broker_ts",
        lower(F.hex("msg_key")).alias("key_hex"),
        octet_length("msg_value").cast("long").alias("value_bytes"),
        sha2("msg_value", 256).alias("value_sha256"),
    )


def polls_to_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish polls, stream them into a table and summarise it."""
    topic = FolderTopic(new_folder_path(spark, "topic"))
    publishing.publish_polls(POLLS.read(spark, data_dir), topic)
    ingest = Ingest.in_workspace(spark, topic)
    ingest.run()

    vehicle_id = col("msg_key").cast("string").cast("long").alias("id")
    poll_counts = topic.read(spark).groupBy(vehicle_id).agg(count("*").alias("polls"))
    position_stats = ingest.target.read().groupBy("id").agg(*lifetime_statistics())
    return poll_counts.join(position_stats, "id").drop("stddev_alt", "stddev_vel")


def create_positions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a named position table, load the historical data and read it back using SQL."""
    table = PositionTable.in_workspace(spark)
    table.load(POSITIONS.read(spark, data_dir))
    return table.read()


def append_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a copy of the position table and label rows as stored or inserted."""
    existing = POSITIONS.read(spark, data_dir)
    table = PositionTable.in_workspace(spark)
    table.load(existing)
    origin = when(table.stored_by_now(), "stored").otherwise("inserted")
    quarantine = Quarantine(new_folder_path(spark, "quarantine"))
    backlog.merge_backlog(MESSAGES.read(spark, data_dir), table, quarantine)
    return table.read().select("record_id", *_READING_COLUMNS, origin.alias("origin"))


def lost_batch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings lost in failed batches into a new position table and return them."""
    recovered = backlog.recover_lost_batches(
        MESSAGES.read(spark, data_dir),
        ATTEMPTS.read(spark, data_dir),
        POSITIONS.read(spark, data_dir),
        PositionTable.in_workspace(spark),
    )
    return recovered.select("record_id", "attempt_id", *_READING_COLUMNS)
