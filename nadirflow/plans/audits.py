"""Audit queries for the topic, the pollers and the ingest writer."""

from pyspark.sql import DataFrame, SparkSession

from nadirflow.analytics import diagnosis, operations, polls, topic_audit
from nadirflow.plans import SNAPSHOT_TIME
from nadirflow.sources.tables import ATTEMPTS, MESSAGES, POLLS, POSITIONS


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings in the topic and report whether their values match."""
    return topic_audit.duplicate_readings(MESSAGES.read(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types observed each day with the expected schema."""
    return topic_audit.field_usage(MESSAGES.read(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages per vehicle."""
    return topic_audit.lateness(MESSAGES.read(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition."""
    return topic_audit.missing_offsets(MESSAGES.read(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: producers that account for at least 1% of the topic's messages."""
    return topic_audit.heavy_keys(MESSAGES.read(spark, data_dir))


def key_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or incorrect message keys and the partitions used by each vehicle."""
    return topic_audit.key_routing(MESSAGES.read(spark, data_dir))


def topic_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the position table with the topic for each day."""
    return topic_audit.reconcile(
        MESSAGES.read(spark, data_dir), POSITIONS.read(spark, data_dir)
    )


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's consecutive failed polls, which fell back to the orbit model."""
    return polls.outages(POLLS.read(spark, data_dir))


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingest writer's hourly throughput, failures and retries per partition."""
    return operations.writer_throughput(ATTEMPTS.read(spark, data_dir))


def writer_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ingest writer runs with the preceding downtime and skipped or reprocessed offsets."""
    return operations.writer_runs(ATTEMPTS.read(spark, data_dir))


def consumer_lag(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the writer's consumer lag per partition at each check in the last day."""
    return operations.consumer_lag(
        MESSAGES.read(spark, data_dir), ATTEMPTS.read(spark, data_dir), as_of
    )


def outage_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each gap in the stored history to the pipeline stage that lost the readings."""
    tables = (
        table.read(spark, data_dir) for table in (POSITIONS, POLLS, MESSAGES, ATTEMPTS)
    )
    return diagnosis.diagnose_silences(*tables)
