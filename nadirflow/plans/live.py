"""Streaming queries that process all available input and return the final output table."""

from pyspark.sql import DataFrame, SparkSession

from nadirflow.plans import SNAPSHOT_TIME
from nadirflow.sources.tables import BANDS, MESSAGES, POLLS, POSITIONS, SITES
from nadirflow.streaming import deliveries, sequences, transport, vehicles
from nadirflow.streaming.runner import Sink


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position per vehicle from the message stream."""
    sink = Sink.in_workspace(spark, "latest_positions")
    return vehicles.latest_positions(MESSAGES.stream(spark, data_dir), sink).final()


def stream_running_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime statistics per vehicle from the position stream."""
    sink = Sink.in_workspace(spark, "running_statistics")
    return vehicles.running_statistics(POSITIONS.stream(spark, data_dir), sink).final()


def stream_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle metrics and range checks over one-hour windows with a five-minute slide."""
    sink = Sink.in_workspace(spark, "sliding_metrics")
    return vehicles.sliding_metrics(POSITIONS.stream(spark, data_dir), sink).final()


def stream_site_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vehicles in range of each ground site per five-minute window."""
    sink = Sink.in_workspace(spark, "site_contacts")
    positions = POSITIONS.stream(spark, data_dir)
    sites = SITES.read(spark, data_dir)
    return vehicles.contacts_per_site(positions, sites, sink).final()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's messages into sessions of continuously fresh data."""
    sink = Sink.in_workspace(spark, "sessions")
    return sequences.fresh_sessions(MESSAGES.stream(spark, data_dir), sink).final()


def stream_stale_alerts(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Return open and cleared stale-data alerts for vehicles."""
    sink = Sink.in_workspace(spark, "stale_alerts")
    return sequences.stale_alerts(
        POSITIONS.stream(spark, data_dir), sink, as_of
    ).final()


def stream_region_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event each time a vehicle enters a different region."""
    sink = Sink.in_workspace(spark, "region_entries")
    positions = POSITIONS.stream(spark, data_dir)
    bands = BANDS.read(spark, data_dir)
    return sequences.region_entries(positions, bands, sink).final()


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume and rejections per partition and minute."""
    sink = Sink.in_workspace(spark, "throughput")
    return transport.topic_throughput(MESSAGES.stream(spark, data_dir), sink).final()


def stream_poll_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which polls were delivered to the topic within one minute."""
    sink = Sink.in_workspace(spark, "deliveries")
    polls = POLLS.stream(spark, data_dir)
    messages = MESSAGES.stream(spark, data_dir)
    return deliveries.poll_deliveries(polls, messages, sink).final()


def stream_api_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position service availability per minute and flag downtime."""
    sink = Sink.in_workspace(spark, "availability")
    return transport.service_availability(POLLS.stream(spark, data_dir), sink).final()
