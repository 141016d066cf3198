"""Live vehicle tables maintained by streaming aggregations.

Each task pre-aggregates its rows before the shuffle to the state store, so a high-volume vehicle
does not cause skew. Only changed rows are written after each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, unix_seconds, window

from nadirflow.analytics.messages import get_valid_readings, decode
from nadirflow.constants import CHECK_INTERVAL_SECONDS, HOUR
from nadirflow.functions.metrics import (
    lifetime_statistics,
    metric_means,
    range_checks,
    record_rate,
)
from nadirflow.operators.proximity import find_site_contacts
from nadirflow.operators.selection import first_per_group, filter_identified
from nadirflow.schemas import ARRIVAL_ORDER
from nadirflow.streaming.runner import LiveTable, Sink

_CHECK_INTERVAL = f"{CHECK_INTERVAL_SECONDS} seconds"


def latest_positions(messages: DataFrame, sink: Sink) -> LiveTable:
    """Maintain each vehicle's latest reading. Late-arriving older readings never overwrite it."""
    latest = first_per_group(
        get_valid_readings(decode(messages)), ["id"], [-col("ts_unix"), *ARRIVAL_ORDER]
    )
    reading_columns = (
        "name",
        "ts_unix",
        "latitude",
        "longitude",
        "altitude_km",
        "velocity_kmh",
    )
    return sink.keep(
        latest.select("id", *reading_columns, "visibility"), "latest_positions", ["id"]
    )


def running_statistics(positions: DataFrame, sink: Sink) -> LiveTable:
    """Maintain each vehicle's all-time statistics incrementally, without rescanning its history."""
    statistics = filter_identified(positions).groupBy("id").agg(*lifetime_statistics())
    return sink.keep(statistics, "running_statistics", ["id"])


def sliding_metrics(positions: DataFrame, sink: Sink) -> LiveTable:
    """Compute per-vehicle metrics and range checks over one-hour windows, every five minutes."""
    # Shift by one second: a check includes its end time, whereas Spark windows are end-exclusive.
    timestamped = filter_identified(positions).withColumn(
        "time", timestamp_seconds(col("ts_unix") - 1)
    )
    metrics = (
        sink.watermarked(timestamped, "time")
        .groupBy("id", window("time", f"{HOUR} seconds", _CHECK_INTERVAL))
        .agg(
            count("*").alias("records"),
            *metric_means(),
            record_rate().alias("records_per_second"),
        )
        .withColumns({"window": unix_seconds("window.end"), **range_checks()})
        .withColumnRenamed("window", "window_end")
    )
    return sink.keep(metrics, "sliding_metrics", ["id", "window_end"])


def contacts_per_site(positions: DataFrame, sites: DataFrame, sink: Sink) -> LiveTable:
    """Track contacts, vehicles and the closest approach per ground site and five-minute window.

    The stored table has one row per site, window and vehicle. This distributes a busy site's state
    across partitions and keeps the distinct vehicle count exact.
    """
    timestamped = positions.withColumn("time", timestamp_seconds("ts_unix"))
    per_vehicle = (
        find_site_contacts(sink.watermarked(timestamped, "time"), sites)
        .groupBy("site_id", window("time", _CHECK_INTERVAL), "id")
        .agg(count("*").alias("contacts"), F.min("distance_km").alias("closest_km"))
        .withColumn("window_start", unix_seconds("window.start"))
        .drop("window")
    )

    def aggregate_by_site(vehicle_contacts: DataFrame) -> DataFrame:
        return vehicle_contacts.groupBy("site_id", "window_start").agg(
            F.sum("contacts").alias("contacts"),
            count("*").alias("vehicles"),
            F.round(F.min("closest_km"), 3).alias("closest_km"),
        )

    keys = ["site_id", "window_start", "id"]
    return sink.keep(per_vehicle, "site_contacts", keys).viewed(aggregate_by_site)
