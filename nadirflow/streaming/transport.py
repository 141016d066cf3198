"""Live tables that monitor ingestion from the position service to the topic."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.types import StructType

from nadirflow.analytics.messages import decode, value_bytes
from nadirflow.analytics.polls import FIRST_ERROR_STATUS
from nadirflow.constants import MINUTE
from nadirflow.streaming.copies import maintain_minute_totals
from nadirflow.streaming.runner import LiveTable, Sink

RATE_LIMITED_STATUS = 429
DOWN_AVAILABILITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class Availability(LiveTable):
    """Live table of per-minute availability, with a reader for downtime alerts."""

    read_alerts: Callable[[], DataFrame]


def topic_throughput(messages: DataFrame, sink: Sink) -> LiveTable:
    """Count messages, bytes and rejections per partition and minute, ignoring duplicates."""
    return maintain_minute_totals(
        decode(messages).withColumn("size", value_bytes()),
        sink,
        "topic_throughput",
        keys=["partition_id"],
        time="broker_ts",
        serial="msg_offset",
        counts={"messages": lit(True), "rejected": col("reason").isNotNull()},
        sums={"value_bytes": col("size")},
        figures=(
            *("messages", "value_bytes", "rejected"),
            (col("messages") / MINUTE).alias("messages_per_second"),
        ),
    )


def service_availability(polls: DataFrame, sink: Sink) -> Availability:
    """Track the position service's availability per minute and alert on each minute of downtime.

    An alert is retracted if late polls show that the service was not down during that minute.
    """
    status = col("http_status")
    counts = {
        "polls": lit(True),
        "timeouts": status.isNull(),
        "rate_limited": status == RATE_LIMITED_STATUS,
        "other_errors": (status >= FIRST_ERROR_STATUS)
        & (status != RATE_LIMITED_STATUS),
    }
    availability = col("answered") / col("polls")
    metrics = (
        *counts,
        availability.alias("availability"),
        try_divide("elapsed_ms", "timed").alias("avg_elapsed_ms"),
        (availability < DOWN_AVAILABILITY_THRESHOLD).alias("is_down"),
    )
    counts |= {
        "answered": status < FIRST_ERROR_STATUS,
        "timed": col("elapsed_ms").isNotNull(),
    }
    alert_schema = StructType.fromDDL(
        "minute_start long, polls long, availability double"
    )
    alerts = sink.table(
        polls.sparkSession, "downtime_alerts", alert_schema, ["minute_start"]
    )

    def upsert_alerts(minute_metrics: DataFrame, batch_id: int) -> None:
        alerts.upsert(minute_metrics, batch_id, delete_if=~col("is_down"))

    live_table = maintain_minute_totals(
        polls,
        sink,
        "availability",
        keys=[],
        time="polled_at",
        serial="poll_id",
        counts=counts,
        sums={"elapsed_ms": col("elapsed_ms")},
        figures=metrics,
        on_change=upsert_alerts,
    )
    return Availability(live_table.query, live_table.read, alerts.read)
