"""Match the poll stream against the message stream to track deliveries.

A stream-stream outer join requires a watermark, which would drop late rows. It would also be
many-to-many for the polls and messages of a cached response. Instead, both streams are written to
one event log, where either side may arrive first. After each batch, the affected polls are matched
to the next message for the same reading.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from nadirflow.analytics.messages import get_valid_readings, decode
from nadirflow.analytics.polls import with_reading
from nadirflow.constants import HOUR, VALID_EPOCH_RANGE
from nadirflow.functions.clock import MICROS_PER_SECOND, floor_to
from nadirflow.operators.series import Series
from nadirflow.sources.keyed import KeyedTable
from nadirflow.sources.workspace import cached
from nadirflow.streaming.runner import LiveTable, Sink

DELIVERY_SECONDS = 60

# Order each reading's events by descending time, with messages before polls on ties.
_REVERSE_TIME_SERIES = Series(
    ("id",), ("second", "earliness", "is_poll", "poll_id"), HOUR, can_crowd=True
)
_EVENT_KEY_COLUMNS = ["id", "ts_unix", "slot", "is_poll"]
_SCHEMA = "poll_id long, vehicle_id long, expected_ts long, delivered boolean, delivered_at timestamp"


def poll_deliveries(polls: DataFrame, messages: DataFrame, sink: Sink) -> LiveTable:
    """Track whether each poll's reading reached the topic within a minute, and if so when."""
    spark = polls.sparkSession
    poll_events = _to_events(with_reading(polls), "polled_at", is_poll=True)
    published_df = get_valid_readings(decode(messages)).withColumn("poll_id", lit(0))
    events = poll_events.union(_to_events(published_df, "broker_ts", is_poll=False))
    event_log = sink.table(
        spark, "delivery_events", events.schema, events.columns, ("slot", "slot")
    )
    table = sink.table(
        spark, "poll_deliveries", StructType.fromDDL(_SCHEMA), ["poll_id"]
    )

    def upsert_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as new_events:
            event_log.upsert(new_events, batch_id)
            table.upsert(
                _match_polls_to_messages(
                    _find_affected_events(event_log, new_events)
                    if batch_id
                    else new_events
                ),
                batch_id,
            )

    return LiveTable(sink.start(events, upsert_deliveries), table.read)


def _to_events(readings_df: DataFrame, time_col: str, is_poll: bool) -> DataFrame:
    return readings_df.select(
        floor_to(unix_seconds(time_col), DELIVERY_SECONDS).alias("slot"),
        "id",
        "ts_unix",
        unix_micros(time_col).alias("at"),
        lit(is_poll).alias("is_poll"),
        "poll_id",
    )


def _find_affected_events(event_log: KeyedTable, new_events: DataFrame) -> DataFrame:
    """Return polls in each new event's time slot or the previous one, plus candidate messages."""
    slot_offsets = [(-1, True), (0, True), (-1, False), (0, False), (1, False)]
    slots = (
        struct(col("slot") + offset * DELIVERY_SECONDS, lit(is_poll))
        for offset, is_poll in slot_offsets
    )
    keys_df = new_events.select("id", "ts_unix", inline(array(*slots))).toDF(
        *_EVENT_KEY_COLUMNS
    )
    return event_log.matching(keys_df, _EVENT_KEY_COLUMNS)


def _match_polls_to_messages(events: DataFrame) -> DataFrame:
    """Match each poll to the next message for its reading within `DELIVERY_SECONDS`.

    In reverse time order, the last message seen is the first to arrive at or after the poll.
    """
    # Messages never have out-of-range timestamps, so those values can all safely map to 0.
    reading_ts = when(
        col("ts_unix").between(*VALID_EPOCH_RANGE), col("ts_unix")
    ).otherwise(0)
    sortable_df = events.withColumns({"second": reading_ts, "earliness": -col("at")})
    message = when(~col("is_poll"), struct("second", "earliness", "at"))
    is_same_reading = col("message.second") == col("second")
    is_on_time = col("message.at") - col("at") <= DELIVERY_SECONDS * MICROS_PER_SECOND
    delivered_at = timestamp_micros(
        when(is_same_reading & is_on_time, col("message.at"))
    )
    return (
        _REVERSE_TIME_SERIES.with_running_max(sortable_df, "message", message)
        .filter("is_poll")
        .select(
            "poll_id",
            col("id").alias("vehicle_id"),
            col("ts_unix").alias("expected_ts"),
            delivered_at.isNotNull().alias("delivered"),
            delivered_at.alias("delivered_at"),
        )
    )
