"""Attribute gaps in the stored telemetry to the pipeline stage that lost the readings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_seconds, when

from nadirflow.analytics.health import silences
from nadirflow.analytics.messages import get_valid_readings, decode
from nadirflow.constants import DAY
from nadirflow.operators.joins import join_ranges
from nadirflow.operators.series import Series
from nadirflow.sources.workspace import materialize

# Maps each count column to its root cause, in priority order: the first positive count is used.
_CAUSES = {
    "failed_messages": "write_failed",
    "unread_messages": "not_consumed",
    "messages": "not_stored",
    "polls": "not_published",
}
_READING_SERIES = Series(keys=("id",), order=("ts_unix",), span=DAY)


def diagnose_silences(
    positions: DataFrame, polls: DataFrame, messages: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Count the polls and messages strictly inside each reporting gap and infer its likely cause.

    A message is unread if no batch write attempt covered it, and failed if no covering attempt
    succeeded. Events are first aggregated to one row per vehicle and second, then assigned to gaps
    with a running maximum, which avoids a range join between a vehicle's gaps and its events.
    """
    poll_events = polls.select(
        "poll_id",
        col("vehicle_id").alias("id"),
        unix_seconds("polled_at").alias("ts_unix"),
    )
    event_dfs = (
        silences(positions).select("id", col("gap_start").alias("ts_unix"), "gap_end"),
        poll_events.distinct().withColumn("polls", lit(True)),
        _classify_message_status(messages, attempts),
    )
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    )
    per_second_counts = events.groupBy("id", "ts_unix").agg(
        F.max("gap_end").alias("silent_until"),
        *(count_if(name).alias(name) for name in _CAUSES)
    )
    per_second_counts = materialize(per_second_counts, "silent_seconds")

    is_inside = col("silent_until").isNull()
    counts = (
        F.sum(when(is_inside, col(n)).otherwise(0)).alias(n) for n in reversed(_CAUSES)
    )
    causes = (when(col(name) > 0, cause) for name, cause in _CAUSES.items())
    return (
        _READING_SERIES.with_running_max(
            per_second_counts, "gap_end", col("silent_until")
        )
        .filter(col("ts_unix") < col("gap_end"))
        .groupBy("id", "gap_end")
        .agg(F.min("ts_unix").alias("gap_start"), *counts)
        .withColumn("cause", coalesce(*causes, lit("no_trace")))
        .select("id", "gap_start", "gap_end", *reversed(_CAUSES), "cause")
    )


def _classify_message_status(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Deduplicate valid messages and flag those never consumed or whose writes all failed."""
    readings = get_valid_readings(decode(messages)).select(
        "partition_id", "msg_offset", "id", "ts_unix"
    )
    readings = materialize(readings.distinct(), "sent_readings")
    offset_ranges = attempts.withColumnsRenamed(
        {"start_offset": "start", "end_offset": "end"}
    )
    succeeded = F.max(col("outcome").eqNullSafe("ok")).alias("succeeded")
    attempted = join_ranges(
        readings, offset_ranges, "partition_id", "msg_offset", succeeded
    )
    return (
        attempted.unionByName(readings, allowMissingColumns=True)
        .groupBy(*readings.columns)
        .agg(
            lit(True).alias("messages"),
            F.max("succeeded").isNull().alias("unread_messages"),
            (~F.max("succeeded")).alias("failed_messages"),
        )
    )
