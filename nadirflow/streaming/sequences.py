"""Live tables that depend on per-vehicle event order: sessions, alerts and region entries.

A late reading can change rows that were written long ago, and a vehicle's history is too large
for a single state entry. The history is therefore stored in a table where each row links to its
neighbours' timestamps through `prev_ts` and `next_ts`. Each micro-batch loads only the rows
adjacent to its new readings (usually each vehicle's latest), recomputes them with the batch
operators, and writes the changes. That table is organised by time, so a micro-batch reads only the
affected days and the few rows whose neighbours fall on other days. Consumers read a separate table
that contains only the results.
"""

import time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)
from pyspark.sql.types import StructType

from nadirflow.analytics.messages import get_valid_readings, decode
from nadirflow.constants import DAY, FRESH_SECONDS, HOUR
from nadirflow.functions.clock import floor_div
from nadirflow.operators.joins import BROADCAST_ROWS, join_dimension
from nadirflow.operators.regions import with_region
from nadirflow.operators.selection import filter_identified, filter_located
from nadirflow.operators.series import TRACK, Series
from nadirflow.session import run_concurrently
from nadirflow.sources.keyed import KeyedTable
from nadirflow.sources.spans import TimeSpans
from nadirflow.sources.workspace import cached, checkpoint
from nadirflow.streaming.copies import SeenReadings
from nadirflow.streaming.runner import LiveTable, Sink, with_heartbeat

_SPAN_SERIES = Series(keys=("id",), order=("session_start", "session_end"), span=DAY)
_LINK_COLUMNS = ("prev_ts", "next_ts")
_LINK_SCHEMA = "prev_ts long, next_ts long"
_SESSION_SCHEMA = "id long, session_start long, session_end long, readings long"
_ALERT_SCHEMA = (
    "id long, last_seen_ts long, raised_ts long, cleared_ts long, alert_state string"
)
_ENTRY_SCHEMA = (
    "record_id string, id long, ts_unix long, from_region string, to_region string"
)


def fresh_sessions(messages: DataFrame, sink: Sink) -> LiveTable:
    """Maintain per-vehicle sessions of continuously fresh data. Late data can merge sessions."""
    spark = messages.sparkSession
    schema = StructType.fromDDL(_SESSION_SCHEMA)
    seen = SeenReadings(spark, sink)
    linked_table = _linked_sessions_table(spark, sink)
    sessions = sink.table(spark, "sessions", schema, ["id", "session_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        old, new = _extend_sessions(
            linked_table, seen.add(batch_df, batch_id), batch_id
        )
        writes = (
            partial(table.replace, old, new, batch_id)
            for table in (linked_table, sessions)
        )
        run_concurrently(spark, *writes)

    readings = get_valid_readings(decode(messages)).select("id", "ts_unix")
    return LiveTable(sink.start(readings, process_batch), sessions.read)


def stale_alerts(
    positions: DataFrame, sink: Sink, as_of: int | None = None
) -> LiveTable:
    """Raise an alert whenever a vehicle's data goes stale, and clear it on the next reading.

    An alert is written once it is due. `as_of` fixes the current time. If it is omitted, wall-clock
    time is used and a batch runs on every trigger, so alerts are raised even when no data arrives.
    """
    spark = positions.sparkSession
    schema = StructType.fromDDL(_ALERT_SCHEMA)
    linked_table = _linked_sessions_table(spark, sink)
    alerts = sink.table(spark, "stale_alerts", schema, ["id", "last_seen_ts"])
    # High-water mark: a session has an alert if and only if it ended at or before this timestamp.
    cutoff_table = sink.table(
        spark, "clock", StructType.fromDDL("id long, alerted long"), ["id"]
    )
    session_end = col("session_end")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cutoff = int(time.time() if as_of is None else as_of) - FRESH_SECONDS
        prev_cutoff = (
            cutoff_table.read(batch_id - 1).first().alerted if batch_id else cutoff
        )
        old, new = _extend_sessions(linked_table, batch_df, batch_id)
        linked_table.replace(old, new, batch_id)
        old_stale = old.filter(session_end <= prev_cutoff)
        new_stale = new.filter(session_end <= prev_cutoff)
        if cutoff > prev_cutoff:
            candidates = linked_table.read(
                batch_id, TimeSpans.between(prev_cutoff + 1, cutoff)
            )
            new_stale = new_stale.unionByName(
                candidates.filter(session_end.between(prev_cutoff + 1, cutoff))
            )
        alerts.replace(_as_alerts(old_stale), _as_alerts(new_stale), batch_id)
        new_cutoff = lit(max(cutoff, prev_cutoff)).cast("long").alias("alerted")
        cutoff_table.upsert(
            spark.range(1, numPartitions=1).select("id", new_cutoff), batch_id
        )

    readings = filter_identified(positions).select("id", "ts_unix")
    readings = (
        with_heartbeat(readings)
        if as_of is None
        else readings.filter(col("ts_unix") <= as_of)
    )
    return LiveTable(sink.start(readings, process_batch), alerts.read)


def region_entries(positions: DataFrame, bands: DataFrame, sink: Sink) -> LiveTable:
    """Emit an event when a vehicle enters a region. Late rows can add, update or retract events."""
    spark = positions.sparkSession
    region_positions = with_region(filter_located(positions), bands).select(
        "record_id", "id", "ts_unix", col("region").alias("to_region")
    )
    events = sink.table(
        spark, "region_entries", StructType.fromDDL(_ENTRY_SCHEMA), ["record_id"]
    )
    linked_schema = StructType.fromDDL(f"{_ENTRY_SCHEMA}, {_LINK_SCHEMA}")
    history = sink.table(
        spark,
        "trail",
        linked_schema,
        [*_LINK_COLUMNS, "id", "record_id"],
        _LINK_COLUMNS,
    )
    is_entry = ~col("from_region").eqNullSafe(col("to_region"))

    # Stored rows that weren't loaded may fall between two old rows, but never next to a new one.
    prev_region = when(col("is_new") | col("prev_is_new"), col("prev_to_region"))
    updated_columns = (
        prev_region.otherwise(col("from_region")).alias("from_region"),
        greatest("prev_ts", "prev_ts_unix").alias("prev_ts"),
        least("next_ts", "next_ts_unix").alias("next_ts"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            _find_affected_rows(history, batch_id, batch_df, "ts_unix", "ts_unix")
        ) as old:
            incoming = batch_df.withColumn("is_new", lit(True))
            combined = old.unionByName(incoming, allowMissingColumns=True)
            linked = TRACK.with_neighbours(combined, ["to_region", "is_new"])
            with cached(linked.select(*batch_df.columns, *updated_columns)) as new:
                history.replace(old, new, batch_id)
                events.replace(old.filter(is_entry), new.filter(is_entry), batch_id)

    return LiveTable(sink.start(region_positions, process_batch), events.read)


def _find_affected_rows(
    table: KeyedTable, batch_id: int, batch_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return stored rows whose [prev_ts, next_ts] range may contain a new reading of their vehicle.

    Rows are joined to the new readings on vehicle and hour. Only the few whose neighbours fall in
    different hours are matched against all of the vehicle's new readings. The table is read as of
    the previous batch, so replaying a batch is idempotent. The link columns are part of the table's
    key, so unaffected rows are filtered out before its versions are merged.
    """
    if batch_id == 0:
        return table.read(-1)
    batch_bounds = (
        batch_df.select(
            col("id").alias("vehicle"), floor_div(start_col, HOUR).alias("hour"), "*"
        )
        .groupingSets([("vehicle", "hour"), ("vehicle",)], "vehicle", "hour")
        .agg(F.min(start_col).alias("low"), F.max(end_col).alias("high"))
    )
    spans = TimeSpans.of(
        batch_df.select(explode(array(start_col, end_col)).alias("ts_unix"))
    )
    if spans.rows <= BROADCAST_ROWS:
        batch_bounds = broadcast(batch_bounds)
    prev_hour, next_hour = (floor_div(link_col, HOUR) for link_col in _LINK_COLUMNS)
    is_affected = (
        (col("id") == col("vehicle"))
        & col("hour").eqNullSafe(when(prev_hour == next_hour, prev_hour))
        & (col("prev_ts").isNull() | (col("prev_ts") <= col("high")))
        & (col("next_ts").isNull() | (col("next_ts") >= col("low")))
    )
    return table.read(
        batch_id - 1, spans, lambda df: df.join(batch_bounds, is_affected, "left_semi")
    )


def _linked_sessions_table(spark: SparkSession, sink: Sink) -> KeyedTable:
    schema = StructType.fromDDL(f"{_SESSION_SCHEMA}, {_LINK_SCHEMA}")
    # Including session_end in the key lets the due-session filter run before versions are merged.
    return sink.table(
        spark,
        "linked_sessions",
        schema,
        [*_LINK_COLUMNS, "id", "session_end"],
        _LINK_COLUMNS,
    )


def _extend_sessions(
    sessions: KeyedTable, readings: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and updated versions of the linked sessions affected by `readings`.

    A new session needs no merging if both its neighbours fall within its own hour and after all of
    the vehicle's stored data. Only the others are merged across hours and with stored sessions.
    """
    # Truncate lineage: each step reads the previous one several times, which slows the optimiser.
    hourly = checkpoint(_sessionize_by_hour(readings))
    old = checkpoint(
        _find_affected_rows(sessions, batch_id, hourly, *_SPAN_SERIES.order)
    )
    latest_stored = old.groupBy("id").agg(F.max("session_end").alias("stored_until"))
    spans = join_dimension(hourly, latest_stored, ["id"], "left")
    is_after_stored = col("stored_until").isNull() | (
        col("stored_until") < col("prev_ts")
    )
    is_complete = (
        col("prev_ts").isNotNull() & col("next_ts").isNotNull() & is_after_stored
    )
    merged = _merge_spans(
        old.unionByName(spans.filter(~is_complete).drop("stored_until"))
    )
    return old, checkpoint(
        merged.unionByName(spans.filter(is_complete).drop("stored_until"))
    )


def _sessionize_by_hour(readings: DataFrame) -> DataFrame:
    """Build linked sessions independently for each vehicle and hour (at most 240 slots)."""
    # A slot is as long as the session gap, so it cannot contain a session boundary.
    slots = readings.groupBy(
        "id", floor_div("ts_unix", FRESH_SECONDS).alias("slot")
    ).agg(
        F.min("ts_unix").alias("session_start"),
        F.max("ts_unix").alias("session_end"),
        count("*").alias("readings"),
    )
    hour_window = Window.partitionBy("id", "hour").orderBy("session_end")
    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_session = col("prev_ts").isNull() | (
        col("session_start") - col("prev_ts") >= FRESH_SECONDS
    )
    ends_session = col("next_ts").isNull() | (
        col("next_ts") - col("session_end") >= FRESH_SECONDS
    )

    def fill_from_session_start(name: str) -> Column:
        return F.max(when(starts_session, col(name))).over(running_window)

    # Represent each session by its last slot, which uses less memory than grouping sorted slots.
    return (
        slots.withColumn("hour", floor_div("session_end", HOUR))
        .withColumn("prev_ts", lag("session_end").over(hour_window))
        .withColumn("next_ts", lead("session_start").over(hour_window))
        .withColumn("total", F.sum("readings").over(running_window))
        .withColumns(
            {
                name: fill_from_session_start(name)
                for name in ("session_start", "prev_ts")
            }
        )
        .filter(ends_session)
        .withColumn(
            "readings", col("total") - lag("total", default=0).over(hour_window)
        )
        .drop("slot", "hour", "total")
    )


def _as_alerts(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "id",
        col("session_end").alias("last_seen_ts"),
        (col("session_end") + FRESH_SECONDS).alias("raised_ts"),
        col("next_ts").alias("cleared_ts"),
        when(col("next_ts").isNull(), "open").otherwise("cleared").alias("alert_state"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge a vehicle's spans that overlap or are less than the session gap apart, and link them.

    A stored link that points outside the merged session is kept unless a closer span is found.
    """
    with_max_end = _SPAN_SERIES.with_running_max(spans, "reach", col("session_end"))
    after_gap = col("session_start") - col("prev_reach") >= FRESH_SECONDS
    before_gap = col("next_session_start") - col("reach") >= FRESH_SECONDS
    start = F.min("session_start")
    end = F.max("session_end")
    return (
        _SPAN_SERIES.with_runs(with_max_end, after_gap, ["reach"])
        .groupBy("id", "run_no")
        .agg(
            start.alias("session_start"),
            end.alias("session_end"),
            F.sum("readings").alias("readings"),
            greatest(
                F.max(when(after_gap, col("prev_reach"))),
                when(F.min("prev_ts") < start, F.min("prev_ts")),
            ).alias("prev_ts"),
            least(
                F.max(when(before_gap, col("next_session_start"))),
                when(F.max("next_ts") > end, F.max("next_ts")),
            ).alias("next_ts"),
        )
        .drop("run_no")
    )
