"""Ingestion metrics: table growth, latency, batch throughput and consumer lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from nadirflow.analytics.checks import CheckSchedule, ceil_epoch_seconds
from nadirflow.constants import (
    CHECK_INTERVAL_SECONDS,
    DAY,
    FRESH_SECONDS,
    HOUR,
    TRIGGER_SECONDS,
)
from nadirflow.functions.clock import MICROS_PER_SECOND, floor_to
from nadirflow.functions.search import with_upper_bound_index
from nadirflow.operators.joins import join_dimension
from nadirflow.operators.series import Series, change
from nadirflow.sources.workspace import checkpoint

_PERCENTILES = (50, 95, 99)
_MILLIS_PER_SECOND = 1000

_WINDOW_SERIES = Series(keys=(), order=("window_start",), span=30 * DAY)
_RUN_SERIES = Series(
    ("partition_id",), ("first_us", "run_id"), DAY * MICROS_PER_SECOND, can_crowd=True
)


def table_growth(positions: DataFrame, step: int = CHECK_INTERVAL_SECONDS) -> DataFrame:
    """Count rows per `step`-second window, with the change from the prior window and a running total."""
    windows = positions.groupBy(floor_to("ts_unix", step).alias("window_start")).agg(
        count("*").alias("records")
    )
    windows = _WINDOW_SERIES.with_neighbours(checkpoint(windows), ["records"])
    prev_count = when(change("window_start") == step, col("prev_records")).otherwise(0)
    return _WINDOW_SERIES.with_running_sum(
        windows, "total_records", col("records")
    ).select(
        "window_start",
        "records",
        prev_count.alias("previous_records"),
        (col("records") - prev_count).alias("record_delta"),
        "total_records",
    )


def storage_delays(positions: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of the delay in seconds from event time to ingestion.

    Percentiles come from a histogram with one-second bins, whose size is independent of row count.
    """
    ingested_ts = unix_seconds("ingested_at")
    delay = col("delay")
    row_count = col("count")
    hour_window = Window.partitionBy("hour_start")
    histogram = (
        positions.filter(col("ingested_at").isNotNull())
        .groupBy(
            floor_to(ingested_ts, HOUR).alias("hour_start"),
            (ingested_ts - col("ts_unix")).alias("delay"),
        )
        .count()
        .withColumn("reached", F.sum(row_count).over(hour_window.orderBy("delay")))
        .withColumn("total", F.sum(row_count).over(hour_window))
    )

    def percentile(pct: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * pct, delay))

    return histogram.groupBy("hour_start").agg(
        F.sum(row_count).alias("records"),
        *(percentile(pct).alias(f"p{pct}_seconds") for pct in _PERCENTILES),
        F.max(delay).alias("max_seconds"),
        F.sum(when(delay >= FRESH_SECONDS, row_count).otherwise(0)).alias(
            "stale_on_arrival"
        ),
        F.sum(when(delay < 0, row_count).otherwise(0)).alias("skewed_records"),
    )


def writer_throughput(attempts: DataFrame) -> DataFrame:
    """Aggregate ingest writer attempts, failures, retries and throughput per partition and hour."""
    succeeded = col("outcome").eqNullSafe("ok")

    def sum_successful(value: Column) -> Column:
        return zeroifnull(F.sum(when(succeeded, value)))

    aggregations = {
        "attempts": count("*"),
        "ok_attempts": count_if(succeeded),
        "failed_attempts": count_if(~succeeded),
        "retries": count("*"),
        "slow_attempts": count_if(
            col("duration_ms") > TRIGGER_SECONDS * _MILLIS_PER_SECOND
        ),
        "offsets_read": sum_successful(col("end_offset") - col("start_offset")),
        "rows_written": sum_successful(col("rows_written")),
        "busy_ms": sum_successful(col("duration_ms")),
    }
    # A batch's initial attempt is not a retry, so subtract one from its earliest hour.
    first_hour = F.min("hour_start").over(
        Window.partitionBy("partition_id", "batch_no")
    )
    return (
        attempts.drop("run_id", "error_text")
        .distinct()
        .withColumn("hour_start", floor_to(unix_seconds("started_at"), HOUR))
        .groupBy("partition_id", "batch_no", "hour_start")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn(
            "retries", col("retries") - (col("hour_start") == first_hour).cast("long")
        )
        .groupBy("partition_id", "hour_start")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .withColumn(
            "rows_per_second",
            try_divide(_MILLIS_PER_SECOND * col("rows_written"), "busy_ms"),
        )
    )


def writer_runs(attempts: DataFrame) -> DataFrame:
    """Summarize each writer run per partition, with time and offset gaps from the previous run.

    `offset_jump` is the run's first offset minus the offset reached by the previous run: positive
    if offsets were skipped, negative if they were reprocessed.
    """
    succeeded = col("outcome").eqNullSafe("ok")
    started_us = unix_micros("started_at")
    first_offset = min_by("start_offset", struct("started_at", "attempt_id"))
    committed_offset = F.max(when(succeeded, col("end_offset")))
    runs = (
        attempts.drop("error_text")
        .distinct()
        .groupBy("partition_id", "run_id")
        .agg(
            F.min(started_us).alias("first_us"),
            F.max(started_us).alias("last_us"),
            count("*").alias("attempts"),
            count_if(~succeeded).alias("failed_attempts"),
            first_offset.alias("first_offset"),
            coalesce(committed_offset, first_offset).alias("reached_offset"),
        )
    )
    return _RUN_SERIES.with_neighbours(
        checkpoint(runs), ["last_us", "reached_offset"]
    ).select(
        "partition_id",
        "run_id",
        timestamp_micros("first_us").alias("started_at"),
        "attempts",
        "failed_attempts",
        "first_offset",
        "reached_offset",
        ((col("first_us") - col("prev_last_us")) / MICROS_PER_SECOND).alias(
            "pause_seconds"
        ),
        (col("first_offset") - col("prev_reached_offset")).alias("offset_jump"),
    )


def consumer_lag(messages: DataFrame, attempts: DataFrame, as_of: int) -> DataFrame:
    """Compute the writer's consumer lag per partition at each scheduled check in the last day.

    A message is pending from the first check after its arrival until the first check at which the
    committed offset exceeds its own. Aggregating by that pair of checks avoids joining every
    message to every check.
    """
    schedule = CheckSchedule(as_of)
    commits = checkpoint(_committed_offsets(attempts, schedule))
    arrivals = messages.select("partition_id", "msg_offset", "broker_ts").withColumn(
        "arrived", schedule.first_from(ceil_epoch_seconds("broker_ts"))
    )
    log_end_offsets = _running_max_offset(
        arrivals, col("arrived"), col("msg_offset") + 1, "log_end_offset", schedule
    )
    backlog = (
        _with_consuming_check(arrivals, commits, schedule)
        .filter(col("arrived") < col("consumed"))
        .groupBy("partition_id", "arrived", "consumed")
        .agg(
            count_distinct("msg_offset").alias("messages"),
            F.min("broker_ts").alias("oldest"),
        )
        .withColumn("check", explode(sequence("arrived", col("consumed") - 1)))
        .groupBy("partition_id", "check")
        .agg(
            F.sum("messages").alias("lag_messages"),
            F.min("oldest").alias("oldest_waiting"),
        )
    )
    join_keys = ["partition_id", "check"]
    return (
        log_end_offsets.join(commits.drop("check_ts"), join_keys, "left")
        .join(backlog, join_keys, "left")
        .select(
            "partition_id",
            "check_ts",
            "log_end_offset",
            "committed_offset",
            zeroifnull("lag_messages").alias("lag_messages"),
            "oldest_waiting",
        )
    )


def _running_max_offset(
    df: DataFrame,
    check_index: Column,
    offset: Column,
    output_column: str,
    schedule: CheckSchedule,
) -> DataFrame:
    """Return the running maximum of `offset` per partition at each check."""
    max_offsets = df.groupBy("partition_id", check_index.alias("seen")).agg(
        F.max(offset).alias("offset")
    )
    updates = stack(lit(2), lit(0), lit(None).cast("long"), "seen", "offset")
    running_window = Window.partitionBy("partition_id").orderBy("check")
    changes = (
        max_offsets.select("partition_id", updates.alias("check", "offset"))
        .filter(col("check") < schedule.count)
        .groupBy("partition_id", "check")
        .agg(F.max(F.max("offset")).over(running_window).alias(output_column))
    )
    return schedule.unfold(changes, "partition_id")


def _committed_offsets(attempts: DataFrame, schedule: CheckSchedule) -> DataFrame:
    check_index = schedule.first_from(ceil_epoch_seconds("started_at"))
    successes = attempts.filter(col("outcome") == "ok")
    return _running_max_offset(
        successes, check_index, col("end_offset"), "committed_offset", schedule
    )


def _with_consuming_check(
    arrivals: DataFrame, commits: DataFrame, schedule: CheckSchedule
) -> DataFrame:
    """Add the `consumed` check index by binary search of the partition's non-decreasing commits."""
    history = sort_array(collect_list(struct("check", "committed_offset")))
    histories = commits.groupBy("partition_id").agg(
        history["committed_offset"].alias("history")
    )
    joined = join_dimension(
        arrivals, histories, ["partition_id"], "left", weight=size("history")
    )
    return with_upper_bound_index(
        joined, "consumed", "history", col("msg_offset"), schedule.count
    )
