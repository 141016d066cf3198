"""Current and historical health metrics for vehicle activity and data freshness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    stack,
    when,
)

from nadirflow.analytics.checks import CheckSchedule, ceil_epoch_seconds
from nadirflow.constants import ACTIVE_SECONDS, DAY, FRESH_SECONDS, HOUR, MINUTE
from nadirflow.functions.bits import bit_range_mask, count_bits
from nadirflow.functions.clock import floor_div
from nadirflow.functions.metrics import (
    METRICS,
    age_seconds,
    health_counts,
    health_check_results,
    range_checks,
    record_rate,
)
from nadirflow.operators.selection import filter_identified, filter_recent
from nadirflow.operators.series import Series

# A chunk holds at most 5760 slots of 15 seconds.
_SLOT_SERIES = Series(keys=("id",), order=("first_ts",), span=DAY)


def fleet_health(positions: DataFrame, as_of: int) -> DataFrame:
    """Summarise table size, activity, freshness and last-hour metrics as one row, in one pass."""

    def when_in_last_hour(column: str) -> Column:
        return when(col("ts_unix") > as_of - HOUR, col(column))

    hour_aggs = {
        "hour_records": count(when_in_last_hour("ts_unix")),
        **{
            f"avg_{metric}": avg(when_in_last_hour(column))
            for metric, column in METRICS.items()
        },
        "records_per_second": record_rate(when_in_last_hour("ts_unix")),
    }
    check_results = health_check_results(
        "producer_active", "data_fresh", "db_healthy", "all_healthy"
    )
    totals = positions.agg(
        *health_counts(as_of), *(v.alias(name) for name, v in hour_aggs.items())
    )
    count_columns = totals.drop(*hour_aggs).columns
    report = totals.withColumns(check_results).select(
        *count_columns, *check_results, *hour_aggs
    )
    return report.withColumns(range_checks())


def vehicle_health(positions: DataFrame, polls: DataFrame, as_of: int) -> DataFrame:
    """Run the health checks per vehicle, including polled vehicles with no stored records."""
    polled_ids = polls.select(col("vehicle_id").alias("id"))
    return (
        filter_identified(positions)
        .select("id", "ts_unix")
        .unionByName(polled_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(*health_counts(as_of))
        .withColumns(
            health_check_results(
                "producer_active", "data_fresh", "clock_skew", "all_healthy"
            )
        )
    )


def vehicle_activity(positions: DataFrame, as_of: int) -> DataFrame:
    """Summarise each vehicle's stored records and flag whether it reported in the last minute."""
    return (
        filter_identified(positions)
        .groupBy("id")
        .agg(F.min("ts_unix").alias("first_ts"), *health_counts(as_of))
        .withColumnsRenamed({"total_records": "stored_rows", "latest_ts": "last_ts"})
        .select("id", "stored_rows", "first_ts", "last_ts", "recent_records")
        .withColumns(health_check_results("producer_active"))
    )


def last_hour_metrics(
    positions: DataFrame, as_of: int, per_vehicle: bool = True
) -> DataFrame:
    """Return the last hour's record rate, altitude and velocity, with range checks.

    Groups with no records in that hour are omitted.
    """
    recent_df = filter_recent(positions, HOUR, as_of)
    grouped = (
        filter_identified(recent_df).groupBy("id")
        if per_vehicle
        else recent_df.groupBy()
    )
    return (
        grouped.agg(
            count("*").alias("total_records"),
            avg("altitude_km").alias("avg_altitude"),
            F.min("altitude_km").alias("min_altitude"),
            F.max("altitude_km").alias("max_altitude"),
            avg("velocity_kmh").alias("avg_velocity"),
            (F.max("ts_unix") - F.min("ts_unix")).alias("duration_seconds"),
            record_rate().alias("records_per_second"),
        )
        .filter(col("total_records") > 0)
        .withColumns(range_checks())
    )


def silences(positions: DataFrame) -> DataFrame:
    """Find gaps between a vehicle's readings that meet or exceed the freshness threshold.

    Readings are bucketed into slots of that length. No such gap fits within a slot, so only each
    slot's first and last timestamps are shuffled.
    """
    slots = (
        filter_identified(positions)
        .groupBy("id", floor_div("ts_unix", FRESH_SECONDS).alias("slot"))
        .agg(F.min("ts_unix").alias("first_ts"), F.max("ts_unix").alias("last_ts"))
    )
    gap = col("first_ts") - col("prev_last_ts")
    return (
        _SLOT_SERIES.with_neighbours(slots, ["last_ts"])
        .filter(gap >= FRESH_SECONDS)
        .select(
            "id",
            col("prev_last_ts").alias("gap_start"),
            col("first_ts").alias("gap_end"),
            gap.alias("gap_seconds"),
            (gap >= ACTIVE_SECONDS).alias("went_inactive"),
        )
    )


def objective_uptime(positions: DataFrame, as_of: int) -> DataFrame:
    """Count each vehicle's fresh seconds and active seconds over the last day.

    Each reading sets the seconds it covers in per-minute bit masks, so an aggregation merges
    overlapping intervals without a sort.
    """
    offset = col("ts_unix") - (as_of - DAY + 1)
    first = greatest(floor_div(offset, MINUTE), lit(0))
    last = least(floor_div(offset + ACTIVE_SECONDS - 1, MINUTE), lit(DAY // MINUTE - 1))
    start = offset - col("minute") * MINUTE

    def count_covered_seconds(seconds: int) -> Column:
        return count_bits(
            when(start.isNotNull(), bit_range_mask(start, start + seconds, MINUTE))
        )

    return (
        filter_identified(positions)
        .withColumn("minute", explode_outer(when(first <= last, sequence(first, last))))
        .groupBy("id", "minute")
        .agg(
            count_covered_seconds(FRESH_SECONDS).alias("fresh"),
            count_covered_seconds(ACTIVE_SECONDS).alias("active"),
        )
        .groupBy("id")
        .agg(
            F.sum("fresh").alias("fresh_seconds"),
            F.sum("active").alias("active_seconds"),
        )
        .withColumn("fresh_share", col("fresh_seconds") / DAY)
    )


def past_checks(positions: DataFrame, as_of: int) -> DataFrame:
    """Reconstruct each vehicle's point-in-time health at every check of the last day.

    A row is counted from the first check at or after its ingestion, and counts as recent until it
    falls outside the activity window. Running totals of these deltas avoid a cross join between
    rows and checks.
    """
    schedule = CheckSchedule(as_of)
    first_check = schedule.first_from(
        coalesce(ceil_epoch_seconds("ingested_at"), col("ts_unix"))
    )
    expiry_check = greatest(
        schedule.first_from(col("ts_unix") + ACTIVE_SECONDS), first_check
    )
    cohorts = (
        filter_identified(positions)
        .groupBy("id", first_check.alias("seen"), expiry_check.alias("aged"))
        .agg(count("*").alias("rows"), F.max("ts_unix").alias("latest"))
    )
    row_count = col("rows")
    null_ts = lit(None).cast("long")
    zero = lit(0).cast("long")
    deltas = stack(
        lit(3),
        *(lit(0), zero, zero, null_ts),
        *("seen", row_count, row_count, "latest"),
        *("aged", zero, -row_count, null_ts),
    )
    running_window = Window.partitionBy("id").orderBy("check")
    running_totals = (
        cohorts.select("id", deltas.alias("check", "stored", "recent", "latest"))
        .filter(col("check") < schedule.count)
        .groupBy("id", "check")
        .agg(
            F.sum(F.sum("stored")).over(running_window).alias("total_records"),
            F.sum(F.sum("recent")).over(running_window).alias("recent_records"),
            F.max(F.max("latest")).over(running_window).alias("latest_ts"),
        )
    )
    return (
        schedule.unfold(running_totals, "id")
        .withColumn("age_seconds", age_seconds(col("check_ts"), col("latest_ts")))
        .select("id", "check_ts", "total_records", "age_seconds", "recent_records")
        .withColumns(health_check_results("producer_active", "data_fresh"))
    )
