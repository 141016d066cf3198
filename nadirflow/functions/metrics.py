"""Aggregations and checks shared by the batch and streaming reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from nadirflow.constants import (
    ACTIVE_SECONDS,
    ALTITUDE_RANGE_KM,
    EQUATOR_KM,
    FRESH_SECONDS,
    MINUTE,
    NO_DATA_AGE_SECONDS,
    NOMINAL_ORBIT_MINUTES,
    STABLE_ALTITUDE_KM,
    STABLE_VELOCITY_KMH,
    VELOCITY_RANGE_KMH,
)

# Maps each metric name to its column in the position table.
METRICS = {"altitude": "altitude_km", "velocity": "velocity_kmh"}


def explode_metrics() -> Column:
    """Unpivot a position into one (metric, value) row per metric."""
    pairs = (
        struct(lit(metric).alias("metric"), col(column).alias("value"))
        for metric, column in METRICS.items()
    )
    return inline(array(*pairs))


def population_stddev(column: str) -> Column:
    """Return the population standard deviation.

    The result is exactly 0 for equal values, regardless of how partial aggregates are merged.
    """
    return when(F.min(column) == F.max(column), 0.0).otherwise(stddev_pop(column))


def lifetime_statistics() -> list[Column]:
    """Return aggregations for record count, time range, and altitude and velocity statistics."""
    return [
        count("*").alias("total_records"),
        F.min("ts_unix").alias("first_record"),
        F.max("ts_unix").alias("last_record"),
        F.min("altitude_km").alias("min_alt"),
        F.max("altitude_km").alias("max_alt"),
        avg("altitude_km").alias("avg_alt"),
        avg("velocity_kmh").alias("avg_vel"),
        population_stddev("altitude_km").alias("stddev_alt"),
        population_stddev("velocity_kmh").alias("stddev_vel"),
    ]


def stability_label(stddev: Column, threshold: Column | float) -> Column:
    """Return 'Stable' if `stddev` is below `threshold`, otherwise 'Variable' (including for null)."""
    return when(stddev < threshold, "Stable").otherwise("Variable")


def orbit_totals() -> dict[str, Column]:
    """Derive uptime, nominal orbits, distance and stability labels from `lifetime_statistics`."""
    uptime = (col("last_record") - col("first_record")) / MINUTE
    orbits = uptime / NOMINAL_ORBIT_MINUTES
    return {
        "uptime_min": uptime,
        "orbits_completed": orbits,
        "ground_track_km": orbits * EQUATOR_KM,
        "alt_stability": stability_label(col("stddev_alt"), STABLE_ALTITUDE_KM),
        "vel_stability": stability_label(col("stddev_vel"), STABLE_VELOCITY_KMH),
    }


def metric_means() -> list[Column]:
    """Return the `avg_altitude` and `avg_velocity` aggregations."""
    return [avg(column).alias(f"avg_{metric}") for metric, column in METRICS.items()]


def record_rate(seconds: Column | str = "ts_unix") -> Column:
    """Return readings per second over a group's time range, or 0 if it has no duration."""
    return coalesce(
        try_divide(count(seconds), F.max(seconds) - F.min(seconds)), lit(0.0)
    )


def range_checks(
    altitude_km: tuple[float, float] = ALTITUDE_RANGE_KM,
    velocity_kmh: tuple[float, float] = VELOCITY_RANGE_KMH,
) -> dict[str, Column]:
    """Check that the `metric_means` are within their inclusive ranges. A null mean yields null."""
    return {
        "altitude_ok": col("avg_altitude").between(*altitude_km),
        "velocity_ok": col("avg_velocity").between(*velocity_kmh),
    }


def age_seconds(now: Column | int, latest_ts: Column) -> Column:
    """Return seconds since the latest reading, or `NO_DATA_AGE_SECONDS` if there is none.

    The age is negative if clock skew puts the reading in the future.
    """
    return coalesce(now - latest_ts, lit(NO_DATA_AGE_SECONDS))


def health_counts(as_of: int) -> list[Column]:
    """Return the aggregations used by the health checks. Rows with a null `ts_unix` are ignored."""
    return [
        count("ts_unix").alias("total_records"),
        F.max("ts_unix").alias("latest_ts"),
        age_seconds(as_of, F.max("ts_unix")).alias("age_seconds"),
        count_if(col("ts_unix") > as_of - ACTIVE_SECONDS).alias("recent_records"),
    ]


def health_check_results(*names: str) -> dict[str, Column]:
    """Return the requested health checks, computed from the `health_counts` columns."""
    is_active = col("recent_records") > 0
    is_fresh = col("age_seconds") < FRESH_SECONDS
    has_records = col("total_records") > 0
    checks = {
        "producer_active": is_active,
        "data_fresh": is_fresh,
        "db_healthy": has_records,
        "clock_skew": col("age_seconds") < 0,
        "all_healthy": is_active & is_fresh & has_records,
    }
    return {name: checks[name] for name in names}
