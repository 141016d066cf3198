"""Geographic analyses: traffic per region, region visits and local solar time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from nadirflow.analytics.tracks import is_unbroken
from nadirflow.constants import DAY, TRACK_BREAK_SECONDS
from nadirflow.functions.clock import format_timestamp, floor_div, hour_of_day
from nadirflow.functions.orbit import SECONDS_PER_DEGREE
from nadirflow.operators.regions import with_region
from nadirflow.operators.selection import filter_identified, filter_located
from nadirflow.operators.series import TRACK, change, differs_from_previous

# 2**14 registers give distinct counts with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_DAYS_PER_WEEK = 7


def region_traffic(positions: DataFrame, bands: DataFrame) -> DataFrame:
    """Return traffic statistics per region, including position and distinct vehicle counts."""
    total_positions = positions.agg(count("*")).scalar()
    return (
        with_region(positions, bands)
        .groupBy("region")
        .agg(
            count("*").alias("positions"),
            count_distinct("id").alias("vehicles"),
            avg("altitude_km").alias("avg_altitude"),
            F.max("ts_unix").alias("last_ts"),
        )
        .withColumn("position_share", col("positions") / total_positions)
        .select(
            "region",
            "positions",
            "vehicles",
            "position_share",
            "avg_altitude",
            "last_ts",
        )
    )


def region_visits(positions: DataFrame, bands: DataFrame) -> DataFrame:
    """Sessionise each track into region visits, with the next region if no track break follows."""
    points = with_region(filter_located(positions), bands).select(
        "id", *TRACK.order, "region"
    )
    is_new_visit = differs_from_previous("region") | (
        change("ts_unix") >= TRACK_BREAK_SECONDS
    )
    return TRACK.runs(points, is_new_visit, ["region"]).select(
        "id",
        col("run_no").alias("visit_no"),
        "first.region",
        col("first.ts_unix").alias("enter_ts"),
        col("last.ts_unix").alias("exit_ts"),
        "points",
        when(is_unbroken("last", "after"), col("after.region")).alias("next_region"),
    )


def active_vehicle_estimates(positions: DataFrame, bands: DataFrame) -> DataFrame:
    """Estimate distinct vehicle counts for each region, per day and per trailing week.

    A single scan builds one HyperLogLog sketch per region and day. Weekly estimates come from
    the union of the daily sketches.
    """
    daily_sketches = (
        with_region(filter_identified(positions), bands)
        .groupBy("region", floor_div("ts_unix", DAY).alias("day"))
        .agg(
            count("*").alias("positions"),
            hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    week_window = (
        Window.partitionBy("region").orderBy("day").rangeBetween(1 - _DAYS_PER_WEEK, 0)
    )
    return daily_sketches.select(
        "region",
        date_from_unix_date(col("day").cast("int")).alias("event_date"),
        "positions",
        hll_sketch_estimate("sketch").alias("day_vehicles"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
            "week_vehicles"
        ),
    )


def solar_times(positions: DataFrame) -> DataFrame:
    """Return each position's local mean solar time, or null for a missing or invalid longitude."""
    longitude = col("longitude")
    offset = when(longitude.between(-180, 180), F.round(longitude * SECONDS_PER_DEGREE))
    local_ts = col("ts_unix") + col("offset_seconds")
    return positions.withColumn("offset_seconds", offset.cast("long")).select(
        "record_id",
        "offset_seconds",
        format_timestamp(local_ts).alias("local_time"),
        hour_of_day(local_ts).alias("local_hour"),
    )
