"""Live dashboard queries: current state, recent points, statistics and display strings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    format_string,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from nadirflow.analytics.messages import record_key
from nadirflow.constants import DAY, DAYLIGHT, EARTH_RADIUS_KM, FRESH_SECONDS, HOUR
from nadirflow.functions.bits import count_distinct_small
from nadirflow.functions.clock import floor_div, floor_to, hour_of_day, utc_date
from nadirflow.functions.metrics import lifetime_statistics, metric_means, orbit_totals
from nadirflow.operators.regions import with_region
from nadirflow.operators.selection import (
    filter_identified,
    latest_per_vehicle,
    filter_recent,
    top_n_per_group,
)
from nadirflow.schemas import POSITION_COLUMNS
from nadirflow.sources.workspace import checkpoint

CHART_POINTS = 100
KMH_PER_MPS = 3.6

_DISPLAY_COLUMNS = (
    "record_id",
    "latitude",
    "longitude",
    "altitude_km",
    "velocity_kmh",
    "visibility",
)
_CHART_COLUMNS = ("ts_unix", "latitude", "longitude", "altitude_km", "velocity_kmh")


def _newest_first() -> list[Column]:
    return [desc("ts_unix"), desc("record_id")]


def _visibility_label() -> Column:
    return coalesce("visibility", lit("unknown"))


def _format_or_null(pattern: str, *values: Column) -> Column:
    """Format `values` with `pattern`. If any is null, return null instead of rendering 'null'."""
    all_non_null = lit(True)
    for value in values:
        all_non_null &= value.isNotNull()
    return when(all_non_null, format_string(pattern, *values))


def current_positions(positions: DataFrame) -> DataFrame:
    """Return each vehicle's latest position, flagging the most recent overall with `is_newest`."""
    latest = checkpoint(latest_per_vehicle(positions.select(*POSITION_COLUMNS)))
    newest_record = latest.orderBy(*_newest_first()).limit(1).select("record_id")
    return latest.withColumn("is_newest", col("record_id") == newest_record.scalar())


def recent_points(positions: DataFrame, limit: int = CHART_POINTS) -> DataFrame:
    """Return the latest `limit` positions in the table, indexed from 0, newest first."""
    latest = positions.orderBy(*_newest_first()).limit(limit)
    index = row_number().over(Window.orderBy(*_newest_first())) - 1
    return latest.select(index.alias("point_index"), "record_id", "id", *_CHART_COLUMNS)


def recent_points_per_vehicle(
    positions: DataFrame, limit: int = CHART_POINTS
) -> DataFrame:
    """Return the latest `limit` positions per vehicle, indexed from 0, newest first.

    Taking the top N per day first avoids ranking a vehicle's entire history in a single task.
    """
    points = filter_identified(positions).select("id", "record_id", *_CHART_COLUMNS)
    latest_per_day = top_n_per_group(
        points, ["id", floor_div("ts_unix", DAY)], _newest_first(), limit
    )
    return top_n_per_group(latest_per_day, ["id"], _newest_first(), limit).select(
        "id", (col("place") - 1).alias("point_index"), "record_id", *_CHART_COLUMNS
    )


def fleet_statistics(positions: DataFrame) -> DataFrame:
    """Return one row of all-time statistics, orbit totals and stability labels for the table."""
    stat_columns = (
        "min_alt",
        "max_alt",
        "avg_alt",
        "avg_vel",
        "stddev_alt",
        "stddev_vel",
    )
    return (
        positions.agg(*lifetime_statistics())
        .select("total_records", *stat_columns, "first_record", "last_record")
        .withColumns(orbit_totals())
    )


def vehicle_overview(positions: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute each vehicle's latest position, region, statistics, totals and stability in one pass."""
    latest = max_by(struct(*_DISPLAY_COLUMNS), struct("ts_unix", "record_id")).alias(
        "latest"
    )
    return _build_overview(
        filter_identified(positions).groupBy("id").agg(latest, *lifetime_statistics()),
        bands,
    )


def live_overview(
    latest: DataFrame, statistics: DataFrame, bands: DataFrame
) -> DataFrame:
    """Build the `vehicle_overview` output from the live latest-position and statistics tables."""
    display_df = latest.withColumn("record_id", record_key()).withColumn(
        "latest", struct(*_DISPLAY_COLUMNS)
    )
    return _build_overview(
        display_df.select("id", "latest").join(statistics, "id"), bands
    )


def _build_overview(vehicles: DataFrame, bands: DataFrame) -> DataFrame:
    stat_columns = vehicles.drop("id", "latest").columns
    return (
        with_region(vehicles.select("id", "latest.*", *stat_columns), bands)
        .select("id", *_DISPLAY_COLUMNS, "region", *stat_columns)
        .withColumns({"visibility": _visibility_label(), **orbit_totals()})
    )


def hourly_profile(positions: DataFrame, as_of: int) -> DataFrame:
    """Compute counts and means for the last 24 hours by hour of day, labelled e.g. '07:00'.

    The label has no date, so the partial hours at both ends of the window share a row.
    """
    return (
        filter_recent(positions, DAY, as_of)
        .groupBy(hour_of_day().alias("hour_label"))
        .agg(count("*").alias("record_count"), *metric_means())
        .withColumn("hour_label", format_string("%02d:00", "hour_label"))
        .orderBy(desc("hour_label"))
        .limit(DAY // HOUR)
    )


def hourly_timeline(positions: DataFrame, as_of: int) -> DataFrame:
    """Compute counts and means for the last 24 hours by hourly timestamp, keeping days separate."""
    grouped = filter_recent(positions, DAY, as_of).groupBy(
        floor_to("ts_unix", HOUR).alias("hour_start")
    )
    return grouped.agg(count("*").alias("record_count"), *metric_means())


def hourly_volume(
    positions: DataFrame, as_of: int, per_vehicle: bool = True
) -> DataFrame:
    """Return the record count for the last 24 hours and the average per hour of day with data."""
    recent = filter_recent(positions, DAY, as_of)
    grouped = (
        filter_identified(recent).groupBy("id") if per_vehicle else recent.groupBy()
    )
    return grouped.agg(
        count("*").alias("total_records"),
        count_distinct_small(hour_of_day()).alias("active_hours"),
    ).withColumn("avg_per_hour", try_divide("total_records", "active_hours"))


def display_labels() -> dict[str, Column]:
    """Return expressions for hemispheres, location text, derived motion and daylight labels."""
    latitude = col("latitude")
    longitude = col("longitude")
    north_south = when(latitude >= 0, "North").when(latitude < 0, "South")
    east_west = when(longitude >= 0, "East").when(longitude < 0, "West")
    return {
        "lat_hemisphere": north_south,
        "lon_hemisphere": east_west,
        "location_text": _format_or_null(
            "%.2f° %.1s, %.2f° %.1s",
            F.abs(latitude),
            north_south,
            F.abs(longitude),
            east_west,
        ),
        "distance_from_center_km": EARTH_RADIUS_KM + col("altitude_km"),
        "velocity_mps": col("velocity_kmh") / KMH_PER_MPS,
        "visibility_label": _visibility_label(),
        "is_daylight": col("visibility").eqNullSafe(DAYLIGHT),
    }


def labelled_positions(positions: DataFrame) -> DataFrame:
    """Return the `display_labels` columns for each position."""
    labels = (label.alias(name) for name, label in display_labels().items())
    return positions.select("record_id", *labels)


def status_lines(positions: DataFrame, bands: DataFrame) -> DataFrame:
    """Format a status line per vehicle. The text is null if the latest altitude or velocity is null."""
    status = _format_or_null(
        "%d is over %s at %.1f km, traveling at %,.0f km/h",
        col("id"),
        col("region"),
        F.round("altitude_km", 1),
        F.round("velocity_kmh"),
    )
    latest = latest_per_vehicle(positions.select("id", "record_id", *_CHART_COLUMNS))
    return with_region(latest, bands).select(
        "id", "ts_unix", "region", status.alias("status_text")
    )


def metric_cards(positions: DataFrame) -> DataFrame:
    """Format each vehicle's latest position for the dashboard's metric cards."""
    labels = display_labels()
    return latest_per_vehicle(positions).select(
        "id",
        "ts_unix",
        _format_or_null("%.4f°", F.round("latitude", 4)).alias("latitude_text"),
        _format_or_null("%.4f°", F.round("longitude", 4)).alias("longitude_text"),
        _format_or_null("%.2f km", F.round("altitude_km", 2)).alias("altitude_text"),
        _format_or_null("%.0f km/h", F.round("velocity_kmh")).alias("velocity_text"),
        _format_or_null("%.0f m/s", F.round(labels["velocity_mps"])).alias(
            "speed_text"
        ),
        labels["visibility_label"].alias("visibility_label"),
    )


def daily_digest(positions: DataFrame, bands: DataFrame) -> DataFrame:
    """Summarize volume, altitude, daylight, regions overflown and reporting gaps per vehicle and day.

    Gaps are computed from distinct timestamps, of which a day has at most 86400 at any row count.
    """
    daily_stats = (
        with_region(filter_identified(positions), bands)
        .groupBy("id", utc_date().alias("event_date"))
        .agg(
            count("*").alias("records"),
            avg("altitude_km").alias("avg_altitude"),
            (count_if(col("visibility") == DAYLIGHT) / count("*")).alias(
                "daylight_share"
            ),
            size(collect_set("region")).cast("long").alias("regions_seen"),
            sort_array(collect_set("ts_unix")).alias("seconds"),
        )
    )
    gaps = zip_with(
        F.slice("seconds", 2, DAY), "seconds", lambda next_ts, ts: next_ts - ts
    )
    duplicate_ts_gap = when(col("records") > size("seconds"), 0)
    vehicle_window = Window.partitionBy("id").orderBy("event_date")
    first_gap = col("first_ts") - lag("last_ts").over(vehicle_window)
    first_gap_is_stale = when(first_gap >= FRESH_SECONDS, 1).otherwise(0)
    summary_columns = daily_stats.drop("seconds").columns
    return (
        daily_stats.withColumn("gaps", gaps)
        .select(
            *summary_columns,
            array_min("seconds").alias("first_ts"),
            array_max("seconds").alias("last_ts"),
            size(F.filter("gaps", lambda gap: gap >= FRESH_SECONDS))
            .cast("long")
            .alias("stale"),
            greatest(array_max("gaps"), duplicate_ts_gap).alias("longest"),
        )
        .select(
            *summary_columns,
            (col("stale") + first_gap_is_stale).alias("stale_gaps"),
            greatest("longest", first_gap).alias("longest_gap_seconds"),
        )
    )
