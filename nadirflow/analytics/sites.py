"""Ground site coverage: vehicle passes, revisit gaps and nearest active vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    rint,
    stack,
    struct,
    when,
)

from nadirflow.constants import (
    ACTIVE_SECONDS,
    COVERAGE_RADIUS_KM,
    DAY,
    TRACK_BREAK_SECONDS,
)
from nadirflow.functions.clock import floor_div, floor_to
from nadirflow.operators.proximity import (
    find_nearest_vehicles,
    find_site_contacts,
    select_valid_sites,
)
from nadirflow.operators.selection import (
    latest_per_vehicle,
    filter_located,
    filter_recent,
)
from nadirflow.operators.series import Series, next_change
from nadirflow.sources.workspace import checkpoint

# Chunk size is bounded: at most 8640 five-minute slots, or 86400 pass start/end timestamps.
_CONTACT_SLOT_SERIES = Series(
    keys=("id", "site_id"), order=("start_ts",), span=30 * DAY
)
_SITE_EVENT_SERIES = Series(keys=("site_id",), order=("ts_unix",), span=DAY)


def passes(
    positions: DataFrame, sites: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Return each pass of a vehicle over a site, with its start, end and closest approach.

    Contacts are pre-aggregated into time slots before any shuffle or sort. The slot length equals
    the gap that ends a pass, so all contacts in a slot belong to the same pass.
    """
    # Pack the distance in metres and the offset within the slot into one long so min needs no sort.
    distance_m = rint(F.round("distance_km", 3) * 1000).cast("long")
    packed_min = F.min(
        distance_m * TRACK_BREAK_SECONDS + pmod("ts_unix", TRACK_BREAK_SECONDS)
    )
    slot_start = floor_to(F.min("ts_unix"), TRACK_BREAK_SECONDS)
    closest_approach = struct(
        (floor_div(packed_min, TRACK_BREAK_SECONDS) / 1000).alias("km"),
        (slot_start + packed_min % TRACK_BREAK_SECONDS).alias("ts"),
    )
    slots = (
        find_site_contacts(positions, sites, radius_km)
        .groupBy(
            "id", "site_id", floor_div("ts_unix", TRACK_BREAK_SECONDS).alias("slot")
        )
        .agg(
            F.min("ts_unix").alias("start_ts"),
            F.max("ts_unix").alias("end_ts"),
            count("*").alias("contacts"),
            closest_approach.alias("closest"),
        )
    )
    is_new_pass = col("start_ts") - col("prev_end_ts") >= TRACK_BREAK_SECONDS
    aggregations = {
        "contacts": (F.sum("contacts"), F.sum),
        "closest": (F.min("closest"), F.min),
    }
    return _CONTACT_SLOT_SERIES.runs(
        slots, is_new_pass, ["end_ts"], aggregations
    ).select(
        "id",
        "site_id",
        "first.start_ts",
        "last.end_ts",
        col("contacts").alias("points"),
        col("closest.km").alias("closest_km"),
        col("closest.ts").alias("closest_ts"),
    )


def revisit_summary(
    positions: DataFrame, sites: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Summarize passes, merged coverage windows, time in view and the longest gap per site.

    Uses a sweep line over each site's start and end events to count the passes in progress.
    """
    start_count = col("begins")
    end_count = col("ends")
    active_count = col("in_view")
    pass_boundaries = stack(lit(2), "start_ts", lit(True), "end_ts", lit(False))
    events = (
        passes(positions, sites, radius_km)
        .select("site_id", pass_boundaries.alias("ts_unix", "is_start"))
        .groupBy("site_id", "ts_unix")
        .agg(
            count_if("is_start").alias("begins"),
            count_if(~col("is_start")).alias("ends"),
        )
    )
    events = _SITE_EVENT_SERIES.with_neighbours(checkpoint(events))
    is_window_start = active_count == start_count - end_count
    is_window_end = active_count == 0
    coverage = (
        _SITE_EVENT_SERIES.with_running_sum(events, "in_view", start_count - end_count)
        .groupBy("site_id")
        .agg(
            F.sum(start_count).alias("passes"),
            count_if(is_window_start).alias("windows"),
            F.sum(when(~is_window_end, next_change("ts_unix"))).alias(
                "covered_seconds"
            ),
            F.max(active_count + end_count).alias("peak_vehicles"),
            F.max(when(is_window_end, next_change("ts_unix"))).alias(
                "longest_wait_seconds"
            ),
        )
    )
    summary = (
        select_valid_sites(sites).select("site_id").join(coverage, "site_id", "left")
    )
    return summary.fillna(0, ["passes", "windows", "covered_seconds", "peak_vehicles"])


def nearest_active_vehicles(
    positions: DataFrame, sites: DataFrame, as_of: int, k: int = 3
) -> DataFrame:
    """Return the `k` nearest vehicles to each site among those that reported in the last minute."""
    recent_positions = filter_located(filter_recent(positions, ACTIVE_SECONDS, as_of))
    vehicles = latest_per_vehicle(
        recent_positions.select("id", "ts_unix", "record_id", "latitude", "longitude")
    )
    return find_nearest_vehicles(vehicles, sites, k).select(
        "site_id",
        col("place").alias("nearness"),
        "id",
        "record_id",
        "distance_km",
        (col("distance_km") <= COVERAGE_RADIUS_KM).alias("in_range"),
    )
