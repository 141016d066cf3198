"""Serving queries for the live dashboard."""

from pyspark.sql import DataFrame, SparkSession

from nadirflow.analytics import serving
from nadirflow.jobs.reporting import HourlyRollup, refresh_dashboard
from nadirflow.plans import SNAPSHOT_TIME
from nadirflow.sources.tables import BANDS, POSITIONS
from nadirflow.sources.workspace import new_folder_path


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Write the serving tables to a new directory and return the fleet overview."""
    positions = POSITIONS.read(spark, data_dir)
    bands = BANDS.read(spark, data_dir)
    return refresh_dashboard(
        positions, bands, as_of, new_folder_path(spark, "dashboard")
    )


def current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position per vehicle and flag the most recent overall."""
    return serving.current_positions(POSITIONS.read(spark, data_dir))


def recent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 positions across all vehicles, numbered for charting."""
    return serving.recent_points(POSITIONS.read(spark, data_dir))


def recent_series_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 positions per vehicle, numbered for charting."""
    return serving.recent_points_per_vehicle(POSITIONS.read(spark, data_dir))


def position_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide lifetime statistics, orbit totals and stability labels."""
    return serving.fleet_statistics(POSITIONS.read(spark, data_dir))


def hourly_stats(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Compute counts and means for the last 24 hours, grouped by hour of day."""
    return serving.hourly_profile(POSITIONS.read(spark, data_dir), as_of)


def dated_hourly_stats(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Compute counts and means for the last 24 hours, grouped by date and hour."""
    return serving.hourly_timeline(POSITIONS.read(spark, data_dir), as_of)


def hourly_summary(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Count each vehicle's records in the last 24 hours, in total and per reporting hour."""
    return serving.hourly_volume(POSITIONS.read(spark, data_dir), as_of)


def fleet_hourly_summary(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Count fleet-wide records in the last 24 hours, in total and per reporting hour."""
    return serving.hourly_volume(
        POSITIONS.read(spark, data_dir), as_of, per_vehicle=False
    )


def position_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hemispheres, location text, motion metrics and a daylight label for each position."""
    return serving.labelled_positions(POSITIONS.read(spark, data_dir))


def metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each vehicle's latest position as display strings."""
    return serving.metric_cards(POSITIONS.read(spark, data_dir))


def live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a status message for each vehicle."""
    return serving.status_lines(
        POSITIONS.read(spark, data_dir), BANDS.read(spark, data_dir)
    )


def daily_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, altitude, daylight, regions and gaps per vehicle and day."""
    return serving.daily_digest(
        POSITIONS.read(spark, data_dir), BANDS.read(spark, data_dir)
    )


def hourly_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new hourly rollup in three increments, in ingestion order, and return it."""
    rollup = HourlyRollup(spark, new_folder_path(spark, "rollup"))
    rollup.backfill(POSITIONS.read(spark, data_dir))
    return rollup.read()
