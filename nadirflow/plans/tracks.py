"""Queries that analyse time-ordered tracks and compare readings with the orbit model."""

from pyspark.sql import DataFrame, SparkSession

from nadirflow.analytics import baselines, cleaning, nominal, simplify, tracks
from nadirflow.constants import HOUR
from nadirflow.plans import SNAPSHOT_TIME
from nadirflow.sources.tables import POSITIONS


def ground_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground distance and speed between consecutive positions."""
    return tracks.ground_speeds(POSITIONS.read(spark, data_dir))


def ground_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into plottable segments at the antimeridian and at long data gaps."""
    return tracks.drawable_segments(POSITIONS.read(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to a tolerance of 0.1 degrees."""
    return simplify.simplified_tracks(POSITIONS.read(spark, data_dir))


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove position jumps and frozen coordinates from tracks."""
    return cleaning.reachable_positions(POSITIONS.read(spark, data_dir))


def orbital_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's orbital period for the dashboard."""
    return tracks.rough_periods(POSITIONS.read(spark, data_dir))


def orbit_revolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List complete revolutions with their measured period and altitude range."""
    return tracks.revolutions(POSITIONS.read(spark, data_dir))


def eclipse_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daylight and eclipse intervals for each vehicle."""
    return tracks.light_spells(POSITIONS.read(spark, data_dir))


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a feed's timestamps advanced but its coordinates did not change."""
    return tracks.frozen_runs(POSITIONS.read(spark, data_dir))


def orbit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orbit model's predictions alongside each stored reading."""
    return nominal.expected_readings(POSITIONS.read(spark, data_dir))


def visibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each position as daylight or eclipse based on the sun angle."""
    return nominal.expected_visibility(POSITIONS.read(spark, data_dir))


def fill_gaps(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Gap-fill the last hour at one-second resolution for each vehicle with data in that hour."""
    return nominal.filled_series(
        POSITIONS.read(spark, data_dir), as_of - HOUR + 1, as_of
    )


def fallback_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each vehicle's readings that are model output or placeholders."""
    return nominal.provenance_shares(POSITIONS.read(spark, data_dir))


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose orbit model residuals are unusually large for their vehicle."""
    return nominal.stray_readings(POSITIONS.read(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline altitude and velocity per vehicle, excluding outliers."""
    return baselines.clipped_baselines(POSITIONS.read(spark, data_dir))
