"""Geospatial queries for regions, coverage and ground sites."""

from pyspark.sql import DataFrame, SparkSession

from nadirflow.analytics import coverage, geography, sites
from nadirflow.operators.regions import with_region
from nadirflow.plans import SNAPSHOT_TIME
from nadirflow.sources.tables import BANDS, POSITIONS, SITES


def region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the region for each position."""
    enriched = with_region(POSITIONS.read(spark, data_dir), BANDS.read(spark, data_dir))
    return enriched.select("record_id", "id", "band_id", "region")


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overflight frequency and distinct vehicle counts per region."""
    return geography.region_traffic(
        POSITIONS.read(spark, data_dir), BANDS.read(spark, data_dir)
    )


def region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle's region visits with entry time, exit time and next region."""
    return geography.region_visits(
        POSITIONS.read(spark, data_dir), BANDS.read(spark, data_dir)
    )


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per region for each day and trailing week."""
    return geography.active_vehicle_estimates(
        POSITIONS.read(spark, data_dir), BANDS.read(spark, data_dir)
    )


def local_solar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local mean solar time at each position."""
    return geography.solar_times(POSITIONS.read(spark, data_dir))


def coverage_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage boundary around each vehicle's current position."""
    return coverage.coverage_outlines(POSITIONS.read(spark, data_dir))


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each grid cell was within range of a vehicle."""
    return coverage.coverage_heat_map(POSITIONS.read(spark, data_dir))


def coverage_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with no vehicle coverage for each day."""
    return coverage.uncovered_areas(POSITIONS.read(spark, data_dir))


def site_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all vehicle passes over ground sites."""
    return sites.passes(POSITIONS.read(spark, data_dir), SITES.read(spark, data_dir))


def site_revisit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact time and the longest gap between passes for each ground site."""
    return sites.revisit_summary(
        POSITIONS.read(spark, data_dir), SITES.read(spark, data_dir)
    )


def site_nearest_vehicles(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Find the three nearest active vehicles for each ground site."""
    return sites.nearest_active_vehicles(
        POSITIONS.read(spark, data_dir), SITES.read(spark, data_dir), as_of
    )
