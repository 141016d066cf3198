"""Health checks, data quality and maintenance for the position table."""

from pyspark.sql import DataFrame, SparkSession

from nadirflow.analytics import health, operations, quality
from nadirflow.jobs import maintenance
from nadirflow.jobs.reporting import QualityReports
from nadirflow.plans import SNAPSHOT_TIME
from nadirflow.sources.positions import PositionTable
from nadirflow.sources.tables import POLLS, POSITIONS
from nadirflow.sources.workspace import new_folder_path


def _create_working_copy(spark: SparkSession, data_dir: str) -> PositionTable:
    table = PositionTable.in_workspace(spark)
    table.append(POSITIONS.read(spark, data_dir))
    return table


def monitoring_run(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Run the monitoring job, including cleanup, on a copy of the table and return its report."""
    table = _create_working_copy(spark, data_dir)
    return maintenance.run_monitoring(
        table, as_of, new_folder_path(spark, "health_reports")
    )


def retention_cleanup(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Delete expired rows from a copy of the table and return a summary per date."""
    return maintenance.clean_up(_create_working_copy(spark, data_dir), as_of)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly data quality report and alerts to a new directory and return the report."""
    reports = QualityReports(spark, new_folder_path(spark, "quality"))
    reports.check(POSITIONS.read(spark, data_dir))
    return reports.report.read()


def fleet_health(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the monitoring job's health checks and last-hour metrics without modifying data."""
    return health.fleet_health(POSITIONS.read(spark, data_dir), as_of)


def vehicle_health(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Report activity, freshness and clock skew for every stored or polled vehicle."""
    return health.vehicle_health(
        POSITIONS.read(spark, data_dir), POLLS.read(spark, data_dir), as_of
    )


def last_hour_metrics(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Compute last-hour record rate, altitude and velocity per vehicle, with range checks."""
    return health.last_hour_metrics(POSITIONS.read(spark, data_dir), as_of)


def fleet_last_hour_metrics(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Compute fleet-wide last-hour record rate, altitude range and velocity, with range checks."""
    return health.last_hour_metrics(
        POSITIONS.read(spark, data_dir), as_of, per_vehicle=False
    )


def stale_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of 15 seconds or more in each vehicle's history."""
    return health.silences(POSITIONS.read(spark, data_dir))


def freshness_uptime(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each vehicle's freshness and activity uptime over the last day."""
    return health.objective_uptime(POSITIONS.read(spark, data_dir), as_of)


def health_history(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TIME
) -> DataFrame:
    """Compute point-in-time vehicle health checks at five-minute intervals over the last day."""
    return health.past_checks(POSITIONS.read(spark, data_dir), as_of)


def record_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table growth in five-minute intervals."""
    return operations.table_growth(POSITIONS.read(spark, data_dir))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the latency from event time to ingestion time."""
    return operations.storage_delays(POSITIONS.read(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of altitude and velocity across the fleet."""
    return quality.daily_quantiles(POSITIONS.read(spark, data_dir))
