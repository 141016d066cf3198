"""Tables derived from the positions: dashboard data, the quality report and the hourly rollup."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, unix_seconds, when
from pyspark.sql.types import StructType

from nadirflow.analytics import serving
from nadirflow.analytics.quality import rule_violations
from nadirflow.constants import HOUR
from nadirflow.functions.clock import floor_to
from nadirflow.operators.selection import filter_identified, filter_newer_than
from nadirflow.session import run_concurrently
from nadirflow.sources.keyed import KeyedTable
from nadirflow.sources.spans import TimeSpans, compute_balanced_boundaries
from nadirflow.sources.workspace import cached


def refresh_dashboard(
    positions: DataFrame, bands: DataFrame, as_of: int, output_dir: str
) -> DataFrame:
    """Overwrite the serving tables `overview`, `recent_points` and `hourly` in `output_dir`.

    All three are materialized before any is overwritten, so the existing tables stay available
    during the computation and remain intact if it fails. Returns the written overview.
    """
    tables = {
        "overview": serving.vehicle_overview(positions, bands),
        "recent_points": serving.recent_points_per_vehicle(positions),
        "hourly": serving.hourly_profile(positions, as_of),
    }

    def write_table(name: str) -> None:
        tables[name].write.parquet(f"{output_dir}/{name}", mode="overwrite")

    with ExitStack() as stack:
        count_actions = (
            stack.enter_context(cached(df)).count for df in tables.values()
        )
        run_concurrently(positions.sparkSession, *count_actions)
        run_concurrently(
            positions.sparkSession, *(partial(write_table, name) for name in tables)
        )
    reader = positions.sparkSession.read.schema(tables["overview"].schema)
    return reader.parquet(f"{output_dir}/overview")


class QualityReports:
    """The hourly data quality `report` and `alerts` tables, stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "hour_start long, rule string, checked_rows long, violations long, "
            "violation_share double"
        )
        self.report = KeyedTable(
            spark, f"{path}/report", schema, ("hour_start", "rule")
        )
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", schema, ("hour_start", "rule")
        )

    def check(self, positions: DataFrame, since: int | None = None) -> None:
        """Check all hours, or those from the hour containing `since`, and upsert the results.

        Each (hour, rule) with violations gets an alert, which is deleted if a rerun finds none.
        """
        if since is not None:
            positions = filter_newer_than(positions, since - since % HOUR - 1)
        with cached(rule_violations(positions)) as results:
            self.report.upsert(results, self.report.last_version() + 1)
            self.alerts.upsert(
                results, self.alerts.last_version() + 1, col("violations") == 0
            )


class HourlyRollup:
    """Aggregates per vehicle and calendar hour, kept beyond the positions' retention period.

    The table stores sums and counts rather than means, so late-arriving rows can update an hour
    whose other rows have already expired.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "id long, hour_start long, record_count long, min_altitude double, "
            "max_altitude double, altitude_sum double, altitude_count long, "
            "velocity_sum double, velocity_count long"
        )
        self._table = KeyedTable(spark, path, schema, ("id", "hour_start"))

    def merge(self, positions: DataFrame, batch_id: int) -> bool:
        """Merge a batch of new positions. Batch ids start at 0; an already merged id is skipped."""
        if batch_id <= self._table.last_version():
            return False
        keys = list(self._table.keys)
        metrics = {
            "record_count": (count("*"), F.sum),
            "min_altitude": (F.min("altitude_km"), F.min),
            "max_altitude": (F.max("altitude_km"), F.max),
            "altitude_sum": (F.sum("altitude_km"), F.sum),
            "altitude_count": (count("altitude_km"), F.sum),
            "velocity_sum": (F.sum("velocity_kmh"), F.sum),
            "velocity_count": (count("velocity_kmh"), F.sum),
        }
        updates = (
            filter_identified(positions)
            .groupBy("id", floor_to("ts_unix", HOUR).alias("hour_start"))
            .agg(*(agg_expr.alias(name) for name, (agg_expr, _) in metrics.items()))
        )
        if batch_id == 0:
            self._table.upsert(updates, batch_id)
            return True
        with cached(updates):
            hour_filter = TimeSpans.of(updates, "hour_start").hold("hour_start")
            existing = (
                self._table.read().filter(hour_filter).join(updates, keys, "left_semi")
            )
            merged = updates.unionByName(existing).groupBy(*keys)
            merged = merged.agg(
                *(combine(name).alias(name) for name, (_, combine) in metrics.items())
            )
            self._table.upsert(merged, batch_id)
        return True

    def backfill(self, positions: DataFrame, num_batches: int = 3) -> None:
        """Backfill a new rollup from history, in roughly equal batches ordered by ingestion time.

        Batch boundaries are deterministic for a given history, so an interrupted run can resume.
        """
        ingest_hour = floor_to(unix_seconds("ingested_at"), HOUR)
        hourly_counts = (
            positions.filter(ingest_hour.isNotNull()).groupBy(ingest_hour).count()
        )
        bounds = compute_balanced_boundaries(dict(hourly_counts.collect()), num_batches)
        batch_id_col = sum(
            (when(ingest_hour >= bound, 1).otherwise(0) for bound in bounds), lit(0)
        )
        for batch_id in range(num_batches):
            self.merge(positions.filter(batch_id_col == batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return the record count, altitude range and means per vehicle and hour."""
        return self._table.read().select(
            *self._table.keys,
            "record_count",
            "min_altitude",
            "max_altitude",
            try_divide("altitude_sum", "altitude_count").alias("avg_altitude"),
            try_divide("velocity_sum", "velocity_count").alias("avg_velocity"),
        )
