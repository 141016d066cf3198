"""Restart the ingest stream and verify that vehicles are still reporting."""

from pyspark.sql import DataFrame

from nadirflow.analytics.health import vehicle_activity
from nadirflow.streaming.ingest import Ingest


def restart_and_verify(
    ingest: Ingest, as_of: int, stop_after_batches: int = 1
) -> DataFrame:
    """Stop the ingest mid-backlog, resume from its checkpoint, and return per-vehicle activity."""
    ingest.run(max_batches=stop_after_batches)
    ingest.run()
    return vehicle_activity(ingest.target.read(), as_of)
