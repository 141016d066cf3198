"""Collect Spark read, shuffle and write metrics that query results do not expose."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    scans: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield aggregate metrics for all stages run in the block, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = WorkMetrics()
    first_stage_id = _sync_latest_stage_id(spark) + 1
    yield metrics
    for stage_id in range(first_stage_id, _sync_latest_stage_id(spark)):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage_data = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage_data.inputRecords()
            metrics.rows_shuffled += stage_data.shuffleWriteRecords()
            metrics.rows_written += stage_data.outputRecords()
            metrics.scans += stage_data.inputRecords() > 0


@contextmanager
def writing_tasks(spark: SparkSession) -> Iterator[list[tuple[int, int]]]:
    """Collect (rows written, peak execution memory in bytes) for each write task in the block."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    task_stats = []
    first_stage_id = _sync_latest_stage_id(spark) + 1
    yield task_stats
    for stage_id in range(first_stage_id, _sync_latest_stage_id(spark)):
        if stage_info := spark.sparkContext.statusTracker().getStageInfo(stage_id):
            tasks = status_store.taskList(
                stage_id, stage_info.currentAttemptId, stage_info.numTasks
            )
            for metrics in (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            ):
                if rows_written := metrics.outputMetrics().recordsWritten():
                    task_stats.append((rows_written, metrics.peakExecutionMemory()))


def _sync_latest_stage_id(spark: SparkSession) -> int:
    """Run a single-stage marker job and return its stage ID.

    Waits for the listener bus to drain so that this job and all earlier jobs are recorded.
    """
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "metering")
    spark.range(1, numPartitions=1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup("metering"))).stageIds)
