"""External sort for positions: short time-sorted runs are combined into sorted files of any size.

Sorting takes many times the rows' Parquet size in memory, so one task can't sort a large file.
Instead, many tasks sort one run each, and the task that writes a file reads its runs sequentially.
"""

from collections import defaultdict
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from nadirflow.functions.clock import utc_date
from nadirflow.session import task_rows
from nadirflow.sources import files

# Session settings required when writing the result of `read_sorted_runs`.
PRESERVE_ORDER_CONF = {
    # Read each staged file, unsplit, into its own partition.
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    # Prevent a union of single-partition inputs from collapsing into one task.
    "spark.sql.unionOutputPartitioning": "false",
    # Skip the writer's sort by date, since each task has only one date.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}

# Sorting is cheap, so a run can hold up to roughly this multiple of `task_rows`.
_RUN_FACTOR = 5


def save(
    positions_df: DataFrame, staging_path: str, num_slices: int | None = None
) -> None:
    """Write consecutive time-sorted runs, an equal number per slice, partitioned by date."""
    num_slices = num_slices or 1
    rows_per_run = _RUN_FACTOR * task_rows(positions_df.sparkSession)
    num_runs = num_slices * max(
        ceil(positions_df.count() / (num_slices * rows_per_run)), 1
    )
    (
        positions_df.repartitionByRange(num_runs, "ts_unix", "id", "record_id")
        .withColumns({"run": spark_partition_id(), "event_date": utc_date()})
        .sortWithinPartitions("run", "event_date", "ts_unix")
        .write.option("maxRecordsPerFile", 0)
        .parquet(staging_path, partitionBy=["run", "event_date"])
    )


def read_sorted_runs(
    spark: SparkSession,
    schema: StructType,
    staging_path: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Read the staged rows, with event_date, into one sorted partition per date and time slice.

    If `num_slices` is omitted, each run is its own slice.
    """
    run_ids = sorted(files.list_partition_values(spark, staging_path, "run"), key=int)
    path_groups = defaultdict(list)
    for run_index, run_id in enumerate(run_ids):
        slice_index = (
            run_index * num_slices // len(run_ids) if num_slices else run_index
        )
        for event_date in files.list_partition_values(
            spark, f"{staging_path}/run={run_id}", "event_date"
        ):
            path_groups[slice_index, event_date].append(
                f"{staging_path}/run={run_id}/event_date={event_date}"
            )

    def concat_runs(paths: list[str]) -> DataFrame:
        run_dfs = (files.read_parquet(spark, schema, [path]) for path in paths)
        return reduce(DataFrame.union, run_dfs).coalesce(1)

    # Single-run partitions share one scan, so the plan doesn't grow with the number of small dates.
    single_run_df = files.read_parquet(
        spark, schema, [paths[0] for paths in path_groups.values() if len(paths) == 1]
    )
    multi_run_dfs = (
        concat_runs(paths) for paths in path_groups.values() if len(paths) > 1
    )
    return reduce(DataFrame.union, [*multi_run_dfs, single_run_df]).withColumn(
        "event_date", utc_date()
    )
