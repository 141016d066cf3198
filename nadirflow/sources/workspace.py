"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Whatever is put there outlives the loss of an executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nadirflow.session import overridden, is_local_mode
from nadirflow.sources import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Let AQE coalesce cached plans; otherwise small DataFrames stay spread over all shuffle partitions.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="nadirflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def unique_name(purpose: str) -> str:
    """Generate a unique name usable as a directory name or SQL identifier."""
    return f"{purpose}_{uuid.uuid4().hex[:16]}"


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{unique_name(purpose)}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch directory path. Delete it on success; keep it for recovery on failure."""
    scratch_dir = new_folder_path(spark, purpose)
    yield scratch_dir
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for small iterative state."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so repeated reads benefit from compression and pruning."""
    spark = rows.sparkSession
    output_dir = new_folder_path(spark, purpose)
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block, keeping its lineage to recompute lost partitions."""
    if rows.is_cached:
        yield rows
        return
    with overridden(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
