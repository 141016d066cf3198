from pathlib import Path

import pytest
from nadirflow.sources.workspace import (
    materialize,
    new_folder_path,
    scratch_folder,
    get_shared_root,
)


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_root(spark) == checkpoint_dir
    assert new_folder_path(spark, "run") != new_folder_path(spark, "run")
    written_files = materialize(spark.range(3), "numbers").inputFiles()
    assert written_files and all(checkpoint_dir in file for file in written_files)


def test_scratch_folder_is_deleted_on_success_and_retained_on_failure(spark):
    with scratch_folder(spark, "done") as success_dir:
        spark.range(1).write.parquet(success_dir)
    with pytest.raises(InterruptedError), scratch_folder(
        spark, "failed"
    ) as failure_dir:
        spark.range(1).write.parquet(failure_dir)
        raise InterruptedError
    assert not Path(success_dir).exists() and Path(failure_dir).exists()
