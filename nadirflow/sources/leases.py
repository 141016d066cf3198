"""Heartbeat-based leases for detecting whether a job using a shared directory is still running."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from nadirflow.sources import files

# A job that doesn't renew its lease within this timeout is considered dead.
LEASE_SECONDS = 120

_RENEWALS_PER_LEASE = 12
_LEASE_FILE = "_lease"


@contextmanager
def leased(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold a lease on a directory until the context exits. It expires if the process is killed."""
    lease_path = f"{folder}/{_LEASE_FILE}"
    stop_event = threading.Event()
    fs, hadoop_path = files.get_fs_and_path(spark, lease_path)

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / _RENEWALS_PER_LEASE):
            fs.create(hadoop_path, True).close()

    fs.create(hadoop_path, False).close()
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        fs.delete(hadoop_path, False)


def is_leased(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has an unexpired lease."""
    fs, hadoop_path = files.get_fs_and_path(spark, f"{folder}/{_LEASE_FILE}")
    renewal_times = (
        status.getModificationTime() for status in fs.globStatus(hadoop_path) or ()
    )
    return any(
        time.time() - renewed_at_ms / 1000 < LEASE_SECONDS
        for renewed_at_ms in renewal_times
    )
