"""The position storage interface that jobs depend on."""

from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from nadirflow.sources.spans import TimeSpans


class PositionStore(Protocol):
    """A Spark catalog table or database table of positions, uniquely keyed by record_id."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        """Return whether the table exists."""

    def create(self) -> Self:
        """Create the table if it doesn't exist."""

    def read(self) -> DataFrame:
        """Read all current rows. A missing table raises an error instead of returning no rows."""

    def insert_new(
        self, positions_df: DataFrame, spans: TimeSpans | None = None
    ) -> int:
        """Insert rows with new keys and return the inserted count. Input keys must be unique.

        Pass `spans`, precomputed from the input or a superset of it, to avoid an extra scan.
        """

    def delete_before(self, cutoff: int) -> int:
        """Delete rows with ts_unix less than `cutoff` and return the deleted count."""

    def settle(self) -> None:
        """Complete any work left pending by an earlier write."""
