"""A Parquet table with upsert support, for results that later input can update."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, min_by, struct
from pyspark.sql.types import StructType

from nadirflow.operators.joins import BROADCAST_ROWS
from nadirflow.operators.selection import last_per_group
from nadirflow.sources import files, periods
from nadirflow.sources.spans import TimeSpans

# Config key for how long a superseded version is retained for active readers.
GRACE_SETTING = "spark.nadirflow.supersededSeconds"
_DEFAULT_GRACE_SECONDS = 1800

_VERSIONS_PER_FOLDER = 1000
# `_unprecedented` marks a known insert: the key had no row before this change.
_METADATA_COLUMNS = {
    "_deleted": "boolean",
    "_unprecedented": "boolean",
    "_version": "long",
}
_BLOCK_COLUMN = "days"
# Small pages let a lookup by time skip nearly all of a file.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per `keys` and versions numbered 0, 1, 2, ...

    Each version writes only its changed rows to its own directory, and reads return the latest
    row per key. Upserts are therefore atomic and idempotent, with a cost proportional to the
    changes. Every `fold`-th version compacts the changes since the previous compaction, and
    likewise for each power of `fold`, which limits the number of directories a reader opens.
    Each writer deletes its own superseded versions after a grace period.

    A stream's internal tables set `period` to the two key columns that bound a row's validity, in
    epoch seconds. They are partitioned by time so that batches can prune reads; see `periods`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    fold: int = 16
    period: tuple[str, str] | None = None
    # Maps each version committed by this writer to the time it was last needed.
    _written: dict[int, float] = field(default_factory=dict, init=False, compare=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table, reading its schema, keys and layout from the Parquet metadata."""
        placeholder = cls(spark, path, StructType(), ())
        for version_path in map(
            placeholder._folder, placeholder._parts(placeholder.last_version())
        ):
            if any(
                not name.startswith(("_", "."))
                for name in files.list_names(spark, version_path)
            ):
                stored_df = spark.read.parquet(version_path, recursiveFileLookup=True)
                layout = stored_df.schema["_version"].metadata
                schema = stored_df.drop(*_METADATA_COLUMNS).schema
                period = tuple(layout.get("period", ())) or None
                return cls(
                    spark, path, schema, tuple(layout["keys"]), layout["fold"], period
                )
        raise LookupError(f"no table has been written at {path}")

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        for group in self._numbers_in(self.path):
            for version in self._numbers_in(f"{self.path}/{group}"):
                if files.is_complete(self.spark, self._folder(version)):
                    return version
        return -1

    def read(
        self,
        version: int | None = None,
        during: TimeSpans | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of `version` (default: latest). Key predicates are pushed down.

        `during` selects rows whose period overlaps the given spans. `key_filter` can further
        filter rows by key. Both are applied before the versions are merged.
        """
        versions = list(
            self._parts(self.last_version() if version is None else version)
        )
        changes_df = self._changes(versions, during)
        if key_filter and versions:
            changes_df = key_filter(changes_df)
        if len(versions) > 1:
            changes_df = last_per_group(changes_df, self.keys, ["_version"])
        return changes_df.filter(~col("_deleted")).select(*self.schema.names)

    def matching(
        self, df: DataFrame, join_keys: Sequence[str], version: int | None = None
    ) -> DataFrame:
        """Return stored rows matching `df` on `join_keys`, which must include the period keys."""
        if version == -1:
            return self.read(version)
        spans, keys_df = (
            TimeSpans.of(df, self.period[0]),
            df.select(*join_keys).distinct(),
        )
        if spans.rows <= BROADCAST_ROWS:
            keys_df = broadcast(keys_df)
        return self.read(
            version,
            spans,
            lambda stored_df: stored_df.join(keys_df, list(join_keys), "left_semi"),
        )

    def upsert(
        self, df: DataFrame, version: int, delete_if: Column | None = None
    ) -> None:
        """Upsert rows, deleting those that match `delete_if`. Keys must be unique in `df`.

        `version` must be the next version, or the latest version when retrying.
        """
        self._commit(
            df, version, lit(False) if delete_if is None else delete_if, lit(False)
        )

    def replace(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace the stored rows in `old_df` with `new_df`, writing only the differences.

        Keys in `new_df` must not collide with stored rows outside `old_df`.
        """
        if version == 0:
            self.upsert(new_df, version)
            return
        columns = self.schema.names
        combined_df = new_df.select(*columns, lit(1).alias("_side")).union(
            old_df.select(*columns, lit(-1))
        )
        diff_df = (
            combined_df.groupBy(*columns)
            .agg(F.sum("_side").alias("_side"))
            .filter("_side != 0")
        )
        changes_df = self._latest(diff_df, "_side", F.min("_side") > 0)
        self._commit(changes_df, version, col("_side") < 0, col("_unprecedented"))

    def superseded_folders(self) -> list[str]:
        """Return the version directories that can be expired, as no read or retry needs them."""
        latest_version = self.last_version()
        return [
            self._folder(version)
            for group in self._numbers_in(self.path)
            for version in self._numbers_in(f"{self.path}/{group}")
            if version < latest_version and version not in self._needed(latest_version)
        ]

    def _commit(
        self, df: DataFrame, version: int, is_deleted: Column, is_new_key: Column
    ) -> None:
        latest_version = self.last_version()
        if version not in (latest_version, latest_version + 1):
            raise ValueError(
                f"{self.path} is at version {latest_version} and can't take version {version}"
            )
        changes_df = df.select(
            *self.schema.names, is_deleted, is_new_key, lit(version).cast("long")
        )
        changes_df = changes_df.toDF(*self.schema.names, *_METADATA_COLUMNS)
        versions_to_compact = [
            v for v in self._parts(version - 1) if v > version - self._span(version)
        ]
        if versions_to_compact:
            was_new_key = min_by("_unprecedented", "_version").eqNullSafe(True)
            changes_df = self._latest(
                changes_df.union(self._changes(versions_to_compact)),
                "_version",
                was_new_key,
            )
        # Keep a tombstone only while an older version may still contain the deleted row.
        has_no_prior_row = col("_unprecedented") | (self._span(version) > version)
        retained_df = changes_df.filter(~(col("_deleted") & has_no_prior_row))
        self._write(retained_df.select(*self.schema.names, *_METADATA_COLUMNS), version)
        self._release(version)

    def _latest(
        self, changes_df: DataFrame, order_col: str, is_new_key: Column
    ) -> DataFrame:
        row_struct = struct(*changes_df.drop(*self.keys, "_unprecedented").columns)
        latest_df = changes_df.groupBy(*self.keys).agg(
            max_by(row_struct, order_col).alias("_row"),
            is_new_key.alias("_unprecedented"),
        )
        return latest_df.select(*self.keys, "_row.*", "_unprecedented")

    def _write(self, changes_df: DataFrame, version: int) -> None:
        # AQE sizes the output files but is disabled in stateful streams, so start the plan
        # from an empty DataFrame in this table's own session.
        output_df = self._changes([]).union(changes_df)
        layout = {"keys": self.keys, "fold": self.fold}
        if self.period:
            output_df = output_df.withColumn(
                _BLOCK_COLUMN, periods.block_name(*self.period)
            ).hint("rebalance", _BLOCK_COLUMN)
            output_df = output_df.withMetadata(
                "_version", layout | {"period": self.period}
            )
            writer = output_df.sortWithinPartitions(_BLOCK_COLUMN, *self.period).write
            writer = writer.partitionBy(_BLOCK_COLUMN).options(**_PARQUET_PAGE_OPTIONS)
        else:
            sized_df = (
                output_df.hint("rebalance", *self.keys) if version else changes_df
            )
            writer = sized_df.withMetadata("_version", layout).write
        writer.option(files.SUCCESS_MARKER_SETTING, "true").parquet(
            self._folder(version), mode="overwrite"
        )

    def _release(self, latest_version: int) -> None:
        grace_seconds = float(
            self.spark.conf.get(GRACE_SETTING, str(_DEFAULT_GRACE_SECONDS))
        )
        required_versions = self._needed(latest_version)
        now = time.monotonic()
        self._written[latest_version] = now
        for version, last_needed_at in list(self._written.items()):
            if version in required_versions:
                self._written[version] = now
            elif now - last_needed_at >= grace_seconds:
                fs, hadoop_path = files.get_fs_and_path(
                    self.spark, self._folder(version)
                )
                fs.delete(hadoop_path, True)
                del self._written[version]

    def _needed(self, latest_version: int) -> set[int]:
        return {*self._parts(latest_version), *self._parts(latest_version - 1)}

    def _span(self, version: int) -> int:
        """Return the number of versions compacted into this one, including itself."""
        span = 1
        while (version + 1) % (span * self.fold) == 0:
            span *= self.fold
        return span

    def _parts(self, version: int) -> Iterator[int]:
        while version >= 0:
            yield version
            version -= self._span(version)

    def _changes(
        self, versions: list[int], during: TimeSpans | None = None
    ) -> DataFrame:
        stored_schema = StructType(list(self.schema))
        for name, data_type in _METADATA_COLUMNS.items():
            stored_schema.add(name, data_type)
        paths = [self._folder(version) for version in versions]
        if self.period:
            paths = [
                f"{path}/{_BLOCK_COLUMN}={block}"
                for path in paths
                for block in sorted(
                    files.list_partition_values(self.spark, path, _BLOCK_COLUMN)
                )
                if during is None or periods.block_contains_any(block, during.days)
            ]
        changes_df = files.read_parquet(self.spark, stored_schema, paths)
        return (
            changes_df
            if during is None
            else changes_df.filter(during.meet(*self.period))
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version // _VERSIONS_PER_FOLDER}/{version}"

    def _numbers_in(self, path: str) -> list[int]:
        names = files.list_names(self.spark, path)
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)
