"""The position table: a Parquet catalog table, date-partitioned, time-sorted, keyed by record_id.

Rows are removed only through Spark table commands. Only one job may write to a partition at a time.

A table created by the ingest stream is a view over two tables: `<name>_rows` and a small
`<name>_corrections` table that overrides some of those rows. Loaded rows whose key encodes a
timestamp other than their ts_unix are also indexed in `<name>_stray_keys`.
"""

import re
from collections.abc import Collection
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from nadirflow.functions.clock import epoch_to_date, is_in_dates, utc_date
from nadirflow.operators.joins import BROADCAST_ROWS
from nadirflow.operators.selection import filter_older_than
from nadirflow.schemas import ARRIVAL_ORDER, ENVELOPE, POSITION
from nadirflow.session import overridden
from nadirflow.sources import files, runs
from nadirflow.sources.counting import write_counted
from nadirflow.sources.leases import is_leased, leased
from nadirflow.sources.spans import TimeSpans
from nadirflow.sources.workspace import new_folder_path, scratch_folder, unique_name

# Prefix of the table properties that record the staging paths of pending rewrites.
_PENDING_REWRITE_PROPERTY = "nadirflow.pending_rewrite"

_DYNAMIC_OVERWRITE_CONF = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
_FILE_SORT_COLUMNS = ("event_date", "ts_unix")


class PositionTable:
    """A position table identified by its name in the catalog."""

    schema = POSITION

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name):
            raise ValueError(f"not a table name: {name!r}")
        self.spark = spark
        self.name = name
        self._corrections = f"{name}_corrections"
        self._stray_keys = f"{name}_stray_keys"

    @classmethod
    def in_workspace(cls, spark: SparkSession) -> Self:
        """Create an empty table in a new database under the shared workspace."""
        database = unique_name("nadirflow")
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {{at}}",
            at=new_folder_path(spark, "tables"),
        )
        return cls(spark, f"{database}.positions").create()

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self, replace: bool = False) -> Self:
        """Create the table if it doesn't exist, or drop and recreate it if `replace` is set."""
        if self.exists():
            if not replace:
                return self
            tables = self._tables()
            if self.name not in tables:
                self.spark.sql(f"DROP VIEW {self.name}")
            for table in (*tables, self._stray_keys):
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._define()
        return self

    def read(self) -> DataFrame:
        """Read the rows currently visible to SQL, with `event_date`. Raise if there is no table."""
        return self._select(self.name)

    def read_files(self) -> DataFrame:
        """Return event_date, file_name and file_size per stored row, including superseded rows."""
        columns = "event_date", "_metadata.file_name", "_metadata.file_size"
        return reduce(
            DataFrame.union, (self._select(t).select(*columns) for t in self._tables())
        )

    def stored_by_now(self) -> Column:
        """Return a predicate that restricts a later `read` to the rows stored as of this call.

        Appends only add files with new names, so no scan or join is needed. The predicate is
        valid only for a table without corrections, and only until a partition is rewritten.
        """
        file_names = {path.rpartition("/")[2] for path in self.read().inputFiles()}
        return col("_metadata.file_name").isin(sorted(file_names))

    def load(self, positions_df: DataFrame, replace: bool = False) -> int:
        """Validate external rows against the constraints, then create the table and insert them.

        External keys can have any format, so they are checked against all stored keys.
        """
        if "ingested_at" not in positions_df.columns:
            positions_df = positions_df.withColumn("ingested_at", current_timestamp())
        has_ts_mismatch = substring_index("record_id", "_", -1).try_cast("long") != col(
            "ts_unix"
        )
        row_count, key_count, ts_count, mismatch_count = positions_df.agg(
            count("*"),
            count_distinct("record_id"),
            count("ts_unix"),
            count_if(has_ts_mismatch),
        ).first()
        if key_count < row_count:
            raise ValueError(
                f"{row_count - key_count} rows have a null or repeated record_id"
            )
        if ts_count < row_count:
            raise ValueError(f"{row_count - ts_count} rows have a null ts_unix")
        self.create(replace)
        if mismatch_count:
            mismatched_keys_df = (
                positions_df.filter(has_ts_mismatch)
                .select("record_id", "ts_unix")
                .hint("rebalance")
            )
            mismatched_keys_df.write.saveAsTable(
                self._stray_keys, format="parquet", mode="append"
            )
        if not (stored_dates := self._dates_on_disk()):
            return self.append(positions_df)
        self._register(stored_dates)
        return self._insert_missing(positions_df, self.read())

    def insert_new(
        self, positions_df: DataFrame, spans: TimeSpans | None = None
    ) -> int:
        """Insert rows with new keys and return the inserted count. Input keys must be unique.

        Keys encode their timestamp, so only the matching time ranges are scanned for duplicates.
        """
        if not (stored_dates := self._dates_on_disk()):
            return self.append(positions_df)
        spans = spans or TimeSpans.of(positions_df)
        if not spans.rows:
            return 0
        self._register(stored_dates.intersection(spans.dates))
        return self._insert_missing(
            positions_df, self._stored_twins(positions_df, spans)
        )

    def append(self, positions_df: DataFrame) -> int:
        """Append rows known to be valid and new, and return the inserted count."""
        return write_counted(repartition_by_date(positions_df), self._write)

    def delete_before(self, cutoff: int) -> int:
        """Delete rows with ts_unix less than `cutoff` and return the deleted count.

        Earlier partitions are dropped along with their files, the partition containing the cutoff
        is rewritten, and later partitions are not read.
        """
        if self.spark.catalog.getTable(self._rows()).tableType != "MANAGED":
            raise ValueError(
                f"{self.name} is not a managed table, so its files would stay"
            )
        self.settle()
        stored_df = self.read()
        cutoff_date = epoch_to_date(cutoff).isoformat()
        counts_df = filter_older_than(stored_df, cutoff).groupBy("event_date").count()
        expired_counts = dict(
            counts_df.select(col("event_date").cast("string"), "count").collect()
        )
        deleted_count = sum(expired_counts.values())
        retained_df = stored_df.filter(
            is_in_dates("event_date", [cutoff_date]) & (col("ts_unix") >= cutoff)
        )
        if cutoff_date in expired_counts and not retained_df.isEmpty():
            self.rewrite_dates(retained_df)
            del expired_counts[cutoff_date]
        for table in self._tables():
            self._drop_dates(table, expired_counts)
        return deleted_count

    def rewrite_dates(
        self, positions_df: DataFrame, num_files: int | None = None
    ) -> None:
        """Overwrite the date partitions in `positions_df`, with files split evenly by time range.

        Partition overwrite isn't atomic, so the rows are first staged in the shared workspace, and
        a table property records the path until the overwrite completes. See `settle`. Rows are
        staged as short sorted runs, so task memory doesn't depend on the output file size.
        """
        schema = self._stored_schema()
        property_key = unique_name(_PENDING_REWRITE_PROPERTY)
        with scratch_folder(self.spark, "rewrite") as staging_path:
            runs.save(positions_df.select(*schema.names), staging_path, num_files)
            with leased(self.spark, staging_path):
                statement = f"ALTER TABLE {self._rows()} SET TBLPROPERTIES ({{record}} = {{saved}})"
                self.spark.sql(statement, record=property_key, saved=staging_path)
                with overridden(
                    self.spark, _DYNAMIC_OVERWRITE_CONF | runs.PRESERVE_ORDER_CONF
                ):
                    self._write(
                        runs.read_sorted_runs(
                            self.spark, schema, staging_path, num_files
                        ),
                        overwrite=True,
                    )
                if self._is_corrected():
                    self._drop_dates(
                        self._corrections,
                        TimeSpans.of(self._read_saved(staging_path)).dates,
                    )
                self._forget(property_key)

    def settle(self) -> None:
        """Recover any rows removed by an interrupted `rewrite_dates`.

        Rewrites with an active lease are skipped and keep their table property.
        """
        for property_key, staging_path in self._pending_rewrites().items():
            if (
                not is_leased(self.spark, staging_path)
                and property_key in self._pending_rewrites()
            ):
                self.insert_new(self._read_saved(staging_path))
                self._forget(property_key)

    def _define(self) -> None:
        self._define_table(self.name)

    def _define_table(self, table: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self.schema.toDDL()}, event_date DATE) "
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (event_date)"
        )

    def _is_corrected(self) -> bool:
        catalog = self.spark.catalog
        has_corrections = catalog.tableExists(self._corrections)
        return has_corrections and catalog.getTable(self.name).tableType == "VIEW"

    def _tables(self) -> list[str]:
        return (
            [f"{self.name}_rows", self._corrections]
            if self._is_corrected()
            else [self.name]
        )

    def _rows(self) -> str:
        return self._tables()[0]

    def _select(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(table)
        return self.spark.sql(f"SELECT * FROM {table}")

    def _insert_missing(self, positions_df: DataFrame, stored_df: DataFrame) -> int:
        return self.append(
            positions_df.join(stored_df.select("record_id"), "record_id", "left_anti")
        )

    def _stored_twins(self, positions_df: DataFrame, spans: TimeSpans) -> DataFrame:
        """Return a superset of the stored rows whose keys appear in `positions_df`.

        For small batches, key hashes are broadcast to avoid shuffling unrelated stored rows. An
        inner join is used because Spark would push a semi join into both branches of the
        corrections view, duplicating the work of computing the keys.
        """
        can_broadcast = spans.rows <= BROADCAST_ROWS
        time_filter = _in_time_spans(spans)
        keys_df = positions_df.select("record_id")
        keys_df = broadcast(keys_df) if can_broadcast else keys_df
        if self.spark.catalog.tableExists(self._stray_keys):
            mismatched_keys_df = self._select(self._stray_keys).join(
                keys_df, "record_id", "left_semi"
            )
            time_filter |= _in_time_spans(TimeSpans.of(mismatched_keys_df))
        stored_df = self.read().filter(time_filter)
        if not can_broadcast:
            return stored_df
        key_hash = xxhash64("record_id").alias("_key_hash")
        hashes_df = broadcast(positions_df.select(key_hash).distinct())
        return (
            stored_df.select("*", key_hash)
            .join(hashes_df, "_key_hash")
            .drop("_key_hash")
        )

    def _write(
        self, df: DataFrame, overwrite: bool = False, table: str | None = None
    ) -> None:
        table = table or self._rows()
        df.to(self.spark.table(table).schema).write.insertInto(table, overwrite)
        self.spark.catalog.refreshTable(table)

    def _stored_schema(self) -> StructType:
        return self.spark.table(self._rows()).drop("event_date").schema

    def _read_saved(self, staging_path: str) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema())
        return reader.parquet(staging_path, recursiveFileLookup=True)

    def _dates_on_disk(self) -> set[str]:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._rows()}").collect()
        location = next(value for name, value, _ in details if name == "Location")
        return files.list_partition_values(self.spark, location, "event_date")

    def _register(self, dates: Collection[str]) -> None:
        """Add partitions to the catalog, as an interrupted write can leave them unregistered."""
        if dates:
            self.spark.sql(
                f"ALTER TABLE {self._rows()} ADD IF NOT EXISTS {_specs(dates, ' ')}"
            )

    def _drop_dates(self, table: str, dates: Collection[str]) -> None:
        if dates:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_specs(dates, ', ')}")

    def _pending_rewrites(self) -> dict[str, str]:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self._rows()}").collect()
        return {
            key: path
            for key, path in properties
            if key.startswith(_PENDING_REWRITE_PROPERTY) and path
        }

    def _forget(self, property_key: str) -> None:
        statement = (
            f"ALTER TABLE {self._rows()} UNSET TBLPROPERTIES IF EXISTS ({{record}})"
        )
        self.spark.sql(statement, record=property_key)


class FirstMessageTable(PositionTable):
    """A position table that tracks arrival order to keep the earliest message per key.

    Topic partitions are consumed at different rates, so a duplicate can be stored before the
    original arrives. The original is then appended to the corrections table and is immediately
    visible to readers. No rewrite is needed; compaction merges the corrections later.
    """

    schema = StructType([*POSITION, *(ENVELOPE[name] for name in ARRIVAL_ORDER)])

    @classmethod
    def where_possible(cls, spark: SparkSession, name: str) -> PositionTable:
        """Return a `FirstMessageTable`, unless the table exists as a plain `PositionTable`."""
        table = cls(spark, name)
        return (
            PositionTable(spark, name)
            if table.exists() and not table._is_corrected()
            else table
        )

    def _define(self) -> None:
        base_table = f"{self.name}_rows"
        key_columns = ("record_id", "ts_unix", "event_date")
        columns = [*self.schema.names, "event_date"]
        arrival_order = ", ".join(ARRIVAL_ORDER)
        earliest_exprs = (
            c if c in key_columns else f"min_by({c}, struct({arrival_order})) AS {c}"
            for c in columns
        )
        self._define_table(base_table)
        self._define_table(self._corrections)
        self.spark.sql(
            f"CREATE VIEW {self.name} AS SELECT {', '.join(columns)} FROM {base_table} "
            f"LEFT ANTI JOIN {self._corrections} USING ({', '.join(key_columns)}) UNION ALL "
            f"SELECT {', '.join(earliest_exprs)} FROM {self._corrections} GROUP BY {', '.join(key_columns)}"
        )

    def _insert_missing(self, positions_df: DataFrame, stored_df: DataFrame) -> int:
        joined_df = _with_stored_arrival(positions_df.to(self.schema), stored_df)
        observation = Observation()
        is_new = col("_stored").isNull()
        changes_df = repartition_by_date(joined_df.filter(is_new | col("_is_original")))
        observed_df = changes_df.observe(
            observation, count_if("_is_original").alias("originals")
        )
        inserted_count = write_counted(observed_df.filter(is_new), self._write)
        if observation.get["originals"]:
            self._write(
                repartition_by_date(joined_df.filter("_is_original")),
                table=self._corrections,
            )
        return inserted_count


def _in_time_spans(spans: TimeSpans) -> Column:
    return is_in_dates("event_date", spans.dates) & spans.hold("ts_unix")


def _with_stored_arrival(positions_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add the matching stored row's arrival order and flag input rows that arrived earlier."""
    arrival_order = struct(*ARRIVAL_ORDER)
    arrivals_df = stored_df.select("record_id", arrival_order.alias("_stored"))
    is_original = col("broker_ts").isNotNull() & (arrival_order < col("_stored"))
    return positions_df.join(arrivals_df, "record_id", "left").withColumn(
        "_is_original", is_original
    )


def repartition_by_date(positions_df: DataFrame) -> DataFrame:
    """Rebalance by event_date and sort by time. Small dates get one file, large dates several."""
    dated_df = positions_df.withColumn("event_date", utc_date())
    return dated_df.hint("rebalance", "event_date").sortWithinPartitions(
        *_FILE_SORT_COLUMNS
    )


def _specs(dates: Collection[str], separator: str) -> str:
    return separator.join(
        f"PARTITION (event_date = '{event_date}')" for event_date in sorted(dates)
    )
