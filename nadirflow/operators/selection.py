"""Filter rows by time or validity, and select the first, last or top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from nadirflow.functions.clock import epoch_to_date
from nadirflow.functions.geo import has_valid_coordinates


def filter_identified(positions: DataFrame) -> DataFrame:
    """Keep positions with a non-null vehicle id."""
    return positions.filter(col("id").isNotNull())


def filter_located(positions: DataFrame) -> DataFrame:
    """Keep positions with a non-null vehicle id and valid coordinates."""
    return filter_identified(positions).filter(has_valid_coordinates())


def filter_recent(positions: DataFrame, seconds: int, as_of: int) -> DataFrame:
    """Keep positions less than `seconds` old at `as_of`, including future timestamps."""
    return filter_newer_than(positions, as_of - seconds)


def filter_newer_than(positions: DataFrame, cutoff: int) -> DataFrame:
    """Keep positions after `cutoff` (epoch seconds). Prunes date partitions."""
    if "event_date" in positions.columns:
        positions = positions.filter(col("event_date") >= epoch_to_date(cutoff))
    return positions.filter(col("ts_unix") > cutoff)


def filter_older_than(positions: DataFrame, cutoff: int) -> DataFrame:
    """Keep positions before `cutoff` (epoch seconds). Prunes date partitions."""
    if "event_date" in positions.columns:
        positions = positions.filter(col("event_date") <= epoch_to_date(cutoff))
    return positions.filter(col("ts_unix") < cutoff)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row by `order_by`.

    Each task shuffles only one row per group. Supports streaming input.
    """
    return _select_row_per_group(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by))
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's last row by `order_by`; see `first_per_group`."""
    return _select_row_per_group(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def latest_per_vehicle(positions: DataFrame) -> DataFrame:
    """Return each vehicle's latest position, breaking timestamp ties by highest record_id."""
    return last_per_group(
        filter_identified(positions), ["id"], ["ts_unix", "record_id"]
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return each group's first `n` rows by `order_by`, with a 1-based rank in column `place`.

    Spark applies the limit in every task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
