"""Split ordered series into consecutive chunks small enough for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from nadirflow.functions.clock import floor_div
from nadirflow.functions.search import with_upper_bound_index
from nadirflow.operators.joins import join_dimension
from nadirflow.sources.workspace import checkpoint

# Approximate number of sub-chunks produced by each split.
_PARTS = 64
_MAX_CUTS = 2 * _PARTS - 1
_MAX_SPLITS = 8


def with_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    span: int,
    max_rows: int | None,
) -> DataFrame:
    """Add a `chunk` column that is non-decreasing along `order_by` within each `keys` group.

    A chunk covers `span` values of the first sort column. That bounds its duration but not its row
    count, since a sender can flood an hour or even one second. Unless `max_rows` is None, chunks
    over that limit are repeatedly split at sampled rows until all fit. This requires an ordering
    without ties.
    """
    # A nullable join key would get a null filter on one side only, which would prevent the two
    # sides from reusing the same shuffle exchange.
    df = df.withColumn("chunk", coalesce(floor_div(order_by[0], span), lit(0)))
    if max_rows is None:
        return df
    chunk_keys = [*keys, "chunk"]
    for attempt in range(_MAX_SPLITS):
        chunk_sizes = df.groupBy(*chunk_keys).agg(count("*").alias("_rows"))
        oversized_chunks = chunk_sizes.filter(col("_rows") > max_rows)
        if oversized_chunks.isEmpty():
            break
        df = _split_oversized_chunks(
            df, checkpoint(oversized_chunks), chunk_keys, order_by, seed=attempt
        )
    return df


def has_split_chunks(df: DataFrame) -> bool:
    """Return whether any chunk was split, so that its end need not be a multiple of the span."""
    return isinstance(df.schema["chunk"].dataType, StructType)


def _split_oversized_chunks(
    df: DataFrame,
    oversized_chunks: DataFrame,
    chunk_keys: list[str],
    order_by: Sequence[str],
    seed: int,
) -> DataFrame:
    """Split chunks at hash-sampled rows, so the assignment is deterministic across task retries."""
    sort_key = struct(*order_by)
    split_points = checkpoint(
        join_dimension(df, oversized_chunks, chunk_keys)
        .filter(pmod(xxhash64(sort_key, lit(seed)), "_rows") < _PARTS)
        .groupBy(*chunk_keys)
        .agg(F.slice(sort_array(collect_set(sort_key)), 1, _MAX_CUTS).alias("_cuts"))
    )
    joined_df = join_dimension(
        df, split_points, chunk_keys, "left", weight=size("_cuts")
    )
    return (
        with_upper_bound_index(joined_df, "_part", "_cuts", sort_key, _MAX_CUTS)
        .withColumn("chunk", struct("chunk", "_part"))
        .select(*df.columns)
    )
