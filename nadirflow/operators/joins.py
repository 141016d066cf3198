"""Skew-resistant joins that check table size before broadcasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from nadirflow.functions.clock import ceil_div, floor_div
from nadirflow.session import task_rows
from nadirflow.sources.workspace import checkpoint

# Row limit for explicit broadcasts: tens of megabytes, assuming narrow rows.
BROADCAST_ROWS = 500_000

_DIMENSION_SALT_BUCKETS = 64
_FANOUT_BITS = 4
_FANOUT = 1 << _FANOUT_BITS
_TOP_LEVEL = 62 // _FANOUT_BITS


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
    weight: Column | None = None,
) -> DataFrame:
    """Join `df`, which may be streaming or skewed, with a smaller dimension table.

    The dimension is counted first. For rows that hold collections, `weight` sets how many rows
    each one counts as. Up to `max_rows`, the dimension is broadcast. Otherwise it is replicated
    across salt buckets for a sort-merge join, and each key's rows are distributed over them.
    """
    size = dimension.agg(F.sum(lit(1) if weight is None else weight)).first()[0] or 0
    if size <= max_rows:
        return df.join(broadcast(dimension), list(keys), how)
    replicated_dimension = dimension.withColumn(
        "_salt", explode(lit(list(range(_DIMENSION_SALT_BUCKETS))))
    )
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*df.columns), _DIMENSION_SALT_BUCKETS)
    )
    return salted_df.join(
        replicated_dimension.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int = BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join with one `lookup` row per key, where key cardinality grows with `df`.

    Up to `max_rows`, the lookup is broadcast. Otherwise rows are counted per key, and each key gets
    enough salt buckets for every bucket to fit in a task. Only the lookup rows of hot keys are
    replicated.
    """
    if lookup.count() <= max_rows:
        return df.join(broadcast(lookup), list(keys), how)
    required_buckets = ceil(count("*") / task_rows(df.sparkSession)).alias("_shares")
    hot_keys = checkpoint(
        df.groupBy(*keys).agg(required_buckets).filter(col("_shares") > 1)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_dimension(side, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    num_buckets = coalesce("_shares", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(*df.columns), num_buckets))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_ranges(
    points: DataFrame, ranges: DataFrame, key: str, point_col: str, agg_expr: Column
) -> DataFrame:
    """Join points to the half-open integer ranges (`key`, start, end) that contain `point_col`.

    Each range is decomposed into aligned blocks of 1, 16, 256, ... values, and ranges that share a
    block are aggregated with `agg_expr`. Each point then probes one block per size in use, so the
    cost is linear regardless of range length or overlap. The output has one row per point and
    matching block size, with that block's aggregate.
    """
    ranges = ranges.filter(col("end") > col("start"))
    max_length = ranges.agg(F.max(col("end") - col("start"))).first()[0] or 1
    top_level = min((max_length.bit_length() - 1) // _FANOUT_BITS, _TOP_LEVEL)
    block_sizes = array(
        *(lit(_FANOUT**level).cast("long") for level in range(top_level + 1))
    )
    block_size = col("_size")

    # Keep only the blocks at either end of a range; larger blocks cover the interior.
    low = ceil_div(col("start"), block_size)
    high = floor_div("end", block_size)
    inner_low = least(ceil_div(low, _FANOUT) * _FANOUT, high)
    inner_high = greatest(floor_div(high, _FANOUT) * _FANOUT, inner_low)
    block_ids = concat(
        _half_open_range(low, inner_low), _half_open_range(inner_high, high)
    )
    blocks = (
        ranges.withColumn("_size", explode(block_sizes))
        .withColumn("_block", explode(block_ids))
        .groupBy(key, "_size", "_block")
        .agg(agg_expr)
    )
    probes = points.withColumn("_size", explode(block_sizes)).withColumn(
        "_block", floor_div(point_col, block_size)
    )
    return probes.join(blocks, [key, "_size", "_block"]).drop("_size", "_block")


def _half_open_range(low: Column, high: Column) -> Column:
    return when(low < high, sequence(low, high - 1)).otherwise(array())
