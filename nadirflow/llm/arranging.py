"""Skew-resistant lookup joins and row numbering that avoid sending a whole group to one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, row_number, xxhash64

from nadirflow.operators.joins import join_skewed

# Row limit for broadcasting lookup tables that grow with the corpus.
_BROADCAST_ROWS = 20_000


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table with one row per key, salting the hot keys of `rows`."""
    return join_skewed(rows, lookup, keys, _BROADCAST_ROWS, how)


def with_group_index(
    rows: DataFrame, group: str, key_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a contiguous, zero-based index per group, in an order determined only by `key_cols`.

    Each group is hashed into buckets, which are numbered independently and offset by the total
    size of the preceding buckets. For n rows, both windows process about sqrt(n) rows at a time.
    `rows` is read several times, so it should be materialized; `group` must not be null.
    """
    num_buckets = math.isqrt(rows.count()) + 1
    rows = rows.withColumn("_bucket", pmod(xxhash64(*key_cols), num_buckets))
    sizes = rows.groupBy(group, "_bucket").agg(count("*").alias("_size"))
    running_total = F.sum("_size").over(Window.partitionBy(group).orderBy("_bucket"))
    offsets = sizes.select(
        group, "_bucket", (running_total - col("_size")).alias("_shift")
    )
    row_num = row_number().over(Window.partitionBy(group, "_bucket").orderBy(*key_cols))
    numbered = rows.withColumn(name, row_num - 1).join(
        offsets.hint("merge"), [group, "_bucket"]
    )
    return numbered.withColumn(name, col(name) + col("_shift")).drop(
        "_bucket", "_shift"
    )
