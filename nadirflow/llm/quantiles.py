"""Mergeable quantile sketches with a relative error bound, stored as DataFrame rows.

Implements DDSketch (Masson, Rim and Lee, 2019): values are counted in logarithmically spaced
buckets, and sketches are merged by summing counts. A sketch is therefore independent of input
partitioning and order, and its size depends on the value range rather than the row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log,
    when,
)

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_THRESHOLD = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of non-negative values per key, as (*keys, bucket, weight) rows.

    Nulls are ignored. Values below 1e-6 are treated as 0 and assigned to the null bucket.
    """
    bucket = when(
        value >= _ZERO_THRESHOLD, ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    non_null_df = df.filter(value.isNotNull())
    return non_null_df.groupBy(*keys, bucket.alias("bucket")).agg(
        count("*").alias("weight")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by `keys`, e.g. to roll up across sources or days."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's value count as `weight` and a quantile per named probability in [0, 1]."""
    key_window = Window.partitionBy(*keys)
    cumulative_weight = F.sum("weight").over(
        key_window.orderBy(asc_nulls_first("bucket"))
    )
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    ranked_df = sketches.withColumn(
        "rank", cumulative_weight / F.sum("weight").over(key_window)
    )
    return ranked_df.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *(
            F.min(when(col("rank") >= p, bucket_value)).alias(name)
            for name, p in probabilities.items()
        ),
    )
