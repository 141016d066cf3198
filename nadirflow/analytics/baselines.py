"""Per-vehicle altitude and velocity baselines, computed by iterative sigma clipping.

Readings are first aggregated into histograms. A histogram that fits in one task runs all its
iterations in memory; larger ones are clipped with distributed aggregations on each iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, when

from nadirflow.constants import STABLE_ALTITUDE_KM, STABLE_VELOCITY_KMH
from nadirflow.functions.metrics import explode_metrics, stability_label
from nadirflow.operators.groups import find_group_starts, map_groups
from nadirflow.operators.joins import join_dimension
from nadirflow.operators.selection import filter_identified
from nadirflow.session import task_rows
from nadirflow.sources.workspace import checkpoint, materialize

CLIP_SIGMAS = 3
CLIP_TOLERANCE = 0.000001

_GROUP_KEYS = ["id", "metric"]
_SCHEMA = (
    "id long, metric string, rounds int, kept_values long, removed_values long, "
    "baseline double, deviation double"
)


def clipped_baselines(positions: DataFrame) -> DataFrame:
    """Return the 3-sigma-clipped mean and standard deviation per vehicle and metric."""
    values = (
        filter_identified(positions)
        .select("id", explode_metrics())
        .filter(col("value").isNotNull())
    )
    histogram = materialize(values.groupBy(*_GROUP_KEYS, "value").count(), "histograms")
    group_sizes = histogram.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("distinct_values"), F.sum("count").alias("all_values")
    )
    is_large = col("distinct_values") > task_rows(positions.sparkSession)
    large = checkpoint(group_sizes.filter(is_large).drop("distinct_values"))

    if large.isEmpty():
        baselines = _clip_with_arrow(histogram)
    else:
        small = join_dimension(histogram, large, _GROUP_KEYS, "left_anti")
        baselines = _clip_with_arrow(small).unionByName(
            _clip_by_aggregation(histogram, large)
        )
    limit = when(col("metric") == "altitude", STABLE_ALTITUDE_KM).otherwise(
        STABLE_VELOCITY_KMH
    )
    return baselines.withColumn("stability", stability_label(col("deviation"), limit))


def _clip_with_arrow(histogram: DataFrame) -> DataFrame:
    return map_groups(histogram, _GROUP_KEYS, ["value"], _clip_histograms, _SCHEMA)


def _clip_histograms(histograms: pa.RecordBatch) -> pa.RecordBatch:
    """Apply vectorised sigma clipping to all groups, removing outliers by zeroing their counts."""
    values = histograms["value"].to_numpy()
    original_counts = histograms["count"].to_numpy()
    starts = find_group_starts(histograms, _GROUP_KEYS)
    group_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(values)))
    counts = original_counts
    iterations = np.zeros(len(starts), dtype=np.int32)
    while True:
        inlier_counts = np.add.reduceat(counts, starts)
        weights = counts / inlier_counts[group_ids]
        mean = np.add.reduceat(weights * values, starts)
        distance = np.where(counts > 0, np.abs(values - mean[group_ids]), 0.0)
        stddev = np.sqrt(np.add.reduceat(weights * distance**2, starts))
        is_outlier = distance > CLIP_SIGMAS * stddev[group_ids] + CLIP_TOLERANCE
        if not is_outlier.any():
            break
        counts = np.where(is_outlier, 0, counts)
        iterations += np.logical_or.reduceat(is_outlier, starts)
    return pa.record_batch(
        {
            **{name: histograms[name].take(starts) for name in _GROUP_KEYS},
            "rounds": iterations,
            "kept_values": inlier_counts,
            "removed_values": np.add.reduceat(original_counts, starts) - inlier_counts,
            "baseline": mean,
            "deviation": stddev,
        }
    )


def _clip_by_aggregation(histogram: DataFrame, groups: DataFrame) -> DataFrame:
    """Sigma-clip large groups with Spark aggregations.

    A group's inliers always form an interval, so tracking its bounds is enough to identify them.
    """
    histogram = materialize(
        join_dimension(histogram, groups, _GROUP_KEYS, "left_semi"), "histograms"
    )
    value, count = col("value"), col("count")
    state = groups.withColumns(
        {"rounds": lit(0), "low": lit(float("-inf")), "high": lit(float("inf"))}
    )

    def filter_inliers(bounds: DataFrame) -> DataFrame:
        joined = join_dimension(histogram, bounds, _GROUP_KEYS)
        return joined.filter(value.between(col("low"), col("high")))

    def weighted_mean(term: Column) -> Column:
        return when(F.count("*") == 1, F.min(term)).otherwise(
            F.sum(term * count) / F.sum(count)
        )

    threshold = CLIP_SIGMAS * col("deviation") + CLIP_TOLERANCE
    lower_bound = col("baseline") - threshold
    upper_bound = col("baseline") + threshold
    has_outliers = (col("least") < lower_bound) | (col("greatest") > upper_bound)
    while True:
        means = (
            filter_inliers(state)
            .groupBy(*state.columns)
            .agg(weighted_mean(value).alias("baseline"))
        )
        stats = checkpoint(
            filter_inliers(checkpoint(means))
            .groupBy(*means.columns)
            .agg(
                sqrt(weighted_mean((value - col("baseline")) ** 2)).alias("deviation"),
                F.sum(count).alias("kept_values"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
            )
        )
        if stats.filter(has_outliers).isEmpty():
            break
        state_updates = {
            "rounds": col("rounds") + has_outliers.cast("int"),
            "low": greatest("least", lower_bound),
            "high": least("greatest", upper_bound),
        }
        state = stats.withColumns(state_updates).select(*state.columns)

    num_removed = (col("all_values") - col("kept_values")).alias("removed_values")
    return stats.select(
        *_GROUP_KEYS, "rounds", "kept_values", num_removed, "baseline", "deviation"
    )
