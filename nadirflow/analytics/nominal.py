"""Compare stored readings with the nominal orbit model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    when,
)

from nadirflow.constants import DAYLIGHT, ECLIPSED
from nadirflow.functions.clock import floor_div, utc_date
from nadirflow.functions.metrics import METRICS
from nadirflow.functions.orbit import (
    is_formula_position,
    is_placeholder,
    nominal_reading,
    sun_visibility,
)
from nadirflow.operators.joins import join_skewed
from nadirflow.operators.selection import (
    filter_identified,
    filter_newer_than,
    filter_older_than,
)
from nadirflow.session import get_shuffle_partitions
from nadirflow.sources.workspace import checkpoint

_FILL_BLOCK_STEPS = 900
_MIN_STDDEV = 0.000001


def expected_readings(positions: DataFrame) -> DataFrame:
    """Return the model values and metric residuals for each position."""
    nominal = nominal_reading()
    model_columns = {
        "model_latitude": nominal["latitude"],
        "model_longitude": nominal["longitude"],
        **{f"model_{metric}": nominal[column] for metric, column in METRICS.items()},
    }
    residuals = (
        F.round(col(column) - col(f"model_{metric}"), 6).alias(f"{metric}_residual")
        for metric, column in METRICS.items()
    )
    return positions.withColumns(model_columns).select(
        "record_id", *model_columns, *residuals
    )


def expected_visibility(positions: DataFrame) -> DataFrame:
    """Compute plain and wrapped sun-angle labels, and compare the latter with the stored label."""
    longitude = col("longitude")
    stored_label = col("visibility")
    wrapped_label = sun_visibility(longitude, "ts_unix", wrapped=True)
    return positions.filter(longitude.between(-180, 180)).select(
        "record_id",
        sun_visibility(longitude, "ts_unix").alias("plain_label"),
        wrapped_label.alias("wrapped_label"),
        when(
            stored_label.isin(DAYLIGHT, ECLIPSED), wrapped_label == stored_label
        ).alias("agrees"),
    )


def filled_series(
    positions: DataFrame, start: int, end: int, step: int = 1
) -> DataFrame:
    """Return a gap-filled series over [`start`, `end`] for each vehicle with data in that range.

    Each step uses the observation at that exact second, falling back to the model. Only the
    observations and one marker row per block of steps are shuffled; each row is then exploded into
    the steps before the next row.
    """
    nominal = nominal_reading()
    block_seconds = step * _FILL_BLOCK_STEPS
    ts = col("ts_unix")
    in_range = filter_identified(
        filter_older_than(filter_newer_than(positions, start - 1), end + 1)
    )
    observed = in_range.filter((ts - start) % step == 0).select(
        "id", "ts_unix", struct("record_id", *nominal).alias("seen")
    )
    block_starts = sequence(lit(start).cast("long"), lit(end), lit(block_seconds))
    markers = (
        in_range.select("id").distinct().withColumn("ts_unix", explode(block_starts))
    )

    block_index = floor_div(ts - start, block_seconds)
    next_ts = lead("ts_unix").over(Window.partitionBy("id", "block").orderBy("ts_unix"))
    fill_end = (
        least(next_ts, start + (col("block") + 1) * block_seconds, lit(end + 1)) - 1
    )
    is_observed = (col("index") == 0) & col("seen").isNotNull()
    return (
        observed.unionByName(markers, allowMissingColumns=True)
        .groupBy("id", "ts_unix")
        .agg(F.min("seen").alias("seen"))
        .withColumn("block", block_index)
        .repartition(get_shuffle_partitions(positions.sparkSession), "id", "block")
        .withColumn("seconds", sequence(ts, fill_end, lit(step)))
        .select("id", "seen", posexplode("seconds").alias("index", "ts_unix"))
        .select(
            "id",
            "ts_unix",
            when(is_observed, "real").otherwise("model").alias("source"),
            *(
                when(is_observed, col("seen")[name]).otherwise(value).alias(name)
                for name, value in nominal.items()
            ),
        )
    )


def provenance_shares(positions: DataFrame) -> DataFrame:
    """Count model-generated, placeholder and measured rows per vehicle and day."""
    is_modeled = col("from_formula")
    return (
        filter_identified(positions)
        .withColumn("from_formula", is_formula_position())
        .groupBy("id", utc_date().alias("event_date"))
        .agg(
            count("*").alias("records"),
            count_if(is_modeled).alias("model_rows"),
            count_if(~is_modeled & is_placeholder()).alias("placeholder_rows"),
            count_if(~is_modeled & ~is_placeholder()).alias("measured_rows"),
        )
        .withColumn("model_share", col("model_rows") / col("records"))
    )


def stray_readings(positions: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return outliers whose model residual has an absolute per-vehicle z-score above `z_threshold`."""
    nominal = nominal_reading()
    residuals = filter_identified(positions).select(
        "record_id",
        "id",
        "ts_unix",
        *METRICS.values(),
        *(
            (col(column) - nominal[column]).alias(metric)
            for metric, column in METRICS.items()
        ),
    )
    residual_stats = residuals.groupBy("id").agg(
        *(avg(metric).alias(f"{metric}_mean") for metric in METRICS),
        *(stddev_pop(metric).alias(f"{metric}_spread") for metric in METRICS),
    )
    metric_scores = []
    for metric, column in METRICS.items():
        stddev = col(f"{metric}_spread")
        z_score = (col(metric) - col(f"{metric}_mean")) / stddev
        metric_scores.append(
            struct(
                lit(metric).alias("metric"),
                col(column).alias("observed"),
                col(metric).alias("residual"),
                when(stddev >= _MIN_STDDEV, z_score).alias("z"),
            )
        )
    return (
        join_skewed(residuals, checkpoint(residual_stats), ["id"])
        .select("record_id", "id", "ts_unix", inline(array(*metric_scores)))
        .withColumn("z_score", when(F.abs("z") > z_threshold, F.round("z", 6)))
        .filter(F.abs("z_score") > z_threshold)
        .select(
            "record_id", "metric", "id", "ts_unix", "observed", "residual", "z_score"
        )
    )
