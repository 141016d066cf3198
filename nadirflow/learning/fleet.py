"""Per-vehicle fleet analysis: orbital decay trends and clustering of similar orbits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    regr_slope,
    sqrt,
    struct,
    var_pop,
)

from nadirflow.constants import DAY
from nadirflow.functions.metrics import population_stddev
from nadirflow.functions.orbit import (
    PERIOD_SECONDS,
    is_placeholder,
    is_fallback_position,
)
from nadirflow.operators.selection import filter_identified, filter_located
from nadirflow.sources.workspace import checkpoint

MIN_POINTS = 10

_FEATURE_COLUMNS = ("avg_altitude", "avg_velocity", "avg_abs_latitude")
_MAX_ITERATIONS = 200


def _filter_measured_positions(positions: DataFrame) -> DataFrame:
    return positions.filter(
        col("altitude_km").isNotNull() & ~is_placeholder() & ~is_fallback_position()
    )


def altitude_trends(positions: DataFrame, as_of: int, days_ahead: int = 7) -> DataFrame:
    """Fit a linear trend to the measured altitudes of each vehicle observed for a full orbit."""
    altitude = col("altitude_km")
    days = (col("ts_unix") - as_of) / DAY
    slope = regr_slope(altitude, days)
    intercept = avg(altitude) - slope * avg(days)
    residual_variance = var_pop(altitude) - slope * covar_pop(altitude, days)
    trend_metrics = {
        "slope_km_per_day": slope,
        "altitude_now": intercept,
        "altitude_in_week": intercept + days_ahead * slope,
        "rmse_km": sqrt(greatest(residual_variance, lit(0.0))),
    }
    return (
        _filter_measured_positions(filter_identified(positions))
        .groupBy("id")
        .agg(
            count("*").alias("points"),
            (F.max("ts_unix") - F.min("ts_unix")).alias("span"),
            *(F.round(value, 6).alias(name) for name, value in trend_metrics.items()),
        )
        .filter((col("points") >= MIN_POINTS) & (col("span") >= PERIOD_SECONDS))
        .drop("span")
    )


def orbit_families(
    positions: DataFrame,
    num_clusters: int = 6,
    target_cost_ratio: float = 0.2,
    max_runs: int = 12,
) -> DataFrame:
    """Cluster vehicles by standardized mean altitude, velocity and absolute latitude.

    K-means can converge to a poor local optimum, so it is rerun with new seeds until the
    within-cluster sum of squares is at most `target_cost_ratio` of the total. If no run reaches
    that target, the lowest-cost model is used.
    """
    vehicles = checkpoint(
        _filter_measured_positions(filter_located(positions))
        .filter(col("velocity_kmh").isNotNull())
        .groupBy("id")
        .agg(
            avg("altitude_km").alias("avg_altitude"),
            avg("velocity_kmh").alias("avg_velocity"),
            avg(F.abs("latitude")).alias("avg_abs_latitude"),
            count("*").alias("points"),
        )
        .filter(col("points") >= MIN_POINTS)
        .drop("points")
    )
    num_vehicles, *stats = vehicles.agg(
        count("*"),
        *(struct(avg(name), population_stddev(name)) for name in _FEATURE_COLUMNS),
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
        if stddev
    ]
    if not scaled_features:
        return vehicles.withColumn("family", lit(0))

    features_df = vehicles.select(
        array_to_vector(array(*scaled_features)).alias("features")
    )
    models = []
    for seed in range(max_runs):
        models.append(
            KMeans(k=num_clusters, maxIter=_MAX_ITERATIONS, seed=seed).fit(features_df)
        )
        if models[-1].summary.trainingCost <= target_cost_ratio * num_vehicles * len(
            scaled_features
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(scaled_features, centroid)
            )
            for centroid in sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            )
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return vehicles.withColumn("family", nearest_cluster.cast("int"))
