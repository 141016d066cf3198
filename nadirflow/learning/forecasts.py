"""Forecasts from fitted orbits: short-term ground tracks and the next pass over each site."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from nadirflow.constants import COVERAGE_RADIUS_KM, DAY, EARTH_RADIUS_KM, HOUR
from nadirflow.functions.evaluation import evaluate_once
from nadirflow.functions.geo import distance_km, point, unit_vector
from nadirflow.learning.orbits import (
    EARTH_ROTATION_RATE,
    MAX_ORBIT_RATE,
    ORBIT_COLUMNS,
    select_points_around_epochs,
    fit_orbits,
    observed_points,
    predicted_point,
    predicted_vector,
)
from nadirflow.operators.joins import join_skewed
from nadirflow.operators.proximity import find_site_contacts
from nadirflow.session import get_shuffle_partitions
from nadirflow.sources.workspace import checkpoint, materialize

_STEP_SECONDS = 60


def backtest_paths(
    positions: DataFrame, horizon: int = 300, lookback: int = HOUR, min_points: int = 20
) -> DataFrame:
    """Predict each vehicle's last `horizon` seconds from earlier points and measure the error."""
    points = observed_points(positions)
    cutoffs = points.groupBy("id").agg((F.max("ts_unix") - horizon).alias("epoch"))
    recent = materialize(
        select_points_around_epochs(points, cutoffs, lookback, horizon), "track_tails"
    )
    is_held_out = col("ts_unix") > col("epoch")
    orbits = checkpoint(
        fit_orbits(recent.filter(~is_held_out)).filter(col("points") >= min_points)
    )

    latitude, longitude = predicted_point(col("ts_unix"))
    return (
        join_skewed(recent.filter(is_held_out).drop("epoch"), orbits, ["id"])
        .withColumns({"predicted_latitude": latitude, "predicted_longitude": longitude})
        .select(
            "record_id",
            "id",
            "ts_unix",
            (col("ts_unix") - col("epoch")).alias("horizon_seconds"),
            *point("predicted_"),
            distance_km(point("predicted_"), point()).alias("error_km"),
        )
    )


def next_passes(
    positions: DataFrame,
    sites: DataFrame,
    as_of: int,
    horizon: int = DAY,
    lookback: int = DAY,
    radius_km: float = COVERAGE_RADIUS_KM,
) -> DataFrame:
    """Predict when each vehicle is first in range of each site within `horizon` seconds of `as_of`.

    Each orbit is fitted to the `lookback` seconds up to the vehicle's latest position at `as_of`.
    Sites a vehicle won't reach and vehicles with no orbital motion produce no rows. A vehicle
    already in range has wait_seconds 0. Forecasts are less reliable with fewer `fit_points` or a
    higher `orbit_age_seconds`.

    Orbits are propagated in one-minute steps and joined to the sites by grid cell; the entry time
    within a step is solved analytically.
    """
    points = observed_points(positions).filter(col("ts_unix") <= as_of)
    epochs = points.groupBy("id").agg(F.max("ts_unix").alias("epoch"))
    orbits = fit_orbits(select_points_around_epochs(points, epochs, lookback))
    orbits = orbits.filter((col("rate") > 0) & (col("rate") <= MAX_ORBIT_RATE))

    half_step = _STEP_SECONDS // 2
    midpoints = sequence(lit(half_step), lit(horizon + half_step), lit(_STEP_SECONDS))
    latitude, longitude = predicted_point(as_of + col("ahead").cast("long"))
    ground_point = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    steps = (
        orbits.repartition(get_shuffle_partitions(positions.sparkSession), "id")
        .withColumn("ahead", explode(midpoints))
        .transform(evaluate_once, "below", ground_point)
        .select("id", *ORBIT_COLUMNS, "points", "fit_error_km", "ahead", "below.*")
    )
    half_step_km = half_step * (MAX_ORBIT_RATE + EARTH_ROTATION_RATE) * EARTH_RADIUS_KM
    start = col("ahead").cast("long") - half_step
    candidates = find_site_contacts(steps, sites, radius_km + half_step_km)
    wait_seconds = start + ceil(_STEP_SECONDS * col("entry"))
    return (
        _with_entry_fraction(
            candidates, as_of + start, as_of + start + _STEP_SECONDS, radius_km
        )
        .groupBy("id", "site_id", "epoch", "points", "fit_error_km")
        .agg(F.min(wait_seconds).alias("wait_seconds"))
        .filter(col("wait_seconds") <= horizon)
        .select(
            "id",
            "site_id",
            (as_of + col("wait_seconds")).alias("pass_ts"),
            "wait_seconds",
            (as_of - col("epoch")).alias("orbit_age_seconds"),
            col("points").alias("fit_points"),
            "fit_error_km",
        )
    )


def _with_entry_fraction(
    steps: DataFrame, start: Column, end: Column, radius_km: float
) -> DataFrame:
    """Add `entry`: the fraction of a linear step until the site is in range, or null if never."""
    site_vec = unit_vector(point("site_"))
    start_vec = predicted_vector(start)
    end_vec = predicted_vector(end)
    offset = [a - b for a, b in zip(start_vec, site_vec)]
    displacement = [a - b for a, b in zip(end_vec, start_vec)]
    chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)

    def dot(left: list[Column], right: list[Column]) -> Column:
        return sum(a * b for a, b in zip(left, right))

    # The step is in range between the roots of a*s**2 + 2*b*s + c.
    coefficients = {
        "a": dot(displacement, displacement),
        "b": dot(offset, displacement),
        "c": dot(offset, offset) - chord**2,
    }
    a, b, c = map(col, coefficients)
    root = try_divide(-b - sqrt(b * b - a * c), a)
    entry = when(c <= 0, 0.0).when(root.between(0, 1), root)
    return (
        steps.withColumns(coefficients).withColumn("entry", entry).drop(*coefficients)
    )
