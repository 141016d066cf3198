"""Fit circular orbits to recent positions and propagate them.

In an inertial frame, a vehicle moves along a great circle at a constant rate while the Earth
rotates below it. An orbit is defined by the vehicle's direction from the Earth's centre at the
epoch (`origin`), its direction of travel at the epoch (`heading`), and its angular `rate`.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    degrees,
    explode,
    hypot,
    min_by,
    sequence,
    sin,
    struct,
)

from nadirflow.analytics.tracks import track_points
from nadirflow.constants import EARTH_RADIUS_KM, HOUR
from nadirflow.functions.clock import floor_div
from nadirflow.functions.geo import Point
from nadirflow.functions.orbit import is_fallback_position
from nadirflow.operators.joins import broadcast_if_small
from nadirflow.sources.workspace import checkpoint

# Angular rates in radians per second: the Earth's rotation, and an orbit at zero altitude.
EARTH_ROTATION_RATE = 2 * math.pi / 86164.0905
MAX_ORBIT_RATE = 2 * math.pi / 5060

ORBIT_COLUMNS = ("epoch", "origin", "heading", "rate", "spin")

_SCHEMA = (
    "id long, epoch long, points long, origin array<double>, heading array<double>, "
    "rate double, spin double, fit_error_km double"
)
_REFINEMENT_ITERATIONS = 3
_OUTLIER_MEDIAN_FACTOR = 4


def observed_points(positions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return track points, excluding fallback positions, which don't reflect the real orbit."""
    return track_points(positions, *extra_cols).filter(~is_fallback_position())


def select_points_around_epochs(
    points: DataFrame, epochs: DataFrame, before: int, after: int = 0
) -> DataFrame:
    """Return each vehicle's points in (epoch - before, epoch + after], with `epoch` added.

    The join key is (vehicle, hour), to avoid gathering a vehicle's full history only to discard it.
    """
    start_ts = col("epoch") - before + 1
    end_ts = col("epoch") + after
    hours = explode(sequence(floor_div(start_ts, HOUR), floor_div(end_ts, HOUR)))
    epoch_hours = broadcast_if_small(checkpoint(epochs).withColumn("_hour", hours))
    return (
        points.withColumn("_hour", floor_div("ts_unix", HOUR))
        .join(epoch_hours, ["id", "_hour"])
        .filter(col("ts_unix").between(start_ts, end_ts))
        .drop("_hour")
    )


def fit_orbits(history: DataFrame) -> DataFrame:
    """Fit one orbit per vehicle to the output of `select_points_around_epochs`.

    Position jumps and frozen readings are ignored. Points are deduplicated by timestamp, so a task
    holds at most one point per second of the selected window. A vehicle with no orbital motion
    gets rate 0 and is treated as stationary.
    """
    location = min_by(struct("latitude", "longitude"), "record_id").alias("place")
    return (
        history.groupBy("id", "epoch", "ts_unix")
        .agg(location, count("*").alias("points"))
        .select("id", "epoch", "ts_unix", "points", "place.*")
        .groupBy("id")
        .applyInArrow(_fit_vehicle_orbit, _SCHEMA)
    )


def predicted_vector(ts_unix: Column) -> tuple[Column, Column, Column]:
    """Return the ground point of the row's orbit at `ts_unix` as an Earth-fixed unit vector."""
    elapsed = ts_unix - col("epoch")
    angle = col("rate") * elapsed
    rotation = col("spin") * elapsed
    x, y, z = (
        col("origin")[axis] * cos(angle) + col("heading")[axis] * sin(angle)
        for axis in range(3)
    )
    return (
        x * cos(rotation) + y * sin(rotation),
        y * cos(rotation) - x * sin(rotation),
        z,
    )


def predicted_point(ts_unix: Column) -> Point:
    """Return the ground point of the row's orbit at `ts_unix` as latitude and longitude."""
    x, y, z = predicted_vector(ts_unix)
    return degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))


def _fit_vehicle_orbit(history: pa.Table) -> pa.Table:
    history = history.sort_by("ts_unix")
    times = (history["ts_unix"].to_numpy() - history["epoch"][0].as_py()).astype(float)
    latitude = np.radians(history["latitude"].to_numpy())
    longitude = np.radians(history["longitude"].to_numpy())

    circle_fit = _fit_circle(
        times, _to_unit_vectors(latitude, longitude + EARTH_ROTATION_RATE * times)
    )
    stationary_fit = (_to_unit_vectors(latitude, longitude)[-1], np.zeros(3), 0.0, None)
    origin, heading, rate, error_km = circle_fit or stationary_fit
    return pa.table(
        {
            "id": history["id"][:1],
            "epoch": history["epoch"][:1],
            "points": [history["points"].to_numpy().sum()],
            "origin": [origin],
            "heading": [heading],
            "rate": [rate],
            "spin": [EARTH_ROTATION_RATE if circle_fit else 0.0],
            "fit_error_km": pa.array([error_km], pa.float64()),
        }
    )


def _to_unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    cos_lat = np.cos(latitude)
    return np.column_stack(
        [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)]
    )


def _fit_circle(times: np.ndarray, directions: np.ndarray) -> tuple | None:
    """Fit a great circle by trimmed least squares, starting from the median angular velocity."""
    time_deltas = np.diff(times)
    axes = np.cross(directions[:-1], directions[1:])
    sines = np.linalg.norm(axes, axis=1)
    rates = (
        np.arctan2(sines, (directions[:-1] * directions[1:]).sum(axis=1)) / time_deltas
    )
    is_orbital = (rates > 2 * EARTH_ROTATION_RATE) & (rates < MAX_ORBIT_RATE)
    pairs = np.flatnonzero(is_orbital & (time_deltas * MAX_ORBIT_RATE < math.pi))
    if not len(pairs):
        return None
    omegas = axes[pairs] * (rates[pairs] / sines[pairs])[:, None]
    omega = omegas[np.linalg.norm(omegas - np.median(omegas, axis=0), axis=1).argmin()]
    pairs = pairs[_inlier_mask(np.linalg.norm(omegas - omega, axis=1))]
    inliers = np.union1d(pairs, pairs + 1)
    rate = np.linalg.norm(omega)

    for _ in range(_REFINEMENT_ITERATIONS):
        observed = directions[inliers]
        elapsed = times[inliers] - times[inliers[-1]]
        normal = np.linalg.eigh(observed.T @ observed)[1][:, 0]
        normal *= math.copysign(1, normal @ omega)
        tangent = np.cross(normal, observed[-1])
        tangent /= np.linalg.norm(tangent)
        radial = np.cross(tangent, normal)
        drift = np.angle(
            (observed @ radial + 1j * (observed @ tangent))
            * np.exp(-1j * rate * elapsed)
        )
        rate_correction, phase_offset = np.polyfit(elapsed, drift, 1)
        rate += rate_correction
        frame = (radial + 1j * tangent) * np.exp(
            -1j * (phase_offset - rate * times[inliers[-1]])
        )
        fitted = np.outer(np.exp(-1j * rate * times), frame).real
        residuals = np.linalg.norm(fitted - directions, axis=1)
        if _inlier_mask(residuals).sum() >= 2:
            inliers = np.flatnonzero(_inlier_mask(residuals))
    return (
        frame.real.copy(),
        frame.imag.copy(),
        rate,
        EARTH_RADIUS_KM * np.median(residuals),
    )


def _inlier_mask(errors: np.ndarray) -> np.ndarray:
    return errors <= _OUTLIER_MEDIAN_FACTOR * np.median(errors)
