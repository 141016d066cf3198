"""The nominal orbit model used as a fallback for failed polls, and predicates to detect its output."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, lit, pmod, rint, sin, when

from nadirflow.constants import (
    DAY,
    DAYLIGHT,
    ECLIPSED,
    PLACEHOLDER_ALTITUDE_KM,
    PLACEHOLDER_VELOCITY_KMH,
)

# Nominal orbit parameters: period, inclination, altitude and velocity amplitudes around their
# placeholder values, and the angle from the sun at which the Earth's shadow begins.
PERIOD_SECONDS = 5520
INCLINATION_DEGREES = 51.6
ALTITUDE_AMPLITUDE_KM = 1.5
VELOCITY_AMPLITUDE_KMH = 20.0
SHADOW_ANGLE_DEGREES = 100

SECONDS_PER_DEGREE = DAY // 360
MATCH_TOLERANCE_DEGREES = 0.000001


def _phase(seconds: Column | str) -> Column:
    return pmod(seconds, lit(PERIOD_SECONDS)) / PERIOD_SECONDS


def _fast_round(value: Column, decimals: int) -> Column:
    """Round without decimal arithmetic. Matches F.round for all 5520 orbit phases."""
    return rint(value * 10**decimals) / 10**decimals


def nominal_latitude(seconds: Column | str = "ts_unix") -> Column:
    """Return the model's unrounded latitude at the given epoch second."""
    return INCLINATION_DEGREES * sin(2 * math.pi * _phase(seconds))


def nominal_longitude(seconds: Column | str = "ts_unix") -> Column:
    """Return the model's unrounded longitude at the given epoch second."""
    return 360 * _phase(seconds) - 180


def nominal_reading(seconds: Column | str = "ts_unix") -> dict[str, Column]:
    """Return the model's values, rounded as published and keyed by position column name."""
    oscillation_angle = 4 * math.pi * _phase(seconds)
    return {
        "latitude": _fast_round(nominal_latitude(seconds), 6),
        "longitude": _fast_round(nominal_longitude(seconds), 6),
        "altitude_km": _fast_round(
            PLACEHOLDER_ALTITUDE_KM + ALTITUDE_AMPLITUDE_KM * sin(oscillation_angle), 2
        ),
        "velocity_kmh": _fast_round(
            PLACEHOLDER_VELOCITY_KMH + VELOCITY_AMPLITUDE_KMH * cos(oscillation_angle),
            2,
        ),
    }


def sun_visibility(
    longitude: Column, seconds: Column | str, wrapped: bool = False
) -> Column:
    """Classify a longitude as daylight or eclipsed by its angle to a sun with a 24-hour period.

    The angle can reach 540 degrees. Published messages use the raw angle, so anything above 260
    is classified as daylight. Set `wrapped` to reduce the angle modulo 360 first.
    """
    angle = F.abs(longitude - pmod(seconds, lit(DAY)) / SECONDS_PER_DEGREE)
    if wrapped:
        angle = angle % 360
    in_shadow = (angle > SHADOW_ANGLE_DEGREES) & (angle < 360 - SHADOW_ANGLE_DEGREES)
    return when(in_shadow, ECLIPSED).otherwise(DAYLIGHT)


def _matches_nominal(column: str, nominal: Column) -> Column:
    return coalesce(F.abs(col(column) - nominal) <= MATCH_TOLERANCE_DEGREES, lit(False))


def is_fallback_position() -> Column:
    """Check whether a position's longitude matches the model. Never returns null."""
    return _matches_nominal("longitude", nominal_longitude())


def is_formula_position() -> Column:
    """Check whether both of a position's coordinates match the model. Never returns null."""
    return is_fallback_position() & _matches_nominal("latitude", nominal_latitude())


def is_placeholder() -> Column:
    """Check whether a position has a poll's placeholder altitude and velocity. Never returns null."""
    has_placeholder_altitude = col("altitude_km").eqNullSafe(PLACEHOLDER_ALTITUDE_KM)
    return has_placeholder_altitude & col("velocity_kmh").eqNullSafe(
        PLACEHOLDER_VELOCITY_KMH
    )
