"""Classify positions as daylight or eclipsed, training on the vehicles that measure visibility."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    greatest,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

from nadirflow.constants import (
    DAY,
    DAYLIGHT,
    EARTH_RADIUS_KM,
    ECLIPSED,
    PLACEHOLDER_ALTITUDE_KM,
)
from nadirflow.functions.orbit import SECONDS_PER_DEGREE, is_placeholder
from nadirflow.learning.classifying import (
    HOLD_OUT_EVERY,
    TEST,
    TRAIN,
    UNLABELED,
    logistic_regression,
    with_probability,
)
from nadirflow.learning.orbits import observed_points

# Seasonal constants: the March equinox of 2000, the length of the year, and the Earth's axial tilt.
_EQUINOX_EPOCH_SECONDS = 953537700
_YEAR_SECONDS = 365.2422 * DAY
_AXIAL_TILT_RADIANS = math.radians(23.44)


def _sun_features() -> dict[str, Column]:
    """Build solar geometry features that make daylight and eclipse linearly separable."""
    season_angle = (
        2 * math.pi * (col("ts_unix") - _EQUINOX_EPOCH_SECONDS) / _YEAR_SECONDS
    )
    sin_declination = math.sin(_AXIAL_TILT_RADIANS) * sin(season_angle)
    latitude = radians("latitude")
    solar_time = radians(
        col("longitude") + pmod("ts_unix", lit(DAY)) / SECONDS_PER_DEGREE
    )
    diurnal_amplitude = cos(latitude) * sqrt(1 - sin_declination * sin_declination)
    altitude = greatest(coalesce("altitude_km", lit(PLACEHOLDER_ALTITUDE_KM)), lit(0.0))
    return {
        "towards_midnight": diurnal_amplitude * cos(solar_time),
        "towards_dawn": diurnal_amplitude * sin(solar_time),
        "towards_summer": sin(latitude) * sin_declination,
        "towards_spring": sin(latitude) * cos(season_angle),
        "horizon_dip": sqrt(
            1 - F.pow(EARTH_RADIUS_KM / (EARTH_RADIUS_KM + altitude), 2)
        ),
    }


def predicted_visibility(positions: DataFrame) -> DataFrame:
    """Predict eclipse probability at each observed position. The train/test split is by vehicle."""
    visibility = col("visibility")
    label = when(
        ~is_placeholder() & visibility.isin(DAYLIGHT, ECLIPSED), visibility == ECLIPSED
    )
    split = (
        when(label.isNull(), UNLABELED)
        .when(col("id") % HOLD_OUT_EVERY == 0, TEST)
        .otherwise(TRAIN)
    )
    features = _sun_features()
    features_df = observed_points(
        positions, "altitude_km", "velocity_kmh", "visibility"
    ).withColumns({"label": label, "split": split, **features})
    probability = col("probability")
    return with_probability(features_df, list(features), logistic_regression).select(
        "record_id",
        "split",
        probability.alias("eclipse_probability"),
        when(probability >= 0.5, ECLIPSED).otherwise(DAYLIGHT).alias("predicted"),
    )
