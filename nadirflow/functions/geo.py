"""Geometry on a spherical Earth. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, lit, nanvl, radians, sin, sqrt

from nadirflow.constants import EARTH_RADIUS_KM

Point = tuple[Column, Column]


def point(prefix: str = "") -> Point:
    """Return the `<prefix>latitude` and `<prefix>longitude` columns."""
    return col(f"{prefix}latitude"), col(f"{prefix}longitude")


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range; null if one is null and neither is out of range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_km(origin: Point, destination: Point) -> Column:
    """Return the haversine great-circle distance, which is exactly 0 for equal coordinates."""
    (lat1, lon1), (lat2, lon2) = origin, destination
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    # For antipodal points, rounding error can push the haversine above 1, making asin return NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def arc_degrees(km: float) -> float:
    """Convert a ground distance to a central angle in degrees."""
    return math.degrees(km / EARTH_RADIUS_KM)


def unit_vector(coordinates: Point) -> tuple[Column, Column, Column]:
    """Convert coordinates to (x, y, z) on the unit sphere, with z towards the north pole."""
    latitude, longitude = (radians(angle) for angle in coordinates)
    return (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
