"""Geospatial helpers based on a spherical Earth model.

Distances are compared as chord lengths between 3D Cartesian points. Chord length increases with
great-circle distance and needs no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin

EARTH_RADIUS_M = 6_371_000


def is_valid_position(longitude: Column, latitude: Column) -> Column:
    """Check that the coordinates are in range and are not the placeholder (0, 0)."""
    in_range = longitude.between(-180, 180) & latitude.between(-90, 90)
    return in_range & ((longitude != 0) | (latitude != 0))


def to_cartesian(longitude: Column | str, latitude: Column | str) -> list[Column]:
    """Convert longitude and latitude to Earth-centred x, y and z coordinates in metres."""
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    xy_radius = EARTH_RADIUS_M * cos(lat_rad)
    return [
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        EARTH_RADIUS_M * sin(lat_rad),
    ]


def chord_length(great_circle_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / (2 * EARTH_RADIUS_M))


def great_circle_length(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    return 2 * EARTH_RADIUS_M * asin(chord_m / (2 * EARTH_RADIUS_M))
