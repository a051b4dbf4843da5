"""Geospatial distance helpers. Coordinates are in degrees and distances in kilometres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371


def haversine_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance: exactly 0 for identical points, null if any coordinate is null."""

    def haversine(start: str, end: str) -> Column:
        return sin(radians(col(end) - col(start)) / 2) ** 2

    hav_angle = haversine(lat_a, lat_b) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * haversine(lng_a, lng_b)
    # Clamp to [0, 1], since floating-point error can push the value slightly out of range.
    clamped = least(greatest(hav_angle, lit(0.0)), lit(1.0))
    return when(hav_angle.isNotNull(), 2 * EARTH_RADIUS_KM * asin(sqrt(clamped)))


def cartesian_km(lat: str, lng: str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which avoids special cases at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lng)),
        "y": axis_distance * sin(radians(lng)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def chord_length_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
