"""Geodesy as native Column expressions (they stay inside whole-stage codegen).

Two Earth radii are in use on purpose: distances along trails use the mean
radius, while sideways moves of a point use the equatorial radius.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius for great-circle distances, metres.
EARTH_RADIUS_M = 6371000.0
# Equatorial radius used when moving a point by a bearing and distance, metres.
MOVE_RADIUS_M = 6378137.0


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = F.radians(_c(lat2) - _c(lat1))
    dl = F.radians(_c(lon2) - _c(lon1))
    s1, s2 = F.sin(dp / 2), F.sin(dl / 2)
    a = s1 * s1 + F.cos(p1) * F.cos(p2) * s2 * s2
    a = F.least(a, F.lit(1.0))
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def heading_rad(lat1, lon1, lat2, lon2) -> Column:
    """Flat heading atan2(dlon, dlat) in plain degrees; atan2(0, 0) is 0."""
    return F.atan2(_c(lon2) - _c(lon1), _c(lat2) - _c(lat1))


def bearing_rad(lat1, lon1, lat2, lon2) -> Column:
    """Initial great-circle bearing from point 1 to point 2, radians in (-pi, pi]."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lon2) - _c(lon1))
    y = F.sin(dl) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    return F.atan2(y, x)


def destination(lat, lon, bearing, distance_m: float, radius: float = MOVE_RADIUS_M) -> Column:
    """Point reached from (lat, lon) moving distance_m along `bearing` (radians).

    Returns struct(lat, lon) in degrees; longitude is not wrapped.
    """
    d = distance_m / radius
    p, l, b = F.radians(_c(lat)), F.radians(_c(lon)), _c(bearing)
    p2 = F.asin(F.sin(p) * F.lit(math.cos(d)) + F.cos(p) * F.lit(math.sin(d)) * F.cos(b))
    l2 = l + F.atan2(F.sin(b) * F.lit(math.sin(d)) * F.cos(p), F.lit(math.cos(d)) - F.sin(p) * F.sin(p2))
    return F.struct(F.degrees(p2).alias("lat"), F.degrees(l2).alias("lon"))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord length bounds great-circle distance from below."""
    p, l = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
