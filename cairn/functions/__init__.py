"""Column expressions shared by the jobs: geodesy, name keys, weather factors."""

from cairn.functions.geo import (
    EARTH_RADIUS_M,
    MOVE_RADIUS_M,
    bearing_rad,
    destination,
    haversine_m,
    heading_rad,
    unit_vector,
)
from cairn.functions.text import name_key, name_key_nospace, strip_ws

__all__ = [
    "EARTH_RADIUS_M",
    "MOVE_RADIUS_M",
    "bearing_rad",
    "destination",
    "haversine_m",
    "heading_rad",
    "unit_vector",
    "name_key",
    "name_key_nospace",
    "strip_ws",
]
