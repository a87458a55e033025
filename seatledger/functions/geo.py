"""Distances and positions on a spherical Earth, in miles."""

from __future__ import annotations

EARTH_RADIUS_MILES = 3958.8


def haversine_miles(
    from_latitude: str, from_longitude: str, to_latitude: str, to_longitude: str
) -> str:
    lat_term = f"pow(sin(radians({to_latitude} - {from_latitude}) / 2), 2)"
    lon_term = f"pow(sin(radians({to_longitude} - {from_longitude}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({from_latitude})) * cos(radians({to_latitude})) * {lon_term}"
    return f"({2 * EARTH_RADIUS_MILES}D * asin(sqrt(greatest(0D, least(1D, {haversine})))))"


def position(latitude: str, longitude: str) -> dict[str, str]:
    """Return Earth-centred (ECEF) coordinates by axis, which are continuous at the poles and the antimeridian."""
    axis_distance = f"{EARTH_RADIUS_MILES}D * cos(radians({latitude}))"
    return {
        "x": f"({axis_distance} * cos(radians({longitude})))",
        "y": f"({axis_distance} * sin(radians({longitude})))",
        "z": f"({EARTH_RADIUS_MILES}D * sin(radians({latitude})))",
    }


def chord_miles(arc_miles: str) -> str:
    """Convert a great-circle distance to the straight-line (chord) distance between its endpoints."""
    diameter = f"{2 * EARTH_RADIUS_MILES}D"
    return f"({diameter} * sin(least({arc_miles} / {diameter}, pi() / 2)))"
