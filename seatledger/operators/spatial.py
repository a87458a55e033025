"""Geospatial joins between points and circles.

Points have ``latitude`` and ``longitude``; circles have ``centre_latitude``, ``centre_longitude`` and
``radius_miles``, and include their boundary. Space is indexed by a 3D grid of cubes about as wide as a circle's
radius. A point falls in one cube and a circle intersects a few, so every join here is an equi-join on the cube
followed by an exact distance filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from seatledger.functions.geo import haversine_miles, position
from seatledger.operators.relational import aggregate

DISTANCE_MILES = haversine_miles(
    "centre_latitude", "centre_longitude", "latitude", "longitude"
)

# The largest cube size exceeds the Earth's diameter.
_CUBE_SIZES_MILES = (64, 256, 2048, 8192)
# Increasing margins for the nearest-circle search; the last one covers the whole globe.
_SEARCH_MARGINS_MILES = (200.0, 1600.0, 12800.0)


def join_within_radius(
    points: DataFrame,
    circles: DataFrame,
    how: str = "inner",
    reach: str = "radius_miles",
) -> DataFrame:
    """Join each point to the circles whose centre is within ``reach``, a SQL expression over the circle's columns.

    ``how`` is 'inner' or 'left'. A left join also emits a row with null circle columns for each cube size at
    which a point has no match.
    """
    cube_sizes = (
        circles.filter(f"{reach} >= 0")
        .selectExpr(f"collect_set({_cube_size(reach)})")
        .scalar()
    )
    points_by_size = points.withColumn("_sizes", cube_sizes).selectExpr(
        *points.columns, "explode_outer(_sizes) AS _size"
    )
    joined = points_by_size.join(
        _explode_to_cubes(circles, reach), _spatial_join_condition("_size", reach), how
    )
    return joined.selectExpr(*points.columns, *circles.columns)


def filter_outside_circles(points: DataFrame, circles: DataFrame) -> DataFrame:
    """Return the points that are outside every circle."""
    cubes = _explode_to_cubes(circles, "radius_miles")
    for size in _CUBE_SIZES_MILES:
        points = points.join(
            cubes, _spatial_join_condition(str(size), "radius_miles"), "left_anti"
        )
    return points


def find_nearest_containing_circle(
    points: DataFrame, point_key: str, circles: DataFrame, circle_key: str
) -> DataFrame:
    """Return the containing circle with the nearest centre for each covered point, breaking ties by lowest key."""
    matches = join_within_radius(points, circles)
    nearest = aggregate(
        matches,
        [point_key],
        f"min(struct({DISTANCE_MILES} AS distance_miles, {circle_key})) AS nearest",
    )
    return nearest.selectExpr(
        point_key, f"nearest.{circle_key}", "nearest.distance_miles"
    )


def with_edge_distance(
    points: DataFrame, circles: DataFrame, max_miles: float | None = None
) -> DataFrame:
    """Add ``gap_miles``, the minimum signed distance to a circle's edge (negative inside a circle).

    ``points`` must be distinct. The distance is null if no edge is within ``max_miles``. Without that limit,
    the search radius expands in steps, and each step searches only for the points that are still unmatched.
    """
    geometries = circles.select("centre_latitude", "centre_longitude", "radius_miles")
    distances = points.selectExpr(
        "struct(*) AS point", "CAST(NULL AS DOUBLE) AS gap_miles"
    )
    for margin in _SEARCH_MARGINS_MILES if max_miles is None else (max_miles,):
        pending = distances.selectExpr(
            "*",
            "IF(gap_miles IS NULL, point.latitude, NULL) AS latitude",
            "point.longitude",
        )
        candidates = join_within_radius(
            pending, geometries, "left", f"radius_miles + {margin}D"
        )
        distances = aggregate(
            candidates,
            ["point"],
            f"min(coalesce(gap_miles, {DISTANCE_MILES} - radius_miles)) AS gap_miles",
        )
    return distances.selectExpr("point.*", "gap_miles")


def _cube_size(reach: str) -> str:
    """Build SQL for the smallest cube size >= ``reach``, so that a circle spans about three cubes per axis."""
    when_clauses = " ".join(
        f"WHEN {reach} <= {size} THEN {size}" for size in _CUBE_SIZES_MILES[:-1]
    )
    return f"CASE {when_clauses} ELSE {_CUBE_SIZES_MILES[-1]} END"


def _explode_to_cubes(circles: DataFrame, reach: str) -> DataFrame:
    """Explode each circle into one row per cube that it may intersect."""
    cubes = circles.filter(f"{reach} >= 0").selectExpr(
        "*", f"{_cube_size(reach)} AS _cube_size"
    )
    # Add a tolerance so that floating-point rounding does not exclude points on the boundary.
    extent = f"(least({reach}, _cube_size) + 1E-6)"
    for axis, centre in position("centre_latitude", "centre_longitude").items():
        index_range = f"sequence(floor(({centre} - {extent}) / _cube_size), floor(({centre} + {extent}) / _cube_size))"
        cubes = cubes.selectExpr("*", f"explode({index_range}) AS _cube_{axis}")
    return cubes


def _spatial_join_condition(size: str, reach: str) -> Column:
    """Build the join condition: the point and circle share a cube of this size, and the point is within ``reach``."""
    same_cube = (
        f"_cube_{axis} = floor({coord} / {size})"
        for axis, coord in position("latitude", "longitude").items()
    )
    return expr(
        " AND ".join(
            [f"_cube_size = {size}", *same_cube, f"{DISTANCE_MILES} <= {reach}"]
        )
    )
