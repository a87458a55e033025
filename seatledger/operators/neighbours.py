"""An incremental spatial index of the neighbours within each point's radius.

Space is divided into a hierarchical grid of cubes with 64 children each, and a point's ``address`` encodes the cubes
that contain it. A *region* is an address prefix, identifying either a cube or a single point. Each circle is stored
as a few disjoint regions: fully contained cubes are kept whole, and boundary cubes are subdivided until few points
need an exact distance check. Dense areas therefore cost a few rows per point rather than one per pair.

Points added in the same batch form a generation, identified by the first letter of their addresses. Cubes never mix
generations, so existing index entries remain valid when points are added.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from string import ascii_letters

from pyspark.sql import DataFrame

from seatledger.functions.geo import chord_miles, position
from seatledger.operators.relational import aggregate, join_skewed, union_by_name
from seatledger.operators.spatial import DISTANCE_MILES
from seatledger.runtime import materialize

GENERATIONS = ascii_letters

_AXES = "xyz"
# Width of the Earth's bounding cube and number of subdivision levels. The smallest cubes are a quarter inch wide.
_WORLD_MILES, _LEVELS = 16384, 16
_SPOTS_PER_TASK = 2000
# Cubes this close to a circle's boundary are never accepted or rejected whole; their points get an exact distance check.
_TOLERANCE_MILES = 1e-7


@dataclass(frozen=True)
class NeighbourIndex:
    """Spatial index: ``spots`` has each point's ``address``; ``reach`` maps a ``centre`` address to each covered ``region``.

    ``levels`` lists the grid levels of the cubes used as regions.
    """

    spots: DataFrame
    reach: DataFrame
    levels: tuple[int, ...]
    generations: int

    def regions(self, address: str = "address") -> str:
        """Return a SQL expression for the array of all regions that contain a point."""
        return f"array({', '.join([*(_cube_prefix(level, address) for level in self.levels), address])})"

    def newest_rows(self) -> DataFrame:
        """Return the points and links added by the latest generation as a single DataFrame."""
        prefix = f"'{GENERATIONS[self.generations - 1]}'"
        links = self.reach.filter(
            f"startswith(centre, {prefix}) OR startswith(region, {prefix})"
        )
        return union_by_name(self.spots.filter(f"startswith(address, {prefix})"), links)

    @classmethod
    def from_rows(
        cls, rows: DataFrame, levels: tuple[int, ...], generations: int
    ) -> NeighbourIndex:
        """Reconstruct an index from the union of every generation's ``newest_rows``."""
        spots = rows.filter("centre IS NULL")
        reach = rows.filter("centre IS NOT NULL")
        return cls(
            spots.drop("centre", "region"),
            reach.select("centre", "region"),
            tuple(levels),
            generations,
        )


def index_neighbours(
    spots: DataFrame,
    max_miles: float,
    previous_index: NeighbourIndex | None = None,
    pairs_per_spot: int = 256,
) -> NeighbourIndex:
    """Index points given as ``latitude``, ``longitude`` and a radius in ``miles`` of at most ``max_miles``.

    With a ``previous_index``, which must not already contain the points, only pairs involving a new circle or point
    are compared. That index is returned unchanged if ``spots`` is empty, and fully rebuilt at the generation limit.
    """
    if previous_index and previous_index.generations == len(GENERATIONS):
        spots = union_by_name(previous_index.spots.drop("address", *_AXES), spots)
        previous_index = None
    generation = previous_index.generations if previous_index else 0
    address = f"concat('{GENERATIONS[generation]}', {_encode_address(_LEVELS)}, '.', monotonically_increasing_id(), ';')"
    with_coords = spots.selectExpr(
        "*",
        *(
            f"{coord} AS {axis}"
            for axis, coord in position("latitude", "longitude").items()
        ),
    )
    added = materialize(with_coords.selectExpr("*", f"{address} AS address"), "spots")
    added_count = added.count()
    if previous_index and not added_count:
        return previous_index

    spots = union_by_name(previous_index.spots, added) if previous_index else added
    reach, levels = _reach(
        spots, GENERATIONS[generation], added_count, max_miles, pairs_per_spot
    )
    if previous_index:
        reach = union_by_name(previous_index.reach, reach)
        levels = {*previous_index.levels, *levels}
    return NeighbourIndex(spots, reach, tuple(sorted(levels)), generation + 1)


def _reach(
    spots: DataFrame,
    generation_prefix: str,
    added: int,
    max_miles: float,
    pairs_per_spot: int,
) -> tuple[DataFrame, range]:
    """Return the centre-region links where either side is in the latest generation, and the grid levels used."""
    eligible_levels = (
        level for level in range(_LEVELS) if _WORLD_MILES / 4**level > 2 * max_miles + 1
    )
    level = start_level = max(eligible_levels, default=0)
    # A point with NaN coordinates belongs only to its own circle.
    nan_spots = spots.filter(
        f"isnan(x + y + z) AND startswith(address, '{generation_prefix}')"
    )
    link_dfs = [nan_spots.selectExpr("address AS centre", "address AS region")]
    spots = spots.filter("NOT isnan(x + y + z)")
    # Each point fans out to many rows, so size partitions by point count rather than by input bytes.
    pending = spots.repartition(added // _SPOTS_PER_TASK + 1, "address").selectExpr(
        "address AS centre",
        "miles AS radius_miles",
        f"{chord_miles('miles')} AS chord",
        *(f"{name} AS centre_{name}" for name in ("latitude", "longitude", *_AXES)),
        f"explode({_nearby_cube_digits(max_miles + _TOLERANCE_MILES, start_level)}) AS parent",
    )
    parent_expr = f"substr(address, 2, {start_level})"
    while level < _LEVELS:
        level += 1
        candidates = materialize(
            _find_candidate_cubes(
                pending, spots, parent_expr, level, generation_prefix
            ),
            "cubes",
        )
        link_dfs.append(candidates.filter("whole").select("centre", "region"))
        boundary_cubes = candidates.filter("NOT whole")
        parent_expr = _cube_prefix(level)
        pending = boundary_cubes.selectExpr(
            "* EXCEPT (region, spots, whole)", "region AS parent"
        )
        if (
            boundary_cubes.selectExpr("coalesce(sum(spots), 0)").first()[0]
            <= pairs_per_spot * added
        ):
            break

    point_regions = spots.selectExpr(
        f"{parent_expr} AS parent", "address AS region", "latitude", "longitude"
    )
    point_links = (
        pending.join(point_regions, "parent")
        .filter(f"{DISTANCE_MILES} <= radius_miles")
        .select("centre", "region")
    )
    return materialize(union_by_name(point_links, *link_dfs), "reach"), range(
        start_level + 1, level + 1
    )


def _find_candidate_cubes(
    pending: DataFrame,
    spots: DataFrame,
    parent_expr: str,
    level: int,
    generation_prefix: str,
) -> DataFrame:
    """Find the child cubes at ``level`` that each circle may intersect, flagging fully contained ones as ``whole``."""
    bounding_boxes = aggregate(
        spots,
        [f"{parent_expr} AS parent", f"{_cube_prefix(level)} AS region"],
        "count(*) AS spots",
        *(f"min({axis}) AS low_{axis}" for axis in _AXES),
        *(f"max({axis}) AS high_{axis}" for axis in _AXES),
    )
    is_new_pair = f"startswith(centre, '{generation_prefix}') OR startswith(region, '{generation_prefix}')"
    min_distance = _euclidean_norm(
        "greatest(low_{0} - centre_{0}, centre_{0} - high_{0}, 0D)"
    )
    max_distance = _euclidean_norm(
        "greatest(centre_{0} - low_{0}, high_{0} - centre_{0})"
    )
    candidates = (
        join_skewed(pending, bounding_boxes, "parent", "inner")
        .filter(is_new_pair)
        .filter(f"{min_distance} <= chord + {_TOLERANCE_MILES}")
    )
    is_contained = f"{max_distance} <= chord - {_TOLERANCE_MILES} AS whole"
    return candidates.selectExpr(
        *pending.drop("parent").columns, "region", "spots", is_contained
    )


def _cube_prefix(level: int, address: str = "address") -> str:
    return f"left({address}, {level + 1})"


def _encode_address(levels: int, point: tuple[str, ...] = tuple(_AXES)) -> str:
    """Return a SQL expression encoding a point as one character per level: its position in that level's 4x4x4 grid."""
    scale = 4**_LEVELS // _WORLD_MILES
    x, y, z = (
        f"(shiftright(floor(({coord} + {_WORLD_MILES // 2}) * {scale}), shift) & 3)"
        for coord in point
    )
    shifts = f"slice(sequence({2 * _LEVELS - 2}, 0, -2), 1, {levels})"
    return f"array_join(transform({shifts}, shift -> chr(ascii('0') + 16 * {x} + 4 * {y} + {z})), '')"


def _nearby_cube_digits(miles: float, level: int) -> str:
    """Return a SQL array of the encoded cubes within ``miles`` of a point. Cubes must be wider than ``2 * miles``."""
    corners = ", ".join(
        f"array({x}D, {y}D, {z}D)" for x, y, z in product((-miles, miles), repeat=3)
    )
    corner_coords = tuple(
        f"{axis} + corner[{index}]" for index, axis in enumerate(_AXES)
    )
    return f"array_distinct(transform(array({corners}), corner -> {_encode_address(level, corner_coords)}))"


def _euclidean_norm(component_template: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({component_template.format(axis)}, 2)" for axis in _AXES)
        + ")"
    )
