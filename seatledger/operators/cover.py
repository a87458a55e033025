"""Distributed greedy set cover of weighted points by circles.

A circle's uncovered weight never increases, so a circle that outranks every competitor for each of its points would
eventually be selected with exactly those points. Circles are therefore partitioned into spatial tiles, and each tile
runs the greedy selection independently as long as no circle from another tile could conflict. Regardless of density,
a dependency chain of overlapping circles costs one pass per tile it crosses rather than one per circle.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seatledger.operators.cover_tile import CHOICES_SCHEMA, choose_circles
from seatledger.operators.neighbours import NeighbourIndex, index_neighbours
from seatledger.operators.ranking import top_n_per_key
from seatledger.operators.relational import aggregate, join_skewed, union_by_name
from seatledger.operators.running import with_running_totals
from seatledger.runtime import materialize, new_scoped_scratch_path
from seatledger.shipping import ship_library

# Approximate number of circle-region links per tile (a partition of neighbouring circles). Bounds task memory.
LINKS_PER_TILE = 500_000


def greedy_cover(
    spots: DataFrame,
    max_miles: float,
    pairs_per_spot: int = 256,
    tile_links: int = LINKS_PER_TILE,
) -> DataFrame:
    """Assign every point to the centre of the circle that covers it.

    ``spots`` has a unique integer ``spot``, ``latitude``, ``longitude``, a positive integer ``weight`` and the radius
    in ``miles`` (at most ``max_miles``) of a circle centred on the point. Returns ``spot`` and ``centre``. The result
    is equivalent to repeatedly selecting the uncovered point whose circle contains the most uncovered weight, with
    ties broken by lowest ``spot``, and removing the points it covers.
    """
    index = index_neighbours(spots, max_miles, pairs_per_spot=pairs_per_spot)
    return greedy_cover_from_index(index.spots, index, tile_links)


def greedy_cover_from_index(
    spots: DataFrame, index: NeighbourIndex, tile_links: int = LINKS_PER_TILE
) -> DataFrame:
    """Run ``greedy_cover`` on any subset of an index's points without recomputing distances.

    ``spots`` has ``address``, ``spot`` and ``weight``. It is read several times, so it should be materialized.
    """
    spark = spots.sparkSession
    ship_library(spark)
    remaining = spots.select("address", "spot", "weight")
    reach = index.reach
    assigned = []
    scratch_path = new_scoped_scratch_path(spark, "cover")
    for iteration in count():
        memberships = remaining.selectExpr("*", f"explode({index.regions()}) AS region")
        links = _get_active_links(remaining, memberships, reach)
        # A single tile has no cross-tile conflicts, so one pass assigns all remaining points.
        if links.count() <= tile_links:
            single_tile = links.selectExpr(
                "*", "0L AS tile", "0L AS rival_weight", "0L AS rival_turn"
            )
            return union_by_name(_one_pass(memberships, single_tile), *assigned)

        new_assignments = _one_pass(
            memberships, _assign_tiles(links, memberships, index, tile_links)
        )
        pass_result = remaining.join(new_assignments, "spot", "left")
        pass_result.write.parquet(f"{scratch_path}/pass={iteration}")
        reader = spark.read.schema(pass_result.schema)
        remaining = (
            reader.parquet(f"{scratch_path}/pass={iteration}")
            .filter("centre IS NULL")
            .drop("centre")
        )
        assigned = [
            reader.parquet(scratch_path)
            .filter("centre IS NOT NULL")
            .select("spot", "centre")
        ]
        reach = links.select("centre", "region")


def _get_active_links(
    remaining: DataFrame, memberships: DataFrame, reach: DataFrame
) -> DataFrame:
    """Return links from remaining centres to regions with uncovered ``weight``, with the centre's id as ``turn``."""
    circles = reach.join(
        remaining.selectExpr("address AS centre", "CAST(spot AS BIGINT) AS turn"),
        "centre",
    )
    weights = aggregate(memberships, ["region"], "sum(weight) AS weight")
    return materialize(join_skewed(circles, weights, "region", "inner"), "links")


def _one_pass(memberships: DataFrame, tiled_links: DataFrame) -> DataFrame:
    """Run the greedy selection per tile and assign each covered point to the first selected ``centre`` covering it."""
    selected = tiled_links.groupBy("tile").applyInArrow(choose_circles, CHOICES_SCHEMA)
    return aggregate(
        join_skewed(memberships, selected, "region", "inner"),
        ["spot"],
        "min_by(centre, move) AS centre",
    )


def _assign_tiles(
    links: DataFrame, memberships: DataFrame, index: NeighbourIndex, tile_links: int
) -> DataFrame:
    """Add each link's ``tile`` and the best ``bid`` (circle priority) from another tile for any point in its region.

    Tiles are recomputed on every pass, so their boundaries shift and they merge as fewer points remain.
    """
    bids = aggregate(
        links,
        ["centre"],
        "struct(-sum(weight) AS rank, min(turn) AS turn) AS bid",
        "count(*) AS links",
    )
    spatial_order = [expr("substr(centre, 2)"), "centre"]
    with_offsets = with_running_totals(
        bids.selectExpr("*", "0 AS world"),
        ["world"],
        spatial_order,
        {"before": "links"},
    )
    tiles = materialize(
        with_offsets.selectExpr("centre", "bid", f"before DIV {tile_links} AS tile"),
        "tiles",
    )
    tiled = links.join(tiles, "centre")

    point_bids = _get_top_two_tile_bids(
        join_skewed(
            memberships, _get_top_two_tile_bids(tiled, "region"), "region", "inner"
        ),
        "address",
    )
    region_bids = _get_top_two_tile_bids(
        point_bids.selectExpr("*", f"explode({index.regions()}) AS region"), "region"
    )
    top_bids = aggregate(
        region_bids, ["region"], "sort_array(collect_list(struct(bid, tile))) AS best"
    )
    rival_bid = "get(best, IF(best[0].tile = tile, 1, 0)).bid"
    rival_exprs = (
        f"coalesce(-{rival_bid}.rank, 0) AS rival_weight",
        f"coalesce({rival_bid}.turn, 0) AS rival_turn",
    )
    return join_skewed(tiled, top_bids, "region", "inner").selectExpr(
        *links.columns, "tile", *rival_exprs
    )


def _get_top_two_tile_bids(bids: DataFrame, key: str) -> DataFrame:
    """Return the best bids of the top two tiles per key, enough to find the best competing bid for any tile."""
    return top_n_per_key(
        aggregate(bids, [key, "tile"], "min(bid) AS bid"), [key], "bid", 2
    ).drop("place")
