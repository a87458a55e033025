"""Tests for spatial joins, the greedy cover and the coverage plan, against brute-force and hand-computed results."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest

from seatledger.models import coverage
from seatledger.operators import cover, neighbours
from seatledger.operators.neighbours import NeighbourIndex, index_neighbours
from seatledger.operators.relational import create_local_table, union_by_name
from seatledger.operators.spatial import join_within_radius, with_edge_distance
from seatledger.plans.coverage_replay import NEIGHBOURS_TABLE, replay_coverage
from seatledger.plans.coverage_sync import HISTORY_TABLE, PLANS_TABLE, sync_coverage
from seatledger.plans.lineage import build_lineage
from seatledger.run import Run
from seatledger.settings import DEFAULTS, CoverageRules
from tests.rows import (
    make_area,
    day,
    make_landing_df,
    collect_by_key,
    write_landing_tables,
    make_listing,
)

POINTS_SCHEMA = "point int, latitude double, longitude double"
CIRCLES_SCHEMA = (
    "circle int, centre_latitude double, centre_longitude double, radius_miles double"
)
SPOTS_SCHEMA = (
    "spot bigint, latitude double, longitude double, weight bigint, miles double"
)
LENIENT_SETTINGS = replace(
    DEFAULTS,
    coverage=CoverageRules(min_inventory=2, promote_at_listings=2, history_runs=4),
)


def haversine_miles(a: tuple, b: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a[1:3], *b[1:3]))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 3958.8 * math.asin(min(1.0, math.sqrt(haversine)))


def generate_edge_case_points(rng: random.Random, count: int) -> list[tuple]:
    """Generate random points near the North Pole, the antimeridian and the equator."""
    regions = [
        (89.0, 90.0, -180.0, 180.0),
        (51.0, 53.0, 178.0, 182.0),
        (-1.0, 1.0, -1.0, 1.0),
    ]
    bboxes = (rng.choice(regions) for _ in range(count))
    return [
        (n, rng.uniform(*bbox[:2]), (rng.uniform(*bbox[2:]) + 180) % 360 - 180)
        for n, bbox in enumerate(bboxes)
    ]


def test_join_within_radius_matches_brute_force(spark):
    rng = random.Random(6)
    points = generate_edge_case_points(rng, 400)
    circles = [
        (*centre, rng.choice([5.0, 40.0, 130.0, -1.0]))
        for centre in generate_edge_case_points(rng, 30)
    ]
    circles += [
        (30, *points[0][1:], 0.0),
        (31, 30.0, 0.0, 2100.0),
        (32, 0.0, 9.0, 12000.0),
    ]
    invalid_points = [(400, None, 0.0), (401, math.nan, 0.0), (402, 0.0, math.inf)]
    joined_df = join_within_radius(
        create_local_table(spark, points + invalid_points, POINTS_SCHEMA),
        create_local_table(spark, circles, CIRCLES_SCHEMA),
    )
    expected = [
        (point[0], circle[0])
        for point in points
        for circle in circles
        if haversine_miles(point, circle) <= circle[3]
    ]
    assert sorted(joined_df.select("point", "circle").collect()) == expected


def test_nearest_edge_is_found_at_any_distance(spark):
    rng = random.Random(7)
    points = [(n, rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(200)] + [
        (200, 0.1, 0.0)
    ]
    circles = [(0, 0.0, 0.0, 30.0), (1, 3.0, 3.0, 400.0), (2, 10.0, -20.0, 5.0)]
    distances_df = with_edge_distance(
        create_local_table(spark, points, POINTS_SCHEMA),
        create_local_table(spark, circles, CIRCLES_SCHEMA),
    )
    expected = {
        point[0]: min(haversine_miles(point, circle) - circle[3] for circle in circles)
        for point in points
    }
    assert collect_by_key(distances_df, "point", "gap_miles") == pytest.approx(expected)


def select_centres_sequentially(spots: list[tuple]) -> dict[int, int]:
    neighbour_ids = {
        spot[0]: {
            other[0] for other in spots if haversine_miles(spot, other) <= spot[4]
        }
        for spot in spots
    }
    weights = {spot[0]: spot[3] for spot in spots}
    centres = {}
    while uncovered := set(weights) - set(centres):
        best_centre = min(
            uncovered,
            key=lambda spot: (
                -sum(weights[member] for member in neighbour_ids[spot] & uncovered),
                spot,
            ),
        )
        centres |= dict.fromkeys(neighbour_ids[best_centre] & uncovered, best_centre)
    return centres


@pytest.mark.parametrize("pairs_per_spot", [256, 1])
def test_greedy_cover_matches_sequential_reference(spark, pairs_per_spot):
    rng = random.Random(pairs_per_spot)
    spots = [
        (*point, rng.choice([1, 1, 1, 5]), rng.choice([10.0, 25.5, 40.0]))
        for point in generate_edge_case_points(rng, 240)
    ]
    centres_df = cover.greedy_cover(
        create_local_table(spark, spots, SPOTS_SCHEMA), 40.0, pairs_per_spot
    )
    assert collect_by_key(centres_df, "spot", "centre") == select_centres_sequentially(
        spots
    )


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the number of tiles in each greedy cover pass."""
    tile_counts = []
    original_one_pass = cover._one_pass

    def one_pass_spy(memberships_df, links_df):
        tile_counts.append(links_df.select("tile").distinct().count())
        return original_one_pass(memberships_df, links_df)

    monkeypatch.setattr(cover, "_one_pass", one_pass_spy)
    return tile_counts


def test_greedy_cover_matches_reference_with_small_tiles_and_dense_circles(
    spark, passes
):
    rng = random.Random(3)
    spots = [
        (*point, rng.choice([1, 1, 1, 5]), rng.choice([10.0, 25.5, 40.0]))
        for point in generate_edge_case_points(rng, 600)
    ]
    centres_df = cover.greedy_cover(
        create_local_table(spark, spots, SPOTS_SCHEMA),
        40.0,
        pairs_per_spot=8,
        tile_links=700,
    )
    assert (
        collect_by_key(centres_df, "spot", "centre")
        == select_centres_sequentially(spots)
        and passes[0] > 10
    )


def test_chain_of_tied_spots_converges_in_far_fewer_passes_than_circles(spark, passes):
    chain = [(spot_id, 0.0, 0.434 * spot_id - 170, 1, 40.0) for spot_id in range(600)]
    centres = collect_by_key(
        cover.greedy_cover(
            create_local_table(spark, chain, SPOTS_SCHEMA), 40.0, tile_links=700
        ),
        "spot",
        "centre",
    )
    assert centres == select_centres_sequentially(chain)
    assert len(set(centres.values())) == 200 and passes[0] > 1 and len(passes) <= 10


@pytest.mark.parametrize("tile_links", [cover.LINKS_PER_TILE, 20_000])
def test_chain_of_dense_circles_converges_within_three_passes(
    spark, passes, tile_links
):
    mile_spaced_spots = [
        (spot_id, 0.0, spot_id / 69.1, 1, 40.0) for spot_id in range(800)
    ]
    centres_df = cover.greedy_cover(
        create_local_table(spark, mile_spaced_spots, SPOTS_SCHEMA),
        40.0,
        tile_links=tile_links,
    )
    assert collect_by_key(centres_df, "spot", "centre") == select_centres_sequentially(
        mile_spaced_spots
    )
    assert len(passes) <= 3 and (passes[0] > 1) == (tile_links < cover.LINKS_PER_TILE)


def test_extended_and_reloaded_index_covers_subset_of_spots(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GENERATIONS", "ab")
    rng = random.Random(5)
    spots = [
        (*point, rng.choice([1, 5]), rng.choice([10.0, 40.0]))
        for point in generate_edge_case_points(rng, 450)
    ]

    def extend_index(
        index: NeighbourIndex | None, new_spots: list[tuple], pairs_per_spot: int
    ) -> NeighbourIndex:
        return index_neighbours(
            create_local_table(spark, new_spots, SPOTS_SCHEMA),
            40.0,
            index,
            pairs_per_spot,
        )

    def assert_cover_matches_reference(
        index: NeighbourIndex, indexed_spots: list[tuple]
    ) -> None:
        centres_df = cover.greedy_cover_from_index(
            index.spots.filter("spot % 4 > 0"), index
        )
        assert collect_by_key(
            centres_df, "spot", "centre"
        ) == select_centres_sequentially(
            [spot for spot in indexed_spots if spot[0] % 4]
        )

    initial_index = extend_index(None, spots[:200], 256)
    extended_index = extend_index(initial_index, spots[200:400], 4)
    index_df = union_by_name(initial_index.newest_rows(), extended_index.newest_rows())
    assert (
        index_df.count() == index_df.distinct().count()
        and extend_index(initial_index, [], 4) is initial_index
    )
    assert_cover_matches_reference(
        NeighbourIndex.from_rows(
            index_df, extended_index.levels, extended_index.generations
        ),
        spots[:400],
    )
    rebuilt_index = extend_index(extended_index, spots[400:], 256)
    assert rebuilt_index.generations == 1
    assert_cover_matches_reference(rebuilt_index, spots)


def test_greedy_cover_handles_duplicate_and_non_finite_coordinates(spark):
    spots = [
        (3, 1.0, 1.0, 1, 10.0),
        (2, 1.0, 1.0, 1, 10.0),
        (1, math.nan, 1.0, 9, 10.0),
        (0, 1.0, math.inf, 1, 10.0),
    ]
    centres_df = cover.greedy_cover(
        create_local_table(spark, spots, SPOTS_SCHEMA), 40.0
    )
    assert collect_by_key(centres_df, "spot", "centre") == {3: 2, 2: 2, 1: 1, 0: 0}


def test_greedy_cover_avoids_quadratic_join_on_dense_cluster(spark, monkeypatch):
    max_row_counts = {}
    original_materialize = cover.materialize

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        max_row_counts[label] = max(
            max_row_counts.get(label, 0), materialized_df.count()
        )
        return materialized_df

    for module in (cover, neighbours):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    dense_spots_df = spark.range(20_000).selectExpr(
        "id AS spot",
        "40 + id % 141 / 1E3 AS latitude",
        "id DIV 141 / 1E3 AS longitude",
        "1L AS weight",
        "40D AS miles",
    )
    assert cover.greedy_cover(dense_spots_df, 40.0).groupBy(
        "centre"
    ).count().collect() == [(0, 20_000)]
    assert max(max_row_counts.values()) <= 8 * 20_000


def test_later_sold_out_row_does_not_remove_listing(spark):
    rows = [
        make_listing("2026-11-02", 1.0, 1.0, "a"),
        make_listing("2026-11-02", 2.0, 2.0, "a", city="\tOak ", state=None),
        make_listing("2026-11-02", 3.0, 3.0, "a", is_sold_out=True),
        make_listing("2026-11-02", 3.0, None, "b"),
    ]
    inventory_df = coverage.bookable_inventory(make_landing_df(spark, "listings", rows))
    listings = collect_by_key(
        inventory_df, "listing_key", "latitude city state arrival"
    )
    assert listings == {"a": (2.0, "Oak", "", rows[0]["fetch_id"])}


def test_blocked_run_is_not_used_as_baseline(spark):
    listing_counts = {
        "2026-01-01": 1,
        "2026-01-02": 10,
        "2026-01-03": 4,
        "2026-01-04": 3,
        "2026-01-05": 5,
    }
    rows = [
        make_listing(run_date, 0.0, 0.0)
        for run_date, count in listing_counts.items()
        for _ in range(count)
    ]
    listings_df = make_landing_df(
        spark, "listings", [*rows, make_listing("2026-01-06", None, None)]
    )
    runs_df = coverage.guard_runs(
        listings_df, coverage.bookable_inventory(listings_df), LENIENT_SETTINGS
    )
    assert runs_df.orderBy("run_date").select(
        "inventory", "previous_inventory", "reason"
    ).collect() == [
        (1, None, "too_few"),
        (10, None, None),
        (4, 10, "dropped"),
        (3, 10, "dropped"),
        (5, 10, None),
        (0, 5, "too_few"),
    ]


AREAS = [
    make_area("empty metro", "metro", 0, 0, 40, status="ENABLED"),
    make_area(
        "paused by the job", "metro", 20, 0, 40, status="PAUSED", sync_paused=True
    ),
    make_area("paused by hand", "metro", 20, 0, 40, status="PAUSED", sync_paused=False),
    make_area("inside", "radius", 0.3, 0, 40),
    make_area("overlapping", "radius", 1, 0, 40),
    make_area("deserted", "radius", 10, 0, 40),
]


def run_sync(
    store,
    landing_dir,
    run_dates,
    classes=((1.0, 0.0), (1.1, 0.0), (20.0, 0.0), (30.0, 0.0)),
    dry_run=False,
):
    rows = [
        make_listing(run_date, *coords, key=str(coords))
        for run_date in run_dates
        for coords in classes
    ]
    data_dir = write_landing_tables(landing_dir, geo_areas=AREAS, listings=rows)
    with Run("coverage", store, LENIENT_SETTINGS) as run:
        plan_df = sync_coverage(
            run, build_lineage(store.spark, data_dir, LENIENT_SETTINGS), dry_run
        )
    return collect_by_key(plan_df, "action area_key", "miles listing_count applied")


def test_sync_builds_plan_and_persists_history(store, tmp_path):
    assert run_sync(
        store, tmp_path / "first", ["2026-10-12", "2026-10-19", "2026-10-26"]
    ) == {
        ("pause", "empty metro"): (40, 0, True),
        ("enable", "paused by the job"): (40, 1, True),
        ("remove", "inside"): (40, 0, True),
        ("remove", "deserted"): (40, 0, True),
        ("trim", "overlapping"): (29.1, 2, True),
        ("add", "(30.0, 0.0)"): (40, 1, True),
    }
    # The earlier listings are no longer in the input, so completing the streak requires the stored history.
    assert ("promote", "overlapping") in run_sync(
        store, tmp_path / "second", ["2026-11-02", "2026-11-09"]
    )
    assert {row.run_date for row in store.read(PLANS_TABLE).collect()} == {
        day("2026-10-26"),
        day("2026-11-09"),
    }
    history_counts = collect_by_key(
        store.read(HISTORY_TABLE).groupBy("area_key").count(), "area_key", "count"
    )
    assert history_counts == {"(30.0, 0.0)": 2} | {
        area["area_key"]: LENIENT_SETTINGS.coverage.history_runs for area in AREAS
    }


def test_blocked_and_dry_runs_are_not_persisted(store, tmp_path):
    blocked_plan = run_sync(
        store, tmp_path / "collapsed", ["2026-11-09"], classes=[(1.0, 0.0)]
    )
    assert blocked_plan["pause", "empty metro"] == (40, 0, False)
    assert run_sync(store, tmp_path / "dry", ["2026-11-09"], dry_run=True)[
        "pause", "empty metro"
    ] == (40, 0, True)
    assert store.current(PLANS_TABLE) is None and store.current(HISTORY_TABLE) is None


def test_added_radius_is_promoted_despite_failed_and_blocked_runs(
    store, tmp_path, monkeypatch
):
    def run_replay(subdir: str, listing_counts: dict[str, int]) -> dict:
        rows = [
            make_listing(run_date, 30.0, 0.0, key=str(n))
            for run_date, count in listing_counts.items()
            for n in range(count)
        ]
        with Run("replay", store, LENIENT_SETTINGS) as run:
            plans_df = replay_coverage(
                run,
                build_lineage(
                    store.spark,
                    write_landing_tables(tmp_path / subdir, listings=rows),
                    LENIENT_SETTINGS,
                ),
            )
        return collect_by_key(
            plans_df.selectExpr("*", "string(run_date) AS day"),
            "day",
            "action streak promote applied",
        )

    first_weeks = {"2026-10-05": 6, "2026-10-12": 6}
    remaining_commits = iter(range(3))
    original_commit = store.commit
    # Simulate a failure after the second week's snapshot, before its circles are committed.
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            store,
            "commit",
            lambda *args: (next(remaining_commits), original_commit(*args)),
        )
        run_replay("stopped", first_weeks)
    run_replay("again", first_weeks)
    assert run_replay("later", {"2026-10-19": 2, "2026-10-26": 3, "2026-11-02": 3}) == {
        "2026-10-05": ("add", 1, False, True),
        "2026-10-12": ("keep", 2, False, True),
        "2026-10-19": ("keep", 3, False, False),
        "2026-10-26": ("keep", 3, False, True),
        "2026-11-02": ("keep", 4, True, True),
    }


def test_location_is_indexed_once_across_weeks_and_replays(
    store, tmp_path, monkeypatch
):
    indexed_counts = []
    original_reach = neighbours._reach
    monkeypatch.setattr(
        neighbours,
        "_reach",
        lambda *args: indexed_counts.append(args[2]) or original_reach(*args),
    )

    def run_replay(subdir: str, latitudes_by_date: dict[str, list[float]]) -> dict:
        rows = [
            make_listing(run_date, lat, 0.0, key=str(lat))
            for run_date, latitudes in latitudes_by_date.items()
            for lat in latitudes
        ]
        data_dir = write_landing_tables(
            tmp_path / subdir, listings=rows, geo_areas=AREAS[:1]
        )
        with Run("replay", store, LENIENT_SETTINGS) as run:
            plans_df = replay_coverage(
                run, build_lineage(store.spark, data_dir, LENIENT_SETTINGS)
            )
        return collect_by_key(
            plans_df.filter("action = 'add'"), "area_key", "listing_count"
        )

    run_replay("first", {"2026-10-05": [0.0, 30.0, 31.0], "2026-10-12": [0.0, 50.0]})
    # The new location lies between two indexed locations whose radii have since been removed.
    assert run_replay("second", {"2026-10-19": [30.0, 31.0, 30.5, 50.0]}) == {
        "2026-10-05/30.0": 1,
        "2026-10-05/31.0": 1,
        "2026-10-12/50.0": 1,
        "2026-10-19/30.5": 3,
    }
    assert (
        indexed_counts == [3, 1]
        and store.read(NEIGHBOURS_TABLE).filter("address IS NOT NULL").count() == 4
    )
