"""Ad coverage planning: evaluate metro campaigns and radius targets against bookable class inventory.

Runs are keyed by date, so DataFrames with one row per run have at most one row per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from seatledger.functions.amounts import round_amount
from seatledger.functions.sql import first_matching_label, literal
from seatledger.functions.text import strip
from seatledger.operators.cover import greedy_cover_from_index
from seatledger.operators.neighbours import NeighbourIndex, index_neighbours
from seatledger.operators.relational import aggregate, join_skewed, union_by_name
from seatledger.operators.spatial import (
    DISTANCE_MILES,
    join_within_radius,
    filter_outside_circles,
    with_edge_distance,
)
from seatledger.runtime import materialize
from seatledger.settings import DEFAULTS, Settings

_LOCATION_COLUMNS = ["latitude", "longitude"]
_CENTRE_COLUMNS = ("latitude AS centre_latitude", "longitude AS centre_longitude")
_FIRST_LISTING_AGGS = (
    "min(arrival) AS arrival",
    "min_by(listing_key, arrival) AS listing_key",
)
# Select the city with the most listings, breaking ties by earliest fetch. Expects one row per city in each group.
_TOP_CITY = "min_by(struct(city, state), struct(-listings, arrival)) AS top"


def bookable_inventory(listings: DataFrame) -> DataFrame:
    """Filter to listings with available seats and coordinates, then deduplicate by run and listing key.

    Attributes come from the latest remaining fetch, and ``arrival`` is the earliest remaining fetch ID.
    """
    bookable = listings.filter(
        "is_sold_out IS NOT TRUE AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    latest_listings = aggregate(
        bookable,
        ["run_date", "listing_key"],
        "max_by(struct(latitude, longitude, city, state), fetch_id) AS last",
        "min(fetch_id) AS arrival",
    )
    return latest_listings.selectExpr(
        "run_date",
        "listing_key",
        "last.latitude",
        "last.longitude",
        *(
            f"coalesce({strip(f'last.{name}')}, '') AS {name}"
            for name in ("city", "state")
        ),
        "arrival",
    )


def guard_runs(
    listings: DataFrame,
    inventory: DataFrame,
    settings: Settings = DEFAULTS,
    initial_baseline: int | None = None,
) -> DataFrame:
    """Validate each run's inventory count, since a broken feed looks like an empty catalog and would disable all ads.

    Each run is compared with the last applied run, so the counts are folded in date order.
    ``initial_baseline`` is the inventory count of the last run applied before these listings.
    """
    config = settings.coverage

    def failure_reason_expr(count: str, baseline: str) -> str:
        below_minimum = f"{count} < {config.min_inventory}"
        exceeds_max_drop = (
            f"{count} < {baseline} * {literal(1 - config.max_inventory_drop)}"
        )
        return first_matching_label(
            {"too_few": below_minimum, "dropped": exceeds_max_drop}
        )

    counts = aggregate(inventory, ["run_date"], "count(*) AS inventory")
    runs = (
        listings.select("run_date")
        .distinct()
        .join(counts, "run_date", "left")
        .fillna({"inventory": 0})
    )
    last_baseline = "element_at(seen, -1)"
    baselines = f"""aggregate(runs, array(CAST({"NULL" if initial_baseline is None else initial_baseline} AS BIGINT)),
        (seen, run) -> array_append(seen, IF({failure_reason_expr("run.inventory", last_baseline)} IS NULL, run.inventory, {last_baseline})))"""
    return (
        aggregate(
            runs, [], "sort_array(collect_list(struct(run_date, inventory))) AS runs"
        )
        .selectExpr(
            f"inline(arrays_zip(runs, slice({baselines}, 1, size(runs)))) AS (run, previous_inventory)"
        )
        .selectExpr(
            "run.*",
            "previous_inventory",
            f"{failure_reason_expr('run.inventory', 'previous_inventory')} AS reason",
        )
        .selectExpr("* EXCEPT (reason)", "reason IS NULL AS applied", "reason")
    )


def _clamp_radius_miles(requested_miles: str, settings: Settings) -> str:
    return round_amount(
        f"greatest(least({requested_miles}, gap_miles), {literal(settings.coverage.min_radius_miles)})",
        1,
    )


def sized_areas(
    geo_areas: DataFrame, metros: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all areas, adding ``allowed_miles`` to radius targets to limit overlap with metro campaigns.

    ``allowed_miles`` is null for radius targets centred inside a metro and for all other area kinds.
    """
    areas = geo_areas.drop("area_name", "campaign_prefixes")
    radii = with_edge_distance(areas.filter("kind = 'radius'"), metros)
    radii = radii.selectExpr(
        "* EXCEPT (gap_miles)", "coalesce(gap_miles, radius_miles) AS gap_miles"
    )
    allowed_miles_expr = f"IF(gap_miles > 0, {_clamp_radius_miles('radius_miles', settings)}, NULL) AS allowed_miles"
    return union_by_name(
        radii.selectExpr("*", allowed_miles_expr), areas.filter("kind != 'radius'")
    )


def circle_coverage(
    inventory: DataFrame, areas: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count listings within the configured and allowed radii and find the most common city, per run and area."""
    locations = aggregate(
        inventory,
        ["run_date", "latitude", "longitude", "city", "state"],
        "count(*) AS n",
        "min(arrival) AS arrival",
    )
    circles = areas.selectExpr(
        "area_key", *_CENTRE_COLUMNS, "radius_miles", "allowed_miles"
    )
    matched_locations = join_within_radius(
        locations, circles, reach="greatest(radius_miles, allowed_miles)"
    )
    city_counts = aggregate(
        matched_locations.selectExpr("*", f"{DISTANCE_MILES} AS miles"),
        ["run_date", "area_key", "city", "state"],
        "sum(IF(miles <= radius_miles, n, 0)) AS listings",
        "min(IF(miles <= radius_miles, arrival, NULL)) AS arrival",
        "sum(IF(miles <= allowed_miles, n, 0)) AS allowed",
    )
    area_counts = aggregate(
        city_counts,
        ["run_date", "area_key"],
        "sum(listings) AS inside",
        "sum(allowed) AS allowed",
        _TOP_CITY,
    )
    run_dates = listings.selectExpr("collect_set(run_date)").scalar()
    area_date_spine = areas.withColumn("dates", run_dates).selectExpr(
        "area_key", "allowed_miles", "explode(dates) AS run_date"
    )
    return area_date_spine.join(
        area_counts, ["run_date", "area_key"], "left"
    ).selectExpr(
        "run_date",
        "area_key",
        "coalesce(inside, 0) AS listing_count",
        "IF(inside > 0, concat(top.city, ', ', top.state), NULL) AS top_city",
        "IF(allowed_miles IS NULL, NULL, coalesce(allowed, 0)) AS allowed_count",
    )


def uncovered_listings(inventory: DataFrame, areas: DataFrame) -> DataFrame:
    """Return listings outside every metro (including paused ones) and every radius target's ``allowed_miles``."""
    circles = areas.selectExpr(
        *_CENTRE_COLUMNS,
        "IF(kind = 'metro', radius_miles, allowed_miles) AS radius_miles",
    )
    return filter_outside_circles(inventory, circles)


def of_newest_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter ``rows`` to the latest ``run_date`` in ``runs``."""
    return rows.filter(rows.run_date == runs.selectExpr("max(run_date)").scalar())


def index_locations(
    locations: DataFrame,
    metros: DataFrame,
    settings: Settings = DEFAULTS,
    existing_index: NeighbourIndex | None = None,
) -> NeighbourIndex:
    """Build a spatial index of each location's candidate radius (``miles``) and the neighbours within it.

    If given, ``existing_index`` is extended with new locations. It must use the same metros and settings.
    """
    max_radius = settings.coverage.max_radius_miles
    new_locations = locations.select(*_LOCATION_COLUMNS).distinct()
    if existing_index:
        new_locations = new_locations.join(
            existing_index.spots, _LOCATION_COLUMNS, "left_anti"
        )
    miles_expr = f"{_clamp_radius_miles(literal(max_radius), settings)} AS miles"
    return index_neighbours(
        with_edge_distance(new_locations, metros, max_radius).selectExpr(
            *_LOCATION_COLUMNS, miles_expr
        ),
        max_radius,
        existing_index,
    )


def new_radii(
    uncovered: DataFrame, metros: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select new radius targets for a single run's uncovered listings using greedy set cover.

    Each target is centred on a listing and labelled with its most common city.
    """
    location_counts = materialize(
        aggregate(
            uncovered,
            [*_LOCATION_COLUMNS, "city", "state"],
            "count(*) AS listings",
            *_FIRST_LISTING_AGGS,
        ),
        "places",
    )
    index = index_locations(location_counts, metros, settings)
    candidates = _deduplicate_locations(
        aggregate(
            location_counts,
            _LOCATION_COLUMNS,
            "sum(listings) AS listings",
            *_FIRST_LISTING_AGGS,
        ),
        index,
    )
    assignments = greedy_cover_from_index(candidates, index).join(
        candidates.select("spot", *_LOCATION_COLUMNS), "spot"
    )
    city_counts = aggregate(
        join_skewed(location_counts, assignments, _LOCATION_COLUMNS, "inner"),
        ["centre", "city", "state"],
        "sum(listings) AS listings",
        "min(arrival) AS arrival",
    )
    circles = aggregate(
        city_counts, ["centre AS spot"], "sum(listings) AS listing_count", _TOP_CITY
    ).join(candidates, "spot")
    return circles.selectExpr(
        "centre_key", *_LOCATION_COLUMNS, "miles", "listing_count", "top.*"
    )


def _deduplicate_locations(locations: DataFrame, index: NeighbourIndex) -> DataFrame:
    """Represent each location by its first-fetched listing, since listings at one location share their neighbours."""
    weighted_locations = locations.selectExpr(
        *_LOCATION_COLUMNS,
        "arrival AS spot",
        "listing_key AS centre_key",
        "listings AS weight",
    )
    return materialize(
        weighted_locations.join(
            index.spots.select(*_LOCATION_COLUMNS, "miles", "address"),
            _LOCATION_COLUMNS,
        ),
        "uncovered_spots",
    )


def aggregate_run_locations(inventory: DataFrame) -> DataFrame:
    """Count listings per run and location, keeping the first-fetched listing's ``arrival`` and ``listing_key``."""
    return aggregate(
        inventory,
        ["run_date", *_LOCATION_COLUMNS],
        "count(*) AS listings",
        *_FIRST_LISTING_AGGS,
    )


def with_verdicts(coverage: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each run's ``applied`` flag to the coverage counts."""
    return join_skewed(coverage, runs.select("run_date", "applied"), "run_date")


def promotion_streaks(counts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count consecutive runs that meet the metro promotion threshold, per run and radius target.

    Runs that failed validation are not recorded, so they neither extend nor reset a later streak.
    """
    config = settings.coverage
    meets_threshold = f"allowed_count >= {config.promote_at_listings}"
    prior_runs_window = "OVER (PARTITION BY area_key ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        counts.filter("allowed_count IS NOT NULL")
        .selectExpr("*", f"count_if(applied) {prior_runs_window} AS recorded")
        .selectExpr(
            "*",
            f"max(IF(applied AND NOT {meets_threshold}, recorded + 1, NULL)) {prior_runs_window} AS last_quiet",
        )
        .selectExpr(
            "run_date",
            "area_key",
            "allowed_count",
            f"IF({meets_threshold}, least(recorded - coalesce(last_quiet, 0) + 1, {config.history_runs}), 0) AS streak",
            f"streak >= {config.promote_after_runs} AS promote",
        )
    )


def plan_actions(
    runs: DataFrame,
    areas: DataFrame,
    coverage: DataFrame,
    streaks: DataFrame,
    added: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the targeting actions for the latest run. Manually paused metros are never re-enabled."""
    action_conditions = _change_conditions(settings) | {"promote": "promote"}
    action_exprs = ", ".join(
        f"IF({condition}, '{action}', NULL)"
        for action, condition in action_conditions.items()
    )
    latest_coverage = (
        of_newest_run(coverage, runs)
        .join(
            streaks.select("run_date", "area_key", "promote"),
            ["run_date", "area_key"],
            "left",
        )
        .join(areas, "area_key")
    )
    changes = latest_coverage.selectExpr(
        f"explode(array_compact(array({action_exprs}))) AS action",
        "area_key",
        "latitude",
        "longitude",
        "coalesce(allowed_miles, radius_miles) AS miles",
        "coalesce(allowed_count, listing_count) AS listing_count",
        "top_city",
    )
    additions = added.selectExpr(
        "'add' AS action",
        "centre_key AS area_key",
        "* EXCEPT (centre_key, city, state)",
        "concat(city, ', ', state) AS top_city",
    )
    latest_run_status = runs.selectExpr("max(struct(run_date, applied))").scalar()
    return (
        union_by_name(changes, additions)
        .withColumn("run", latest_run_status)
        .selectExpr("* EXCEPT (run)", "run.*")
    )


def _change_conditions(settings: Settings) -> dict[str, str]:
    """Map actions to mutually exclusive SQL predicates over an area and its listing counts."""
    exceeds_trim_tolerance = f"{round_amount('radius_miles - allowed_miles')} > {literal(settings.coverage.trim_tolerance_miles)}"
    return {
        "pause": "kind = 'metro' AND status = 'ENABLED' AND listing_count = 0",
        "enable": "kind = 'metro' AND status = 'PAUSED' AND sync_paused AND listing_count > 0",
        "remove": "kind = 'radius' AND coalesce(allowed_count, 0) = 0",
        "trim": f"allowed_count > 0 AND {exceeds_trim_tolerance}",
    }


def plan_coverage_changes(
    run_date: date,
    locations: DataFrame,
    areas: DataFrame,
    index: NeighbourIndex,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Plan one run's changes to ``areas``, the output of ``sized_areas`` with a ``history`` of listing counts.

    Each existing area and new radius target gets an ``action``, listing count, updated history and streak.
    Metro boundaries are static, so ``allowed_miles`` is not recomputed. ``locations`` is the run's output from
    ``aggregate_run_locations``, and ``index`` must contain all of those locations that are outside every metro.
    """
    config = settings.coverage
    areas_with_miles = areas.selectExpr(
        "*", "coalesce(allowed_miles, radius_miles) AS miles"
    )
    circles = areas_with_miles.selectExpr(
        "area_key", *_CENTRE_COLUMNS, "miles AS radius_miles", "kind", "allowed_miles"
    )
    matched_locations = materialize(
        join_within_radius(locations.select(*_LOCATION_COLUMNS, "listings"), circles),
        "covered_locations",
    )
    area_counts = areas_with_miles.join(
        aggregate(matched_locations, ["area_key"], "sum(listings) AS listing_count"),
        "area_key",
        "left",
    )
    existing_areas = area_counts.fillna({"listing_count": 0}).selectExpr(
        "*",
        "IF(allowed_miles IS NULL, NULL, listing_count) AS allowed_count",
        f"{first_matching_label(_change_conditions(settings), 'keep')} AS action",
    )
    covered = matched_locations.filter("kind = 'metro' OR allowed_miles IS NOT NULL")
    candidates = _deduplicate_locations(
        locations.join(covered, _LOCATION_COLUMNS, "left_anti"), index
    )
    assignments = greedy_cover_from_index(candidates, index).join(
        candidates.select("spot", "weight"), "spot"
    )
    radii = aggregate(
        assignments, ["centre AS spot"], "sum(weight) AS listing_count"
    ).join(candidates, "spot")
    new_areas = radii.selectExpr(
        f"concat('{run_date}/', centre_key) AS area_key",
        "'radius' AS kind",
        *_LOCATION_COLUMNS,
        "listing_count",
        "miles",
        "miles AS radius_miles",
        "miles AS allowed_miles",
        "'add' AS action",
    )
    # History is ordered from newest to oldest.
    history_expr = f"slice(array_prepend(coalesce(history, array()), listing_count), 1, {config.history_runs})"
    first_below_threshold = f"array_position(transform(history, n -> n >= {config.promote_at_listings}), false)"
    return (
        union_by_name(existing_areas.drop("allowed_count"), new_areas)
        .selectExpr(
            "* EXCEPT (history)",
            f"{history_expr} AS history",
            f"{literal(run_date)} AS run_date",
        )
        .selectExpr(
            "*",
            f"IF(allowed_miles IS NULL, 0, coalesce(nullif({first_below_threshold}, 0) - 1, size(history))) AS streak",
            f"streak >= {config.promote_after_runs} AS promote",
        )
    )


def apply_coverage_plan(plan: DataFrame) -> DataFrame:
    """Apply a plan from ``plan_coverage_changes`` and return the updated areas."""
    return plan.filter("action != 'remove'").selectExpr(
        "area_key",
        "kind",
        "latitude",
        "longitude",
        "IF(action = 'trim', miles, radius_miles) AS radius_miles",
        "allowed_miles",
        "CASE action WHEN 'pause' THEN 'PAUSED' WHEN 'enable' THEN 'ENABLED' ELSE status END AS status",
        "CASE action WHEN 'pause' THEN true WHEN 'enable' THEN false ELSE sync_paused END AS sync_paused",
        "history",
    )
