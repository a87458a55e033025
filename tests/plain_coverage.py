"""Pure-Python reference implementation of the weekly coverage replay, one area and one listing at a time."""

from __future__ import annotations

import math
from itertools import takewhile

import pyarrow.parquet as pq

from tests.expected import run_reference_sql


def reference_coverage_replay(data_dir: str) -> list[dict]:
    areas = [
        {**area, "history": []}
        for area in pq.read_table(f"{data_dir}/geo_areas.parquet").to_pylist()
    ]
    metros = [area for area in areas if area["kind"] == "metro"]
    inventory = sorted(
        run_reference_sql("bookable_inventory", data_dir).to_pylist(),
        key=lambda row: row["arrival"],
    )
    rows = []
    for run in sorted(
        run_reference_sql("inventory_guard", data_dir).to_pylist(),
        key=lambda run: run["run_date"],
    ):
        plan = _build_plan(
            [row for row in inventory if row["run_date"] == run["run_date"]],
            areas,
            metros,
        )
        for row in plan:
            row["history"] = [row["listing_count"], *row["history"]][:12]
            streak = (
                len(list(takewhile(lambda count: count >= 13, row["history"])))
                if row["allowed"]
                else 0
            )
            rows.append({**row, **run, "streak": streak, "promote": streak >= 4})
        if run["applied"]:
            areas = [row for row in plan if row["action"] != "remove"]
    return rows


def _build_plan(
    listings: list[dict], areas: list[dict], metros: list[dict]
) -> list[dict]:
    plan, uncovered = [], listings
    for area in areas:
        is_metro = area["kind"] == "metro"
        allowed_radius = (
            None if is_metro else _clamp_radius(area, area["radius_miles"], metros)
        )
        radius_miles = allowed_radius or area["radius_miles"]
        listing_count = sum(
            _haversine_miles(area, listing) <= radius_miles for listing in listings
        )
        row = {
            **area,
            "allowed": allowed_radius,
            "miles": radius_miles,
            "listing_count": listing_count,
            "action": "keep",
        }
        if is_metro and area["status"] == "ENABLED" and not listing_count:
            row |= {"action": "pause", "status": "PAUSED", "sync_paused": True}
        elif (
            is_metro
            and area["status"] == "PAUSED"
            and area["sync_paused"]
            and listing_count
        ):
            row |= {"action": "enable", "status": "ENABLED", "sync_paused": False}
        elif not is_metro and not (allowed_radius and listing_count):
            row |= {"action": "remove"}
        elif not is_metro and round(area["radius_miles"] - allowed_radius, 6) > 0.5:
            row |= {"action": "trim", "radius_miles": allowed_radius}
        if is_metro or allowed_radius:
            uncovered = [
                listing
                for listing in uncovered
                if _haversine_miles(area, listing) > radius_miles
            ]
        plan.append(row)

    candidates = [
        {**listing, "miles": _clamp_radius(listing, 40, metros)}
        for listing in uncovered
    ]
    cover_sets = {
        index: {
            other_index
            for other_index, other in enumerate(candidates)
            if _haversine_miles(centre, other) <= centre["miles"]
        }
        for index, centre in enumerate(candidates)
    }
    while cover_sets:
        best_index = max(cover_sets, key=lambda index: len(cover_sets[index]))
        centre, covered = candidates[best_index], cover_sets[best_index]
        new_area = {
            "area_key": f"{centre['run_date']}/{centre['listing_key']}",
            "kind": "radius",
            "history": [],
        }
        radius_fields = dict.fromkeys(("radius_miles", "allowed"), centre["miles"])
        plan.append(
            {
                **centre,
                **new_area,
                **radius_fields,
                "action": "add",
                "listing_count": len(covered),
            }
        )
        cover_sets = {
            index: cover_set - covered
            for index, cover_set in cover_sets.items()
            if index not in covered
        }
    return plan


def _clamp_radius(
    centre: dict, requested_radius: float, metros: list[dict]
) -> float | None:
    boundary_distance = min(
        (_haversine_miles(centre, metro) - metro["radius_miles"] for metro in metros),
        default=requested_radius,
    )
    return (
        math.floor(max(10, min(requested_radius, boundary_distance)) * 10 + 0.5 + 1e-9)
        / 10
        if boundary_distance > 0
        else None
    )


def _haversine_miles(point_a: dict, point_b: dict) -> float:
    lat1, lon1, lat2, lon2 = (
        math.radians(point[axis])
        for point in (point_a, point_b)
        for axis in ("latitude", "longitude")
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 3958.8 * math.asin(min(1.0, math.sqrt(haversine)))
