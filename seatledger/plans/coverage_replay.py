"""Replay weekly ad-coverage runs, applying each accepted plan to the stored circles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.models import coverage, places
from seatledger.operators.neighbours import NeighbourIndex
from seatledger.operators.relational import create_local_table, union_by_name
from seatledger.operators.spatial import filter_outside_circles
from seatledger.plans.warehouse import TableDefinitions, Warehouse
from seatledger.run import Run
from seatledger.runtime import materialize, releasing_scratch, new_scoped_scratch_path
from seatledger.sources.store import TableStore

NEIGHBOURS_TABLE = "coverage_neighbours"
CIRCLES_TABLE = "coverage_circles"
APPLIED_PLANS_TABLE = "coverage_applied_plans"

_RESULT_SCHEMA = """
    run_date date, area_key string, action string, latitude double, longitude double, miles double,
    listing_count bigint, streak bigint, promote boolean, applied boolean"""


def replay_coverage(run: Run, definitions: TableDefinitions) -> DataFrame:
    """Plan each listings run after the last applied one, oldest first, and apply those that pass the inventory guard.

    The circles are initialized from the ingested areas. An applied run first writes its plan as that date's
    snapshot, then atomically commits the circles, their states and count histories, and the run's date and
    inventory. After an interruption the job therefore rewrites at most one snapshot and never applies a run
    twice. A blocked run persists nothing.

    Classes recur at the same venues, so the geometry for new radii is computed once per location and persisted
    for later calls. Each weekly run then only applies weights to its own locations.

    Returns all applied plans, plus the plans of runs blocked during this call.
    """
    spark, store = run.spark, run.store
    table_names = ("listings", "sized_areas")
    listings, areas = Warehouse(spark, definitions, table_names).tables(*table_names)
    if current_version := store.current(CIRCLES_TABLE):
        circles = store.scan(current_version)
        listings = listings.filter(f"run_date > '{current_version.label['run_date']}'")
    else:
        circles = materialize(
            areas.drop("gap_miles").selectExpr("*", "array_repeat(0L, 0) AS history"),
            "circles",
        )
    inventory = materialize(coverage.bookable_inventory(listings), "inventory")
    guard_results = coverage.guard_runs(
        listings,
        inventory,
        run.settings,
        current_version and current_version.label["inventory"],
    ).collect()
    # Sort by date so that each run reads only its own row groups.
    locations = materialize(
        coverage.aggregate_run_locations(inventory).sortWithinPartitions("run_date"),
        "locations",
    )
    any_applied = any(guard_result.applied for guard_result in guard_results)
    index = _update_neighbour_index(
        run, locations, places.metro_circles(circles), keep=any_applied
    )

    blocked_path = new_scoped_scratch_path(spark, "blocked_plans")
    empty_df = create_local_table(spark, [], _RESULT_SCHEMA)
    empty_df.write.parquet(blocked_path)
    for guard_result in sorted(guard_results):
        run_date = guard_result.run_date
        with releasing_scratch(spark):
            plan = coverage.plan_coverage_changes(
                run_date,
                locations.filter(f"run_date = '{run_date}'"),
                circles,
                index,
                run.settings,
            )
            plan = plan.selectExpr("*", f"{guard_result.applied} AS applied")
            if not guard_result.applied:
                plan.write.mode("append").parquet(blocked_path)
                run.record(
                    f"coverage.{run_date}",
                    "warning",
                    guard_result.inventory,
                    f"blocked: {guard_result.reason}",
                )
                continue
            snapshot = store.draft(APPLIED_PLANS_TABLE, plan, partition_by="run_date")
        store.commit(
            store.overwriting_partitions(snapshot, emptied=[f"run_date={run_date}"])
        )
        circles_version = store.draft(
            CIRCLES_TABLE, coverage.apply_coverage_plan(store.scan(snapshot))
        )
        store.commit(
            circles_version,
            {"run_date": run_date.isoformat(), "inventory": guard_result.inventory},
        )
        run.record(f"coverage.{run_date}", "ok", guard_result.inventory)
        circles = store.scan(circles_version)
    plans = union_by_name(
        store.read(APPLIED_PLANS_TABLE, _RESULT_SCHEMA),
        spark.read.schema(_RESULT_SCHEMA).parquet(blocked_path),
    )
    return plans.select(empty_df.columns)


def _update_neighbour_index(
    run: Run, locations: DataFrame, metros: DataFrame, keep: bool
) -> NeighbourIndex:
    """Extend the stored index with all candidate radius centres, persisting it if ``keep`` is set.

    The index is rebuilt if the metros or radius limits have changed.
    """
    store, config = run.store, run.settings.coverage
    [metros_hash] = metros.selectExpr("bit_xor(xxhash64(*))").first()
    fingerprint = [metros_hash, config.min_radius_miles, config.max_radius_miles]
    stored_index = _load_stored_index(store, fingerprint)
    index = coverage.index_locations(
        filter_outside_circles(locations, metros), metros, run.settings, stored_index
    )
    if keep and index is not stored_index:
        draft = store.draft(NEIGHBOURS_TABLE, index.newest_rows())
        label = {
            "basis": fingerprint,
            "levels": index.levels,
            "generations": index.generations,
        }
        store.commit(store.appending(draft) if index.generations > 1 else draft, label)
        run.record(
            f"publish.{NEIGHBOURS_TABLE}",
            "ok",
            store.scan(draft).filter("address IS NOT NULL").count(),
        )
    return index


def _load_stored_index(store: TableStore, fingerprint: list) -> NeighbourIndex | None:
    version = store.current(NEIGHBOURS_TABLE)
    if version is None or version.label["basis"] != fingerprint:
        return None
    return NeighbourIndex.from_rows(
        store.scan(version), version.label["levels"], version.label["generations"]
    )
