"""The weekly ad-coverage job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.models.coverage import of_newest_run, with_verdicts
from seatledger.operators.ranking import top_n_per_key
from seatledger.operators.relational import union_by_name
from seatledger.plans.warehouse import TableDefinitions, Warehouse, view
from seatledger.run import Run

PLANS_TABLE = "coverage_plans"
HISTORY_TABLE = "coverage_history"

_HISTORY_SCHEMA = (
    "run_date date, area_key string, listing_count bigint, allowed_count bigint"
)


def sync_coverage(
    run: Run, definitions: TableDefinitions, dry_run: bool = False
) -> DataFrame:
    """Build and return the coverage plan for the latest listings run.

    Unless the inventory guard blocks that run or this is a dry run, the plan is written as that date's snapshot
    and the per-circle counts are added to the history, with new radii recorded under their planned keys. The
    history preserves streaks across runs whose listings are no longer available.
    """
    store = run.store
    history = store.read(HISTORY_TABLE, _HISTORY_SCHEMA)

    def merge_counts_with_history(coverage: DataFrame, runs: DataFrame) -> DataFrame:
        historical_counts = history.join(
            coverage, ["run_date", "area_key"], "left_anti"
        ).selectExpr("*", "true AS applied")
        return union_by_name(with_verdicts(coverage, runs), historical_counts)

    model = definitions | {
        "circle_counts": view(
            merge_counts_with_history, "circle_coverage", "coverage_runs"
        )
    }
    table_names = ("coverage_plan", "coverage_runs", "circle_counts")
    plan, runs, counts = Warehouse(run.spark, model, table_names).tables(*table_names)

    guard_result = of_newest_run(runs, runs).first()
    if guard_result is None or not guard_result.applied:
        run.record(
            "coverage.guard",
            "warning",
            message=f"blocked: {guard_result.reason if guard_result else 'no listings'}",
        )
        return plan
    run.record("coverage.guard", "ok", guard_result.inventory)
    if dry_run:
        return plan

    snapshot = store.draft(PLANS_TABLE, plan, partition_by="run_date")
    store.commit(
        store.overwriting_partitions(
            snapshot, emptied=[f"run_date={guard_result.run_date}"]
        )
    )
    published_plan = store.scan(snapshot)
    initial_counts = published_plan.filter("action = 'add'").selectExpr(
        "*", "listing_count AS allowed_count"
    )
    updated_history = (
        union_by_name(counts.filter("applied"), initial_counts)
        .select(*history.columns)
        .distinct()
    )
    recent_history = top_n_per_key(
        updated_history,
        ["area_key"],
        "run_date DESC",
        run.settings.coverage.history_runs,
    )
    store.publish(HISTORY_TABLE, recent_history.drop("place"))
    run.record(f"publish.{PLANS_TABLE}", "ok", published_plan.count())
    return published_plan
