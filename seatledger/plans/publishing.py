"""Write-audit-publish: a table is committed and used downstream only after its blocking checks pass."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from seatledger.audits.rules import repeated_keys
from seatledger.functions.sql import literal
from seatledger.plans.lineage import redirect_to_published, build_lineage
from seatledger.plans.publications import PublishSpec, build_publish_specs
from seatledger.plans.warehouse import (
    TableDefinition,
    TableDefinitions,
    TableBuildFailed,
    Warehouse,
    get_required_columns,
    view,
)
from seatledger.run import Run
from seatledger.runtime import run_concurrently
from seatledger.settings import DEFAULTS, Settings
from seatledger.sources.store import TableStore, TableVersion


class AuditFailed(RuntimeError):
    """Raised when a blocking check finds violations."""


def publish(
    spark: SparkSession, data_dir: str, name: str, *extra_names: str
) -> DataFrame:
    """Publish the given tables with ``publish_all`` and return only the first."""
    return publish_all(spark, data_dir, name, *extra_names)[0]


def publish_all(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> list[DataFrame]:
    """Build tables directly from the landed data, audit and publish them, and read them back from storage."""
    with Run(names[0], TableStore(spark, store_dir), settings) as run:
        warehouse = publish_tables(
            run,
            build_lineage(spark, data_dir, settings),
            select_publish_specs(settings, names),
        )
    return warehouse.tables(*names)


def select_publish_specs(
    settings: Settings, names: Iterable[str]
) -> dict[str, PublishSpec]:
    """Return each table's publish spec. Tables without one, such as reports, are written with no checks."""
    specs = build_publish_specs(settings)
    return {name: specs.get(name, PublishSpec()) for name in names}


def define_published_reads(store: TableStore, names: Iterable[str]) -> TableDefinitions:
    """Return definitions that read the given tables from the store instead of building them."""
    return {name: view(partial(store.read, name)) for name in names}


def publish_tables(
    run: Run,
    definitions: TableDefinitions,
    specs: Mapping[str, PublishSpec],
    checks: Mapping[str, TableDefinition] | None = None,
) -> Warehouse:
    """Publish tables in dependency order and log the outcome of each.

    A failed table and its downstream tables keep their previous contents; all others are still published.
    ``checks`` are not tied to a single table: each is named ``subject.check`` and returns the rows that violate it.
    """
    steps = {
        name: _with_write_audit_publish(run, name, definitions[name], spec)
        for name, spec in specs.items()
    }
    steps |= {
        name: _with_audit(run, name, check) for name, check in (checks or {}).items()
    }
    warehouse = Warehouse(
        run.spark, redirect_to_published(definitions | steps, set(specs)), steps
    )

    def get_step_name(name: str) -> str:
        return f"{'publish' if name in specs else 'audit' if name in steps else 'build'}.{name}"

    def try_build(name: str) -> None:
        try:
            warehouse.tables(name)
        except TableBuildFailed as failure:
            if failure.name != name:
                run.record(
                    get_step_name(name), "held_back", message=f"it reads {failure.name}"
                )

    run_concurrently(run.spark, try_build, steps)
    for name, failure in warehouse.failures.items():
        run.record_failure(get_step_name(name), failure.__cause__)
    return warehouse


def audit(run: Run, check_name: str, violations_df: DataFrame) -> bool:
    """Log a check's result and write its violations under ``findings``. Return False if a blocking check failed."""
    step = f"audit.{check_name}"
    findings_dir = run.store.qualified(f"findings/{check_name}")
    folder = run.store.folder
    findings_df = violations_df.selectExpr("*", f"{literal(run.run_id)} AS run_id")
    findings_df.write.mode("append").partitionBy("run_id").parquet(
        folder.path(findings_dir)
    )
    if not folder.exists(f"{findings_dir}/run_id={run.run_id}"):
        run.record(step, "ok", 0)
        return True
    path = folder.path(f"{findings_dir}/run_id={run.run_id}")
    violation_count = run.spark.read.schema(violations_df.schema).parquet(path).count()
    is_blocking = not run.settings.blocking_checks.isdisjoint(
        {check_name, check_name.partition(".")[2]}
    )
    run.record(
        step, "failed" if is_blocking else "warning", violation_count, f"see {path}"
    )
    return not is_blocking


def _with_write_audit_publish(
    run: Run, name: str, definition: TableDefinition, spec: PublishSpec
) -> TableDefinition:
    """Wrap a definition to write, audit and commit its table, and pass the written rows downstream."""
    checks = dict(spec.checks)
    if spec.key:
        checks["unique_key"] = view(repeated_keys, keys=spec.key)

    def write_draft(df: DataFrame) -> tuple[Callable[[], TableVersion], DataFrame]:
        version = spec.complete(
            run.store.draft(name, df, spec.partition_by, spec.sort_by)
        )
        return lambda: version, run.store.scan(version)

    def build(*dfs: DataFrame) -> DataFrame:
        inputs = iter(dfs)
        df = definition.build(*islice(inputs, len(definition.inputs)))
        finalize, written_df = (spec.write or write_draft)(df)
        audits = [
            partial(
                audit,
                run,
                f"{name}.{check_name}",
                check.build(written_df, *islice(inputs, len(check.inputs))),
            )
            for check_name, check in checks.items()
        ]
        version, row_count, *audit_results = run_concurrently(
            run.spark, lambda task: task(), [finalize, written_df.count, *audits]
        )
        if not all(audit_results):
            raise AuditFailed(f"{name} failed a blocking check")
        run.store.commit(version)
        run.record(f"publish.{name}", "ok", row_count)
        return written_df

    step = view(
        build,
        *definition.inputs,
        *(source for check in checks.values() for source in check.inputs),
    )
    return replace(step, columns=get_required_columns([definition, *checks.values()]))


def _with_audit(
    run: Run, check_name: str, definition: TableDefinition
) -> TableDefinition:
    def build(*dfs: DataFrame) -> DataFrame:
        violations_df = definition.build(*dfs)
        audit(run, check_name, violations_df)
        return violations_df

    return view(build, *definition.inputs)
