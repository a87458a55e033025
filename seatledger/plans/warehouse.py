"""A DAG of named tables, each built at most once from its upstream dependencies."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import starmap
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from seatledger.runtime import run_concurrently, materialize, configure_session


class SharedInput(str):
    """The name of a table treated as shared because its consumer scans it multiple times."""


class EagerInput(str):
    """The name of a narrow table that is materialized eagerly while its consumer waits for slower inputs."""


@dataclass(frozen=True)
class TableDefinition:
    """A table's build function and the names of its input tables."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    worth_storing: bool
    columns: Mapping[str, frozenset[str]] = field(default_factory=dict)

    def reading(self, **columns: str) -> TableDefinition:
        """Return a copy that prunes these inputs to the listed columns, so that no others need to be materialized."""
        return replace(
            self,
            columns={
                source: frozenset(names.split()) for source, names in columns.items()
            },
        )


TableDefinitions = dict[str, TableDefinition]


def table(build: Callable[..., DataFrame], *inputs: str, **options) -> TableDefinition:
    """Define a table that is materialized if shared, and otherwise inlined into its only consumer's plan."""
    return TableDefinition(partial(build, **options), inputs, worth_storing=True)


def view(build: Callable[..., DataFrame], *inputs: str, **options) -> TableDefinition:
    """Define a table that is cheaper to recompute than to materialize, such as a scan or a filter."""
    return TableDefinition(partial(build, **options), inputs, worth_storing=False)


class TableBuildFailed(RuntimeError):
    """Raised when a table fails to build; the failure propagates to all downstream tables."""

    def __init__(self, name: str, cause: Exception):
        super().__init__(f"{name} could not be built: {cause}")
        self.name = name
        self.__cause__ = cause


class Warehouse:
    """Builds only the ``targets`` and their upstream dependencies, on demand.

    Spark recomputes a DataFrame on every use, so shared tables are materialized in the scratch directory. If all
    consumers of a shared table declare their columns, only those columns are computed and written.
    """

    def __init__(
        self, spark: SparkSession, lineage: TableDefinitions, targets: Collection[str]
    ):
        self.spark = configure_session(spark)
        self._lineage = lineage
        definitions = [lineage[name] for name in get_upstream_tables(lineage, targets)]
        refs = [
            *targets,
            *(source for definition in definitions for source in definition.inputs),
        ]
        self._columns = {
            name: columns
            for name, columns in get_required_columns(definitions).items()
            if name not in targets
        }
        self._shared = {
            name
            for name in refs
            if isinstance(name, SharedInput | EagerInput) or refs.count(name) > 1
        }
        self._outcomes: dict[str, DataFrame | TableBuildFailed] = {}
        self._locks = {name: Lock() for name in lineage}

    @property
    def failures(self) -> dict[str, TableBuildFailed]:
        """Build errors by table name, excluding tables that failed only because of an upstream failure."""
        return {
            result.name: result
            for result in self._outcomes.values()
            if isinstance(result, TableBuildFailed)
        }

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, building any missing ones concurrently."""
        run_concurrently(
            self.spark,
            self._settle,
            [name for name in names if name not in self._outcomes],
        )
        results = [self._outcomes[name] for name in names]
        for result in results:
            if isinstance(result, TableBuildFailed):
                raise result
        return results

    def _settle(self, name: str) -> None:
        with self._locks[name]:
            if name in self._outcomes:
                return
            try:
                self._outcomes[name] = self._build(name)
            except TableBuildFailed as upstream_failure:
                self._outcomes[name] = upstream_failure
            except Exception as error:
                self._outcomes[name] = TableBuildFailed(name, error)

    def _build(self, name: str) -> DataFrame:
        definition = self._lineage[name]
        inputs = zip(
            self.tables(*definition.inputs),
            map(definition.columns.get, definition.inputs),
        )
        rows = _prune_columns(
            definition.build(*starmap(_prune_columns, inputs)), self._columns.get(name)
        )
        return (
            materialize(rows, name)
            if definition.worth_storing and name in self._shared
            else rows
        )


def _prune_columns(rows: DataFrame, columns: frozenset[str] | None) -> DataFrame:
    return rows if columns is None else rows.selectExpr(*sorted(columns))


def get_required_columns(
    consumers: Collection[TableDefinition],
) -> dict[str, frozenset[str]]:
    """Return the union of the consumers' required columns per table, omitting tables that any of them reads in full."""
    unpruned = {
        source
        for consumer in consumers
        for source in consumer.inputs
        if source not in consumer.columns
    }
    columns: dict[str, frozenset[str]] = {}
    for consumer in consumers:
        for source in set(consumer.inputs) - unpruned:
            columns[source] = (
                columns.get(source, frozenset()) | consumer.columns[source]
            )
    return columns


def get_upstream_tables(lineage: TableDefinitions, names: Iterable[str]) -> set[str]:
    """Return the names of these tables and all their transitive dependencies."""
    visited = set(names)
    while (
        unvisited := {source for name in visited for source in lineage[name].inputs}
        - visited
    ):
        visited |= unvisited
    return visited
