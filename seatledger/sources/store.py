"""Versioned Parquet tables with atomic commits.

Every write goes to a new ``version=`` directory, and a small numbered commit file then lists the directories
that make up the table. This supports write-audit-publish, lets a job read the table it is updating, and leaves
the previous version intact if a write is interrupted. The store never deletes data; it lists expired
directories for external cleanup. Each table must have only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatledger.files import StorageFolder
from seatledger.operators.relational import create_local_table
from seatledger.runtime import configure_session, new_scratch_path


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot; ``label`` holds commit metadata from the writer, such as a batch number."""

    table: str
    schema: str
    folders: tuple[str, ...]
    label: dict | None = None


class TableStore:
    """Manage the tables under ``root``, which defaults to a new scratch directory.

    An optional namespace prefixes table names to isolate trial runs from production tables.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, namespace: str = ""
    ):
        self.spark = configure_session(spark)
        self.folder = StorageFolder(spark, root or new_scratch_path(spark, "store"))
        self._prefix = f"{namespace}_" if namespace else ""

    def qualified(self, name: str) -> str:
        return self._prefix + name

    def path(self, name: str) -> str:
        return self.folder.path(self.qualified(name))

    def current(self, table: str) -> TableVersion | None:
        """Return the latest committed version, or None if the table was never published."""
        commit_count = self._commit_count(table)
        return self._committed(table, commit_count - 1) if commit_count else None

    def read(
        self, table: str, fallback_schema: str | StructType | None = None
    ) -> DataFrame:
        """Read the current version. If ``fallback_schema`` is given, an unpublished table reads as empty."""
        version = self.current(table)
        if version is not None:
            return self.scan(version)
        if fallback_schema is None:
            raise FileNotFoundError(f"no table is published at {self.path(table)}")
        return create_local_table(self.spark, [], fallback_schema)

    def scan(self, version: TableVersion) -> DataFrame:
        """Read a specific version, whether or not it is committed."""
        schema = StructType.fromJson(json.loads(version.schema))
        if not version.folders:
            return create_local_table(self.spark, [], schema)
        base_path = self.path(version.table)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in version.folders)
        ).selectExpr(*schema.names)

    def draft(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> TableVersion:
        """Write ``df`` as a draft version that is invisible to readers until committed."""
        version_dir = f"version=v{uuid4().hex}"
        partition_cols = [partition_by] if partition_by else []
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        if sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *sort_by)
        output_df.write.partitionBy(*partition_cols).parquet(
            f"{self.path(table)}/{version_dir}"
        )
        if not partition_by:
            return TableVersion(table, df.schema.json(), (version_dir,))
        partitions = self.folder.children(f"{self.qualified(table)}/{version_dir}")
        return TableVersion(
            table,
            df.schema.json(),
            tuple(f"{version_dir}/{partition}" for partition in partitions),
        )

    def appending(
        self,
        draft: TableVersion,
        max_folders: int = 64,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> TableVersion:
        """Return a version that appends an unpartitioned draft to the published data.

        Above ``max_folders``, the newer directories are compacted into one using ``merge``. An older directory is
        skipped while it is larger than all later ones combined, so a row is rewritten only as often as its
        directory doubles in size.
        """
        folders = self._published_folders(draft.table) + draft.folders
        if len(folders) <= max_folders:
            return replace(draft, folders=folders)
        sizes = [
            self.folder.size(f"{self.qualified(draft.table)}/{folder}")
            for folder in folders
        ]
        compact_from = next(
            i
            for i, size in enumerate(sizes)
            if size <= sum(sizes[i + 1 :]) or i == max_folders - 1
        )
        compacted = self.draft(
            draft.table,
            merge(self.scan(replace(draft, folders=folders[compact_from:]))),
        )
        return replace(compacted, folders=folders[:compact_from] + compacted.folders)

    def overwriting_partitions(
        self, draft: TableVersion, emptied: Iterable[str] = ()
    ) -> TableVersion:
        """Return a version that applies the draft as a dynamic partition overwrite.

        Published partitions listed in ``emptied``, as ``column=value``, are dropped.
        """
        overwritten = {_parse_partition(folder) for folder in draft.folders}.union(
            emptied
        )
        retained = tuple(
            folder
            for folder in self._published_folders(draft.table)
            if _parse_partition(folder) not in overwritten
        )
        return replace(draft, folders=retained + draft.folders)

    def commit(self, version: TableVersion, label: dict | None = None) -> None:
        manifest = asdict(version if label is None else replace(version, label=label))
        self.folder.create_text(
            self._commit_file(version.table, self._commit_count(version.table)),
            json.dumps(manifest),
        )

    def publish(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        version = self.draft(table, df, partition_by, sort_by)
        self.commit(version)
        return self.scan(version)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table. Existing data is rewritten only during compaction."""
        self.commit(self.appending(self.draft(table, df)))

    def tables(self) -> list[str]:
        """List the names of the published tables."""
        names = (
            name.removeprefix(self._prefix)
            for name in self.folder.children("")
            if name.startswith(self._prefix)
        )
        return [name for name in names if self._commit_count(name)]

    def expired(self, retained_versions: int) -> list[str]:
        """List paths that no table's retained versions reference. This includes drafts, so call only between runs."""
        return [
            path
            for table in self.tables()
            for path in self.superseded(table, retained_versions)
        ]

    def superseded(self, table: str, retained_versions: int = 1) -> list[str]:
        """List the table's paths that no retained version references. The current version is always retained."""
        retained_commits = range(self._commit_count(table))[
            -max(retained_versions, 1) :
        ]
        referenced = {
            folder
            for commit_id in retained_commits
            for folder in self._committed(table, commit_id).folders
        }
        partially_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        folders = [
            name
            for name in self.folder.children(self.qualified(table))
            if name not in partially_referenced
        ]
        for name in partially_referenced:
            folders += [
                f"{name}/{partition}"
                for partition in self.folder.children(f"{self.qualified(table)}/{name}")
            ]
        return sorted(
            f"{self.path(table)}/{folder}"
            for folder in folders
            if folder not in referenced
        )

    def _committed(self, table: str, commit_id: int) -> TableVersion:
        manifest = json.loads(
            self.folder.read_text(self._commit_file(table, commit_id))
        )
        return TableVersion(**{**manifest, "folders": tuple(manifest["folders"])})

    def _commit_file(self, table: str, commit_id: int) -> str:
        return f"{self.qualified(table)}/_commits/{commit_id:010d}.json"

    def _commit_count(self, table: str) -> int:
        """Count commits using exponential search.

        Commit IDs are contiguous, so even a long streaming history needs only a few existence checks.
        """

        def is_unused(commit_id: int) -> bool:
            return not self.folder.exists(self._commit_file(table, commit_id))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
        )

    def _published_folders(self, table: str) -> tuple[str, ...]:
        version = self.current(table)
        return version.folders if version else ()


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]
