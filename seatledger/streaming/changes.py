"""Persist a streaming aggregation as a table, with a per-batch cost proportional to the number of updated keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import union_by_name
from seatledger.sources.store import TableStore, TableVersion
from seatledger.streaming.batches import for_each_batch


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table: each batch appends its updated rows, and readers take the latest row per key.

    Running aggregates live in Spark's state store, so batches do not read them from this table. Once there are
    more than ``max_folders`` appends, the recent ones are compacted to drop superseded rows; see
    ``TableStore.appending``. Keys must be non-null.
    """

    store: TableStore
    name: str
    key: Sequence[str]
    max_folders: int = 32

    def follow(self, aggregated: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start upserting a streaming aggregation, grouped by the table's key, into the table; see ``start_stream``."""
        if self.store.current(self.name) is None:
            self.store.commit(
                TableVersion(
                    self.name, _with_batch_id(aggregated, 0).schema.json(), ()
                ),
                {"batch": -1},
            )
        return for_each_batch(
            aggregated, self.store, self.name, self._append, every, "update"
        )

    def read(self) -> DataFrame:
        """Return the latest row per key. The oldest folder holds most rows, so it is only anti-joined, not ranked."""
        version = self.store.current(self.name)
        if version is None or len(version.folders) < 2:
            return self.store.read(self.name).drop("batch")
        folder_groups = version.folders[:1], version.folders[1:]
        base_rows, delta_rows = (
            self.store.scan(replace(version, folders=folders))
            for folders in folder_groups
        )
        unchanged_rows = base_rows.join(delta_rows, list(self.key), "left_anti")
        return union_by_name(self._newest(delta_rows), unchanged_rows).drop("batch")

    def _append(self, updates: DataFrame, batch_id: int) -> None:
        last_batch_id = self.store.current(self.name).label["batch"]
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.name} holds batch {last_batch_id}, so its checkpoint, at {batch_id}, is not its own"
            )
        if batch_id == last_batch_id:
            # Replay after a restart: the rows are already committed, but must be consumed for the state to advance.
            updates.write.format("noop").mode("append").save()
            return
        draft = self.store.draft(self.name, _with_batch_id(updates, batch_id))
        self.store.commit(
            self.store.appending(draft, self.max_folders, self._newest),
            {"batch": batch_id},
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, "batch DESC")


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.selectExpr("*", f"{batch_id}L AS batch")
