"""Job run context that tracks the output store, the run ID and the status of each step."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from seatledger.files import StorageFolder
from seatledger.settings import DEFAULTS, Settings
from seatledger.sources.store import TableStore

log = logging.getLogger(__name__)

RUN_LOG_TABLE = "run_log"
_LOG_SCHEMA = "run_id string, step string, status string, row_count bigint, message string, finished_at timestamp"


@dataclass(frozen=True)
class Step:
    """A run log entry. The status is 'ok', 'warning', 'held_back' or 'failed'."""

    run_id: str
    step: str
    status: str
    row_count: int | None
    message: str | None
    finished_at: str


class RunFailed(RuntimeError):
    """Raised at the end of a run in which any step failed."""

    def __init__(self, failures: list[Step]):
        super().__init__(
            "; ".join(f"{failure.step}: {failure.message}" for failure in failures)
        )
        self.failures = failures


class Run:
    """Context manager that logs each step as it finishes and raises ``RunFailed`` on exit if any step failed.

    Each step is written to its own file so the log survives a killed run. On exit, the files are compacted into one.
    """

    def __init__(self, job: str, store: TableStore, settings: Settings = DEFAULTS):
        self.spark = store.spark
        self.store = store
        self.settings = settings
        self.started_at = datetime.now(UTC)
        # The run ID is used in directory names, so replace any characters that Spark would escape.
        self.run_id = f"{re.sub('[^0-9A-Za-z_]', '_', job)}-{self.started_at:%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        self.steps: list[Step] = []
        self._log = f"{store.qualified(RUN_LOG_TABLE)}/{self.run_id}"

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            self.record_failure("run", exc_value)
        json_lines = "".join(json.dumps(asdict(step)) + "\n" for step in self.steps)
        self.store.folder.create_text(f"{self._log}.json", json_lines)
        StorageFolder(self.spark, self.store.folder.path(self._log)).remove()
        failures = [step for step in self.steps if step.status == "failed"]
        if failures and exc_value is None:
            raise RunFailed(failures)

    def record(
        self,
        step: str,
        status: str,
        row_count: int | None = None,
        message: str | None = None,
    ) -> None:
        entry = Step(
            self.run_id, step, status, row_count, message, datetime.now(UTC).isoformat()
        )
        self.steps.append(entry)
        self.store.folder.create_text(
            f"{self._log}/{uuid4().hex}.json", json.dumps(asdict(entry))
        )
        log.info(
            "%s: %s, %s rows%s",
            step,
            status,
            row_count,
            f" ({message})" if message else "",
        )

    def record_failure(self, step: str, error: BaseException) -> None:
        log.error("%s failed", step, exc_info=error)
        summary = str(error).strip().partition("\n")[0]
        self.record(step, "failed", message=f"{type(error).__name__}: {summary}")

    def attempt(self, step: str, action: Callable[[], int | None]) -> None:
        """Run a step and record the row count it returns. Exceptions are caught and logged so later steps still run."""
        try:
            self.record(step, "ok", action())
        except Exception as error:
            self.record_failure(step, error)


def read_run_log(store: TableStore) -> DataFrame:
    """Read the deduplicated log of finished steps for all runs in this store."""
    return (
        store.spark.read.schema(_LOG_SCHEMA)
        .json(store.path(RUN_LOG_TABLE), recursiveFileLookup=True)
        .distinct()
    )
