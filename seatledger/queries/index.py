"""Registry of all named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seatledger.queries import (
    audits,
    catalog,
    commerce,
    coverage,
    demand,
    jobs,
    marketing,
    staging,
    web,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            jobs,
            staging,
            catalog,
            commerce,
            web,
            marketing,
            demand,
            coverage,
            audits,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
