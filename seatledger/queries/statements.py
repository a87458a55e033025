"""Reference implementations of the queries in DuckDB SQL, one file per result in ``sql/``.

The statements define each query's expected output and are not tuned for scale. Tests compare the Spark results
against them. A statement can reference landed tables, as well as other statements by their file names.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def read_statements(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(sql_dir.rglob("*.sql"))
    }


def build_standalone_sql(name: str, statements: Mapping[str, str]) -> str:
    """Build a single statement over the landed tables, with its upstream statements included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[table]):
            if source in statements and source not in ctes:
                add_cte(source)
        ctes[table] = f"{table} AS MATERIALIZED (\n{statements[table]}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
