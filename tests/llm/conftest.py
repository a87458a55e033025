from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# Synthetic texts covering edge cases in splitting, counting and encoding.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \r\n\x0b",
    "12 34",
    "ΟΔΟΣ İx e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a b\N{NO-BREAK SPACE}c\x00d",
    "<|endoftext|> it's 🙂",
    "a " * 9000,
)


@pytest.fixture(scope="session")
def corpus_data(small_data, tmp_path_factory) -> str:
    """Return the path to a copy of the sample corpus with edge-case documents appended."""
    data_dir = tmp_path_factory.mktemp("corpus")
    sample = pq.read_table(f"{small_data}/documents.parquet")
    extra_rows = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    pq.write_table(
        pa.concat_tables([sample, pa.Table.from_pylist(extra_rows, sample.schema)]),
        data_dir / "documents.parquet",
    )
    os.symlink(f"{small_data}/benchmark.parquet", data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small tables keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
