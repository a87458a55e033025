"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections.abc import Iterable
from functools import cache
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from seatledger.operators.relational import create_local_table

# Column names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "digest",
    "node",
    "part",
    "lot",
    "own",
    "words",
    "t",
    "place",
    "a.b",
    "two words",
)
SYLLABLES = {
    "north": ("kar", "tok", "rut", "gor", "bak", "dru", "sko", "ut"),
    "south": ("li", "mé", "na", "vie", "lu", "sé", "mi", "ia"),
    "east": ("жа", "ри", "то", "мы", "ну", "ле", "до", "ст"),
}


def generate_text(seed: int, num_words: int = 80, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 3)))
        for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    return make_documents_from_rows(spark, enumerate(texts)).repartition(num_partitions)


def make_documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession, *output_columns: str) -> DataFrame:
    """Build documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, generate_text(4, 60_000)),
        (5, generate_text(5)),
        (5, generate_text(5)),
    ]
    rows += [(6, generate_text(6)), (6, generate_text(7)), (None, generate_text(8))]
    return make_documents_from_rows(spark, rows).selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_input_preserved(result: pa.Table, num_rows: int = 9) -> None:
    """Assert all ``make_edge_case_documents`` rows and conflicting columns are preserved and column names are unique."""
    assert len(set(result.column_names)) == result.num_columns
    assert all(
        result[name].to_pylist() == ["mine"] * num_rows for name in CONFLICTING_COLUMNS
    )


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_documents_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(
            (files("seatledger.llm") / "sql" / f"{name}.sql").read_text("utf-8")
        ).to_arrow_table()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def compute_ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())
