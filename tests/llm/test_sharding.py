"""Test shard assignment against a global cumulative sum of document sizes."""

from __future__ import annotations

import zlib
from collections import Counter

from seatledger.llm import sharding
from seatledger.llm.queries import balanced_shards
from seatledger.llm.sharding import assign_shards, with_size, write_shards
from tests.expected import assert_same_rows
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    run_documents_sql,
    read_parquet_rows,
)
from tests.rows import fetch, collect_by_key


def test_written_shards_are_contiguous_and_balanced_with_duplicate_texts(
    spark, tmp_path, many_partitions
):
    texts = [
        generate_text(seed, seed % 50, "south") if seed % 3 else "a copy"
        for seed in range(600)
    ]
    write_shards(
        assign_shards(with_size(make_documents(spark, texts)), 5),
        str(tmp_path / "shards"),
    )
    rows = fetch(spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot"))
    assert [row.text for row in rows] == texts
    shard_sizes = [
        sum(len(row.text.encode()) + 1 for row in rows if row.shard == shard)
        for shard in range(5)
    ]
    assert all(
        abs(shard_size - sum(shard_sizes) / 5) <= max(row.size for row in rows)
        for shard_size in shard_sizes
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    documents = with_size(make_edge_case_documents(spark, "size", "slot"))
    result = assign_shards(documents, 3).orderBy("shard", "slot").toArrow()
    assert_input_preserved(result)
    assert result["doc_id"].to_pylist() == [None, 1, 2, 3, 4, 5, 5, 6, 6]
    assert result["size"].to_pylist()[1:4] == [1, 1, 4]
    assert Counter(result["shard"].to_pylist()) == {0: 4, 1: 1, 2: 4}
    assert result["slot"].to_pylist() == [0, 1, 2, 3, 0, 0, 1, 2, 3]
    assert assign_shards(documents.filter("doc_id < 0"), 3).count() == 0


def test_sample_corpus_matches_global_cumulative_sum_across_ranges(
    spark, corpus_data, monkeypatch
):
    monkeypatch.setattr(sharding, "_ROWS_PER_RANGE", 50)
    sizes = {
        row["doc_id"]: len((row["text"] or "").encode()) + 1
        for row in read_parquet_rows(corpus_data, "documents")
    }
    expected = {}
    rows_per_shard = Counter()
    offset = 0
    for doc_id, size in sorted(sizes.items()):
        shard = (2 * offset + size) * 8 // (2 * sum(sizes.values()))
        expected[doc_id] = (size, shard, rows_per_shard[shard])
        rows_per_shard[shard] += 1
        offset += size
    assert (
        collect_by_key(balanced_shards(spark, corpus_data), "doc_id", "size shard slot")
        == expected
    )


def test_sample_corpus_matches_sql_reference(spark, corpus_data, many_partitions):
    result = balanced_shards(spark, corpus_data)
    expected = run_documents_sql("shard_places", corpus_data)
    assert_same_rows(result.select(expected.column_names).toArrow(), expected)
    checksums = {
        row["doc_id"]: zlib.crc32((row["text"] or "").encode())
        for row in read_parquet_rows(corpus_data, "documents")
    }
    assert collect_by_key(result, "doc_id", "text_crc32") == checksums
