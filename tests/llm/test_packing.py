"""Test minimum bin slack packing against brute force, and packed sequences against the tokenizer output."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from seatledger.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_minimum_slack_bins,
    pack_chunks,
)
from seatledger.llm.queries import packed_sequences
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import (
    make_documents,
    compute_ids_crc32,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
    make_documents_from_rows,
    read_parquet_rows,
)
from tests.rows import fetch, collect_by_key


def assert_gapless(chunks, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=10))
@settings(deadline=None, database=None)
def test_each_bin_contains_longest_remaining_item_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for contents, repeats in pack_minimum_slack_bins(Counter(lengths), 20):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert contents <= remaining and longest in contents
            assert sum(contents.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            remaining -= contents
    assert not remaining


def test_packing_plan_stays_small_for_billions_of_chunks():
    counts = {length: 10**11 // (length + 100) + length for length in range(1, 2049)}
    bins = list(pack_minimum_slack_bins(counts, 2048))
    total_tokens = sum(length * count for length, count in counts.items())
    assert (
        len(bins) < 3 * 2048
        and sum(repeats for _, repeats in bins) < 1.001 * total_tokens / 2048
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [generate_text(seed, seed % 25) for seed in range(60)]
    packed = pack_chunks(
        chunk_documents(make_documents(spark, texts), capacity=32), capacity=32
    )
    sequences = collect_by_key(assemble_sequences(packed), "sequence_id", "ids")
    recovered = defaultdict(list)
    for chunk in sorted(fetch(packed), key=lambda chunk: chunk.start):
        recovered[chunk.doc_id] += unpack_token_ids(sequences[chunk.sequence_id])[
            chunk.offset : chunk.offset + chunk.length
        ]
    assert recovered == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in enumerate(texts)
    }


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 > 0, 3, id % 10 + 1) AS length"
    )
    first, second = (
        sorted(fetch(pack_chunks(chunks.repartition(n_partitions), 10)))
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 3000
    assert_gapless(first, 10)


def test_handles_edge_case_rows_invalid_lengths_and_empty_table(spark):
    chunks = chunk_documents(
        make_edge_case_documents(spark, "ids", "length")
    ).selectExpr("*", "1 AS row", "2 AS lot", "3 AS offset")
    packed = fetch(pack_chunks(chunks))
    assert_gapless(packed, 2048)
    assert Counter(chunk.doc_id for chunk in packed if chunk.piece == 0) == Counter(
        [1, 2, 3, 4, 5, 5, 6, 6, None]
    )
    assert {
        (chunk.length, chunk.row, chunk.lot)
        for chunk in packed
        if chunk.doc_id in (1, 2, 3)
    } == {(1, 1, 2)}
    invalid_chunks = create_local_table(
        spark,
        [(1, 0, None), (2, 0, 0), (3, 0, 2049)],
        "doc_id long, piece int, length int",
    )
    assert collect_by_key(pack_chunks(invalid_chunks), "doc_id", "sequence_id") == {
        1: None,
        2: None,
        3: None,
    }
    assert (
        pack_chunks(chunk_documents(make_documents_from_rows(spark, []))).count() == 0
    )


def test_sample_corpus_packs_close_to_lower_bound(spark, corpus_data):
    expected = {}
    for row in read_parquet_rows(corpus_data, "documents"):
        ids = [*reference_token_ids(row["text"]), 0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk_tokens = ids[start : start + 2048]
            expected[row["doc_id"], chunk_index] = (
                start,
                len(chunk_tokens),
                compute_ids_crc32(chunk_tokens),
            )
    packed = fetch(packed_sequences(spark, corpus_data))
    assert collect_by_key(packed, "doc_id piece", "start length ids_crc32") == expected
    assert assert_gapless(packed, 2048) <= math.ceil(
        1.005 * sum(chunk.length for chunk in packed) / 2048
    )
