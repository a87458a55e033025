"""Tests for suffix array search, checked against a brute-force comparison of all position pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from itertools import takewhile
from operator import eq
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatledger.llm.decontamination import find_contamination, remove_contaminated
from seatledger.llm.queries import benchmark_overlap
from seatledger.llm.suffix_array import SuffixArray, matching_statistics
from seatledger.llm.words import split_on_whitespace
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    tokenize_words,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.rows import fetch, collect_by_key


def make_benchmark(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


def build_ngram_index(items, size: int) -> dict[tuple, set[str]]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index[tuple(words[start : start + size])].add(str(item_id))
    return ngram_index


def find_contaminated_positions(
    words: list[str], ngram_index: dict[tuple, set[str]]
) -> set[tuple[str, int]]:
    return {
        (item_id, position)
        for size in set(map(len, ngram_index))
        for start in range(len(words) - size + 1)
        for item_id in ngram_index.get(tuple(words[start : start + size]), ())
        for position in range(start, start + size)
    }


@given(st.lists(st.text("ab ", max_size=40), min_size=1, max_size=4))
@settings(deadline=None, database=None)
def test_suffix_array_is_sorted(texts):
    index = SuffixArray(split_on_whitespace(pa.array(texts * 2)))
    symbols = index.symbols.tolist()
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(*[st.lists(st.integers(-1, 2), max_size=30)] * 2)
@settings(deadline=None, database=None)
def test_matching_statistics_match_brute_force(text, reference):
    masked_reference = [None if symbol < 0 else symbol for symbol in reference]

    def common_prefix_length(start: int, ref_start: int) -> int:
        return sum(takewhile(bool, map(eq, text[start:], masked_reference[ref_start:])))

    expected = [
        max(
            common_prefix_length(start, ref_start)
            for ref_start in range(len(reference) + 1)
        )
        for start in range(len(text))
    ]
    assert (
        matching_statistics(np.array(text, int), np.array(reference, int)).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "book", [generate_text(9, 100_000), "again " * 100_000], ids=["varied", "one word"]
)
def test_longest_match_is_not_truncated_for_book_length_items(spark, book):
    result_df = find_contamination(
        make_documents(spark, [f"x {book} y", book[: len(book) // 2]]),
        make_benchmark(spark, [(1, book)]),
    )
    full_length, half_length = (
        row.longest_match
        for row in result_df.orderBy("doc_id").select("longest_match").collect()
    )
    assert full_length == 100_000 and 49_000 < half_length < 51_000


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 60, "broadcast_bytes": 0}])
def test_contamination_matches_brute_force_regardless_of_sharding_and_broadcast(
    spark, options
):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("aAbc", k=rng.randint(0, 30))) for _ in range(80)]
    items = [
        (i % 9, ",".join(rng.choices("aabcx", k=rng.randint(0, 14)))) for i in range(12)
    ]
    ngram_index = build_ngram_index(items, 5)
    for row in fetch(
        find_contamination(
            make_documents(spark, texts),
            make_benchmark(spark, items),
            window=5,
            **options,
        )
    ):
        words = tokenize_words(row.text)
        spans = (
            (span["item_id"], range(span["start"], span["start"] + span["length"]))
            for span in row.matches
        )
        hits = find_contaminated_positions(words, ngram_index)
        assert {
            (item_id, position)
            for item_id, positions in spans
            for position in positions
        } == hits
        assert row.n_hit == len({position for _, position in hits})
        overlaps = (
            (len(commonprefix([words[start:], item[item_start:]])), len(item))
            for item in (tokenize_words(text) for _, text in items)
            for item_start in range(len(item))
            for start in range(len(words))
        )
        assert row.longest_match == max(
            (
                length
                for length, item_length in overlaps
                if length >= min(5, item_length)
            ),
            default=0,
        )


def test_removes_documents_at_five_percent_overlap_without_matching_across_documents(
    spark,
):
    item = generate_text(1, 13, "south").split()
    passage = " ".join(item)
    texts = [
        f"{generate_text(2, 247)} {passage}",
        f"{generate_text(2, 248)} {passage}",
        " ".join(item[:12]),
        item[12],
    ]
    docs_df = (
        make_documents(spark, texts, 1)
        .orderBy("doc_id")
        .selectExpr("*", "'mine' AS contaminated")
    )
    clean_df = remove_contaminated(docs_df, make_benchmark(spark, [(1, passage)]))
    assert collect_by_key(clean_df, "doc_id", "contaminated") == {
        1: "mine",
        2: "mine",
        3: "mine",
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "n_hit", "matches")
    benchmark_df = make_benchmark(
        spark,
        [
            (None, generate_text(5, 20)),
            (1, None),
            (2, "..."),
            *[(3, generate_text(4, 60_000)[-200:])] * 2,
        ],
    )
    result = find_contamination(docs_df, benchmark_df).toArrow()
    assert_input_preserved(result)
    matched_item_ids = [
        [span["item_id"] for span in spans] for spans in result["matches"].to_pylist()
    ]
    assert matched_item_ids == [[], [], [], ["3"], [""], [""], [], [], []]
    assert result["contaminated"].to_pylist() == [False] * 4 + [True] * 2 + [False] * 3
    assert find_contamination(docs_df.filter("doc_id < 0"), benchmark_df).count() == 0
    assert remove_contaminated(docs_df, make_benchmark(spark, [])).count() == 9


def test_sample_corpus_overlap_matches_brute_force(spark, corpus_data):
    ngram_index = build_ngram_index(
        (item.values() for item in read_parquet_rows(corpus_data, "benchmark")), 13
    )
    expected = {}
    for row in read_parquet_rows(corpus_data, "documents"):
        words = tokenize_words(row["text"])
        hits = find_contaminated_positions(words, ngram_index)
        n_hit = len({position for _, position in hits})
        item_ids = sorted({item_id for item_id, _ in hits})
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected[row["doc_id"]] = (
            len(words),
            n_hit,
            len(item_ids),
            digest,
            0 < n_hit and len(words) <= 20 * n_hit,
        )
    result = collect_by_key(
        benchmark_overlap(spark, corpus_data),
        "doc_id",
        "n_words n_hit n_items items_sha256 contaminated",
    )
    assert result == expected and any(
        contaminated for *_, contaminated in result.values()
    )
