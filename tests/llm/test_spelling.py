"""Test spelling variant grouping against brute-force enumeration of edits. All words built here are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatledger.llm import spelling
from seatledger.llm.edits import CodePointWords
from seatledger.llm.queries import spelling_groups
from seatledger.llm.spelling import (
    BloomFilterConfig,
    count_words,
    group_variants,
    explode_words,
)
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_documents_from_rows,
    read_parquet_rows,
)
from tests.llm.plain_spelling import (
    filter_frequent_words,
    group_spelling_variants,
    extract_words,
)
from tests.rows import fetch, collect_by_key

COLUMNS = "form root n n_near form_n"


def run_group_variants(spark, counts, bloom_config=BloomFilterConfig()) -> dict:
    rows = counts.items() if isinstance(counts, dict) else counts
    counts_df = create_local_table(spark, rows, "word string, n long").repartition(3)
    return collect_by_key(
        group_variants(counts_df, filters=bloom_config), "word", COLUMNS
    )


def generate_word_counts(
    seed: int, alphabet: str, lengths: range, n_words: int
) -> dict[str, int]:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n_words)
    )
    return {word: 2 ** rng.randrange(7) for word in random_words}


@settings(deadline=None)
@given(st.lists(st.text("abé🙂", min_size=1, max_size=6), min_size=1, max_size=4))
def test_edit_fingerprint_matches_edited_word_fingerprint(words):
    for batch in CodePointWords(pa.array(words)).edits("abé🙂"):
        edited_words = [
            words[word_index][:position]
            + batch.letter
            + words[word_index][position + 1 :]
            for word_index, position in zip(*batch[1:3])
        ]
        assert np.array_equal(
            CodePointWords(pa.array([*edited_words, "a"])).fingerprints[:-1],
            batch.fingerprint,
        )
        assert list(map(len, edited_words)) == batch.length.tolist()
        assert len(set(zip(batch.owner, edited_words))) == len(edited_words)


@pytest.mark.parametrize(
    "filters",
    [
        BloomFilterConfig(),
        BloomFilterConfig(bits_per_word=1),
        BloomFilterConfig(broadcast_bytes=640),
    ],
)
def test_dense_vocabulary_matches_reference_across_bloom_filter_configs(
    spark, filters, many_partitions
):
    counts = generate_word_counts(1, "abÿ🙂", range(1, 7), 1200)
    assert run_group_variants(spark, counts, filters) == group_spelling_variants(counts)


def test_handles_ties_thresholds_and_long_chains(spark):
    chain = {"a" * length: 2**length for length in range(5, 25)}
    actual = run_group_variants(
        spark,
        chain | {"colour": 5, "color": 10, "coloür": 10, "colours": 3, "ocolur": 100},
    )
    assert actual["a" * 5] == ("a" * 6, "a" * 24, 32, 1, 64)
    assert actual["colour"] == ("color", "color", 5, 3, 10)
    assert actual["colours"] == (None, "colours", 3, 1, None)
    assert actual["ocolur"] == (None, "ocolur", 100, 0, None)


def test_bloom_filter_prunes_most_edits_before_shuffle(spark, monkeypatch):
    counts = generate_word_counts(2, "abcdefghijklmnop", range(8, 12), 3000)
    row_counts = {}
    original_materialize = spelling.materialize

    def materialize_and_count(df, label):
        materialized = original_materialize(df, label)
        row_counts[label] = materialized.count()
        return materialized

    monkeypatch.setattr(spelling, "materialize", materialize_and_count)
    run_group_variants(spark, counts)
    n_edits = sum(
        len(batch.owner)
        for batch in CodePointWords(pa.array(list(counts))).edits("abcdefghijklmnop")
    )
    assert n_edits > 200_000 and row_counts["positive_edits"] < n_edits / 1000


def test_handles_long_duplicate_and_null_words_and_empty_table(spark):
    long_word = "ab" * 100_000
    rows = [
        (long_word, 9),
        (long_word[:-1], 2),
        (long_word[:-1], 2),
        (long_word[:-3] + "zab", 3),
        (None, 5),
        ("", 5),
        ("b", None),
    ]
    assert run_group_variants(spark, rows) == {
        long_word: (None, long_word, 9, 2, None),
        long_word[:-1]: (long_word, long_word, 4, 1, 9),
        long_word[:-3] + "zab": (long_word, long_word, 3, 1, 9),
    }
    assert run_group_variants(spark, []) == {}
    with pytest.raises(ValueError):
        group_variants(
            create_local_table(spark, [], "word string, n long"), dominance=1
        )


def test_lowercases_only_ascii_letters(spark):
    words = explode_words(make_documents_from_rows(spark, [(1, "ÉCOLE Straße,İZ×2x")]))
    assert [row.word for row in fetch(words)] == ["École", "straße", "z×", "x"]


def test_edge_case_rows_and_sample_corpus_match_reference(spark, tiny_data):
    documents = make_edge_case_documents(spark, "word", "n")
    assert set(CONFLICTING_COLUMNS) < set(explode_words(documents).columns)
    expected = filter_frequent_words(
        Counter(word for row in fetch(documents) for word in extract_words(row.text))
    )
    assert (
        collect_by_key(count_words(explode_words(documents)), "word", "n") == expected
    )

    counts = filter_frequent_words(
        Counter(
            word
            for row in read_parquet_rows(tiny_data, "documents")
            for word in extract_words(row["text"])
        )
    )
    assert collect_by_key(
        spelling_groups(spark, tiny_data), "word", COLUMNS
    ) == group_spelling_variants(counts)
