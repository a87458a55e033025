"""Test the minimal perfect hash and token store round trips."""

from __future__ import annotations

import numpy as np
import pytest

from seatledger.llm import token_store
from seatledger.llm.perfect_hash import PerfectHash
from seatledger.llm.queries import stored_tokens
from seatledger.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    compute_ids_crc32,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
    make_documents_from_rows,
    read_parquet_rows,
)
from tests.rows import collect_by_key


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_is_perfect_minimal_and_compact(size):
    keys = np.arange(size, dtype=np.uint64) << np.uint64(20)
    serialized = PerfectHash.of(keys).to_bytes()
    perfect_hash, bytes_read = PerfectHash.read(
        lambda start, size: (serialized + b"whatever follows")[start : start + size]
    )
    assert sorted(perfect_hash.numbers(keys)) == list(range(size))
    assert bytes_read == len(serialized) <= 200 + size * 3.5 / 8


def test_shards_store_raw_ids_in_key_order_and_all_keys_resolve(
    spark, tmp_path, many_partitions
):
    texts = {
        key: generate_text(key, key % 30)
        for key in (-(1 << 63), *range(-500, 500, 7), (1 << 63) - 1)
    }
    write_token_store(
        make_documents_from_rows(spark, texts.items()).repartition(5),
        str(tmp_path),
        keys_per_part=4,
    )
    # Simulate an orphaned shard file from a failed task.
    (tmp_path / "shard-00000000-lost.bin").write_bytes(b"\xff" * 10)
    store = TokenStore.open(str(tmp_path))
    expected_ids = {key: [*reference_token_ids(text), 1] for key, text in texts.items()}

    token_stream = np.concatenate(
        [np.fromfile(tmp_path / name, "<u2") for name in store.shard_files]
    ).tolist()
    assert len(store.shard_files) > 1 and token_stream == [
        token for key in sorted(expected_ids) for token in expected_ids[key]
    ]
    assert {key: store.get(key).tolist() for key in expected_ids} == expected_ids
    assert all(
        store.get(key) is None for key in range(-500, 500) if key not in expected_ids
    )
    lookup_keys = make_documents_from_rows(
        spark, [(key, None) for key in (-493, -493, 4, 5, None)]
    )
    actual = collect_by_key(store.read(lookup_keys), "doc_id", "start n_tokens ids")
    assert {
        key: unpack_token_ids(packed_ids) for key, (_, _, packed_ids) in actual.items()
    } == {key: expected_ids[key] for key in (-493, 4)}
    assert all(
        token_stream[start : start + length] == expected_ids[key]
        for key, (start, length, _) in actual.items()
    )


def test_lookup_reads_only_one_index_entry_and_its_token_ids(
    spark, tmp_path, monkeypatch
):
    store = write_token_store(
        make_documents_from_rows(spark, [(key, "a few words") for key in range(3000)]),
        str(tmp_path),
    )
    ids = store.get(7)
    read_sizes = []
    original_read = token_store._read
    monkeypatch.setattr(
        token_store,
        "_read",
        lambda path, start, size: read_sizes.append(size)
        or original_read(path, start, size),
    )
    assert store.get(7).tolist() == ids.tolist() and read_sizes == [
        token_store.INDEX_ENTRY_DTYPE.itemsize,
        ids.nbytes,
    ]


def test_handles_edge_case_rows_and_token_ids_wider_than_16_bits(spark, tmp_path):
    documents = make_edge_case_documents(spark, "file", "offset", "shard")
    actual = collect_by_key(
        write_token_store(documents, str(tmp_path), end_id=70_000).read(documents),
        "doc_id",
        "ids",
    )
    texts = {
        1: "",
        2: "",
        3: "",
        4: generate_text(4, 60_000),
        5: generate_text(5),
        6: min(generate_text(6), generate_text(7)),
    }
    expected = {
        key: [*reference_token_ids(text), 70_000] for key, text in texts.items()
    }
    assert {key: unpack_token_ids(ids) for key, ids in actual.items()} == expected


def test_empty_store_returns_no_results_and_rejects_overwrite(spark, tmp_path):
    store = write_token_store(make_documents_from_rows(spark, []), str(tmp_path))
    assert (
        store.get(1) is None
        and store.read(make_documents_from_rows(spark, [(1, "a")])).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_from_rows(spark, [(1, "a")]), str(tmp_path))


def test_sample_corpus_round_trip_matches_reference_tokenizer(spark, corpus_data):
    expected, start = {}, 0
    for row in sorted(
        read_parquet_rows(corpus_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*reference_token_ids(row["text"]), 1]
        expected[row["doc_id"]] = (start, len(ids), compute_ids_crc32(ids))
        start += len(ids)
    assert (
        collect_by_key(
            stored_tokens(spark, corpus_data), "doc_id", "start n_tokens ids_crc32"
        )
        == expected
    )
