"""Test Merkle manifests against a level-by-level reference tree. All rows built here, including modified ones, are synthetic."""

from __future__ import annotations

import pytest

from seatledger.llm.manifest import (
    build_manifest,
    leaf_digest,
    compute_leaves,
    siblings_digest,
    find_unlisted_leaves,
    verify_proofs,
    with_received_leaf,
)
from seatledger.llm.queries import audit_corpus_copy, read_table
from seatledger.llm.time_forward import TreeShape
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import (
    assert_input_preserved,
    make_edge_case_documents,
    read_parquet_rows,
)
from tests.llm.plain_manifest import audited, compute_digest, leaf
from tests.rows import fetch, collect_by_key

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
COLUMNS = "leaf subroot root proof_sha256 folded_root verified"


def make_corpus(sizes: dict[str | None, int]) -> list[dict]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = (i * 7919 % 10007 - 5000 for i in range(len(sources)))
    return [
        {"doc_id": n, "source": source, "lang": None, "n_chars": 3, "text": f"é{n}"}
        for n, source in zip(ids, sources)
    ]


def table(spark, rows: list[dict]):
    return create_local_table(
        spark, (row.values() for row in rows), SCHEMA
    ).repartition(3)


@pytest.fixture
def small_batches(spark):
    """Lower the Arrow batch size so that blocks span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(2, 3)])
def test_multi_tier_trees_of_varying_width_match_reference(
    spark, shape, many_partitions, small_batches
):
    rows = make_corpus(
        {f"s{width}": width for width in range(1, 13)}
        | {None: 27, "": 28, "🙂": 81, "ｚ": 82, "hot": 244}
    )
    leaves = compute_leaves(table(spark, rows))
    manifest = build_manifest(leaves.selectExpr("*", "leaf AS received_leaf"), shape)
    expected = audited(rows, rows, shape.fan_out)
    assert (
        collect_by_key(
            verify_proofs(manifest.entries).withColumn(
                "proof_sha256", siblings_digest()
            ),
            "doc_id",
            COLUMNS,
        )
        == expected
    )
    assert {manifest.root} == {root for _, _, root, *_ in expected.values()}
    assert collect_by_key(manifest.sources, "source", "subroot") == {
        row["source"]: expected[row["doc_id"]][1] for row in rows
    }


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    [row] = make_corpus({"only": 1})
    actual = collect_by_key(
        audit_corpus_copy(table(spark, [row]), table(spark, [row])), "doc_id", COLUMNS
    )
    assert actual == {
        row["doc_id"]: (
            leaf(row),
            leaf(row),
            leaf(row),
            compute_digest(),
            leaf(row),
            True,
        )
    }
    empty_manifest = build_manifest(compute_leaves(table(spark, [])))
    assert (
        empty_manifest.root,
        empty_manifest.entries.count(),
        empty_manifest.sources.count(),
    ) == (None, 0, 0)


def test_leaf_digest_encodes_fields_unambiguously(spark):
    fields = [
        ("a", None, ""),
        ("a", "", None),
        ("a", "-", ""),
        ("", "a", ""),
        (None, "a", ""),
    ]
    rows = [(1, source, lang, 0, text) for source, lang, text in fields]
    assert len(
        {
            row.leaf
            for row in fetch(compute_leaves(create_local_table(spark, rows, SCHEMA)))
        }
    ) == len(rows)


def test_stored_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = make_corpus({"a": 5, "b": 2})
    build_manifest(compute_leaves(table(spark, rows))).entries.write.parquet(
        str(tmp_path / "manifest")
    )
    entries = spark.read.parquet(str(tmp_path / "manifest"))
    modified, missing, duplicated, *unchanged = rows
    unlisted_rows = [
        modified | {"lang": "xx"},
        duplicated | {"text": None},
        modified | {"doc_id": 10**9},
    ]
    received = compute_leaves(
        table(spark, [*unlisted_rows, duplicated, duplicated, *unchanged])
    )
    result = collect_by_key(
        verify_proofs(with_received_leaf(entries, received)),
        "doc_id",
        "verified folded_root",
    )
    assert [
        doc_id for doc_id, (verified, _) in sorted(result.items()) if not verified
    ] == sorted([modified["doc_id"], missing["doc_id"]])
    assert result[missing["doc_id"]] == (False, None)
    assert {row.leaf for row in fetch(find_unlisted_leaves(entries, received))} == set(
        map(leaf, unlisted_rows)
    )


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_documents(
        spark, "proof", "position", "tree", "cargo"
    ).selectExpr("*", "CAST(NULL AS STRING) AS source")
    leaves = documents.withColumn("leaf", leaf_digest(["doc_id", "text"]))
    result = (
        verify_proofs(with_received_leaf(build_manifest(leaves).entries, leaves))
        .orderBy("position")
        .toArrow()
    )
    assert_input_preserved(result)
    assert result["doc_id"].to_pylist() == [None, 1, 2, 3, 4, 5, 5, 6, 6]
    assert result["position"].to_pylist() == list(range(9)) and all(
        result["verified"].to_pylist()
    )
    *_, original_leaf, duplicate_leaf, smaller_leaf, larger_leaf = result[
        "leaf"
    ].to_pylist()
    assert original_leaf == duplicate_leaf and smaller_leaf < larger_leaf


def test_audit_of_trimmed_sample_corpus_matches_reference(spark, corpus_data):
    documents = read_table(spark, corpus_data, "documents")
    rows = read_parquet_rows(corpus_data, "documents")
    trimmed_rows = [
        row | {"text": row["text"] and row["text"].strip(" ")} for row in rows
    ]
    trimmed_documents = documents.selectExpr("* EXCEPT (text)", "trim(text) AS text")
    result = collect_by_key(
        audit_corpus_copy(documents, trimmed_documents), "doc_id", COLUMNS
    )
    assert result == audited(rows, trimmed_rows)
    assert {verified for *_, verified in result.values()} == {True, False}
