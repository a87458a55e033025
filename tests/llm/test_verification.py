"""Tests for verifying full dataset copies against their manifests. All rows, including tampered ones, are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from seatledger.llm.__main__ import main
from seatledger.llm.manifest import compute_leaves
from seatledger.llm.verification import compare_copy_to_manifest, matches_merkle_root
from seatledger.operators.relational import create_local_table
from seatledger.runtime import run_concurrently
from tests.llm.plain_manifest import audited
from tests.llm.test_manifest import make_corpus, table
from tests.rows import collect_by_key

LEAVES_SCHEMA = "doc_id long, leaf string, status string"


def compute_merkle_root(rows: list[dict]) -> str:
    [root] = {root for _, _, root, *_ in audited(rows, rows).values()}
    return root


def test_statuses_match_multiset_comparison(spark):
    rng = random.Random(3)
    doc_ids = [None, *range(80)]
    manifest_rows, copy_rows = (
        [(rng.choice(doc_ids), rng.choice("aab"), "clash") for _ in range(120)]
        for _ in range(2)
    )
    status_by_diff = {
        (False, False): "intact",
        (False, True): "added",
        (True, False): "missing",
        (True, True): "altered",
    }
    expected = {}
    for doc_id in {row[0] for row in manifest_rows + copy_rows}:
        listed, received = (
            Counter(leaf for key, leaf, _ in rows if key == doc_id)
            for rows in (manifest_rows, copy_rows)
        )
        status = status_by_diff[bool(listed - received), bool(received - listed)]
        expected[doc_id] = (
            listed.total(),
            received.total(),
            (listed & received).total(),
            status,
            listed == received,
        )
    result_df = compare_copy_to_manifest(
        create_local_table(spark, manifest_rows, LEAVES_SCHEMA),
        create_local_table(spark, copy_rows, LEAVES_SCHEMA),
    )
    assert (
        collect_by_key(
            result_df, "doc_id", "n_listed n_received n_intact status verified"
        )
        == expected
    )
    assert {status for *_, status, _ in expected.values()} == set(
        status_by_diff.values()
    )
    assert compare_copy_to_manifest(
        create_local_table(spark, [], LEAVES_SCHEMA),
        create_local_table(spark, [], LEAVES_SCHEMA),
    ).isEmpty()


def test_merkle_root_matches_only_complete_unmodified_leaves(spark):
    rows = make_corpus({"a": 4, None: 2})
    leaves_df = compute_leaves(table(spark, rows))
    root = compute_merkle_root(rows)
    null_leaf_df = leaves_df.limit(1).selectExpr(
        "doc_id", "source", "CAST(NULL AS STRING) AS leaf"
    )
    cases = [
        (leaves_df, root),
        (leaves_df.limit(0), None),
        (leaves_df.limit(0), root),
        (leaves_df.union(null_leaf_df), root),
    ]
    assert run_concurrently(spark, lambda case: matches_merkle_root(*case), cases) == [
        True,
        True,
        False,
        False,
    ]


def test_verify_job_detects_added_rows_and_tampered_manifest(spark, tmp_path):
    rows = make_corpus({"a": 4, "b": 2})
    first_row, *remaining_rows = rows
    copies = {
        "same": rows,
        "longer": [*rows, first_row, first_row | {"doc_id": 10**9}],
        "shorter": remaining_rows,
    }
    for name, copy_rows in copies.items():
        table(spark, copy_rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    for name in ("same", "shorter"):
        main(
            [
                "manifest",
                "--data",
                f"{tmp_path}/{name}",
                "--output",
                f"{tmp_path}/of_{name}",
            ]
        )
    spark.read.parquet(f"{tmp_path}/of_same").filter(
        f"doc_id != {first_row['doc_id']}"
    ).write.parquet(f"{tmp_path}/struck")

    def run_verify(copy_name: str, manifest_name: str, *options: str) -> int:
        path_args = [
            "--data",
            f"{tmp_path}/{copy_name}",
            "--manifest",
            f"{tmp_path}/{manifest_name}",
        ]
        return main(
            [
                "verify",
                *path_args,
                "--output",
                f"{tmp_path}/{copy_name}_{manifest_name}",
                *options,
            ]
        )

    trusted_root_args = ("--root", compute_merkle_root(rows))
    cases = {
        ("same", "of_same", *trusted_root_args): 0,
        ("longer", "of_same"): 1,
        ("shorter", "struck"): 1,
        ("shorter", "of_shorter", *trusted_root_args): 1,
    }
    exit_codes = run_concurrently(spark, lambda case: run_verify(*case), cases)
    unverified_df = spark.read.parquet(f"{tmp_path}/longer_of_same").filter(
        "NOT verified"
    )
    assert unverified_df.count() == 2
    assert collect_by_key(unverified_df, "doc_id", "status") == {
        first_row["doc_id"]: "added",
        10**9: "added",
    }
    assert exit_codes == list(cases.values())
