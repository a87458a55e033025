"""CLI tests on the smallest sample dataset."""

from __future__ import annotations

import pytest

from seatledger.llm.__main__ import main
from seatledger.llm.token_store import TokenStore


@pytest.mark.parametrize(
    ("job", "column"),
    [("urls", "verdict"), ("chat", "text"), ("sequences", "ids"), ("shards", "slot")],
)
def test_job_writes_output_table(spark, tiny_data, tmp_path, job, column):
    main([job, "--data", tiny_data, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).dropna(subset=column).count() > 0


def test_token_store_persists_to_path_containing_a_space(spark, tiny_data, tmp_path):
    main(["tokens", "--data", tiny_data, "--output", str(tmp_path / "my store")])
    assert TokenStore.open(str(tmp_path / "my store")).get(0)[-1] == 1


def test_corpus_verifies_only_against_its_own_manifest(
    spark, tiny_data, small_data, tmp_path
):
    main(["manifest", "--data", tiny_data, "--output", str(tmp_path / "manifest")])
    for name, data_dir, should_verify in (
        ("same", tiny_data, True),
        ("other", small_data, False),
    ):
        main(
            [
                "verify",
                "--data",
                data_dir,
                "--manifest",
                str(tmp_path / "manifest"),
                "--output",
                str(tmp_path / name),
            ]
        )
        assert spark.read.parquet(str(tmp_path / name)).selectExpr(
            "bool_and(verified)"
        ).first() == (should_verify,)


def test_mix_contains_only_weighted_sources(spark, tiny_data, tmp_path):
    [source] = (
        spark.read.parquet(f"{tiny_data}/documents.parquet")
        .selectExpr("mode(source)")
        .first()
    )
    (tmp_path / "weights.csv").write_text(f"source,weight\n{source},1\n")
    main(
        [
            "mix",
            "--data",
            tiny_data,
            "--weights",
            str(tmp_path / "weights.csv"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).select(
        "source"
    ).distinct().collect() == [(source,)]
