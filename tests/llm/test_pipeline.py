"""Test the corpus pipeline on a synthetic corpus with a defect injected for each stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import (
    SYLLABLES,
    assert_input_preserved,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import collect_by_key

CLEAN_DOCS = [
    (seed, generate_text(seed, 90, lang), lang)
    for seed, lang in enumerate([*SYLLABLES] * 12)
]
BENCHMARK_ITEM = generate_text(500, 20)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("planted"))
    defective_docs = [
        (100, generate_text(100).replace(" ", " | "), "north"),
        (101, " ".join(generate_text(101, 30, lang) for lang in SYLLABLES), None),
        (
            105,
            generate_text(105).translate(str.maketrans("abdgkorstu", "αβδγκορστυ")),
            None,
        ),
        (102, CLEAN_DOCS[0][1], "north"),
        (103, CLEAN_DOCS[1][1] + " lu", "south"),
        (104, f"{generate_text(104)} {BENCHMARK_ITEM}", "north"),
    ]
    documents = create_local_table(
        spark, CLEAN_DOCS + defective_docs, "doc_id long, text string, lang string"
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    create_local_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_packs_exactly_the_clean_documents(spark, planted):
    packed = collect_by_key(corpus_pipeline.run(spark, planted), "doc_id", "ids")
    assert {doc_id: unpack_token_ids(ids) for doc_id, ids in packed.items()} == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text, _ in CLEAN_DOCS
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [4, 5, 5, 6, 6, None]),
        ("language_id", [4, 5, 5, 6, 6, None]),
        ("near_dedup", [1, 3, 4, 5, 6, 6, None]),
        ("decontamination", [1, 2, 3, 4, 5, 5, 6, 6, None]),
    ],
)
def test_filter_stage_handles_edge_case_rows_and_preserves_columns(
    spark, planted, name, kept
):
    documents = make_edge_case_documents(spark, "kept", "score", "class_id", "n_words")
    documents = documents.selectExpr("*", "IF(doc_id > 4, 'north', NULL) AS lang")
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, planted).toArrow()
    assert_input_preserved(result, len(kept))
    assert result.column_names == documents.columns and Counter(
        result["doc_id"].to_pylist()
    ) == Counter(kept)


def test_pack_stage_retains_all_edge_case_rows(spark, planted):
    assert (
        corpus_pipeline.pack(
            spark, make_edge_case_documents(spark, "piece", "ids"), planted
        )
        .filter("piece = 0")
        .count()
        == 9
    )


def test_every_stage_handles_empty_table(spark, planted):
    empty_df = spark.read.parquet(f"{planted}/documents.parquet").filter("doc_id < 0")
    assert [
        stage(spark, empty_df, planted).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
